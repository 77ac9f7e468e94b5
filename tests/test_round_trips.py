"""Round trips: Spark renders result pages from known trial columns, the extractors
parse them back, and the values must come out as the columns say.

The rendered pages are made up for the test from the records' own values.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from helpers import assert_same_rows, spark_rows
from registrum import tables
from registrum.functions import dates, text, urls, vocab
from registrum.functions.arrays import clean_array
from registrum.schemas import LANDED_PAGES
from registrum.sources import isrctn, who

PER_PAGE = 20


def _escape(col):
    """Markup escaping: & first, then < and >; quotes stay as text."""
    return F.replace(F.replace(F.replace(col, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")),
                     F.lit(">"), F.lit("&gt;"))


def _trimmed(col):
    return text.utrim(F.coalesce(col, F.lit("")))


def _cell(col):
    return F.concat(F.lit("<td>"), _escape(F.coalesce(col, F.lit(""))), F.lit("</td>"))


def _element(tag, col):
    return F.concat(F.lit(f"<{tag}>"), _escape(F.coalesce(col, F.lit(""))), F.lit(f"</{tag}>"))


def _elements(tag, col):
    listed = F.coalesce(col, F.array().cast("array<string>"))
    return F.array_join(F.transform(listed, lambda x: _element(tag, x)), "")


def _numbered(records):
    """Records with a usable id, numbered into pages of PER_PAGE in record order."""
    usable = records.where(text.utrim(F.coalesce(F.col("id"), F.lit(""))) != "")
    n = F.row_number().over(Window.orderBy("record_id")) - 1
    return usable.withColumn("_n", n).withColumns(
        {"_page": (F.col("_n") / PER_PAGE).cast("long"), "_pos": (F.col("_n") % PER_PAGE).cast("int")}
    )


def _pages(rendered, source):
    """One landed page per _page from rendered (_page, _pos, fragment) rows, in _pos order."""
    grouped = rendered.groupBy("_page").agg(F.sort_array(F.collect_list(F.struct("_pos", "_frag"))).alias("_parts"))
    return grouped.select(
        (F.col("_page") + 1).alias("page_id"),
        F.lit(1).cast("long").alias("run_id"),
        F.lit(source).alias("source"),
        F.lit("round trip").alias("query"),
        F.lit(1).alias("page_no"),
        F.lit(200).alias("http_status"),
        F.array_join(F.transform("_parts", lambda p: p.getField("_frag")), "\n").alias("_inner"),
        F.lit("2026-03-01 00:00:00").cast("timestamp").alias("fetched_at"),
        F.lit("2026-03-01 00:00:05").cast("timestamp").alias("landed_at"),
    )


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_who_grid_round_trip(spark, data_dir, folder_name):
    recs = _numbered(tables.trial_records(spark, os.path.join(data_dir, folder_name)))
    row = F.concat(F.lit("<tr>"), _cell(F.col("status")), F.lit("<td></td>"), _cell(F.col("id")), F.lit("<td></td>"),
                   _cell(F.col("title")), _cell(F.date_format("start_date", "yyyy-MM-dd")), F.lit("<td>x</td></tr>"))
    pages = _pages(recs.select("_page", "_pos", row.alias("_frag")), "WHO_ICTRP").select(
        *[c for c in LANDED_PAGES.fieldNames() if c != "body"],
        F.concat(F.lit("<html><body><table id='GridView1'><tr><th>s</th></tr>"), F.col("_inner"),
                 F.lit("</table></body></html>")).alias("body"),
    ).select(*LANDED_PAGES.fieldNames())
    got = who.who_grid_trials(pages).select("page_id", "pos", "id", "title", "status", "start_date", "source_url")
    want = recs.select(
        (F.col("_page") + 1).alias("page_id"), F.col("_pos").alias("pos"), _trimmed(F.col("id")).alias("id"),
        _trimmed(F.col("title")).alias("title"), vocab.normalise_status(F.col("status")).alias("status"),
        F.col("start_date"), urls.who_url(_trimmed(F.col("id"))).alias("source_url"),
    )
    assert_same_rows(spark_rows(got), spark_rows(want))


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_xml_export_round_trip(spark, data_dir, folder_name):
    recs = _numbered(tables.trial_records(spark, os.path.join(data_dir, folder_name)))
    trial = F.concat(
        F.lit("<trial><main>"), _element("trial_id", F.col("id")), _element("public_title", F.col("title")),
        _element("primary_sponsor", F.col("sponsor")), _element("recruitment_status", F.col("status")), _element("phase", F.col("phase")),
        _element("date_enrolment", F.date_format("start_date", "yyyy-MM-dd")), _element("url", F.col("source_url")),
        F.lit("</main><countries>"), _elements("country2", F.col("countries")), F.lit("</countries>"),
        F.lit("<health_condition_keyword>"), _elements("hc_keyword", F.col("conditions")),
        F.lit("</health_condition_keyword></trial>"),
    )
    pages = _pages(recs.select("_page", "_pos", trial.alias("_frag")), "ISRCTN").select(
        *[c for c in LANDED_PAGES.fieldNames() if c != "body"],
        F.concat(F.lit("<trials>"), F.col("_inner"), F.lit("</trials>")).alias("body"),
    ).select(*LANDED_PAGES.fieldNames())
    got = isrctn.xml_trials(pages).select("page_id", "pos", "id", "title", "sponsor", "status", "phase",
                                          "start_date", "countries", "conditions", "source_url")
    url = F.coalesce(F.col("source_url"), F.lit(""))
    want = recs.select(
        (F.col("_page") + 1).alias("page_id"), F.col("_pos").alias("pos"), _trimmed(F.col("id")).alias("id"),
        _trimmed(F.col("title")).alias("title"), _trimmed(F.col("sponsor")).alias("sponsor"),
        vocab.normalise_status(F.col("status")).alias("status"), vocab.normalise_phase(F.col("phase")).alias("phase"),
        dates.parse_dates(F.date_format("start_date", "yyyy-MM-dd")).alias("start_date"),
        clean_array(F.col("countries")).alias("countries"),
        clean_array(F.col("conditions"), markup=True).alias("conditions"),
        F.when(url == "", urls.isrctn_url(_trimmed(F.col("id")))).otherwise(text.utrim(url)).alias("source_url"),
    )
    assert_same_rows(spark_rows(got), spark_rows(want))

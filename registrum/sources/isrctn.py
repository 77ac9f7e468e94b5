"""ISRCTN XML exports: one trial record per <trial> element.

Parsed natively with ``from_xml`` and an explicit schema, so values stay text
(``<phase>2</phase>`` is not turned into a number) and surrounding spaces are kept
for the fallback rules, which test emptiness before trimming.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.arrays import clean_array, split_clean
from ..functions.dates import parse_dates
from ..functions.text import blank_if_null, utrim
from ..functions.urls import isrctn_url
from ..functions.vocab import normalise_phase, normalise_status
from ..schemas import EXTRACTED_COLUMNS
from .pages import parse_xml_export, triage_label


def parsed_exports(pages: DataFrame, carry=("page_id", "source", "fetched_at"), rules: Column | None = None) -> DataFrame:
    """``carry`` columns, the triage label and the parsed trial list of XML export pages.

    Each export is parsed once; the same parse decides the label (malformed XML,
    wrong root) and yields the trials. ``rules`` names the registry whose page layout a
    page has; by default that is its source.
    """
    layout = F.col("source") if rules is None else rules
    body = blank_if_null(F.col("body"))
    parsed = F.when(F.col("http_status") == 200, parse_xml_export(body))
    staged = pages.where(layout == "ISRCTN").select(
        *carry, F.col("http_status").alias("_status"), body.alias("_body"), parsed.alias("_x")
    )
    label = triage_label(F.lit("ISRCTN"), F.col("_status"), F.col("_body"), F.col("_x"))
    return staged.select(*carry, label.alias("label"), F.col("_x").getField("trial").alias("trials"))


def elements_from_parsed(parsed: DataFrame) -> DataFrame:
    """page_id, source, fetched_at, pos and the <trial> struct of each ok export."""
    ok = parsed.where(F.col("label") == "ok")
    return ok.select("page_id", "source", "fetched_at", F.posexplode(F.col("trials")).alias("pos", "t"))


def xml_elements(pages: DataFrame) -> DataFrame:
    """page_id, fetched_at, pos and the <trial> struct of ok ISRCTN pages."""
    return elements_from_parsed(parsed_exports(pages.where(F.col("http_status") == 200)))


def _main(name: str) -> Column:
    return F.col("t").getField("main").getField(name)


def fallback_columns(trial_url: Callable[[Column], Column] = isrctn_url) -> dict[str, Column]:
    """Title, URL, conditions and date text with the export's fallbacks.

    ``trial_url`` builds the address of a trial without one from its id.
    """
    tid = utrim(blank_if_null(_main("trial_id")))
    public = utrim(blank_if_null(_main("public_title")))
    url = blank_if_null(_main("url"))
    keywords = clean_array(F.col("t").getField("health_condition_keyword").getField("hc_keyword"), markup=True)
    freetext = blank_if_null(_main("hc_freetext"))
    enrolment = blank_if_null(_main("date_enrolment"))
    return {
        "id": tid,
        "title": F.when(public != "", public).otherwise(utrim(blank_if_null(_main("scientific_title")))),
        "source_url": F.when(url == "", trial_url(tid)).otherwise(utrim(url)),
        "conditions": F.when((F.size(keywords) == 0) & (freetext != ""), split_clean(freetext, ";")).otherwise(
            keywords
        ),
        "date_text": F.when(enrolment != "", enrolment).otherwise(blank_if_null(_main("date_registration"))),
    }


def field_fallbacks(pages: DataFrame) -> DataFrame:
    cols = fallback_columns()
    return (
        xml_elements(pages)
        .select("page_id", F.col("pos").cast("int").alias("pos"), *[c.alias(n) for n, c in cols.items()])
        .where(F.col("id") != "")
    )


def freetext_parts(pages: DataFrame, sep: str = ";") -> DataFrame:
    """page_id, pos and hc_freetext split on ``sep`` and cleaned, per trial element."""
    return xml_elements(pages).select(
        "page_id", F.col("pos").cast("int").alias("pos"), split_clean(_main("hc_freetext"), sep).alias("parts")
    )


def xml_trials(pages: DataFrame) -> DataFrame:
    return trials_from_elements(xml_elements(pages))


def trials_from_elements(elements: DataFrame, trial_url: Callable[[Column], Column] = isrctn_url) -> DataFrame:
    """One trial record per <trial> element with a non-empty id."""
    cols = fallback_columns(trial_url)
    t = F.col("t")
    staged = elements.select("page_id", "source", "pos", "fetched_at", "t", *[c.alias(n) for n, c in cols.items()])
    return (
        staged.where(F.col("id") != "")
        .select(
            "page_id",
            F.col("pos").cast("int").alias("pos"),
            "id",
            "source",
            "title",
            normalise_status(_main("recruitment_status")).alias("status"),
            normalise_phase(_main("phase")).alias("phase"),
            utrim(blank_if_null(_main("primary_sponsor"))).alias("sponsor"),
            parse_dates(F.col("date_text")).alias("start_date"),
            F.lit(None).cast("date").alias("end_date"),
            "conditions",
            clean_array(t.getField("intervention_keyword").getField("i_keyword"), markup=True).alias("interventions"),
            clean_array(t.getField("countries").getField("country2"), markup=True).alias("countries"),
            "source_url",
            F.col("fetched_at").alias("ingested_at"),
        )
        .select(*EXTRACTED_COLUMNS)
    )

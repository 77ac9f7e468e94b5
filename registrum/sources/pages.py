"""Landed pages: scanning, re-landed copies, triage and next-page links.

``landed_pages`` holds one row per HTTP response. Bodies are the bulk of the
bytes, so every page-level decision here is made on slim columns and bodies are
never shuffled except where a query returns them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import blank_if_null, utrim
from pyspark.sql.types import StringType, StructField, StructType

from ..schemas import LANDED_PAGES, XML_EXPORT

FETCH_KEY = ["run_id", "source", "query", "page_no"]
LANDED_PAGE_COLUMNS = [f.name for f in LANDED_PAGES.fields]
CHAIN_KEY = ["run_id", "source", "query"]
_XML_WITH_CORRUPT = StructType(XML_EXPORT.fields + [StructField("_corrupt", StringType())])
XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}


def scan_landed_pages(
    pages: DataFrame, sources: Sequence[str] | None = None, queries: Sequence[str] | None = None
) -> DataFrame:
    """Rows whose source and query are in the given lists (exact; NULL never matches).

    The conditions are plain ``IN`` filters on top-level columns, so they reach
    the Parquet scan as pushed filters.
    """
    cond = F.lit(True)
    if sources is not None:
        cond = cond & F.col("source").isin(list(sources))
    else:
        cond = cond & F.col("source").isNotNull()
    if queries is not None:
        cond = cond & F.col("query").isin(list(queries))
    else:
        cond = cond & F.col("query").isNotNull()
    return pages.where(cond)


def dedupe_relanded_pages(pages: DataFrame) -> DataFrame:
    """One whole row per (run_id, source, query, page_no): the lowest page_id.

    The later landings are found on the key columns and taken out by their page_id,
    which is unique, so the bodies need not be shuffled.
    """
    keys = pages.select("page_id", F.min("page_id").over(Window.partitionBy(*FETCH_KEY)).alias("_first"))
    later = keys.where(F.col("page_id") > F.col("_first")).select("page_id")
    return pages.join(later, "page_id", "left_anti").select(*pages.columns)


def first_landings(pages: DataFrame) -> DataFrame:
    """Slim (page_id) of the first landing of each fetch, from key columns only."""
    return pages.groupBy(*FETCH_KEY).agg(F.min("page_id").alias("page_id"))


def xml_root_ok(body: Column) -> Column:
    """The document is one <trials> element; around it stand only blanks, comments and instructions."""
    misc = r"\s*((<!--.*?-->|<\?.*?\?>)\s*)*"
    head = rf"(?s)^\x{{FEFF}}?{misc}<trials(\s[^>]*)?"
    empty = body.rlike(rf"{head}/>{misc}$")
    after = F.get(F.split(body, r"</trials\s*>", 2), F.lit(1))  # what follows the first end of a root
    return empty | (body.rlike(f"{head}>") & F.coalesce(after.rlike(f"(?s)^{misc}$"), F.lit(False)))


def parse_xml_export(body: Column) -> Column:
    """The export as a struct with the trial list, plus the corrupt-record column."""
    return F.from_xml(body, _XML_WITH_CORRUPT, XML_OPTIONS)


def triage_label(source: Column, http_status: Column, body: Column, parsed_xml: Column | None = None) -> Column:
    """'ok' or the rejection reason of one landed page; the first rule wins."""
    text = blank_if_null(body)
    head = F.substring(utrim(text), 1, 300)
    xml = parsed_xml if parsed_xml is not None else parse_xml_export(text)
    isrctn = (
        F.when(head.contains("<html") | head.contains("<!DOCTYPE"), F.lit("html_not_xml"))
        .when(~xml_root_ok(text) | xml.getField("_corrupt").isNotNull(), F.lit("bad_xml"))
        .otherwise(F.lit("ok"))
    )
    who = (
        F.when(text.contains("No records found"), F.lit("no_records"))
        .when(~text.contains("GridView1"), F.lit("no_grid"))
        .otherwise(F.lit("ok"))
    )
    return (
        F.when(http_status != 200, F.lit("http_error"))
        .when(source == "ISRCTN", isrctn)
        .when(source == "WHO_ICTRP", who)
        .otherwise(F.lit("ok"))
    )


def page_triage(pages: DataFrame) -> DataFrame:
    """page_id, source and label of every landed page.

    The XML check parses only ISRCTN pages with status 200; the rest never reach
    the parser.
    """
    body = blank_if_null(F.col("body"))
    needs_xml = (F.col("source") == "ISRCTN") & (F.col("http_status") == 200)
    parsed = F.when(needs_xml, parse_xml_export(body))
    return pages.select(
        "page_id", "source", triage_label(F.col("source"), F.col("http_status"), body, parsed).alias("label")
    )


def quarantine(triaged: DataFrame) -> DataFrame:
    """The rejected pages, with their label."""
    return triaged.where(F.col("label") != "ok").select("page_id", "label")


def who_has_next(body: Column, page_no: Column) -> Column:
    """The body names the next page as 'Page$N' in single quotes or in &#39; quotes."""
    n = (page_no + 1).cast("string")
    plain = F.concat(F.lit("'Page$"), n, F.lit("'"))
    escaped = F.concat(F.lit("&#39;Page$"), n, F.lit("&#39;"))
    text = blank_if_null(body)
    return (F.instr(text, plain) > 0) | (F.instr(text, escaped) > 0)


def euctr_has_next(links: Column) -> Column:
    """Some link has 'page=' in its href and text starting 'Next' or equal to '>' or '»'."""
    return F.coalesce(
        F.exists(
            links,
            lambda a: a.getField("href").contains("page=")
            & (
                utrim(a.getField("text")).startswith("Next")
                | utrim(a.getField("text")).isin(">", "»")
            ),
        ),
        F.lit(False),
    )



RAW_PAGE_NAME = r"page-([0-9]+)\.[A-Za-z]+$"


def read_raw_pages(spark, root: str) -> DataFrame:
    """Landed pages from raw response files, in the landed-page schema.

    Files lie under ``root`` as ``source=<S>/run_id=<R>/query=<Q>/page-<n>.<ext>``
    (``.html`` or ``.xml``), one HTTP response body per file. Partition discovery
    turns the folder names into columns, and filters on them prune folders before
    any file is read. Each file is one row (``wholetext``); page_id is a 64-bit
    hash of the file path, http_status is 200 (only successful responses are
    kept as files), and fetched_at and landed_at are the file's modification
    time.
    """
    raw = (
        spark.read.option("basePath", root).text(
            f"{root.rstrip('/')}/source=*/run_id=*/query=*/page-*", wholetext=True
        )
    )
    path = F.col("_metadata.file_path")
    modified = F.col("_metadata.file_modification_time")
    return raw.select(
        F.xxhash64(path).alias("page_id"),
        F.col("run_id").cast("bigint").alias("run_id"),
        F.col("source").cast("string").alias("source"),
        F.col("query").cast("string").alias("query"),
        F.regexp_extract(F.col("_metadata.file_name"), RAW_PAGE_NAME, 1).cast("int").alias("page_no"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("body"),
        modified.alias("fetched_at"),
        modified.alias("landed_at"),
    )

# ---------------------------------------------------------------- expected results as DuckDB SQL

SELECTED_PAGES_SQL = "SELECT * FROM landed_pages WHERE source IS NOT NULL AND query IS NOT NULL"

FIRST_LANDINGS_SQL = (
    "SELECT * EXCLUDE (_r) FROM (SELECT *, row_number() OVER (PARTITION BY run_id, source, query, page_no "
    "ORDER BY page_id) AS _r FROM landed_pages) WHERE _r = 1"
)

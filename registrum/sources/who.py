"""WHO search-portal pages: one trial record per seven-cell row of the result grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_grid_dates
from ..functions.text import utrim
from ..functions.urls import who_url
from ..functions.vocab import normalise_status
from ..schemas import EXTRACTED_COLUMNS
from .pages import triage_label
from .parse import parse_result_pages

# Zero-based grid cells holding the fields.
STATUS_CELL, ID_CELL, TITLE_CELL, DATE_CELL = 0, 2, 4, 5


def ok_who_pages(pages: DataFrame) -> DataFrame:
    return pages.where((F.col("source") == "WHO_ICTRP") & (F.col("http_status") == 200)).where(
        triage_label(F.col("source"), F.col("http_status"), F.col("body")) == "ok"
    )


def grid_rows(pages: DataFrame) -> DataFrame:
    """page_id, source, fetched_at, pos and the trimmed status, id, title and date texts."""
    return rows_from_parsed(parse_result_pages(ok_who_pages(pages)))


def rows_from_parsed(parsed: DataFrame) -> DataFrame:
    parsed = parsed.select("page_id", "source", "fetched_at", F.inline("grid"))

    def cell(i):
        return utrim(F.get(F.col("cells"), i))

    return parsed.select(
        "page_id",
        "source",
        "fetched_at",
        F.col("pos").cast("int").alias("pos"),
        cell(STATUS_CELL).alias("status_text"),
        cell(ID_CELL).alias("id"),
        cell(TITLE_CELL).alias("title"),
        cell(DATE_CELL).alias("date_text"),
    )


def who_grid_trials(pages: DataFrame) -> DataFrame:
    return trials_from_rows(grid_rows(pages))


def who_trials_from_grid(parsed: DataFrame) -> DataFrame:
    """Trial rows from an existing parse of ok WHO pages."""
    return trials_from_rows(rows_from_parsed(parsed))


def trials_from_rows(rows: DataFrame) -> DataFrame:
    empty = F.array().cast("array<string>")
    rows = rows.where(F.col("id") != "")
    return rows.select(
        "page_id",
        "pos",
        "id",
        "source",
        "title",
        normalise_status(F.col("status_text")).alias("status"),
        F.lit("").alias("phase"),
        F.lit("").alias("sponsor"),
        parse_grid_dates(F.col("date_text")).alias("start_date"),
        F.lit(None).cast("date").alias("end_date"),
        empty.alias("conditions"),
        empty.alias("interventions"),
        empty.alias("countries"),
        who_url(F.col("id")).alias("source_url"),
        F.col("fetched_at").alias("ingested_at"),
    ).select(*EXTRACTED_COLUMNS)

"""EUCTR search pages: result blocks and one trial record per block.

Blocks come from the page parse (one row per page holding an array of blocks).
Keeping the first block of each id per page is done on that array with
higher-order functions, so it needs no shuffle; every field is then a native
regular expression over the block text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import euctr as rules
from ..functions.dates import parse_dates
from ..functions.ids import extract_registry_id
from ..functions.lookups import lookup, lookup_or_keep, map_literal, read_two_way
from ..functions.staging import with_columns_once
from ..functions.urls import euctr_url
from ..functions.vocab import normalise_phase
from ..schemas import EXTRACTED_COLUMNS
from .pages import triage_label
from .parse import parse_result_pages

LABEL_COLUMNS = {
    "full_title": "Full Title",
    "sponsor_name": "Sponsor Name",
    "start_date_text": "Start Date",
    "medical_condition": "Medical condition",
    "population_age": "Population Age",
    "gender": "Gender",
    "phase_text": "Phase",
}


def ok_euctr_pages(pages: DataFrame) -> DataFrame:
    """EUCTR pages labelled ok (status 200), with the columns extraction needs."""
    return pages.where((F.col("source") == "EUCTR") & (F.col("http_status") == 200)).where(
        triage_label(F.col("source"), F.col("http_status"), F.col("body")) == "ok"
    )


def with_block_ids(blocks: Column) -> Column:
    """Each parsed block with its EudraCT id (from the link for tier 3, else the
    text; NULL when there is none). The text stays as parsed: text nodes joined
    with no separator."""
    return F.transform(
        blocks,
        lambda b: F.struct(
            b.getField("tier").alias("tier"),
            b.getField("pos").alias("pos"),
            extract_registry_id(
                F.when(b.getField("tier") == 3, b.getField("href")).otherwise(b.getField("text"))
            ).alias("id"),
            b.getField("text").alias("text"),
        ),
    )


def first_per_id(blocks: Column) -> Column:
    """Keep the first block of each id (exact compare) in an array ordered by pos."""
    ids = F.transform(blocks, lambda b: b.getField("id"))
    return F.filter(blocks, lambda b, i: F.array_position(ids, b.getField("id")) == i + 1)


def parsed_euctr(pages: DataFrame) -> DataFrame:
    """page_id, source, fetched_at, page_no, blocks (with ids) and links of ok EUCTR pages."""
    return parse_result_pages(ok_euctr_pages(pages)).select(
        "page_id", "source", "fetched_at", "page_no", with_block_ids(F.col("blocks")).alias("blocks"), "links"
    )


def euctr_record_blocks(pages: DataFrame) -> DataFrame:
    """page_id, tier, pos, id, text of every block of the chosen tier."""
    return parsed_euctr(pages).select("page_id", F.inline("blocks")).select("page_id", "tier", "pos", "id", "text")


def first_per_page(pages: DataFrame) -> DataFrame:
    """The first block (smallest pos) of each id within each page."""
    return (
        parsed_euctr(pages)
        .select("page_id", F.inline(first_per_id(F.col("blocks"))))
        .select("page_id", "tier", "pos", "id", "text")
    )


def labelled_fields(text: Column) -> dict[str, Column]:
    return {name: rules.extract_label(text, label) for name, label in LABEL_COLUMNS.items()}


def block_trials(blocks: DataFrame, country_codes: DataFrame) -> DataFrame:
    """One trial record per block row (page_id, source, pos, id, text, fetched_at)."""
    by_code, by_name = read_two_way(country_codes, "code", "name")
    code_to_name, name_to_code = map_literal(by_code), map_literal(by_name)
    # Each regex over the block text runs once; later steps read the stored values.
    fields = dict(labelled_fields(F.col("text")))
    fields["_segment"] = rules.protocol_segment(F.col("text"))
    fields["_raw_code"] = rules.raw_protocol_code(F.col("text"))
    staged = with_columns_once(blocks.select("page_id", "source", "pos", "id", "fetched_at", "text"), fields)
    codes, statuses = rules.protocol_pairs(F.col("_segment"))
    staged = with_columns_once(staged, {"_codes": codes, "_statuses": statuses})
    countries = F.transform(F.col("_codes"), lambda c: lookup_or_keep(code_to_name, c))
    staged = staged.withColumn("countries", countries)
    first = F.when(F.size("countries") > 0, F.element_at("countries", 1))
    # The first country's code, or the first code of the protocol line where the
    # block names no country or an unknown one.
    code = F.coalesce(lookup(name_to_code, first), F.col("_raw_code"))
    phase_raw = F.when(F.col("phase_text") != "", F.col("phase_text")).otherwise(
        rules.phase_from_title(F.col("full_title"))
    )
    empty = F.array().cast("array<string>")
    return staged.select(
        F.col("page_id"),
        F.col("pos").cast("int").alias("pos"),
        F.col("id"),
        F.col("source"),
        F.col("full_title").alias("title"),
        rules.majority_status(F.col("_statuses")).alias("status"),
        normalise_phase(phase_raw).alias("phase"),
        F.col("sponsor_name").alias("sponsor"),
        parse_dates(F.col("start_date_text")).alias("start_date"),
        F.lit(None).cast("date").alias("end_date"),
        F.when(F.col("medical_condition") != "", F.array(F.col("medical_condition"))).otherwise(empty).alias("conditions"),
        rules.eligibility_tags(F.col("population_age"), F.col("gender")).alias("interventions"),
        F.col("countries"),
        euctr_url(F.col("id"), code).alias("source_url"),
        F.col("fetched_at").alias("ingested_at"),
    ).select(*EXTRACTED_COLUMNS)


def kept_blocks(pages: DataFrame) -> DataFrame:
    """Blocks kept per page with their page's fetch time."""
    return parsed_euctr(pages).select("page_id", "source", "fetched_at", F.inline(first_per_id(F.col("blocks"))))


def euctr_trials(pages: DataFrame, country_codes: DataFrame) -> DataFrame:
    return block_trials(kept_blocks(pages), country_codes)

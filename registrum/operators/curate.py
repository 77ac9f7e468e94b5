"""Cleaning and priority dedupe of trial records.

The chain is clean -> drop blank ids -> default title -> keep one record per
normalised id. It is narrow up to the dedupe, which is one shuffle on the dedupe
key. The dedupe is written as ``row_number() == 1`` so Spark plans it with a
partial group limit before the exchange: each map task forwards at most one row
per key, which keeps a hot trial id (a large share of all rows) from landing
whole on a single reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.arrays import clean_array
from ..functions.ids import normalise_id
from ..functions.lookups import lookup, map_literal, read_pairs
from ..functions.text import blank_if_null, utrim
from ..functions.vocab import normalise_phase, normalise_status
from .. import sql_fragments as _sql
from ..schemas import ARRAY_COLUMNS, RECORD_COLUMNS

TITLE_PLACEHOLDER = "Title unavailable"
TRIMMED_COLUMNS = ["id", "title", "sponsor", "source", "source_url"]


def clean_trials(df: DataFrame, status_rule=normalise_status, phase_rule=normalise_phase) -> DataFrame:
    """Trim text fields, normalise status and phase once, clean the keyword lists.

    One row per input row; other columns are unchanged. ``status_rule`` and
    ``phase_rule`` map a raw column to the vocabulary; pass
    ``vocab.normalise_status_corrected`` and ``vocab.normalise_phase_corrected``
    for the corrected rules.
    """
    changes = {c: utrim(blank_if_null(F.col(c))) for c in TRIMMED_COLUMNS}
    changes["status"] = status_rule(F.col("status"))
    changes["phase"] = phase_rule(F.col("phase"))
    for c in ARRAY_COLUMNS:
        changes[c] = clean_array(F.col(c))
    return df.withColumns(changes)


def drop_blank_ids(df: DataFrame) -> DataFrame:
    """Drop rows whose id is NULL or only white space."""
    return df.where(utrim(F.col("id")) != "")


def default_title(df: DataFrame) -> DataFrame:
    """Trim the title and give blank or NULL ones a fixed placeholder."""
    title = utrim(blank_if_null(F.col("title")))
    return df.withColumn("title", F.when(title == "", F.lit(TITLE_PLACEHOLDER)).otherwise(title))


def priority_column(priorities: DataFrame, source: Column) -> Column:
    """Priority of ``source`` (trimmed, exact match). Unlisted or NULL sources rank
    after every listed one."""
    pairs = read_pairs(priorities, "source", "priority")
    last = (max(pairs.values()) + 1) if pairs else 1
    return F.coalesce(
        lookup(map_literal(pairs, "string", "int"), utrim(source)), F.lit(last)
    ).cast("int")


def source_priority(df: DataFrame, priorities: DataFrame) -> DataFrame:
    return df.withColumn("priority", priority_column(priorities, F.col("source")))


def first_seen_order(columns: Sequence[str] = ("ingested_at", "page_no", "pos", "record_id")) -> list[Column]:
    """First seen = smallest (ingested_at with NULL last, then the rest ascending)."""
    return [F.col(columns[0]).asc_nulls_last()] + [F.col(c).asc() for c in columns[1:]]


def keep_best(df: DataFrame, key: Column | str, order: list[Column]) -> DataFrame:
    """One row per key: the first by ``order``. Planned with a partial group limit."""
    key_col = F.col(key) if isinstance(key, str) else key
    w = Window.partitionBy(key_col).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def priority_dedupe(df: DataFrame, priorities: DataFrame, order_columns=None) -> DataFrame:
    """Winner per normalised id (no trimming): best priority, then first seen.

    Returns dedupe_key, record_id, id and source of each winner.
    """
    order_columns = order_columns or ("ingested_at", "page_no", "pos", "record_id")
    ranked = (
        df.where(F.col("id").isNotNull())
        .withColumn("dedupe_key", normalise_id(F.col("id")))
        .withColumn("_priority", priority_column(priorities, F.col("source")))
    )
    best = keep_best(ranked, "dedupe_key", [F.col("_priority").asc()] + first_seen_order(order_columns))
    return best.select("dedupe_key", "record_id", "id", "source")


def clean_for_dedupe(df: DataFrame, **rules) -> DataFrame:
    """clean_trials, drop rows whose cleaned id is '', default the title."""
    cleaned = clean_trials(df, **rules)
    kept = cleaned.where(F.col("id") != "")
    return kept.withColumn(
        "title", F.when(F.col("title") == "", F.lit(TITLE_PLACEHOLDER)).otherwise(F.col("title"))
    )


def transform_trials(
    df: DataFrame,
    priorities: DataFrame,
    order_columns: Sequence[str] = ("ingested_at", "page_no", "pos", "record_id"),
    keep: Sequence[str] = ("record_id",),
    **rules,
) -> DataFrame:
    """Clean, drop blank ids, default titles, keep one whole record per normalised id.

    The winner has the best source priority, then is first seen by
    ``order_columns``; it keeps its own id spelling and takes nothing from the rows
    it beat. Returns ``keep`` columns plus the 13 trial columns. ``rules`` passes
    ``status_rule`` and ``phase_rule`` on to :func:`clean_trials`.
    """
    prepared = clean_for_dedupe(df, **rules).withColumn(
        "_priority", priority_column(priorities, F.col("source"))
    )
    best = keep_best(
        prepared,
        normalise_id(F.col("id")),
        [F.col("_priority").asc()] + first_seen_order(order_columns),
    )
    return best.select(*keep, *RECORD_COLUMNS)


def stage_counts(df: DataFrame) -> DataFrame:
    """Rows per source as written, then raw, cleaned and deduplicated totals.

    'cleaned' counts rows whose cleaned id is not ''; 'deduplicated' counts the
    distinct dedupe keys among them, which equals the rows transform_trials keeps.
    """
    per_source = df.groupBy("source").agg(F.count(F.lit(1)).alias("rows")).select(
        F.concat(F.lit("raw:"), blank_if_null(F.col("source"))).alias("stage"), "rows"
    )
    cleaned_id = utrim(blank_if_null(F.col("id")))
    totals = df.select(cleaned_id.alias("cid")).agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(F.col("cid") != "").alias("cleaned"),
        F.count_distinct(F.when(F.col("cid") != "", normalise_id(F.col("cid")))).alias("deduplicated"),
    )
    totals = totals.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(n).alias("stage"), F.col(n).cast("bigint").alias("rows"))
                    for n in ("raw", "cleaned", "deduplicated")
                ]
            )
        )
    )
    return per_source.select("stage", F.col("rows").cast("bigint")).unionByName(totals)


# ---------------------------------------------------------------- expected results as DuckDB SQL

CLEANED_RECORDS_SQL = _sql.cleaned_records()

RECORDS_WITH_IDS_SQL = f"SELECT record_id, id FROM trial_records WHERE {_sql.utrim('id')} <> ''"

DEFAULTED_TITLES_SQL = (
    f"SELECT record_id, CASE WHEN t = '' THEN 'Title unavailable' ELSE t END AS title "
    f"FROM (SELECT record_id, {_sql.utrim(_sql.blank('title'))} AS t FROM trial_records)"
)

RECORD_PRIORITIES_SQL = (
    f"SELECT record_id, source, CAST({_sql.priority(_sql.utrim('r.source'))} AS INTEGER) AS priority "
    f"FROM trial_records r"
)

DEDUPE_WINNERS_SQL = (
    f"SELECT dedupe_key, record_id, id, source FROM ("
    f"SELECT *, row_number() OVER (PARTITION BY dedupe_key "
    f"ORDER BY _prio, ingested_at NULLS LAST, page_no, pos, record_id) AS _r FROM ("
    f"SELECT r.*, {_sql.normalise_id('r.id')} AS dedupe_key, {_sql.priority(_sql.utrim('r.source'))} AS _prio "
    f"FROM trial_records r WHERE r.id IS NOT NULL)) WHERE _r = 1"
)

CURATED_BATCH_SQL = f"SELECT record_id, {_sql.RECORD_COLUMNS_SQL} FROM ({_sql.curated_batch()})"

STAGE_ROW_COUNTS_SQL = (
    "SELECT 'raw:' || coalesce(source, '') AS stage, count(*) AS rows FROM trial_records GROUP BY source "
    "UNION ALL SELECT 'raw', count(*) FROM trial_records "
    f"UNION ALL SELECT 'cleaned', count(*) FROM trial_records WHERE {_sql.utrim(_sql.blank('id'))} <> '' "
    f"UNION ALL SELECT 'deduplicated', count(*) FROM ({_sql.curated_batch()})"
)

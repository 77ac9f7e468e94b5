"""Estimates over trial records: distinct trials and frequent condition keywords.

Distinct keys use mergeable theta sketches: each task builds a sketch per source,
sketches are merged per source and then across sources, so no key is shuffled.
A theta sketch holds every hash while it has fewer than its nominal entries, so
small counts are exact; above that its relative error is about 1/sqrt(entries).

Frequent conditions come from Spark's frequent-items sketch, which is merged across
tasks and has a stated error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ids import normalise_id
from ..functions.text import blank_if_null, utrim

# 2^12 = 4096 nominal entries: exact below 4096 distinct keys, ~1.6% error above.
THETA_LG_ENTRIES = 12
# Items a sketch follows; its error is below 3.5 / TRACKED_ITEMS of all occurrences.
TRACKED_ITEMS = 10_000


def distinct_trial_keys(records: DataFrame, lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """source and distinct_keys per source, plus one row with source 'ALL'."""
    keyed = records.select(
        "source", normalise_id(utrim(blank_if_null(F.col("id")))).alias("key")
    ).where(F.col("key") != "")
    per_source = keyed.groupBy("source").agg(F.theta_sketch_agg("key", lg_entries).alias("sketch"))
    overall = per_source.agg(F.theta_union_agg("sketch", lg_entries).alias("sketch")).select(
        F.lit("ALL").alias("source"), "sketch"
    )
    return per_source.unionByName(overall).select(
        "source", F.theta_sketch_estimate("sketch").cast("bigint").alias("distinct_keys")
    )


def condition_occurrences(records: DataFrame) -> DataFrame:
    """Every condition element, trimmed and lower-cased; empty and NULL skipped."""
    return records.select(
        F.explode(F.transform(F.col("conditions"), lambda c: F.lower(utrim(c)))).alias("condition")
    ).where(F.col("condition").isNotNull() & (F.col("condition") != ""))


def top_conditions(records: DataFrame, k: int = 20, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """The ``k`` most frequent conditions with their estimated counts.

    A count is off by less than 3.5 / ``tracked`` of all occurrences, and exact while
    there are fewer distinct conditions than about ``tracked``.
    """
    top = condition_occurrences(records).agg(F.expr(f"approx_top_k(condition, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("condition"), F.col("count").alias("est_count"))

"""Summaries of a run's curated output and a short preview."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import sql_fragments as _sql

PREVIEW_ROWS = 25


def run_summary(curated: DataFrame) -> DataFrame:
    """Trials by source, by status and in total; no source-by-status cross-tab.

    One grouping-sets aggregate: a single scan with map-side partial counts.
    """
    grouped = curated.groupingSets([["source"], ["status"], []], "source", "status").agg(
        F.count(F.lit(1)).alias("trials"), F.grouping_id().alias("_gid")
    )
    # grouping_id bits: source is the high bit, status the low bit (1 = aggregated away)
    dimension = (
        F.when(F.col("_gid") == 1, F.lit("source"))
        .when(F.col("_gid") == 2, F.lit("status"))
        .otherwise(F.lit("total"))
    )
    value = (
        F.when(F.col("_gid") == 1, F.col("source"))
        .when(F.col("_gid") == 2, F.col("status"))
        .otherwise(F.lit(""))
    )
    counted = grouped.select(dimension.alias("dimension"), value.alias("value"), F.col("trials").cast("bigint"))
    # An empty batch has no groups at all, but still a total of 0.
    none = curated.sparkSession.range(1).select(F.lit("total").alias("dimension"), F.lit("").alias("value"), F.lit(0).cast("bigint").alias("trials"))
    return counted.unionByName(none).groupBy("dimension", "value").agg(F.sum("trials").alias("trials"))


def cut(col: Column, k: int) -> Column:
    """Text longer than ``k`` characters becomes its first k-3 characters plus '...'."""
    return F.when(F.length(col) > k, F.concat(F.substring(col, 1, k - 3), F.lit("..."))).otherwise(col)


def preview_trials(curated: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """First ``n`` rows by (source, id) as short display rows.

    A top-n report: Spark plans it as TakeOrderedAndProject, a per-task top-n then
    one merge of at most n rows per task.
    """
    return (
        curated.orderBy("source", "id")
        .limit(n)
        .select(
            "source",
            "id",
            "status",
            "phase",
            cut(F.col("title"), 64).alias("title"),
            cut(F.col("sponsor"), 60).alias("sponsor"),
            F.array_join(F.col("countries"), ", ").alias("countries"),
            cut(F.array_join(F.col("conditions"), "; "), 64).alias("conditions"),
        )
    )


# ---------------------------------------------------------------- expected results as DuckDB SQL


def _cut_sql(x: str, k: int) -> str:
    return f"CASE WHEN length({x}) > {k} THEN substring({x}, 1, {k - 3}) || '...' ELSE {x} END"


_JOINED_CONDITIONS_SQL = "array_to_string(conditions, '; ')"

RUN_SUMMARY_SQL = (
    f"WITH t AS ({_sql.curated_batch()}) "
    "SELECT 'source' AS dimension, source AS value, count(*) AS trials FROM t GROUP BY source "
    "UNION ALL SELECT 'status', status, count(*) FROM t GROUP BY status "
    "UNION ALL SELECT 'total', '', count(*) FROM t"
)

PREVIEW_ROWS_SQL = (
    f"SELECT source, id, status, phase, {_cut_sql('title', 64)} AS title, {_cut_sql('sponsor', 60)} AS sponsor, "
    f"array_to_string(countries, ', ') AS countries, {_cut_sql(_JOINED_CONDITIONS_SQL, 64)} AS conditions "
    f"FROM ({_sql.curated_batch()}) ORDER BY source, id LIMIT {PREVIEW_ROWS}"
)

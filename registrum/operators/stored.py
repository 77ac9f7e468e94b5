"""Reads of the stored trials table: live rows, lookups, filters and counts.

Every read hides soft-deleted rows. Filters are plain comparisons on top-level
columns, so Spark pushes them into the Parquet scan (and prunes ``source``
partitions when the table is written partitioned by source).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import sql_fragments as _sql
from ..functions.ids import normalise_id
from ..functions.text import utrim
from ..schemas import ARRAY_COLUMNS, RECORD_COLUMNS


def active_trials(stored: DataFrame) -> DataFrame:
    """Rows with is_deleted false; true and NULL are hidden."""
    return stored.where(F.col("is_deleted") == F.lit(False))


def get_trials(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Record columns of live rows matching a (id, source) key exactly.

    ``keys`` is a DataFrame of (id, source); repeated pairs give one row. It is
    joined as a left-semi join, so a long key list never multiplies rows.
    """
    wanted = keys.select("id", "source").where(F.col("id").isNotNull() & F.col("source").isNotNull())
    return active_trials(stored).join(wanted, ["id", "source"], "left_semi").select(*RECORD_COLUMNS)


def lookup_trials(stored: DataFrame, keys: Sequence[tuple[str, str]]) -> DataFrame:
    """Record columns of the live rows of a few (id, source) keys, as an application asks for them.

    The ids reach the scan as a filter. Written trials tables carry a Bloom filter of the
    ids in each row group, so only row groups that may hold one of them are read; Spark
    tests them for up to ``spark.sql.parquet.pushdown.inFilterThreshold`` ids. For long
    key lists use :func:`get_trials`.
    """
    by_source: dict[str, set[str]] = {}
    for trial_id, source in keys:
        if trial_id is not None and source is not None:
            by_source.setdefault(source, set()).add(trial_id)
    wanted = F.lit(False)
    for source, ids in sorted(by_source.items()):
        wanted = wanted | ((F.col("source") == source) & F.col("id").isin(sorted(ids)))
    every = sorted(set().union(*by_source.values()))
    return active_trials(stored).where(F.col("id").isin(every) & wanted).select(*RECORD_COLUMNS)


def default_get_keys(stored: DataFrame) -> DataFrame:
    """The default lookup list: every stored key whose id ends in '7'."""
    return stored.where(F.col("id").endswith("7")).select("id", "source").distinct()


def filter_trials(
    stored: DataFrame,
    sources: Sequence[str] | None = None,
    statuses: Sequence[str] | None = ("recruiting", "completed"),
    phases: Sequence[str] | None = None,
    start_from: date | None = date(2015, 1, 1),
    start_to: date | None = date(2020, 12, 31),
) -> DataFrame:
    """Live rows meeting every given condition; a NULL start date fails any range."""
    cond = F.col("is_deleted") == F.lit(False)
    if sources is not None:
        cond = cond & F.col("source").isin(list(sources))
    if statuses is not None:
        cond = cond & F.col("status").isin(list(statuses))
    if phases is not None:
        cond = cond & F.col("phase").isin(list(phases))
    if start_from is not None:
        cond = cond & (F.col("start_date") >= F.lit(start_from))
    if start_to is not None:
        cond = cond & (F.col("start_date") <= F.lit(start_to))
    return stored.where(cond).select("id", "source", "status", "phase", "start_date")


def check_search(column: str, mode: str) -> None:
    """Raise ValueError unless ``column`` holds lists and ``mode`` is known."""
    if column not in ARRAY_COLUMNS:
        raise ValueError(f"not a list column: {column}")
    if mode not in ("any", "all"):
        raise ValueError(f"mode must be 'any' or 'all', not {mode!r}")


def array_search(
    stored: DataFrame,
    column: str = "conditions",
    values: Sequence[str] = ("Asthma", "Lung cancer"),
    mode: str = "any",
) -> DataFrame:
    """Live rows whose list holds some (``any``) or every (``all``) value exactly."""
    check_search(column, mode)
    lst = F.col(column)
    tests = [F.array_contains(lst, F.lit(v)) for v in values]
    if not tests:
        hit = F.lit(False)
    elif mode == "any":
        hit = F.arrays_overlap(lst, F.array(*[F.lit(v) for v in values])) == F.lit(True)
    else:
        hit = tests[0]
        for t in tests[1:]:
            hit = hit & t
    cond = (F.col("is_deleted") == F.lit(False)) & lst.isNotNull() & (F.size(lst) > 0) & F.coalesce(hit, F.lit(False))
    return stored.where(cond).select("id", "source", lst.alias("matched_list"))


def count_trials(stored: DataFrame) -> DataFrame:
    """One row: the number of live rows (0 for an empty table)."""
    return stored.agg(F.count_if(F.col("is_deleted") == F.lit(False)).cast("bigint").alias("trials"))


def count_by_source(stored: DataFrame) -> DataFrame:
    """Live rows per source; sources with only deleted rows do not appear."""
    return active_trials(stored).groupBy("source").agg(F.count(F.lit(1)).cast("bigint").alias("trials"))


def trials_by_country(stored: DataFrame) -> DataFrame:
    """Per trimmed country: (id, source) rows listing it, and their distinct sources.

    Countries are de-duplicated within a row before exploding, so the counts are
    plain sums after a map-side partial aggregate; a country held by a third of
    all rows is pre-aggregated on every task before the shuffle.
    """
    per_row = active_trials(stored).select(
        "source",
        F.explode(
            F.array_distinct(F.filter(F.transform(F.col("countries"), lambda c: utrim(c)), lambda c: c != ""))
        ).alias("country"),
    )
    by_source = per_row.groupBy("country", "source").agg(F.count(F.lit(1)).alias("n"))
    return by_source.groupBy("country").agg(
        F.sum("n").cast("bigint").alias("trials"), F.count(F.col("source")).cast("bigint").alias("sources")
    )


def trials_by_condition(stored: DataFrame) -> DataFrame:
    """Per trimmed, lower-cased condition: the (id, source) rows holding it."""
    per_row = active_trials(stored).select(
        F.explode(
            F.array_distinct(
                F.filter(F.transform(F.col("conditions"), lambda c: F.lower(utrim(c))), lambda c: c != "")
            )
        ).alias("condition")
    )
    return per_row.groupBy("condition").agg(F.count(F.lit(1)).cast("bigint").alias("trials"))


def cross_source_duplicates(stored: DataFrame) -> DataFrame:
    """Dedupe keys held by live rows of at least two sources.

    Aggregated in two steps, (key, source) then key, so the per-key source list
    is bounded by the number of distinct sources, never by the rows of a hot key.
    """
    keyed = active_trials(stored).select(normalise_id(utrim(F.col("id"))).alias("dedupe_key"), "source")
    per_source = keyed.groupBy("dedupe_key", "source").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_source.groupBy("dedupe_key").agg(
        F.sort_array(F.collect_list(F.col("source"))).alias("sources"),
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.col("source")).alias("_n_sources"),
    )
    return per_key.where(F.col("_n_sources") >= 2).select("dedupe_key", "sources", "rows")


# ---------------------------------------------------------------- expected results as DuckDB SQL

LIVE_ROWS_SQL = "SELECT id, source, title, status, updated_at, is_deleted FROM stored_trials WHERE is_deleted = false"

LIVE_ROWS_FOR_KEYS_SQL = (
    f"SELECT {_sql.RECORD_COLUMNS_SQL} FROM stored_trials WHERE is_deleted = false AND ends_with(id, '7')"
)

FILTERED_LIVE_ROWS_SQL = (
    "SELECT id, source, status, phase, start_date FROM stored_trials WHERE is_deleted = false "
    "AND status IN ('recruiting', 'completed') AND start_date BETWEEN DATE '2015-01-01' AND DATE '2020-12-31'"
)

CONDITION_MATCHES_SQL = (
    "SELECT id, source, conditions AS matched_list FROM stored_trials WHERE is_deleted = false "
    "AND len(conditions) > 0 AND (list_contains(conditions, 'Asthma') OR list_contains(conditions, 'Lung cancer'))"
)

LIVE_ROW_COUNT_SQL = "SELECT count(*) FILTER (WHERE is_deleted = false) AS trials FROM stored_trials"

LIVE_ROWS_PER_SOURCE_SQL = (
    "SELECT source, count(*) AS trials FROM stored_trials WHERE is_deleted = false GROUP BY source"
)

TRIALS_PER_COUNTRY_SQL = (
    "SELECT country, count(*) AS trials, count(DISTINCT source) AS sources FROM ("
    f"SELECT DISTINCT id, source, {_sql.utrim('c')} AS country FROM ("
    "SELECT id, source, unnest(countries) AS c FROM stored_trials WHERE is_deleted = false)) "
    "WHERE country <> '' GROUP BY country"
)

TRIALS_PER_CONDITION_SQL = (
    "SELECT condition, count(*) AS trials FROM ("
    f"SELECT DISTINCT id, source, lower({_sql.utrim('c')}) AS condition FROM ("
    "SELECT id, source, unnest(conditions) AS c FROM stored_trials WHERE is_deleted = false)) "
    "WHERE condition <> '' GROUP BY condition"
)

CROSS_SOURCE_KEYS_SQL = (
    "SELECT dedupe_key, list_sort(list(DISTINCT source)) AS sources, count(*) AS rows FROM ("
    f"SELECT {_sql.normalise_id(_sql.utrim('id'))} AS dedupe_key, source FROM stored_trials WHERE is_deleted = false) "
    "GROUP BY dedupe_key HAVING count(DISTINCT source) >= 2"
)

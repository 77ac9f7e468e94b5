"""Applying many runs to the stored table in (run_ts, run_id) order, in one pass.

Merging run after run is a fold: for each (id, source) the last run that holds
the key decides its record values and updated_at, the first run that inserted it
decides created_at, and a stored row keeps its created_at and is_deleted. That
closed form lets any set of runs be applied with one aggregation and one merge
join, whatever order they arrive in, and gives the same table as applying them
one by one.

The state table carries three bookkeeping columns next to the 16 stored ones:
``_run_ts`` and ``_run_id`` of the run whose values the row holds (NULL for rows
no run touched) and ``_inserted`` (true when a run, not the original table,
created the row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import sql_fragments as _sql
from ..functions.ids import normalise_id
from ..functions.text import utrim
from ..functions.vocab import normalise_status
from ..schemas import ARRAY_COLUMNS, KEY_COLUMNS, STORED_COLUMNS, STORED_TRIALS, VALUE_COLUMNS
from .curate import clean_for_dedupe, first_seen_order, priority_column
from .store import one_row_per_key, read_by_source

STATE_EXTRA = ["_run_ts", "_run_id", "_inserted"]


def read_state(spark, path: str) -> DataFrame:
    """A written state; stored columns keep their types, so a source such as '007' stays text."""
    extra = spark.read.parquet(path).select(*STATE_EXTRA).schema
    return read_by_source(spark, path, StructType([*STORED_TRIALS.fields, *extra.fields]))


def run_timestamps(records: DataFrame, default_ts) -> DataFrame:
    """run_id and run_ts (latest ingested_at of the run, else ``default_ts``)."""
    from .store import ts_literal

    return records.groupBy("run_id").agg(
        F.coalesce(F.max("ingested_at"), ts_literal(default_ts)).alias("run_ts")
    )


def run_batches(records: DataFrame, priorities: DataFrame, run_ts: DataFrame) -> DataFrame:
    """transform_trials of every run at once: one row per (run_id, normalised id).

    Returns the 13 record columns plus run_id and run_ts.
    """
    prepared = clean_for_dedupe(records).withColumn("_priority", priority_column(priorities, F.col("source")))
    w = Window.partitionBy("run_id", normalise_id(F.col("id"))).orderBy(
        F.col("_priority").asc(), *first_seen_order(("ingested_at", "page_no", "pos", "record_id"))
    )
    best = prepared.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    # One row for each run, so the records, which may all belong to one run, aren't shuffled on it.
    return best.join(F.broadcast(run_ts), "run_id").select(*STORED_COLUMNS[:13], "run_id", "run_ts")


def state_from_stored(stored: DataFrame, stored_unique: bool = False) -> DataFrame:
    """The fold's starting state; ``stored_unique`` skips dropping copies of a key."""
    base = stored if stored_unique else one_row_per_key(stored)
    return base.select(
        *STORED_COLUMNS,
        F.lit(None).cast("timestamp").alias("_run_ts"),
        F.lit(None).cast("bigint").alias("_run_id"),
        F.lit(False).alias("_inserted"),
    )


def apply_runs(state: DataFrame, batches: DataFrame) -> DataFrame:
    """Fold ``batches`` (rows of many runs, with run_id and run_ts) into ``state``.

    Per key, the batch side is reduced first (latest run's values, earliest run_ts)
    with a map-side partial aggregate. It then meets the state on the key: every state
    row with its reduced row, plus the keys that the state lacks. Spark picks the joins
    from the sizes it finds.
    """
    order = F.struct(F.col("run_ts"), F.col("run_id"))
    values = F.struct(*[F.col(c) for c in VALUE_COLUMNS])
    reduced = batches.groupBy(*KEY_COLUMNS).agg(
        F.max_by(values, order).alias("_v"),
        F.max(order).alias("_last"),
        F.min("run_ts").alias("_first_ts"),
    )
    s = state.select(*[F.col(c).alias("s_" + c) for c in STORED_COLUMNS + STATE_EXTRA], F.lit(True).alias("_in_s"))
    b = reduced.select(
        F.col("id").alias("b_id"), F.col("source").alias("b_source"), "_v", "_last", "_first_ts", F.lit(True).alias("_in_b")
    )
    on = (F.col("s_id") == F.col("b_id")) & (F.col("s_source") == F.col("b_source"))
    inserts = b.join(s.select("s_id", "s_source"), on, "left_anti")
    m = s.join(b, on, "left").unionByName(inserts, allowMissingColumns=True)
    in_s = F.coalesce(F.col("_in_s"), F.lit(False))
    in_b = F.coalesce(F.col("_in_b"), F.lit(False))
    s_order = F.struct(F.col("s__run_ts").alias("run_ts"), F.col("s__run_id").alias("run_id"))
    newer = in_b & (~in_s | F.col("s__run_ts").isNull() | (F.col("_last") > s_order))
    cols = [
        F.when(in_s, F.col("s_id")).otherwise(F.col("b_id")).alias("id"),
        F.when(in_s, F.col("s_source")).otherwise(F.col("b_source")).alias("source"),
    ]
    for c in VALUE_COLUMNS:
        new = F.col("_v").getField(c)
        if c in ARRAY_COLUMNS:
            new = F.coalesce(new, F.array().cast("array<string>"))
        cols.append(F.when(newer, new).otherwise(F.col("s_" + c)).alias(c))
    created = (
        F.when(~in_s, F.col("_first_ts"))
        .when(in_b & F.col("s__inserted"), F.least(F.col("s_created_at"), F.col("_first_ts")))
        .otherwise(F.col("s_created_at"))
    )
    cols += [
        created.alias("created_at"),
        F.when(newer, F.col("_last").getField("run_ts")).otherwise(F.col("s_updated_at")).alias("updated_at"),
        F.when(in_s, F.col("s_is_deleted")).otherwise(F.lit(False)).alias("is_deleted"),
        F.when(newer, F.col("_last").getField("run_ts")).otherwise(F.col("s__run_ts")).alias("_run_ts"),
        F.when(newer, F.col("_last").getField("run_id")).otherwise(F.col("s__run_id")).alias("_run_id"),
        F.when(in_s, F.col("s__inserted")).otherwise(F.lit(True)).alias("_inserted"),
    ]
    return m.select(*cols)



def run_history(records: DataFrame, stored: DataFrame, priorities: DataFrame, default_ts) -> DataFrame:
    """One row per run in replay order: run_id, run_ts, trials, inserted, updated.

    ``trials`` counts the run's curated batch; ``inserted`` the batch keys that
    neither the stored table nor an earlier run held; ``updated`` the rest. The
    first run of each (id, source) is found with one window on the key, and stored
    keys are matched by a left semi-join on the key, never by a per-run loop.
    """
    batches = run_batches(records, priorities, run_timestamps(records, default_ts))
    first = Window.partitionBy(*KEY_COLUMNS).orderBy(F.col("run_ts"), F.col("run_id"))
    ordered = batches.select("run_id", "run_ts", *KEY_COLUMNS, (F.row_number().over(first) == 1).alias("_first"))
    # Both sides are partitioned on the key already (the window, the distinct), so
    # the join adds no exchange.
    stored_keys = stored.select(*KEY_COLUMNS).distinct().withColumn("_stored", F.lit(True))
    flagged = ordered.join(stored_keys, KEY_COLUMNS, "left").withColumn(
        "_stored", F.coalesce(F.col("_stored"), F.lit(False))
    )
    inserted = F.col("_first") & ~F.col("_stored")
    return flagged.groupBy("run_id", "run_ts").agg(
        F.count(F.lit(1)).alias("trials"),
        F.count_if(inserted).alias("inserted"),
        F.count_if(~inserted).alias("updated"),
    )


def status_history(records: DataFrame, stored: DataFrame, priorities: DataFrame, default_ts) -> DataFrame:
    """The status of each (id, source) in every run that holds it, and the status before that run.

    The status before a run is that of the key's last earlier run, else the stored one,
    else NULL. Returns id, source, run_id, run_ts, status and previous_status.
    """
    batches = run_batches(records, priorities, run_timestamps(records, default_ts))
    runs = Window.partitionBy(*KEY_COLUMNS).orderBy("run_ts", "run_id")
    steps = batches.select(
        *KEY_COLUMNS, "run_id", "run_ts", "status",
        F.lag("status").over(runs).alias("_earlier"), (F.row_number().over(runs) == 1).alias("_first"),
    )
    before = one_row_per_key(stored).select(*KEY_COLUMNS, F.col("status").alias("_stored"))
    return steps.join(before, KEY_COLUMNS, "left").select(
        *KEY_COLUMNS, "run_id", "run_ts", "status",
        F.when(F.col("_first"), F.col("_stored")).otherwise(F.col("_earlier")).alias("previous_status"),
    )


VERSIONED_COLUMNS = [c for c in VALUE_COLUMNS if c != "ingested_at"]


def trial_versions(records: DataFrame, priorities: DataFrame, default_ts) -> DataFrame:
    """Every version of each (id, source) in the runs' curated batches, and when it was valid.

    A run that changes any of the VERSIONED_COLUMNS starts a version; a list changes with
    any element or their order. Of runs that end at the same time only the last one
    counts. A version is valid from its run's time up to the next version's; the last one
    has no end, and runs without the trial end nothing.
    """
    batches = run_batches(records, priorities, run_timestamps(records, default_ts))
    key = Window.partitionBy(*KEY_COLUMNS).orderBy("run_ts", "run_id")
    in_time = batches.withColumn("_next_ts", F.lead("run_ts").over(key)).where("_next_ts IS NULL OR _next_ts != run_ts")
    values = F.struct(*VERSIONED_COLUMNS)
    seen = in_time.withColumn("_before", F.lag(values).over(key))
    started = seen.where(F.col("_before").isNull() | ~values.eqNullSafe(F.col("_before")))
    return started.select(
        *KEY_COLUMNS,
        F.row_number().over(key).alias("version"),
        F.col("run_ts").alias("valid_from"),
        F.lead("run_ts").over(key).alias("valid_to"),
        *VERSIONED_COLUMNS,
    )


def trials_as_of(records: DataFrame, versions: DataFrame) -> DataFrame:
    """For each record with a fetch time and an id, the version of its trial that was valid then.

    version, valid_from, title and status are NULL before the trial's first version;
    record_status is the record's own. The versions of a trial, one for each run at the
    most, meet its records as one list: an equal-key join without a condition on times,
    which Spark splits where a trial has very many records.
    """
    held = versions.groupBy(*KEY_COLUMNS).agg(F.collect_list(F.struct("version", "valid_from", "valid_to", "title", "status")).alias("_held"))
    fetched = records.select(
        "record_id", utrim(F.col("id")).alias("id"), utrim(F.col("source")).alias("source"), "ingested_at",
        normalise_status(F.col("status")).alias("record_status"),
    ).where("ingested_at IS NOT NULL AND id != ''")
    at = F.col("ingested_at")
    valid = F.filter("_held", lambda v: (v["valid_from"] <= at) & (v["valid_to"].isNull() | (at < v["valid_to"])))
    found = fetched.join(held, KEY_COLUMNS, "left").select("record_id", F.get(valid, F.lit(0)).alias("v"), "record_status")
    return found.select("record_id", "v.version", "v.valid_from", "v.title", "v.status", "record_status")


# ---------------------------------------------------------------- expected results as DuckDB SQL


def _replayed_value_sql(c: str) -> str:
    new = f"coalesce(l.{c}, []::VARCHAR[])" if c in ARRAY_COLUMNS else f"l.{c}"
    return f"CASE WHEN l.id IS NOT NULL THEN {new} ELSE t.{c} END AS {c}"


BACKFILLED_TABLE_SQL = (
    "WITH runs AS (SELECT run_id, coalesce(max(ingested_at), TIMESTAMPTZ '2026-01-01 00:00:00+00') AS run_ts "
    "FROM trial_records GROUP BY run_id), "
    f"b AS (SELECT c.*, runs.run_ts FROM ({_sql.curated_batch(partition='run_id')}) c JOIN runs USING (run_id)), "
    "l AS (SELECT * EXCLUDE (_r) FROM (SELECT *, row_number() OVER (PARTITION BY id, source "
    "ORDER BY run_ts DESC, run_id DESC) AS _r FROM b) WHERE _r = 1), "
    "f AS (SELECT id, source, min(run_ts) AS first_ts FROM b GROUP BY id, source), "
    "t AS (SELECT DISTINCT ON (id, source) * FROM stored_trials) "
    "SELECT coalesce(l.id, t.id) AS id, coalesce(l.source, t.source) AS source, "
    + ", ".join(_replayed_value_sql(c) for c in VALUE_COLUMNS)
    + ", CASE WHEN t.id IS NOT NULL THEN t.created_at ELSE f.first_ts END AS created_at, "
    "CASE WHEN l.id IS NOT NULL THEN l.run_ts ELSE t.updated_at END AS updated_at, "
    "CASE WHEN t.id IS NOT NULL THEN t.is_deleted ELSE false END AS is_deleted "
    "FROM t FULL OUTER JOIN l ON t.id = l.id AND t.source = l.source "
    "LEFT JOIN f ON f.id = l.id AND f.source = l.source"
)

RUN_HISTORY_SQL = (
    "WITH runs AS (SELECT run_id, coalesce(max(ingested_at), TIMESTAMPTZ '2026-01-01 00:00:00+00') AS run_ts "
    "FROM trial_records GROUP BY run_id), "
    f"b AS (SELECT c.*, runs.run_ts FROM ({_sql.curated_batch(partition='run_id')}) c JOIN runs USING (run_id)), "
    "s AS (SELECT DISTINCT id, source FROM stored_trials), "
    "r AS (SELECT b.run_id, b.run_ts, row_number() OVER (PARTITION BY b.id, b.source ORDER BY b.run_ts, b.run_id) = 1 "
    "AND s.id IS NULL AS inserted FROM b LEFT JOIN s ON s.id = b.id AND s.source = b.source) "
    "SELECT run_id, run_ts, count(*) AS trials, count(*) FILTER (WHERE inserted) AS inserted, "
    "count(*) FILTER (WHERE NOT inserted) AS updated FROM r GROUP BY run_id, run_ts"
)

STATUS_HISTORY_SQL = (
    "WITH runs AS (SELECT run_id, coalesce(max(ingested_at), TIMESTAMPTZ '2026-01-01 00:00:00+00') AS run_ts "
    "FROM run_records GROUP BY run_id), "
    f"b AS (SELECT c.*, runs.run_ts FROM ({_sql.curated_batch(partition='run_id').replace('trial_records', 'run_records')}) c JOIN runs USING (run_id)), "
    "s AS (SELECT DISTINCT ON (id, source) id, source, status FROM stored_trials) "
    "SELECT b.id, b.source, b.run_id, b.run_ts, b.status, CASE WHEN row_number() OVER w = 1 THEN s.status "
    "ELSE lag(b.status) OVER w END AS previous_status FROM b LEFT JOIN s ON s.id = b.id AND s.source = b.source "
    "WINDOW w AS (PARTITION BY b.id, b.source ORDER BY b.run_ts, b.run_id)"
)

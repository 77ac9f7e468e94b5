"""Merging a curated batch into the stored trials table, and publishing snapshots.

The stored table is a folder of immutable snapshots. A merge is a pure function
(target, batch, run_ts) -> new table, written to a new snapshot folder; Spark's
commit protocol writes the ``_SUCCESS`` marker last, and readers only ever open
the newest marked snapshot, so a run publishes all rows or none and the snapshot
being read is never overwritten.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import sql_fragments as _sql
from ..functions.arrays import empty_if_null
from ..schemas import ARRAY_COLUMNS, KEY_COLUMNS, STORED_COLUMNS, STORED_TRIALS, VALUE_COLUMNS

DEFAULT_RUN_TS = dt.datetime(2027, 1, 1, 0, 0, 0)
SUCCESS_MARKER = "_SUCCESS"
SNAPSHOT_PREFIX = "snapshot="
SOURCE_FOLDER_PREFIX = "of-"
#: A Bloom filter of the ids in each row group, no larger than they need.
ID_BLOOM_FILTER = {"parquet.bloom.filter.enabled#id": "true", "parquet.bloom.filter.adaptive.enabled": "true"}


def ts_literal(ts: dt.datetime | str) -> Column:
    """A timestamp literal for a UTC instant, whatever the session time zone.

    Naive datetimes (and ISO strings without an offset) are read as UTC; the
    literal is built from microseconds since the epoch, so no time zone applies.
    """
    if isinstance(ts, str):
        ts = dt.datetime.fromisoformat(ts)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    micros = (ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def one_row_per_key(stored: DataFrame) -> DataFrame:
    """Stored rows that share (id, source) are copies; keep one deterministically.

    The window partitions on the merge key, so the exchange it needs is the same
    one the merge join reuses.
    """
    w = Window.partitionBy(*KEY_COLUMNS).orderBy(F.col("updated_at").desc_nulls_last(), F.col("created_at").asc_nulls_last())
    return stored.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def _merge_frame(target: DataFrame, batch: DataFrame, target_unique: bool = False) -> DataFrame:
    """Target and batch rows side by side on the exact key (id, source).

    Every target row with its batch row, if any, plus the batch rows whose key the
    target lacks. Neither join carries a hint: Spark broadcasts a batch that turns out
    small, so the stored rows stay where they are, and shuffles both sides otherwise.
    ``target_unique`` skips dropping copies of a target key, for targets known to hold
    one row per key (published snapshots).
    """
    base = target if target_unique else one_row_per_key(target)
    t = base.select(*[F.col(c).alias("t_" + c) for c in STORED_COLUMNS], F.lit(True).alias("_in_target"))
    b = batch.select(*[F.col(c).alias("b_" + c) for c in KEY_COLUMNS + VALUE_COLUMNS], F.lit(True).alias("_in_batch"))
    on = (F.col("t_id") == F.col("b_id")) & (F.col("t_source") == F.col("b_source"))
    inserts = b.join(t.select("t_id", "t_source"), on, "left_anti")
    joined = t.join(b, on, "left").unionByName(inserts, allowMissingColumns=True)
    return joined.withColumns(
        {
            "_in_target": F.coalesce(F.col("_in_target"), F.lit(False)),
            "_in_batch": F.coalesce(F.col("_in_batch"), F.lit(False)),
        }
    )


def written_batch(spark: SparkSession, batch: DataFrame, folder: str) -> DataFrame:
    """Write a curated batch to ``folder`` and read it back, so a merge never recomputes it."""
    batch.write.mode("errorifexists").parquet(folder)
    return spark.read.schema(batch.schema).parquet(folder)


def audit_columns(target: DataFrame, batch: DataFrame, run_ts=DEFAULT_RUN_TS, target_unique: bool = False) -> DataFrame:
    """Audit stamps and the action per (id, source) of target or batch.

    insert: run_ts, run_ts, false. update: stored created_at, run_ts, stored
    is_deleted (whether or not a value changed). keep: the stored three values.
    """
    m = _merge_frame(target, batch, target_unique)
    ts = ts_literal(run_ts)
    inb, intg = F.col("_in_batch"), F.col("_in_target")
    return m.select(
        F.when(inb, F.col("b_id")).otherwise(F.col("t_id")).alias("id"),
        F.when(inb, F.col("b_source")).otherwise(F.col("t_source")).alias("source"),
        F.when(intg, F.col("t_created_at")).otherwise(ts).alias("created_at"),
        F.when(inb, ts).otherwise(F.col("t_updated_at")).alias("updated_at"),
        F.when(intg, F.col("t_is_deleted")).otherwise(F.lit(False)).alias("is_deleted"),
        F.when(inb & intg, F.lit("update")).when(inb, F.lit("insert")).otherwise(F.lit("keep")).alias("action"),
        F.when(inb & intg & (F.col("t_is_deleted") == F.lit(True)), F.lit("update_deleted"))
        .when(inb & intg, F.lit("update"))
        .when(inb, F.lit("insert"))
        .otherwise(F.lit("keep"))
        .alias("outcome"),
    )


def upsert_trials(target: DataFrame, batch: DataFrame, run_ts=DEFAULT_RUN_TS, target_unique: bool = False) -> DataFrame:
    """Merge ``batch`` into ``target`` by exact (id, source).

    ``batch`` holds one row per (id, source), as :func:`transform_trials` returns.

    Batch-only keys are inserted with created_at = updated_at = run_ts. Matched keys
    take all 11 record columns from the batch, even NULL or '', keep created_at and
    is_deleted, and get updated_at = run_ts. Target-only rows are unchanged. Batch
    NULL arrays are written as []. See :func:`_merge_frame` for the joins.
    """
    m = _merge_frame(target, batch, target_unique)
    ts = ts_literal(run_ts)
    inb, intg = F.col("_in_batch"), F.col("_in_target")
    cols = [
        F.when(inb, F.col("b_id")).otherwise(F.col("t_id")).alias("id"),
        F.when(inb, F.col("b_source")).otherwise(F.col("t_source")).alias("source"),
    ]
    for c in VALUE_COLUMNS:
        new = empty_if_null(F.col("b_" + c)) if c in ARRAY_COLUMNS else F.col("b_" + c)
        cols.append(F.when(inb, new).otherwise(F.col("t_" + c)).alias(c))
    cols += [
        F.when(intg, F.col("t_created_at")).otherwise(ts).alias("created_at"),
        F.when(inb, ts).otherwise(F.col("t_updated_at")).alias("updated_at"),
        F.when(intg, F.col("t_is_deleted")).otherwise(F.lit(False)).alias("is_deleted"),
    ]
    return m.select(*cols)


def merge_changes(target: DataFrame, batch: DataFrame, target_unique: bool = False) -> DataFrame:
    """For each stored key the batch updates: which record columns the merge changes.

    ``changed`` lists, in stored column order, the record columns whose merged value
    (the batch value, NULL lists as []) differs from the stored one, NULLs compared
    as values. An empty list marks an update that rewrites the row unchanged. Only
    keys present on both sides matter, so this is an inner join on (id, source).
    """
    base = target if target_unique else one_row_per_key(target)
    t = base.select(*[F.col(c).alias("t_" + c) for c in KEY_COLUMNS + VALUE_COLUMNS])
    b = batch.select(*[F.col(c).alias("b_" + c) for c in KEY_COLUMNS + VALUE_COLUMNS])
    m = t.join(b, (F.col("t_id") == F.col("b_id")) & (F.col("t_source") == F.col("b_source")), "inner")

    def differs(c: str) -> Column:
        new = empty_if_null(F.col("b_" + c)) if c in ARRAY_COLUMNS else F.col("b_" + c)
        return F.when(~new.eqNullSafe(F.col("t_" + c)), F.lit(c))

    changed = F.array_compact(F.array(*[differs(c) for c in VALUE_COLUMNS]))
    return m.select(F.col("t_id").alias("id"), F.col("t_source").alias("source"), changed.alias("changed"))


def status_transitions(target: DataFrame, batch: DataFrame, target_unique: bool = False) -> DataFrame:
    """Stored keys whose status a merge changes, counted by (from_status, to_status).

    An inner join on (id, source) followed by a map-side partial count, so a status
    pair shared by most keys is reduced on every task before the shuffle. NULLs
    compare as values; unchanged statuses are not counted.
    """
    base = target if target_unique else one_row_per_key(target)
    t = base.select(F.col("id").alias("t_id"), F.col("source").alias("t_source"), F.col("status").alias("from_status"))
    b = batch.select(F.col("id").alias("b_id"), F.col("source").alias("b_source"), F.col("status").alias("to_status"))
    m = t.join(b, (F.col("t_id") == F.col("b_id")) & (F.col("t_source") == F.col("b_source")), "inner")
    changed = m.where(~F.col("from_status").eqNullSafe(F.col("to_status")))
    return changed.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("keys"))


def upsert_outcomes(audit: DataFrame) -> DataFrame:
    """Keys per outcome; every outcome appears, with 0 when it has no keys."""
    counts = audit.groupBy("outcome").agg(F.count(F.lit(1)).alias("n"))
    outcomes = ["insert", "update", "update_deleted", "keep"]
    # Pivot on the fixed outcome list: one row of counts, then unpivot to rows.
    wide = counts.groupBy().pivot("outcome", outcomes).agg(F.first("n"))
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(o).alias("outcome"), F.coalesce(F.col(o), F.lit(0)).cast("bigint").alias("keys"))
                    for o in outcomes
                ]
            )
        )
    )


# ---------------------------------------------------------------------------
# Snapshot folders


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` must name shared storage. Only a local
    session without one gets a fresh private folder.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(found)
        return found
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for written tables")
    folder = tempfile.mkdtemp(prefix="registrum-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def unique_path(prefix: str) -> str:
    """``prefix`` plus a stamp no earlier attempt has used."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{prefix}-{stamp}-{os.getpid()}"


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the work folder."""
    return unique_path(f"{work_dir(spark).rstrip('/')}/{name}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file whole or not at all: readers see the old text or the new one."""
    temporary = unique_path(f"{path}.writing")
    fs, source, jvm = _fs(spark, temporary)
    out = fs.create(source, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    target = jvm.org.apache.hadoop.fs.Path(path)
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(fs.makeQualified(source), fs.makeQualified(target), options)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_snapshots(spark: SparkSession, root: str) -> list[tuple[int, str, bool]]:
    """(number, path, marked) of each snapshot folder under ``root``, ascending."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(SNAPSHOT_PREFIX):
            try:
                n = int(name[len(SNAPSHOT_PREFIX):])
            except ValueError:
                continue
            path = status.getPath().toString()
            marked = bool(fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/" + SUCCESS_MARKER)))
            found.append((n, path, marked))
    return sorted(found)


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """Newest snapshot that carries the completion marker; unmarked ones are skipped."""
    marked = [path for _, path, ok in list_snapshots(spark, root) if ok]
    return marked[-1] if marked else None


def with_empty_lists(df: DataFrame) -> DataFrame:
    """The 16 stored columns with each NULL list replaced by []."""
    return df.select(
        *[empty_if_null(F.col(c)).alias(c) if c in ARRAY_COLUMNS else F.col(c) for c in STORED_COLUMNS]
    )


def write_trials_table(df: DataFrame, path: str) -> None:
    """Write a stored-trials frame laid out for its indexed filters.

    One folder for each source, and files sorted by status, phase and start date, so
    Parquet min/max statistics let scans skip files and row groups for the indexed
    filters. Ids are spread over all files; Bloom filters let lookups skip row groups.
    Values are written as given.
    """
    out = df.select(*STORED_COLUMNS).sortWithinPartitions("source", "status", "phase", "start_date", "id")
    write_by_source(out, path, **ID_BLOOM_FILTER)


def write_by_source(df: DataFrame, path: str, **options: str) -> None:
    """Write ``df`` with one folder for each source, named ``source=of-<source>``, and Parquet ``options``.

    Without the prefix, '' would read back as NULL. :func:`read_by_source` takes it off.
    """
    folders = df.withColumn("source", F.concat(F.lit(SOURCE_FOLDER_PREFIX), F.col("source")))
    folders.write.mode("errorifexists").options(**options).partitionBy("source").parquet(path)


def read_by_source(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read what :func:`write_by_source` wrote; filters on the source skip whole folders."""
    table = spark.read.schema(schema).parquet(path)
    source = F.substring(F.col("source"), len(SOURCE_FOLDER_PREFIX) + 1, 2**31 - 1)
    return table.withColumn("source", source).select(*schema.names)


def read_trials_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a written table back with the fixed 16-column schema."""
    return read_by_source(spark, path, STORED_TRIALS)


def publish_snapshot(spark: SparkSession, df: DataFrame, root: str) -> str:
    """Write ``df`` as the next snapshot under ``root``; returns its path."""
    existing = list_snapshots(spark, root)
    n = (existing[-1][0] + 1) if existing else 1
    path = f"{root.rstrip('/')}/{SNAPSHOT_PREFIX}{n:08d}"
    write_trials_table(df, path)
    return path


def read_published(spark: SparkSession, root: str) -> DataFrame | None:
    path = latest_snapshot(spark, root)
    return read_trials_table(spark, path) if path else None


# ---------------------------------------------------------------- expected results as DuckDB SQL

_RUN_TS_SQL = "TIMESTAMPTZ '2027-01-01 00:00:00+00'"
_MERGE_JOIN_SQL = (
    f"FROM (SELECT DISTINCT ON (id, source) * FROM stored_trials) t "
    f"FULL OUTER JOIN ({_sql.curated_batch()}) b ON t.id = b.id AND t.source = b.source"
)


def _merged_value_sql(c: str) -> str:
    new = f"coalesce(b.{c}, []::VARCHAR[])" if c in ARRAY_COLUMNS else f"b.{c}"
    return f"CASE WHEN b.id IS NOT NULL THEN {new} ELSE t.{c} END AS {c}"


MERGED_TABLE_SQL = (
    "SELECT coalesce(b.id, t.id) AS id, coalesce(b.source, t.source) AS source, "
    + ", ".join(_merged_value_sql(c) for c in VALUE_COLUMNS)
    + f", CASE WHEN t.id IS NOT NULL THEN t.created_at ELSE {_RUN_TS_SQL} END AS created_at, "
    f"CASE WHEN b.id IS NOT NULL THEN {_RUN_TS_SQL} ELSE t.updated_at END AS updated_at, "
    f"CASE WHEN t.id IS NOT NULL THEN t.is_deleted ELSE false END AS is_deleted "
    + _MERGE_JOIN_SQL
)

AUDIT_STAMPS_SQL = (
    "SELECT coalesce(b.id, t.id) AS id, coalesce(b.source, t.source) AS source, "
    f"CASE WHEN t.id IS NOT NULL THEN t.created_at ELSE {_RUN_TS_SQL} END AS created_at, "
    f"CASE WHEN b.id IS NOT NULL THEN {_RUN_TS_SQL} ELSE t.updated_at END AS updated_at, "
    "CASE WHEN t.id IS NOT NULL THEN t.is_deleted ELSE false END AS is_deleted, "
    "CASE WHEN b.id IS NOT NULL AND t.id IS NOT NULL THEN 'update' WHEN b.id IS NOT NULL THEN 'insert' "
    "ELSE 'keep' END AS action " + _MERGE_JOIN_SQL
)

MERGE_OUTCOMES_SQL = (
    "SELECT o.outcome, count(m.outcome) AS keys FROM (VALUES ('insert'), ('update'), ('update_deleted'), ('keep')) "
    "o(outcome) LEFT JOIN (SELECT CASE WHEN b.id IS NOT NULL AND t.id IS NOT NULL AND t.is_deleted "
    "THEN 'update_deleted' WHEN b.id IS NOT NULL AND t.id IS NOT NULL THEN 'update' "
    "WHEN b.id IS NOT NULL THEN 'insert' ELSE 'keep' END AS outcome "
    + _MERGE_JOIN_SQL
    + ") m ON m.outcome = o.outcome GROUP BY o.outcome"
)

WRITTEN_TABLE_SQL = (
    "SELECT "
    + ", ".join(f"coalesce({c}, []::VARCHAR[]) AS {c}" if c in ARRAY_COLUMNS else c for c in STORED_COLUMNS)
    + " FROM (SELECT DISTINCT ON (id, source) * FROM stored_trials)"
)


def _changed_sql(c: str) -> str:
    new = f"coalesce(b.{c}, []::VARCHAR[])" if c in ARRAY_COLUMNS else f"b.{c}"
    return f"CASE WHEN {new} IS DISTINCT FROM t.{c} THEN '{c}' END"


MERGE_CHANGES_SQL = (
    "SELECT t.id, t.source, list_filter(["
    + ", ".join(_changed_sql(c) for c in VALUE_COLUMNS)
    + "], lambda x: x IS NOT NULL) AS changed "
    f"FROM (SELECT DISTINCT ON (id, source) * FROM stored_trials) t JOIN ({_sql.curated_batch()}) b "
    "ON t.id = b.id AND t.source = b.source"
)

STATUS_TRANSITIONS_SQL = (
    "SELECT t.status AS from_status, b.status AS to_status, count(*) AS keys "
    f"FROM (SELECT DISTINCT ON (id, source) * FROM stored_trials) t JOIN ({_sql.curated_batch()}) b "
    "ON t.id = b.id AND t.source = b.source WHERE t.status IS DISTINCT FROM b.status GROUP BY t.status, b.status"
)

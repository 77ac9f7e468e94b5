"""Extracted trial records as a stream, merged into the stored table per run.

Each run_id arrives whole within one micro-batch, which writes the curated rows of its
runs and then a commit record. The stored table is not touched until it is read or
enough batches wait: then one run-ordered merge folds all waiting runs into it, so the
cost of a batch grows with the batch, and runs that arrive out of (run_ts, run_id) order
end exactly as if applied in order. A restart skips batches already committed and goes on
from the last merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.history import apply_runs, read_state, run_batches, run_timestamps, state_from_stored
from ..operators.store import write_by_source, written_batch
from ..plans.backfill import DEFAULT_TS
from ..schemas import STORED_COLUMNS, TRIAL_RECORDS
from .commits import BatchCommitLog

#: Micro-batches that wait before they are merged into the table together.
MERGE_AFTER = 50


def records_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(TRIAL_RECORDS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def stream_upsert_trials(
    spark: SparkSession,
    landing: str,
    stored: DataFrame,
    priorities: DataFrame,
    root: str,
    default_ts=DEFAULT_TS,
    files_per_trigger: int | None = None,
    stored_unique: bool = True,
    merge_after: int = MERGE_AFTER,
) -> DataFrame:
    """Merge runs as their files land; returns the stored table after the last batch.

    Each landed file must hold whole runs. By default a micro-batch takes every file
    present, so the files of a run that land together stay in one batch; set
    ``files_per_trigger`` only when every file holds whole runs. ``merge_after`` batches
    are merged into the table at once, fewer when the stream ends. Calling again with
    the same ``root`` resumes from the checkpoint and skips committed batches.
    """
    log = BatchCommitLog(spark, root)

    def merged() -> DataFrame:
        """The table after the last merge."""
        last = log.newest("state")
        return read_state(spark, last[1]["state"]) if last else state_from_stored(stored, stored_unique)

    def merge_waiting() -> None:
        waiting = log.since("state")
        if waiting:
            runs = spark.read.parquet(*[record["runs"] for _, record in waiting])
            batch_id, record = waiting[-1]
            path = log.attempt_folder("state", batch_id)
            write_by_source(apply_runs(merged(), runs).sortWithinPartitions("source", "id"), path)
            log.commit(batch_id, record | {"state": path})

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not log.committed(batch_id):
            batch.persist()
            path = log.attempt_folder("runs", batch_id)
            written_batch(spark, run_batches(batch, priorities, run_timestamps(batch, default_ts)), path)
            log.commit(batch_id, {"runs": path})
            batch.unpersist()
        if len(log.since("state")) >= merge_after:
            merge_waiting()

    query = (
        records_stream(spark, landing, files_per_trigger)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    merge_waiting()
    return merged().select(*STORED_COLUMNS)

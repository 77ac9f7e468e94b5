"""Landed pages as a stream: triage with quarantine, and extraction.

Pages are read from a landing folder (or glob) with the fixed landing schema.
Triage labels depend on one page alone, so each micro-batch is labelled on its
own. Extraction keeps one page per fetch (the lowest page_id): each batch writes
its fetch winners, and a later, lower page_id for a fetch supersedes the earlier
winner when the result is read.

Each call runs with an ``availableNow`` trigger: it works off every file that
landed since the checkpoint, in bounded micro-batches, and returns. A scheduler
calls it as often as pages land; the checkpoint and the commit log make each
call pick up exactly where the last one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..schemas import EXTRACTED_TRIALS, LANDED_PAGES
from ..sources.pages import FETCH_KEY, page_triage
from ..sources.registry import union_sources
from . import DEFAULT_FILES_PER_TRIGGER
from .commits import BatchCommitLog

LABELS = StructType(
    [StructField("page_id", LongType()), StructField("source", StringType()), StructField("label", StringType())]
)
QUARANTINE = StructType([StructField("page_id", LongType()), StructField("label", StringType())])
WINNERS = StructType(
    [StructField(c, f.dataType) for c in FETCH_KEY for f in LANDED_PAGES.fields if f.name == c]
    + [StructField("page_id", LongType())]
)


def landed_stream(spark: SparkSession, path: str, files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    reader = spark.readStream.schema(LANDED_PAGES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def _run(stream: DataFrame, handler, checkpoint: str, mode: str = "append") -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_triage_pages(
    spark: SparkSession, landing: str, root: str, files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER
) -> DataFrame:
    """Label pages as they land; rejects go to the quarantine sink. Returns all labels."""
    log = BatchCommitLog(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        batch.persist()
        labels = page_triage(batch)
        labels_path = log.attempt_folder("labels", batch_id)
        labels.write.parquet(labels_path)
        written = spark.read.schema(LABELS).parquet(labels_path)
        quarantine_path = log.attempt_folder("quarantine", batch_id)
        written.where(F.col("label") != "ok").select("page_id", "label").write.parquet(quarantine_path)
        log.commit(batch_id, {"labels": labels_path, "quarantine": quarantine_path})
        batch.unpersist()

    _run(landed_stream(spark, landing, files_per_trigger), handle, f"{root.rstrip('/')}/_checkpoint")
    return log.read("labels", LABELS)


def stream_landed_pages(
    spark: SparkSession, landing: str, country_codes: DataFrame, root: str, files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER
) -> DataFrame:
    """Extract trials from pages as they land; one page per fetch; rejects quarantined.

    Each micro-batch writes its fetch winners (the lowest page_id per fetch key) to a
    folder of its own and records the first and last run among them. A later one reads
    only the folders whose runs meet its own, and its number of files does not depend on
    how many runs it holds.
    """
    log = BatchCommitLog(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        batch.persist()
        quarantine_path = log.attempt_folder("quarantine", batch_id)
        page_triage(batch).where(F.col("label") != "ok").select("page_id", "label").write.parquet(quarantine_path)
        mine = batch.groupBy(*FETCH_KEY).agg(F.min("page_id").alias("page_id"))
        runs = list(batch.agg(F.min("run_id"), F.max("run_id")).first())
        held = committed_winners(log, runs).groupBy(*FETCH_KEY).agg(F.min("page_id").alias("held"))
        fresh = mine.join(held, FETCH_KEY, "left").where(
            F.col("held").isNull() | (F.col("page_id") < F.col("held"))
        ).select(*FETCH_KEY, "page_id")
        winners_path = log.attempt_folder("winners", batch_id)
        fresh.write.parquet(winners_path)
        won = spark.read.schema(WINNERS).parquet(winners_path)
        pages = batch.join(won.select("page_id"), "page_id", "left_semi")
        rows_path = log.attempt_folder("rows", batch_id)
        union_sources(pages, country_codes).write.parquet(rows_path)
        log.commit(batch_id, {"quarantine": quarantine_path, "winners": winners_path, "runs": runs, "rows": rows_path})
        batch.unpersist()

    _run(landed_stream(spark, landing, files_per_trigger), handle, f"{log.root}/_checkpoint")
    return extracted_view(log)


def committed_winners(log: BatchCommitLog, runs: list | None = None) -> DataFrame:
    """Winner rows of committed batches, optionally only those from the first to the last of ``runs``."""
    if runs is None:
        return log.read("winners", WINNERS)
    first, last = runs
    paths = [
        rec["winners"]
        for rec in log.batches()
        if None not in (first, rec["runs"][0]) and rec["runs"][0] <= last and first <= rec["runs"][1]
    ]
    if not paths:
        return log.spark.createDataFrame([], WINNERS)
    return log.spark.read.schema(WINNERS).parquet(*paths).where(F.col("run_id").between(first, last))


def extracted_view(log: BatchCommitLog) -> DataFrame:
    """Rows of pages that still win their fetch."""
    winners = committed_winners(log).groupBy(*FETCH_KEY).agg(F.min("page_id").alias("page_id"))
    rows = log.read("rows", EXTRACTED_TRIALS)
    return rows.join(winners.select("page_id"), "page_id", "left_semi")

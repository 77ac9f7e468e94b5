"""Replaying extracted runs into the stored table, with restartable progress.

Runs are applied in steps. Each step folds its runs into the state with one
aggregation and one merge join (see ``operators.history``), publishes the state as
a new marked snapshot, then appends the step's runs to the progress log. A
restart reads the log, starts from the last published snapshot and applies only
the runs not yet recorded, so no run is lost or applied twice.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.history import apply_runs, read_state, run_batches, run_timestamps, state_from_stored
from ..operators.store import latest_snapshot, list_snapshots, read_text_file, unique_path, write_by_source, write_text_file, written_batch
from ..schemas import STORED_COLUMNS

DEFAULT_TS = dt.datetime(2026, 1, 1, 0, 0, 0)
PROGRESS_FILE = "progress.json"


def _write_state(state: DataFrame, root: str, n: int) -> str:
    path = f"{root.rstrip('/')}/snapshot={n:08d}"
    write_by_source(state.sortWithinPartitions("source", "id"), path)
    return path


def read_progress(spark: SparkSession, root: str) -> dict:
    text = read_text_file(spark, f"{root.rstrip('/')}/{PROGRESS_FILE}")
    return json.loads(text) if text else {"applied": [], "snapshot": None}


def backfill_runs(
    spark: SparkSession,
    records: DataFrame,
    stored: DataFrame,
    priorities: DataFrame,
    root: str,
    default_ts=DEFAULT_TS,
    runs_per_step: int | None = None,
    stored_unique: bool = True,
    run_ts: DataFrame | None = None,
) -> DataFrame:
    """Apply every run of ``records`` to ``stored``; return the final 16-column table.

    ``root`` is the folder for this backfill's snapshots and progress log; calling
    again with the same root resumes. ``runs_per_step`` bounds how many runs one
    published step holds (None: all pending runs in one step). Each step's curated
    runs are written before they are merged. ``stored_unique`` says ``stored`` holds one
    row per (id, source). ``run_ts`` gives run_id and run_ts of every run, where they
    aren't to be taken from the records.
    """
    run_ts = run_timestamps(records, default_ts) if run_ts is None else run_ts
    # One row per run: the run list is metadata, small next to the records.
    runs = [(r["run_id"], r["run_ts"]) for r in run_ts.orderBy("run_ts", "run_id").collect()]
    progress = read_progress(spark, root)
    applied = set(progress["applied"])
    pending = [run_id for run_id, _ in runs if run_id not in applied]
    if progress["snapshot"]:
        state = read_state(spark, progress["snapshot"])
    else:
        state = state_from_stored(stored, stored_unique)
    step = runs_per_step or max(len(pending), 1)
    for i in range(0, len(pending), step):
        chunk = pending[i : i + step]
        existing = list_snapshots(spark, root)
        n = (existing[-1][0] + 1) if existing else 1
        batches = written_batch(
            spark, run_batches(records.where(F.col("run_id").isin(chunk)), priorities, run_ts), unique_path(f"{root.rstrip('/')}/runs-{n:08d}")
        )
        path = _write_state(apply_runs(state, batches), root, n)
        progress = {"applied": progress["applied"] + chunk, "snapshot": path}
        write_text_file(spark, f"{root.rstrip('/')}/{PROGRESS_FILE}", json.dumps(progress))
        state = read_state(spark, path)
    if not pending and not progress["snapshot"]:
        return state.select(*STORED_COLUMNS)
    final = progress["snapshot"] or latest_snapshot(spark, root)
    return read_state(spark, final).select(*STORED_COLUMNS)

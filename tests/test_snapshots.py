"""Snapshot differences, retired trials and study masters, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from registrum.operators import store
from registrum.schemas import STORED_COLUMNS, STORED_TRIALS

T0 = dt.datetime(2026, 1, 2)


def stored(spark, *rows):
    """Each row gives id, source and any other columns by name."""
    base = {c: None for c in STORED_COLUMNS} | {"created_at": T0, "updated_at": T0, "ingested_at": T0, "is_deleted": False}
    return spark.createDataFrame([tuple((base | {"id": i, "source": s} | more)[c] for c in STORED_COLUMNS) for i, s, more in rows], STORED_TRIALS)


def test_small_files_are_replaced_whole(spark, tmp_path):
    path = f"{tmp_path}/progress.json"
    store.write_text_file(spark, path, "one")
    store.write_text_file(spark, path, "two")
    assert store.read_text_file(spark, path) == "two" and [p.name for p in tmp_path.iterdir() if not p.name.startswith(".")] == ["progress.json"]

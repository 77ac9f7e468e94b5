"""Comparing a Spark DataFrame with the rows a DuckDB statement returns."""

from __future__ import annotations

import datetime as dt
import os

import duckdb

TABLES = ("landed_pages", "trial_records", "run_records", "stored_trials", "country_codes", "source_priorities")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with each input table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _norm(v):
    if isinstance(v, dt.datetime):
        # DuckDB returns zoned values; Spark's side arrives as microseconds.
        return ("ts", (v - _EPOCH) // dt.timedelta(microseconds=1))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    """Rows of ``df``; timestamps go out as microseconds since the epoch, so no
    value passes through the local time zone (year-1 values included)."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import TimestampType

    cols = [
        F.when(F.col(f.name).isNotNull(), F.struct(F.lit("ts").alias("k"), F.unix_micros(F.col(f.name)).alias("v"))).alias(f.name)
        if isinstance(f.dataType, TimestampType)
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return [tuple(_norm(x) for x in row) for row in df.select(*cols).collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in row) for row in con.execute(sql).fetchall()]


def _key(row):
    return repr(row)


def assert_same_rows(got: list[tuple], want: list[tuple], ordered: bool = False, show: int = 5) -> None:
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    if got == want:
        return
    extra = [r for r in got if r not in want][:show]
    missing = [r for r in want if r not in got][:show]
    raise AssertionError(
        f"{len(got)} rows vs {len(want)} expected\nunexpected: {extra}\nmissing: {missing}"
    )

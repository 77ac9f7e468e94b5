"""Searching a published trials table by the values of its lists.

The stored table is laid out for filters on status, phase and start date, so a search for
a condition reads all of it. The value index holds every live trial once for each
different value of its lists, sorted by value: a search reads only the row groups that hold
its values, and needs no shuffle, as each row carries the whole list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import ARRAY_COLUMNS
from .store import SNAPSHOT_PREFIX, SUCCESS_MARKER, latest_snapshot, path_exists, read_trials_table
from .stored import active_trials, array_search, check_search

INDEX_PREFIX = "values="
INDEX_SCHEMA = "value string, id string, source string, matched_list array<string>, list_column string"


def value_rows(stored: DataFrame) -> DataFrame:
    """A row for each live trial, list column and different value: value, id, source, matched_list, list_column.

    NULL values and lists give no row, as no search finds them.
    """
    lists = F.array(*[F.struct(F.lit(c).alias("list_column"), F.col(c).alias("matched_list")) for c in ARRAY_COLUMNS])
    each = active_trials(stored).select("id", "source", F.inline(lists))
    values = each.select(F.explode(F.array_distinct("matched_list")).alias("value"), "id", "source", "matched_list", "list_column")
    return values.where("value IS NOT NULL")


def write_value_index(stored: DataFrame, path: str) -> None:
    """Write the index of ``stored``, one folder for each list column.

    Rows are dealt by value and then by trial, so a value that very many trials share
    fills several files instead of one task.
    """
    order = ("list_column", "value", "source", "id")
    rows = value_rows(stored).repartitionByRange(*order).sortWithinPartitions(*order)
    rows.write.mode("errorifexists").partitionBy("list_column").parquet(path)


def index_path(snapshot: str) -> str:
    """Where the index of a published snapshot lies: beside it, under the same number."""
    root, _, name = snapshot.rstrip("/").rpartition("/")
    return f"{root}/{INDEX_PREFIX}{name.removeprefix(SNAPSHOT_PREFIX)}"


def publish_value_index(spark: SparkSession, snapshot: str) -> str:
    """Write the index of a published snapshot; returns its path."""
    path = index_path(snapshot)
    write_value_index(read_trials_table(spark, snapshot), path)
    return path


def search_index(index: DataFrame, column: str = "conditions", values: Sequence[str] = (), mode: str = "any") -> DataFrame:
    """The rows that ``stored.array_search`` finds in the indexed table.

    A trial that holds several of the values stands in the index under each; the row of
    the first one in its list counts. Where every value must be there, only the rows of
    one value are read.
    """
    check_search(column, mode)
    sought = sorted(set(values))
    held = F.array_intersect("matched_list", F.array(*[F.lit(v) for v in sought]).cast("array<string>"))
    rows = index.where(F.col("list_column") == column)
    if not sought:
        rows = rows.where(F.lit(False))
    elif mode == "all":
        rows = rows.where((F.col("value") == sought[0]) & (F.size(held) == len(sought)))
    else:
        rows = rows.where(F.col("value").isin(sought) & (F.get(held, F.lit(0)) == F.col("value")))
    return rows.select("id", "source", "matched_list")


def search_published(
    spark: SparkSession, root: str, column: str = "conditions", values: Sequence[str] = (), mode: str = "any"
) -> DataFrame | None:
    """Search the newest snapshot under ``root``; None if none is published.

    A snapshot whose index is missing or unfinished is searched as a whole.
    """
    snapshot = latest_snapshot(spark, root)
    if snapshot is None:
        return None
    if not path_exists(spark, f"{index_path(snapshot)}/{SUCCESS_MARKER}"):
        return array_search(read_trials_table(spark, snapshot), column, values, mode)
    return search_index(spark.read.schema(INDEX_SCHEMA).parquet(index_path(snapshot)), column, values, mode)

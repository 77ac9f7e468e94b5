"""Connected components of links between keys, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .store import new_folder


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id in ``links`` (a, b).

    Each step first ties the larger neighbours of every id to its smallest one, then
    the smaller neighbours and the id itself. Links only ever move to smaller ids and
    their number doesn't grow; when a step changes nothing, every component is a star
    around its smallest id. Steps grow with the logarithm of the components' length, and
    each one's links are written, so a lost executor costs one step at most. Links of an
    id to itself and repeated links are fine; NULLs link nothing.
    """
    edges = _written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _state(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = _written(smaller.union(lowest.select("a", F.col("low").alias("b"))).distinct())
        if (after := _state(edges)) == state:
            break
        state = after
    roots = edges.groupBy("b").count().select(F.col("b").alias("id"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)


def _written(edges: DataFrame) -> DataFrame:
    path = new_folder(edges.sparkSession, "links")
    edges.write.parquet(path)
    return edges.sparkSession.read.schema(edges.schema).parquet(path)


def _state(edges: DataFrame) -> tuple:
    """Count and order-free digest of the links."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a", F.lit(1)))).first())

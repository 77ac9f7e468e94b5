"""Settling the status of trials whose countries report different ones.

Countries are trusted the more, the more often they agree with the outcome, and the
outcome follows the trusted countries: both are estimated in turns. Trials with the same
votes have the same outcome, so the turns run over distinct sets of votes with the number
of their trials. Only the weights, one for each two-letter country code, pass through
the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.euctr import PAIR_PATTERN, protocol_segment
from ..functions.lookups import map_literal
from ..functions.staging import let
from ..functions.text import utrim
from ..functions.vocab import normalise_status
from .store import new_folder

#: Sums of weights that differ by less are equal.
SAME_WEIGHT = 1e-9
MOST_ROUNDS = 20


def country_votes(blocks: DataFrame) -> DataFrame:
    """Distinct ``id``, ``code`` and ``status`` of the country pairs in protocol lines of ``blocks`` (id, text)."""
    segment = blocks.select("id", protocol_segment(F.col("text")).alias("segment"))
    pairs = segment.select("id", F.explode(vote_pairs(F.col("segment"))).alias("vote"))
    return pairs.select("id", F.col("vote.code"), F.lower(utrim(F.col("vote.status"))).alias("status")).distinct()


def vote_pairs(segment: Column) -> Column:
    """Code and status of every country pair, repeated codes included."""
    text = F.coalesce(segment, F.lit(""))
    codes, statuses = (F.regexp_extract_all(text, F.lit(PAIR_PATTERN), k) for k in (1, 2))
    return F.zip_with(codes, statuses, lambda c, s: F.struct(c.alias("code"), s.alias("status")))


def outcome(votes: Column, weights: dict[str, float]) -> Column:
    """The status with the largest sum of weights; of equal ones the smallest by code point."""
    table = map_literal(weights, value_type="double")
    weight = lambda vote: F.coalesce(F.try_element_at(table, vote["code"]), F.lit(1.0))

    def total(status):
        own = F.filter(votes, lambda v: v["status"] == status)
        return F.struct(status.alias("status"), F.aggregate(own, F.lit(0.0), lambda s, v: s + weight(v)).alias("sum"))

    sums = F.transform(F.array_distinct(F.transform(votes, lambda v: v["status"])), total)
    best = lambda all_: F.array_max(F.transform(all_, lambda s: s["sum"]))
    return let(sums, lambda all_: F.array_min(F.transform(F.filter(all_, lambda s: s["sum"] >= best(all_) - SAME_WEIGHT), lambda s: s["status"])))


def reconciled_status(votes: DataFrame) -> DataFrame:
    """The settled status of each trial: id, status, countries that voted, and agreeing votes.

    ``votes`` has distinct rows of id, code and status. All countries start with weight 1.
    Each round settles every trial by the weights, then gives each country the share of
    its votes that agree, counted over trials with two countries or more; a country
    without such votes keeps weight 1. Rounds end when no trial changes, or after
    MOST_ROUNDS.
    """
    spark = votes.sparkSession
    path = new_folder(spark, "country-votes")
    votes.groupBy("id").agg(F.array_sort(F.collect_set(F.struct("code", "status"))).alias("votes")).write.parquet(path)
    trials = spark.read.parquet(path)
    path = new_folder(spark, "vote-sets")
    trials.groupBy("votes").agg(F.count("*").alias("trials")).write.parquet(path)
    sets = spark.read.parquet(path)

    codes = lambda column: F.size(F.array_distinct(F.transform(column, lambda v: v["code"])))
    weights, before = {}, None
    for _ in range(MOST_ROUNDS):
        settled = sets.withColumn("last", outcome(F.col("votes"), weights))
        if before is not None and not settled.where(F.col("last") != outcome(F.col("votes"), before)).take(1):
            break
        counted = settled.where(codes(F.col("votes")) > 1).select("last", "trials", F.inline("votes"))
        agree = F.sum(F.when(F.col("status") == F.col("last"), F.col("trials")).otherwise(0)) / F.sum("trials")
        before, weights = weights, {r.code: r.share for r in counted.groupBy("code").agg(agree.alias("share")).collect()}
    else:
        weights = before
    last = trials.select("id", "votes", outcome(F.col("votes"), weights).alias("last"))
    return last.select(
        "id",
        normalise_status(F.col("last")).alias("status"),
        codes(F.col("votes")).cast("long").alias("countries"),
        F.size(F.filter("votes", lambda v: v["status"] == F.col("last"))).cast("long").alias("agreeing"),
    )

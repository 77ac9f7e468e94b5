"""Watching crawls of the same searches: changed page layouts and trials that vanish."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ids import normalise_id
from ..functions.staging import let
from ..functions.text import utrim
from ..operators.history import run_batches
from ..sources.registry import SourceSet, default_sources
from .run import extract_pages, search_figures, trials_of_kept_pages

#: Earlier crawls without which a search raises no alert.
LEAST_EARLIER = 3
#: A rate is low if it lies this many times the usual spread below the usual rate.
SPREADS_BELOW = 3


def crawl_times(pages: DataFrame) -> DataFrame:
    """run_id and run_ts, the latest fetch, of every crawl."""
    return pages.groupBy("run_id").agg(F.max("fetched_at").alias("run_ts"))


def median(values: Column) -> Column:
    """The middle value of a list, or the mean of the middle two; NULL for an empty list."""
    middle = lambda s: (F.get(s, F.floor((F.size(s) - 1) / 2).cast("int")) + F.get(s, F.floor(F.size(s) / 2).cast("int"))) / 2
    return let(F.array_sort(values), lambda s: F.when(F.size(s) > 0, middle(s)))


def layout_alerts(pages: DataFrame, country_codes: DataFrame, folder: str, sources: SourceSet | None = None) -> DataFrame:
    """Searches that suddenly yield far fewer titled trials per page than in their earlier crawls.

    ``rate`` is the number of titled trials per page fetched with success, ``usual`` the
    median of the search's earlier rates and ``spread`` the median distance from it. A
    steady search still has a tenth of its usual rate as spread. Later crawls change no
    row. ``folder`` takes the parsed pages.
    """
    found = search_figures(pages, country_codes, folder, sources).join(F.broadcast(crawl_times(pages)), "run_id")
    rate = F.when(F.col("fetched_pages") > 0, (F.col("trials") - F.col("untitled")) / F.col("fetched_pages"))
    earlier = Window.partitionBy("source", "query").orderBy("run_ts", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    rated = found.withColumn("rate", rate).withColumn("_earlier", F.collect_list("rate").over(earlier))
    usual = rated.withColumn("usual", median(F.col("_earlier")))
    spread = usual.withColumn("spread", median(F.transform("_earlier", lambda x: F.abs(x - F.col("usual")))))
    low = F.col("usual") - F.col("rate") > SPREADS_BELOW * F.greatest(F.col("spread"), F.col("usual") / 10) + 1e-9
    alert = F.coalesce((F.size("_earlier") >= LEAST_EARLIER) & low, F.lit(False))
    return spread.select("run_id", "source", "query", "rate", "usual", "spread", alert.alias("alert"))


def retired_trials_report(
    pages: DataFrame, country_codes: DataFrame, priorities: DataFrame, folder: str, sources: SourceSet | None = None
) -> DataFrame:
    """Trials listed, live before and soft-deleted per registry and crawl, if each crawl is a complete listing.

    The stored table starts empty; a trial is deleted by the first crawl that lists its
    registry but not it, and stays so. That crawl follows the unbroken row of listings
    in which the trial was stored, so no table is merged crawl by crawl. ``folder`` takes
    the parsed pages and their trials.
    """
    spark, sources = pages.sparkSession, sources or default_sources()
    found = extract_pages(pages, country_codes, sources, folder, max_pages=None)
    trials_of_kept_pages(found, sources, None).withColumnRenamed("page_id", "record_id").write.parquet(f"{folder}/trials")
    trials = spark.read.parquet(f"{folder}/trials")
    crawls = crawl_times(pages)
    batches = run_batches(trials, sources.with_priorities(priorities), crawls).select("id", "source", "run_id")

    # The crawls that list a registry, numbered in time order: a few rows for each crawl.
    listed = trials.select("source", "run_id", normalise_id(utrim(F.col("id"))).alias("key")).where("key != ''").distinct()
    sizes = listed.groupBy("source", "run_id").agg(F.count("*").alias("listed")).join(crawls, "run_id")
    in_time = Window.partitionBy("source").orderBy("run_ts", "run_id")
    listings = sizes.select("source", "run_id", "listed", F.row_number().over(in_time).alias("n"))
    numbers = F.broadcast(listings.select("source", "run_id", "n"))

    of_trial = Window.partitionBy("source", "key").orderBy("n")
    unbroken = listed.join(numbers, ["source", "run_id"]).withColumn("_row", F.col("n") - F.row_number().over(of_trial))
    rows = unbroken.groupBy("source", "key", "_row").agg(F.min("n").alias("_from"), F.max("n").alias("_to"))
    stored = batches.join(numbers, ["source", "run_id"]).groupBy("id", "source").agg(F.min("n").alias("n"))
    ends = stored.withColumn("key", normalise_id(F.col("id"))).join(rows, ["source", "key"]).where("n BETWEEN _from AND _to")
    stored_in = ends.groupBy("source", "n").agg(F.count("*").alias("stored"))
    retired_in = ends.groupBy("source", (F.col("_to") + 1).alias("n")).agg(F.count("*").alias("retired"))

    counts = listings.join(stored_in, ["source", "n"], "left").join(retired_in, ["source", "n"], "left").drop("n")
    every = pages.select("run_id", "source").distinct().join(crawls, "run_id").join(counts, ["run_id", "source"], "left").fillna(0)
    live = F.sum(F.col("stored") - F.col("retired")).over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    return every.select("run_id", "source", "run_ts", "listed", F.coalesce(live, F.lit(0)).alias("live_before"), "retired")

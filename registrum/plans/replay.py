"""Extracting every landed crawl again and replaying the crawls into the stored table."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.store import read_text_file, unique_path, write_text_file
from ..sources.registry import SourceSet, default_sources
from .backfill import backfill_runs
from .run import extract_pages, rejected_pages, trials_of_kept_pages

EXTRACTION_FILE = "extraction.json"


def replay_crawls(
    spark: SparkSession,
    pages: DataFrame,
    stored: DataFrame,
    country_codes: DataFrame,
    priorities: DataFrame,
    root: str,
    sources: SourceSet | None = None,
    crawls_per_step: int | None = None,
) -> DataFrame:
    """The stored table after all crawls, each merged at the time of its latest fetch.

    All pages are parsed in one job, without a page cap; their trials and the quarantine
    are written under ``root``. The crawls are then merged in (run_ts, run_id) order, all
    that are not yet recorded in one merge, or ``crawls_per_step`` of them at a time. Calling again with the same ``root``
    skips a finished extraction and the crawls already published.
    """
    root, sources = root.rstrip("/"), sources or default_sources()
    done = read_text_file(spark, f"{root}/{EXTRACTION_FILE}")
    if done:
        work = json.loads(done)["folder"]
    else:
        work = unique_path(f"{root}/extraction")
        found = extract_pages(pages, country_codes, sources, work, max_pages=None)
        rejected_pages(found.facts).write.parquet(f"{work}/quarantine")
        # The page decides between trials that tie in time, page number and position.
        trials = trials_of_kept_pages(found, sources, max_pages=None).withColumnRenamed("page_id", "record_id")
        trials.write.parquet(f"{work}/trials")
        pages.groupBy("run_id").agg(F.max("fetched_at").alias("run_ts")).write.parquet(f"{work}/crawls")
        write_text_file(spark, f"{root}/{EXTRACTION_FILE}", json.dumps({"folder": work}))
    return backfill_runs(
        spark,
        spark.read.parquet(f"{work}/trials"),
        stored,
        sources.with_priorities(priorities),
        root,
        runs_per_step=crawls_per_step,
        run_ts=spark.read.parquet(f"{work}/crawls"),
    )

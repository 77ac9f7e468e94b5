"""Reading the input tables of a folder with their fixed schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from . import schemas

_SCHEMAS = {
    "landed_pages": schemas.LANDED_PAGES,
    "crawl_pages": schemas.LANDED_PAGES,
    "natreg_pages": schemas.LANDED_PAGES,
    "trial_records": schemas.TRIAL_RECORDS,
    "run_records": schemas.TRIAL_RECORDS,
    "stored_trials": schemas.STORED_TRIALS,
    "published_trials": schemas.STORED_TRIALS,
    "country_codes": schemas.COUNTRY_CODES,
    "source_priorities": schemas.SOURCE_PRIORITIES,
    "secondary_ids": schemas.SECONDARY_IDS,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its fixed schema (no inference)."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(folder, name))


def landed_pages(spark, folder):
    return read_table(spark, folder, "landed_pages")


def crawl_pages(spark, folder):
    return read_table(spark, folder, "crawl_pages")


def natreg_pages(spark, folder):
    return read_table(spark, folder, "natreg_pages")


def trial_records(spark, folder):
    return read_table(spark, folder, "trial_records")


def run_records(spark, folder):
    return read_table(spark, folder, "run_records")


def stored_trials(spark, folder):
    return read_table(spark, folder, "stored_trials")


def published_trials(spark, folder):
    return read_table(spark, folder, "published_trials")


def country_codes(spark, folder):
    return read_table(spark, folder, "country_codes")


def source_priorities(spark, folder):
    return read_table(spark, folder, "source_priorities")


def secondary_ids(spark, folder):
    return read_table(spark, folder, "secondary_ids")

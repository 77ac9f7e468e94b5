"""Physical plans: Python runs only where a job parses HTML or summarises per task,
filters reach the Parquet scan, and curation shuffles once."""

from __future__ import annotations

import re

import pytest

from registrum import queries as Q
from registrum import tables
from registrum.operators import curate

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "AggregateInPandas", "PythonUDF")
# Jobs that parse HTML pages, plus the frequent-item summary, are the Python stages.
PYTHON_JOBS = {
    "euctr_record_blocks", "first_per_page", "extract_labelled_fields", "protocol_countries", "majority_status",
    "eligibility_tags", "euctr_trials", "who_grid_trials", "parse_dates", "union_sources", "next_page_flag",
    "page_chain", "approx_top_conditions", "custom_source",
}
# Jobs that write or stream return a read of what they wrote; their plans are scans.
WRITING_JOBS = {"upsert_trials", "write_trials_table", "backfill_runs", "registry_run", "stream_triage_pages",
                "stream_landed_pages", "stream_upsert_trials"}
NAMES = sorted(n for n in dir(Q) if not n.startswith("_") and callable(getattr(Q, n))
               and getattr(Q, n).__module__ == Q.__name__)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [n for n in NAMES if n not in PYTHON_JOBS | WRITING_JOBS])
def test_no_python_stage(spark, small_dir, name):
    plan = _plan(getattr(Q, name)(spark, small_dir))
    assert not [node for node in PYTHON_NODES if node in plan]


def test_html_jobs_parse_in_arrow_batches(spark, small_dir):
    plan = _plan(Q.euctr_trials(spark, small_dir))
    assert "MapInArrow" in plan and "BatchEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    # Show the whole pushed-filter list in the plan text.
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(Q.filter_trials(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = re.search(r"PushedFilters: \[(.*?)\], ReadSchema", plan).group(1)
    assert "EqualTo(is_deleted,true)" in pushed and "GreaterThanOrEqual(start_date" in pushed
    assert "In(status" in pushed
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "title" not in schema and "conditions" not in schema


def test_curation_shuffles_once_with_a_partial_limit(spark, small_dir):
    batch = curate.transform_trials(tables.trial_records(spark, small_dir), tables.source_priorities(spark, small_dir))
    plan = _plan(batch)
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert plan.count("WindowGroupLimit") == 2


def test_reads_of_a_published_snapshot_prune_source_partitions(spark, small_dir):
    from registrum.operators import store, stored

    root = store.new_folder(spark, "pruning-test")
    store.publish_snapshot(spark, tables.stored_trials(spark, small_dir), root)
    table = store.read_published(spark, root)
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(stored.filter_trials(table, sources=["EUCTR"]))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    partition_filters = re.search(r"PartitionFilters: \[(.*?)\]", plan).group(1)
    assert "source" in partition_filters and "EUCTR" in partition_filters
    assert "In(status" in re.search(r"PushedFilters: \[(.*?)\], ReadSchema", plan).group(1)


def test_command_line_writes_a_job_result(spark, small_dir, tmp_path):
    from registrum import cli

    assert "registry_run" in cli.jobs() and "count_trials" in cli.jobs()
    out = str(tmp_path / "count")
    cli.main(["count_trials", small_dir, out], spark=spark)
    written = spark.read.parquet(out).first()["trials"]
    assert written == Q.count_trials(spark, small_dir).first()["trials"]

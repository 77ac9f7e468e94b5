"""Page streams against their batch results; estimates and links against exact counts."""

from __future__ import annotations

import os
import tempfile
from collections import Counter, defaultdict

from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import assert_same_rows, spark_rows
from pagekit import WHO_GRID, codes_frame, pages_frame
from registrum import tables
from registrum.functions.ids import normalise_id
from registrum.functions.text import utrim
from registrum.operators import sketches, store
from registrum.schemas import TRIAL_RECORDS
from registrum.sources import pages as page_ops
from registrum.sources import registry
from registrum.streaming import pages as stream_pages


def _land_in_order(spark, folder, parts=4, newest_first=False):
    """Write the landed pages as ``parts`` files in landed_at order (or newest first);
    returns a glob."""
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    order = [F.col("landed_at").desc(), F.col("page_id").desc()] if newest_first else ["landed_at", "page_id"]
    pages = tables.landed_pages(spark, folder).withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for p in range(1, parts + 1):
        pages.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(landing, f"land-{p}"))
    return os.path.join(landing, "land-*")


def test_stream_triage_equals_batch_triage(spark, small_dir):
    glob = _land_in_order(spark, small_dir)
    root = store.new_folder(spark, "triage-stream")
    got = stream_pages.stream_triage_pages(spark, glob, root, files_per_trigger=1)
    want = page_ops.page_triage(tables.landed_pages(spark, small_dir))
    assert_same_rows(spark_rows(got), spark_rows(want))
    again = stream_pages.stream_triage_pages(spark, glob, root, files_per_trigger=1)
    assert_same_rows(spark_rows(again), spark_rows(want))


def test_stream_extraction_equals_batch_extraction(spark, odd_dir):
    # The odd tables hold fetches landed more than once.
    glob = _land_in_order(spark, odd_dir)
    root = store.new_folder(spark, "landed-stream")
    codes = tables.country_codes(spark, odd_dir)
    got = stream_pages.stream_landed_pages(spark, glob, codes, root, files_per_trigger=1)
    pages = page_ops.dedupe_relanded_pages(tables.landed_pages(spark, odd_dir))
    want = spark_rows(registry.union_sources(pages, codes))
    assert_same_rows(spark_rows(got), want)
    restarted = stream_pages.stream_landed_pages(spark, glob, codes, root, files_per_trigger=1)
    assert_same_rows(spark_rows(restarted), want)
    quarantined = spark.read.parquet(os.path.join(root.replace("file:", ""), "quarantine", "*"))
    rejected = page_ops.quarantine(page_ops.page_triage(tables.landed_pages(spark, odd_dir)))
    assert_same_rows(spark_rows(quarantined), spark_rows(rejected))


def _records_from_keys(spark, n, sources=("EUCTR", "ISRCTN", "WHO_ICTRP")):
    """Made-up records: n rows over about n/2 distinct ids, some blank."""
    rows = spark.range(n).select(
        F.col("id").alias("record_id"),
        F.lit(1).cast("bigint").alias("run_id"),
        F.element_at(F.array(*[F.lit(s) for s in sources]), (F.col("id") % len(sources) + 1).cast("int")).alias("source"),
        F.lit("q").alias("query"),
        F.lit(1).alias("page_no"),
        F.col("id").alias("pos"),
        F.when(F.col("id") % 50 == 0, F.lit(" ")).otherwise(
            F.format_string("20%02d-%06d-%02d", (F.col("id") / 2 % 20).cast("int"), (F.col("id") / 2).cast("int"),
                            F.lit(1))
        ).alias("id"),
    )
    for f in TRIAL_RECORDS.fields[7:]:
        rows = rows.withColumn(f.name, F.lit(None).cast(f.dataType))
    return rows.select(*[f.name for f in TRIAL_RECORDS.fields])


def _exact_distinct(records):
    keyed = records.select("source", normalise_id(utrim(F.coalesce(F.col("id"), F.lit("")))).alias("k")).where(
        F.col("k") != "")
    per = {r["source"]: r["n"] for r in keyed.groupBy("source").agg(F.count_distinct("k").alias("n")).collect()}
    per["ALL"] = keyed.select("k").distinct().count()
    return per


def test_distinct_estimates_are_exact_when_small(spark, small_dir):
    records = tables.trial_records(spark, small_dir)
    got = {r["source"]: r["distinct_keys"] for r in sketches.distinct_trial_keys(records).collect()}
    assert got == _exact_distinct(records)


def test_distinct_estimates_within_five_percent(spark):
    records = _records_from_keys(spark, 60_000)
    exact = _exact_distinct(records)
    got = {r["source"]: r["distinct_keys"] for r in sketches.distinct_trial_keys(records).collect()}
    assert set(got) == set(exact)
    for source, n in exact.items():
        assert abs(got[source] - n) <= 0.05 * n, (source, got[source], n)


def test_top_conditions_meet_the_bounds(spark, data_dir):
    records = tables.trial_records(spark, os.path.join(data_dir, "sf0.01"))
    occ = [r["c"] for r in records.select(F.explode("conditions").alias("c")).collect()]
    exact = Counter(c.strip().lower() for c in occ if c is not None and c.strip())
    total = sum(exact.values())
    got = {r["condition"]: r["est_count"] for r in sketches.top_conditions(records, k=20).collect()}
    assert len(got) == min(20, len(exact))
    heavy = [c for c, n in exact.items() if n > 0.01 * total]
    if len(heavy) <= 20:
        assert set(heavy) <= set(got)
    # A top-k list: nothing left out outweighs a listed condition beyond the error bound.
    floor = min(got.values())
    assert all(n <= floor + 0.01 * total for c, n in exact.items() if c not in got)
    for cond, est in got.items():
        assert abs(est - exact[cond]) <= 0.01 * total
    passing = sum(1 for n in exact.values() if n >= 0.005 * total)
    if passing >= 20:
        assert all(exact[c] >= 0.005 * total for c in got)


def test_custom_source_registers_a_registry(spark):
    body = WHO_GRID.replace("<td> CTRI/2020/01 </td>", "<td>CTRI/2020/01</td>").replace(
        "<td> </td>", "<td>NCT0001</td>")
    pages = pages_frame(spark, [{"page_id": 1, "source": "WHO_ICTRP", "body": body}])
    sources = registry.default_sources().register("CTRI", registry.portal_prefix_registry("CTRI", "CTRI/"), 3)
    extracted = sources.extract_all(pages, codes_frame(spark))
    got = sorted((r["id"], r["source"]) for r in extracted.collect())
    assert got == [("CTRI/2020/01", "CTRI"), ("CTRI/2020/01", "WHO_ICTRP"), ("NCT0001", "WHO_ICTRP")]
    prio = sources.with_priorities(spark.createDataFrame([("EUCTR", 1)], "source string, priority int"))
    assert {r["source"]: r["priority"] for r in prio.collect()} == {"EUCTR": 1, "ISRCTN": 2, "WHO_ICTRP": 3, "CTRI": 3}


def test_stream_extraction_keeps_the_lowest_page_id_whatever_lands_first(spark, odd_dir):
    relanded = tables.landed_pages(spark, odd_dir).groupBy("run_id", "source", "query", "page_no").count()
    assert relanded.where("count > 1").count() > 0
    glob = _land_in_order(spark, odd_dir, newest_first=True)
    root = store.new_folder(spark, "landed-stream-reversed")
    codes = tables.country_codes(spark, odd_dir)
    got = stream_pages.stream_landed_pages(spark, glob, codes, root, files_per_trigger=1)
    pages = page_ops.dedupe_relanded_pages(tables.landed_pages(spark, odd_dir))
    assert_same_rows(spark_rows(got), spark_rows(registry.union_sources(pages, codes)))


def test_stream_extraction_writes_no_files_for_each_run(spark):
    landing, root = tempfile.mkdtemp(prefix="run-", dir="/tmp"), store.new_folder(spark, "landed-stream-runs")

    def land(name, rows):
        pages = pages_frame(spark, [{"source": "WHO_ICTRP", "body": WHO_GRID, **r} for r in rows])
        pages.coalesce(1).write.parquet(os.path.join(landing, name))
        got = stream_pages.stream_landed_pages(spark, os.path.join(landing, "land-*"), codes_frame(spark), root)
        return {r["page_id"] for r in got.select("page_id").collect()}

    assert land("land-1", [{"page_id": 100 + k, "run_id": k} for k in range(60)]) == set(range(100, 160))
    files = [f for _, _, names in os.walk(os.path.join(root.replace("file:", ""), "winners")) for f in names]
    assert 0 < sum(f.endswith(".parquet") for f in files) < 20
    # Run 7 lands again with a lower page_id, run 8 with a higher one, and run 90 is new.
    again = land("land-2", [{"page_id": 50, "run_id": 7}, {"page_id": 300, "run_id": 8}, {"page_id": 301, "run_id": 90}])
    assert again == set(range(100, 160)) - {107} | {50, 301}

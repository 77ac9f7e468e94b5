"""Searches and lookups in a published table read only the parts that can hold what they look for."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from registrum.operators import store, stored, value_index
from registrum.schemas import STORED_TRIALS


@pytest.fixture(scope="module")
def small_pages(spark):
    """Files with row groups and pages of a hundred rows, as small tables have only one otherwise."""
    limits = ("parquet.block.row.count.limit", "parquet.page.row.count.limit")
    for name in limits:
        spark.conf.set(name, "100")
    yield
    for name in limits:
        spark.conf.unset(name)


def trials(spark, n=6000):
    """Made-up trials: every third has Asthma, 40 have one condition in common, ids are in no order."""
    i = F.col("i")
    conditions = (
        F.when(i % 3 == 0, F.array(F.lit("Asthma"), F.concat(F.lit("c"), i % 500), F.lit("Asthma")))
        .when(i % 150 == 1, F.array(F.lit("Gout"), F.lit(None), F.lit("Asthma")))
        .when(i % 7 == 0, F.lit(None))
        .when(i % 11 == 0, F.array())
        .otherwise(F.array(F.concat(F.lit("c"), i % 500)))
    )
    given = {
        "id": F.sha1(i.cast("string")), "source": F.concat(F.lit("S"), i % 2), "conditions": conditions,
        "countries": F.array(F.lit("France")), "is_deleted": i % 50 == 3, "status": F.concat(F.lit("s"), i % 5),
    }
    rows = spark.range(n).withColumnRenamed("id", "i")
    return rows.select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in STORED_TRIALS])


def rows(df):
    return sorted((r.id, r.source, r.matched_list) for r in df.collect())


def rows_read(df) -> int:
    """Run ``df``, which has no shuffle, and return how many rows its scans gave."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(leaves.apply(k).metrics().apply("numOutputRows").value() for k in range(leaves.size()))


@pytest.fixture(scope="module")
def root(spark, small_pages):
    root = store.new_folder(spark, "lookups")
    value_index.publish_value_index(spark, store.publish_snapshot(spark, trials(spark), root))
    return root


@pytest.mark.parametrize("mode", ["any", "all"])
@pytest.mark.parametrize(
    "values", [["Asthma"], ["Gout", "Asthma"], ["Asthma", "c3", "Asthma"], ["c7", "c8"], ["asthma"], ["it's"], []]
)
def test_index_finds_what_a_search_of_the_whole_table_finds(spark, root, values, mode):
    want = rows(stored.array_search(trials(spark), "conditions", values, mode))
    assert rows(value_index.search_published(spark, root, "conditions", values, mode)) == want


def test_other_lists_have_their_own_values(spark, root):
    assert value_index.search_published(spark, root, "countries", ["France"]).count() == stored.count_trials(trials(spark)).first()[0]
    assert not value_index.search_published(spark, root, "interventions", ["France"]).take(1)
    with pytest.raises(ValueError):
        value_index.search_published(spark, root, "title", ["France"])


def test_search_reads_only_the_row_groups_of_its_values(spark, root):
    found = value_index.search_published(spark, root, "conditions", ["Gout"])
    assert 40 >= len(found.collect()) > 30
    assert rows_read(found) <= 300


def test_snapshot_without_an_index_is_searched_as_a_whole(spark, root):
    other = store.new_folder(spark, "no-index")
    assert value_index.search_published(spark, other, "conditions", ["Gout"]) is None
    store.publish_snapshot(spark, trials(spark, 400), other)
    want = rows(stored.array_search(trials(spark, 400), "conditions", ["Gout"]))
    assert want and rows(value_index.search_published(spark, other, "conditions", ["Gout"])) == want


def test_index_of_an_empty_table_finds_nothing(spark):
    other = store.new_folder(spark, "empty")
    value_index.publish_value_index(spark, store.publish_snapshot(spark, trials(spark, 0), other))
    assert value_index.search_published(spark, other, "conditions", ["Gout"]).collect() == []


def test_lookup_of_ten_keys_skips_row_groups(spark, root):
    table = store.read_published(spark, root)
    keys = [(r.id, r.source) for r in trials(spark).where("NOT is_deleted").select("id", "source").limit(8).collect()]
    asked = [*keys, keys[0], (keys[1][0], "elsewhere"), ("absent", "S0"), (None, "S0")]
    found = stored.lookup_trials(table, asked)
    assert sorted((r.id, r.source) for r in found.select("id", "source").collect()) == sorted(keys)
    assert rows_read(found.select("id")) < 6000 / 3


def test_lookup_hides_deleted_rows_and_takes_no_keys(spark, root):
    table = store.read_published(spark, root)
    gone = trials(spark).where("is_deleted").select("id", "source").first()
    assert stored.lookup_trials(table, [tuple(gone)]).select("id").collect() == []
    assert stored.lookup_trials(table, []).select("id").collect() == []

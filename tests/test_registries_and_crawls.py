"""Further registries in a whole run, crawls replayed in time order, and the report of each crawl."""

from __future__ import annotations

import datetime as dt

from helpers import assert_same_rows, spark_rows
from pagekit import EUCTR_ROW, ISRCTN_XML, T0, WHO_GRID, codes_frame, pages_frame, priorities_frame
from pyspark.sql import functions as F
from registrum.operators import store
from registrum.plans.replay import replay_crawls
from registrum.plans.run import crawl_report, registry_run
from registrum.schemas import EXTRACTED_TRIALS, STORED_TRIALS
from registrum.sources import html
from registrum.sources.layouts import ElementLayout, PageContents
from registrum.sources.registry import default_sources


def _card_trials(pages, _codes):
    """Made-up registry whose pages read '<id>|<title>'."""
    parts = F.split("body", r"\|")
    known = {"page_id": F.col("page_id"), "source": F.col("source"), "id": parts[0], "title": parts[1], "pos": F.lit(0)}
    own = pages.where("source = 'CARDS'")
    return own.select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in EXTRACTED_TRIALS.fields])


def test_registered_registries_reach_the_stored_table(spark):
    pages = pages_frame(spark, [
        {"page_id": 1, "source": "NATREG", "body": ISRCTN_XML},
        {"page_id": 2, "source": "CARDS", "body": "C-1|A card"},
        {"page_id": 3, "source": "NATREG", "query": "broken", "body": "<html></html>"},
    ])
    sources = default_sources().register_like(
        "NATREG", "ISRCTN", 2, lambda i: F.concat(F.lit("https://reg.example/"), i)
    ).register("CARDS", _card_trials, 4)
    root = store.new_folder(spark, "registries-test")
    empty = spark.createDataFrame([], STORED_TRIALS)
    table = registry_run(spark, pages, empty, codes_frame(spark), priorities_frame(spark), root, sources=sources)
    got = {(r.id, r.source, r.title, r.source_url) for r in table.select("id", "source", "title", "source_url").collect()}
    assert got == {
        ("ISRCTN00000001", "NATREG", "Study C", "https://reg.example/ISRCTN00000001"),
        ("C-1", "CARDS", "A card", ""),
    }
    rejected = spark.read.parquet(f"{root}/work/*/quarantine").collect()
    assert [tuple(r) for r in rejected] == [(3, "html_not_xml")]


def _leaflet(no, *trials, follows=True):
    """A page of a made-up registry: one list item for each trial."""
    items = "".join(f'<li class="entry x" data-key="{i}"><b class="name">{t}</b><i class="topic">Gout</i><i class="topic">gout</i></li>' for i, t in trials)
    link = '<a rel="nofollow next" href="?p=2">more</a>' if follows else ""
    return {"page_id": no, "source": "LEAFLETS", "page_no": no, "body": f"<ul>{items}</ul>{link}"}


LEAFLETS = ElementLayout("entry", "data-key", {"title": "name", "conditions": "topic"})


def test_a_registry_with_its_own_layout_keeps_all_pages_of_its_searches(spark):
    rows = [
        _leaflet(1, ("L-1", " First "), ("", "No id")),
        _leaflet(2, ("L-2", "Second"), ("L-1", "Repeated")),
        _leaflet(3, ("L-3", "Third"), follows=False),
        _leaflet(4, ("L-4", "Behind the last page")),
        {**_leaflet(5, ("", "Blank")), "query": "gap", "page_no": 1},
        {**_leaflet(6, ("L-6", "After an empty page")), "query": "gap", "page_no": 2},
        {"page_id": 7, "source": "LEAFLETS", "query": "down", "http_status": 503, "body": ""},
        {"page_id": 8, "source": "ISRCTN", "body": ISRCTN_XML},
    ]
    sources = default_sources().register_layout("LEAFLETS", LEAFLETS, lambda i: F.concat(F.lit("https://l.example/"), i))
    root = store.new_folder(spark, "layout-test")
    empty = spark.createDataFrame([], STORED_TRIALS)
    table = registry_run(spark, pages_frame(spark, rows), empty, codes_frame(spark), priorities_frame(spark), root, sources=sources)
    got = {r.id: (r.title, r.conditions, r.source_url) for r in table.where("source = 'LEAFLETS'").drop("created_at", "updated_at", "ingested_at").collect()}
    assert got == {i: (t, ["Gout"], f"https://l.example/{i}") for i, t in [("L-1", "First"), ("L-2", "Second"), ("L-3", "Third")]}
    assert table.count() == 4
    assert [tuple(r) for r in spark.read.parquet(f"{root}/work/*/quarantine").collect()] == [(7, "http_error")]


def _closed_pages(root):
    return PageContents(label="moved" if "moved" in html.text_of(root) else "ok", trials=[{"id": "M-1"}])


def test_a_page_reader_can_reject_a_page(spark):
    pages = pages_frame(spark, [{"page_id": 1, "source": "M", "body": "we moved"}, {"page_id": 2, "source": "M", "query": "b", "body": "here"}])
    sources = default_sources().register_layout("M", _closed_pages, lambda i: i)
    root = store.new_folder(spark, "reader-test")
    table = registry_run(spark, pages, spark.createDataFrame([], STORED_TRIALS), codes_frame(spark), priorities_frame(spark), root, sources=sources)
    assert table.count() == 1
    assert [tuple(r) for r in spark.read.parquet(f"{root}/work/*/quarantine").collect()] == [(1, "moved")]
    assert sources.extract_all(pages, codes_frame(spark)).count() == 1


def test_replayed_crawls_equal_one_run_after_another(spark):
    later = T0 + dt.timedelta(days=2)
    pages = pages_frame(spark, [
        {"page_id": 1, "run_id": 9, "source": "WHO_ICTRP", "body": WHO_GRID},
        {"page_id": 2, "run_id": 9, "source": "ISRCTN", "body": ISRCTN_XML},
        {"page_id": 3, "run_id": 4, "source": "ISRCTN", "body": ISRCTN_XML.replace("Stopped", "Completed"), "fetched_at": later},
    ])
    codes, ranks = codes_frame(spark), priorities_frame(spark)
    table = spark.createDataFrame([], STORED_TRIALS)
    for run_id, ts in ((9, T0 + dt.timedelta(minutes=2)), (4, later)):
        root = store.new_folder(spark, f"crawl-{run_id}")
        table = registry_run(spark, pages.where(F.col("run_id") == run_id), table, codes, ranks, root, run_ts=ts, max_pages=None)
    root = store.new_folder(spark, "replay-test")
    empty = spark.createDataFrame([], STORED_TRIALS)
    assert_same_rows(spark_rows(replay_crawls(spark, pages, empty, codes, ranks, store.new_folder(spark, "replay-once"))), spark_rows(table))
    replayed = replay_crawls(spark, pages, empty, codes, ranks, root, crawls_per_step=1)
    assert replayed.count() == 2
    assert_same_rows(spark_rows(replayed), spark_rows(table))
    published = store.list_snapshots(spark, root)
    again = replay_crawls(spark, pages, empty, codes, ranks, root)
    assert_same_rows(spark_rows(again), spark_rows(table))
    assert len(published) == 2 and store.list_snapshots(spark, root) == published


def test_crawl_report_counts_each_fetch_once(spark):
    pages = pages_frame(spark, [
        {"page_id": 1, "source": "EUCTR", "body": EUCTR_ROW},
        {"page_id": 2, "source": "EUCTR", "body": EUCTR_ROW},
        {"page_id": 3, "source": "EUCTR", "page_no": 2, "body": "<p>nothing</p>"},
        {"page_id": 4, "source": "EUCTR", "page_no": 3, "body": "", "http_status": 503},
        {"page_id": 5, "source": "WHO_ICTRP", "body": "No records found"},
        {"page_id": 6, "source": "ISRCTN", "body": "<trials>"},
    ])
    report = crawl_report(pages, codes_frame(spark), store.new_folder(spark, "report-test"))
    got = {r.source: tuple(r)[3:] for r in report.collect()}
    assert got == {
        "EUCTR": (3, 1, 1, 1, 1, 0, 0),
        "WHO_ICTRP": (1, 0, 1, 0, 0, 0, 0),
        "ISRCTN": (1, 1, 0, 0, 0, 0, 0),
    }

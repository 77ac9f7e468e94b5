"""Odd markup and empty batches. All pages here are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pagekit import EUCTR_ROW, WHO_GRID, codes_frame, pages_frame

from registrum.operators import report
from registrum.plans.run import _stamp
from registrum.sources import chain, euctr, pages, who

TRIAL = "<trial><main><trial_id>ISRCTN1</trial_id></main></trial>"


@pytest.mark.parametrize(
    "body, label",
    [
        (f"<trials>{TRIAL}</trials>", "ok"),
        (f"<trials>{TRIAL}</trials><trials>{TRIAL}</trials>", "bad_xml"),
        (f"<trials>{TRIAL}</trials> junk <trials>{TRIAL}</trials>", "bad_xml"),
        (f"<?xml version='1.0'?><!-- a --><trials>{TRIAL}</trials>\n<?x y?><!-- b -->", "ok"),
        ("<trials/>", "ok"),
        ("<trials/><trials/>", "bad_xml"),
        (f"<trials>{TRIAL}", "bad_xml"),
    ],
)
def test_an_export_has_exactly_one_root(spark, body, label):
    page = pages_frame(spark, [{"page_id": 1, "source": "ISRCTN", "body": body}])
    assert pages.page_triage(page).first()["label"] == label


def test_a_stray_end_tag_does_not_close_the_cell(spark):
    body = '<div><table class="result"><tr><td>2011-000123-45 </div> Full Title: x</td></tr></table></div>'
    page = pages_frame(spark, [{"page_id": 1, "source": "EUCTR", "body": body}])
    assert euctr.euctr_trials(page, codes_frame(spark)).first()["title"] == "x"


def test_only_a_table_is_the_result_grid(spark):
    body = WHO_GRID.replace("<body>", '<body><div id="GridView1">loading</div>')
    page = pages_frame(spark, [{"page_id": 1, "source": "WHO_ICTRP", "body": body}])
    assert who.who_grid_trials(page).count() > 0


def test_an_empty_batch_has_a_total(spark):
    batch = spark.createDataFrame([], "source string, status string")
    assert [tuple(r) for r in report.run_summary(batch).collect()] == [("total", "", 0)]


def test_pages_past_the_cap_are_not_parsed(spark):
    rows = [{"page_id": i, "source": "EUCTR", "page_no": i, "body": EUCTR_ROW} for i in range(1, 5)]
    chained = chain.page_chain(pages_frame(spark, rows), max_pages=1)
    assert {r["page_id"]: r["kept"] for r in chained.collect()} == {1: True, 2: False, 3: False, 4: False}
    plan = chained._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_run_times_within_a_second_have_names_of_their_own():
    first = dt.datetime(2026, 1, 1, 12, 0, 0, 1)
    assert _stamp(first) != _stamp(first.replace(microsecond=2))
    assert _stamp(first) == _stamp(first.replace(tzinfo=dt.timezone.utc))

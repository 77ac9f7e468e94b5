"""Landed-page handling: triage labels, next-page links, chains and failed sources.

All pages are made up for the test.
"""

from __future__ import annotations

import pyarrow as pa
from pagekit import EUCTR_ROW, ISRCTN_XML, WHO_GRID, pages_frame
from registrum.sources import chain, pages as page_ops, parse

EUCTR_NEXT = EUCTR_ROW + '<a href="/ctr-search/search?query=x&amp;page=2"> Next &raquo;</a>'


def _labels(spark, rows):
    return {r["page_id"]: r["label"] for r in page_ops.page_triage(pages_frame(spark, rows)).collect()}


def test_triage_labels(spark):
    rows = [
        {"page_id": 1, "source": "EUCTR", "body": "<html>fine</html>"},
        {"page_id": 2, "source": "EUCTR", "body": "err", "http_status": 503},
        {"page_id": 3, "source": "ISRCTN", "body": ISRCTN_XML},
        {"page_id": 4, "source": "ISRCTN", "body": "  <!DOCTYPE html><html><body>blocked</body></html>"},
        {"page_id": 5, "source": "ISRCTN", "body": ISRCTN_XML[:120]},
        {"page_id": 6, "source": "ISRCTN", "body": "<export><trial/></export>"},
        {"page_id": 7, "source": "ISRCTN", "body": "<trials></trials>"},
        {"page_id": 8, "source": "WHO_ICTRP", "body": "No records found <div id='GridView1'></div>"},
        {"page_id": 9, "source": "WHO_ICTRP", "body": "<html>no grid</html>"},
        {"page_id": 10, "source": "WHO_ICTRP", "body": WHO_GRID},
        {"page_id": 11, "source": "ISRCTN", "body": None},
        {"page_id": 12, "source": "OTHER", "body": None},
    ]
    assert _labels(spark, rows) == {
        1: "ok", 2: "http_error", 3: "ok", 4: "html_not_xml", 5: "bad_xml", 6: "bad_xml", 7: "ok",
        8: "no_records", 9: "no_grid", 10: "ok", 11: "bad_xml", 12: "ok",
    }


def test_quarantine_holds_the_rejects(spark):
    rows = [{"page_id": 1, "source": "EUCTR", "body": "x", "http_status": 404},
            {"page_id": 2, "source": "EUCTR", "body": "x"}]
    q = page_ops.quarantine(page_ops.page_triage(pages_frame(spark, rows))).collect()
    assert [(r["page_id"], r["label"]) for r in q] == [(1, "http_error")]


def test_next_page_flags(spark):
    rows = [
        {"page_id": 1, "source": "EUCTR", "body": EUCTR_NEXT},
        {"page_id": 2, "source": "EUCTR", "body": EUCTR_ROW + '<a href="?page=3">&raquo;</a>'},
        {"page_id": 3, "source": "EUCTR", "body": EUCTR_ROW + '<a href="/other">Next</a>'},
        {"page_id": 4, "source": "EUCTR", "body": EUCTR_ROW + '<a href="?page=2">next</a>'},
        {"page_id": 5, "source": "WHO_ICTRP", "body": WHO_GRID + "__doPostBack('GridView1','Page$2')"},
        {"page_id": 6, "source": "WHO_ICTRP", "body": WHO_GRID + "&#39;Page$2&#39;", "page_no": 1},
        {"page_id": 7, "source": "WHO_ICTRP", "body": WHO_GRID + "'Page$2'", "page_no": 2},
        {"page_id": 8, "source": "ISRCTN", "body": ISRCTN_XML + "'Page$2'"},
        {"page_id": 9, "source": "EUCTR", "body": EUCTR_NEXT, "http_status": 500},
    ]
    flags = {r["page_id"]: r["has_next"] for r in chain.next_page_flags(pages_frame(spark, rows)).collect()}
    assert flags == {1: True, 2: True, 3: False, 4: False, 5: True, 6: True, 7: False, 8: False}


def test_chain_cuts(spark):
    who_next = WHO_GRID + "'Page$2'"
    rows = [
        # EUCTR: page 2 has no next link, so page 3 is cut; page 2 landed twice.
        {"page_id": 1, "source": "EUCTR", "page_no": 1, "body": EUCTR_NEXT},
        {"page_id": 2, "source": "EUCTR", "page_no": 2, "body": EUCTR_ROW},
        {"page_id": 3, "source": "EUCTR", "page_no": 3, "body": EUCTR_ROW},
        {"page_id": 20, "source": "EUCTR", "page_no": 2, "body": EUCTR_NEXT},
        # EUCTR, another search: page 1 is an error, nothing after it is kept.
        {"page_id": 4, "source": "EUCTR", "query": "flu", "page_no": 1, "body": "x", "http_status": 503},
        {"page_id": 5, "source": "EUCTR", "query": "flu", "page_no": 2, "body": EUCTR_NEXT},
        # WHO: an empty first page does not stop the chain.
        {"page_id": 6, "source": "WHO_ICTRP", "page_no": 1,
         "body": "<table id='GridView1'></table>No records found 'Page$2'"},
        {"page_id": 7, "source": "WHO_ICTRP", "page_no": 2, "body": who_next},
        # ISRCTN stops after page 1; a gap (missing page 2) cuts page 3.
        {"page_id": 8, "source": "ISRCTN", "page_no": 1, "body": ISRCTN_XML},
        {"page_id": 9, "source": "ISRCTN", "page_no": 2, "body": ISRCTN_XML},
        {"page_id": 10, "source": "EUCTR", "query": "gap", "page_no": 1, "body": EUCTR_NEXT},
        {"page_id": 11, "source": "EUCTR", "query": "gap", "page_no": 3, "body": EUCTR_NEXT},
    ]
    df = pages_frame(spark, rows)
    kept = {r["page_id"]: r["kept"] for r in chain.page_chain(df, max_pages=5).collect()}
    assert kept == {1: True, 2: True, 3: False, 4: False, 5: False, 6: True, 7: True, 8: True, 9: False,
                    10: True, 11: False}
    capped = {r["page_id"]: r["kept"] for r in chain.page_chain(df).collect()}
    assert {p for p, k in capped.items() if k} == {1, 6, 8, 10}


def test_failed_sources(spark):
    rows = [
        {"page_id": 1, "run_id": 1, "source": "ISRCTN", "query": "a", "body": "<html>blocked</html>"},
        {"page_id": 2, "run_id": 1, "source": "ISRCTN", "query": "b", "body": ISRCTN_XML},
        {"page_id": 3, "run_id": 1, "source": "ISRCTN", "query": "c", "page_no": 2, "body": ISRCTN_XML},
        {"page_id": 4, "run_id": 1, "source": "WHO_ICTRP", "query": "a", "body": "<p>nothing</p>"},
        {"page_id": 5, "run_id": 1, "source": "WHO_ICTRP", "query": "b", "body": "No records found"},
        {"page_id": 6, "run_id": 1, "source": "WHO_ICTRP", "query": "c", "body": "x", "http_status": 429},
        {"page_id": 7, "run_id": 1, "source": "EUCTR", "query": "a", "body": "x", "http_status": 500},
        # A re-landed copy of a good page 1 does not decide anything: the first landing does.
        {"page_id": 8, "run_id": 2, "source": "ISRCTN", "query": "a", "body": ISRCTN_XML},
        {"page_id": 9, "run_id": 2, "source": "ISRCTN", "query": "a", "body": "<html></html>"},
    ]
    failed = {(r["run_id"], r["source"], r["query"]): r["reason"]
              for r in chain.drop_failed_sources(pages_frame(spark, rows)).collect()}
    assert failed == {
        (1, "ISRCTN", "a"): "html_not_xml",
        (1, "ISRCTN", "c"): "missing",
        (1, "WHO_ICTRP", "a"): "no_grid",
        (1, "WHO_ICTRP", "c"): "http_error",
    }


def test_relanded_pages_keep_the_lowest_page_id(spark):
    rows = [{"page_id": 5, "source": "EUCTR", "body": "b"}, {"page_id": 3, "source": "EUCTR", "body": "a"},
            {"page_id": 4, "source": "EUCTR", "page_no": 2, "body": "c"}]
    got = sorted((r["page_id"], r["body"]) for r in page_ops.dedupe_relanded_pages(pages_frame(spark, rows)).collect())
    assert got == [(3, "a"), (4, "c")]


def test_raw_page_files_read_as_landed_pages(spark, tmp_path):
    import os

    from registrum.sources import euctr as euctr_src

    files = {
        "source=EUCTR/run_id=7/query=asthma/page-1.html": EUCTR_NEXT,
        "source=EUCTR/run_id=7/query=asthma/page-2.html": EUCTR_ROW,
        "source=ISRCTN/run_id=7/query=asthma/page-1.xml": ISRCTN_XML,
    }
    for rel, body in files.items():
        path = tmp_path / rel
        os.makedirs(path.parent, exist_ok=True)
        path.write_text(body, encoding="utf-8")
    pages = page_ops.read_raw_pages(spark, str(tmp_path))
    rows = sorted((r["source"], r["run_id"], r["query"], r["page_no"], r["http_status"], r["body"])
                  for r in pages.collect())
    assert rows == [("EUCTR", 7, "asthma", 1, 200, EUCTR_NEXT), ("EUCTR", 7, "asthma", 2, 200, EUCTR_ROW),
                    ("ISRCTN", 7, "asthma", 1, 200, ISRCTN_XML)]
    assert pages.select("page_id").distinct().count() == 3
    assert pages.schema.fieldNames() == page_ops.LANDED_PAGE_COLUMNS
    only = pages.where("source = 'EUCTR'")
    assert "PartitionFilters: [isnotnull(source" in only._jdf.queryExecution().executedPlan().toString()
    assert euctr_src.euctr_trials(pages, _codes(spark)).count() == 2


def _codes(spark):
    from pagekit import codes_frame

    return codes_frame(spark)


def test_a_large_batch_is_parsed_in_small_parts():
    pages = pa.RecordBatch.from_pydict({"page_id": range(1234), "_rules": ["EUCTR"] * 1234, "_body": [f"<a href='?page={n}'>Next</a>" for n in range(1234)]})
    found = list(parse.parse_batches([pages, pages.slice(0, 0)], ("page_id",)))
    assert max(part.num_rows for part in found) <= parse.PAGES_AT_ONCE
    rows = [row for part in found for row in part.to_pylist()]
    assert [(r["page_id"], r["links"][0]["href"]) for r in rows] == [(n, f"?page={n}") for n in range(1234)]

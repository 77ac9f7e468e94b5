"""Trial extraction from landed pages: EUCTR blocks, the WHO grid and XML exports.

Every page here is made up for the test; the shapes follow the registries'
result pages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pagekit import EUCTR_ROW, ISRCTN_XML, T0, WHO_GRID, codes_frame, pages_frame
from registrum.sources import euctr as euctr_src
from registrum.sources import isrctn, registry, who


def _euctr(spark, body, page_id=1):
    return pages_frame(spark, [{"page_id": page_id, "source": "EUCTR", "body": body}])


def test_euctr_row_gives_the_expected_trial(spark):
    rows = euctr_src.euctr_trials(_euctr(spark, EUCTR_ROW), codes_frame(spark)).collect()
    assert len(rows) == 1
    r = rows[0].asDict()
    assert r["id"] == "2017-004821-36" and r["source"] == "EUCTR" and r["pos"] == 0
    assert r["title"] == "Phase II comparison of two inhaled doses"
    assert r["sponsor"] == "Northfield Institute"
    assert (r["status"], r["phase"]) == ("completed", "phase_2")
    assert (r["start_date"], r["end_date"]) == (dt.date(2018, 11, 2), None)
    assert r["conditions"] == ["Chronic cough"]
    assert r["interventions"] == ["Population: Children, Adults", "Gender: Male"]
    assert r["countries"] == ["Germany", "Austria", "XX"]
    assert r["source_url"] == "https://www.clinicaltrialsregister.eu/ctr-search/trial/2017-004821-36/DE"
    assert r["ingested_at"] == T0 + dt.timedelta(minutes=1)


def test_euctr_tiers(spark):
    tier1 = '<table class="result x"><tr><td>2017-004821-36 Full Title: one</td></tr></table>' \
            '<table class="result"><tr><td>2012-000123-45 Full Title: two</td></tr></table>'
    tier3 = '<div>Full Title: three <a href="/ctr-search/trial/2013-000123-45/FR">open</a></div>' \
            '<div>no id <a href="/elsewhere/2014-000123-45">x</a></div>'
    # Cell texts are joined without a separator, so an id touching the next
    # cell's letters has no boundary and the second row yields no block.
    touching = "<table><tr><td>2015-000123-45</td> <td>Full Title: t</td></tr>" \
               "<tr><td>2016-000123-45</td><td>Full Title: glued</td></tr></table>"
    pages = pages_frame(spark, [
        {"page_id": 1, "source": "EUCTR", "body": tier1},
        {"page_id": 2, "source": "EUCTR", "body": tier3},
        {"page_id": 3, "source": "EUCTR", "body": touching},
        {"page_id": 4, "source": "EUCTR", "body": "", "http_status": 200},
        {"page_id": 5, "source": "EUCTR", "body": EUCTR_ROW, "http_status": 503},
    ])
    blocks = {(r["page_id"], r["pos"]): r for r in euctr_src.euctr_record_blocks(pages).collect()}
    assert {k: (v["tier"], v["id"]) for k, v in blocks.items()} == {
        (1, 0): (1, "2017-004821-36"),
        (1, 1): (1, "2012-000123-45"),
        (2, 0): (3, "2013-000123-45"),
        (3, 0): (2, "2015-000123-45"),
    }
    assert "Full Title: three" in blocks[(2, 0)]["text"]


def test_first_block_per_id_within_a_page(spark):
    body = "<table>" + EUCTR_ROW.replace("<table>", "").replace("</table>", "") * 2 + "</table>"
    pages = pages_frame(spark, [{"page_id": 7, "source": "EUCTR", "body": body},
                                {"page_id": 8, "source": "EUCTR", "body": EUCTR_ROW}])
    blocks = euctr_src.euctr_record_blocks(pages).where(F.col("page_id") == 7).count()
    kept = [(r["page_id"], r["pos"]) for r in euctr_src.first_per_page(pages).orderBy("page_id").collect()]
    assert blocks == 2
    assert kept == [(7, 0), (8, 0)]


def test_euctr_without_protocol_and_with_a_tied_vote(spark):
    no_protocol = EUCTR_ROW.replace("<td>Trial protocol: DE (Completed) AT (Completed) XX (Ongoing)</td>", "")
    tie = EUCTR_ROW.replace("DE (Completed) AT (Completed) XX (Ongoing)", "DE (Ongoing) AT (Completed)")
    pages = pages_frame(spark, [{"page_id": 1, "source": "EUCTR", "body": no_protocol},
                                {"page_id": 2, "source": "EUCTR", "body": tie}])
    rows = {r["page_id"]: r for r in euctr_src.euctr_trials(pages, codes_frame(spark)).collect()}
    assert rows[1]["status"] == "unknown" and rows[1]["countries"] == []
    assert rows[1]["source_url"] == "https://www.clinicaltrialsregister.eu/ctr-search/search?query=2017-004821-36"
    assert rows[2]["status"] == "completed" and rows[2]["countries"] == ["Germany", "Austria"]


def test_who_grid(spark):
    pages = pages_frame(spark, [{"page_id": 3, "source": "WHO_ICTRP", "body": WHO_GRID}])
    rows = who.who_grid_trials(pages).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["pos"], r["id"], r["title"], r["status"]) == (0, "CTRI/2020/01", "Study B", "recruiting")
    assert (r["phase"], r["sponsor"], r["conditions"], r["countries"]) == ("", "", [], [])
    assert r["start_date"] == dt.date(2020, 4, 3)
    assert r["source_url"] == "https://trialsearch.who.int/Trial2.aspx?TrialID=CTRI%2F2020%2F01"


def test_who_nested_pager_row_of_seven_cells_counts(spark):
    pager = "<tr><td><table><tr>" + "<td>p</td>" * 7 + "</tr></table></td></tr>"
    body = WHO_GRID.replace("</table></body>", pager + "</table></body>")
    rows = who.who_grid_trials(pages_frame(spark, [{"page_id": 3, "source": "WHO_ICTRP", "body": body}])).collect()
    # The outer row holds eight td descendants, the nested pager row seven.
    assert sorted((r["pos"], r["id"]) for r in rows) == [(0, "CTRI/2020/01"), (2, "p")]


def test_xml_export(spark):
    pages = pages_frame(spark, [{"page_id": 4, "source": "ISRCTN", "body": ISRCTN_XML}])
    rows = isrctn.xml_trials(pages).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["pos"], r["id"], r["title"], r["status"], r["phase"]) == (
        0, "ISRCTN00000001", "Study C", "terminated", "phase_1")
    assert r["start_date"] == dt.date(2019, 3, 1)
    assert r["countries"] == ["Spain"]
    assert r["conditions"] == ["Asthma", "asthma", "COPD"]
    assert r["source_url"] == "https://www.isrctn.com/ISRCTN00000001"


def test_xml_fallbacks_test_before_trimming(spark):
    body = """<trials><trial><main><trial_id>ISRCTN2</trial_id><public_title> </public_title>
      <scientific_title> Sci </scientific_title><url> </url><date_enrolment> </date_enrolment>
      <date_registration>2019</date_registration></main>
      <health_condition_keyword><hc_keyword> <i>Flu</i> </hc_keyword><hc_keyword>flu</hc_keyword></health_condition_keyword>
      </trial><trial><main><trial_id>ISRCTN3</trial_id><date_enrolment>bad</date_enrolment>
      <date_registration>2019</date_registration></main></trial></trials>"""
    pages = pages_frame(spark, [{"page_id": 5, "source": "ISRCTN", "body": body}])
    rows = {r["id"]: r for r in isrctn.field_fallbacks(pages).collect()}
    assert rows["ISRCTN2"]["title"] == "Sci"
    assert rows["ISRCTN2"]["source_url"] == ""
    assert rows["ISRCTN2"]["date_text"] == " "
    assert rows["ISRCTN2"]["conditions"] == ["Flu"]
    assert rows["ISRCTN3"]["source_url"] == "https://www.isrctn.com/ISRCTN3"
    trials = {r["id"]: r for r in isrctn.xml_trials(pages).collect()}
    assert trials["ISRCTN2"]["start_date"] is None and trials["ISRCTN3"]["start_date"] is None


def test_union_keeps_every_row(spark):
    pages = pages_frame(spark, [
        {"page_id": 1, "source": "EUCTR", "body": EUCTR_ROW},
        {"page_id": 2, "source": "EUCTR", "body": EUCTR_ROW},
        {"page_id": 3, "source": "WHO_ICTRP", "body": WHO_GRID},
        {"page_id": 4, "source": "ISRCTN", "body": ISRCTN_XML},
    ])
    union = registry.union_sources(pages, codes_frame(spark))
    assert union.count() == 4
    assert sorted(r["source"] for r in union.collect()) == ["EUCTR", "EUCTR", "ISRCTN", "WHO_ICTRP"]


def test_extraction_round_trip_through_rendered_pages(spark):
    """Pages rendered from known values parse back to those values."""
    trials = [(f"20{10 + i % 10}-{i:06d}-{i % 100:02d}", f"Title number {i}", f"Sponsor {i % 7}",
               ["DE", "AT", "FR"][i % 3], ["Completed", "Ongoing"][i % 2]) for i in range(60)]
    pages = []
    for p in range(3):
        rows = "".join(
            f'<table class="result"><tr><td><a href="/ctr-search/trial/{t[0]}/{t[3]}">{t[0]}</a></td>'
            f"<td>Sponsor Name: {t[2]}</td><td>Full Title: {t[1]}</td>"
            f"<td>Trial protocol: {t[3]} ({t[4]})</td></tr></table>"
            for t in trials[p * 20:(p + 1) * 20]
        )
        pages.append({"page_id": 10 + p, "source": "EUCTR", "body": f"<html><body>{rows}</body></html>"})
    got = euctr_src.euctr_trials(pages_frame(spark, pages), codes_frame(spark))
    names = {"DE": "Germany", "AT": "Austria", "FR": "France"}
    want = {(10 + i // 20, i % 20, t[0], t[1], t[2], t[4].lower(), names[t[3]]) for i, t in enumerate(trials)}
    have = {(r["page_id"], r["pos"], r["id"], r["title"], r["sponsor"], r["status"], r["countries"][0])
            for r in got.collect()}
    assert have == want


def test_euctr_address_for_unknown_and_missing_countries(spark):
    unknown_first = EUCTR_ROW.replace("DE (Completed) AT (Completed) XX (Ongoing)", "XX (Ongoing) DE (Completed)")
    # No pair closes its bracket, so the block has no countries but a raw code.
    raw_only = EUCTR_ROW.replace("DE (Completed) AT (Completed) XX (Ongoing)", "FR (Ongoing")
    pages = pages_frame(spark, [{"page_id": 1, "source": "EUCTR", "body": unknown_first},
                                {"page_id": 2, "source": "EUCTR", "body": raw_only}])
    rows = {r["page_id"]: r for r in euctr_src.euctr_trials(pages, codes_frame(spark)).collect()}
    assert rows[1]["countries"] == ["XX", "Germany"]
    assert rows[1]["source_url"] == "https://www.clinicaltrialsregister.eu/ctr-search/trial/2017-004821-36/XX"
    assert rows[2]["countries"] == []
    assert rows[2]["source_url"] == "https://www.clinicaltrialsregister.eu/ctr-search/trial/2017-004821-36/FR"


def test_cells_of_a_nested_table_belong_to_its_own_rows(spark):
    row = "<tr><td>Recruiting</td><td></td><td>{}</td><td></td><td>{}</td><td>03/04/2020</td><td></td></tr>"
    nested = "<table><tr><th>Part</th><td>a</td><td>b</td></tr></table>"
    pager = f"<tr><td colspan='7'><table>{row.format('N-2', 'Inner row')}</table></td></tr>"
    body = f"<table id='GridView1'>{row.format('N-1', 'Title ' + nested)}{pager}</table>"
    rows = who.who_grid_trials(pages_frame(spark, [{"page_id": 1, "source": "WHO_ICTRP", "body": body}])).collect()
    assert [(r.pos, r.id, r.title) for r in rows] == [(0, "N-1", "Title Partab"), (1, "N-2", "Inner row")]


def test_keyword_lists_of_exports_lose_their_markup(spark):
    body = (
        "<trials><trial><main><trial_id>I-1</trial_id></main>"
        "<intervention_keyword><i_keyword>&lt;b&gt;Drug&lt;/b&gt;  A</i_keyword></intervention_keyword>"
        "<countries><country2>&lt;i&gt;Spain&lt;/i&gt;</country2></countries></trial></trials>"
    )
    row = isrctn.xml_trials(pages_frame(spark, [{"page_id": 1, "source": "ISRCTN", "body": body}])).first()
    assert (row.interventions, row.countries) == (["Drug A"], ["Spain"])

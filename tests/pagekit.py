"""Building small landed-page tables for tests. All pages here are made up."""

from __future__ import annotations

import datetime as dt

from registrum.schemas import COUNTRY_CODES, LANDED_PAGES, SOURCE_PRIORITIES

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def pages_frame(spark, rows):
    """rows: dicts with page_id, source, body and optional run_id, query, page_no,
    http_status, fetched_at, landed_at."""
    full = []
    for r in rows:
        fetched = r.get("fetched_at", T0 + dt.timedelta(minutes=r["page_id"]))
        full.append(
            (
                r["page_id"],
                r.get("run_id", 1),
                r["source"],
                r.get("query", "asthma"),
                r.get("page_no", 1),
                r.get("http_status", 200),
                r["body"],
                fetched,
                r.get("landed_at", fetched + dt.timedelta(seconds=5)),
            )
        )
    return spark.createDataFrame(full, LANDED_PAGES)


def codes_frame(spark):
    return spark.createDataFrame(
        [("DE", "Germany"), ("AT", "Austria"), ("ES", "Spain"), ("FR", "France")], COUNTRY_CODES
    )


def priorities_frame(spark):
    return spark.createDataFrame([("EUCTR", 1), ("ISRCTN", 2), ("WHO_ICTRP", 3)], SOURCE_PRIORITIES)


EUCTR_ROW = """<table><tr>
  <td>Full Title: Phase II comparison of two inhaled doses <br> Medical condition: Chronic cough</td>
  <td>Trial protocol: DE (Completed) AT (Completed) XX (Ongoing)</td>
  <td><a href="/ctr-search/trial/2017-004821-36/DE">details</a> of <i>2017-004821-36</i> <b>Start Date*:</b> 2018-11-02</td>
  <td>Population Age: Children, Adults</td> <td>Gender: Male</td>
  <td>Sponsor Name: Northfield Institute</td>
</tr></table>"""

WHO_GRID = """<html><body><table id="GridView1">
  <tr><th>Status</th><th></th><th>ID</th><th></th><th>Title</th><th>Date</th><th></th></tr>
  <tr><td>Not Recruiting</td><td></td><td> CTRI/2020/01 </td><td></td><td>Study B</td><td>03/04/2020</td><td></td></tr>
  <tr><td>Recruiting</td><td></td><td> </td><td></td><td>No ID</td><td></td><td></td></tr>
  <tr><td>1</td><td>2</td></tr>
</table></body></html>"""

ISRCTN_XML = """<trials>
  <trial>
    <main>
      <trial_id> ISRCTN00000001 </trial_id><public_title/><scientific_title>Study C</scientific_title>
      <recruitment_status>Stopped</recruitment_status><phase>Phase III</phase>
      <date_registration>March 2019</date_registration><hc_freetext>Asthma; ;asthma;COPD</hc_freetext>
    </main>
    <countries><country2>Spain</country2><country2>SPAIN</country2></countries>
  </trial>
  <trial><main><trial_id/></main></trial>
</trials>"""

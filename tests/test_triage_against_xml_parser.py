"""ISRCTN triage labels against a brute-force check with Python's XML parser.

A page is 'ok' when its body is one well-formed XML document whose root element
is trials; the label must say the same for every landed ISRCTN page.
"""

from __future__ import annotations

import os
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from registrum import tables
from registrum.sources import pages as page_ops


def _expected(status, body):
    if status != 200:
        return "http_error"
    text = body or ""
    head = text.strip()[:300]
    if "<html" in head or "<!DOCTYPE" in head:
        return "html_not_xml"
    try:
        root = ET.fromstring(text)
    except ET.ParseError:
        return "bad_xml"
    return "ok" if root.tag == "trials" else "bad_xml"


@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_isrctn_labels_match_a_strict_xml_parse(spark, data_dir, folder_name):
    landed = tables.landed_pages(spark, os.path.join(data_dir, folder_name)).where(F.col("source") == "ISRCTN")
    got = {r["page_id"]: r["label"] for r in page_ops.page_triage(landed).collect()}
    want = {r["page_id"]: _expected(r["http_status"], r["body"])
            for r in landed.select("page_id", "http_status", "body").collect()}
    assert got == want

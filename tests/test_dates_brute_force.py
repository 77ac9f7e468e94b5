"""Date parsing against a brute-force reading of the format rules.

The date texts are generated for the test: valid dates written in every format,
plus near misses (impossible days, one-digit fields, short month names).
"""

from __future__ import annotations

import calendar
import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from registrum.functions import dates

MONTHS = [m.lower() for m in calendar.month_name[1:]]
ABBR = [m.lower() for m in calendar.month_abbr[1:]]


def _date(y, m, d):
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def _by_format(text, fmt):
    if fmt == "yyyy-MM-dd" and (m := re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})", text)):
        return _date(int(m[1]), int(m[2]), int(m[3]))
    if fmt == "dd/MM/yyyy" and (m := re.fullmatch(r"(\d{2})/(\d{2})/(\d{4})", text)):
        return _date(int(m[3]), int(m[2]), int(m[1]))
    if fmt == "MM/dd/yyyy" and (m := re.fullmatch(r"(\d{2})/(\d{2})/(\d{4})", text)):
        return _date(int(m[3]), int(m[1]), int(m[2]))
    if fmt == "d MMMM yyyy" and (m := re.fullmatch(r"(\d{1,2}) ([A-Za-z]+) (\d{4})", text)):
        return _date(int(m[3]), MONTHS.index(m[2].lower()) + 1, int(m[1])) if m[2].lower() in MONTHS else None
    if fmt == "MMMM yyyy" and (m := re.fullmatch(r"([A-Za-z]+) (\d{4})", text)):
        return _date(int(m[2]), MONTHS.index(m[1].lower()) + 1, 1) if m[1].lower() in MONTHS else None
    if fmt == "yyyy" and re.fullmatch(r"\d{4}", text):
        return _date(int(text), 1, 1)
    if fmt == "dd-MMM-yyyy" and (m := re.fullmatch(r"(\d{2})-([A-Za-z]{3})-(\d{4})", text)):
        return _date(int(m[3]), ABBR.index(m[2].lower()) + 1, int(m[1])) if m[2].lower() in ABBR else None
    if fmt == "yyyy-MM" and (m := re.fullmatch(r"(\d{4})-(\d{2})", text)):
        return _date(int(m[1]), int(m[2]), 1)
    return None


EIGHT = ["yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy", "d MMMM yyyy", "MMMM yyyy", "yyyy", "dd-MMM-yyyy", "yyyy-MM"]
FOUR = [EIGHT[i] for i in (0, 1, 4, 5)]


def brute(text, formats):
    if text is None:
        return None
    text = text.strip()
    for fmt in formats:
        found = _by_format(text, fmt)
        if found is not None:
            return found
    return None


def _written(y, m, d, style, case):
    month = calendar.month_name[m]
    month = {0: month, 1: month.lower(), 2: month.upper()}[case]
    abbr = calendar.month_abbr[m]
    return [f"{y:04d}-{m:02d}-{d:02d}", f"{d:02d}/{m:02d}/{y:04d}", f"{m:02d}/{d:02d}/{y:04d}", f"{d} {month} {y}",
            f"{month} {y}", f"{y:04d}", f"{d:02d}-{abbr}-{y}", f"{y:04d}-{m:02d}", f"{d}/{m}/{y}", f"{d} {abbr} {y}",
            f" {y:04d}-{m:02d}-{d:02d} ", f"{y:04d}-{m:02d}-{d:02d}x"][style]


TEXTS = st.one_of(
    st.none(),
    st.builds(_written, st.integers(1900, 2100), st.integers(1, 12), st.integers(1, 31), st.integers(0, 11),
              st.integers(0, 2)),
    st.text(alphabet="0123456789/- JanMarchDecxy", max_size=14),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(TEXTS, min_size=1, max_size=60))
def test_dates_match_the_brute_force_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [(r["a"], r["b"]) for r in df.select(
        "i", dates.parse_dates(F.col("v")).alias("a"), dates.parse_grid_dates(F.col("v")).alias("b")
    ).orderBy("i").collect()]
    assert got == [(brute(v, EIGHT), brute(v, FOUR)) for v in values]

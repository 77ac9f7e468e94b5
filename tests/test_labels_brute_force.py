"""EUCTR label values against a brute-force reading of the rule.

The block texts are generated for the test from label spellings in random case,
starred labels, filler words and Unicode spaces.
"""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from registrum.functions import euctr

LABELS = ["Full Title", "Sponsor Name", "Start Date", "Medical condition", "Population Age", "Gender", "Phase"]
_WS = re.compile(r"\s+")  # Python's \s covers the Unicode spaces, as Java's (?U)\s does


def brute(text: str, label: str) -> str:
    low = text.lower()
    at = low.find(label.lower() + ":")
    if at >= 0:
        start = at + len(label) + 1
    else:
        at = low.find(label.lower() + "*:")
        if at < 0:
            return ""
        start = at + len(label) + 2
    end = len(text)
    for stop in euctr.STOP_LABELS:
        if stop.lower() == label.lower():
            continue
        found = low.find(stop.lower() + ":", start)
        if found >= 0:
            end = min(end, found)
    return _WS.sub(" ", text[start:end]).strip(" ")


def _spelled(word, upper):
    return word.upper() if upper else word


PIECE = st.one_of(
    st.builds(lambda w, u, star: _spelled(w, u) + ("*:" if star else ":"),
              st.sampled_from(euctr.STOP_LABELS + ["Phase"]), st.booleans(), st.booleans()),
    st.sampled_from(["alpha", "Beta 2", "x", "(DE)", "é", "12/03/2020", "Phase", "Title"]),
    st.sampled_from([" ", "  ", "\t", "\n", "\u00a0", "\u3000"]),
)
TEXT = st.lists(PIECE, max_size=14).map("".join)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(TEXT, min_size=1, max_size=40))
def test_label_values_match_the_brute_force_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    cols = [euctr.extract_label(F.col("t"), label).alias(f"l{k}") for k, label in enumerate(LABELS)]
    got = [tuple(r[1:]) for r in df.select("i", *cols).orderBy("i").collect()]
    assert got == [tuple(brute(t, label) for label in LABELS) for t in texts]

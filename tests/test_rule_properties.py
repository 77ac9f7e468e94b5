"""Generated messy text: each Spark column rule agrees with its DuckDB spelling.

The strings are made up: Unicode spaces, markup, mixed case, dashes and the
words the vocabularies look for, joined at random.
"""

from __future__ import annotations

import duckdb
import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from registrum import sql_fragments as sq
from registrum.functions import arrays, euctr, ids, text, vocab

PIECES = [" ", "\t", "\n", "\u00a0", "\u3000", "\u2003", "\u0085", "<b>", "</b>", "<", ">", "&amp;", "a", "B", "é",
          "-", "/", "Phase", "phase", " I", "II", "iv", "1", "2", "3", "b", "Not yet", "recruiting", "Completed",
          "stopped", "n/a", "2011-000123-45", "x2011-000123-45", "EUCTR", "Ünï", ";"]
TEXT = st.one_of(st.none(), st.lists(st.sampled_from(PIECES), max_size=8).map("".join))
TEXTS = st.lists(TEXT, min_size=1, max_size=40)

RULES = {
    "trim": (lambda c: text.utrim(c), lambda x: sq.utrim(x)),
    "strip": (text.strip_markup, sq.strip_markup),
    "status": (vocab.normalise_status, sq.normalise_status),
    "phase": (vocab.normalise_phase, sq.normalise_phase),
    "key": (ids.normalise_id, sq.normalise_id),
    "title_phase": (euctr.phase_from_title,
                    lambda x: f"regexp_extract(coalesce({x}, ''), '{euctr.PHASE_TOKEN_PATTERN}', 1)"),
    "eudract": (ids.extract_registry_id,
                lambda x: f"nullif(regexp_extract({x}, '(?:^|[^A-Za-z0-9_])({sq.EUDRACT})(?:[^A-Za-z0-9_]|$)', 1), '')"),
}
SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(values=TEXTS)
def test_text_rules_agree(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = df.select("i", *[spark_rule(F.col("v")).alias(n) for n, (spark_rule, _) in RULES.items()]).orderBy("i")
    con = duckdb.connect()
    con.register("t", pa.table({"i": list(range(len(values))), "v": pa.array(values, pa.string())}))
    want = con.execute(
        "SELECT i, " + ", ".join(f"{sql_rule('v')} AS {n}" for n, (_, sql_rule) in RULES.items()) + " FROM t ORDER BY i"
    ).fetchall()
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in want]


@SLOW
@given(lists=st.lists(st.one_of(st.none(), st.lists(TEXT, max_size=6)), min_size=1, max_size=30))
def test_list_cleaning_agrees_and_is_idempotent(spark, lists):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lists)], "i int, l array<string>")
    cleaned = df.select(
        "i", arrays.clean_array(F.col("l")).alias("p"), arrays.clean_array(F.col("l"), markup=True).alias("m")
    )
    got = [(r["i"], r["p"], r["m"]) for r in cleaned.orderBy("i").collect()]
    con = duckdb.connect()
    con.register("t", pa.table({"i": list(range(len(lists))), "l": pa.array(lists, pa.list_(pa.string()))}))
    want = con.execute(
        f"SELECT i, {sq.clean_array('l')}, {sq.clean_array('l', markup=True)} FROM t ORDER BY i"
    ).fetchall()
    assert got == [tuple(r) for r in want]
    again = cleaned.select(arrays.clean_array(F.col("p")).alias("p2"), "p").collect()
    assert all(r["p2"] == r["p"] for r in again)

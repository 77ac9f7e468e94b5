"""Column rules on hand-written values: vocabularies, ids, lists, text and dates."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from registrum.functions import arrays, dates, euctr, ids, text, urls, vocab


def one_column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.select("i", expr(F.col("v")).alias("out")).orderBy("i").select("out").collect()]


def test_status_one_pass(spark):
    raw = ["Not yet recruiting", "Completed", "Stopped", "Planned", "Suspended", "Withdrawn", " Ongoing ", "", None]
    want = ["recruiting", "completed", "terminated", "not_yet_recruiting", "suspended", "withdrawn", "ongoing",
            "unknown", "unknown"]
    assert one_column(spark, raw, vocab.normalise_status) == want


def test_status_two_passes_turns_planned_into_recruiting(spark):
    twice = one_column(spark, ["Planned", "Completed", "Not recruiting"],
                       lambda c: vocab.normalise_status(vocab.normalise_status(c)))
    assert twice == ["recruiting", "completed", "recruiting"]


def test_phase_rules_and_idempotence(spark):
    raw = ["Phase III", "III", "Phase 2", "4", "Phase 1/2", "1/2", "2-3", "2b", "I/II", "N/A", None, " not applicable "]
    want = ["phase_1", "phase_3", "phase_2", "phase_4", "phase_1", "phase_1_2", "phase_2_3", "2b", "i/ii",
            "not_applicable", "not_applicable", "not_applicable"]
    assert one_column(spark, raw, vocab.normalise_phase) == want
    assert one_column(spark, want, vocab.normalise_phase) == want


def test_normalise_id_keeps_spaces(spark):
    assert one_column(spark, ["2011-000123-45", "ISRCTN-1", " A-b "], ids.normalise_id) == [
        "201100012345", "isrctn1", " ab "]


def test_registry_id_needs_ascii_boundaries(spark):
    raw = ["x 2011-000123-45 y", "a2011-000123-45", "é2011-000123-45é", "2011-000123-456", None, "none here",
           "2011-000123-4 then 2012-000999-01"]
    want = ["2011-000123-45", None, "2011-000123-45", None, None, None, "2012-000999-01"]
    assert one_column(spark, raw, ids.extract_registry_id) == want


def test_clean_array_plain_and_markup(spark):
    df = spark.createDataFrame(
        [(1, [" Cancer", "", "cancer", "Lung", "LUNG"]), (2, None), (3, ["<b>Asthma</b>", "asthma", " x "])],
        "i int, l array<string>",
    )
    out = df.select("i", arrays.clean_array(F.col("l")).alias("p"), arrays.clean_array(F.col("l"), markup=True).alias("m"))
    rows = {r["i"]: (r["p"], r["m"]) for r in out.collect()}
    assert rows[1] == (["Cancer", "Lung"], ["Cancer", "Lung"])
    assert rows[2] == ([], [])
    assert rows[3] == (["<b>Asthma</b>", "asthma", "x"], ["Asthma", "x"])
    again = out.select(arrays.clean_array(F.col("p")).alias("p2"), "p").collect()
    assert all(r["p2"] == r["p"] for r in again)


def test_split_clean_keeps_repeats(spark):
    got = one_column(spark, ["Asthma; ;asthma;COPD", "", None, "a.b"], lambda c: arrays.split_clean(c, ";"))
    assert got == [["Asthma", "asthma", "COPD"], [], [], ["a.b"]]
    assert one_column(spark, ["a.b.c"], lambda c: arrays.split_clean(c, "."))[0] == ["a", "b", "c"]


def test_strip_markup(spark):
    got = one_column(spark, ["<b>a</b>b &amp; c", None, "  <p>x   y</p> ", "a<", "<script>s</script>t"],
                     text.strip_markup)
    assert got == ["a b &amp; c", "", "x y", "a<", "s t"]


def test_context_snippet_counts_characters(spark):
    body = "ééé Trial protocol: DE"
    got = one_column(spark, [body, "none", None], lambda c: text.context_snippet(c, "Trial protocol:", 3))
    assert got == ["éé Tri", "", ""]


def test_extract_class_field(spark):
    raw = ['<td CLASS="Outcome"> <b>x</b>', "<div class='outcome'>  </div><p class=\"outcome\">y</p>",
           '<span data-x="outcome">z</span>', "nothing"]
    assert one_column(spark, raw, lambda c: text.extract_class_field(c, "outcome")) == ["", "y", "z", ""]


def test_labelled_fields(spark):
    def full_title(c):
        return euctr.extract_label(c, "Full Title")

    raw = ["Full Title: A  b Gender: F", "Full Title: A Phase: 2", "Full Title: A Start Date*: 2020", "nothing",
           "full title*: starred Medical condition: x", "Full Title: plain Full Title*: starred"]
    assert one_column(spark, raw, full_title) == ["A b", "A Phase: 2", "A Start Date*: 2020", "", "starred",
                                                   "plain Full Title*: starred"]


def test_phase_from_title(spark):
    raw = ["phase II study", "Phase I/II", "Phase 1/2", "Phase IIIb", "acute phase in adults", None, "PHASE\t3a"]
    assert one_column(spark, raw, euctr.phase_from_title) == ["II", "I", "1/2", "III", "i", "", "3a"]


def test_protocol_pairs_and_vote(spark):
    df = spark.createDataFrame(
        [(1, "Trial protocol: DE (Completed) AT (Completed) XX (Ongoing) DE (Ongoing) Trial results: none"),
         (2, "Trial protocol: DE (Ongoing) AT (Completed)"),
         (3, "no protocol here"),
         (4, "trial PROTOCOL: de (x) FR(Prematurely Ended)")],
        "i int, t string",
    )
    codes, statuses = euctr.protocol_pairs(euctr.protocol_segment(F.col("t")))
    staged = df.select("i", codes.alias("codes"), statuses.alias("statuses"))
    out = {r["i"]: r for r in staged.select("*", euctr.majority_status(F.col("statuses")).alias("status")).collect()}
    assert out[1]["codes"] == ["DE", "AT", "XX"]
    assert out[1]["statuses"] == ["Completed", "Completed", "Ongoing", "Ongoing"]
    assert out[1]["status"] == "completed"
    assert out[2]["status"] == "completed"
    assert (out[3]["codes"], out[3]["statuses"], out[3]["status"]) == ([], [], "unknown")
    assert out[4]["codes"] == ["FR"] and out[4]["status"] == "prematurely ended"


def test_eligibility_tags(spark):
    df = spark.createDataFrame([("Adults", "Female"), ("", "Male"), ("", "")], "a string, g string")
    got = [r[0] for r in df.select(euctr.eligibility_tags(F.col("a"), F.col("g"))).collect()]
    assert got == [["Population: Adults", "Gender: Female"], ["Gender: Male"], []]


@pytest.mark.parametrize(
    "raw, eight, four",
    [
        ("03/04/2020", dt.date(2020, 4, 3), dt.date(2020, 4, 3)),
        ("04/13/2020", dt.date(2020, 4, 13), None),
        ("5 March 2019", dt.date(2019, 3, 5), None),
        ("05-Mar-2019", dt.date(2019, 3, 5), None),
        ("March 2019", dt.date(2019, 3, 1), dt.date(2019, 3, 1)),
        ("march 2019", dt.date(2019, 3, 1), dt.date(2019, 3, 1)),
        ("2019-03", dt.date(2019, 3, 1), None),
        ("2019", dt.date(2019, 1, 1), dt.date(2019, 1, 1)),
        ("2019-03-05", dt.date(2019, 3, 5), dt.date(2019, 3, 5)),
        ("3/4/2020", None, None),
        ("2019-02-30", None, None),
        ("5 Mar 2019", None, None),
        ("", None, None),
        (None, None, None),
    ],
)
def test_dates(spark, raw, eight, four):
    df = spark.createDataFrame([(raw,)], "v string")
    row = df.select(dates.parse_dates(F.col("v")).alias("a"), dates.parse_grid_dates(F.col("v")).alias("b")).first()
    assert (row["a"], row["b"]) == (eight, four)


def test_urls(spark):
    df = spark.createDataFrame(
        [("EUCTR", "2011-000123-45", "DE"), ("EUCTR", "2011-000123-45", None), ("WHO_ICTRP", "CTRI/2020/01 a~*", None),
         ("ISRCTN", "ISRCTN1", None), ("OTHER", "x", None)],
        "s string, i string, c string",
    )
    got = [r[0] for r in df.select(urls.build_source_url(F.col("s"), F.col("i"), F.col("c"))).collect()]
    assert got == [
        "https://www.clinicaltrialsregister.eu/ctr-search/trial/2011-000123-45/DE",
        "https://www.clinicaltrialsregister.eu/ctr-search/search?query=2011-000123-45",
        "https://trialsearch.who.int/Trial2.aspx?TrialID=CTRI%2F2020%2F01+a~%2A",
        "https://www.isrctn.com/ISRCTN1",
        "",
    ]


def test_corrected_status_rules_read_negations_first(spark):
    raw = ["Not yet recruiting", "Not Recruiting", "Recruiting", "Planned", "Completed", "", "Ongoing"]
    want = ["not_yet_recruiting", "not_recruiting", "recruiting", "not_yet_recruiting", "completed", "unknown",
            "ongoing"]
    assert one_column(spark, raw, vocab.normalise_status_corrected) == want
    assert one_column(spark, want, vocab.normalise_status_corrected) == want


def test_corrected_phase_rules_match_whole_tokens(spark):
    raw = ["Phase III", "Phase II", "Phase IV", "Phase 1/2", "I/II", "phase ii/iii", "2b", "Phase 3a", "N/A",
           None, "Phase 1 acute", "IIb"]
    want = ["phase_3", "phase_2", "phase_4", "phase_1_2", "phase_1_2", "phase_2_3", "phase_2", "phase_3",
            "not_applicable", "not_applicable", "phase 1 acute", "phase_2"]
    assert one_column(spark, raw, vocab.normalise_phase_corrected) == want
    assert one_column(spark, want, vocab.normalise_phase_corrected) == want


def test_lookup_tables_are_read_behind_a_row_bound(spark):
    from registrum.functions import lookups

    table = spark.range(50).select(F.col("id").cast("string").alias("k"), (F.col("id") % 7).cast("string").alias("v"))
    forward, backward = lookups.read_two_way(table, "k", "v", max_rows=50)
    assert len(forward) == 50 and backward["0"] == "0"
    assert lookups.read_pairs(table, "k", "v", max_rows=50)["49"] == "0"
    with pytest.raises(ValueError):
        lookups.read_two_way(table, "k", "v", max_rows=49)
    with pytest.raises(ValueError):
        lookups.read_pairs(table, "k", "v", max_rows=10)

from __future__ import annotations

import re

from pyspark.sql import functions as F
from texts import documents, odd_texts, random_texts

from registrum.llm import quality


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places = {}
    for i in range(len(words) - 2):
        places.setdefault(tuple(words[i : i + 3]), []).append(i)
    repeated = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_a_plain_count(spark):
    texts = odd_texts() + random_texts(80) + ["a b c a b c", "x\ny\nx \nx", "tail\n\ntail"]
    rows = quality.text_measures(documents(spark, texts, measures="old")).select("doc_id", "measures.*").collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == {i: by_hand(t) for i, t in enumerate(texts)}


def measured(spark, rows):
    kind = "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint>"
    return spark.createDataFrame(rows, f"doc_id long, source string, measures {kind}")


GOOD, BAD, MIDDLING = (100, 500, 0, 0, 0), (10, 50, 0, 0, 0), (100, 500, 0, 0, 30)


def test_a_poor_host_is_held_to_stricter_rules(spark):
    rows = [(i, "poor", BAD) for i in range(90)] + [(100 + i, "fine", GOOD) for i in range(300)]
    rows += [(1, "poor", GOOD), (2, "poor", MIDDLING), (3, "fine", MIDDLING), (4, None, MIDDLING), (5, "small", BAD), (6, "small", MIDDLING)]
    df = measured(spark, [(1000 + i, s, m) for i, (_, s, m) in enumerate(rows)])
    hosts = quality.host_records(df)
    assert {r.host: r.poor_host for r in hosts.collect()} == {"poor": True, "fine": False, "small": False}
    kept = {r.doc_id: r.kept for r in quality.judge(df, hosts).collect()}
    assert [kept[1390 + i] for i in range(6)] == [True, False, True, True, False, True]


def test_a_host_is_poor_if_more_than_one_in_twenty_fail(spark):
    rows = [(i, "tenth", BAD if i % 10 == 0 else GOOD) for i in range(1000)] + [(2000 + i, "hundredth", BAD if i % 100 == 0 else GOOD) for i in range(1000)]
    rows += [(5000, "tenth", MIDDLING), (5001, "hundredth", MIDDLING)]
    df = measured(spark, rows)
    kept = {r.doc_id: r.kept for r in quality.judge(df, quality.host_records(df)).where("doc_id >= 5000").collect()}
    assert kept == {5000: False, 5001: True}


def test_odd_texts_of_one_and_of_several_hosts(spark):
    several = documents(spark, odd_texts() + random_texts(5))
    for docs in (several, several.withColumn("source", F.lit("only")), several.withColumn("source", F.lit(None).cast("string"))):
        df = quality.text_measures(docs)
        rows = quality.judge(df, quality.host_records(df)).collect()
        assert len(rows) == several.count() and not any(r.kept for r in rows if r.base_failed)


def test_empty_tables(spark):
    df = quality.text_measures(documents(spark, []))
    assert quality.judge(df, quality.host_records(df)).count() == 0

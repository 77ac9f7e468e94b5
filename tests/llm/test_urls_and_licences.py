from __future__ import annotations

import re
import textwrap

from texts import documents, odd_texts
from pyspark.sql import functions as F

from registrum.llm import licences, urls

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de", "block"), ("Org", "/fr/", "allow"), ("a.org", "", "block")]
URLS = [
    None, "", "no scheme/net/", "http://", "http://x.NET/A?b=/c", "https://www.example.net/en/1#top", "https://example.net/en", "http://net/", "http://net",
    "http://myexample.com/de/", "http://sub.example.com/dex", "http://example.com/DE/", "http://b.org/fr/x/y", "http://b.a.org", "http://a.org/fr/1",
    "ftp://u://x.net/", "http://..net/", "http://example.com?x=/de/", "http://x.net/" + "a/" * 300, "http://x.net/\n/b",
]


def by_hand(url):
    rest = (url or "").partition("://")[2]
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
    host = host.lower()
    fits = [
        (h.lower() + p, v) for h, p, v in RULES
        if (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)
    ]
    rule, verdict = min(fits, key=lambda x: (-len(x[0]), x[0]), default=(None, "allow"))
    return host, path, rule, verdict


def test_verdicts_equal_a_plain_match(spark):
    pages = spark.createDataFrame(list(enumerate(URLS * 2)), "page_id long, url string").withColumns({"rule": F.lit(1), "host": F.lit("old"), "word": F.lit(2)})
    found = urls.filter_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found} == {i: by_hand(u) for i, u in enumerate(URLS * 2)}
    assert len(found) == 2 * len(URLS)


def test_no_rules_and_no_pages(spark):
    none = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.b/c")], "page_id long, url string")
    assert urls.filter_urls(pages, none).first().verdict == "allow"
    assert urls.filter_urls(pages.limit(0), none).count() == 0


def test_notices_and_whole_texts(spark):
    mit = "Copyright (c) 2020 Some One\n\n" + licences.TEXTS["MIT"].upper().replace(",", " ;")
    texts = odd_texts() + [
        mit, "prose\nReleased under the MIT Licence.\nmore", "This work is licensed under the GNU General Public License, version 3.",
        "x\nLicensed under CC BY-NC 4.0.\nLicensed under the Apache License, Version 2.0.", "a license to talk about the MIT License at length",
    ]
    n = len(texts)
    found = {r.doc_id: (r.licences, r.whole_text) for r in licences.find_licences(documents(spark, texts), licences.known_licences(spark)).collect()}
    assert [found[n - 5 + k] for k in range(5)] == [
        (["MIT"], True), (["MIT"], False), (["GPL-3.0"], True), (["Apache-2.0", "CC-BY-NC-4.0"], False), ([], False),
    ]
    assert all(found[i] == ([], False) for i in range(n - 5)) and len(found) == n


def test_known_texts_are_told_by_the_filter_and_differ():
    every = [(k, t) for k, texts in licences.NOTICES.items() for t in texts] + list(licences.TEXTS.items())
    assert all(re.search(licences.TELLING, t) for _, t in every)


def test_no_two_licences_share_a_digest(spark):
    known = licences.known_licences(spark)
    assert known.count() == known.select("digest").distinct().count()


def test_extra_columns_stay_and_very_long_paths_are_cheap(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    long = ["http://x.net/" + "/" * 100_000, "http://" + "a." * 20_000 + "example.com/de/" + "b/" * 50_000]
    pages = spark.createDataFrame(list(enumerate(long)), "page_id long, url string").selectExpr("*", "'b' AS best", "1 AS of_host", "2 AS of_path", "3 AS start")
    found = urls.filter_urls(pages, rules).orderBy("page_id").collect()
    assert [(r.best, r.of_host, r.of_path, r.start, r.rule, r.verdict) for r in found] == [("b", 1, 2, 3, "net/", "block"), ("b", 1, 2, 3, "example.com/de", "block")]


def test_licence_files_with_and_without_their_title_lines(spark):
    texts, expected = [], []
    for name, text in licences.TEXTS.items():
        for title in ("", *licences.TITLES[name]):
            for width in (40, 72, 200):
                lines = textwrap.wrap(text, width)
                texts.append("\n".join([title, "", "Copyright (c) 1999, A. Holder", "© 2003 B", "", *lines]))
                expected.append(([name], True))
    texts += texts[:1] + ["", None]
    df = documents(spark, texts, licence="x", digest=1, whole=2)
    found = {r.doc_id: (r.licences, r.whole_text) for r in licences.find_licences(df.union(df), licences.known_licences(spark)).collect()}
    assert [found[i] for i in range(len(texts))] == expected + expected[:1] + [([], False)] * 2
    assert licences.find_licences(documents(spark, []), licences.known_licences(spark)).count() == 0


def test_own_known_texts_without_telling_words(spark):
    own = spark.createDataFrame([("Use it as you like.", "OWN")], "text string, licence string")
    known = own.select(F.md5(licences.canonical(F.col("text"))).alias("digest"), "licence")
    assert licences.find_licences(documents(spark, ["Use IT, as you like"]), known, telling="").first().licences == ["OWN"]


def test_licences_within_longer_texts(spark):
    # Made-up source files and prose around real licence texts.
    texts, expected = [], []
    for name, text in licences.TEXTS.items():
        for width in (40, 72):
            lines = [f" * {line}" for line in textwrap.wrap(text, width)]
            texts.append("\n".join(["/* A made-up tool", " * Copyright (c) 1999 A. Holder", *lines, " */", "int main(void) { return 0; }"]))
            expected.append(([name], False))
    texts += ["Some prose.\nLicensed under the Apache License,\nVersion 2.0.\nMore prose.", "We like what is licensed under the\nMIT License, and more."]
    found = {r.doc_id: (r.licences, r.whole_text) for r in licences.find_licences(documents(spark, texts), licences.known_licences(spark)).collect()}
    assert [found[i] for i in range(len(texts))] == expected + [(["Apache-2.0"], False), ([], False)]

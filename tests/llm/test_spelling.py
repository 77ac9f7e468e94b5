from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from texts import SCHEMA, documents, odd_texts

from registrum.llm import spelling


def brute_counts(rows, shortest=5, least=3, every=None):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            code = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if every and code % every == 0:
                word = word[: code % len(word)] + word[code % len(word) + 1 :]
            counts[word] += 1
    return {w: n for w, n in counts.items() if len(w) >= shortest and n >= least}


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) < len(b):
        a, b = b, a
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def brute_variants(counts, times=2):
    out = {}
    form = {}
    for w, n in counts.items():
        near = [v for v in counts if one_edit(w, v)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= times * n else None
        out[w] = [n, len(near), form[w] and counts[form[w]]]
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, *out[w])
    return out


def random_words(n: int, seed: int) -> list[str]:
    """Words over three letters, one of them accented, so that many are one letter apart."""
    rng = random.Random(seed)
    return ["".join(rng.choice("abÉ") for _ in range(rng.randint(4, 8))) for _ in range(n)]


def test_words_are_counted_with_planted_slips(spark):
    texts = odd_texts() + [" ".join(random_words(300, s)) for s in range(6)] + ["Kelvin İstanbul straße STRASSE Ärger"] * 3
    df = documents(spark, texts, word="x", n=1).union(spark.createDataFrame([(None, "Lorem lorem LOREM", None, None)], SCHEMA).selectExpr("*", "'x'", "1"))
    rows = [(r.doc_id, r.text) for r in df.collect()]
    for every in (None, 5):
        got = {r.word: r.n for r in spelling.word_counts(df, slip_every=every).collect()}
        assert got == brute_counts(rows, every=every)


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    counts = {w: rng.choice([3, 4, 6, 12, 40, 41]) for w in random_words(900, 9) if len(w) > 4}
    got = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == brute_variants(counts)
    assert len(got) == len(counts)


def test_long_chains_of_forms_end_at_their_last_word(spark):
    words = ["q" * k for k in range(5, 25)]
    got = spelling.spelling_variants(spark.createDataFrame([(w, 3 << k) for k, w in enumerate(words)], "word string, n long")).collect()
    assert {r.root for r in got} == {words[-1]}


def test_no_words(spark):
    assert spelling.spelling_variants(spelling.word_counts(documents(spark, []))).count() == 0

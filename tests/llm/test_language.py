from __future__ import annotations

import random

from texts import documents, odd_texts

from registrum.llm import language

#: Syllables of three languages made up for this test.
SYLLABLES = {"aa": ["ba", "ko", "mi"], "bb": ["str", "eng", "ung"], "cc": ["éu", "oi", "ça"]}


def texts_of(name, n, seed):
    rng = random.Random(seed)
    return [" ".join("".join(rng.choices(SYLLABLES[name], k=rng.randint(1, 3))) for _ in range(rng.randint(3, 40))) for _ in range(n)]


def test_languages_of_unseen_texts(spark):
    train = [(t, k) for k in SYLLABLES for t in texts_of(k, 60, 1)]
    model = language.train([t for t, _ in train], [k for _, k in train])
    unseen = [(t, k) for k in SYLLABLES for t in texts_of(k, 40, 2)]
    found = language.identify(documents(spark, [t for t, _ in unseen], score="old"), model).collect()
    right = sum(r.lang_pred == unseen[r.doc_id][1] for r in found)
    assert right >= 0.98 * len(unseen) and all(0 <= r.score <= 1 for r in found)


def test_odd_texts_and_missing_model(spark):
    texts = odd_texts() + ["123 456", "你好"]
    df = documents(spark, texts)
    model = language.train(["abc def", "xyz uvw"], ["p", "q"])
    found = {r.doc_id: r.lang_pred for r in language.identify(df, model).collect()}
    for i, t in enumerate(texts):
        assert (found[i] == "und") == (not any(c.isalpha() for c in t or ""))
    assert language.fit(df) is None
    assert {(r.lang_pred, r.score) for r in language.identify(df, None).collect()} == {("und", 0.0)}


def test_sample_takes_each_language_up_to_the_bound(spark):
    df = documents(spark, [f"text {i}" for i in range(60)]).selectExpr("doc_id", "text", "if(doc_id < 50, 'x', 'y') lang")
    counts = {r.lang: r["count"] for r in language.training_sample(df, 20).groupBy("lang").count().collect()}
    assert counts == {"x": 20, "y": 10}

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
from texts import documents, odd_texts, random_texts

from registrum.llm import class_model


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def test_counts_and_base_scores_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(class_model, "FREQUENT", 60)
    monkeypatch.setattr(class_model.most_frequent, "__defaults__", (60,))
    train, unseen = random_texts(120) + odd_texts(), random_texts(40, seed=9) + ["never seen words", None]
    model = class_model.fit(documents(spark, train, n=1))
    found = {r.doc_id: r for r in class_model.score_texts(documents(spark, train + unseen, word=1), model).collect()}
    counts = Counter(t for x in train for t in tokens(x))
    total = sum(counts.values())
    assert (model.tokens, model.types, len(found)) == (total, len(counts), len(train + unseen)) and 0 < len(model.frequent) <= 60
    for i, text in enumerate(train + unseen):
        own = tokens(text)
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert (found[i].n_tokens, found[i].n_known) == (len(own), sum(counts[t] > 0 for t in own))
        assert math.isclose(found[i].base_score, base, rel_tol=1e-9) and found[i].score < 0


def test_probabilities_of_all_next_words_add_up_to_one(spark):
    train = random_texts(60)
    model = class_model.fit(documents(spark, train))
    known = sorted({t for x in train for t in tokens(x) if t})
    texts = [""] + known + ["ünknown"]
    scores = {r.doc_id: r.score for r in class_model.score_texts(documents(spark, texts), model).collect()}
    ends = 10 ** (model.follows[:, 0] - model.within[0]) * (model.counts[model.frequent == class_model.END][0] + 1)
    classes = [model.classes.of(*(getattr(class_model.tokens_of(one(t)), c)[:1] for c in ("word", "tail")))[0] for t in texts[1:]]
    total = 10 ** scores[0] + sum(10 ** scores[i + 1] / ends[c] for i, c in enumerate(classes))
    assert 0.5 < total <= 1 + 1e-9


def one(text):
    raw = np.frombuffer(text.encode(), np.uint8)
    return class_model.Texts(raw, np.array([0, len(raw)]))


def test_exchange_finds_words_that_play_the_same_part():
    rng, n = random.Random(4), 24
    pairs, last = np.zeros((n, n)), 0
    for _ in range(20_000):  # words of each third follow words of the third before
        word = (last // 8 + 1) % 3 * 8 + rng.randrange(8)
        pairs[last, word] += 1
        last = word
    group = class_model.exchange(pairs, 3)
    assert [len(set(group[k : k + 8])) for k in (0, 8, 16)] == [1, 1, 1] and len(set(group)) == 3


def test_classes_help_on_unseen_texts(spark):
    """Words alternate between two kinds, which is worth log10(2) for each of 59 words; most of it must be found."""

    def text(seed):
        rng = random.Random(seed)
        return " ".join(rng.choice(["ka", "ki", "ko"]) + str(rng.randrange(40)) + ("x" if k % 2 else "y") for k in range(60))

    model = class_model.fit(documents(spark, [text(i) for i in range(200)]))
    found = class_model.score_texts(documents(spark, [text(1000 + i) for i in range(50)]), model).collect()
    gains = [r.score - r.base_score for r in found]
    assert min(gains) > 0 and sum(gains) / len(gains) > 0.8 * 59 * math.log10(2)


def test_all_words_but_the_rarest_are_placed_by_their_neighbours(spark):
    """Even and odd numbers alternate in made-up texts; the words' endings don't tell which is which."""
    rng, names = random.Random(3), [format(i * 2654435761 % 2**32, "08x")[::-1] for i in range(3000)]
    texts = [" ".join(names[2 * rng.randrange(1500) + k % 2] for k in range(200)) for _ in range(600)]
    model = class_model.fit(documents(spark, texts))
    assert len(model.classes.words) == len({w for t in texts for w in t.split()})
    found = [model.classes.of(*(getattr(class_model.tokens_of(one(w)), c)[:1] for c in ("word", "tail")))[0] for w in names]
    kinds = Counter((c, i % 2) for i, c in enumerate(found))
    assert sum(max(kinds[c, 0], kinds[c, 1]) for c in set(found)) > 0.97 * len(names)


def test_empty_tables(spark):
    model = class_model.fit(documents(spark, []))
    assert [r.n_known for r in class_model.score_texts(documents(spark, ["a b"]), model).collect()] == [0]
    assert class_model.score_texts(documents(spark, []), model).count() == 0


def test_finder_equals_a_search_for_any_hashes():
    rng = np.random.default_rng(5)
    spread = rng.integers(0, 1 << 63, 5000, dtype=np.uint64) * np.uint64(2)
    close = np.arange(300, dtype=np.uint64) * np.uint64(3)
    ends = np.array([0, class_model.END, (1 << 64) - 1], np.uint64)
    wanted = np.concatenate([spread, close, close + np.uint64(1), ends])
    for hashes in (spread[:0], ends, spread[::2], close, np.concatenate([spread[::3], close, ends])):
        hashes = np.unique(hashes)
        assert (class_model.finder(hashes)(wanted) == class_model.look_up(hashes, wanted)).all()

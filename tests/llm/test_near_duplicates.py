from __future__ import annotations

import re

from texts import documents, odd_texts, random_texts

from registrum.llm import near_duplicates
from registrum.operators.components import connected_components


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_by_hand(texts, percent):
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                high, low = sorted((find(i), find(j)), reverse=True)
                root[high] = low
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


def test_groups_equal_all_pairs_compared(spark):
    texts = odd_texts() + random_texts(400)
    found = near_duplicates.near_duplicate_groups(documents(spark, texts, bands="old", component_id=1)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_by_hand(texts, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_common_boilerplate_is_compared_in_blocks(spark, monkeypatch):
    """Made-up documents with three quarters of their words in common; half of them come in near-equal pairs."""
    monkeypatch.setattr(near_duplicates, "BAND_BLOCK", 3)
    common = " ".join(f"w{k}" for k in range(90))
    texts = [f"{common} " + " ".join(f"{f'pair{i // 2}' if i % 4 < 2 else i}x{k}" for k in range(30)) + f" end{i}" for i in range(80)]
    found = near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()
    want = groups_by_hand(texts, 85)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == want
    assert len({group for _, group in want.values()}) == 60


def test_empty_table(spark):
    assert near_duplicates.near_duplicate_groups(documents(spark, [])).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(20, 60)] + [(3, 3), (5, 4), (4, 5), (None, 9)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = {i: 100 for i in range(100, 161)} | {7: 7, 4: 4, 5: 4} | {i: 7 for i in range(20, 60)}
    assert {r.id: r.component for r in found} == want and len(found) == len(want)


def test_an_id_with_a_full_and_a_blank_text(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text), (1, " "), (2, text + " end"), (3, None), (3, text)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 5
    assert {r.component_id for r in found if r.n_shingles} == {1}

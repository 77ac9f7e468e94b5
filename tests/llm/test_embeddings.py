from __future__ import annotations

import numpy as np
import pytest

from registrum.llm import embeddings

ODD = [None, [], [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [3.0, 4.0], [3.0, 4.0], [6.0, 8.0], [-3.0, -4.0], [0.0, 1.0, 0.0]]


def clustered(n: int, seed: int = 3) -> list[list[float]]:
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(n // 8, 12))
    noise = rng.choice([0.0, 0.05, 0.2, 0.4], size=(n, 1)) * rng.normal(size=(n, 12))
    return (centres[rng.integers(0, n // 8, n)] + noise).astype(np.float32).tolist()


def by_hand(rows, cosine):
    ok = [v and None not in v and np.isfinite(v).all() and any(v) and label is not None for _, v, label in rows]
    unit = [np.array(v, float) / np.linalg.norm(np.array(v, float)) if o else None for (_, v, _), o in zip(rows, ok)]
    n = len(rows)
    near = [[j for j in range(n) if i != j and ok[i] and ok[j] and rows[i][2] == rows[j][2] and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= cosine] for i in range(n)]
    first = list(range(n))
    changed = True
    while changed:
        changed = False
        for i in range(n):
            low = min([first[i], *(first[j] for j in near[i])])
            changed |= low != first[i]
            first[i] = low
    return {i: (len(near[i]), first[i]) for i in range(n)}


@pytest.mark.parametrize("block", [4096, 40])
def test_links_equal_all_pairs_compared(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK", block)
    vectors = ODD + [[*map(float, v)] for v in clustered(400)]
    rows = [(i, v, None if i % 50 == 20 else (0 if i < 20 else i % 2)) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = embeddings.near_duplicate_vectors(df.selectExpr("*", "1 AS rep", "2 AS links")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == by_hand(rows, 0.93)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found) and len(found) == len(rows)


def test_empty_table(spark):
    assert embeddings.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0

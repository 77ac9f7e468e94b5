"""Packing token sequences of many lengths into training sequences of one size.

Pieces are counted by length, which gives a histogram of at most ``size`` bins
however many documents there are. Patterns of few lengths that fill a sequence
exactly are enumerated; non-negative least squares finds how often each should
repeat to use up the histogram; the counts are rounded down, and the pieces left
over are packed by best fit, again by length. The plan says which share of the
pieces of one length takes which place, so every piece finds its place from its
rank among the pieces of its length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .bpe import codec, read_vocabulary
from .scratch import map_batches, spare_name
from .words import text_slices

#: Ranks are counted within this many groups for each length, so that a length which
#: a large share of all pieces has is ranked by many tasks.
RANK_GROUPS = 256


class Run(NamedTuple):
    """Pieces of one length with ranks from ``first`` on, one for each of ``repeats`` sequences."""

    length: int
    first: int
    repeats: int
    sequence: int
    offset: int


def exact_patterns(lengths: np.ndarray, size: int) -> np.ndarray:
    """All patterns of one to three of the given lengths that add up to ``size``, one per row, padded with 0."""
    have = np.zeros(size + 1, dtype=bool)
    have[lengths] = True
    rows = [[size, 0, 0]] if have[size] else []
    rows += [[a, size - a, 0] for a in range((size + 1) // 2, size) if have[a] and have[size - a]]
    for a in np.flatnonzero(have[:size]).tolist():
        b = np.arange((size - a + 1) // 2, min(a, size - a - 1) + 1)
        b = b[have[b] & have[size - a - b]]
        rows += np.column_stack([np.full(len(b), a), b, size - a - b]).tolist()
    return np.array(rows, dtype=np.int64).reshape(-1, 3)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative least squares: repeats of each pattern whose lengths come closest to the histogram.

    Long pieces are hard to place later, so errors weigh by length. Solved by
    accelerated projected gradients; the pattern matrix has three entries a row.
    """
    if not len(patterns):
        return np.zeros(0)
    weight = np.arange(len(histogram)) / len(histogram)
    weight[0] = 0.0
    target = histogram * weight

    def apply(x):
        return np.bincount(patterns.ravel(), np.repeat(x, 3), len(histogram)) * weight

    def transpose(r):
        return (r * weight)[patterns].sum(axis=1)

    probe = np.ones(len(patterns))
    for _ in range(30):
        probe = transpose(apply(probe))
        norm = np.linalg.norm(probe)
        probe /= norm
    x = y = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(rounds):
        after = np.maximum(0.0, y - transpose(apply(y) - target) / (1.05 * norm))
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        y = after + (momentum - 1) / following * (after - x)
        x, momentum = after, following
    return x


def best_fit(left: np.ndarray, size: int) -> list[tuple[int, list[int]]]:
    """(repeats, lengths) of sequences for the counts ``left``, longest pieces first, each
    filled up with the longest piece that still fits."""
    left = left.copy()
    out = []
    while True:
        have = np.flatnonzero(left)
        if not len(have):
            return out
        room, taken, used = size, [], {}
        while len(fits := have[have <= room]):
            longest = next((int(k) for k in fits[::-1] if left[k] > used.get(int(k), 0)), 0)
            if not longest:
                break
            taken.append(longest)
            used[longest] = used.get(longest, 0) + 1
            room -= longest
        repeats = min(int(left[k]) // n for k, n in used.items())
        for k, n in used.items():
            left[k] -= repeats * n
        out.append((repeats, taken))


def packing_plan(histogram: np.ndarray, size: int) -> list[Run]:
    """Places for ``histogram[n]`` pieces of each length n from 1 to ``size``."""
    left = histogram.astype(np.int64).copy()
    chosen: list[tuple[int, list[int]]] = []
    patterns = exact_patterns(np.flatnonzero(left), size)
    repeats = np.floor(fit_repeats(patterns, left.astype(float)) + 0.5).astype(np.int64)
    for k in np.argsort(-repeats, kind="stable"):
        if not repeats[k]:
            break
        lengths, need = np.unique(patterns[k][patterns[k] > 0], return_counts=True)
        n = int(min(repeats[k], (left[lengths] // need).min()))
        if n:
            left[lengths] -= n * need
            chosen.append((n, patterns[k][patterns[k] > 0].tolist()))
    chosen += best_fit(left, size)

    runs, used, sequence = [], np.zeros(size + 1, np.int64), 0
    for n, lengths in chosen:
        offset = 0
        for length in lengths:
            runs.append(Run(length, int(used[length]), n, sequence, offset))
            used[length] += n
            offset += length
        sequence += n
    return runs


def pack(pieces: DataFrame, order: list[str], size: int = 1024) -> DataFrame:
    """``pieces`` plus ``sequence_id`` and ``offset``: its place in a sequence of at most ``size`` tokens.

    ``pieces`` has a column ``length`` from 1 to ``size`` and is read more than once,
    so it should be a written table. ``order`` names columns that tell pieces apart;
    rows equal in all of them may swap places. An empty table stays empty. Other columns
    are carried along, but earlier ones named ``sequence_id`` or ``offset`` are replaced.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    group, place_in_group = spare_name(pieces, "group"), spare_name(pieces, "rank")
    grouped = pieces.withColumn(group, F.pmod(F.xxhash64(*order), F.lit(RANK_GROUPS)).cast("int"))
    counts = grouped.groupBy("length", F.col(group).alias("group")).count().toPandas().sort_values(["length", "group"])
    length, n = counts["length"].to_numpy(np.int64), counts["count"].to_numpy(np.int64)
    histogram = np.bincount(length, n, minlength=size + 1).astype(np.int64)
    before = np.cumsum(n) - n - (np.cumsum(histogram) - histogram)[length]
    starts = np.zeros((size + 1, RANK_GROUPS), np.int64)
    starts[length, counts["group"].to_numpy(np.int64)] = before

    runs = sorted(packing_plan(histogram, size))
    table = np.array(runs, dtype=np.int64).reshape(-1, len(Run._fields))
    shared = spark.sparkContext.broadcast((starts, table))

    carried = pieces.columns

    def place(batches):
        starts, table = shared.value
        wide = np.int64(1) << np.int64(48)
        keys = table[:, 0] * wide + table[:, 1]
        for batch in batches:
            length = batch.column("length").to_numpy().astype(np.int64)
            rank = starts[length, batch.column(group).to_numpy()] + batch.column(place_in_group).to_numpy() - 1
            run = table[np.searchsorted(keys, length * wide + rank, "right") - 1]
            columns = [batch.column(c) for c in carried]
            columns += [pa.array(run[:, 3] + rank - run[:, 1]), pa.array(run[:, 4])]
            yield pa.RecordBatch.from_arrays(columns, names=[*carried, "sequence_id", "offset"])

    ranked = grouped.withColumn(place_in_group, F.row_number().over(Window.partitionBy("length", group).orderBy(*order)))
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return map_batches(ranked, place, schema)


def token_pieces(documents: DataFrame, size: int = 1024, end_id: int = 2, vocabulary: str | None = None) -> DataFrame:
    """The token pieces of every document: doc_id, piece, start, length and ids.

    A document's tokens are those of its text (NULL: none) and then ``end_id``. Only
    documents of more than ``size`` tokens are cut, into pieces of ``size`` tokens of
    which the first may be shorter. ``start`` counts the document's tokens before it.
    """
    spec = documents.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def run(batches):
        coder = codec(spec.value)
        for batch, texts in text_slices(batches):
            ids, offsets = coder.encode(texts)
            ids = np.insert(ids, offsets[1:], end_id)
            total = np.diff(offsets) + 1
            pieces = -(-total // size)
            row = np.repeat(np.arange(len(total)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            head = (total - (pieces - 1) * size)[row]
            start = np.where(piece == 0, 0, head + (piece - 1) * size)
            length = np.where(piece == 0, head, size)
            bounds = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids))],
                names=["doc_id", "piece", "start", "length", "ids"],
            )

    return map_batches(documents.select("doc_id", "text"), run, "doc_id long, piece int, start long, length long, ids array<int>")

"""Quality of texts by a factorisation machine.

A text is described by its hashed words, by its structure (lengths, shares of symbols,
capitals, digits and repeated words, each as one of a few steps) and by metadata. Each
feature has a weight and a short vector; the product of two vectors says how much two
features matter together. The sum over all pairs equals half the square of the summed
vectors less the sum of their squares, so a text costs as much as it has features.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from .scratch import map_batches, spare_name
from .words import WHITE, Texts, hash_ranges, per_text, split_words, text_slices

WORD_BUCKETS, METADATA_BUCKETS = 1 << 16, 1 << 12
#: Steps into which each measure of structure is divided.
STEPS = 16
FACTORS = 8
_BYTE = np.arange(256)
CAPITALS = (_BYTE >= 65) & (_BYTE <= 90)
DIGITS = (_BYTE >= 48) & (_BYTE <= 57)
SYMBOLS = (_BYTE > 32) & (_BYTE < 127) & ~CAPITALS & ~DIGITS & ~((_BYTE >= 97) & (_BYTE <= 122))
STRUCTURE = 8
FEATURES = WORD_BUCKETS + STRUCTURE * STEPS + METADATA_BUCKETS


class Features(NamedTuple):
    """Feature numbers and values of some texts in a row, and where each text's begin."""

    index: np.ndarray
    value: np.ndarray
    first: np.ndarray


class Machine(NamedTuple):
    """A bias, a weight for each feature and its vector."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def raw_scores(self, x: Features) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each text, and the summed vectors from which they come."""
        scaled = self.vectors[x.index] * x.value[:, None]
        total = np.add.reduceat(scaled, x.first)
        squares = np.add.reduceat((scaled * scaled).sum(axis=1), x.first)
        linear = np.add.reduceat(self.weights[x.index] * x.value, x.first)
        return self.bias + linear + 0.5 * ((total * total).sum(axis=1) - squares), total


def describe(texts: Texts, metadata: pa.Array | None = None) -> Features:
    """The features of each text; word counts are scaled to length one.

    Every text has its STRUCTURE features, so none is without any.
    """
    n = len(texts.offsets) - 1
    words = split_words(texts)
    n_words = np.bincount(words.text, minlength=n)
    hashes = hash_ranges(texts.data, words.start, words.end)
    said_twice = (hashes[1:] == hashes[:-1]) & (words.text[1:] == words.text[:-1])
    bucket = (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)
    found, count = np.unique(words.text * WORD_BUCKETS + bucket, return_counts=True)
    row, index = np.divmod(found, WORD_BUCKETS)
    value = count / np.sqrt(np.bincount(row, count.astype(float) ** 2, n))[row]

    shown = np.maximum(per_text(texts, ~WHITE[texts.data]), 1)
    shares = [
        *(per_text(texts, kind[texts.data]) / shown for kind in (SYMBOLS, CAPITALS, DIGITS)),
        np.bincount(row, minlength=n) / np.maximum(n_words, 1),
        np.bincount(words.text[1:][said_twice], minlength=n) / np.maximum(n_words, 1),
        per_text(texts, texts.data == 0x0A) / np.maximum(n_words, 1),
    ]
    steps = [np.sqrt(np.minimum(s, 1)) * (STEPS - 1) for s in shares] + [np.log2(n_words + 1), shown / np.maximum(n_words, 1)]
    structure = np.stack([np.minimum(s, STEPS - 1).astype(np.int64) + k * STEPS for k, s in enumerate(steps)], axis=1)

    rows = [row, np.repeat(np.arange(n), STRUCTURE)]
    indexes = [index, WORD_BUCKETS + structure.ravel()]
    values = [value, np.full(n * STRUCTURE, 1 / np.sqrt(STRUCTURE))]
    if metadata is not None:
        rows.append(np.repeat(np.arange(n), metadata.value_lengths().to_numpy()))
        indexes.append(WORD_BUCKETS + STRUCTURE * STEPS + metadata.flatten().to_numpy().astype(np.int64))
        values.append(np.full(len(indexes[-1]), 1 / np.sqrt(STRUCTURE)))
    row = np.concatenate(rows)
    order = np.argsort(row, kind="stable")
    return Features(np.concatenate(indexes)[order], np.concatenate(values)[order].astype(np.float32), np.searchsorted(row[order], np.arange(n)))


def train(x: Features, labels: np.ndarray, passes: int = 5, batch: int = 128, rate: float = 0.03, decay: float = 1e-4, seed: int = 7) -> Machine:
    """Fit the machine to labels 0 and 1 by gradient steps on small batches of texts.

    Each parameter has its own step size (Adam). Without texts every score is one half.
    """
    rng = np.random.default_rng(seed)
    table = np.concatenate([np.zeros((FEATURES, 1)), rng.normal(0, 0.05, (FEATURES, FACTORS))], axis=1).astype(np.float32)
    share = np.clip(labels.mean(), 0.01, 0.99) if len(labels) else 0.5
    bias = float(np.log(share / (1 - share)))
    mean, spread, step = np.zeros_like(table), np.zeros_like(table), 0
    ends = np.append(x.first[1:], len(x.index))
    for _ in range(passes if len(labels) else 0):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            size = ends[rows] - x.first[rows]
            first = np.cumsum(size) - size
            take = np.arange(size.sum()) + np.repeat(x.first[rows] - first, size)
            part = Features(x.index[take], x.value[take], first)
            raw, total = Machine(bias, table[:, 0], table[:, 1:]).raw_scores(part)
            error = np.repeat(1 / (1 + np.exp(-raw)) - labels[rows], size) / len(rows)
            pull = np.repeat(total, size, axis=0) - table[part.index, 1:] * part.value[:, None]
            slope = np.concatenate([np.ones((len(take), 1)), pull], axis=1) * (error * part.value)[:, None]
            gradient = np.stack([np.bincount(part.index, s, FEATURES) for s in slope.T], axis=1) + decay * table / len(rows)
            step += 1
            mean += 0.1 * (gradient - mean)
            spread += 0.01 * (gradient * gradient - spread)
            table -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
    return Machine(bias, table[:, 0].copy(), table[:, 1:].copy())


def metadata_features(df: DataFrame, columns: list[str]) -> Column:
    """A feature number for the value of each column; numbers count by their power of two, NULL is a value too."""
    out = []
    for name in columns:
        value = F.floor(F.log2(F.abs(F.col(name)) + 1)) if isinstance(df.schema[name].dataType, NumericType) else F.col(name)
        out.append(F.pmod(F.xxhash64(F.lit(name), value.cast("string")), F.lit(METADATA_BUCKETS)).cast("int"))
    return F.array(*out).cast("array<int>")


def training_sample(documents: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """The labelled documents that a hash of their doc_id puts first, ``most`` labels at the most.

    Only ids and labels take part in the choice.
    """
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("_label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "_label").limit(most)
    return documents.join(F.broadcast(chosen), "doc_id")


def fit(documents: DataFrame, labels: DataFrame, label: str = "quality", metadata: list[str] = [], text: str = "text", most: int = 4096) -> Machine:
    """A machine that tells texts with label 1 from those with label 0.

    ``labels`` holds doc_id and ``label``; other values than 0 and 1 teach nothing. At
    most ``most`` labels are learnt from. Texts become features where they are read, and
    only these reach the driver.
    """
    slim = documents.select("doc_id", text, metadata_features(documents, metadata).alias("_metadata"))
    sample = training_sample(slim, labels, label, most)

    def run(batches):
        for batch, texts in text_slices(batches, text):
            x = describe(texts, batch.column("_metadata"))
            offsets = pa.array(np.append(x.first, len(x.index)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(v)) for v in (x.index.astype(np.int32), x.value)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("_label"), *lists], names=["doc_id", "label", "index", "value"])

    kind = sample.schema["doc_id"].dataType.simpleString()
    rows = map_batches(sample, run, f"doc_id {kind}, label int, index array<int>, value array<float>").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("label", "ascending")]).combine_chunks()
    index, value = (rows.column(c).combine_chunks() for c in ("index", "value"))
    sizes = index.value_lengths().to_numpy()
    x = Features(index.flatten().to_numpy().astype(np.int64), value.flatten().to_numpy(), np.cumsum(sizes) - sizes)
    return train(x, rows.column("label").to_numpy())


def score_texts(df: DataFrame, machine: Machine, metadata: list[str] = [], text: str = "text", score: str = "score") -> DataFrame:
    """``df`` plus the probability, from 0 to 1, that each whole text has label 1.

    NULL reads as the empty text, which is scored by its structure and metadata. An
    existing column ``score`` is replaced.
    """
    carried = [c for c in df.columns if c != score]
    shared = df.sparkSession.sparkContext.broadcast(machine)

    def run(batches):
        for batch, texts in text_slices(batches, text):
            raw, _ = shared.value.raw_scores(describe(texts, batch.column(batch.num_columns - 1)))
            columns = [*(batch.column(k) for k in range(len(carried))), pa.array(1 / (1 + np.exp(-raw.astype(np.float64))))]
            yield pa.RecordBatch.from_arrays(columns, names=[*carried, score])

    given = df.select(*carried, metadata_features(df, metadata).alias(spare_name(df, "metadata")))
    return map_batches(given, run, df.select(*carried).withColumn(score, F.lit(0.0)).schema)

"""Language identification with string kernels.

Two texts are as similar as the share of byte n-grams (of one to four bytes, upper
case read as lower, digits and punctuation as spaces) that both contain: a blended
spectrum kernel on presence, n-grams hashed to FEATURES values. A few labelled texts
serve as landmarks (Nyström's method), and ridge regression on the similarities to
them gives one score per language. Whole slices of documents are scored by matrix
products.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .scratch import map_batches
from .words import Texts, text_slices

FEATURES = 1 << 14
LONGEST_GRAM = 4
UNKNOWN = "und"

#: Letters count, with A-Z read as a-z and every byte of a longer character; the rest reads as a space.
_READ_AS = np.arange(256, dtype=np.uint64)
_READ_AS[:128] = 32
_READ_AS[97:123] = np.arange(97, 123)
_READ_AS[65:91] = np.arange(97, 123)


class Model(NamedTuple):
    languages: list[str]
    landmarks: np.ndarray  # FEATURES x landmarks, each scaled to length 1
    weights: np.ndarray  # landmarks x languages


def grams_present(texts: Texts) -> np.ndarray:
    """For each text, 1 for every hashed n-gram it contains; single precision."""
    n = len(texts.offsets) - 1
    present = np.zeros((n, FEATURES), dtype=bool)
    codes = _READ_AS[texts.data]
    row = np.repeat(np.arange(n, dtype=np.int64) * FEATURES, np.diff(texts.offsets))
    gram = np.zeros(len(codes), np.uint64)
    for size in range(1, LONGEST_GRAM + 1):
        if len(codes) < size:
            break
        gram = gram[: len(codes) - size + 1] * np.uint64(256) + codes[size - 1 :]
        slot = ((gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(50)).astype(np.int64)
        within = row[: len(slot)] == row[size - 1 :]
        present.ravel()[(row[: len(slot)] + slot)[within]] = True
    return present.astype(np.float32)


def similarities(present: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    length = np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))
    return (present @ landmarks) / length


def train(texts: list[str], languages: list[str], landmarks_each: int = 40, ridge: float = 1e-3) -> Model:
    """Fit the kernel machine on labelled texts, of which the first ones of each language are landmarks."""
    raw = [t.encode() for t in texts]
    offsets = np.cumsum([0, *map(len, raw)])
    present = grams_present(Texts(np.frombuffer(b"".join(raw), np.uint8), offsets))
    names = sorted(set(languages))
    label = np.array([names.index(x) for x in languages])
    chosen = np.concatenate([np.flatnonzero(label == k)[:landmarks_each] for k in range(len(names))])
    marks = present[chosen]
    marks = (marks / np.sqrt(np.maximum(marks.sum(axis=1, keepdims=True), 1))).T.copy()
    value, vector = np.linalg.eigh((marks.T @ marks).astype(np.float64))
    root = vector / np.sqrt(np.maximum(value, 1e-6)) @ vector.T
    x = similarities(present, marks).astype(np.float64) @ root
    target = np.eye(len(names))[label]
    share = 1 / np.maximum(np.bincount(label), 1)[label]  # each language weighs the same
    gram = (x * share[:, None]).T @ x + ridge * np.eye(x.shape[1])
    weights = root @ np.linalg.solve(gram, (x * share[:, None]).T @ target)
    return Model(names, marks, weights.astype(np.float32))


def training_sample(documents: DataFrame, per_language: int = 400) -> DataFrame:
    """Text and language of at most ``per_language`` labelled documents of each language, picked by a hash of doc_id.

    Only the ids take part in the choice; their number is bounded, so they are sent
    to every task that reads the texts.
    """
    labelled = documents.where("text IS NOT NULL AND lang IS NOT NULL")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.select("doc_id", "lang").withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= per_language)
    return labelled.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi").select("doc_id", "text", "lang")


def fit(documents: DataFrame, per_language: int = 400) -> Model | None:
    """A model of the languages that ``documents`` (doc_id, text, lang) names; None if it names none."""
    rows = training_sample(documents, per_language).toPandas().sort_values("doc_id", kind="stable")
    rows = rows.iloc[np.argsort([hash_order(i) for i in rows["doc_id"]], kind="stable")] if len(rows) else rows
    return train(rows["text"].tolist(), rows["lang"].tolist()) if len(rows) else None


def hash_order(doc_id: int) -> int:
    """An order that has nothing to do with how documents were numbered."""
    return (int(doc_id) * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def identify(df: DataFrame, model: Model | None, language: str = "lang_pred", score: str = "score", text: str = "text") -> DataFrame:
    """``df`` plus the most likely language of each whole text and its score from 0 to 1.

    Texts without a letter, NULL included, get 'und' and score 0, and so does every
    text if there is no model. Existing columns of these names are replaced.
    """
    carried = [c for c in df.columns if c not in (language, score)]
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        for batch, texts in text_slices(batches, text, 1 << 20):
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                offsets = texts.offsets[first : first + part.num_rows + 1]
                known = np.array([has_letter(t.as_py()) for t in part.column(text)])
                names, best = np.full(part.num_rows, UNKNOWN, object), np.zeros(part.num_rows)
                if model and known.any():
                    present = grams_present(Texts(texts.data[offsets[0] : offsets[-1]], offsets - offsets[0]))
                    scores = similarities(present, model.landmarks) @ model.weights
                    names[known] = np.array(model.languages, object)[scores.argmax(axis=1)][known]
                    best[known] = np.clip(scores.max(axis=1), 0, 1)[known]
                columns = [*(part.column(c) for c in carried), pa.array(names, pa.string()), pa.array(best)]
                yield pa.RecordBatch.from_arrays(columns, names=[*carried, language, score])

    return map_batches(df, run, df.select(*carried).withColumns({language: F.lit(""), score: F.lit(0.0)}).schema)

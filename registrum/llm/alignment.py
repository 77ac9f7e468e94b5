"""Lining up the tokens of two tokenizers over the same text.

Both tokenizers cut a text into runs of bytes. Where a token of each ends at the same
byte, the text can be cut for both. Such a shared cut is looked for near the middle of
an interval, by bisection in the other tokenizer's ends, and both halves go on in the
same way; an interval without one is a group of tokens that belong together. All
intervals of a slice of texts are halved at once.

Two tokens are linked where their bytes overlap. How often an id pair is linked in the
whole corpus tells usual matches from odd ones. Counts of the most frequent pairs, whose
number is fixed, travel to all tasks; the others, all rare, are joined.
"""

from __future__ import annotations

import hashlib
import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import bpe
from .scratch import map_batches, spare_name, written
from .words import Texts, text_slices

#: Id pairs whose counts travel to all tasks.
FREQUENT = 1 << 17
#: Distinct pairs that a task adds up before it hands them on.
PAIRS_HELD = 1 << 20
#: Text that a task encodes at once.
SLICE_BYTES = 1 << 19
SPACE = 0x20


def default_pieces() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_pieces(path: str | None = None) -> bytes:
    """The piece model's file, which travels with the tasks."""
    with open(path or default_pieces(), "rb") as file:
        return file.read()


class ByteCodec(bpe.Codec):
    """Byte-level BPE in which the strings of special tokens are ordinary text."""

    def __init__(self, spec: str):
        super().__init__(spec)
        self.special = []


class PieceCodec(bpe.Codec):
    """A piece model for texts given with the space that it puts in front of them.

    No piece has a space after another character, so texts are cut there, and equal
    fragments are encoded once.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        self.bytes_of = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids, map(self.model.id_to_piece, ids))]
        self.size_of = np.array([len(t) for t in self.bytes_of])
        self.lone_space = [self.model.piece_to_id("▁")]
        pairs = np.zeros((256, 256), dtype=bool)
        pairs[:SPACE, SPACE] = pairs[SPACE + 1 :, SPACE] = True
        for token in self.bytes_of:
            for pair in zip(token, token[1:]):
                pairs[pair] = False
        self.cuts = pairs.ravel()
        self._forget()

    def _encode_fragments(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
        raw = data.tobytes()
        found = self.model.encode([raw[a + 1 : b].decode() for a, b in zip(start.tolist(), end.tolist())], num_threads=1)
        found = [x or self.lone_space for x in found]  # the model puts no space in front of an empty text
        count = np.array([len(x) for x in found], np.int64)
        return np.fromiter((i for x in found for i in x), np.int32), np.cumsum(count) - count, count


class Spelled(NamedTuple):
    """The bytes of all tokens of a vocabulary in a row, and each token's place there and size."""

    data: np.ndarray
    first: np.ndarray
    size: np.ndarray

    @staticmethod
    def of(codec: bpe.Codec) -> Spelled:
        size = np.asarray(codec.size_of, np.int64)
        return Spelled(np.frombuffer(b"".join(codec.bytes_of), np.uint8), np.cumsum(size) - size, size)

    def same(self, ids: np.ndarray, offsets: np.ndarray, texts: Texts) -> np.ndarray:
        """Whether each text's ids spell exactly its bytes."""
        size = self.size[ids]
        ends = np.concatenate([[0], np.cumsum(size)])
        spelled = self.data[np.arange(ends[-1]) + np.repeat(self.first[ids] - ends[:-1], size)]
        equal = np.diff(ends[offsets]) == np.diff(texts.offsets)
        for k in np.flatnonzero(equal):
            equal[k] = np.array_equal(spelled[ends[offsets[k]] : ends[offsets[k + 1]]], texts.data[texts.offsets[k] : texts.offsets[k + 1]])
        return equal


def shared_cuts(a: np.ndarray, b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Numbers of the ends in ``a`` that are ends in ``b`` as well, in order.

    ``a`` and ``b`` are rising byte offsets. ``low`` and ``high`` bound the tokens of each
    text, whose last ends are shared.
    """
    found = [high[high > low] - 1]
    while len(low):
        inner = high - low > 1
        low, high = low[inner], high[inner]
        cut = cut_near_middle(a, b, low, high - 2)
        split = cut >= 0
        low, high, cut = low[split], high[split], cut[split]
        found.append(cut)
        # Halves stay in order, so that neighbouring searches touch neighbouring ends.
        low, high = np.stack([low, cut + 1], axis=1).ravel(), np.stack([cut + 1, high], axis=1).ravel()
    return np.sort(np.concatenate(found))


def cut_near_middle(a: np.ndarray, b: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """For each interval of ends in ``a``, the one nearest to its middle that ``b`` has too; -1 if there is none.

    The ends around the middle are tried in rings that double in width.
    """
    middle = (first + last) // 2
    cut = np.full(len(first), -1)
    open_, near, width = np.arange(len(first)), 0, 1
    while len(open_):
        steps = np.arange(near, near + width)
        steps = np.stack([steps, -steps], axis=1).ravel()
        tried = middle[open_, None] + steps
        inside = (tried >= first[open_, None]) & (tried <= last[open_, None])
        ends = a[tried[inside]]
        shared = np.zeros(tried.shape, dtype=bool)
        shared[inside] = b[np.searchsorted(b, ends)] == ends
        best = shared.argmax(axis=1)
        hit = shared[np.arange(len(open_)), best]
        cut[open_[hit]] = tried[hit, best[hit]]
        near, width = near + width, 2 * width
        open_ = open_[~hit]
        open_ = open_[last[open_] - middle[open_] >= near]
    return cut


def align(texts: Texts, left: bpe.Codec, right: bpe.Codec, spelled: tuple[Spelled, Spelled]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Ids of both tokenizers and tokens in each group of both, each as values and offsets by text."""
    ids, offsets, ends = [], [], []
    encoded = [codec.encode(texts) for codec in (left, right)]
    # Byte-level tokens always spell their text.
    fit = (np.diff(texts.offsets) > 1) & spelled[1].same(*encoded[1], texts)
    for s, (values, at) in zip(spelled, encoded):
        count = np.diff(at)
        values = values[np.repeat(fit, count)]
        ids.append(values)
        offsets.append(np.concatenate([[0], np.cumsum(count * fit)]))
        ends.append(np.cumsum(s.size[values]))
    cuts = shared_cuts(ends[0], ends[1], offsets[0][:-1], offsets[0][1:])
    places = [cuts + 1, np.searchsorted(ends[1], ends[0][cuts]) + 1 if len(cuts) else cuts]
    groups = np.searchsorted(places[0], offsets[0], "right")
    sizes = [(np.diff(p, prepend=0), groups) for p in places]
    return [(ids[0], offsets[0]), (ids[1], offsets[1]), *sizes]


_CODECS: dict[tuple, tuple] = {}


def codecs(spec: str, model: bytes) -> tuple:
    """Both tokenizers and their tokens' bytes, once per worker process."""
    key = (hash(spec), hash(model))
    if key not in _CODECS:
        pair = ByteCodec(spec), PieceCodec(model)
        _CODECS[key] = (*pair, tuple(map(Spelled.of, pair)))
    return _CODECS[key]


LISTS = ("a_ids", "b_ids", "a_sizes", "b_sizes")
SUMMARY = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


class Tokenizers(NamedTuple):
    """Both tokenizers' files, sent to the tasks once."""

    files: Broadcast

    @staticmethod
    def sent(spark: SparkSession, vocabulary: str | None, pieces: str | None) -> Tokenizers:
        return Tokenizers(spark.sparkContext.broadcast((bpe.read_vocabulary(vocabulary), read_pieces(pieces))))

    def slices(self, batches, column: int):
        """Runs of rows with their LISTS, each as values and offsets; ``column`` holds a space and the text."""
        left, right, spelled = codecs(*self.files.value)
        for batch in batches:
            for part, texts in text_slices([batch], batch.schema.names[column], SLICE_BYTES):
                yield part, dict(zip(LISTS, align(texts, left, right, spelled)))

    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of each token of both tokenizers."""
        return tuple(s.size for s in codecs(*self.files.value)[2])


def spaced(df: DataFrame, carried: list[str], text: str) -> DataFrame:
    """The ``carried`` columns, and last a space and the text; NULL reads as empty."""
    return df.select(*carried, F.concat(F.lit(" "), F.coalesce(F.col(text), F.lit(""))).alias(spare_name(df, "spaced")))


def align_texts(df: DataFrame, vocabulary: str | None = None, pieces: str | None = None, text: str = "text") -> DataFrame:
    """``df`` without ``text``, plus its tokens under two tokenizers and the groups they form.

    a_ids are the ids of a space and the text by the byte-level ``vocabulary``, b_ids those
    of the text by the model ``pieces``, which puts a space in front by itself. The strings
    of special tokens are ordinary text. a_sizes and b_sizes say how many tokens of each
    every group has, in order. A text that is NULL, empty, or not spelled exactly by both
    token lists has empty ones. Existing columns of these names are replaced.
    """
    tokenizers = Tokenizers.sent(df.sparkSession, vocabulary, pieces)
    carried = [c for c in df.columns if c not in (text, *LISTS)]

    def run(batches):
        for batch, lists in tokenizers.slices(batches, len(carried)):
            arrays = [pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(v.astype(np.int32))) for v, at in lists.values()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *arrays], names=[*carried, *LISTS])

    empty = F.array().cast("array<int>")
    return map_batches(spaced(df, carried, text), run, df.select(*carried).withColumns({c: empty for c in LISTS}).schema)


def group_digests(lists: dict) -> list[str]:
    """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2`` with ids in order; '' without tokens."""
    characters, offsets = spell_groups(lists)
    raw = memoryview(characters)
    return [hashlib.sha256(raw[a : b - 1]).hexdigest() if b > a else "" for a, b in zip(offsets.tolist(), offsets[1:].tolist())]


def spell_groups(lists: dict) -> tuple[np.ndarray, np.ndarray]:
    """The groups of each text in characters, a separator after each id, and where each text's begin."""
    (a, a_at), (b, b_at), (a_size, at), (b_size, _) = (lists[c] for c in LISTS)
    a_group, b_group = np.repeat(np.arange(len(a_size)), a_size), np.repeat(np.arange(len(b_size)), b_size)
    b_before, a_through = np.concatenate([[0], np.cumsum(b_size)]), np.cumsum(a_size)
    ids = np.empty(len(a) + len(b), np.int64)
    separator = np.full(len(ids), ord(","), np.uint8)
    ids[np.arange(len(a)) + b_before[a_group]] = a
    ids[np.arange(len(b)) + a_through[b_group]] = b
    separator[a_through + b_before[:-1] - 1] = ord("|")
    separator[a_through + b_before[1:] - 1] = ord(";")

    width = len(str(int(ids.max()))) if len(ids) else 1
    digits = (ids[:, None] // 10 ** np.arange(width - 1, -1, -1)) % 10
    shown = np.concatenate([ids[:, None] >= 10 ** np.arange(width - 1, 0, -1), np.ones((len(ids), 2), dtype=bool)], axis=1)
    characters = np.concatenate([(digits + ord("0")).astype(np.uint8), separator[:, None]], axis=1)
    ends = np.concatenate([[0], np.cumsum(shown.sum(axis=1))])
    return characters[shown], ends[a_at + b_at]


def linked_pairs(lists: dict, sizes: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The id pair, as a << 32 | b, of every link, and where each text's begin.

    Each stretch of bytes between two neighbouring ends, of either tokenizer, is the
    overlap of one pair of tokens.
    """
    (a, a_at), (b, b_at) = lists["a_ids"], lists["b_ids"]
    a_ends, b_ends = np.cumsum(sizes[0][a]), np.cumsum(sizes[1][b])
    ends = np.union1d(a_ends, b_ends)
    pairs = (a[np.searchsorted(a_ends, ends)].astype(np.int64) << 32) | b[np.searchsorted(b_ends, ends)]
    return pairs, np.searchsorted(ends, np.concatenate([[0], a_ends])[a_at], "right")


def add_up(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, and the sum of each one's counts."""
    distinct, which = np.unique(values, return_inverse=True)
    return distinct, np.bincount(which, counts, len(distinct)).astype(np.int64)


def pair_counts(df: DataFrame, tokenizers: Tokenizers, text: str) -> DataFrame:
    """``pair``, its number of links in all texts, and whether no pair of the same b id has more."""
    name = ["pair", "links"]

    def run(batches):
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for _, lists in tokenizers.slices(batches, 0):
            found, _ = linked_pairs(lists, tokenizers.sizes())
            pairs, counts = add_up(np.concatenate([pairs, found]), np.concatenate([counts, np.ones(len(found), np.int64)]))
            if len(pairs) > PAIRS_HELD:
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=name)
                pairs, counts = pairs[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=name)

    found = map_batches(spaced(df, [], text), run, "pair long, links long")
    totals = written(found.groupBy("pair").agg(F.sum("links").alias("links")), "pair-links")
    partner = F.col("pair").bitwiseAND(0xFFFFFFFF)
    highest = totals.groupBy(partner.alias("_b")).agg(F.max("links").alias("_most"))
    counted = totals.withColumn("_b", partner).join(highest, "_b")
    return written(counted.select("pair", "links", (F.col("links") == F.col("_most")).alias("best")), "pair-counts")


def link_strength(df: DataFrame, vocabulary: str | None = None, pieces: str | None = None, text: str = "text") -> DataFrame:
    """``df`` with a summary of each row's alignment (see ``align_texts``) in place of ``text``.

    n_a, n_b and n_groups count tokens and groups, and groups_sha256 is the digest of the
    groups (see ``group_digests``). n_links counts the overlapping pairs of tokens,
    count_sum adds up how often each one's id pair is linked in all rows, and n_best counts
    the links whose pair is the most frequent one of its b id (ties included). Rows without
    tokens have zeros. Existing columns of these names are replaced.

    Texts are encoded twice, once to count the pairs and once to summarise: token lists
    are larger than the texts, and storing them costs as much as encoding again.
    """
    tokenizers = Tokenizers.sent(df.sparkSession, vocabulary, pieces)
    counts = pair_counts(df, tokenizers, text)
    usual = counts.orderBy(F.desc("links"), "pair").limit(FREQUENT).toArrow().sort_by("pair")
    shared = df.sparkSession.sparkContext.broadcast([usual.column(c).to_numpy() for c in ("pair", "links", "best")])
    carried = [c for c in df.columns if c not in (text, *SUMMARY)]
    row, left_over = spare_name(df, "row"), spare_name(df, "rare")

    def run(batches):
        known, links, best = shared.value
        for batch, lists in tokenizers.slices(batches, len(carried)):
            pairs, at = linked_pairs(lists, tokenizers.sizes())
            place = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            usual = known[place] == pairs if len(known) else np.zeros(len(pairs), dtype=bool)
            per_row = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[at])
            best_links, sums = (per_row(usual * x[place]) for x in (best, links)) if len(known) else 2 * [np.zeros(batch.num_rows, np.int64)]
            rest = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(~usual)])[at].astype(np.int32)), pa.array(pairs[~usual]))
            counted = [np.diff(lists[c][1]) for c in ("a_ids", "b_ids", "a_sizes")] + [np.diff(at), best_links, sums]
            columns = [*(pa.array(c, pa.int64()) for c in counted), pa.array(group_digests(lists), pa.string()), rest]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names=[*carried, *SUMMARY, left_over])

    kinds = {c: F.lit(0).cast("long") for c in SUMMARY} | {"groups_sha256": F.lit(""), left_over: F.array().cast("array<long>")}
    summed = map_batches(spaced(df, carried, text), run, df.select(*carried).withColumns(kinds).schema)
    summed = written(summed.withColumn(row, F.monotonically_increasing_id()), "row-links")
    rare = summed.select(row, F.explode(left_over).alias("pair")).join(counts, "pair")
    rare = rare.groupBy(row).agg(F.struct(F.count_if("best").alias("best"), F.sum("links").alias("links")).alias(left_over))
    more = lambda name: F.coalesce(rare[left_over][name], F.lit(0))
    return summed.join(rare, row, "left").select(
        *(summed[c] for c in [*carried, "n_a", "n_b", "n_groups", "groups_sha256", "n_links"]),
        (summed["n_best"] + more("best")).alias("n_best"),
        (summed["count_sum"] + more("links")).alias("count_sum"),
    )

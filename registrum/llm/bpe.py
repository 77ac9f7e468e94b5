"""Byte-pair encoding of whole texts with a public vocabulary, and decoding.

Some pairs of bytes occur inside no token of the vocabulary, so no merge ever
joins them: between them a text can be cut for certain. A table of these pairs
marks the cuts of a whole slice of texts at once; equal fragments are encoded once
per worker, and the ids of a text are the ids of its fragments in order.

A further condition keeps the split pattern of the tokenizer the same on both
sides of a cut. A cut stands only between a character and the ASCII white space that
follows it, or between two ASCII letters: the pattern looks ahead at white space
only, and never back.
"""

from __future__ import annotations

import json
import os
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import map_batches
from .words import WHITE, Texts, hash_ranges, text_slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Fragments a worker remembers; beyond that it starts anew.
REMEMBERED = 1_000_000
#: Longer fragments are rarely met again.
LONGEST_REMEMBERED = 64


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizer file's text, which travels with the tasks."""
    with open(path or default_vocabulary(), encoding="utf-8") as file:
        return file.read()


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files.

    Visible Latin-1 characters stand for themselves; the other bytes take the code
    points from 256 on, in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Codec:
    """Encodes and decodes texts with one vocabulary file."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        if parsed["pre_tokenizer"].get("type") != "ByteLevel" or parsed["pre_tokenizer"].get("add_prefix_space"):
            raise ValueError("the vocabulary must be byte-level BPE without a prefix space")
        alphabet = byte_alphabet()
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in t): i for t, i in parsed["model"]["vocab"].items() if t not in special}
        self.special = [s.encode() for s in special]
        self.spec, self.special_ids = spec, set(special.values())
        self.bytes_of = [b""] * (1 + max([*ranks.values(), *special.values()]))
        for token, i in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
            self.bytes_of[i] = token
        self.size_of = np.array([len(t) for t in self.bytes_of])
        self.cuts = certain_cuts(self.bytes_of)
        self._forget()

    @cached_property
    def merges(self):
        """Encodes fragments; tasks that only decode never load it."""
        import tiktoken

        ranks = {t: i for i, t in enumerate(self.bytes_of) if t and i not in self.special_ids}
        return tiktoken.Encoding("fragments", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def tokenizer(self):
        """Encodes the rare texts that spell out a special token."""
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.spec)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _forget(self) -> None:
        """Known fragments: sorted hashes, and where in ``ids`` each one's ids stand."""
        self.known = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _encode_fragments(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
        """Ids of the fragments one after the other, where each one's begin, and how many it has.

        Fragments that begin with white space and end without it can follow one
        another in one text, as the cuts between them are certain; the others are
        encoded one by one.
        """
        raw = data.tobytes()
        joins = WHITE[data[start]] & ~WHITE[data[end - 1]]
        if any(s in raw for s in self.special):
            joins &= False
        joined = b"".join([raw[a:b] for a, b in zip(start[joins].tolist(), end[joins].tolist())])
        ids = np.array(self._encode_text(joined), np.int32)
        stops = np.searchsorted(np.cumsum(self.size_of[ids]), np.cumsum((end - start)[joins]), "left") + 1
        count = np.zeros(len(start), np.int64)
        count[joins] = np.diff(stops, prepend=0)
        single = [self._encode_text(raw[a:b]) for a, b in zip(start[~joins].tolist(), end[~joins].tolist())]
        count[~joins] = [len(x) for x in single]
        order = np.concatenate([np.flatnonzero(joins), np.flatnonzero(~joins)])
        ids = np.concatenate([ids, np.fromiter((i for x in single for i in x), np.int32)])
        first = np.zeros(len(start), np.int64)
        first[order] = np.cumsum(count[order]) - count[order]
        return ids, first, count

    def _encode_text(self, raw: bytes) -> list[int]:
        text = raw.decode("utf-8", "replace")
        if any(s in raw for s in self.special):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        return self.merges._core_bpe.encode_ordinary(text)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offsets at which each text's ids begin."""
        data, n = texts.data, len(texts.data)
        if not n:
            return np.zeros(0, np.int32), np.zeros(len(texts.offsets), np.int64)
        begins = np.zeros(n + 1, dtype=bool)
        begins[1:-1] = self.cuts[(data[:-1].astype(np.uint16) << 8) | data[1:]]
        begins[texts.offsets] = True
        edges = np.flatnonzero(begins)
        start, end = edges[:-1], edges[1:]
        keys, one, which = np.unique(hash_ranges(data, start, end), return_index=True, return_inverse=True)

        place = np.searchsorted(self.known, keys)
        found = np.zeros(len(keys), dtype=bool)
        found[place < len(self.known)] = self.known[place[place < len(self.known)]] == keys[place < len(self.known)]
        first, count = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        first[found], count[found] = self.first[place[found]], self.count[place[found]]
        new = np.flatnonzero(~found)
        fresh, begin, count[new] = self._encode_fragments(data, start[one[new]], end[one[new]])
        first[new] = len(self.ids) + begin
        ids = np.concatenate([self.ids, fresh])

        lengths = count[which]
        stops = np.cumsum(lengths)
        out = ids[np.arange(stops[-1]) + np.repeat(first[which] - (stops - lengths), lengths)]
        offsets = np.concatenate([[0], stops])[np.searchsorted(edges, texts.offsets)]
        self._remember(keys, first, count, ids, new, (end - start)[one[new]])
        return out, offsets

    def _remember(self, keys, first, count, ids, new, sizes) -> None:
        kept = new[sizes <= LONGEST_REMEMBERED]
        if not len(kept):
            return
        if len(self.known) + len(kept) > REMEMBERED or len(ids) > 8 * REMEMBERED:
            self._forget()
            return
        at = np.searchsorted(self.known, keys[kept])
        self.known = np.insert(self.known, at, keys[kept])
        self.first = np.insert(self.first, at, first[kept])
        self.count = np.insert(self.count, at, count[kept])
        self.ids = ids

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


def certain_cuts(tokens: list[bytes]) -> np.ndarray:
    """For each pair of bytes, at 256 * left + right: whether a text may be cut there."""
    inside = np.zeros((256, 256), dtype=bool)
    for t in tokens:
        for pair in zip(t, t[1:]):
            inside[pair] = True
    letters = [*range(65, 91), *range(97, 123)]
    allowed = np.zeros((256, 256), dtype=bool)
    allowed[np.ix_([*range(0x21, 0x7F), *range(0x80, 0xC0)], np.flatnonzero(WHITE))] = True
    allowed[np.ix_(letters, letters)] = True
    return (allowed & ~inside).ravel()


_CODECS: dict[int, Codec] = {}


def codec(spec: str) -> Codec:
    """One codec per vocabulary and worker process."""
    key = hash(spec)
    if key not in _CODECS:
        _CODECS[key] = Codec(spec)
    return _CODECS[key]


def encode_texts(df: DataFrame, vocabulary: str | None = None, text: str = "text", ids: str = "ids") -> DataFrame:
    """``df`` with the array<int> column ``ids`` in place of ``text``.

    The ids are those of the ``tokenizers`` library without added special tokens;
    the string of a special token inside a text becomes that token, as there. NULL
    and empty texts get an empty array. ``vocabulary`` names a byte-level BPE file.
    """
    spec = df.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    carried = [c for c in df.columns if c not in (text, ids)]

    def run(batches):
        coder = codec(spec.value)
        for batch, texts in text_slices(batches, text):
            values, offsets = coder.encode(texts)
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carried), lists], names=[*carried, ids])

    schema = df.select(*carried).withColumn(ids, F.array().cast("array<int>")).schema
    return map_batches(df.select(*carried, text), run, schema)


def decode_ids(df: DataFrame, vocabulary: str | None = None, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``df`` plus the string column ``text`` that its token ids spell.

    Special tokens are written out. Bytes that are no UTF-8 become U+FFFD. A NULL
    list gives an empty text.
    """
    spec = df.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    carried = [c for c in df.columns if c != text]

    def run(batches):
        coder = codec(spec.value)
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                lists = batch.column(ids)
                stops = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
                values = lists.flatten().to_numpy(zero_copy_only=False)
                decoded = [coder.decode(values[a:b].tolist()) for a, b in zip([0, *stops], stops)]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carried), pa.array(decoded, pa.string())], names=[*carried, text])

    return map_batches(df, run, df.select(*carried).withColumn(text, F.lit("")).schema)

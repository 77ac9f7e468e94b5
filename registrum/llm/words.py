"""Texts of an Arrow batch as flat numpy arrays: bytes, words, hashes, shingles.

Tasks that read whole texts work on slices of a few megabytes, so their memory
follows the slice (or one very long text), not the partition. A word is a run of
bytes other than space and U+0009 to U+000D. Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(2024).integers(1, 1 << 63, 256, dtype=np.uint64)
#: The same values with A-Z counted as a-z.
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]


class Texts(NamedTuple):
    """UTF-8 bytes of some texts and where each begins; the last offset is the end."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte range of every word, and the number of the text it stands in."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray


def text_slices(batches, column: str = "text", most_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut batches into runs of rows with about ``most_bytes`` of text; NULL reads as empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = whole_texts(batch.column(column))
        first = 0
        while first < batch.num_rows:
            limit = texts.offsets[first] + most_bytes
            last = max(first + 1, int(np.searchsorted(texts.offsets, limit, "right")) - 1)
            begin, end = texts.offsets[first], texts.offsets[last]
            yield batch.slice(first, last - first), Texts(texts.data[begin:end], texts.offsets[first : last + 1] - begin)
            first = last


def whole_texts(column: pa.Array) -> Texts:
    column = column.fill_null("") if column.null_count else column
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(offsets, dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def split_words(texts: Texts) -> Words:
    inside = ~WHITE[texts.data]
    cut = np.zeros(len(inside) + 1, dtype=bool)
    cut[texts.offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:-1]
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    start = np.flatnonzero(begins)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(texts.offsets, start, "right") - 1)


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte range, equal exactly for equal bytes (but for chance)."""
    if not len(data):
        return np.zeros(len(start), np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data] * _powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers(_BASE_INVERSE, len(data) + 1)[start] + (end - start).astype(np.uint64))


_KNOWN_POWERS: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64; tables up to the usual slice are kept."""
    have = _KNOWN_POWERS.get(int(base))
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if len(have) <= 2 * SLICE_BYTES:
            _KNOWN_POWERS[int(base)] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` neighbouring values (none if there are fewer)."""
    n = len(values) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _BASE + values[k : k + n]
    return mix(total + np.uint64(size))


def per_text(texts: Texts, counted: np.ndarray) -> np.ndarray:
    """How many marked bytes each text has."""
    sums = np.zeros(len(counted) + 1, np.int64)
    np.cumsum(counted, out=sums[1:])
    return sums[texts.offsets[1:]] - sums[texts.offsets[:-1]]

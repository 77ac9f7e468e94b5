"""Scoring texts with a class-based bigram model of their words.

Words are dealt into classes by the exchange algorithm: each word moves to the class
that makes the corpus likeliest under class bigrams. The most frequent words move one
at a time. All others that occur a few times then move in blocks: tasks count the
classes around each word of a block and move it while the rest stays as it is. Words
too rare to show which words they go with take the class of the words that share their
ending. A word's probability is that of its class after the class before, times that of
the word within its class; both are smoothed, so no word is impossible.

Counts come from all training texts. Words are counted in a table of their own, joined
to the texts by hash; only the counts of the frequent ones, whose number is fixed, travel
to all tasks, so the words that a join sends are rare ones and none of them is skewed.
The classes travel as nine bytes for each word that the exchange places.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import map_batches, written
from .words import SLICE_BYTES, Texts, hash_ranges, mix, split_words, text_slices

CLASSES = 32
#: Occurrences from which on the exchange algorithm places a word.
PLACED_FROM = 5
#: Words that it moves one at a time, before the others move in blocks.
SINGLY = 1024
#: Blocks of words that move in turn, and how often each does.
BLOCKS, TURNS = 2, 2
#: Word pairs that a task holds at once, and those in a row of their table; a batch of rows stays below 32 MB.
PAIRS_HELD, PAIRS_ROW = 1 << 21, 256
#: Distinct words that a task counts before it hands them on.
WORDS_HELD = 1 << 21
#: Words at most whose counts travel to all tasks, 16 bytes each.
FREQUENT = 1_000_000
#: Hash that stands for the end of a text, and the class that holds nothing else.
END, END_CLASS = np.uint64(0xE4D), 0
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


class Tokens(NamedTuple):
    """Hash of every token, its text, and the last four bytes of its word as a number."""

    word: np.ndarray
    text: np.ndarray
    tail: np.ndarray


def tokens_of(texts: Texts) -> Tokens:
    """The words of each text, A-Z read as a-z, and then its end."""
    words = split_words(texts)
    number = np.arange(len(texts.offsets) - 1)
    padded = np.concatenate([np.zeros(4, np.uint8), _FOLD[texts.data]])
    last_four = np.ndarray(len(texts.data) + 1, ">u4", padded, strides=(1,))  # the bytes before each place
    tail = last_four[words.end].astype(np.int64) & ((1 << 8 * np.minimum(words.end - words.start, 4)) - 1)
    hashes = hash_ranges(texts.data, words.start, words.end, fold_case=True)
    text = np.repeat(number, np.bincount(words.text, minlength=len(number)) + 1)
    place = np.arange(len(words.text)) + words.text  # an end stands after each text before
    word, tails = np.full(len(text), END), np.zeros(len(text), np.int64)
    word[place], tails[place] = hashes, tail
    return Tokens(word, text, tails)


def endings(tail: np.ndarray) -> list[np.ndarray]:
    """Keys of the last one, two, three and four bytes."""
    return [(np.int64(k) << 32) | (tail & ((1 << (8 * k)) - 1)) for k in range(1, 5)]


def look_up(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Positions of ``wanted`` in the sorted ``keys``, -1 where missing."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def finder(hashes: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """``look_up`` in sorted 64-bit hashes, for many calls.

    Hashes are spread evenly, so the first bits of one tell the few places where it can
    stand, which takes fewer steps than a binary search.
    """
    bits = max(len(hashes).bit_length(), 1)
    shift = np.uint64(64 - bits)
    first = np.zeros((1 << bits) + 1, np.int32)
    np.cumsum(np.bincount((hashes >> shift).astype(np.int64), minlength=1 << bits), out=first[1:])

    def find(wanted: np.ndarray) -> np.ndarray:
        found = np.full(len(wanted), -1)
        top = (wanted >> shift).astype(np.int64)
        at, stop = first[top], first[top + 1]
        left = np.flatnonzero(at < stop)
        at, stop, wanted = at[left], stop[left], wanted[left]
        while len(left):
            there = hashes[at]
            same = there == wanted
            found[left[same]] = at[same]
            at += 1
            on = np.flatnonzero((there < wanted) & (at < stop))
            left, at, stop, wanted = left[on], at[on], stop[on], wanted[on]
        return found

    return find


class Classes(NamedTuple):
    """Sorted hashes of the words placed by exchange and sorted keys of endings, with their classes."""

    words: np.ndarray
    word_class: np.ndarray
    endings: np.ndarray
    ending_class: np.ndarray

    def of(self, word: np.ndarray, tail: np.ndarray, find: Callable | None = None) -> np.ndarray:
        """The class of each token: its own or that of its longest known ending, else the last one.

        Tasks that ask many times pass a ``finder`` of the words.
        """
        found = np.full(len(word), CLASSES - 1)
        at = find(word) if find else look_up(self.words, word)
        found[at >= 0] = self.word_class[at[at >= 0]]
        others = np.flatnonzero((at < 0) & (word != END))
        left = np.arange(len(others))
        for wanted in reversed(endings(tail[others])):
            at = look_up(self.endings, wanted[left])
            found[others[left[at >= 0]]] = self.ending_class[at[at >= 0]]
            left = left[at < 0]
        return np.where(word == END, END_CLASS, found)


def gain(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-12))


def likelihood(joint: np.ndarray) -> float:
    """Log-likelihood of class bigrams counted in ``joint``, but for a part that no move changes."""
    return float(gain(joint).sum() - gain(joint.sum(axis=0)).sum() - gain(joint.sum(axis=1)).sum())


def move_values(joint: np.ndarray, left: np.ndarray, right: np.ndarray, own: np.ndarray) -> np.ndarray:
    """How much likelier the corpus is with a word in each class, for one word or a stack of them.

    ``joint`` counts the class bigrams without the word, ``left`` and ``right`` the
    classes before and after it, ``own`` how often it follows itself.
    """
    own, plain = np.asarray(own)[..., None], gain(joint)
    rows, columns = joint.sum(axis=-1) + left, joint.sum(axis=-2) + right
    value = (gain(joint + right[..., None, :]) - plain).sum(axis=-1) + (gain(joint + left[..., :, None]) - plain).sum(axis=-2)
    inner = np.diagonal(joint, axis1=-2, axis2=-1)
    value += gain(inner + left + right + own) - gain(inner + left) - gain(inner + right) + gain(inner)
    return value - (gain(rows + right.sum(axis=-1, keepdims=True) + own) - gain(rows) + gain(columns + left.sum(axis=-1, keepdims=True) + own) - gain(columns))


def exchange(pairs: np.ndarray, classes: int, rounds: int = 6) -> np.ndarray:
    """A class from 0 to ``classes`` - 1 for each word, given how often each word follows each other one.

    Moves one word at a time as long as the likelihood of the class bigrams grows.
    """
    n = len(pairs)
    order = np.argsort(-(pairs.sum(axis=0) + pairs.sum(axis=1)), kind="stable")
    group = np.empty(n, np.int64)
    group[order] = np.arange(n) % classes
    member = np.eye(classes)[group]
    before, after = pairs.T @ member, pairs @ member  # by word: class that precedes, class that follows
    joint = member.T @ after

    for _ in range(rounds):
        moved = 0
        for w in order:
            old, own = group[w], pairs[w, w]
            left, right = before[w].copy(), after[w].copy()
            left[old] -= own
            right[old] -= own
            joint[old] -= right
            joint[:, old] -= left
            joint[old, old] -= own
            value = move_values(joint, left, right, own)
            new = int(value.argmax()) if value.max() > value[old] + 1e-9 else old
            joint[new] += right
            joint[:, new] += left
            joint[new, new] += own
            if new != old:
                moved += 1
                group[w] = new
                before[:, old] -= pairs[w]
                before[:, new] += pairs[w]
                after[:, old] -= pairs[:, w]
                after[:, new] += pairs[:, w]
        if not moved:
            break
    return group


def count_words(documents: DataFrame) -> DataFrame:
    """``word`` (its hash), ``tail`` and ``n``, the number of its occurrences in all texts."""

    def add_up(held):
        """Distinct words of several counts, in order, with their tails and summed numbers."""
        word, tail, n = map(np.concatenate, zip(*held))
        word, first, which = np.unique(word, return_index=True, return_inverse=True)
        return word, tail[first], np.bincount(which, n, len(word)).astype(np.int64)

    def rows(word, tail, n):
        return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(tail), pa.array(n)], names=["word", "tail", "n"])

    def run(batches):
        held, size = [], 0
        for _, texts in text_slices(batches, "text", 2 * SLICE_BYTES):
            tokens = tokens_of(texts)
            word, first, n = np.unique(tokens.word, return_index=True, return_counts=True)
            held.append((word, tokens.tail[first], n))
            size += len(word)
            if size > WORDS_HELD:
                held = [add_up(held)]
                size = len(held[0][0])
                if size > WORDS_HELD // 2:
                    yield rows(*held[0])
                    held, size = [], 0
        if held:
            yield rows(*add_up(held))

    counted = map_batches(documents.select("text"), run, "word long, tail long, n long")
    return counted.groupBy("word").agg(F.first("tail").alias("tail"), F.sum("n").alias("n"))


def most_frequent(words: DataFrame, most: int = FREQUENT) -> pa.Table:
    """The rows of ``words`` with a count of at least the lowest power of two that at most ``most`` words reach."""
    power = F.floor(F.log2("n")).cast("int").alias("power")
    sizes = {r["power"]: r["count"] for r in words.groupBy(power).count().collect()}
    least = 64
    while least and sum(k for p, k in sizes.items() if p >= least - 1) <= most:
        least -= 1
    return words.where(F.floor(F.log2("n")) >= least).toArrow()


def count_pairs(documents: DataFrame, hashes: np.ndarray, number: np.ndarray) -> DataFrame:
    """How often words follow each other, for the words of the sorted ``hashes``, which have a ``number`` each.

    A row holds many pairs, as arrays of 32-bit numbers: ``word``, ``next`` and ``n``. A
    pair has a count from each task that met it.
    """
    shared = documents.sparkSession.sparkContext.broadcast((hashes, number))

    def rows(pairs):
        pair, n = np.unique(np.concatenate(pairs), return_counts=True)
        ends = np.minimum(np.arange(0, len(pair) + PAIRS_ROW, PAIRS_ROW), len(pair)).astype(np.int32)
        columns = [pa.py_buffer(x.astype(np.int32)) for x in (pair >> 32, pair & 0xFFFFFFFF, n)]
        table = [pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(4 * ends), c]) for c in columns]
        whole = pa.RecordBatch.from_arrays(table, names=["word", "next", "n"])
        for k in range(0, whole.num_rows, 1024):
            yield whole.slice(k, 1024)

    def run(batches):
        hashes, number = shared.value
        find = finder(hashes)
        held, size = [], 0
        for _, texts in text_slices(batches):
            tokens = tokens_of(texts)
            at = find(tokens.word)
            both = (at[:-1] >= 0) & (at[1:] >= 0) & (tokens.text[:-1] == tokens.text[1:])
            held.append(number[at[:-1][both]] << 32 | number[at[1:][both]])
            size += len(held[-1])
            if size >= PAIRS_HELD:
                yield from rows(held)
                held, size = [], 0
        if size:
            yield from rows(held)

    return map_batches(documents.select("text"), run, "word binary, next binary, n binary")


def held_pairs(batches):
    """The arrays ``word``, ``next`` and ``n`` of many rows of pairs at a time."""
    held, size = [], 0
    for batch in batches:
        held.append([np.frombuffer(b"".join(batch.column(c).to_pylist()), np.int32) for c in ("word", "next", "n")])
        size += len(held[-1][0])
        if size >= PAIRS_HELD:
            yield tuple(map(np.concatenate, zip(*held)))
            held, size = [], 0
    if size:
        yield tuple(map(np.concatenate, zip(*held)))


def count_groups(pairs: DataFrame, group: np.ndarray, groups: int) -> np.ndarray:
    """How often a word of each group follows one of each other group; those with a group below 0 don't count."""
    shared = pairs.sparkSession.sparkContext.broadcast(group)

    def run(batches):
        total = np.zeros(groups * groups)
        for word, after, n in held_pairs(batches):
            a, b = shared.value[word].astype(np.int64), shared.value[after]
            both = (a >= 0) & (b >= 0)
            total += np.bincount(a[both] * groups + b[both], n[both], len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some].astype(np.int64))], names=["pair", "n"])

    rows = map_batches(pairs, run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(groups * groups)
    out[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    return out.reshape(groups, groups)


def count_neighbours(pairs: DataFrame, group: np.ndarray, groups: int, block: int) -> DataFrame:
    """``word`` and ``counts`` for the words of a block: the groups before it, those after it, and itself after itself.

    A word has a row from each task that met it.
    """
    shared = pairs.sparkSession.sparkContext.broadcast(group)
    width, most = 2 * groups + 1, 1 << 15

    def run(batches):
        group = shared.value
        for word, after, n in held_pairs(batches):
            parts = [(after, group[word]), (word, group[after].astype(np.int64) + groups), (word[word == after], 2 * groups)]
            parts = [(w // BLOCKS, (w % BLOCKS == block), slot, m) for (w, slot), m in zip(parts, (n, n, n[word == after]))]
            keys = np.concatenate([w[mine].astype(np.int64) * width + (slot[mine] if isinstance(slot, np.ndarray) else slot) for w, mine, slot, _ in parts])
            times = np.concatenate([m[mine] for _, mine, _, m in parts])
            span = keys // (width * most)
            order = np.argsort(span, kind="stable")
            keys, times, stops = keys[order], times[order], np.cumsum(np.bincount(span))
            for k, (a, b) in enumerate(zip([0, *stops], stops)):
                counts = np.bincount(keys[a:b] - k * width * most, times[a:b], width * most).astype(np.int32).reshape(most, width)
                some = np.flatnonzero(counts.any(axis=1))
                if len(some):
                    data = pa.Array.from_buffers(pa.binary(4 * width), len(some), [None, pa.py_buffer(counts[some].tobytes())]).cast(pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(((some + k * most) * BLOCKS + block).astype(np.int32)), data], names=["word", "counts"])

    return map_batches(pairs, run, "word int, counts binary")


def move_block(pairs: DataFrame, group: np.ndarray, joint: np.ndarray, block: int) -> np.ndarray:
    """``group`` after each word of a block has moved to its best group, given those of all other words."""
    groups = len(joint)

    def best(word, counts):
        for k in range(0, len(word), 128):
            old, some = shared.value[word[k : k + 128]].astype(np.int64), counts[k : k + 128]
            own, each = some[:, -1], np.arange(len(some))
            left, right = some[:, :groups].copy(), some[:, groups:-1].copy()
            left[each, old] -= own
            right[each, old] -= own
            without = np.repeat(joint[None], len(some), axis=0)
            without[each, old] -= right
            without[each, :, old] -= left
            without[each, old, old] -= own
            value = move_values(without, left, right, own)
            new = np.where(value.max(axis=1) > value[each, old] + 1e-9, value.argmax(axis=1), old)
            yield pa.RecordBatch.from_arrays([pa.array(word[k : k + 128]), pa.array(new.astype(np.int32))], names=["word", "group"])

    def run(batches):
        """Rows come sorted by word; the last word of a batch may go on in the next."""
        last, rest = np.zeros(0, np.int32), np.zeros((0, 2 * groups + 1))
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.frombuffer(b"".join(batch.column("counts").to_pylist()), np.int32).reshape(batch.num_rows, -1)
            word, counts = np.append(last, batch.column("word").to_numpy()), np.concatenate([rest, rows])
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            word, counts = word[first], np.add.reduceat(counts, first)
            yield from best(word[:-1], counts[:-1])
            last, rest = word[-1:], counts[-1:]
        yield from best(last, rest)

    shared = pairs.sparkSession.sparkContext.broadcast(group)
    counted = count_neighbours(pairs, group, groups, block).repartition("word").sortWithinPartitions("word")
    moved = map_batches(counted, run, "word int, group int").toArrow()
    out = group.copy()
    out[moved["word"].to_numpy()] = moved["group"].to_numpy()
    return out


def ending_classes(tail: np.ndarray, n: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of endings and the class that most occurrences of words with each ending have."""
    keys, which = np.unique(np.concatenate(endings(tail)), return_inverse=True)
    votes = np.bincount(which * CLASSES + np.tile(group, 4), np.tile(n, 4), len(keys) * CLASSES)
    return keys, votes.reshape(-1, CLASSES).argmax(axis=1)


def learn_classes(documents: DataFrame, words: DataFrame) -> Classes:
    """Classes of all words but the rarest by exchange, and of endings by the words that have them."""
    placed = words.where((F.col("n") >= PLACED_FROM) & (F.col("word") != int(END))).toArrow()
    word, tail, n = (placed[c].to_numpy() for c in ("word", "tail", "n"))
    if not len(word):
        return Classes(np.zeros(0, np.uint64), np.zeros(0, np.int8), np.zeros(0, np.int64), np.zeros(0, np.int64))
    order = np.lexsort((word, -n))  # words are numbered from the most frequent one
    word, tail, n = word[order].view(np.uint64), tail[order], n[order]
    by_hash = np.argsort(word)
    pairs = written(count_pairs(documents, word[by_hash], by_hash), "word-pairs")
    groups, singly = CLASSES - 2, min(SINGLY, len(word))
    number = np.where(np.arange(len(word)) < singly, np.arange(len(word)), -1)
    group = exchange(count_groups(pairs, number, singly)[:singly, :singly], groups).astype(np.int8)
    if len(word) > singly:
        start = Classes(word[:0], group[:0], *ending_classes(tail[:singly], n[:singly], group))
        group = np.append(group, np.minimum(start.of(word[singly:], tail[singly:]), groups - 1)).astype(np.int8)
        joint = count_groups(pairs, group, groups)
        for turn in range(TURNS * BLOCKS):
            moved = move_block(pairs, group, joint, turn % BLOCKS)
            after = count_groups(pairs, moved, groups)
            if likelihood(after) > likelihood(joint):  # words that moved at the same time may have missed each other
                group, joint = moved, after
    group = group + np.int8(1)
    return Classes(word[by_hash], group[by_hash], *ending_classes(tail, n, group))


def count_classes(documents: DataFrame, classes: Classes) -> np.ndarray:
    """How often a token of each class follows one of each other class; a text begins after an end."""
    shared = documents.sparkSession.sparkContext.broadcast(classes)

    def run(batches):
        total, find = np.zeros(CLASSES * CLASSES, np.int64), finder(shared.value.words)
        for _, texts in text_slices(batches):
            tokens = tokens_of(texts)
            found = shared.value.of(tokens.word, tokens.tail, find)
            total += np.bincount(np.append(END_CLASS, found[:-1]) * CLASSES + found, minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["pair", "n"])

    rows = map_batches(documents.select("text"), run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(CLASSES * CLASSES)
    out[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    return out.reshape(CLASSES, CLASSES)


def count_types(words: DataFrame, classes: Classes) -> np.ndarray:
    """How many different words each class has."""
    shared = words.sparkSession.sparkContext.broadcast(classes)

    def run(batches):
        total = np.zeros(CLASSES, np.int64)
        for batch in batches:
            found = shared.value.of(batch.column("word").to_numpy().view(np.uint64), batch.column("tail").to_numpy())
            total += np.bincount(found, minlength=CLASSES)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES)), pa.array(total)], names=["class", "n"])

    rows = map_batches(words.select("word", "tail"), run, "class long, n long").groupBy("class").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(CLASSES)
    for r in rows:
        out[r["class"]] = r["n"]
    return out


class Model(NamedTuple):
    """``words`` is the table of all counts; the rest is bounded and travels with the tasks."""

    words: DataFrame
    frequent: np.ndarray
    counts: np.ndarray
    classes: Classes
    follows: np.ndarray  # log10 probability of a class (column) after another (row)
    within: np.ndarray  # log10 of the tokens and words of each class
    tokens: int
    types: int


def fit(documents: DataFrame) -> Model:
    """The model of all texts of ``documents``; without any, every word is unknown."""
    words = written(count_words(documents), "word-counts")
    frequent = most_frequent(words)
    classes = learn_classes(documents, words)
    pairs, types = count_classes(documents, classes), count_types(words, classes)
    share = (pairs.sum(axis=0) + 1) / (pairs.sum() + CLASSES)
    kinds = np.maximum((pairs > 0).sum(axis=1, keepdims=True), 1)  # the more classes have followed, the likelier is a new one
    follows = (pairs + kinds * share) / (pairs.sum(axis=1, keepdims=True) + kinds)
    order = np.argsort(frequent["word"].to_numpy().view(np.uint64))
    return Model(
        words, frequent["word"].to_numpy().view(np.uint64)[order], frequent["n"].to_numpy()[order], classes,
        np.log10(follows), np.log10(pairs.sum(axis=0) + types + 1), int(pairs.sum()), int(types.sum()),
    )


def score_texts(documents: DataFrame, model: Model) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score of every document (doc_id, text).

    Tokens are the words and the end of the text. ``score`` is the log10 probability
    under the class model, ``base_score`` that under the word counts alone with one added
    to each, ``n_known`` the number of tokens that the training texts have. NULL and empty
    texts consist of their end. Rows equal in doc_id and text count as one document.
    """
    bounded = model._replace(words=None)
    shared = documents.sparkSession.sparkContext.broadcast(tuple(bounded))

    def run(batches):
        """A row for each document with what the task knows, and one for each other word it has."""
        model = Model(*shared.value)
        find_placed, find_frequent = finder(model.classes.words), finder(model.frequent)
        for batch, texts in text_slices(batches):
            n = batch.num_rows
            tokens = tokens_of(texts)
            found = model.classes.of(tokens.word, tokens.tail, find_placed)
            before = np.append(END_CLASS, found[:-1])
            at = find_frequent(tokens.word)
            known = at >= 0
            logs = np.zeros(len(at))
            logs[known] = np.log10(model.counts[at[known]] + 1)
            moves = np.bincount(tokens.text, model.follows[before, found] - model.within[found], n)
            whole = hash_ranges(texts.data, texts.offsets[:-1], texts.offsets[1:])
            own = mix(whole ^ batch.column("doc_id").to_numpy().view(np.uint64))
            order = np.lexsort((tokens.word[~known], tokens.text[~known]))
            word, text = tokens.word[~known][order], tokens.text[~known][order]
            new = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (text[1:] != text[:-1]))[: len(word)])
            times = np.diff(np.append(new, len(word)))
            row = np.concatenate([np.arange(n), text[new]])
            none = np.zeros(len(new))
            columns = [
                batch.column("doc_id").take(pa.array(row)), own[row].view(np.int64), np.concatenate([own, word[new]]).view(np.int64),
                np.concatenate([np.zeros(n, np.int64), times]), np.concatenate([np.bincount(tokens.text, minlength=n), none.astype(np.int64)]),
                np.concatenate([np.bincount(tokens.text, known, n).astype(np.int64), none.astype(np.int64)]),
                np.concatenate([np.bincount(tokens.text, logs, n), none]), np.concatenate([moves, none]),
            ]
            names = ["doc_id", "own", "word", "times", "tokens", "known", "logs", "moves"]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names)

    schema = "doc_id long, own long, word long, times long, tokens long, known long, logs double, moves double"
    parts = map_batches(documents.select("doc_id", "text"), run, schema)
    least = int(model.counts.min()) if len(model.counts) else 0
    rare = model.words.where(F.col("n") < least).select("word", "n") if least else model.words.select("word", "n")
    count = F.coalesce("n", F.lit(0))
    sums = (
        parts.join(rare.hint("shuffle_hash"), "word", "left")
        .groupBy("doc_id", "own")
        .agg(
            F.sum(F.when(F.col("tokens") > 0, 1)).alias("copies"),
            F.sum("tokens").alias("tokens"),
            F.sum(F.col("known") + F.when(count > 0, F.col("times")).otherwise(0)).alias("known"),
            F.sum(F.col("logs") + F.col("times") * F.log10(count + 1)).alias("logs"),
            F.sum("moves").alias("moves"),
        )
    )
    tokens, known = ((F.col(c) / F.col("copies")).cast("long") for c in ("tokens", "known"))
    logs, moves = (F.col(c) / F.col("copies") for c in ("logs", "moves"))
    return sums.select(
        "doc_id", tokens.alias("n_tokens"), known.alias("n_known"),
        (logs - tokens * float(np.log10(model.tokens + model.types + 1))).alias("base_score"), (logs + moves).alias("score"),
    )

"""Grouping words that differ by one letter, such as spelling variants and slips.

Each word is cut into two disjoint chunks that begin its halves. One inserted, deleted
or replaced letter leaves one of them whole, so the other word has it as a gram at the
same place or one place beside it. Joining chunks with such grams finds every pair of
near words; comparing the two words confirms it.

The longer word of a pair gives the chunks, so only grams at a chunk's place, or one to
the left of it where the other word is shorter, can belong to it; no others are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .scratch import written

NOT_LETTERS = r"[^A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(word: Column) -> Column:
    """``word`` with A-Z in lower case; other letters stay."""
    plain = F.length(word) == F.octet_length(word)
    return F.when(plain, F.lower(word)).otherwise(F.translate(word, CAPITALS, CAPITALS.lower()))


def with_slips(word: Column, doc_id: Column, every: int) -> Column:
    """``word``, less one letter in one of ``every`` pairs of document and word.

    The CRC-32 of ``doc_id:word`` decides on the pair and the letter; a NULL id reads
    as an empty one.
    """
    code = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), word).cast("binary"))
    at = (code % F.length(word)).cast("int")
    return F.when(code % every == 0, F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.length(word)))).otherwise(word)


def word_counts(documents: DataFrame, text: str = "text", shortest: int = 5, least: int = 3, slip_every: int | None = None) -> DataFrame:
    """``word`` and its occurrences ``n`` in all whole texts.

    Words are runs of Latin letters with at least ``shortest`` of them, A-Z in lower
    case; those that occur less than ``least`` times are left out. ``slip_every`` plants
    typing slips (see ``with_slips``; needs the column doc_id). NULL texts have no words,
    and rows that repeat a document count again.
    """
    runs = documents.select(F.col("doc_id"), F.explode(F.split(F.col(text), NOT_LETTERS)).alias("_run"))
    words = runs.where(F.length("_run") >= shortest).select("doc_id", lower_ascii(F.col("_run")).alias("word"))
    if slip_every:
        words = words.select(with_slips(F.col("word"), F.col("doc_id"), slip_every).alias("word")).where(F.length("word") >= shortest)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def near_pairs(words: DataFrame) -> DataFrame:
    """Every pair of words one letter apart, once: a and b with their counts n_a and n_b.

    ``words`` has distinct values of ``word``, of two letters or more, and ``n``.
    """
    length = F.length("word")
    half = F.floor(length / 2).cast("int")
    place = lambda name, at: F.struct(F.lit(name).alias("chunk"), at.alias("at"))
    chunks = words.select(
        F.col("word").alias("a"), F.col("n").alias("n_a"), length.alias("length"), half.alias("half"), F.inline(F.array(place(0, F.lit(0)), place(1, half)))
    ).select("a", "n_a", "length", "half", "chunk", F.expr("substring(a, at + 1, half)").alias("gram"))

    longer_half = F.floor((length + 1) / 2).cast("int")
    reach = lambda longer, size, name, at: F.struct((length + longer).alias("length"), size.alias("size"), F.lit(name).alias("chunk"), at.alias("at"))
    grams = words.select(
        F.col("word").alias("b"),
        F.col("n").alias("n_b"),
        F.inline(
            F.array(
                reach(0, half, 0, F.lit(0)), reach(0, half, 1, half),
                reach(1, longer_half, 0, F.lit(0)), reach(1, longer_half, 1, longer_half - 1),
            )
        ),
    ).select("b", "n_b", "length", "chunk", F.expr("substring(b, at + 1, size)").alias("gram"))

    candidates = chunks.join(grams, ["length", "chunk", "gram"])
    once = (F.length("b") < F.col("length")) | (F.col("a") < F.col("b"))
    # A pair that shares the first chunk is taken from there alone.
    new = (F.col("chunk") == 0) | (F.expr("left(a, half)") != F.expr("left(b, half)"))
    return candidates.where(once & new & (F.levenshtein("a", "b", 1) == 1)).select("a", "n_a", "b", "n_b")


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and the last word that its forms lead to, for every row of ``forms`` (word, form).

    Each step doubles the number of forms followed. Forms must not lead in a circle.
    """
    ahead = written(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        if not ahead.join(further, "root", "left_semi").take(1):
            return ahead
        ahead = written(ahead.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root")), "word-roots")


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """The near words, the usual form and the root of every word.

    ``words`` has distinct values of ``word`` and their occurrences ``n``; it is read
    several times, so it should be a written table. Two words are near if they differ by
    one inserted, deleted or replaced letter. The form of a word is its most frequent near
    word (of equal ones, the first by code point) if that occurs ``times`` as often or
    more, else NULL; its root is the last word that forms lead to, or the word itself.
    n_near counts its near words and form_n is the count of its form.
    """
    pairs = near_pairs(words)
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("n_near")).union(pairs.select("b", "a", "n_a"))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n_near")).alias("less"), "near")).alias("_best"))
    usual = -F.col("_best.less") >= times * F.col("n")
    known = written(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("_best.near")).alias("form"), F.when(usual, -F.col("_best.less")).alias("form_n")
        ),
        "word-forms",
    )
    found = roots(known.where("form IS NOT NULL"))
    return known.join(found, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

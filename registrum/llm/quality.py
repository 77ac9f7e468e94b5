"""Quality rules on whole texts, and what the record of a document's host adds to them.

The base rules judge one document: too few words, or mostly repeated words. Their
failures are counted per host. A host's failure rate is shrunk towards the rate of
all hosts by a beta prior that is fitted to the spread between hosts, so a host with
a handful of documents is not judged by them alone. Documents of a host whose rate is
credibly high are held to stricter rules; a document that breaks none stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .scratch import map_batches, spare_name
from .words import WHITE, Texts, hash_ranges, mix, per_text, split_words, text_slices, window_hashes

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
LEAST_WORDS = 50
#: A host is poor if its failure rate exceeds this with 95 % probability.
POOR_HOST_RATE = 0.05


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """The MEASURES of each text."""
    n = len(texts.offsets) - 1
    data = texts.data
    words = split_words(texts)
    spread = mix(np.arange(n, dtype=np.uint64))  # keeps equal words of two texts apart

    repeated = np.zeros(len(words.start) + 2, dtype=bool)
    if len(words.start) > 2:
        windows = window_hashes(hash_ranges(data, words.start, words.end), 3) ^ spread[words.text[:-2]]
        same_text = words.text[:-2] == words.text[2:]
        at = np.flatnonzero(same_text)[repeats(windows[same_text])]
        for k in range(3):
            repeated[at + k] = True

    breaks = data == 0x0A
    line_edge = np.zeros(len(data) + 1, dtype=bool)
    line_edge[1:] = breaks
    line_edge[texts.offsets] = True
    start = np.flatnonzero(line_edge)[:-1]
    end = np.flatnonzero(line_edge)[1:]
    end = end - breaks[end - 1]  # without its line break
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[filled], end[filled]
    line_text = np.searchsorted(texts.offsets, start, "right") - 1
    lines = hash_ranges(data, start, end) ^ spread[line_text]
    _, first = np.unique(lines, return_index=True)

    return {
        "n_words": np.bincount(words.text, minlength=n),
        "word_chars": per_text(texts, ~WHITE[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": per_text(texts, SYMBOLS[data]),
        "n_dup_lines": np.bincount(line_text, minlength=n) - np.bincount(line_text[first], minlength=n),
        "n_repeat_words": np.bincount(words.text[repeated[: len(words.text)]], minlength=n),
    }


def repeats(values: np.ndarray) -> np.ndarray:
    """Positions of all values that occur more than once."""
    order = np.argsort(values)
    equal = values[order[1:]] == values[order[:-1]]
    twice = np.zeros(len(values), dtype=bool)
    twice[order[1:][equal]] = True
    twice[order[:-1][equal]] = True
    return np.flatnonzero(twice)


def text_measures(df: DataFrame, into: str = "measures", text: str = "text") -> DataFrame:
    """``df`` plus the struct ``into`` with the MEASURES of each whole text; a column of that name is replaced.

    A word is a run of characters other than space and U+0009 to U+000D. word_chars
    counts the characters of all words, n_symbols those that are one of # * $ % & | < >,
    n_dup_lines the lines with a word that equal an earlier line, and n_repeat_words the
    words within runs of three words that the text has twice or more. NULL and empty
    texts have zeros.
    """
    carried = [c for c in df.columns if c != into]

    def run(batches):
        for batch, texts in text_slices(batches, text):
            found = measure(texts)
            struct = pa.StructArray.from_arrays([pa.array(found[k].astype(np.int64)) for k in MEASURES], names=list(MEASURES))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carried), struct], names=[*carried, into])

    kind = "struct<" + ",".join(f"{k}:bigint" for k in MEASURES) + ">"
    return map_batches(df.select(*carried), run, df.select(*carried).withColumn(into, F.lit(None).cast(kind)).schema)


def base_failure(m: Column) -> Column:
    return (m["n_words"] < LEAST_WORDS) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def strict_failure(m: Column) -> Column:
    """The rules for documents of poor hosts."""
    return (
        (5 * m["n_repeat_words"] > m["n_words"])
        | (10 * m["n_symbols"] > m["n_words"])
        | (20 * m["n_dup_lines"] > m["n_words"])
        | ~m["word_chars"].between(3 * m["n_words"], 12 * m["n_words"])
    )


def host_records(measured: DataFrame, host: str = "source", measures: str = "measures") -> DataFrame:
    """Per host: documents, failures, failure_rate shrunk by the fitted beta prior, and poor_host.

    The prior's mean is the overall rate; its weight follows from how much more the
    hosts' rates differ than chance explains. Documents without a host count for the
    prior only.
    """
    failed = base_failure(F.col(measures)).cast("long")
    hosts = measured.groupBy(F.col(host).alias("host")).agg(F.count("*").alias("documents"), F.sum(failed).alias("failures"))
    n, x = F.col("documents"), F.col("failures")
    sums = hosts.agg(
        F.sum(n).alias("n"), F.sum(x).alias("x"), F.count("*").alias("k"), F.sum(n * n).alias("nn"), F.sum(x * x / n).alias("xx")
    )
    mean = (F.col("x") + 0.5) / (F.col("n") + 1)
    chance = mean * (1 - mean)
    spread = F.col("xx") - F.col("x") * F.col("x") / F.col("n") - (F.col("k") - 1) * chance
    between = F.try_divide(spread, F.col("n") - F.col("nn") / F.col("n"))  # NULL for a single host
    weight = F.when((F.col("k") > 1) & (between > 0), F.least(F.greatest(F.try_divide(chance, between) - 1, F.lit(2.0)), F.lit(1000.0))).otherwise(1000.0)
    prior = sums.select(mean.alias("prior_mean"), weight.alias("prior_weight"))

    total = n + F.col("prior_weight")
    rate = (x + F.col("prior_mean") * F.col("prior_weight")) / total
    poor = rate - 1.645 * F.sqrt(rate * (1 - rate) / (total + 1)) > POOR_HOST_RATE
    return (
        hosts.join(F.broadcast(prior))  # one row
        .where(F.col("host").isNotNull())
        .select("host", "documents", "failures", rate.alias("failure_rate"), poor.alias("poor_host"))
    )


def judge(
    measured: DataFrame, hosts: DataFrame, host: str = "source", measures: str = "measures", failed: str = "base_failed", verdict: str = "kept"
) -> DataFrame:
    """``measured`` plus the booleans ``base_failed`` and ``kept``, or as ``failed`` and ``verdict`` name them.

    A document goes if it fails a base rule, or if its host is poor and it fails a
    stricter one. Columns of these names are replaced.
    """
    m = F.col(measures)
    poor_name = spare_name(measured, "poor_host")
    poor = hosts.where("poor_host").select(F.col("host").alias(poor_name))
    marked = measured.join(poor, measured[host] == poor[poor_name], "left")
    kept = ~base_failure(m) & (F.col(poor_name).isNull() | ~strict_failure(m))
    return marked.withColumns({failed: base_failure(m), verdict: kept}).drop(poor_name)

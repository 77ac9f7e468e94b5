"""URL filtering by listed addresses, with native Spark functions only.

A listed address is a host and the beginning of a path; it covers the host's
subdomains. Every URL stands for the keys that could be listed for it: each parent
domain with each parent folder. A blocked Bloom filter over the listed keys drops
nearly all of them (a key sets and tests a few bits of a single 64-bit word), and an
exact join on the few that pass removes the false positives. The filter has a fixed
number of words, so it is small enough to send to every task however long the list
is; a longer list only lets more keys through to the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_WORDS = 1 << 16
BITS_PER_KEY = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty if it is NULL or has no ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def folder(path: Column) -> Column:
    """The path up to its last slash."""
    return F.regexp_extract(path, "^(?s:.*)/", 0)


def parent_domains(host: Column, most_parts: int) -> Column:
    """``host`` and its parent domains, those with at most ``most_parts`` parts."""
    parts = F.split(host, "[.]")
    first = F.greatest(F.lit(1), F.size(parts) - (most_parts - 1))
    return F.transform(F.sequence(first, F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))


def parent_folders(path: Column, deepest: int) -> Column:
    """The empty path and every beginning of ``path`` that ends in one of its first ``deepest`` slashes."""
    parts = F.split(path, "/", deepest + 1)
    return F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.when(i > 0, "/").otherwise("")))


def word_and_bits(host: Column, start: Column) -> tuple[Column, Column]:
    """The filter's word for a key, and the bits that the key sets in it."""
    bits, mixed = F.lit(0).cast("long"), F.xxhash64(start, host)
    for k in range(BITS_PER_KEY):
        place = F.shiftrightunsigned(mixed, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return F.pmod(F.xxhash64(host, start), F.lit(FILTER_WORDS)), bits


def bloom_filter(listed: DataFrame) -> DataFrame:
    """``word`` and its ``bits`` for the keys of ``listed`` (host, start): at most FILTER_WORDS rows."""
    word, bits = word_and_bits(F.col("host"), F.col("start"))
    return listed.select(word.alias("word"), bits.alias("bits")).groupBy("word").agg(F.bit_or("bits").alias("bits"))


def filter_urls(df: DataFrame, listed: DataFrame, url: str = "url") -> DataFrame:
    """``df`` plus host, path, rule and verdict for the column ``url``.

    ``listed`` has host, path and verdict. An entry fits URLs of its host and of all
    subdomains whose path starts with the entry's; the longest one decides (of equally
    long ones the first in the alphabet). ``rule`` is its host and path. URLs that no
    entry fits have no rule and are allowed. Existing columns of these names are replaced.
    """
    entries = listed.select(
        F.translate("host", UPPER, LOWER).alias("host"), folder(F.col("path")).alias("start"), F.col("path").alias("listed_path"),
        F.concat(F.translate("host", UPPER, LOWER), "path").alias("rule"), "verdict",
    )
    host, path = host_and_path(F.col(url))
    addressed = df.withColumns({"host": host, "path": path}).drop("rule", "verdict")

    # Keys with more parts or folders than any entry has can't be listed.
    count = lambda column, mark: F.max(F.length(column) - F.length(F.replace(F.col(column), F.lit(mark), F.lit(""))))
    dots, slashes = (n or 0 for n in entries.agg(count("host", "."), count("start", "/")).first())
    addresses = addressed.select("host", "path").distinct().select(F.col("host").alias("of_host"), F.col("path").alias("of_path"))
    keys = addresses.select("*", F.explode(parent_domains(F.col("of_host"), dots + 1)).alias("host"))
    keys = keys.select("*", F.explode(parent_folders(F.col("of_path"), slashes)).alias("start"))
    word, bits = word_and_bits(F.col("host"), F.col("start"))
    possible = (
        keys.withColumns({"word": word, "own": bits})
        .join(F.broadcast(bloom_filter(entries)), "word")
        .where(F.col("own").bitwiseAND(F.col("bits")) == F.col("own"))
        .drop("word", "own", "bits")
    )
    fits = possible.join(entries, ["host", "start"]).where(F.startswith("of_path", "listed_path"))
    order = F.struct((-F.length("rule")).alias("length"), "rule", "verdict")
    best = fits.groupBy("of_host", "of_path").agg(F.min(order).alias("best"))
    same = (addressed["host"] == best["of_host"]) & (addressed["path"] == best["of_path"])
    return addressed.join(best, same, "left").select(
        *(addressed[c] for c in addressed.columns), best["best"]["rule"].alias("rule"), F.coalesce(best["best"]["verdict"], F.lit("allow")).alias("verdict")
    )

"""Near-duplicate documents by min-max hashing of word shingles.

A document is the set of its distinct runs of five words. Under each of a number of
random permutations both the smallest and the largest element are kept: each agrees
between two sets with the probability of their Jaccard similarity, so half the
permutations give a signature of full length. The signature is cut into bands;
documents that agree in a whole band are candidates, and full sets decide.

Within a band's bucket every member is first compared with one leader only. Members
that end up in one component need no further comparison. For the others the distance
(1 - similarity) obeys the triangle inequality, so members whose distances to the
leader differ by more than the allowed one can't be linked; nor can those whose
sketches, longer signatures of one bit a value, agree too rarely. All remaining
pairs are compared, each once. Thus a bucket of any number of copies costs one
comparison a member.
Documents with equal sets count as one from the start.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrum.operators.components import connected_components

from .scratch import map_batches, written
from .words import Texts, hash_ranges, mix, split_words, text_slices, window_hashes

SHINGLE_WORDS = 5
BANDS = 30
#: Signature values of a band. A pair at 85 % similarity is missed by all bands once in 40 million times.
BAND_VALUES = 5
#: Documents of a band that one task compares with those that its leader does not settle.
BAND_BLOCK = 2000
#: Signature values of a sketch, of which one bit each is kept.
SKETCH_VALUES = 1024
_SEEDS = np.random.default_rng(7).integers(1, 1 << 63, (2, SKETCH_VALUES // 2), dtype=np.uint64)


def shingle_sets(texts: Texts) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles, with A-Z read as a-z."""
    words = split_words(texts)
    hashes = hash_ranges(texts.data, words.start, words.end, fold_case=True)
    stops = np.searchsorted(words.text, np.arange(len(texts.offsets) - 1), "right").tolist()
    out = []
    for a, b in zip([0, *stops], stops):
        out.append(np.unique(window_hashes(hashes[a:b], max(1, min(SHINGLE_WORDS, b - a)))))
    return out


def min_max_signature(shingles: np.ndarray, values: int) -> np.ndarray:
    """Smallest and largest value of the set under each of ``values`` / 2 permutations."""
    factor, shift = (_SEEDS[k][: values // 2, None] for k in (0, 1))
    factor = factor | np.uint64(1)
    low, high = None, None
    for first in range(0, len(shingles), 4096):
        permuted = shingles[None, first : first + 4096] * factor + shift
        a, b = permuted.min(axis=1), permuted.max(axis=1)
        low = a if low is None else np.minimum(low, a)
        high = b if high is None else np.maximum(high, b)
    return np.concatenate([low, high])


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One hash for each band of the signature."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in signature.reshape(-1, BANDS):
        keys = mix(keys ^ row)
    return keys


def sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit of each value of a long signature, 64 to a number."""
    values = mix(min_max_signature(shingles, SKETCH_VALUES))
    return np.packbits((values & np.uint64(1)).astype(np.uint8)).view(np.int64)


def sketches_agree(one: str, other: str, percent: int) -> str:
    """SQL that is true for all but one in 30 million of the pairs at ``percent`` similarity.

    The bits of two equal values are equal, those of two others half the time.
    """
    expected = (1 - percent / 100) / 2
    most = SKETCH_VALUES * expected + 5.5 * (SKETCH_VALUES * expected * (1 - expected)) ** 0.5
    return " + ".join(f"bit_count({one}[{k}] ^ {other}[{k}])" for k in range(SKETCH_VALUES // 64)) + f" <= {most:.0f}"


def signatures(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets) and bands of every document.

    Texts without a word, NULL included, have an empty set, no key and no bands; those
    with fewer than five words have one shingle, the whole text.
    """

    def run(batches):
        for batch, texts in text_slices(batches):
            sets = shingle_sets(texts)
            keys = [mix(s ^ np.uint64(k)).sum(dtype=np.uint64).tobytes() for s in sets for k in (1, 2)]
            keys = [a + b if len(s) else None for s, a, b in zip(sets, keys[::2], keys[1::2])]
            bands = [band_keys(min_max_signature(s, BANDS * BAND_VALUES)).view(np.int64) for s in sets if len(s)]
            filled = np.cumsum([0, *(BANDS * bool(len(s)) for s in sets)]).astype(np.int32)
            flat = np.concatenate(bands) if bands else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(filled), pa.array(flat)),
                ],
                names=["doc_id", "n_shingles", "set_key", "bands"],
            )

    return map_batches(documents.select("doc_id", "text"), run, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def full_sets(documents: DataFrame) -> DataFrame:
    """doc_id, shingles (the hashes of its whole set) and sketch of every document with a word."""

    def run(batches):
        for batch, texts in text_slices(batches):
            every = shingle_sets(texts)
            filled = [k for k, s in enumerate(every) if len(s)]
            if not filled:
                continue
            sets, batch = [every[k] for k in filled], batch.take(pa.array(filled))
            bounds = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(sets).view(np.int64)))
            sketches = pa.array([sketch(x) for x in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, sketches], names=["doc_id", "shingles", "sketch"])

    return map_batches(documents.select("doc_id", "text"), run, "doc_id long, shingles array<long>, sketch array<long>")


def with_similarity(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (a, b) plus ``common`` and ``united``, the sizes of the sets' intersection and union."""
    first = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("_a"))
    second = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("_b"))
    common = F.size(F.array_intersect("_a", "_b")).cast("long")
    return (
        pairs.join(first, "a").join(second, "b")
        .select("a", "b", common.alias("common"), (F.size("_a") + F.size("_b")).alias("_sum"))
        .select("a", "b", "common", (F.col("_sum") - F.col("common")).alias("united"))
    )


def near_duplicate_groups(documents: DataFrame, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document (doc_id, text).

    Documents are linked if their sets share at least ``percent`` per cent of their
    union. component_id is the smallest doc_id reachable over links, kept marks the
    document that has it. Documents without words are linked with nothing. Rows that
    repeat a doc_id count as one document; each gets its row.
    """
    far = 1 - percent / 100
    signed = written(signatures(documents), "signatures")
    classes = signed.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("rep"), F.any_value("bands").alias("bands"))
    members = written(classes.select("rep", F.explode("bands").alias("band")), "bands")
    leaders = members.groupBy("band").agg(F.min("rep").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n")
    shared = written(members.join(leaders, "band"), "buckets")

    stars = shared.where("rep != leader").select(F.col("rep").alias("a"), F.col("leader").alias("b")).distinct()
    involved = shared.select(F.col("rep").alias("doc_id")).distinct()
    sets = written(full_sets(documents.select("doc_id", "text").join(involved, "doc_id", "left_semi")), "shingle-sets")
    compared = written(with_similarity(stars, sets), "compared")
    linked = F.expr(f"100 * common >= {percent} * united")
    groups = written(connected_components(compared.where(linked)), "components")

    distance = compared.select(F.col("a").alias("rep"), F.col("b").alias("leader"), (1 - F.col("common") / F.col("united")).alias("distance"))
    owner = groups.withColumnRenamed("component", "owner")
    placed = (
        shared.join(distance, ["rep", "leader"], "left")
        .join(owner.withColumnRenamed("id", "rep"), "rep", "left")
        .select("band", "rep", "leader", F.coalesce("distance", F.lit(0.0)).alias("distance"), F.coalesce("owner", "rep").alias("owner"))
    )
    of_leader = owner.select(F.col("id").alias("leader"), F.col("owner").alias("leader_owner"))
    apart = placed.join(of_leader, "leader", "left").where(F.col("owner") != F.coalesce("leader_owner", "leader"))
    detail = classes.join(sets.select(F.col("doc_id").alias("rep"), "sketch"), "rep").select("rep", "bands", "sketch")
    others = written(placed.where("rep != leader").join(apart.select("band").distinct(), "band", "left_semi"), "rest-of-bands")
    # A band with very many documents is dealt over blocks; those apart from its leader meet each block.
    blocks = others.groupBy("band").agg(F.ceil(F.count("*") / BAND_BLOCK).cast("int").alias("blocks"))
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rest = (
        apart.join(blocks, "band").join(detail, "rep").withColumn("block", every_block).alias("x")
        .join(
            others.join(blocks, "band").join(detail, "rep").withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")).alias("y"),
            F.expr(
                f"x.band = y.band AND x.block = y.block AND x.owner != y.owner AND abs(x.distance - y.distance) <= {far} + 1e-9"
                f" AND {sketches_agree('x.sketch', 'y.sketch', percent)} AND array_intersect(x.bands, y.bands)[0] = x.band"
            ),
        )
        .select(F.greatest("x.rep", "y.rep").alias("a"), F.least("x.rep", "y.rep").alias("b"))
        .distinct()
    )
    late = with_similarity(rest, sets).where(linked).select("a", "b")
    groups = connected_components(late.union(groups.select(F.col("id").alias("a"), F.col("component").alias("b"))))

    reps = signed.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("rep"))
    found = reps.join(groups.withColumnRenamed("id", "rep"), "rep", "left").select("set_key", F.coalesce("component", "rep").alias("found"))
    component = F.coalesce("found", "doc_id")
    return signed.join(found, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )

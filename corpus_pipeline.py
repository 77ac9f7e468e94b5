"""From raw documents to packed training sequences, in four stages.

Each stage is a function of (spark, docs, folder). All but the last return the rows of
``docs`` that stay, with the columns they came with; the last returns the place of
every token piece. ``run`` writes each stage's result to the session's checkpoint
folder and reads it again for the next one, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.llm import language, near_duplicates, packing, quality
from registrum.llm.scratch import spare_name, written
from registrum.tables import table_path


#: Languages that stay, and the score from which on a document counts as written in one.
LANGUAGES = ("en", "de", "fr", "es")
LEAST_SCORE = 0.25


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str, languages=LANGUAGES, least_score=LEAST_SCORE) -> DataFrame:
    """Documents whose text is in one of ``languages`` with a score of ``least_score`` or more.

    Those without text or without a letter go, too. The model learns from the documents
    whose language is known.
    """
    name, score = spare_name(docs, "language"), spare_name(docs, "language_score")
    found = language.identify(docs, language.fit(docs), name, score)
    return found.where(F.col(name).isin(*languages) & (F.col(score) >= least_score)).select(*docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, which are stricter for hosts with a bad record.

    Texts are measured twice, once for the hosts' records and once to decide, instead of
    being moved between executors.
    """
    measures, kept, failed = (spare_name(docs, c) for c in ("measures", "kept", "failed"))
    hosts = written(quality.host_records(quality.text_measures(docs.select("source", "text"), measures), measures=measures), "host-records")
    judged = quality.judge(quality.text_measures(docs, measures), hosts, measures=measures, verdict=kept, failed=failed)
    return judged.where(F.col(kept)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the smallest doc_id, of each group of near-duplicates.

    Documents are near-duplicates if their five-word shingles agree by 80 % or more.
    Rows that repeat a doc_id are one document and share its fate.
    """
    groups = near_duplicates.near_duplicate_groups(docs, percent=80)
    return docs.join(groups.where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, piece, start, length, sequence_id and offset of every token piece, in sequences of 1024 tokens."""
    pieces = written(packing.token_pieces(docs).drop("ids"), "token-pieces")
    return packing.pack(pieces, order=["doc_id", "piece", "length"])


STAGES = [
    ("language", keep_languages),
    ("quality", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the documents in ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return docs

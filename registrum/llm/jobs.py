"""Jobs over a folder of tables: each takes (spark, folder) and returns its result."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.tables import table_path

from . import alignment, bpe, class_model, embeddings, factor_machine, html, language, licences, near_duplicates, packing, quality, spelling, urls
from .scratch import map_batches, written


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def id_bucket(doc_id: str, buckets: int):
    """The fold of a document: CRC-32 of its id as text, modulo ``buckets``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % buckets


#: Hosts and paths that are blocked or allowed by default.
URL_RULES = """
SELECT * FROM VALUES
  ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
AS rules(host, path, verdict)
"""


def scan_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences that every document, or one of its lines, consists of."""
    return licences.find_licences(table(spark, folder, "documents"), licences.known_licences(spark))


def filter_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page's URL is allowed or blocked, and by which rule."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return urls.filter_urls(pages, spark.sql(URL_RULES)).select("page_id", "host", "path", "rule", "verdict")


def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article's text of every page and its length."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return html.extract_text(pages, html.fit(pages)).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Number of links and group of every embedding: links join equal labels at a cosine of 0.93 or more."""
    return embeddings.near_duplicate_vectors(table(spark, folder, "embeddings"), cosine=0.93)


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document under the base rules and its host's record."""
    documents = table(spark, folder, "documents").select("doc_id", "source", "text")
    measured = written(quality.text_measures(documents).drop("text"), "text-measures")
    judged = quality.judge(measured, written(quality.host_records(measured), "host-records"))
    return judged.select("doc_id", "measures.*", "base_failed", "kept")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document whose five-word shingles agree by 85 % or more with another one's."""
    return near_duplicates.near_duplicate_groups(table(spark, folder, "documents"), percent=85)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every token piece of every document in training sequences of 1024 tokens."""
    pieces = packing.token_pieces(table(spark, folder, "documents"), size=1024, end_id=2)

    def digest(batches):
        for batch in batches:
            ids = batch.column("ids")
            values = ids.flatten().to_numpy().astype("<u4").view(np.uint8)
            stops = 4 * np.cumsum(ids.value_lengths().to_numpy())
            sums = [zlib.crc32(values[a:b]) for a, b in zip([0, *stops[:-1]], stops)]
            columns = [batch.column(c) for c in ("doc_id", "piece", "start", "length")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sums, pa.int64())], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    slim = map_batches(pieces, digest, "doc_id long, piece int, start long, length long, ids_crc32 long")
    return packing.pack(written(slim, "token-pieces"), order=["doc_id", "piece", "ids_crc32"], size=1024)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a class-based model; one fold of seven is held out of the training."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    held_out = id_bucket("doc_id", 7) == 2
    model = class_model.fit(documents.where(~held_out))
    return class_model.score_texts(documents, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count, digest of the token ids and digest of the decoded text of every document."""
    ids = bpe.encode_texts(table(spark, folder, "documents").select("doc_id", "text"))
    decoded = bpe.decode_ids(ids)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; one fold of four is held out of the training."""
    documents = table(spark, folder, "documents")
    held_out = id_bucket("doc_id", 4) == 2
    model = language.fit(documents.where(~held_out))
    return language.identify(documents.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that every document is of good quality; one fold of three is held out of the training."""
    documents = table(spark, folder, "documents").select("doc_id", "text", "n_chars")
    held_out = id_bucket("doc_id", 3) == 1
    machine = factor_machine.fit(documents, table(spark, folder, "labels").where(~held_out), metadata=["n_chars"])
    return factor_machine.score_texts(documents, machine, metadata=["n_chars"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def group_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all documents: near words, the usual form and the root of each word."""
    counts = spelling.word_counts(table(spark, folder, "documents"), slip_every=97)
    return spelling.spelling_variants(written(counts, "word-counts"))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its links are in all documents."""
    return alignment.link_strength(table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )

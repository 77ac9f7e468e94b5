from __future__ import annotations

import os
import random
import sys

from pyspark.sql import functions as F
from texts import SCHEMA, documents, odd_texts, random_texts

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))


def test_stages_keep_columns_and_drop_what_they_should(spark, odd_dir):
    import corpus_pipeline

    prose = [" ".join(f"w{(i * 7919 + k * k) % 9973}" for k in range(80)) for i in range(6)]
    texts = odd_texts() + prose + [prose[0] + " more", "too short"] + random_texts(5)
    docs = documents(spark, texts, lang="en", kept=True, score=1, measures="x", host="y")
    first = len(odd_texts())
    names = []
    for name, stage in corpus_pipeline.STAGES:
        names.append(name)
        before, docs = docs, stage(spark, docs, odd_dir).cache()
        if name != "packing":
            assert docs.columns == before.columns
    assert names == ["language", "quality", "near duplicates", "packing"]
    ids = {r.doc_id for r in docs.select("doc_id").distinct().collect()}
    assert set(range(first, first + 6)) <= ids and not {0, 1, 2, 3, first + 6, first + 7} & ids


def test_documents_in_other_languages_leave(spark, odd_dir):
    import corpus_pipeline

    rng = random.Random(6)
    kinds = {"xx": ["kori", "mato", "velu", "sanko"], "yy": ["schtra", "pfungt", "zwerk", "ichkei"]}
    rows = [(i, " ".join(rng.choice(kinds[k]) + rng.choice("aeiou") for _ in range(60)), k, "h") for i, k in enumerate(["xx", "yy"] * 40)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("_language", F.lit(5))
    kept = corpus_pipeline.keep_languages(spark, docs, odd_dir, languages=["yy"], least_score=0.3)
    assert {r.doc_id for r in kept.collect()} == set(range(1, 80, 2)) and kept.columns == docs.columns
    assert corpus_pipeline.keep_languages(spark, docs, odd_dir, languages=["yy"], least_score=1.1).count() == 0


def test_documents_that_agree_by_80_to_85_percent_are_near_duplicates(spark, odd_dir):
    """With the last 9 of 100 words changed, 87 of 105 shingles are common: 82.9 %."""
    import corpus_pipeline

    words = [f"w{i}" for i in range(100)]
    docs = documents(spark, [" ".join(words), " ".join(words[:91] + [f"x{i}" for i in range(9)]), "another text of some words"])
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, odd_dir).collect()} == {0, 2}


def test_whole_run_on_odd_and_empty_tables(spark, odd_dir, tmp_path):
    import corpus_pipeline

    assert corpus_pipeline.run(spark, odd_dir).agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 1024
    spark.read.parquet(f"{odd_dir}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

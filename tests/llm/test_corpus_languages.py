"""Which documents the corpus keeps by their languages."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_texts_in_several_known_languages_stay(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    parts = [" ".join(docs.filter((F.col("lang") == lang) & (F.length("text") > 900)).orderBy("doc_id").first().text.split()[:100])
             for lang in ("de", "en", "fr")]
    # Made-up text in no language.
    rng = random.Random(3)
    noise = " ".join("".join(rng.choices("bcdfghjklmnpqrstvwxz", k=7)) for _ in range(100))
    texts = [parts[0], " ".join(parts[:2]), " ".join(parts[1:]), " ".join(parts), noise, "123 ..."]
    added = spark.createDataFrame([(-1 - i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    kept = corpus_pipeline.keep_known_languages(spark, docs.unionByName(added, allowMissingColumns=True), sf001)
    assert {r.doc_id for r in kept.filter("doc_id < 0").collect()} == {-1, -2, -3, -4}

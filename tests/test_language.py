"""Language detection against the documents' recorded language."""

from __future__ import annotations

from pyspark.sql import functions as F

from presswire.functions.language import detect_language
from presswire.plans import articles


def test_detection_agrees_with_recorded_language(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = docs.select("lang", "text", detect_language(F.col("text")).alias("p"),
                      F.size(F.split(F.trim("text"), "\\s+")).alias("words")).persist()
    total = got.count()
    assert got.where("lang = p").count() >= 0.96 * total
    long = got.where("words >= 50")
    assert long.where("lang = p").count() >= 0.99 * long.count()


def test_detection_edge_cases(spark):
    df = spark.createDataFrame([("",), ("1234 !!! ...",), (None,), ("ΚΑΛΗΜΕΡΑ κόσμε",),
                                ("THE CAT AND THE DOG WERE IN THE HOUSE",),
                                ("the cat and the dog were in the house",)], "t string")
    got = [r[0] for r in df.select(detect_language(F.col("t"))).collect()]
    assert got[:4] == ["und"] * 4
    assert got[4] == got[5] == "en"


def test_detect_language_job_covers_every_document(spark, sf001):
    out = articles.detect_language(spark, sf001)
    assert out.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert {r[0] for r in out.select("lang").distinct().collect()} <= {"en", "fr", "de", "es", "und"}


def test_a_text_is_split_once_for_all_languages(spark):
    plan = spark.range(3).select(detect_language(F.concat(F.lit("the house "), F.col("id"))).alias("lang")) \
        ._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1

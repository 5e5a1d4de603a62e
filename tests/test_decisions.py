"""One check per documented behaviour choice, on small rows built here."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from presswire.functions.records import compose_text
from presswire.functions.text import normalize_text
from presswire.ml.classifiers import fit_classifier
from presswire.operators.labels import build_section_labels
from presswire.operators.predictions import score
from presswire.sources.messages import publish


def test_idf_weighting_is_a_choice(spark):
    rows = spark.createDataFrame([(f"a{i}", f"w{i % 2} x", i % 2) for i in range(8)], "article_id string, cleaned_text string, label long")
    with_idf, counts_only = ({type(s).__name__ for s in fit_classifier(rows, "naive_bayes", 10, weighting=w).model.stages} for w in ("tfidf", "tf"))
    assert "IDFModel" in with_idf and "IDFModel" not in counts_only


def test_compose_separator(spark):
    df = spark.createDataFrame([("Head", "Body"), ("", "B"), (None, "B")], "h string, b string")
    assert [r[0] for r in df.select(compose_text(F.col("h"), F.col("b"))).collect()] == ["HeadBody", "B", None]
    assert df.select(compose_text(F.col("h"), F.col("b"), " ")).first()[0] == "Head Body"


def test_label_ties_break_by_article_id(spark):
    t = dt.datetime(2018, 10, 5, 12)
    df = spark.createDataFrame([("b", "Music", t), ("a", "Books", t)], "article_id string, section string, published_at timestamp")
    got = {r["section"]: r["label"] for r in build_section_labels(df).collect()}
    assert got == {"Books": 0, "Music": 1}


def test_publish_errors_fail_the_job(spark):
    folder = tempfile.mkdtemp(prefix="publish-")
    records = spark.createDataFrame([(bytearray(b"k"), bytearray(b"1||x"), dt.datetime(2018, 11, 5), "k")],
                                    "key binary, value binary, published_at timestamp, article_id string")
    publish(records, path=f"{folder}/out")
    with pytest.raises(Exception):
        publish(records, path=f"{folder}/out")


def test_urls_keep_their_letters(spark):
    df = spark.createDataFrame([("See http://x.com/a1 @user_2",)], "s string")
    assert df.select(normalize_text(F.col("s"))).first()[0] == "see http   x com a  user "

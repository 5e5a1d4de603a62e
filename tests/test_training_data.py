"""How the training jobs prepare and spread their rows."""

import datetime as dt

from pyspark.sql import functions as F

from presswire.ml.classifiers import stable_order
from presswire.plans import training
from presswire.sources.tables import read_table

PAGES = ("page_id bigint, fetched_at timestamp, from_date string, to_date string, page_number int, response struct<status: string, total: int, "
         "currentPage: int, pages: int, pageSize: int, results: array<struct<id: string, sectionName: string, webPublicationDate: string, "
         "fields: struct<headline: string, bodyText: string>>>>")


def _folder(spark, path) -> str:
    """One page with an article of the training range and a later one, both made up for the test."""
    results = [(f"sport/{day}", "Sport", f"{day}T10:00:00Z", ("The match", " was won by the team which they had feared"))
               for day in ("2018-10-10", "2018-11-20")]
    page = (1, dt.datetime(2018, 12, 1), "2018-10-1", "2018-12-1", 1, ("ok", 2, 1, 1, 200, results))
    spark.createDataFrame([page], PAGES).write.parquet(f"{path}/news_pages.parquet")
    spark.createDataFrame([("teams", "team")], "word string, lemma string").write.parquet(f"{path}/lemma_lexicon.parquet")
    assert read_table(spark, str(path), "news_pages").count() == 1
    return str(path)


def test_later_articles_are_cleaned_only_for_jobs_that_evaluate_on_them(spark, tmp_path, monkeypatch):
    folder, clean, cleaned = _folder(spark, tmp_path), training.clean, []
    monkeypatch.setattr(training, "clean", lambda df, *rest: cleaned.append(df) or clean(df, *rest))
    corpus = training.prepare_training_corpus(spark, folder)
    assert [r["article_id"] for r in corpus.collect()] == ["sport/2018-10-10"]
    assert [r["article_id"] for r in cleaned[0].collect()] == ["sport/2018-10-10"]
    with training.training_data(spark, folder) as data:
        assert [r["article_id"] for r in data.test.collect()] == ["sport/2018-11-20"]


def test_a_single_svm_fit_is_spread_over_more_tasks(spark):
    rows = spark.range(10_001).select(F.col("id").alias("article_id"))
    assert stable_order(rows, kind="linear_svm").rdd.getNumPartitions() == 2
    assert stable_order(rows, kind="naive_bayes").rdd.getNumPartitions() == 1

"""Shared inputs of the jobs: the article corpus, the lexicon, cleaned text.

Defaults follow the training setup: articles published 2018-10-03 to
2018-11-03 train the classifiers, 2018-11-04 to 2018-12-31 evaluate them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswire.functions import text as T
from presswire.functions.language import is_english
from presswire.functions.records import compose_text
from presswire.operators.articles import dedupe_articles, filter_date_range
from presswire.sources.pages import flatten_page_index, flatten_pages, read_article_pages
from presswire.sources.tables import read_table

TRAIN_RANGE = ("2018-10-03", "2018-11-03")
TEST_RANGE = ("2018-11-04", "2018-12-31")


def utc(spark: SparkSession) -> None:
    """Dates in the jobs are UTC calendar days."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def article_rows(spark: SparkSession, folder: str) -> DataFrame:
    utc(spark)
    return read_article_pages(read_table(spark, folder, "news_pages"))


def flat_rows(spark: SparkSession, folder: str) -> DataFrame:
    utc(spark)
    return flatten_pages(read_table(spark, folder, "news_pages"))


def current_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The last-fetched copy of every article id."""
    return dedupe_articles(article_rows(spark, folder))


def article_index(spark: SparkSession, folder: str, headlines: bool = False) -> DataFrame:
    """Current articles without their texts, for jobs that need only ids, sections and dates, and perhaps headlines."""
    utc(spark)
    return dedupe_articles(flatten_page_index(read_table(spark, folder, "news_pages"), headlines))


def written_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Current articles with headline and body, plus their text; the section may be null."""
    return current_articles(spark, folder).where(F.col("headline").isNotNull() & F.col("body").isNotNull()) \
        .withColumn("text", compose_text(F.col("headline"), F.col("body")))


def complete_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Current articles with section, headline and body all present, plus their text."""
    return written_articles(spark, folder).where(F.col("section").isNotNull())


def english_articles(spark: SparkSession, folder: str) -> DataFrame:
    return complete_articles(spark, folder).where(is_english(F.col("text")))


def in_range(df: DataFrame, day_range: tuple[str, str]) -> DataFrame:
    return filter_date_range(df, *day_range)


def lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lemma_lexicon")


def lexicon_entries(spark: SparkSession, folder: str):
    """The lexicon as an inline dict, or a ``LargeLexicon`` when it is too big to inline."""
    return T.usable_lexicon(lexicon(spark, folder))


def clean(df: DataFrame, entries, text_col: str = "text", key: str = "article_id") -> DataFrame:
    """Add ``cleaned_text`` (normalize, drop stop words, lemmatize) and ``words``."""
    return T.clean_frame(df, text_col, entries, [key])

"""Term and feature jobs over cleaned article text (no language filter)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswire.functions.language import is_english
from presswire.operators import features as FE
from presswire.operators import terms as TM
from presswire.operators.common import in_days
from presswire.plans import sql_parts as S
from presswire.plans.training import materialize
from presswire.plans.corpus import (TEST_RANGE, TRAIN_RANGE, clean, complete_articles, in_range, lexicon_entries,
                                    written_articles)


def tokenized_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Current articles with headline and body, their section and word arrays."""
    arts = written_articles(spark, folder)
    return clean(arts, lexicon_entries(spark, folder)).select("article_id", "section", "published_at", "words")


def term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences and article counts of each cleaned term per section."""
    return TM.term_frequencies(tokenized_articles(spark, folder).where(F.col("section").isNotNull()))


TERM_FREQUENCIES_SQL = "WITH" + S.CLEANED_TEXT + """,
term_rows AS (SELECT article_id, section, unnest(words) AS term FROM tokens WHERE section IS NOT NULL)
SELECT section, term, count(*)::BIGINT AS n, count(DISTINCT article_id)::BIGINT AS n_docs
FROM term_rows GROUP BY ALL"""


def top_terms(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most frequent cleaned terms of each section."""
    return TM.top_terms(term_frequencies(spark, folder), k).select("section", "rank", "term", "n", "n_docs")


TOP_TERMS_SQL = "WITH" + S.CLEANED_TEXT + """,
term_rows AS (SELECT article_id, section, unnest(words) AS term FROM tokens WHERE section IS NOT NULL),
freq AS (SELECT section, term, count(*)::BIGINT AS n, count(DISTINCT article_id)::BIGINT AS n_docs
         FROM term_rows GROUP BY ALL)
SELECT * FROM (
    SELECT section, row_number() OVER (PARTITION BY section ORDER BY n DESC, n_docs DESC, term ASC)::INTEGER AS rank,
           term, n, n_docs
    FROM freq)
WHERE rank <= 10"""


def approx_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Terms holding at least half a percent of all words, with their counts."""
    return TM.heavy_hitters(tokenized_articles(spark, folder).select("words"))


def approx_distinct_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct cleaned terms per section."""
    return TM.distinct_terms_estimate(tokenized_articles(spark, folder).where(F.col("section").isNotNull()))


def hashed_term_frequency(spark: SparkSession, folder: str, num_features: int = 1000) -> DataFrame:
    """Per article, word counts in each of ``num_features`` hash buckets."""
    return FE.hashed_term_frequency(tokenized_articles(spark, folder), num_features)


def tf_idf(spark: SparkSession, folder: str) -> DataFrame:
    """Hashed counts weighted by idf over all articles (minimum document frequency 3)."""
    tokens = materialize(tokenized_articles(spark, folder).select("article_id", "words"))
    counts = FE.hashed_term_frequency(tokens, 1000)
    return FE.tf_idf(counts, FE.idf_weights(spark, counts, tokens.count(), 1000))


def section_term_drift(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k terms of each section whose share of its words changed most after the training range.

    Only English articles count, as only those are trained on and scored.  A
    model that loses accuracy on later articles often met these terms.
    """
    published = F.col("published_at")
    serving = F.when(in_days(published, *TRAIN_RANGE), F.lit(False)).when(in_days(published, *TEST_RANGE), F.lit(True))
    arts = complete_articles(spark, folder).withColumn("serving", serving) \
        .where(F.col("serving").isNotNull() & is_english(F.col("text")))
    return TM.term_drift(clean(arts, lexicon_entries(spark, folder)).select("section", "serving", "words"), k)


def training_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return in_range(tokenized_articles(spark, folder), TRAIN_RANGE)

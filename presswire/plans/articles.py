"""Jobs over saved search pages: flattening, validation, current copies, article reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswire.functions import text as T
from presswire.functions import language as LG
from presswire.operators import articles as A
from presswire.operators import labels as L
from presswire.plans import sql_parts as S
from presswire.plans.corpus import (TEST_RANGE, TRAIN_RANGE, article_index, article_rows, clean,
                                    current_articles, flat_rows, lexicon_entries, utc, written_articles)
from presswire.session import run_dir
from presswire.sources.tables import read_table


def read_article_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per article result on every saved page, with its page and position."""
    return article_rows(spark, folder)


READ_ARTICLE_PAGES_SQL = "WITH" + S.ARTICLE_ROWS + """
SELECT page_id, fetched_at, position, article_id, section, published_at, headline, body FROM article_rows"""


def validate_articles(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Check each article result; invalid rows go to a quarantine table with their reason.

    Returns the verdict of every row.  ``valid_articles`` gives the rows that
    pass, for the steps that follow.
    """
    checked = A.validate_articles(flat_rows(spark, folder))
    path = quarantine_path or f"{run_dir(spark, 'article-quarantine')}/rows"
    checked.where(~F.col("valid")).drop("fields_missing").write.mode("overwrite").parquet(path)
    return checked.select("page_id", "position", "article_id", "valid", "reason")


def valid_articles(spark: SparkSession, folder: str) -> DataFrame:
    return A.validate_articles(flat_rows(spark, folder)).where("valid").select(*A.ARTICLE_VALUE_COLUMNS,
                                                                              "article_id", "position")


VALIDATE_ARTICLES_SQL = "WITH" + S.ARTICLE_ROWS + """
SELECT page_id, position, article_id, reason IS NULL AS valid, reason
FROM (SELECT *, CASE WHEN page_status IS DISTINCT FROM 'ok' THEN 'page_error'
                     WHEN article_id IS NULL THEN 'missing_id'
                     WHEN fields_missing THEN 'missing_fields'
                     WHEN section IS NULL THEN 'missing_section'
                     WHEN headline IS NULL THEN 'missing_headline'
                     WHEN body IS NULL THEN 'missing_body'
                     WHEN published_at IS NULL THEN 'bad_date' END AS reason
      FROM article_rows)"""


def dedupe_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The copy of each article id fetched last, with the number of copies seen."""
    return current_articles(spark, folder)


DEDUPE_ARTICLES_SQL = "WITH" + S.CURRENT_ARTICLES + """
SELECT article_id, section, published_at, headline, body, page_id, fetched_at, n_copies FROM current_articles"""


def article_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Articles whose headline or body changed between fetches."""
    return A.article_revisions(article_rows(spark, folder))


ARTICLE_REVISIONS_SQL = "WITH" + S.ARTICLE_ROWS + """,
versions AS (
    SELECT article_id, headline, body, count(*) AS n, min(fetched_at) AS f, max(fetched_at) AS l
    FROM article_rows WHERE article_id IS NOT NULL GROUP BY ALL
)
SELECT article_id, sum(n)::BIGINT AS n_copies, count(*)::BIGINT AS n_versions,
       min(f) AS first_fetched_at, max(l) AS last_fetched_at,
       count(DISTINCT {'h': headline}) > 1 AS headline_changed,
       count(DISTINCT {'b': body}) > 1 AS body_changed
FROM versions GROUP BY article_id HAVING count(*) >= 2"""


def page_consistency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each saved page checked against its paging fields, with repeated fetches flagged."""
    utc(spark)
    return A.page_consistency_report(read_table(spark, folder, "news_pages"))


def compose_article_text(spark: SparkSession, folder: str, sep: str = "") -> DataFrame:
    """Headline, separator and body of each current article as one text."""
    return A.compose_article_text(current_articles(spark, folder), sep)


COMPOSE_ARTICLE_TEXT_SQL = "WITH" + S.CURRENT_ARTICLES + """
SELECT article_id, headline || body AS text FROM current_articles"""


def filter_date_range(spark: SparkSession, folder: str, from_date: str = TRAIN_RANGE[0],
                      to_date: str = TRAIN_RANGE[1]) -> DataFrame:
    """Current articles published within the inclusive UTC day range."""
    return A.filter_date_range(article_index(spark, folder), from_date, to_date) \
        .select("article_id", "section", "published_at")


FILTER_DATE_RANGE_SQL = "WITH" + S.CURRENT_ARTICLES + """
SELECT article_id, section, published_at FROM current_articles
WHERE published_at >= TIMESTAMPTZ '2018-10-03 00:00:00+00' AND published_at < TIMESTAMPTZ '2018-11-04 00:00:00+00'"""


def split_by_date(spark: SparkSession, folder: str, train_range=TRAIN_RANGE, test_range=TEST_RANGE) -> DataFrame:
    """Tag current articles 'train' or 'test' by date; overlapping ranges raise an error."""
    return A.split_by_date(article_index(spark, folder), train_range, test_range).select("article_id", "part")


SPLIT_BY_DATE_SQL = "WITH" + S.CURRENT_ARTICLES + """
SELECT article_id,
       CASE WHEN published_at >= TIMESTAMPTZ '2018-10-03 00:00:00+00'
                 AND published_at < TIMESTAMPTZ '2018-11-04 00:00:00+00' THEN 'train' ELSE 'test' END AS part
FROM current_articles
WHERE published_at >= TIMESTAMPTZ '2018-10-03 00:00:00+00' AND published_at < TIMESTAMPTZ '2019-01-01 00:00:00+00'"""


def random_split(spark: SparkSession, folder: str, weights=(0.9, 0.1), seed: int = 12345) -> DataFrame:
    """A seeded 90/10 split of current articles that depends only on each id and the seed."""
    return A.random_split(article_index(spark, folder), weights, seed).select("article_id", "part")


def count_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Current articles per section per UTC publication day."""
    return A.count_articles(article_index(spark, folder))


COUNT_ARTICLES_SQL = "WITH" + S.CURRENT_ARTICLES + """
SELECT section, (published_at AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS n
FROM current_articles WHERE section IS NOT NULL AND published_at IS NOT NULL GROUP BY ALL"""


def latest_articles(spark: SparkSession, folder: str, from_date: str = "2018-12-31", to_date: str = "2018-12-31",
                    page_size: int = 200, page: int = 1) -> DataFrame:
    """One page of the newest current articles of a date range."""
    return A.latest_articles(article_index(spark, folder, headlines=True), from_date, to_date, page_size, page)


LATEST_ARTICLES_SQL = "WITH" + S.CURRENT_ARTICLES + """
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY published_at DESC, article_id ASC)::BIGINT AS rank,
           article_id, section, published_at, headline
    FROM current_articles
    WHERE published_at >= TIMESTAMPTZ '2018-12-31 00:00:00+00' AND published_at < TIMESTAMPTZ '2019-01-01 00:00:00+00')
WHERE rank BETWEEN 1 AND 200"""


def weekly_section_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each section's share of the articles published per week."""
    return A.weekly_section_share(article_index(spark, folder))


WEEKLY_SECTION_SHARE_SQL = "WITH" + S.CURRENT_ARTICLES + """,
counted AS (
    SELECT date_trunc('week', (published_at AT TIME ZONE 'UTC'))::DATE AS week_start, section, count(*)::BIGINT AS n
    FROM current_articles WHERE section IS NOT NULL AND published_at IS NOT NULL GROUP BY ALL
)
SELECT week_start, section, n, (sum(n) OVER (PARTITION BY week_start))::BIGINT AS week_total,
       n / sum(n) OVER (PARTITION BY week_start) AS share
FROM counted"""


def article_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of body length in words per section."""
    return A.article_length_quantiles(current_articles(spark, folder))


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Current articles per section and detected language."""
    return A.language_mix(current_articles(spark, folder))


def detect_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document among en, fr, de and es, or und."""
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", detect_language_column(docs))


def detect_language_column(docs: DataFrame):
    return LG.detect_language(docs["text"]).alias("lang")


def filter_english_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Current articles written in English, judged on headline followed by body."""
    return written_articles(spark, folder).where(LG.is_english(F.col("text"))).select("article_id", "section")


def fold_to_ascii(spark: SparkSession, folder: str) -> DataFrame:
    """Headline and body of each current article transliterated to ASCII."""
    return current_articles(spark, folder).select(
        "article_id", T.fold_to_ascii(F.col("headline")).alias("headline"),
        T.fold_to_ascii(F.col("body")).alias("body"))


FOLD_TO_ASCII_SQL = "WITH" + S.CURRENT_ARTICLES + """
SELECT article_id, """ + S.fold_sql("headline") + """ AS headline, """ + S.fold_sql("body") + """ AS body
FROM current_articles"""


def _composed(spark: SparkSession, folder: str) -> DataFrame:
    return A.compose_article_text(current_articles(spark, folder)).where(F.col("text").isNotNull())


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Folded, lower-cased article text with digits deleted and punctuation blanked."""
    return _composed(spark, folder).select("article_id", T.normalize_text(F.col("text")).alias("normalized"))


NORMALIZE_TEXT_SQL = "WITH" + S.CLEANED_TEXT + """
SELECT article_id, normalized FROM cleaned"""


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized article text without English stop words."""
    return _composed(spark, folder).select(
        "article_id", T.remove_stop_words(T.normalize_text(F.col("text"))).alias("text"))


REMOVE_STOP_WORDS_SQL = "WITH" + S.CLEANED_TEXT + """
SELECT article_id, stopped_text AS text FROM cleaned"""


def lemmatize_words(spark: SparkSession, folder: str) -> DataFrame:
    """Stop-word-free article text with each word replaced by its lemma."""
    return clean(_composed(spark, folder), lexicon_entries(spark, folder)).select(
        "article_id", F.col("cleaned_text").alias("text"))


LEMMATIZE_WORDS_SQL = "WITH" + S.CLEANED_TEXT + """
SELECT article_id, cleaned_text AS text FROM cleaned"""


def preprocess_text(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned text that training and scoring share."""
    return clean(_composed(spark, folder), lexicon_entries(spark, folder)).select("article_id", "cleaned_text")


PREPROCESS_TEXT_SQL = "WITH" + S.CLEANED_TEXT + """
SELECT article_id, cleaned_text FROM cleaned"""


def tokenize_words(spark: SparkSession, folder: str) -> DataFrame:
    """The word array of each article's cleaned text."""
    return preprocess_text(spark, folder).select("article_id", T.tokenize_words(F.col("cleaned_text")).alias("words"))


TOKENIZE_WORDS_SQL = "WITH" + S.CLEANED_TEXT + """
SELECT article_id, words FROM tokens"""


def build_section_labels(spark: SparkSession, folder: str, from_date: str = TRAIN_RANGE[0],
                         to_date: str = TRAIN_RANGE[1]) -> DataFrame:
    """The label dictionary of the training range: sections numbered by their newest article."""
    return L.build_section_labels(A.filter_date_range(article_index(spark, folder), from_date, to_date))


BUILD_SECTION_LABELS_SQL = "WITH" + S.CURRENT_ARTICLES + """,
ordered AS (
    SELECT section, row_number() OVER (ORDER BY published_at DESC, article_id ASC) AS rn
    FROM current_articles
    WHERE section IS NOT NULL
      AND published_at >= TIMESTAMPTZ '2018-10-03 00:00:00+00' AND published_at < TIMESTAMPTZ '2018-11-04 00:00:00+00'
)
SELECT section, (row_number() OVER (ORDER BY min(rn)) - 1)::BIGINT AS label, count(*)::BIGINT AS n_articles
FROM ordered GROUP BY section"""


def attach_section_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Current articles with the dictionary label of their section; unknown sections dropped."""
    codes = read_table(spark, folder, "section_codes")
    arts = article_index(spark, folder).where(F.col("section").isNotNull())
    return L.attach_section_labels(arts, codes).select("article_id", "section", "label")


ATTACH_SECTION_LABELS_SQL = "WITH" + S.CURRENT_ARTICLES + """
SELECT a.article_id, a.section, c.label FROM current_articles a JOIN section_codes c ON a.section = c.section"""


def unseen_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Sections of current articles that the dictionary lacks, with counts and dates."""
    codes = read_table(spark, folder, "section_codes")
    return L.unseen_sections(article_index(spark, folder), codes)


UNSEEN_SECTIONS_SQL = "WITH" + S.CURRENT_ARTICLES + """
SELECT section, count(*)::BIGINT AS n_articles, min(published_at) AS first_published_at,
       max(published_at) AS last_published_at
FROM current_articles
WHERE section IS NOT NULL AND section NOT IN (SELECT section FROM section_codes)
GROUP BY section"""


def labelled_articles(spark: SparkSession, folder: str) -> DataFrame:
    codes = read_table(spark, folder, "section_codes")
    arts = current_articles(spark, folder).where(
        F.col("section").isNotNull() & F.col("headline").isNotNull() & F.col("body").isNotNull())
    return L.attach_section_labels(arts, codes)


def encode_records(spark: SparkSession, folder: str) -> DataFrame:
    """The topic record of each labelled current article: label, two pipes, headline and body."""
    from presswire.functions.records import encode_record
    arts = labelled_articles(spark, folder)
    return arts.select("article_id", encode_record(F.col("label"),
                                                   F.concat(F.col("headline"), F.col("body"))).alias("record"))


ENCODE_RECORDS_SQL = "WITH" + S.CURRENT_ARTICLES + """
SELECT a.article_id, c.label::VARCHAR || '||' || a.headline || a.body AS record
FROM current_articles a JOIN section_codes c ON a.section = c.section
WHERE a.headline IS NOT NULL AND a.body IS NOT NULL"""


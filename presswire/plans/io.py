"""Jobs that write and read data products: dictionary JSON, message files, documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswire.functions.records import encode_record
from presswire.operators import articles as A
from presswire.operators import labels as L
from presswire.operators.messages import article_deliveries
from presswire.operators.predictions import score
from presswire.plans import sql_parts as S
from presswire.plans.articles import labelled_articles
from presswire.plans.corpus import article_index, article_rows, current_articles, utc
from presswire.plans.predictions import deduped
from presswire.session import run_dir, shared_dir
from presswire.sources import labels_json
from presswire.sources.messages import publish, read_message_files
from presswire.sources.sinks import prediction_documents, read_documents, write_documents
from presswire.sources.tables import read_table


def label_dictionary_json(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Save the section dictionary as one JSON object, then load it back as rows."""
    target = path or f"{run_dir(spark, 'labels')}/labels"
    labels_json.save_labels(read_table(spark, folder, "section_codes"), target)
    return labels_json.load_labels(spark, target)


LABEL_DICTIONARY_JSON_SQL = "SELECT section, label FROM section_codes"


def extend_label_dictionary(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Add sections first seen after training to the label dictionary, keeping old labels, and save it as one JSON object."""
    extended = L.extend_labels(read_table(spark, folder, "section_codes"), article_index(spark, folder))
    labels_json.save_labels(extended, path or f"{run_dir(spark, 'labels')}/extended")
    return extended


EXTEND_LABEL_DICTIONARY_SQL = "WITH" + S.CURRENT_ARTICLES + """,
newest AS (
    SELECT section, published_at, article_id
    FROM (SELECT *, row_number() OVER (PARTITION BY section ORDER BY published_at DESC NULLS LAST, article_id) AS rn
          FROM current_articles WHERE section IS NOT NULL AND section NOT IN (SELECT section FROM section_codes))
    WHERE rn = 1
)
SELECT section, label, false AS is_new FROM section_codes
UNION ALL
SELECT section, coalesce((SELECT max(label) FROM section_codes), -1)
                + row_number() OVER (ORDER BY published_at DESC NULLS LAST,
                                              CASE WHEN published_at IS NOT NULL THEN article_id END, section), true
FROM newest"""


def record_file_round_trip(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write labelled records as message files over several files, then read and decode them."""
    target = path or f"{run_dir(spark, 'records')}/messages"
    arts = labelled_articles(spark, folder)
    record = encode_record(F.col("label"), F.concat(F.col("headline"), F.col("body")))
    records = arts.select(F.encode("article_id", "UTF-8").alias("key"), F.encode(record, "UTF-8").alias("value"),
                          "published_at", "article_id")
    publish(records, path=target)
    back = read_message_files(spark, target)
    return back.select(F.decode("key", "UTF-8").alias("article_id"), F.decode("value", "UTF-8").alias("record"))


RECORD_FILE_ROUND_TRIP_SQL = "WITH" + S.CURRENT_ARTICLES + """
SELECT a.article_id, c.label::VARCHAR || '||' || a.headline || a.body AS record
FROM current_articles a JOIN section_codes c ON a.section = c.section
WHERE a.headline IS NOT NULL AND a.body IS NOT NULL"""


def publishable_articles(spark: SparkSession, folder: str, from_date: str, to_date: str) -> DataFrame:
    codes = read_table(spark, folder, "section_codes")
    arts = A.filter_date_range(current_articles(spark, folder), from_date, to_date).where(
        F.col("section").isNotNull() & F.col("headline").isNotNull() & F.col("body").isNotNull())
    return L.attach_section_labels(arts, codes)


def article_records(spark: SparkSession, folder: str, from_date: str, to_date: str) -> DataFrame:
    """Key and value of each article that should be on the topic."""
    return publishable_articles(spark, folder, from_date, to_date).select(
        "article_id", "section", "published_at", F.encode("article_id", "UTF-8").alias("key"),
        F.encode(encode_record(F.col("label"), F.concat("headline", "body")), "UTF-8").alias("value"))


def publish_article_messages(spark: SparkSession, folder: str, from_date: str = "2018-11-04",
                             to_date: str = "2018-12-31", fmt: str = "parquet", path: str | None = None,
                             **options) -> DataFrame:
    """Publish each labelled article of a date range as one key/value record.

    Records go to a topic (``fmt='kafka'`` with its options) or to message
    files; a write error fails the job.  Returns the records published.
    """
    records = article_records(spark, folder, from_date, to_date).drop("section")
    target = path or f"{run_dir(spark, 'publish')}/messages"
    publish(records, fmt, target if fmt != "kafka" else None, **options)
    return records


PUBLISH_ARTICLE_MESSAGES_SQL = "WITH" + S.CURRENT_ARTICLES + """
SELECT a.article_id, a.published_at, encode(a.article_id) AS key,
       encode(c.label::VARCHAR || '||' || a.headline || a.body) AS value
FROM current_articles a JOIN section_codes c ON a.section = c.section
WHERE a.headline IS NOT NULL AND a.body IS NOT NULL
  AND a.published_at >= TIMESTAMPTZ '2018-11-04 00:00:00+00' AND a.published_at < TIMESTAMPTZ '2019-01-01 00:00:00+00'"""


def _deliveries(spark: SparkSession, folder: str, articles: DataFrame) -> DataFrame:
    codes = read_table(spark, folder, "section_codes")
    copies = L.attach_section_labels(article_rows(spark, folder).where(F.col("article_id").isNotNull()), codes).select(
        "article_id", F.encode(encode_record(F.col("label"), F.concat("headline", "body")), "UTF-8").alias("value")).dropna()
    scored = deduped(spark, folder).where(F.col("prediction").isNotNull())
    return article_deliveries(articles, copies, read_table(spark, folder, "news_messages"), scored)


def article_delivery_report(spark: SparkSession, folder: str, from_date: str = "2018-11-04", to_date: str = "2018-12-31") -> DataFrame:
    """Whether each article of a date range reached the topic and was scored."""
    utc(spark)
    return _deliveries(spark, folder, publishable_articles(spark, folder, from_date, to_date))


ARTICLE_DELIVERY_REPORT_SQL = "WITH" + S.CURRENT_ARTICLES + "," + S.DISTINCT_MESSAGES + "," + S.DEDUPED_LOG + """,
sent AS (
    SELECT a.article_id, a.section FROM current_articles a JOIN section_codes c ON a.section = c.section
    WHERE a.headline IS NOT NULL AND a.body IS NOT NULL
      AND a.published_at >= TIMESTAMPTZ '2018-11-04 00:00:00+00' AND a.published_at < TIMESTAMPTZ '2019-01-01 00:00:00+00'
),
copies AS (
    SELECT a.article_id, encode(c.label::VARCHAR || '||' || a.headline || a.body) AS value
    FROM article_rows a JOIN section_codes c ON a.section = c.section
),
carried AS (
    SELECT s.article_id, m.topic, m.partition, m."offset" FROM sent s JOIN distinct_messages m ON m.key = encode(s.article_id)
    UNION
    SELECT s.article_id, m.topic, m.partition, m."offset"
    FROM sent s JOIN copies c USING (article_id) JOIN distinct_messages m ON m.value = c.value
),
counted AS (
    SELECT article_id, count(*) AS n_messages, count(p."offset") AS n_scored
    FROM carried LEFT JOIN (SELECT DISTINCT partition, "offset" FROM deduped_log WHERE prediction IS NOT NULL) p USING (partition, "offset")
    GROUP BY article_id
)
SELECT s.article_id, s.section, coalesce(n_messages, 0)::BIGINT AS n_messages, coalesce(n_scored, 0)::BIGINT AS n_scored,
       CASE WHEN coalesce(n_messages, 0) = 0 THEN 'missing' WHEN n_scored = 0 THEN 'unscored' ELSE 'scored' END AS status
FROM sent s LEFT JOIN counted USING (article_id)"""


def publish_outstanding_articles(spark: SparkSession, folder: str, from_date: str = "2018-11-04", to_date: str = "2018-12-31",
                                 fmt: str = "parquet", path: str | None = None, **options) -> DataFrame:
    """Send the articles that the topic lacks ('missing') or holds only in another form ('differs')."""
    utc(spark)
    there = read_table(spark, folder, "news_messages").select(F.sha2("value", 256).alias("digest"))
    absent = article_records(spark, folder, from_date, to_date).withColumn("digest", F.sha2("value", 256)).join(there, "digest", "left_anti")
    carried = _deliveries(spark, folder, absent).where("n_messages > 0").select("article_id", F.lit("differs").alias("carried"))
    records = absent.join(carried, "article_id", "left").select("article_id", "published_at", "key", "value", F.coalesce("carried", F.lit("missing")).alias("reason"))
    shared_dir(spark)
    records = records.checkpoint()
    publish(records, fmt, path or f"{run_dir(spark, 'publish')}/outstanding" if fmt != "kafka" else None, **options)
    return records.drop("published_at")


PUBLISH_OUTSTANDING_ARTICLES_SQL = ARTICLE_DELIVERY_REPORT_SQL[:ARTICLE_DELIVERY_REPORT_SQL.rindex("SELECT s.article_id")] + """
SELECT a.article_id, encode(a.article_id) AS key, encode(l.label::VARCHAR || '||' || a.headline || a.body) AS value,
       CASE WHEN n.n_messages IS NULL THEN 'missing' ELSE 'differs' END AS reason
FROM sent s JOIN current_articles a USING (article_id) JOIN section_codes l ON l.section = a.section LEFT JOIN counted n USING (article_id)
WHERE encode(l.label::VARCHAR || '||' || a.headline || a.body) NOT IN (SELECT value FROM news_messages WHERE value IS NOT NULL)"""


def index_prediction_documents(spark: SparkSession, folder: str, path: str | None = None,
                               replace: bool = False) -> DataFrame:
    """Deduplicated predictions as JSON documents with stable ids, written one per line."""
    utc(spark)
    target = path or f"{run_dir(spark, 'index')}/documents"
    write_documents(prediction_documents(deduped(spark, folder), score()), target, replace=replace)
    return read_documents(spark, target)

"""Streaming jobs over the topic, the prediction log and saved pages.

Each job reads its table as a stream (a folder of files standing in for the
topic), processes everything available, and returns what its sink holds.
Checkpoints and outputs go to a fresh folder under the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswire.functions.records import decode_record
from presswire.ml.bayes_sums import parameters
from presswire.ml.storage import SavedModel, load_for_scoring
from presswire.operators import labels as L
from presswire.operators.common import bounded_broadcast
from presswire.operators.messages import distinct_messages
from presswire.operators.predictions import dedupe_prediction_log, weighted_metrics, with_ratios
from presswire.plans import sql_parts as S
from presswire.plans.corpus import lexicon, utc
from presswire.plans.training import fit_and_save
from presswire.session import run_dir
from presswire.sources.pages import flatten_pages
from presswire.sources.tables import read_table, stream_table
from presswire.streaming import archive, changes, learning, publish, scoring, state, windows
from presswire.streaming.runner import run_to_end


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = run_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def _scoring_model(spark: SparkSession, folder: str, model_path: str | None) -> SavedModel:
    return load_for_scoring(spark, model_path or fit_and_save(spark, folder, "naive_bayes"))


def score_message_stream(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Score every message with a saved model; index predictions; keep running counts.

    Without ``model_path`` a naive Bayes model is trained and saved first.
    """
    utc(spark)
    model = _scoring_model(spark, folder, model_path)
    out, checkpoint = _dirs(spark, "score-stream")
    scoring.score_stream(stream_table(spark, folder, "news_messages"), model, model.trained.kind, out, checkpoint)
    return scoring.read_scored(spark, out)


def classify_records_batch(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Score the saved messages as one batch, exactly as the stream scores them."""
    utc(spark)
    model = _scoring_model(spark, folder, model_path)
    return scoring.score_messages(distinct_messages(read_table(spark, folder, "news_messages")), model)


def index_message_stream(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """One search document per English article of the message stream, with its cleaned text and class probabilities.

    Without ``model_path`` a logistic regression on the labels of
    ``section_codes`` is trained and saved first.
    """
    utc(spark)
    codes = read_table(spark, folder, "section_codes")
    model = load_for_scoring(spark, model_path or fit_and_save(spark, folder, "logistic_regression", codes=codes))
    out, checkpoint = _dirs(spark, "index-stream")
    scoring.index_stream(stream_table(spark, folder, "news_messages"), model, out, checkpoint)
    return scoring.read_index(spark, out)


def archive_message_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The message stream archived as a date-partitioned table, each message once."""
    utc(spark)
    out, checkpoint = _dirs(spark, "archive")
    archive.archive_stream(stream_table(spark, folder, "news_messages"), out, checkpoint)
    return spark.read.parquet(out).select("key", "value", "topic", "partition", "offset", "timestamp",
                                          "timestampType", "date")


def _prediction_counts(spark: SparkSession, folder: str, name: str, counts, keys: list[str], delay_seconds: int | None) -> DataFrame:
    utc(spark)
    return changes.count_predictions(stream_table(spark, folder, "prediction_log"), counts, keys, run_dir(spark, name), delay_seconds)


def stream_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Each model's received, scored and correct counts since the stream began, with both ratios."""
    counts = _prediction_counts(spark, folder, "stream-accuracy", lambda c: c.groupBy("model").agg(*changes.received_scored_correct()), ["model"], None)
    return with_ratios(counts)


def sliding_category_counts(spark: SparkSession, folder: str, delay_seconds: int | None = None) -> DataFrame:
    """Predicted sections per model in 7-day windows sliding by a day.

    With a delay, windows and messages leave the state once the watermark on
    the message time has passed them, for streams that run without end.
    """
    keys = [*windows.WINDOW_KEYS, "prediction"]
    return _prediction_counts(spark, folder, "category-windows", windows.category_counts, keys, delay_seconds).where("n > 0")


def sliding_accuracy(spark: SparkSession, folder: str, delay_seconds: int | None = None) -> DataFrame:
    """Each model's accuracy in 7-day windows sliding by a day; a delay bounds the state as in ``sliding_category_counts``."""
    counts = _prediction_counts(spark, folder, "accuracy-windows", windows.accuracy_windows, windows.WINDOW_KEYS, delay_seconds)
    return with_ratios(counts.where("received > 0"), received=False)


def batch_metrics(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Accuracy and weighted precision and recall of every micro-batch of the prediction log, per model.

    Within a batch, repeated writes of a prediction count once (the last).
    """
    utc(spark)
    out, checkpoint = _dirs(spark, "batch-metrics")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        metrics = weighted_metrics(dedupe_prediction_log(batch))
        metrics.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite") \
            .parquet(f"{out}/batch={batch_id}")

    source = stream_table(spark, folder, "prediction_log", max_files_per_trigger=files_per_trigger)
    run_to_end(source.writeStream.foreachBatch(each_batch), checkpoint)
    return spark.read.parquet(out).select("batch_id", "model", "n", "accuracy", "weighted_precision",
                                          "weighted_recall", "weighted_f1")


def _known_sections(spark: SparkSession, folder: str) -> DataFrame:
    return bounded_broadcast(read_table(spark, folder, "section_codes").select(
        F.col("label").alias("_label"), F.col("section")))


def sliding_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Published articles per true section in 7-day windows, counting each record's first send."""
    utc(spark)
    out, checkpoint = _dirs(spark, "label-windows")
    messages = stream_table(spark, folder, "news_messages").dropDuplicates(["topic", "partition", "offset"])
    decoded = messages.where(F.col("value").isNotNull()).withColumn("_d", decode_record(F.col("value"))) \
        .where(F.col("_d.error").isNull())
    named = decoded.join(_known_sections(spark, folder), F.col("_d.label") == F.col("_label"))
    # Resends are grouped by a SHA-256 digest of the value, so state holds 32 bytes per record, not its text.
    firsts = named.groupBy(F.sha2(F.col("value"), 256).alias("digest")).agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("f"), F.first("section").alias("section"))

    def report(snapshot: DataFrame) -> DataFrame:
        return windows.label_counts(snapshot.select(F.col("f.timestamp").alias("timestamp"), "section"))

    state.report_from_state(firsts, report, out, checkpoint)
    return state.current_report(spark, out)


def sliding_tag_cloud(spark: SparkSession, folder: str, k: int = 10, delay: str | None = None) -> DataFrame:
    """The ten most frequent cleaned terms per one-day window sliding by six hours.

    With a ``delay`` such as "2 days" only windows that the watermark has
    closed are ranked, each once, and the state holds open windows alone.
    """
    utc(spark)
    out, checkpoint = _dirs(spark, "tag-cloud")
    messages = stream_table(spark, folder, "news_messages")
    if delay:
        windows.closed_window_terms(messages, lexicon(spark, folder), delay, out, checkpoint, k)
        return spark.read.parquet(out).drop("batch")
    distinct = messages.dropDuplicates(["topic", "partition", "offset"])
    counts = windows.term_window_counts(windows.message_terms(distinct, lexicon(spark, folder)))
    state.report_from_state(counts, lambda snapshot: windows.rank_window_terms(snapshot, k), out, checkpoint)
    return state.current_report(spark, out)


def decode_stream_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Decodable messages of the stream with their section named from the dictionary."""
    utc(spark)
    out, checkpoint = _dirs(spark, "decode-sections")
    messages = stream_table(spark, folder, "news_messages").dropDuplicates(["topic", "partition", "offset"])
    decoded = messages.withColumn("_d", decode_record(F.col("value"))).where(F.col("_d.error").isNull()).select(
        "partition", "offset", "timestamp", F.col("_d.label").alias("label"))
    named = decoded.join(_known_sections(spark, folder), F.col("label") == F.col("_label"), "left").drop("_label")
    run_to_end(named.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)
    return spark.read.parquet(out).select("partition", "offset", "timestamp", "label", "section")


def publish_page_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Publish articles as saved pages arrive, each article id once, from its first copy."""
    utc(spark)
    out, checkpoint = _dirs(spark, "publish-pages")
    # All waiting files form one batch: split over several, a later copy could be sent before the earliest.
    pages = flatten_pages(stream_table(spark, folder, "news_pages", max_files_per_trigger=None))
    copies = pages.where(F.col("article_id").isNotNull() & F.col("section").isNotNull()
                         & F.col("headline").isNotNull() & F.col("body").isNotNull())
    labelled = L.attach_section_labels(copies, read_table(spark, folder, "section_codes"))
    publish.publish_stream(labelled, checkpoint, out)
    return spark.read.parquet(f"{out}/messages").select(F.decode("key", "UTF-8").alias("article_id"), "key", "value")


def update_model_from_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes kept current by the message stream: its counts, priors and likelihoods per label and hash bucket.

    Each micro-batch also saves the model, so that scoring can load the newest.
    """
    utc(spark)
    out, checkpoint = _dirs(spark, "learn-stream")
    learning.learn_from_stream(stream_table(spark, folder, "news_messages"), read_table(spark, folder, "section_codes"),
                               lexicon(spark, folder), out, checkpoint)
    return parameters(learning.learned_sums(spark, out), 1000)


# DuckDB statements of the stream jobs whose final result is fixed by the tables.

STREAM_ACCURACY_SQL = "WITH" + S.DEDUPED_LOG + """
SELECT model, count(*)::BIGINT AS received, count(prediction)::BIGINT AS scored,
       count(*) FILTER (WHERE label::DOUBLE = prediction)::BIGINT AS correct,
       CASE WHEN count(prediction) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE label::DOUBLE = prediction) / count(prediction) END AS accuracy,
       count(*) FILTER (WHERE label::DOUBLE = prediction) / count(*) AS accuracy_received
FROM deduped_log GROUP BY model"""

_WEEK_WINDOWS = """
    CROSS JOIN range(7) AS shift(k)"""

SLIDING_CATEGORY_COUNTS_SQL = "WITH" + S.DEDUPED_LOG + """
SELECT model, date_trunc('day', msg_time) - to_days(k::INTEGER) AS window_start,
       date_trunc('day', msg_time) - to_days(k::INTEGER) + INTERVAL 7 DAY AS window_end,
       prediction, count(*)::BIGINT AS n
FROM deduped_log""" + _WEEK_WINDOWS + """
WHERE prediction IS NOT NULL GROUP BY ALL"""

SLIDING_ACCURACY_SQL = "WITH" + S.DEDUPED_LOG + """
SELECT model, date_trunc('day', msg_time) - to_days(k::INTEGER) AS window_start,
       date_trunc('day', msg_time) - to_days(k::INTEGER) + INTERVAL 7 DAY AS window_end,
       count(*)::BIGINT AS received, count(prediction)::BIGINT AS scored,
       count(*) FILTER (WHERE label::DOUBLE = prediction)::BIGINT AS correct,
       CASE WHEN count(prediction) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE label::DOUBLE = prediction) / count(prediction) END AS accuracy
FROM deduped_log""" + _WEEK_WINDOWS + """
GROUP BY ALL"""

SLIDING_LABEL_COUNTS_SQL = "WITH" + S.DECODED_MESSAGES + """,
firsts AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY value ORDER BY timestamp, partition, "offset") AS rn
                   FROM decoded_messages WHERE value IS NOT NULL) WHERE rn = 1
)
SELECT date_trunc('day', f.timestamp) - to_days(k::INTEGER) AS window_start,
       date_trunc('day', f.timestamp) - to_days(k::INTEGER) + INTERVAL 7 DAY AS window_end,
       c.section, count(*)::BIGINT AS n
FROM firsts f JOIN section_codes c ON c.label = f.label""" + _WEEK_WINDOWS + """
WHERE f.error IS NULL GROUP BY ALL"""

DECODE_STREAM_SECTIONS_SQL = "WITH" + S.DECODED_MESSAGES + """
SELECT d.partition, d."offset", d.timestamp, d.label, c.section
FROM decoded_messages d LEFT JOIN section_codes c ON c.label = d.label
WHERE d.error IS NULL"""

ARCHIVE_MESSAGE_STREAM_SQL = "WITH" + S.DISTINCT_MESSAGES + """
SELECT key, value, topic, partition, "offset", timestamp, timestampType, (timestamp AT TIME ZONE 'UTC')::DATE AS date
FROM distinct_messages"""

PUBLISH_PAGE_STREAM_SQL = "WITH" + S.ARTICLE_ROWS + """
SELECT article_id, encode(article_id) AS key, encode(label::VARCHAR || '||' || headline || body) AS value
FROM (SELECT a.*, c.label,
             row_number() OVER (PARTITION BY a.article_id ORDER BY a.fetched_at, a.page_id, a.position) AS rn
      FROM article_rows a JOIN section_codes c ON a.section = c.section
      WHERE a.article_id IS NOT NULL AND a.headline IS NOT NULL AND a.body IS NOT NULL)
WHERE rn = 1"""

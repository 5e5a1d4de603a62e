"""Jobs over the message topic: decoding, quarantine, resends, key skew, lateness, ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswire.operators import messages as M
from presswire.plans import sql_parts as S
from presswire.plans.corpus import utc
from presswire.session import run_dir
from presswire.sources.tables import read_table


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    utc(spark)
    return read_table(spark, folder, "news_messages")


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Label and text of each distinct message, with an error instead of a failure."""
    return M.decode_messages(_messages(spark, folder)).select("partition", "offset", "label", "text", "error")


DECODE_MESSAGES_SQL = "WITH" + S.DECODED_MESSAGES + """
SELECT partition, "offset", label, text, error FROM decoded_messages"""


def decode_messages_truncated(spark: SparkSession, folder: str) -> DataFrame:
    """Decoding that keeps only the text before a second delimiter, to reproduce earlier results."""
    return M.decode_messages(_messages(spark, folder), split_once=False).select(
        "partition", "offset", "label", "text", "error")


DECODE_MESSAGES_TRUNCATED_SQL = "WITH" + S.DECODED_MESSAGES + """
SELECT partition, "offset", label,
       CASE WHEN text IS NULL THEN NULL ELSE split_part(s, '||', 2) END AS text, error
FROM decoded_messages"""


def quarantine_bad_messages(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Messages that cannot be scored, with the reason; written to their own table.

    Returns the quarantined rows.  ``good_messages`` gives the rest.
    """
    codes = read_table(spark, folder, "section_codes")
    reasoned = M.with_reasons(M.decode_messages(_messages(spark, folder)), codes)
    bad = reasoned.where(F.col("reason").isNotNull()).select("partition", "offset", "timestamp", "key", "value",
                                                             "reason")
    path = quarantine_path or f"{run_dir(spark, 'message-quarantine')}/rows"
    bad.write.mode("overwrite").parquet(path)
    return bad.sparkSession.read.parquet(path)


def good_messages(spark: SparkSession, folder: str) -> DataFrame:
    codes = read_table(spark, folder, "section_codes")
    return M.with_reasons(M.decode_messages(_messages(spark, folder)), codes).where(F.col("reason").isNull())


QUARANTINE_BAD_MESSAGES_SQL = "WITH" + S.DECODED_MESSAGES + """
SELECT partition, "offset", timestamp, key, value,
       coalesce(error, CASE WHEN label NOT IN (SELECT label FROM section_codes) THEN 'unknown_label' END) AS reason
FROM decoded_messages
WHERE coalesce(error, CASE WHEN label NOT IN (SELECT label FROM section_codes) THEN 'unknown_label' END) IS NOT NULL"""


def dedupe_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The first send of each distinct record; messages with no value are all kept."""
    return M.dedupe_messages(_messages(spark, folder)).select("key", "value", "topic", "partition", "offset",
                                                               "timestamp")


DEDUPE_MESSAGES_SQL = "WITH" + S.DISTINCT_MESSAGES + """
SELECT key, value, topic, partition, "offset", timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY value ORDER BY timestamp, partition, "offset") AS rn
    FROM distinct_messages WHERE value IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT key, value, topic, partition, "offset", timestamp FROM distinct_messages WHERE value IS NULL"""


def resent_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Records sent more than once: first copy, number of copies, time spread and keys used."""
    return M.resent_messages(_messages(spark, folder))


RESENT_MESSAGES_SQL = "WITH" + S.DISTINCT_MESSAGES + """
SELECT first_partition, first_offset, n_copies, first_timestamp, last_timestamp, n_keys FROM (
    SELECT value,
           arg_min(partition, (timestamp, partition, "offset")) AS first_partition,
           arg_min("offset", (timestamp, partition, "offset")) AS first_offset,
           count(*)::BIGINT AS n_copies, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
           (count(DISTINCT key) + max(CASE WHEN key IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_keys
    FROM distinct_messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2)"""


def message_key_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: spread of messages over keys and the most frequent key."""
    return M.message_key_skew(_messages(spark, folder))


MESSAGE_KEY_SKEW_SQL = "WITH" + S.DISTINCT_MESSAGES + """,
per_key AS (SELECT partition, key, count(*) AS n FROM distinct_messages GROUP BY ALL),
top AS (SELECT partition, key AS top_key, n AS top_key_n FROM (
          SELECT *, row_number() OVER (PARTITION BY partition ORDER BY n DESC, key ASC) AS rn
          FROM per_key WHERE key IS NOT NULL) WHERE rn = 1)
SELECT p.partition, sum(p.n)::BIGINT AS n_messages,
       coalesce(sum(p.n) FILTER (WHERE p.key IS NULL), 0)::BIGINT AS n_null_key,
       count(p.key)::BIGINT AS n_distinct_keys,
       any_value(t.top_key) AS top_key, coalesce(any_value(t.top_key_n), 0)::BIGINT AS top_key_n,
       coalesce(any_value(t.top_key_n), 0) / sum(p.n) AS top_key_share
FROM per_key p LEFT JOIN top t USING (partition) GROUP BY p.partition"""


def late_message_report(spark: SparkSession, folder: str, delay_seconds: int = 3600) -> DataFrame:
    """Messages more than the delay behind their partition's time so far."""
    return M.late_message_report(_messages(spark, folder), delay_seconds)


LATE_MESSAGE_REPORT_SQL = "WITH" + S.DISTINCT_MESSAGES + """
SELECT partition, "offset", timestamp, max_seen,
       floor((epoch_us(max_seen) - epoch_us(timestamp)) / 1000000)::BIGINT AS lateness_seconds
FROM (SELECT *, max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen
      FROM distinct_messages)
WHERE max_seen IS NOT NULL AND epoch_us(max_seen) - epoch_us(timestamp) > 3600000000"""


def assign_message_ids(spark: SparkSession, folder: str) -> DataFrame:
    """A stable 64-bit id for every distinct message."""
    return M.assign_message_ids(_messages(spark, folder))

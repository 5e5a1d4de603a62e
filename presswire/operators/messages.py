"""Operators over topic messages in the stream source's schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswire.functions.records import decode_record, message_id
from presswire.operators.common import bounded_broadcast, chunked_running, safe_ratio

MESSAGE_KEY = ["topic", "partition", "offset"]
MESSAGE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): repeated deliveries are whole-row copies."""
    return messages.dropDuplicates(MESSAGE_KEY)


def decode_messages(messages: DataFrame, split_once: bool = True) -> DataFrame:
    """Decode values into label, text and error, keeping the other message columns."""
    return distinct_messages(messages).withColumn("_d", decode_record(F.col("value"), split_once)).select(
        *[c for c in messages.columns], F.col("_d.label").alias("label"), F.col("_d.text").alias("text"),
        F.col("_d.error").alias("error"))


def with_reasons(decoded: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``reason``: the decode error, else unknown_label for labels not in the dictionary."""
    known = bounded_broadcast(codes.select(F.col("label").alias("_known")).distinct())
    joined = decoded.join(known, decoded["label"] == known["_known"], "left")
    reason = F.coalesce(F.col("error"), F.when(F.col("_known").isNull(), F.lit("unknown_label")))
    return joined.withColumn("reason", reason).drop("_known")


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """Keep the earliest send of each distinct value, by (timestamp, partition, offset).

    Messages with a null value are all kept (once per topic position).  One
    aggregation does both: non-null values group by the value bytes, null
    values by their (topic, partition, offset), so repeated deliveries and
    resends collapse in a single shuffle, pre-reduced on the map side.
    """
    position = F.when(F.col("value").isNull(), F.struct(*MESSAGE_KEY))
    earliest = F.min_by(F.struct(*MESSAGE_COLUMNS), F.struct("timestamp", "partition", "offset"))
    return messages.groupBy(F.col("value").alias("_value"), position.alias("_position")) \
        .agg(earliest.alias("m")).select("m.*")


def resent_messages(messages: DataFrame) -> DataFrame:
    """Values sent at least twice: where the first copy landed and how far apart copies were."""
    distinct = distinct_messages(messages).where(F.col("value").isNotNull())
    first = F.min(F.struct("timestamp", "partition", "offset"))
    grouped = distinct.groupBy("value").agg(
        first.alias("f"), F.count(F.lit(1)).alias("n_copies"),
        F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"),
        (F.count_distinct("key") + F.max(F.col("key").isNull().cast("int"))).cast("bigint").alias("n_keys"))
    return grouped.where(F.col("n_copies") >= 2).select(
        F.col("f.partition").alias("first_partition"), F.col("f.offset").alias("first_offset"), "n_copies",
        "first_timestamp", "last_timestamp", "n_keys")


def message_key_skew(messages: DataFrame) -> DataFrame:
    """Per topic partition: how messages spread over keys, and the most frequent key.

    Counting per (partition, key) first is a partial aggregation, so a key
    holding most of a partition's messages is reduced on the map side.
    """
    per_key = distinct_messages(messages).groupBy("partition", "key").agg(F.count(F.lit(1)).alias("n"))
    top = F.min(F.when(F.col("key").isNotNull(), F.struct((-F.col("n")).alias("neg_n"), F.col("key").alias("k"))))
    per_partition = per_key.groupBy("partition").agg(
        F.sum("n").alias("n_messages"),
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).alias("n_null_key"),
        F.count("key").alias("n_distinct_keys"),
        top.alias("top"))
    top_n = F.coalesce(-F.col("top.neg_n"), F.lit(0))
    return per_partition.select(
        "partition", F.col("n_messages").cast("bigint"), F.col("n_null_key").cast("bigint"), "n_distinct_keys",
        F.col("top.k").alias("top_key"), top_n.cast("bigint").alias("top_key_n"),
        safe_ratio(top_n, F.col("n_messages")).alias("top_key_share"))


def late_message_report(messages: DataFrame, delay_seconds: int = 3600, chunk_size: int = 1_000_000) -> DataFrame:
    """Messages whose timestamp lags the partition's largest earlier timestamp by more than the delay.

    The running maximum over offsets is computed in offset chunks (see
    ``chunked_running``) so one busy topic partition is not sorted in a
    single task.
    """
    distinct = distinct_messages(messages)
    running = chunked_running(
        distinct, ["topic", "partition"], F.floor(F.col("offset") / F.lit(chunk_size)), [F.col("offset")],
        {"ts": F.col("timestamp")}, how="max", include_current=False)
    lag_us = F.unix_micros("run_ts") - F.unix_micros("timestamp")
    late = running.where(F.col("run_ts").isNotNull() & (lag_us > F.lit(delay_seconds * 1_000_000)))
    return late.select("partition", "offset", "timestamp", F.col("run_ts").alias("max_seen"),
                       F.floor(lag_us / F.lit(1_000_000)).cast("bigint").alias("lateness_seconds"))


def assign_message_ids(messages: DataFrame) -> DataFrame:
    """A stable 64-bit id per message from (topic, partition, offset)."""
    return distinct_messages(messages).select(
        "partition", "offset", message_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("msg_id"))


def article_deliveries(articles: DataFrame, copies: DataFrame, messages: DataFrame, scored: DataFrame) -> DataFrame:
    """How many messages carry each article, and how many of those were scored.

    ``articles`` has ``article_id`` and ``section``; ``copies`` has each fetched
    copy's ``article_id`` and ``value``, the record it would be sent as;
    ``scored`` has the ``partition`` and ``offset`` of scored messages.  A message
    carries an article if it has its id as key or one of its copies as value.
    Both are looked up by equality, and a message found both ways counts once.
    """
    position = ["topic", "partition", "offset"]
    sent = distinct_messages(messages).select(*position, "key", F.sha2("value", 256).alias("digest"))
    by_key = articles.select("article_id", F.encode("article_id", "UTF-8").alias("key")).join(sent, "key").select("article_id", *position)
    values = copies.select("article_id", F.sha2("value", 256).alias("digest")).distinct()
    by_value = values.join(articles.select("article_id"), "article_id", "left_semi").join(sent, "digest").select("article_id", *position)
    found = by_key.union(by_value).distinct().join(scored.select("partition", "offset", F.lit(1).alias("scored")).distinct(),
                                                   ["partition", "offset"], "left")
    counts = found.groupBy("article_id").agg(F.count("*").alias("n_messages"), F.count("scored").alias("n_scored"))
    out = articles.select("article_id", "section").join(counts, "article_id", "left").fillna(0, ["n_messages", "n_scored"])
    return out.withColumn("status", F.when(F.col("n_messages") == 0, "missing").when(F.col("n_scored") == 0, "unscored").otherwise("scored"))

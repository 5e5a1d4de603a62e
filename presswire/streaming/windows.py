"""Sliding-window trends over prediction and message streams.

Windows start at every UTC midnight (or every six hours for the tag cloud)
and are assigned with ``window``, which places a row in every window that
covers it.  Counts of predictions are sums over their changes, so late rows
and rewritten predictions count as in the batch reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presswire.functions.records import decode_record
from presswire.functions.text import normalize_text, remove_stop_words, tokenize_words
from presswire.operators.common import bounded_broadcast
from presswire.streaming.changes import received_scored_correct
from presswire.streaming.runner import run_to_end

WEEK, DAY = "7 days", "1 day"


def _windowed(df: DataFrame, ts: str, size: str, slide: str) -> DataFrame:
    return df.withColumn("_w", F.window(ts, size, slide)).withColumn("window_start", F.col("_w.start")) \
        .withColumn("window_end", F.col("_w.end")).drop("_w")


WINDOW_KEYS = ["model", "window_start", "window_end"]


def category_counts(changes: DataFrame, size: str = WEEK, slide: str = DAY) -> DataFrame:
    """Predicted sections per model and window, from prediction changes."""
    rows = changes.where(F.col("prediction").isNotNull()).groupBy("model", F.window("msg_time", size, slide).alias("w"), "prediction")
    return rows.agg(F.sum("sign").alias("n")).select("model", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                                                     "prediction", "n")


def accuracy_windows(changes: DataFrame, size: str = WEEK, slide: str = DAY) -> DataFrame:
    """Received, scored and correct per model and window, from prediction changes."""
    counted = changes.groupBy("model", F.window("msg_time", size, slide).alias("w")).agg(*received_scored_correct())
    return counted.select("model", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "received", "scored", "correct")


def label_counts(first_copies: DataFrame, size: str = WEEK, slide: str = DAY) -> DataFrame:
    """Messages per true section and window; input has ``timestamp`` and ``section``."""
    rows = _windowed(first_copies, "timestamp", size, slide)
    return rows.groupBy("window_start", "window_end", "section").agg(F.count(F.lit(1)).alias("n"))


def message_terms(messages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(timestamp, term) for every cleaned word of every decodable message.

    Words are looked up after they have become rows, so the lexicon may have any
    size, on streams too.
    """
    decoded = messages.withColumn("_d", decode_record(F.col("value"))).where(F.col("_d.error").isNull())
    words = F.split(remove_stop_words(normalize_text(F.col("_d.text"))), " ")
    lemmas = bounded_broadcast(lexicon.where(F.col("word").isNotNull()).groupBy("word").agg(F.min("lemma").alias("lemma")))
    rows = decoded.select("timestamp", F.explode(words).alias("word")).join(lemmas, "word", "left")
    return rows.select("timestamp", F.explode(tokenize_words(F.coalesce("lemma", "word"))).alias("term"))


def term_window_counts(terms: DataFrame, size: str = "24 hours", slide: str = "6 hours") -> DataFrame:
    return terms.groupBy(F.window("timestamp", size, slide).alias("w"), "term").agg(F.count(F.lit(1)).alias("n")) \
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "term", "n")


def rank_window_terms(counts: DataFrame, k: int = 10) -> DataFrame:
    """Top k terms per window by count, ties by term in code-point order."""
    order = Window.partitionBy("window_start").orderBy(F.col("n").desc(), F.col("term").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select("window_start", "window_end", "rank", "term", "n")


def closed_window_terms(messages: DataFrame, lexicon: DataFrame, delay: str, path: str, checkpoint: str, k: int = 10) -> None:
    """Write the top terms of each window once the watermark has passed its end, a folder for each trigger.

    Append mode hands over a window's counts when no more can come and drops
    them from the state, as it does with the positions of messages seen.
    """
    distinct = messages.withWatermark("timestamp", delay).dropDuplicates(["topic", "partition", "offset", "timestamp"])
    counts = term_window_counts(message_terms(distinct, lexicon))

    def each_batch(closed: DataFrame, batch_id: int) -> None:
        rank_window_terms(closed, k).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    run_to_end(counts.writeStream.outputMode("append").foreachBatch(each_batch), checkpoint)

"""Publishing articles from a stream of saved pages, each article id once.

The ids sent are kept beside the checkpoint, a folder for each micro-batch.  Of
the copies of an id in one micro-batch the earliest by (fetched_at, page_id,
position) is sent; later copies, in this batch or any later one, are not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswire.functions.records import encode_record
from presswire.sources.messages import as_message_rows, publish
from presswire.sources.schemas import NEWS_MESSAGES
from presswire.streaming.runner import run_to_end

SENT_SCHEMA = "article_id string, batch int"
NEXT_SCHEMA = "partition int, next bigint"


def first_copies(copies: DataFrame) -> DataFrame:
    """The earliest copy of each article id, as key and value of its record."""
    record = F.encode(encode_record(F.col("label"), F.concat("headline", "body")), "UTF-8")
    rows = copies.select("article_id", F.struct("fetched_at", "page_id", "position").alias("place"), record.alias("value"))
    return rows.groupBy("article_id").agg(F.min("place.fetched_at").alias("fetched_at"), F.min_by("value", "place").alias("value")) \
        .withColumn("key", F.encode("article_id", "UTF-8"))


def _sent_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """The article ids of all earlier batches."""
    if batch_id == 0:
        return spark.createDataFrame([], SENT_SCHEMA).select(F.col("article_id").alias("sent"))
    return spark.read.schema(SENT_SCHEMA).parquet(path).where(F.col("batch") < batch_id).select(F.col("article_id").alias("sent"))


def _next_offsets(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """For each partition, the offset that follows those of all earlier batches."""
    if batch_id == 0:
        return spark.createDataFrame([], NEXT_SCHEMA)
    earlier = spark.read.parquet(f"{path}/positions").where(F.col("batch") < batch_id)
    return earlier.groupBy("partition").agg(F.max("next").alias("next"))


def publish_stream(copies: DataFrame, checkpoint: str, path: str | None = None, fmt: str = "parquet", topic: str = "newsfeed",
                   **options) -> None:
    """Send first copies to a topic (``fmt='kafka'``) or to message files under ``path``/messages.

    The files have the columns of the stream source.  Offsets go on from batch
    to batch: each one stores the next offset of every partition.  A batch that
    is repeated starts again from the ids and offsets of the batches before it.
    """

    def write_files(records: DataFrame, batch_id: int) -> None:
        spark = records.sparkSession
        before = spark.createDataFrame(_next_offsets(spark, path, batch_id).collect(), NEXT_SCHEMA)
        rows = as_message_rows(records, topic, order_cols=("fetched_at", "article_id")).join(F.broadcast(before), "partition", "left")
        placed = rows.withColumn("offset", F.col("offset") + F.coalesce("next", F.lit(0))).select(*NEWS_MESSAGES.names)
        target = f"{path}/messages/batch={batch_id}"
        placed.write.mode("overwrite").parquet(target)
        ends = spark.read.schema(NEWS_MESSAGES).parquet(target).groupBy("partition").agg((F.max("offset") + 1).alias("next"))
        before.union(ends).groupBy("partition").agg(F.max("next").alias("next")).coalesce(1) \
            .write.mode("overwrite").parquet(f"{path}/positions/batch={batch_id}")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        sent = _sent_before(batch.sparkSession, f"{checkpoint}-sent", batch_id)
        records = first_copies(batch).join(sent, F.col("article_id").eqNullSafe(F.col("sent")), "left_anti").persist()
        try:
            if fmt == "kafka":
                publish(records, fmt, topic=topic, **options)
            else:
                write_files(records, batch_id)
            records.select("article_id").write.mode("overwrite").parquet(f"{checkpoint}-sent/batch={batch_id}")
        finally:
            records.unpersist()

    run_to_end(copies.writeStream.foreachBatch(each_batch), checkpoint)

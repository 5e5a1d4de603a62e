"""Message files in the stream source's schema, and publishing records to a topic.

A topic source (Kafka) gives key, value, topic, partition, offset, timestamp
and timestampType.  Writing records as Parquet files with exactly those
columns lets the same scoring and archiving jobs read a folder of files as
the stream, and lets tests replay a topic without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswire.operators.common import chunked_running
from presswire.sources.schemas import NEWS_MESSAGES


def as_message_rows(records: DataFrame, topic: str, num_partitions: int = 8, order_cols=("published_at", "article_id"),
                    key_col: str = "key", value_col: str = "value") -> DataFrame:
    """Give binary key/value records topic positions, as a producer would.

    The partition is a hash of the key (a null key hashes like any other
    value); offsets count up within each partition in ``order_cols`` order,
    computed in chunks so no partition is numbered in one task.
    """
    staged = records.withColumn("partition", F.pmod(F.hash(F.col(key_col)), F.lit(num_partitions)).cast("int"))
    order = [F.col(c) for c in order_cols]
    chunk = F.floor(F.unix_seconds(F.col(order_cols[0]).cast("timestamp")) / F.lit(86_400))
    numbered = chunked_running(staged.withColumn("_one", F.lit(1)), ["partition"], chunk, order, {"pos": F.col("_one")})
    return numbered.select(
        F.col(key_col).alias("key"), F.col(value_col).alias("value"), F.lit(topic).alias("topic"), "partition",
        (F.col("run_pos") - 1).cast("bigint").alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"))


def publish(records: DataFrame, fmt: str = "parquet", path: str | None = None, topic: str = "newsfeed",
            **options) -> None:
    """Write key/value records to a topic (``fmt='kafka'``) or as message files.

    Any write error raises, failing the job; nothing is swallowed.
    """
    if fmt == "kafka":
        (records.select("key", "value").write.format("kafka").option("topic", topic).options(**options).save())
        return
    if path is None:
        raise ValueError("a path is needed to publish to files")
    as_message_rows(records, topic).write.mode(options.get("mode", "errorifexists")).parquet(path)


def read_message_files(spark: SparkSession, path: str) -> DataFrame:
    """Read message files back with the stream source's explicit schema."""
    return spark.read.schema(NEWS_MESSAGES).parquet(path)


def read_messages(spark: SparkSession, fmt: str = "parquet", path: str | None = None, **options) -> DataFrame:
    """Subscribe to a topic as a stream: Kafka when ``fmt='kafka'``, else a folder of message files."""
    reader = spark.readStream.format(fmt).options(**options)
    if fmt == "kafka":
        return reader.load()
    return reader.schema(NEWS_MESSAGES).load(path)

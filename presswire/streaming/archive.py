"""Archiving the message stream into a date-partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswire.streaming.runner import run_to_end


def archive_rows(messages: DataFrame, delay: str | None = None) -> DataFrame:
    """Distinct messages, unchanged, plus ``date``: the UTC day of the message timestamp.

    Repeats of one (topic, partition, offset) are whole-row copies and share
    their timestamp, so with a ``delay`` the deduplication state is keyed on
    the timestamp too and the watermark evicts it.  Without a delay every key
    is kept, which drops repeats however late they come.
    """
    keys = ["topic", "partition", "offset"]
    if delay:
        messages = messages.withWatermark("timestamp", delay)
        keys = keys + ["timestamp"]
    return messages.dropDuplicates(keys).withColumn("date", F.to_date("timestamp"))


def archive_stream(messages: DataFrame, path: str, checkpoint: str, delay: str | None = None) -> None:
    """Write the stream as Parquet partitioned by date.

    The file sink records each committed batch in its own log, so readers of
    ``path`` see every batch once, including after a restart mid-batch.
    """
    writer = archive_rows(messages, delay).writeStream.format("parquet").option("path", path) \
        .partitionBy("date").outputMode("append")
    run_to_end(writer, checkpoint)

"""Counts over a prediction stream in which later writes replace earlier ones.

A prediction can be written again, and then the last write counts.  So the log
is first turned into changes: a new prediction adds a row with sign 1, and a
rewritten one also adds its old row with sign -1.  Counts are sums of signs.

Two streaming queries do this, with a table of changes between them.  The first
keeps the last write of each message in its state, the second keeps the counts.
A trigger reads the new rows, and writes the changes they cause and the counts
those move; what came before stays in the state stores and isn't read again.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from presswire.operators.predictions import is_correct
from presswire.streaming.runner import run_to_end

# The state function runs in Python workers, which need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Messages whose last writes share one state row, so Python handles them as arrays.
GROUP_OFFSETS = 1000
NO_LABEL = -(2**63)
WRITE = np.dtype([("offset", "i8"), ("written", "i8"), ("log_id", "i8"), ("at", "i8"), ("label", "i8"), ("prediction", "f8")])
CHANGE = "model string, msg_time timestamp, label bigint, prediction double, sign int"


def _last_writes(delay_ms: int | None) -> Callable:
    def changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        new = pd.concat(list(batches), ignore_index=True)
        rows = np.zeros(len(new), WRITE)
        for name in WRITE.names:
            rows[name] = new[name]
        old = np.frombuffer(state.get[0], WRITE) if state.exists else rows[:0]
        every = np.concatenate([old, rows])
        order = np.lexsort((every["log_id"], every["written"], every["offset"]))
        offsets = every["offset"][order]
        last = order[np.append(offsets[1:] != offsets[:-1], True)]
        added = every[last[last >= len(old)]]
        gone = old[np.isin(old["offset"], added["offset"])]
        state.update((every[last].tobytes(),))
        if delay_ms is not None:
            state.setTimeoutTimestamp(max(int(every["at"].max()) // 1000 + delay_ms, state.getCurrentWatermarkMs() + 1))
        moved = np.concatenate([added, gone])
        yield pd.DataFrame({"model": key[0], "at": moved["at"], "label": moved["label"], "prediction": moved["prediction"],
                            "sign": np.repeat([1, -1], [len(added), len(gone)])})

    return changes


def prediction_changes(log: DataFrame, delay_seconds: int | None = None) -> DataFrame:
    """The changes (``CHANGE``) that a stream of log rows causes.

    Without a delay the last write of every message is kept for good, so
    rewrites count however late they come.  With one, a message is forgotten
    that long after the watermark has passed it, which bounds the state.
    """
    if delay_seconds is not None:
        log = log.withWatermark("msg_time", f"{delay_seconds} seconds")
    rows = log.select(
        "model", "partition", F.floor(F.col("offset") / GROUP_OFFSETS).alias("group"), "offset", F.unix_micros("indexed_at").alias("written"),
        "log_id", "msg_time", F.unix_micros("msg_time").alias("at"), F.coalesce("label", F.lit(NO_LABEL)).alias("label"), "prediction")
    timeout = GroupStateTimeout.NoTimeout if delay_seconds is None else GroupStateTimeout.EventTimeTimeout
    changed = rows.groupBy("model", "partition", "group").applyInPandasWithState(
        _last_writes(None if delay_seconds is None else 1000 * delay_seconds), "model string, at bigint, label bigint, prediction double, sign int",
        "writes binary", "append", timeout)
    return changed.select("model", F.timestamp_micros("at").alias("msg_time"), F.when(F.col("label") != NO_LABEL, F.col("label")).alias("label"),
                          F.when(~F.isnan("prediction"), F.col("prediction")).alias("prediction"), "sign")


def received_scored_correct() -> list:
    """The measures of ``count_measures`` as sums of signs."""
    return [F.sum("sign").alias("received"), F.sum(F.when(F.col("prediction").isNotNull(), F.col("sign")).otherwise(0)).alias("scored"),
            F.sum(F.when(is_correct(), F.col("sign")).otherwise(0)).alias("correct")]


def keep_counts(counts: DataFrame, path: str, checkpoint: str) -> None:
    """Run a streaming aggregate, and write the counts that each trigger moved to a folder of their own."""

    def each_batch(moved: DataFrame, batch_id: int) -> None:
        moved.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    run_to_end(counts.writeStream.outputMode("update").foreachBatch(each_batch), checkpoint)


def current_counts(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest value of every count."""
    versions = spark.read.parquet(path)
    values = [c for c in versions.columns if c not in (*keys, "batch")]
    newest = versions.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("v")) if keys else \
        versions.agg(F.max_by(F.struct(*values), "batch").alias("v")).filter("v is not null")
    return newest.select(*keys, "v.*")


def count_predictions(log: DataFrame, counts: Callable[[DataFrame], DataFrame], keys: list[str], base: str,
                      delay_seconds: int | None = None) -> DataFrame:
    """Bring the counts under ``base`` up to date with a log stream and return them.

    ``counts`` aggregates changes by ``keys``.  Calling this again with the same
    ``base`` goes on where the last call ended.
    """
    spark = log.sparkSession
    writer = prediction_changes(log, delay_seconds).writeStream.format("parquet").option("path", f"{base}/changes").outputMode("append")
    run_to_end(writer, f"{base}/changes-checkpoint")
    changes = spark.readStream.schema(CHANGE).parquet(f"{base}/changes")
    if delay_seconds is not None:
        changes = changes.withWatermark("msg_time", f"{delay_seconds} seconds")
    keep_counts(counts(changes), f"{base}/counts", f"{base}/counts-checkpoint")
    return current_counts(spark, f"{base}/counts", keys)

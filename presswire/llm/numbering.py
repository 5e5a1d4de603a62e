"""Consecutive row numbers over a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presswire.session import shared_dir

# ``monotonically_increasing_id`` keeps the place within a partition in its low bits.
PLACE_BITS = 33


def number_rows(df: DataFrame, name: str) -> DataFrame:
    """Add ``name``: the numbers 0, 1, 2 and so on, each given to one row.

    The rows go to the checkpoint folder first, so their numbers stay as they
    are when a lost executor's work is repeated.  Only the number of rows of
    each partition is brought together.
    """
    shared_dir(df.sparkSession)
    placed = df.withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", PLACE_BITS)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_n")) \
        .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    place = F.col("_at").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    # One row for each partition of the table.
    return placed.withColumn("_part", part).join(F.broadcast(bases), "_part") \
        .withColumn(name, F.col("_base") + place).drop("_at", "_part", "_base")

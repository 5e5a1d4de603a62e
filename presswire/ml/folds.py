"""Stratified cross-validation folds that do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswire.operators.common import chunked_running


def stratified_folds(df: DataFrame, num_folds: int = 3, seed: int = 7, label_col: str = "label",
                     key: str = "article_id") -> DataFrame:
    """Add ``fold``: rows of each label dealt round-robin in a seeded hash order.

    Fold sizes within a label differ by at most one.  A label with a single
    row cannot be in every training fold and gets a null fold.  The rank
    within a label is a running count in hash chunks, so a label holding
    most of the rows is not ranked in one task.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    staged = df.withColumn("_h", h).withColumn("_one", F.lit(1))
    ranked = chunked_running(staged, [label_col], F.shiftright(F.col("_h"), 44), [F.col("_h"), F.col(key)],
                             {"rank": F.col("_one")})
    sizes = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("_n"))
    joined = ranked.join(sizes, label_col)
    fold = F.when(F.col("_n") >= 2, F.pmod(F.col("run_rank") - 1, F.lit(num_folds)).cast("int"))
    return joined.withColumn("fold", fold).drop("_h", "_one", "run_rank", "_n")

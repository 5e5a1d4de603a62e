"""Hashed term counts and inverse document frequency in long (row-per-bucket) form.

The classifiers consume MLlib vectors from ``HashingTF`` and ``IDF``; these
operators expose the same numbers as tables for reporting and checks.  The
bucket of a word is MurmurHash3 (x86, 32-bit) of its UTF-8 bytes with seed
42, taken as a signed integer modulo the width: exactly what ``HashingTF``
computes.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_DOC_FREQ = 3


def hashed_term_frequency(tokens: DataFrame, num_features: int = 1000, key: str = "article_id",
                          words_col: str = "words") -> DataFrame:
    """One row per (key, bucket) with a positive count."""
    tf = HashingTF(inputCol=words_col, outputCol="_tf", numFeatures=num_features).transform(tokens)
    # Hashed counts are sparse vectors: only the buckets that hold a word are read.
    vector = F.unwrap_udt("_tf")
    pairs = F.arrays_zip(vector["indices"].alias("bucket"), vector["values"].alias("count"))
    return tf.select(key, F.inline(pairs).alias("bucket", "count")).select(key, "bucket", F.col("count").cast("bigint").alias("count"))


def idf_weights(spark, counts: DataFrame, n_docs: int, num_features: int = 1000,
                min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """Document frequency and idf = ln((N + 1) / (df + 1)) of every bucket, 0 below min_doc_freq.

    ``counts`` is ``hashed_term_frequency`` output; ``n_docs`` counts every
    document, including those with no words.  The result has exactly
    ``num_features`` rows, unseen buckets included.
    """
    df = counts.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    buckets = spark.range(num_features).select(F.col("id").cast("int").alias("bucket"))
    joined = buckets.join(df, "bucket", "left").select("bucket", F.coalesce("df", F.lit(0)).cast("bigint").alias("df"))
    idf = F.when(F.col("df") >= min_doc_freq,
                 F.log((F.lit(float(n_docs)) + 1.0) / (F.col("df").cast("double") + 1.0))).otherwise(F.lit(0.0))
    return joined.withColumn("idf", idf)


def tf_idf(counts: DataFrame, idf: DataFrame, key: str = "article_id") -> DataFrame:
    """weight = count x idf(bucket); zero weights are kept.

    The idf table has one row per bucket, so its size is the feature width,
    a parameter, and broadcasting it is bounded.
    """
    return counts.join(F.broadcast(idf.select("bucket", "idf")), "bucket").select(
        key, "bucket", (F.col("count").cast("double") * F.col("idf")).alias("weight"))


def idf_value(n_docs: int, df: int, min_doc_freq: int = MIN_DOC_FREQ) -> float:
    return math.log((n_docs + 1.0) / (df + 1.0)) if df >= min_doc_freq else 0.0

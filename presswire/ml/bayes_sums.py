"""Naive Bayes from sums.

All that multinomial naive Bayes on TF-IDF learns of its training texts are
sums: texts per class, and words and texts per hash bucket.  So texts can be
added at any time, and taken out again, without reading the others.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswire.ml.classifiers import MIN_DOC_FREQ, tf_col
from presswire.ml.svm import margin_model

# In place of a bucket, this marks the row that counts the texts themselves.
ALL_TEXTS = -1


def word_buckets(width: int) -> tuple[Column, Column]:
    """The buckets that a hashed text fills, and its words in each."""
    vector = F.unwrap_udt(tf_col(width))
    return vector["indices"], vector["values"]


def text_sums(rows: DataFrame, width: int, key: str) -> DataFrame:
    """``words`` and ``texts`` of each key and bucket that occurs; in bucket ``ALL_TEXTS``, both are the key's texts."""
    buckets, words = word_buckets(width)
    cells = F.arrays_zip(F.concat(F.array(F.lit(ALL_TEXTS)), buckets), F.concat(F.array(F.lit(1.0)), words))
    return rows.select(key, F.inline(cells).alias("bucket", "n")).groupBy(key, "bucket") \
        .agg(F.sum("n").cast("bigint").alias("words"), F.count("*").alias("texts"))


def parameters(sums: DataFrame, width: int, key: str = "label") -> DataFrame:
    """The model that the sums stand for: prior and likelihood of every key and bucket, with the counts behind them.

    Smoothing is 1, and a bucket that fewer than ``MIN_DOC_FREQ`` texts fill weighs nothing.
    """
    sizes = sums.where(F.col("bucket") == ALL_TEXTS).select(key, F.col("texts").alias("n"))
    total, keys = sizes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    grid = sizes.withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(width - 1))))
    cells = grid.join(sums, [key, "bucket"], "left").fillna(0, ["words", "texts"]) \
        .withColumn("df", F.sum("texts").over(Window.partitionBy("bucket")))
    idf = F.when(F.col("df") >= MIN_DOC_FREQ, F.log(F.lit(total + 1.0) / (F.col("df") + 1))).otherwise(0.0)
    weighted = cells.withColumn("weight", F.col("words") * idf)
    weight = F.sum("weight").over(Window.partitionBy(key))
    return weighted.select(key, "bucket", "n", F.col("words").alias("count"), "df", F.log((F.col("n") + 1) / F.lit(float(total + keys))).alias("log_prior"),
                           F.log((F.col("weight") + 1) / (weight + width)).alias("log_likelihood"))


def linear_model(texts: np.ndarray, words: np.ndarray, texts_with: np.ndarray) -> LogisticRegressionModel:
    """The model of classes with ``texts`` (each over 0) and ``words`` per bucket, where ``texts_with`` texts fill a bucket.

    Naive Bayes picks the largest sum of a constant and the weighted counts, so
    it is a linear model over plain counts, with the same probabilities.
    """
    n = texts.sum()
    idf = np.where(texts_with >= MIN_DOC_FREQ, np.log((n + 1) / (texts_with + 1)), 0)
    weights = words * idf
    likelihood = np.log((weights + 1) / (weights.sum(axis=1, keepdims=True) + len(idf)))
    if len(texts) == 1:
        # A linear model needs two classes; the second is never the larger.
        return margin_model(np.zeros((2, len(idf))), np.array([1.0, 0.0]))
    return margin_model(likelihood * idf, np.log((texts + 1) / (n + len(texts))))

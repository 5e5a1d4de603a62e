"""Reviewing the section classifier and the labels it learns from: misfiled articles, and the words behind a prediction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presswire.ml.bayes_sums import ALL_TEXTS, text_sums, word_buckets

# Scores this close are equal: their sums only differ by rounding.
EQUAL = 1e-9


def misfiled(rows: DataFrame, width: int) -> DataFrame:
    """For each hashed article the section that suits its words best, judged by all other articles.

    ``rows`` are ``hash_texts`` rows with ``article_id`` and ``section``.  An
    article's own words and its own place are taken out of its section's sums,
    so no model is fitted twice.  ``margin`` is by how much the log score of
    ``suggested`` exceeds that of the article's section.  Of equal scores the own
    section wins, then the first by name.

    The sums have a cell for each section and bucket; every task holds them.
    """
    cells = text_sums(rows, width, "section").toPandas()
    sizes = cells[cells["bucket"] == ALL_TEXTS]
    # Python compares strings by code point.
    sections = sorted(sizes["section"])
    place = {name: k for k, name in enumerate(sections)}
    cells = cells[cells["bucket"] != ALL_TEXTS]
    words, texts = np.zeros((width, len(sections))), np.zeros(len(sections))
    words[cells["bucket"], cells["section"].map(place).astype(int)] = cells["words"]
    texts[sizes["section"].map(place)] = sizes["texts"]
    total = words.sum(axis=0)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        likelihood, prior = np.log((words + 1) / (total + width)), np.log(texts + 1)
        for batch in batches:
            suggested, margins = [], []
            columns = [batch.column(c) for c in ("section", "buckets", "counts")]
            for section, buckets, counts in zip(*columns, strict=True):
                own, at, n = place[section.as_py()], buckets.values.to_numpy(), counts.values.to_numpy()
                each = likelihood[at]
                each[:, own] = np.log((words[at, own] - n + 1) / (total[own] - n.sum() + width))
                scores = (each * n[:, None]).sum(axis=0) + prior
                scores[own] += np.log(texts[own]) - prior[own]
                best = own if scores[own] >= scores.max() - EQUAL else int(np.argmax(scores >= scores.max() - EQUAL))
                suggested.append(sections[best])
                margins.append(scores[best] - scores[own])
            yield pa.RecordBatch.from_arrays([batch.column("article_id"), batch.column("section"), pa.array(suggested, pa.string()),
                                              pa.array(margins, pa.float64())], ["article_id", "section", "suggested", "margin"])

    buckets, counts = word_buckets(width)
    return rows.select("article_id", "section", buckets.alias("buckets"), counts.alias("counts")) \
        .mapInArrow(judge, "article_id string, section string, suggested string, margin double")


def telling_words(predicted: DataFrame, weights: DataFrame, width: int, k: int = 5) -> DataFrame:
    """The ``k`` words of each article that spoke most for its predicted label over the runner-up.

    ``predicted`` has ``article_id``, ``words``, ``prediction`` and ``runner_up``;
    ``weights`` has the ``weight`` of one word in a ``bucket`` for a ``label``.
    A word's ``pull`` is its count times the difference of the two weights;
    words without a positive pull are left out.  ``weights`` is as large as the
    model, and each article is ranked by itself.
    """
    counted = predicted.select("article_id", "prediction", "runner_up", F.explode("words").alias("word")) \
        .groupBy("article_id", "prediction", "runner_up", "word").agg(F.count("*").alias("n"))
    hashed = HashingTF(inputCol="_word", outputCol="_tf", numFeatures=width).transform(counted.withColumn("_word", F.array("word")))
    # One row per bucket, so that each word looks up both of its weights at once.
    by_label = weights.groupBy("bucket").agg(F.map_from_entries(F.collect_list(F.struct(F.col("label").cast("double"), "weight"))).alias("of"))
    placed = hashed.withColumn("bucket", F.unwrap_udt("_tf")["indices"][0]).join(F.broadcast(by_label), "bucket")
    pull = F.round(F.col("n") * (F.col("of")[F.col("prediction")] - F.col("of")[F.col("runner_up")]), 6)
    order = Window.partitionBy("article_id").orderBy(F.desc("pull"), "word")
    return placed.withColumn("pull", pull).where("pull > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("article_id", "prediction", "runner_up", "rank", "word", "n", "pull")

"""Naive Bayes models over any range of days, from statistics of single days.

All that multinomial naive Bayes on TF-IDF learns are sums over its training
texts: texts per section, and words and texts per hash bucket.  They are summed
by day once; the model of a range of days is then a sum of those, and moving the
range needs no new pass over the texts.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswire.ml.bayes_sums import linear_model
from presswire.ml.classifiers import tf_col


@dataclass
class DailyStatistics:
    """``texts`` by day and section; ``words`` and ``texts_with`` also by hash bucket.  Days count from ``first_day``."""

    sections: list[str]
    first_day: dt.date
    texts: np.ndarray
    words: np.ndarray
    texts_with: np.ndarray


def daily_statistics(rows: DataFrame, width: int) -> DailyStatistics:
    """Sum the hashed texts of each ``day`` and ``section``.

    What comes to the driver has a cell for each day, section and bucket,
    however many texts there are.
    """
    sizes = rows.groupBy("day", "section").count().collect()
    sections = sorted({r.section for r in sizes})
    days = [r.day for r in sizes]
    first, n_days = min(days, default=dt.date.min), (max(days) - min(days)).days + 1 if days else 0
    texts = np.zeros((n_days, len(sections)))
    words, texts_with = np.zeros((n_days, len(sections), width)), np.zeros((n_days, width))
    place = {section: k for k, section in enumerate(sections)}
    for r in sizes:
        texts[(r.day - first).days, place[r.section]] = r["count"]
    vector = F.unwrap_udt(tf_col(width))
    cells = rows.select("day", "section", F.inline(F.arrays_zip(vector["indices"], vector["values"])).alias("bucket", "n")) \
        .groupBy("day", "section", "bucket").agg(F.sum("n").alias("words"), F.count("*").alias("texts")).toPandas()
    if len(cells):
        at = np.array([(day - first).days for day in cells["day"]])
        words[at, cells["section"].map(place), cells["bucket"]] = cells["words"]
        np.add.at(texts_with, (at, cells["bucket"]), cells["texts"])
    return DailyStatistics(sections, first, texts, words, texts_with)


def model_of(known: DailyStatistics, start: dt.date, end: dt.date) -> tuple[LogisticRegressionModel | None, list[str], int]:
    """The model of the days from ``start`` to before ``end``, its sections in the order of its classes, and its number of texts.

    Without texts there is no model.
    """
    days = slice(max((start - known.first_day).days, 0), max((end - known.first_day).days, 0))
    texts = known.texts[days].sum(axis=0)
    seen, n = np.flatnonzero(texts), texts.sum()
    if not len(seen):
        return None, [], 0
    model = linear_model(texts[seen], known.words[days].sum(axis=0)[seen], known.texts_with[days].sum(axis=0))
    return model, [known.sections[k] for k in seen], int(n)

"""Score the quality of texts by a regularised quadratic discriminant.

Each class of labelled texts is a normal distribution over transformed
statistics of a text.  Its covariance is shrunk towards the pooled one and
towards the diagonal, so that a small class still has a stable shape.  A text's
score is the probability of the good class, from the difference of its log
densities, which are Mahalanobis distances through Cholesky factors that are
computed once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from presswire.llm.languages import held_out
from presswire.llm.words import chunks, lower_ascii, shingle_hashes, split_words, sums, text_bytes, word_hashes
from presswire.session import shared_dir

STATISTICS = ("words", "word_length", "symbols", "capitals", "digits", "stops", "shouts", "repeated_words",
              "repeated_pairs", "repeated_runs", "line_length")
PRIOR = 20
SYMBOLS = b"#*$%&|<>"
ACCEPTED = 0.3


@dataclass(frozen=True)
class Discriminant:
    """Mean, inverse Cholesky factor of the covariance and log weight of the bad and the good class."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Square root of a share: rare signs differ in spread as much as frequent ones.

    ``PRIOR`` clean units join each text, so a short one isn't judged by a single sign.
    """
    return np.sqrt(part / (whole + PRIOR))


def _distinct(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Number of different hashes of each text."""
    text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((hashes, text_of))
    h, t = hashes[order], text_of[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (t[1:] != t[:-1])
    return np.bincount(t[new], minlength=len(first) - 1)


def _statistics(texts: pa.Array) -> np.ndarray:
    data, edges = text_bytes(texts)
    words = split_words(data, edges)
    hashes = word_hashes(split_words(lower_ascii(data), edges))
    n = np.diff(words.first)

    def count(chars: bytes) -> np.ndarray:
        table = np.zeros(256, bool)
        table[list(chars)] = True
        return np.diff(np.searchsorted(np.flatnonzero(table[data]), edges))

    size = sums(words.ends - words.starts, words.first)
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (words.text_of[1:] == words.text_of[:-1])
    runs, first = shingle_hashes(hashes, words.first, 4)
    return np.stack([
        np.log(n + PRIOR), np.log((size + 5 * PRIOR) / (n + PRIOR)), _share(count(SYMBOLS), size),
        _share(count(bytes(range(65, 91))), size), _share(count(bytes(range(48, 58))), size), _share(count(b".,"), n),
        _share(count(b"!?"), n), _share(n - _distinct(hashes, words.first), n), _share(sums(same, words.first), n),
        _share(np.diff(first) - _distinct(runs, first), n), np.log((n + PRIOR) / (1 + count(b"\n"))),
    ], axis=1)


@F.arrow_udf(ArrayType(DoubleType()))
def text_statistics(texts: pa.Array) -> pa.Array:
    """The transformed statistics of each text, in the order of ``STATISTICS``; null is an empty text."""
    width = len(STATISTICS)
    values = np.concatenate([np.zeros((0, width)), *[_statistics(chunk) for chunk in chunks(texts)]])
    return pa.ListArray.from_arrays(np.arange(0, values.size + 1, width, dtype=np.int32), pa.array(values.ravel()))


def fit(labelled: DataFrame, statistics_col: str = "statistics", label_col: str = "quality", pooled: float = 0.3,
        diagonal: float = 0.05) -> Discriminant:
    """Fit the discriminant from sums that Spark takes over all labelled rows.

    ``pooled`` is how far each covariance shrinks towards the one of all rows,
    ``diagonal`` how far towards its own diagonal.  Rows with a null label are
    left out.  A class without rows takes the shape of all rows.
    """
    width = len(STATISTICS)
    x = [F.col(statistics_col)[i] for i in range(width)]
    pairs = [(i, j) for i in range(width) for j in range(i, width)]
    rows = labelled.filter(F.col(label_col).isin(0, 1)).groupBy(F.col(label_col).cast("int").alias("label")).agg(
        F.count("*").alias("n"), F.array(*[F.sum(v) for v in x]).alias("sums"),
        F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("products")).collect()
    n, total, squares = np.zeros(2), np.zeros((2, width)), np.zeros((2, width, width))
    for row in rows:
        n[row.label], total[row.label] = row.n, row.sums
        for (i, j), value in zip(pairs, row.products, strict=True):
            squares[row.label, i, j] = squares[row.label, j, i] = value
    if not n.sum():
        total, squares = total + 0.0, squares + np.eye(width)
    mean_of_all = total.sum(axis=0) / max(n.sum(), 1)
    of_all = squares.sum(axis=0) / max(n.sum(), 1) - np.outer(mean_of_all, mean_of_all)
    means, factors, offsets = [], [], []
    for k in range(2):
        mean = total[k] / n[k] if n[k] else mean_of_all
        own = squares[k] / n[k] - np.outer(mean, mean) if n[k] else of_all
        covariance = (1 - pooled) * own + pooled * of_all
        covariance = (1 - diagonal) * covariance + diagonal * np.diag(np.diag(covariance)) + 1e-6 * np.eye(width)
        factor = np.linalg.cholesky(covariance)
        means.append(mean)
        factors.append(np.linalg.inv(factor))
        offsets.append(np.log((n[k] + 1) / (n.sum() + 2)) - np.log(np.diag(factor)).sum())
    return Discriminant(np.array(means), np.array(factors), np.array(offsets))


def quality_score(statistics: Column, model: Discriminant) -> Column:
    """Probability that a text with these statistics is of the good class."""

    @F.arrow_udf("double")
    def score(rows: pa.Array) -> pa.Array:
        x = np.asarray(rows.flatten(), dtype=float).reshape(-1, len(STATISTICS))
        density = [offset - 0.5 * (((x - mean) @ factor.T) ** 2).sum(axis=1)
                   for mean, factor, offset in zip(model.means, model.factors, model.offsets, strict=True)]
        return pa.array(1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500))))

    return score(statistics)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the labelled documents that aren't held out."""
    shared_dir(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality").distinct()
    measured = docs.select("doc_id", text_statistics("text").alias("statistics")).checkpoint()
    model = fit(measured.filter(~held_out()).join(labels, "doc_id"))
    scored = measured.select("doc_id", held_out().alias("held_out"), quality_score(F.col("statistics"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))

"""Whiten embeddings: remove their mean, and scale their principal components to unit variance.

The centred vectors are an indexed matrix cut into blocks of rows, spread over
the cluster.  One distributed product gives their scatter, which is as small as
a vector is wide, so its eigenvectors are found in one place.  A second product
projects all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswire.llm.numbering import number_rows

COMPONENTS = 32
BLOCK_ROWS = 4096
# Blocks that one task multiplies and sums before the sums of all tasks meet.
BLOCKS_PER_TASK = 16
# Whole numbers that stand for vector entries in the report.
STEPS, ORIGIN = 64, 1_000_000
# Larger entries have no such number.
MOST = 2**40


@dataclass
class Whitening:
    """Whitened rows and what they were made with.

    ``rows`` has the columns of the input and ``whitened``, one entry for each
    component.  ``sums`` are the column sums of the ``count`` vectors,
    ``variances`` the eigenvalues of their covariance and ``trace`` its trace.
    ``identity_error`` is the largest entry by which the covariance of
    ``whitened`` differs from the identity.
    """

    rows: DataFrame
    count: int
    sums: np.ndarray
    variances: np.ndarray
    trace: float
    identity_error: float


def complete(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = F.forall(vector, lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def column_sums(rows: DataFrame, vector_col: str) -> tuple[int, np.ndarray]:
    """Number of vectors and the exact sum of each place, for vectors of whole numbers."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = 0, None
        for batch in batches:
            if len(batch):
                block = np.asarray(batch.column(0).flatten(), np.int64).reshape(len(batch), -1)
                count, total = count + len(block), block.sum(axis=0) + (0 if total is None else total)
        if count:
            yield pa.RecordBatch.from_arrays([pa.array([count]), pa.array([total])], ["n", "sums"])

    parts = rows.select(vector_col).mapInArrow(add, "n long, sums array<long>")
    found = parts.select("n", F.posexplode("sums").alias("place", "sum")).groupBy("place") \
        .agg(F.sum("n").alias("n"), F.sum("sum").alias("sum")).orderBy("place").collect()
    return (found[0].n if found else 0), np.array([r["sum"] for r in found], np.int64)


def _covariance(blocks: BlockMatrix, count: int) -> np.ndarray:
    """The mean of the outer products of a matrix's rows.

    The product is split over the rows, so its tasks grow in number and not in
    size.
    """
    splits = max(1, -(-count // (BLOCK_ROWS * BLOCKS_PER_TASK)))
    product = blocks.transpose()._java_matrix_wrapper.call("multiply", blocks._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, blocks.colsPerBlock, blocks.colsPerBlock).toLocalMatrix().toArray() / count


def whiten(rows: DataFrame, vector_col: str, components: int = COMPONENTS) -> Whitening:
    """Project vectors of whole numbers on the ``components`` widest principal components, scaled to unit variance.

    All vectors have one length.  Components along which nothing varies have no
    scale and are left out, so equal vectors and a single one get none.
    Repeated rows all count, and other columns may hold anything.  An empty
    table gives no rows.
    """
    spark = rows.sparkSession
    numbered = number_rows(rows, "_row")
    count, sums = column_sums(numbered, vector_col)
    if not count:
        none = rows.withColumn("whitened", F.array().cast("array<double>"))
        return Whitening(none, 0, sums, np.zeros(0), 0.0, 0.0)

    # The difference is taken between whole numbers, so centring loses nothing.
    total = F.lit([int(s) for s in sums])
    centred = F.zip_with(vector_col, total, lambda x, s: (F.lit(count) * x - s).cast("double") / float(count))
    table = MLUtils.convertVectorColumnsFromML(numbered.select(F.col("_row").alias("index"), array_to_vector(centred).alias("vector")), "vector")
    blocks = IndexedRowMatrix(table, count, len(sums)).toBlockMatrix(BLOCK_ROWS, len(sums)).cache()

    covariance = _covariance(blocks, count)
    variances, directions = np.linalg.eigh(covariance)
    variances, directions = variances[::-1], directions[:, ::-1]
    real = int((variances > variances[0] * len(sums) * np.finfo(float).eps).sum()) if variances[0] > 0 else 0
    kept = min(components, real)
    if not kept:
        none = numbered.drop("_row").withColumn("whitened", F.array().cast("array<double>"))
        return Whitening(none, count, sums, np.zeros(0), float(np.trace(covariance)), 0.0)

    scaled = directions[:, :kept] / np.sqrt(variances[:kept])
    matrix = DenseMatrix(len(sums), kept, scaled.ravel(order="F"))
    projected = blocks.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), matrix)], 1), len(sums), kept)).cache()
    error = float(np.abs(_covariance(projected, count) - np.eye(kept)).max())
    found = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    whitened = found.select(F.col("index").alias("_row"), vector_to_array("vector").alias("whitened"))
    return Whitening(numbered.join(whitened, "_row").drop("_row"), count, sums, variances[:kept], float(np.trace(covariance)), error)


def _deviations(vector_col: str, count: int, sums: np.ndarray) -> Column:
    """The sum of squares of ``count * x - sum`` over a vector's places, null where it is too large for a long."""

    @F.arrow_udf("long")
    def squares(vectors: pa.Array) -> pa.Array:
        away = count * np.asarray(vectors.flatten(), np.int64).reshape(len(vectors), -1) - sums
        fits = (away.astype(float) ** 2).sum(axis=1) < 2**63 * (1 - 1e-9)
        return pa.array((away * away).sum(axis=1), mask=~fits)

    return squares(vector_col)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each complete embedding's place along the 32 widest components, and how much of the variance those explain.

    Entries are counted in steps of 1/64, so that the mean and each vector's
    ``deviation`` from it are exact.  Vectors that are missing or lack an entry
    are left out, as are those with an entry too large to count.
    """
    vector = F.col("embedding")
    counted = F.transform(vector, lambda c: (F.floor(STEPS * c.cast("double")) + ORIGIN).cast("long"))
    rows = spark.read.parquet(f"{folder}/embeddings.parquet") \
        .filter(complete(vector) & F.forall(vector, lambda c: F.abs(c) < MOST)).select("vec_id", counted.alias("x"))
    found = whiten(rows, "x")
    explained = F.lit([float(v) for v in found.variances / (found.trace or 1.0)]).cast("array<double>")
    each = found.rows.withColumn("deviation", _deviations("x", found.count, found.sums)) \
        .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return each.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(found.count).cast("long").alias("n"), "deviation", "whitened",
                       F.get(explained, "place").alias("explained"), F.lit(found.identity_error).alias("identity_error"))

"""Linear support vector machines of all classes, one against the rest, fitted together.

Fitting each class by itself starts several Spark jobs per iteration and class.
Here the mean loss of all classes is one function of all their weights.  They
share none, so it has the same solution as the separate problems, and an
iteration is one pass over the data whatever the number of classes.  Each task
holds its rows once, multiplies them with the weights of all classes and
returns one sum of gradients.  Fits on the same rows that differ in their
penalty take their steps side by side, so they share these passes too.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Generator, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkContext, StorageLevel, cloudpickle
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.feature import StandardScaler
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

# The tasks run functions of this module, which Python workers need not have installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The intercept is the weight of a constant feature; a large constant keeps the penalty off it.
CONSTANT = 10.0
# Rows that a task multiplies at once: few enough that they stay in the processor's cache.
BLOCK_ROWS = 256
# Steps that the minimizer remembers, and the values it compares before it ends.
STEPS, VALUES = 10, 20


def margin_model(weights: np.ndarray, intercepts: np.ndarray) -> LogisticRegressionModel:
    """A model that predicts the class of the largest margin.

    MLlib's multinomial linear model holds one row of weights per class and
    takes the largest, as is wanted here.  Its probabilities have no meaning.
    """
    classes, width = weights.shape
    matrix = DenseMatrix(classes, width, weights.ravel(order="F"))
    sc = SparkContext.getOrCreate()
    return LogisticRegressionModel(JavaWrapper._new_java_obj(
        "org.apache.spark.ml.classification.LogisticRegressionModel", "linear_svm", _py2java(sc, matrix),
        _py2java(sc, DenseVector(intercepts)), classes, True))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sparse rows as few long arrays: class, number of entries, and the entries' places and values."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            label, place, value = batch.slice(start, BLOCK_ROWS).columns
            arrays = (label.to_numpy().astype(np.int32), place.value_lengths().to_numpy(), place.flatten().to_numpy(), value.flatten().to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in arrays], ["label", "size", "place", "value"])


def _unpacked(block: Row) -> tuple[np.ndarray, ...]:
    """The four arrays of a packed block; as such they are read again faster than as a row."""
    return tuple(np.frombuffer(block[c], np.float64 if c == "value" else np.int32) for c in ("label", "size", "place", "value"))


def _hinge_sums(blocks: Iterator[tuple[np.ndarray, ...]], weights: np.ndarray) -> Iterator[np.ndarray]:
    """The gradient of the summed hinge losses by fit, class and feature, followed by each class's summed loss."""
    fits, classes, width = weights.shape
    flat = weights.reshape(-1, width)
    gradient, loss = np.zeros(flat.shape), np.zeros(len(flat))
    for label, size, place, value in blocks:
        rows = np.zeros((len(label), width))
        rows[:, -1] = CONSTANT
        rows[np.repeat(np.arange(len(label)), size), place] = value
        side = np.where(label[:, None] == np.tile(np.arange(classes), fits), 1.0, -1.0)
        short = np.maximum(1.0 - side * (rows @ flat.T), 0.0)
        loss += short.sum(axis=0)
        gradient -= (side * (short > 0)).T @ rows
    yield np.column_stack([gradient, loss]).reshape(fits, classes, -1)


def minimize_together(functions: Callable[[dict[int, np.ndarray]], dict[int, tuple[float, np.ndarray]]], starts: list[np.ndarray],
                      max_iter: int, tol: float) -> list[np.ndarray]:
    """Minimize several convex functions side by side.

    ``functions`` gets the next point of each unfinished search by its number,
    and returns their values and gradients, so that one pass serves all.
    """
    searches = [_search(start, max_iter, tol) for start in starts]
    points, found = {i: next(search) for i, search in enumerate(searches)}, {}
    while points:
        answers, asked = functions(points), {}
        for i, answer in answers.items():
            try:
                asked[i] = searches[i].send(answer)
            except StopIteration as end:
                found[i] = end.value
        points = asked
    return [found[i] for i in range(len(starts))]


def _search(x: np.ndarray, max_iter: int, tol: float) -> Generator[np.ndarray, tuple[float, np.ndarray], np.ndarray]:
    """Minimize a convex function by limited-memory quasi-Newton steps: yields points, is sent their value and gradient.

    A weight doesn't change its sign within a step, which steadies the steps
    over the kinks of the hinge loss.  The search ends when the last values
    differ by at most ``tol`` of the first one, or the gradient is that small.
    """
    value, gradient = yield x
    first, values, memory = abs(value), [np.inf], []
    for iteration in range(max_iter):
        step = _direction(gradient, memory)
        step[step * gradient >= 0] = 0.0
        slope = step @ gradient
        side = np.where(x != 0, np.sign(x), np.sign(-gradient))
        length, shrink = (0.05 / np.linalg.norm(gradient), 0.1) if iteration == 0 else (1.0, 0.5)
        for _ in range(20):
            moved = x + length * step
            moved[np.sign(moved) != side] = 0.0
            new_value, new_gradient = yield moved
            new_slope = new_gradient @ step
            if new_value > value + 1e-4 * length * slope:
                length *= shrink
            elif new_slope < 0.9 * slope:
                length *= 2.1
            elif new_slope > -0.9 * slope:
                length *= shrink
            else:
                break
        else:
            if not memory:
                break
            memory = []
            continue
        memory = [(moved - x, new_gradient - gradient), *memory][:STEPS]
        x, value, gradient = moved, new_value, new_gradient
        values = [*values, value][-VALUES:]
        if max(values) - value <= tol * first or np.linalg.norm(gradient) <= max(tol * abs(value), 1e-8):
            break
    return x


def _direction(gradient: np.ndarray, memory: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The gradient times the inverse curvature that the remembered steps (newest first) suggest, downhill."""
    direction, shares = gradient.copy(), []
    for moved, change in memory:
        shares.append(moved @ direction / (moved @ change))
        direction -= shares[-1] * change
    if memory:
        moved, change = memory[0]
        direction *= (moved @ change) / (change @ change)
    for (moved, change), share in zip(reversed(memory), reversed(shares), strict=True):
        direction += (share - change @ direction / (moved @ change)) * moved
    return -direction


def fit_one_vs_rest(rows: DataFrame, classes: int, reg_param: float, max_iter: int, tol: float) -> LogisticRegressionModel:
    """Fit on ``features`` and ``label_idx`` (0 to ``classes`` - 1)."""
    return fit_penalties(rows, classes, [reg_param], max_iter, tol)[0]


def fit_penalties(rows: DataFrame, classes: int, reg_params: list[float], max_iter: int, tol: float) -> list[LogisticRegressionModel]:
    """A model for each of ``reg_params``, all fitted in the same passes over ``features`` and ``label_idx``.

    Features are scaled to unit deviation for the penalty.  Where none varies,
    a class's margin is its best constant: 1 for a class of over half of the rows,
    otherwise -1.
    """
    scaler = StandardScaler(inputCol="features", outputCol="scaled").fit(rows)
    spread = scaler.std.toArray()
    if not spread.any():
        sizes = {int(r["label_idx"]): r["count"] for r in rows.groupBy("label_idx").count().collect()}
        larger = [2 * sizes.get(c, 0) > sum(sizes.values()) for c in range(classes)]
        return [margin_model(np.zeros((classes, len(spread))), np.where(larger, 1.0, -1.0))] * len(reg_params)

    vector = F.unwrap_udt("features")
    places = F.coalesce(vector["indices"], F.sequence(F.lit(0), F.lit(len(spread) - 1)))
    blocks = rows.select("label_idx", places.alias("place"), vector["values"].alias("value")) \
        .mapInArrow(_packed, "label binary, size binary, place binary, value binary").rdd.map(_unpacked).persist(StorageLevel.MEMORY_AND_DISK)
    n = rows.count() * classes
    unit = np.append(np.divide(1.0, spread, out=np.zeros(len(spread)), where=spread > 0), 1.0)
    # Steps are taken in weights of even effect: each feature over its deviation among the rows of all classes' problems.
    mean = np.append(scaler.mean.toArray(), CONSTANT) * unit
    square = mean ** 2 + np.append(np.where(spread > 0, 1.0 - classes / n, 0.0), 0.0)
    deviation = np.sqrt(np.maximum(square / classes - (mean / classes) ** 2, 0.0) * n / (n - 1))
    even = np.divide(1.0, deviation, out=np.zeros(len(deviation)), where=deviation > 0)

    def losses(points: dict[int, np.ndarray]) -> dict[int, tuple[float, np.ndarray]]:
        weights = np.stack([point.reshape(classes, -1) for point in points.values()])
        scaled = weights * even * unit
        sums = blocks.mapPartitions(lambda part: _hinge_sums(part, scaled)).treeReduce(np.add)
        return {i: penalized(reg_params[i], *both) for i, both in zip(points, zip(weights, sums), strict=True)}

    def penalized(reg_param: float, weights: np.ndarray, sums: np.ndarray) -> tuple[float, np.ndarray]:
        # The loss is a mean over all classes' rows, so each class's penalty shrinks alike.
        penalty = reg_param / classes * weights * even ** 2
        gradient = sums[:, :-1] * even * unit / n + penalty
        return sums[:, -1].sum() / n + 0.5 * (weights * penalty).sum(), gradient.ravel()

    try:
        found = minimize_together(losses, [np.zeros(classes * len(unit))] * len(reg_params), max_iter, tol)
    finally:
        blocks.unpersist()
    fitted = [flat.reshape(classes, -1) * even * unit for flat in found]
    return [margin_model(weights[:, :-1], weights[:, -1] * CONSTANT) for weights in fitted]

"""The jointly fitted support vector machines against one machine for each class."""

import os

import numpy as np
from pyspark.ml.classification import LinearSVC, LogisticRegressionModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from presswire.ml.svm import _packed, fit_one_vs_rest, fit_penalties
from presswire.session import shared_dir


def _rows(spark, constant=False):
    rng = np.random.default_rng(3)
    centres = np.array([[4.0, 0.0, 0.0], [0.0, 5.0, 0.0], [0.0, 0.0, 3.0]])
    rows = [(Vectors.dense([1.0, 1.0, 1.0] if constant else centres[k] + rng.normal(0, 0.8, 3)), float(k))
            for k in (0, 1, 2, 2, 2, 2) for _ in range(15)]
    return spark.createDataFrame(rows, ["features", "label_idx"]).persist()


def test_joint_fit_decides_like_separate_fits(spark, tmp_path):
    rows = _rows(spark)
    joint = fit_one_vs_rest(rows, 3, reg_param=0.1, max_iter=50, tol=1e-3)
    points = np.array([r["features"].toArray() for r in rows.select("features").collect()])
    margins = points @ joint.coefficientMatrix.toArray().T + joint.interceptVector.toArray()
    for k in range(3):
        own = rows.select("features", (F.col("label_idx") == k).cast("double").alias("label"))
        alone = LinearSVC(regParam=0.1, maxIter=50, tol=1e-3).fit(own)
        separate = points @ alone.coefficients.toArray() + alone.intercept
        assert ((margins[:, k] > 0) == (separate > 0)).mean() >= 0.95
    joint.write().save(str(tmp_path / "model"))
    loaded = LogisticRegressionModel.load(str(tmp_path / "model"))
    assert loaded.transform(rows).filter("prediction = label_idx").count() >= 0.95 * rows.count()


def test_features_without_signal_leave_the_larger_class(spark):
    rows = _rows(spark, constant=True)
    model = fit_one_vs_rest(rows, 3, reg_param=0.1, max_iter=10, tol=1e-3)
    assert [r[0] for r in model.transform(rows).select("prediction").distinct().collect()] == [2.0]


def test_rows_are_not_copied_for_each_class(spark):
    folder = shared_dir(spark)
    size = lambda: sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(folder) for f in files)
    rows = _rows(spark)
    before = size()
    fit_one_vs_rest(rows, 3, reg_param=0.1, max_iter=5, tol=1e-3)
    assert size() == before
    packed = b"".join(bytes(r) for r in _packed_labels(rows))
    assert len(packed) == 4 * rows.count()


def _packed_labels(rows):
    v = F.unwrap_udt("features")
    parts = rows.select("label_idx", F.sequence(F.lit(0), F.lit(2)).alias("place"), v["values"].alias("value"))
    return [r["label"] for r in parts.mapInArrow(_packed, "label binary, size binary, place binary, value binary").collect()]


def test_penalties_fitted_together_share_their_passes(spark):
    rows = _rows(spark)
    jobs = lambda group: len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    alone = []
    for group, reg_params in (("one", [0.1]), ("other", [0.01]), ("both", [0.1, 0.01])):
        spark.sparkContext.setJobGroup(group, group)
        models = fit_penalties(rows, 3, reg_params, max_iter=20, tol=1e-3)
        if group != "both":
            alone += models
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    for own, shared in zip(alone, models, strict=True):
        assert np.allclose(own.coefficientMatrix.toArray(), shared.coefficientMatrix.toArray(), atol=1e-6)
    assert jobs("both") <= max(jobs("one"), jobs("other"))

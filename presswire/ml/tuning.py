"""Grid search by k-fold cross-validation, scored by weighted F1."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswire.ml.classifiers import fit_settings, hash_texts, stable_order
from presswire.operators.predictions import weighted_metrics


def evaluate(trained, rows: DataFrame) -> dict:
    """Accuracy and weighted precision, recall and F1 of a classifier on labelled texts."""
    preds = trained.predict(rows, keep=["label"]).withColumn("model", F.lit(trained.kind))
    m = weighted_metrics(preds).first()
    return m.asDict() if m else {"n": 0, "accuracy": None, "weighted_precision": None,
                                 "weighted_recall": None, "weighted_f1": None}


def weighted_f1(trained, rows: DataFrame) -> tuple[int, float]:
    """(rows scored, support-weighted F1) of hashed rows, in one aggregation of the confusion counts.

    MLlib's evaluator weighs each true class's F1 by its support; a class
    that is never predicted has precision 0, as ``weighted_metrics`` defines.
    """
    preds = trained.predict(rows, keep=["label"], hashed=True).select(F.col("label").cast("double").alias("label"), "prediction")
    preds = preds.persist()
    try:
        n = preds.count()
        if n == 0:
            return 0, 0.0
        f1 = MulticlassClassificationEvaluator(metricName="f1", labelCol="label",
                                               predictionCol="prediction").evaluate(preds)
        return n, f1
    finally:
        preds.unpersist()


def cross_validate(corpus: DataFrame, kind: str, grid: list[dict], num_folds: int = 3,
                   parallelism: int = 8) -> list[dict]:
    """Fit every grid setting on every k-1 folds and score the held-out fold.

    ``corpus`` holds article_id, cleaned_text, label and fold (rows with a
    null fold take no part).  Each setting is a dict with ``num_features``
    and classifier parameters.  The texts are hashed once, for all widths.  The
    settings of a width are fitted together, and widths and folds concurrently.
    """
    hashed = hash_texts(corpus.where(F.col("fold").isNotNull()), [setting["num_features"] for setting in grid], ["article_id", "label", "fold"])
    rows = stable_order(hashed).persist()

    by_width: dict[int, list[int]] = {}
    for i, setting in enumerate(grid):
        by_width.setdefault(setting["num_features"], []).append(i)

    def fit_and_score(task):
        width, fold = task
        train = rows.where(F.col("fold") != fold)
        test = rows.where(F.col("fold") == fold)
        params = [{k: v for k, v in grid[i].items() if k != "num_features"} for i in by_width[width]]
        n_train, scored = train.count(), {}
        for i, trained in zip(by_width[width], fit_settings(train, kind, width, params), strict=True):
            n_test, f1 = weighted_f1(trained, test)
            scored[i, fold] = {**grid[i], "fold": fold, "n_train": n_train, "n_test": n_test, "f1": f1}
        return scored

    # The widest take longest, so they start first.
    tasks = [(width, fold) for width in sorted(by_width, reverse=True) for fold in range(num_folds)]
    try:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            results = {place: result for scored in pool.map(fit_and_score, tasks) for place, result in scored.items()}
        return [results[place] for place in sorted(results)]
    finally:
        rows.unpersist()


def summarize(results: list[dict], keys: list[str], tie_break) -> list[dict]:
    """Mean F1 per setting, and ``chosen`` on the best one (``tie_break`` orders equals)."""
    by_setting: dict[tuple, list[float]] = {}
    for r in results:
        by_setting.setdefault(tuple(r[k] for k in keys), []).append(r["f1"] or 0.0)
    rows = [{**dict(zip(keys, k)), "mean_f1": sum(v) / len(v)} for k, v in by_setting.items()]
    best = min(rows, key=lambda r: (-r["mean_f1"], *tie_break(r)))
    for r in rows:
        r["chosen"] = r is best
    return rows

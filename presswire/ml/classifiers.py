"""Feature pipelines and the four section classifiers.

A pipeline tokenizes ``cleaned_text`` on whitespace, hashes words into
``num_features`` buckets (``HashingTF``), weights them by inverse document
frequency (``IDF``, minimum document frequency 3) and fits one classifier:

  naive_bayes          multinomial, smoothing 1.0
  logistic_regression  multinomial, L2, reg_param 0.1, 10 iterations
  random_forest        3 trees of depth at most 5, fixed seed
  linear_svm           one linear SVM per class against the rest

Classifiers are fitted on a dense label index (0..K-1 over the labels the
training rows hold) and predictions are mapped back to the original labels.
MLlib's naive Bayes numbers its classes by position, so a gap in the labels
would otherwise shift every prediction after it.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes, RandomForestClassifier
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswire.functions.text import WHITESPACE_RUN
from presswire.ml.svm import fit_penalties

KINDS = ("naive_bayes", "logistic_regression", "random_forest", "linear_svm")
FOREST_SEED = 42
MIN_DOC_FREQ = 3
# Column of the hashed word counts, and the pipeline stages that lead to it.
TF, TEXT_STAGES = "_tf", 2

DEFAULT_PARAMS = {
    "naive_bayes": {"smoothing": 1.0},
    "logistic_regression": {"reg_param": 0.1, "max_iter": 10},
    "random_forest": {"num_trees": 3, "max_depth": 5, "seed": FOREST_SEED},
    "linear_svm": {"reg_param": 0.1, "max_iter": 100, "tol": 1e-3},
}


def make_classifier(kind: str, params: dict | None = None):
    p = {**DEFAULT_PARAMS[kind], **(params or {})}
    common = {"featuresCol": "features", "labelCol": "label_idx"}
    if kind == "naive_bayes":
        return NaiveBayes(smoothing=p["smoothing"], modelType="multinomial", **common)
    if kind == "logistic_regression":
        return LogisticRegression(maxIter=p["max_iter"], regParam=p["reg_param"], elasticNetParam=0.0,
                                  family="multinomial", **common)
    if kind == "random_forest":
        return RandomForestClassifier(numTrees=p["num_trees"], maxDepth=p["max_depth"], seed=p["seed"], **common)
    raise ValueError(f"unknown classifier kind {kind!r}")


def text_stages(num_features: int = 1000, text_col: str = "cleaned_text") -> list:
    """The tokenizer and the feature hasher; neither learns anything."""
    return [RegexTokenizer(inputCol=text_col, outputCol="_words", pattern=WHITESPACE_RUN, gaps=True, minTokenLength=1, toLowercase=True),
            HashingTF(inputCol="_words", outputCol=TF, numFeatures=num_features)]


def hash_texts(df: DataFrame, widths: Iterable[int], keep: list[str]) -> DataFrame:
    """``keep`` and, for each width, the hashed word counts of ``cleaned_text``, in one pass over the texts.

    Fits that differ in width, folds or classifier share this table.
    """
    counted = df
    for place, width in enumerate(sorted(set(widths))):
        tokenizer, hasher = text_stages(width)
        counted = hasher.setOutputCol(tf_col(width)).transform(tokenizer.transform(counted) if place == 0 else counted)
    return counted.select(*keep, *[tf_col(width) for width in sorted(set(widths))])


def tf_col(width: int) -> str:
    return f"{TF}_{width}"


@dataclass
class TrainedClassifier:
    """A fitted pipeline and the original label of each class index."""

    kind: str
    model: PipelineModel
    labels: list[int]
    num_features: int = 1000
    params: dict = field(default_factory=dict)

    def predict(self, df: DataFrame, keep: list[str] | None = None, hashed: bool = False) -> DataFrame:
        """Add ``prediction`` (original label, double) and ``probability`` (array, class-index order).

        ``hashed`` rows come from ``hash_texts`` and skip the text stages.
        """
        model = PipelineModel(self.model.stages[TEXT_STAGES:]) if hashed else self.model
        scored = model.transform(df.withColumn(TF, F.col(tf_col(self.num_features))) if hashed else df)
        label_of = F.array(*[F.lit(float(x)) for x in self.labels])
        prediction = F.element_at(label_of, F.col("prediction").cast("int") + 1)
        has_prob = "probability" in scored.columns and self.kind != "linear_svm"
        probability = vector_to_array("probability") if has_prob else F.lit(None).cast("array<double>")
        cols = keep if keep is not None else [c for c in df.columns]
        return scored.select(*cols, prediction.alias("prediction"), probability.alias("probability"))


def class_labels(df: DataFrame, label_col: str = "label") -> list[int]:
    return sorted(int(r[0]) for r in df.select(label_col).distinct().collect() if r[0] is not None)


def with_label_index(df: DataFrame, labels: list[int], label_col: str = "label") -> DataFrame:
    if labels == list(range(len(labels))):
        return df.withColumn("label_idx", F.col(label_col).cast("double"))
    positions = F.array(*[F.lit(x) for x in labels])
    return df.withColumn("label_idx", (F.array_position(positions, F.col(label_col).cast("bigint")) - 1)
                         .cast("double"))


# Rows per training partition: iterative solvers run one Spark job per
# iteration, so tiny partitions only add scheduling overhead.
ROWS_PER_PARTITION = 50_000
# A single fit of the support vector machines computes so much for each row that
# smaller partitions pay: they keep more cores busy.  The fits of a grid search
# run side by side and fill the cores with the larger ones.
SVM_ROWS_PER_PARTITION = 10_000


def stable_order(df: DataFrame, key: str = "article_id", partitions: int | None = None, kind: str | None = None) -> DataFrame:
    """Deterministic partitioning and row order, so seeded fits repeat exactly.

    The partition count depends on the rows and the ``kind`` of classifier
    alone, so a fit is the same on any cluster.
    """
    if partitions is None:
        rows = df.count()
        partitions = max(1, -(-rows // (SVM_ROWS_PER_PARTITION if kind == "linear_svm" else ROWS_PER_PARTITION)))
    return df.repartition(partitions, key).sortWithinPartitions(key)


def fit_hashed(train: DataFrame, kind: str, num_features: int = 1000, params: dict | None = None,
               weighting: str = "tfidf") -> TrainedClassifier:
    """Fit one classifier on rows of ``hash_texts`` that keep ``label``."""
    return fit_settings(train, kind, num_features, [params or {}], weighting)[0]


def fit_settings(train: DataFrame, kind: str, num_features: int, settings: list[dict], weighting: str = "tfidf") -> list[TrainedClassifier]:
    """Fit a classifier for each of ``settings`` on the same weighted features; see ``fit_hashed``."""
    labels = class_labels(train)
    rows = with_label_index(train.select(F.col(tf_col(num_features)).alias(TF), "label"), labels)
    if weighting == "tfidf":
        weights = IDF(inputCol=TF, outputCol="features", minDocFreq=MIN_DOC_FREQ).fit(rows)
    else:
        weights = VectorAssembler(inputCols=[TF], outputCol="features")
    ready = weights.transform(rows).select("features", "label_idx")
    settings = [{**DEFAULT_PARAMS[kind], **params} for params in settings]
    if kind == "linear_svm":
        fitted = _fit_svms(ready, len(labels), settings)
    else:
        # The solver reads its input once per iteration.
        ready.persist()
        try:
            fitted = [make_classifier(kind, params).fit(ready) for params in settings]
        finally:
            ready.unpersist()
    return [TrainedClassifier(kind, PipelineModel([*text_stages(num_features), weights, classifier]), labels, num_features, params)
            for classifier, params in zip(fitted, settings, strict=True)]


def _fit_svms(ready: DataFrame, classes: int, settings: list[dict]) -> list:
    """One SVM for each of ``settings``; those that differ in ``reg_param`` alone are fitted together."""
    fitted, limits = {}, [(params["max_iter"], params["tol"]) for params in settings]
    for limit in dict.fromkeys(limits):
        places = [i for i, own in enumerate(limits) if own == limit]
        fitted |= zip(places, fit_penalties(ready, classes, [settings[i]["reg_param"] for i in places], *limit), strict=True)
    return [fitted[i] for i in range(len(settings))]


def fit_classifier(train: DataFrame, kind: str, num_features: int = 1000, params: dict | None = None,
                   weighting: str = "tfidf", key: str = "article_id") -> TrainedClassifier:
    """Fit one pipeline on rows with ``cleaned_text`` and ``label``."""
    rows = stable_order(hash_texts(train, [num_features], [key, "label"]), key, kind=kind).persist()
    try:
        return fit_hashed(rows, kind, num_features, params, weighting)
    finally:
        rows.unpersist()

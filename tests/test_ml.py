"""Classifier jobs: laws of their results, and checks against brute force."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from presswire.ml import classifiers as C
from presswire.ml.folds import stratified_folds
from presswire.plans import training


def _largest_share(rows):
    counts = {}
    for r in rows:
        counts[r["label"]] = counts.get(r["label"], 0) + 1
    return max(counts.values()) / len(rows)


def test_evaluate_on_later_articles(spark, sf001):
    rows = training.evaluate_on_later_articles(spark, sf001).collect()
    n = sum(r["n"] for r in rows)
    correct = sum(r["correct"] for r in rows)
    corpus, dictionary = training.training_corpus(spark, sf001)
    expected = training.evaluation_rows(spark, sf001, dictionary).count()
    assert n == expected
    assert all(r["accuracy"] == pytest.approx(r["correct"] / r["n"]) for r in rows)
    if corpus.count() >= 300:
        assert correct / n >= 0.5
        assert correct / n > max(r["n"] for r in rows) / n


@pytest.mark.parametrize("job", ["train_logistic_regression", "train_random_forest"])
def test_probabilistic_models(spark, sf001, job):
    rows = getattr(training, job)(spark, sf001).collect()
    assert rows
    for r in rows:
        assert sum(r["probability"]) == pytest.approx(1.0, abs=1e-9)
        assert all(0.0 <= p <= 1.0 for p in r["probability"])
        assert r["prediction"] == float(max(range(len(r["probability"])), key=lambda i: (r["probability"][i], -i)))
    accuracy = sum(r["label"] == r["prediction"] for r in rows) / len(rows)
    assert accuracy > _largest_share(rows)


def test_random_forest_repeats_with_its_seed(spark, sf001):
    first = {r["article_id"]: r["probability"] for r in training.train_random_forest(spark, sf001).collect()}
    second = {r["article_id"]: r["probability"] for r in training.train_random_forest(spark, sf001).collect()}
    assert first == second


def test_naive_bayes_parameters_match_mllib(spark, sf001):
    params = training.naive_bayes_parameters(spark, sf001).collect()
    corpus, _ = training.training_corpus(spark, sf001, english=False)
    trained = C.fit_classifier(corpus, "naive_bayes", 1000)
    nb = trained.model.stages[-1]
    pi, theta = nb.pi.toArray(), nb.theta.toArray()
    for r in params:
        i = trained.labels.index(r["label"])
        assert r["log_prior"] == pytest.approx(pi[i], rel=1e-9)
        assert r["log_likelihood"] == pytest.approx(theta[i][r["bucket"]], rel=1e-9)
    assert len(params) == 1000 * len(trained.labels)


def test_naive_bayes_predict_equals_closed_form(spark, sf001):
    preds = {r["article_id"]: r for r in training.naive_bayes_predict(spark, sf001).collect()}
    params = training.naive_bayes_parameters(spark, sf001).collect()
    prior, like = {}, {}
    for r in params:
        prior[r["label"]] = r["log_prior"]
        like[(r["label"], r["bucket"])] = r["log_likelihood"]
    labels = sorted(prior)
    idf = {r["bucket"]: r["idf"] for r in training.idf_weights(spark, sf001).collect()}
    corpus, dictionary = training.training_corpus(spark, sf001, english=False)
    test = training.evaluation_rows(spark, sf001, dictionary, english=False)
    from presswire.operators.features import hashed_term_frequency
    from presswire.functions.text import tokenize_words
    counts = hashed_term_frequency(test.withColumn("words", tokenize_words(F.col("cleaned_text"))), 1000).collect()
    weights = {}
    for r in counts:
        weights.setdefault(r["article_id"], {})[r["bucket"]] = r["count"] * idf[r["bucket"]]
    for article_id, row in list(preds.items())[:60]:
        w = weights.get(article_id, {})
        scores = [prior[c] + sum(v * like[(c, b)] for b, v in w.items()) for c in labels]
        top = max(scores)
        probs = [math.exp(s - top) for s in scores]
        total = sum(probs)
        assert row["probability"] == pytest.approx([p / total for p in probs], rel=1e-6, abs=1e-12)
        assert row["prediction"] == float(labels[scores.index(top)])


def test_holdout_evaluation(spark, sf001):
    r = training.holdout_evaluation(spark, sf001).first()
    corpus = training.prepare_training_corpus(spark, sf001)
    assert r["n_train"] + r["n_test"] == corpus.count()
    assert 0.0 <= r["accuracy"] <= 1.0 and 0.0 <= r["weighted_f1"] <= 1.0


def test_stratified_folds_balance_and_repeat(spark, sf001):
    folds = training.stratified_folds(spark, sf001).collect()
    again = {r["article_id"]: r["fold"] for r in training.stratified_folds(spark, sf001).collect()}
    assert {r["article_id"]: r["fold"] for r in folds} == again
    per_label = {}
    for r in folds:
        per_label.setdefault(r["label"], []).append(r["fold"])
    for label, fs in per_label.items():
        if len(fs) == 1:
            assert fs == [None]
        else:
            sizes = [fs.count(k) for k in range(3)]
            assert max(sizes) - min(sizes) <= 1


def test_folds_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(f"a{i}", i % 4 if i < 90 else 9) for i in range(91)], "article_id string, label bigint")
    one = {r["article_id"]: r["fold"] for r in stratified_folds(df.coalesce(1)).collect()}
    many = {r["article_id"]: r["fold"] for r in stratified_folds(df.repartition(7)).collect()}
    assert one == many and one["a90"] is None


def test_tune_classifier(spark, sf001):
    rows = training.tune_classifier(spark, sf001).collect()
    assert len(rows) == 9
    corpus_rows = training.prepare_training_corpus(spark, sf001).count()
    for n in (10, 100, 1000):
        sel = [r for r in rows if r["num_features"] == n]
        assert sum(r["n_test"] for r in sel) <= corpus_rows
        assert all(0.0 <= r["f1"] <= 1.0 for r in sel)


def test_label_gaps_map_back(spark):
    rows = [(f"a{i}", ("goal match" if i % 2 else "vote party"), 5 if i % 2 else 2) for i in range(40)]
    df = spark.createDataFrame(rows, "article_id string, cleaned_text string, label bigint")
    trained = C.fit_classifier(df, "naive_bayes", 100)
    assert trained.labels == [2, 5]
    got = {r["cleaned_text"]: r["prediction"] for r in trained.predict(df, keep=["cleaned_text"]).collect()}
    assert got == {"goal match": 5.0, "vote party": 2.0}

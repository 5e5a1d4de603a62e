"""Metric definitions on small predictions built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from presswire.operators import predictions as P

PAIRS = [(0, 0.0), (0, 1.0), (1, 1.0), (1, 1.0), (2, 0.0)]


def preds(spark, pairs, model="m"):
    base = dt.datetime(2018, 11, 5)
    rows = [(model, 0, i, base + dt.timedelta(hours=i), label, pred) for i, (label, pred) in enumerate(pairs)]
    return spark.createDataFrame(rows, "model string, partition int, offset bigint, msg_time timestamp, "
                                       "label bigint, prediction double")


def test_weighted_metrics_example(spark):
    m = P.weighted_metrics(preds(spark, PAIRS)).first()
    assert m["n"] == 5
    assert m["accuracy"] == pytest.approx(0.6)
    assert m["weighted_precision"] == pytest.approx(0.466667, abs=1e-6)
    assert m["weighted_recall"] == pytest.approx(0.6)
    assert m["weighted_f1"] == pytest.approx(0.52)


def test_class_never_predicted_has_zero_precision(spark):
    report = {r["label"]: r for r in P.classification_report(preds(spark, PAIRS)).collect()}
    assert report[2]["support"] == 1 and report[2]["precision"] == 0.0 and report[2]["recall"] == 0.0


def test_running_accuracy_counts_unscored_in_received(spark):
    df = preds(spark, [(1, 1.0), (2, None), (3, 4.0), (5, 5.0)])
    rows = sorted(P.running_accuracy(df).collect(), key=lambda r: r["seq"])
    assert [r["accuracy"] for r in rows] == pytest.approx([1, 1, 0.5, 2 / 3])
    assert [r["accuracy_received"] for r in rows] == pytest.approx([1, 0.5, 1 / 3, 0.5])


def test_running_accuracy_crosses_chunks(spark):
    df = preds(spark, [(i % 3, float(i % 2)) for i in range(50)])
    small = {(r["offset"]): r["correct"] for r in P.running_accuracy(df, chunk_seconds=7200).collect()}
    whole = {(r["offset"]): r["correct"] for r in P.running_accuracy(df, chunk_seconds=10 ** 9).collect()}
    assert small == whole


def test_roc_auc_matches_pairwise_count(spark):
    rows = [("m", 0, i, dt.datetime(2018, 11, 5), label, 0.0, [p, 1 - p]) for i, (label, p) in
            enumerate([(0, 0.9), (0, 0.4), (1, 0.4), (1, 0.1), (0, 0.4), (1, 0.0)])]
    df = spark.createDataFrame(rows, "model string, partition int, offset bigint, msg_time timestamp, label bigint, "
                                     "prediction double, probability array<double>")
    got = {r["label"]: r["auc"] for r in P.roc_auc_one_vs_rest(df).collect()}
    pos = [0.9, 0.4, 0.4]
    neg = [0.4, 0.1, 0.0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert got[0] == pytest.approx(wins / 9)
    assert got[1] == pytest.approx(wins / 9)


def test_dedupe_prediction_log_keeps_last_write(spark):
    t = dt.datetime(2018, 11, 5)
    rows = [(1, "m", 0, 7, t, t, 1, 1.0, None), (2, "m", 0, 7, t, t + dt.timedelta(1), 1, 2.0, None),
            (3, "m", 0, 7, t, t + dt.timedelta(1), 1, 3.0, None)]
    df = spark.createDataFrame(rows, "log_id bigint, model string, partition int, offset bigint, msg_time timestamp, "
                                     "indexed_at timestamp, label bigint, prediction double, probability array<double>")
    out = P.dedupe_prediction_log(df).collect()
    assert len(out) == 1 and out[0]["log_id"] == 3 and out[0]["n_writes"] == 3
    again = P.dedupe_prediction_log(P.dedupe_prediction_log(df).drop("n_writes")).first()
    assert again["log_id"] == 3 and again["n_writes"] == 1


def test_flag_correct_nulls(spark):
    df = preds(spark, [(1, 1.0), (None, 2.0), (3, None), (4, 5.0)])
    got = [r["score"] for r in P.flag_correct(df).orderBy("offset").collect()]
    assert got == [1.0, None, None, 0.0]
    assert F is not None


def test_scoring_lag_percentiles_are_close_ranks(spark, sf001):
    from presswire.plans import predictions as plans
    rows = plans.deduped(spark, sf001).collect()
    lags = {}
    for r in rows:
        key = (r["model"], r["msg_time"].date())
        lags.setdefault(key, []).append((r["indexed_at"] - r["msg_time"]).total_seconds())
    for r in plans.scoring_lag(spark, sf001).collect():
        values = sorted(lags[(r["model"], r["day"])])
        n = len(values)
        assert r["n"] == n and r["max_lag"] == pytest.approx(values[-1])
        for q, v in ((0.5, r["p50_lag"]), (0.9, r["p90_lag"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == pytest.approx(v)]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1

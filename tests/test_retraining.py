"""Models from daily sums against separate fits, and the laws of the retraining, collecting and replay jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from presswire.ml import classifiers
from presswire.ml.daily_bayes import daily_statistics, model_of
from presswire.plans import training


def test_a_sum_of_days_predicts_as_a_fit_of_its_own(spark, sf001):
    with training.training_data(spark, sf001) as data:
        days = data.corpus.withColumn("day", F.to_date("published_at"))
        rows = classifiers.hash_texts(days, [1000], ["article_id", "day", "section"]).persist()
        known = daily_statistics(rows, 1000)
        for start, end in ((dt.date(2018, 10, 3), dt.date(2018, 11, 4)), (dt.date(2018, 10, 12), dt.date(2018, 10, 25))):
            inside = days.where((F.col("day") >= start) & (F.col("day") < end))
            fitted = classifiers.fit_classifier(inside, "naive_bayes", 1000)
            names = {r.label: r.section for r in data.dictionary.collect()}
            expected = {r.article_id: names[int(r.prediction)] for r in fitted.predict(days, keep=["article_id"]).collect()}
            model, sections, n = model_of(known, start, end)
            got = model.transform(rows.withColumnRenamed(classifiers.tf_col(1000), "features")).select("article_id", "prediction").collect()
            assert n == inside.count() and {r.article_id: sections[int(r.prediction)] for r in got} == expected


def test_retraining_report_keeps_its_laws(spark, sf001):
    rows = training.weekly_retraining_evaluation(spark, sf001).orderBy("week_start").collect()
    assert rows[0].accuracy_fixed == rows[0].accuracy_retrained and rows[0].week_start == dt.date(2018, 11, 4)
    for r in rows:
        assert r.accuracy_fixed <= 1 - r.unseen_fixed / r.n_test + 1e-12 and r.accuracy_retrained <= 1 - r.unseen_retrained / r.n_test + 1e-12
    assert sum(r.accuracy_retrained * r.n_test for r in rows) > 0.5 * sum(r.n_test for r in rows)


def test_replay_counts_gains_and_losses(spark, sf001):
    rows = training.replay_with_new_model(spark, sf001).collect()
    assert rows and all(r.new_correct == r.old_correct + r.gained - r.lost and r.lost <= r.old_correct <= r.n for r in rows)
    assert sum(r.new_correct for r in rows) > sum(r.n for r in rows) / 2

"""Physical plans: cleaning stays in the JVM, lookups broadcast, scans read only what they need."""

from __future__ import annotations

from presswire.plans import articles, predictions


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_runs_without_python(spark, sf001):
    text = plan_text(articles.preprocess_text(spark, sf001)) + plan_text(articles.filter_english_articles(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_label_lookup_is_a_broadcast_join(spark, sf001):
    assert "BroadcastHashJoin" in plan_text(articles.attach_section_labels(spark, sf001))


def test_page_scan_prunes_nested_fields(spark, sf001):
    df = articles.dedupe_articles(spark, sf001)
    explained = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    scan = [line for line in explained.splitlines() if "ReadSchema" in line][0]
    for unused in ("from_date", "to_date", "page_number", "currentPage", "pageSize", "status"):
        assert unused not in scan


def test_prediction_dedupe_pre_aggregates(spark, sf001):
    text = plan_text(predictions.dedupe_prediction_log(spark, sf001))
    assert "Partial" in text or "partial" in text


def test_newest_articles_are_found_without_reading_bodies(spark, sf001):
    df = articles.latest_articles(spark, sf001)
    explained = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    scan = [line for line in explained.splitlines() if "ReadSchema" in line][0]
    assert "headline" in scan and "bodyText" not in scan

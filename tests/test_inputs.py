"""Jobs read the rows and columns that their results need, and no others."""

from __future__ import annotations

import contextlib
import io

import pytest

from presswire.functions.records import decode_record
from presswire.operators.predictions import rising_sections
from presswire.plans import articles, predictions, terms


def plan(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    return text.getvalue()


@pytest.mark.parametrize("job", [articles.count_articles, articles.random_split, articles.split_by_date,
                                 articles.filter_date_range, articles.attach_section_labels])
def test_article_index_jobs_do_not_read_texts(spark, sf001, job):
    assert "bodyText" not in plan(job(spark, sf001))


def test_accuracy_does_not_read_probabilities(spark, sf001):
    assert "probability" not in plan(predictions.accuracy_by_model(spark, sf001))


def test_label_followed_by_a_line_feed_is_refused(spark):
    rows = spark.createDataFrame([(b"12\n||x",), (b"12||x",)], "value binary")
    errors = [r[0] for r in rows.select(decode_record(rows["value"])["error"]).collect()]
    assert errors == ["bad_label", None]


def test_rising_sections_skips_days_without_a_scored_message(spark):
    rows = spark.sql("""SELECT 'm' AS model, CAST(d AS timestamp) AS msg_time, CAST(p AS double) AS prediction
                        FROM VALUES ('2018-11-05 10:00:00', 1), ('2018-11-06 10:00:00', NULL) AS t(d, p)""")
    assert [str(r["day"]) for r in rising_sections(rows).collect()] == ["2018-11-05"]


def test_terms_count_articles_without_a_section(spark, odd):
    tokens = articles.tokenize_words(spark, odd).select("article_id").distinct()
    counted = terms.hashed_term_frequency(spark, odd).select("article_id").distinct()
    assert counted.join(tokens, "article_id", "left_anti").isEmpty()
    filled = articles.tokenize_words(spark, odd).where("size(words) > 0").select("article_id").distinct()
    assert filled.join(counted, "article_id", "left_anti").isEmpty()

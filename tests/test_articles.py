"""Article jobs without a fixed SQL statement: splits, quantiles, language mix, page checks."""

from __future__ import annotations

import math

import pytest

from presswire.operators import articles as A
from presswire.plans import articles


def test_random_split_is_partition_independent(spark, sf001):
    arts = articles.current_articles(spark, sf001)
    one = {r["article_id"]: r["part"] for r in A.random_split(arts.coalesce(1)).collect()}
    many = {r["article_id"]: r["part"] for r in A.random_split(arts.repartition(9)).collect()}
    assert one == many
    half = {r["article_id"]: r["part"] for r in A.random_split(arts.sample(0.5, seed=3)).collect()}
    assert all(one[k] == v for k, v in half.items())
    n = len(one)
    train = sum(v == "train" for v in one.values())
    assert abs(train - 0.9 * n) <= 3 * math.sqrt(0.09 * n) + 1


def test_overlapping_ranges_are_refused(spark, sf001):
    with pytest.raises(ValueError):
        articles.split_by_date(spark, sf001, ("2018-10-03", "2018-11-05"), ("2018-11-04", "2018-12-31"))


def test_length_quantiles_rank_error(spark, sf001):
    from presswire.functions.text import word_count
    from pyspark.sql import functions as F
    arts = articles.current_articles(spark, sf001).where("section is not null and body is not null")
    lengths = {}
    for r in arts.select("section", word_count(F.col("body")).alias("n")).collect():
        lengths.setdefault(r["section"], []).append(r["n"])
    for r in articles.article_length_quantiles(spark, sf001).collect():
        values = sorted(lengths[r["section"]])
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1


def test_language_mix_sums_to_section_counts(spark, sf001):
    mix = articles.language_mix(spark, sf001).collect()
    arts = articles.current_articles(spark, sf001).where("section is not null and headline is not null and "
                                                         "body is not null")
    counts = {r["section"]: r["count"] for r in arts.groupBy("section").count().collect()}
    per_section = {}
    for r in mix:
        per_section[r["section"]] = per_section.get(r["section"], 0) + r["n"]
    assert per_section == counts


def test_page_consistency_flags_repeats(spark, odd):
    import duckdb
    rows = {r["page_id"]: r for r in articles.page_consistency_report(spark, odd).collect()}
    pages = duckdb.sql(f"select page_id, fetched_at, from_date, to_date, page_number, response.results::VARCHAR r, "
                       f"response.status s from '{odd}/news_pages.parquet'").fetchall()
    for page_id, fetched_at, f, t, p, res, status in pages:
        earlier = [q for q in pages if (q[2], q[3], q[4], q[5]) == (f, t, p, res) and (q[1], q[0]) < (fetched_at, page_id)]
        assert ("repeat" in rows[page_id]["issues"]) == bool(earlier)
        assert ("status_not_ok" in rows[page_id]["issues"]) == (status != "ok")
        assert rows[page_id]["issues"] == sorted(set(rows[page_id]["issues"]))


def test_filter_english_articles_keeps_english(spark, sf001):
    kept = articles.filter_english_articles(spark, sf001).count()
    total = articles.current_articles(spark, sf001).where("headline is not null and body is not null").count()
    assert 0 < kept <= total


def test_fold_and_clean_jobs_keep_one_row_per_article(spark, sf001):
    n = articles.current_articles(spark, sf001).count()
    assert articles.fold_to_ascii(spark, sf001).count() == n
    cleaned = articles.preprocess_text(spark, sf001).collect()
    for r in cleaned:
        text = r["cleaned_text"]
        assert text == " ".join(text.split(" ")) and "  " not in text and text == text.strip()
        assert not any(c.isdigit() and c.isascii() for c in text)

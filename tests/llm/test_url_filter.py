"""Which pages are kept out by their urls, for sites and lists of all kinds."""

from __future__ import annotations

from presswire.llm import url_filter


def judged(spark, urls, **lists):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    return [(r.rule, r.verdict) for r in url_filter.judge_urls(pages, **lists).orderBy("page_id").collect()]


def test_unwanted_sites_are_known_by_their_names(spark):
    urls = ["https://www.royalcasino.co.uk/a", "http://poker.example.info", "http://cdn.ads.example.io/x", "http://alphabet.example.io/", "http://sussex.example.io/"]
    assert [verdict for _, verdict in judged(spark, urls)] == ["block"] * 3 + ["allow"] * 2


def test_listed_paths_of_any_length_are_looked_up(spark):
    urls = ["http://a.example.com/forum/1", "http://example.com/for", "http://example.org/forum/very/long/x"]
    lists = {"blocked": ["example.com/forum/", "example.org/"], "allowed": ["example.org/forum/very/"], "unwanted": []}
    assert judged(spark, urls, **lists) == [("example.com/forum/", "block"), (None, "allow"), ("example.org/forum/very/", "allow")]


def test_repeated_rows_stay_with_lists_of_any_length(spark, monkeypatch):
    pages = spark.createDataFrame([(1, "http://b.net/")] * 3 + [(2, None)] * 2, "page_id int, url string")
    short = sorted(map(str, url_filter.judge_urls(pages).collect()))
    monkeypatch.setattr(url_filter, "MAX_LISTED", 0)
    assert len(short) == 5 and sorted(map(str, url_filter.judge_urls(pages).collect())) == short

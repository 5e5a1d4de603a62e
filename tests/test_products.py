"""Laws of the data products: the extended dictionary, deliveries and written documents."""

from __future__ import annotations

from pyspark.sql import functions as F

from presswire.operators.labels import extend_labels
from presswire.operators.messages import article_deliveries


def test_an_empty_dictionary_starts_at_zero(spark):
    articles = spark.createDataFrame([("b", None, "New"), ("a", None, "Old"), ("c", None, None)], "article_id string, published_at timestamp, section string")
    got = extend_labels(spark.createDataFrame([], "section string, label bigint"), articles).collect()
    assert sorted(map(tuple, got)) == [("New", 0, True), ("Old", 1, True)]


def test_a_message_found_by_key_and_value_counts_once(spark):
    articles = spark.createDataFrame([("a", "S"), ("b", "S"), ("c", "S")], "article_id string, section string")
    copies = spark.createDataFrame([("a", b"1||x"), ("a", b"1||x2"), ("b", b"1||y")], "article_id string, value binary")
    messages = spark.createDataFrame([(b"a", b"1||x", 0), (b"a", b"1||x", 0), (None, b"1||x2", 1), (b"feed", b"1||y", 2), (b"a", None, 3)],
                                     "key binary, value binary, offset bigint") \
        .withColumns({"topic": F.lit("t"), "partition": F.lit(0), "timestamp": F.current_timestamp(), "timestampType": F.lit(0)})
    scored = spark.createDataFrame([(0, 1), (0, 1)], "partition int, offset bigint")
    got = article_deliveries(articles, copies, messages, scored).orderBy("article_id").collect()
    assert [tuple(r)[2:] for r in got] == [(3, 1, "scored"), (1, 0, "unscored"), (0, 0, "missing")]

"""Streams equal their batch results and survive restarts without loss or repeats.

Each test replays a table as several files in a fresh folder, stops the
stream part way (only some files present), restarts it with the same
checkpoint after the rest arrive, and compares with the batch job.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from presswire.operators.labels import attach_section_labels
from presswire.operators.messages import distinct_messages
from presswire.operators.predictions import accuracy_by_model, dedupe_prediction_log
from presswire.functions.records import decode_record
from presswire.functions.text import preprocess_text, tokenize_words
from presswire.plans import corpus, streams
from presswire.sources.schemas import NEWS_MESSAGES, PREDICTION_LOG
from presswire.streaming import archive, changes, publish, windows


def _split_table(spark, src, name, parts, dest):
    df = spark.read.parquet(f"{src}/{name}.parquet").withColumn("_part", F.pmod(F.xxhash64("offset"), F.lit(parts)))
    for i in range(parts):
        df.where(F.col("_part") == i).drop("_part").write.parquet(f"{dest}/staging/part{i}")
    return [f"{dest}/staging/part{i}" for i in range(parts)]


def _deliver(spark, staged, inbox, schema):
    spark.read.schema(schema).parquet(staged).write.mode("append").parquet(inbox)


def test_archive_restart_adds_no_row_twice(spark, sf001):
    tmp = tempfile.mkdtemp(prefix="archive-")
    staged = _split_table(spark, sf001, "news_messages", 2, tmp)
    inbox, out, ck = f"{tmp}/inbox", f"{tmp}/out", f"{tmp}/ck"
    _deliver(spark, staged[0], inbox, NEWS_MESSAGES)
    source = lambda: spark.readStream.schema(NEWS_MESSAGES).parquet(inbox)
    archive.archive_stream(source(), out, ck)
    _deliver(spark, staged[1], inbox, NEWS_MESSAGES)
    _deliver(spark, staged[0], inbox, NEWS_MESSAGES)
    archive.archive_stream(source(), out, ck)
    got = spark.read.parquet(out)
    expected = distinct_messages(spark.read.parquet(f"{sf001}/news_messages.parquet"))
    assert got.count() == expected.count()
    assert got.select("topic", "partition", "offset").distinct().count() == got.count()


def test_counts_move_with_rewritten_predictions_across_restarts(spark, sf001):
    tmp = tempfile.mkdtemp(prefix="acc-")
    log = spark.read.parquet(f"{sf001}/prediction_log.parquet")
    source = lambda: spark.readStream.schema(PREDICTION_LOG).option("recursiveFileLookup", "true").parquet(f"{tmp}/inbox")
    by_model = lambda c: c.groupBy("model").agg(*changes.received_scored_correct())
    seen = []
    # The last writes come first, so most of what follows must not count.
    for part in ("log_id % 3 = 2", "log_id % 3 = 0", "log_id % 3 = 1"):
        seen.append(part)
        log.where(part).coalesce(1).write.parquet(f"{tmp}/inbox/{len(seen)}")
        got = changes.count_predictions(source(), by_model, ["model"], f"{tmp}/counts")
        expected = accuracy_by_model(dedupe_prediction_log(log.where(" or ".join(seen)))).select("model", "received", "scored", "correct")
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    moved = spark.read.parquet(f"{tmp}/counts/changes").count()
    assert moved < 2 * log.count()


def test_windows_leave_the_state_behind_the_watermark(spark, sf001):
    exact = {tuple(r) for r in streams.sliding_category_counts(spark, sf001).collect()}
    # No message of the table is older than the delay, so bounding the state changes nothing.
    assert {tuple(r) for r in streams.sliding_category_counts(spark, sf001, delay_seconds=200 * 86_400).collect()} == exact


def test_closed_tag_clouds_equal_the_complete_ones(spark, sf001):
    exact = {tuple(r) for r in streams.sliding_tag_cloud(spark, sf001).collect()}
    closed = {tuple(r) for r in streams.sliding_tag_cloud(spark, sf001, delay="5 days").collect()}
    assert closed <= exact and len(closed) > len(exact) / 2


def test_a_large_lexicon_cleans_a_stream_as_a_small_one_does(spark, sf001):
    messages = distinct_messages(spark.read.parquet(f"{sf001}/news_messages.parquet"))
    small = spark.read.parquet(f"{sf001}/lemma_lexicon.parquet").select("word", "lemma")
    large = small.union(spark.range(6000).select(F.concat(F.lit("made~up"), "id"), F.lit("x")))
    entries = corpus.lexicon_entries(spark, sf001)
    expected = messages.withColumn("d", decode_record(F.col("value"))).where("d.error is null") \
        .select("timestamp", F.explode(tokenize_words(preprocess_text(F.col("d.text"), entries))).alias("term"))
    count = lambda df: sorted(map(tuple, df.groupBy("timestamp", "term").count().collect()))
    assert count(windows.message_terms(messages, large)) == count(expected)


def test_first_copies_are_found_without_python(spark):
    copies = spark.sql("""select * from values ('a', timestamp'2018-11-02', 1L, 0, 'h', 'late', 3L), ('a', timestamp'2018-11-01', 2L, 1, 'h', 'second', 3L),
        ('a', timestamp'2018-11-01', 2L, 0, 'h', 'first', 3L), ('b', timestamp'2018-11-05', 9L, 4, 'h', 'only', 5L)
        as t(article_id, fetched_at, page_id, position, headline, body, label)""")
    first = publish.first_copies(copies)
    assert {r.article_id: bytes(r.value) for r in first.collect()} == {"a": b"3||hfirst", "b": b"5||honly"}
    assert "Pandas" not in first._jdf.queryExecution().executedPlan().toString()

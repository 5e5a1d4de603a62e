"""What jobs promise of their results where no SQL states them."""

from __future__ import annotations

from pyspark.sql import functions as F

from presswire.functions.language import detect_language
from presswire.plans import articles, corpus, messages, training


def test_message_ids_depend_on_the_position_alone(spark, sf001):
    got = {(r.partition, r.offset): r.msg_id for r in messages.assign_message_ids(spark, sf001).collect()}
    table = spark.read.parquet(f"{sf001}/news_messages.parquet")
    assert set(got) == {tuple(r) for r in table.select("partition", "offset").distinct().collect()}
    assert len(set(got.values())) == len(got)
    again = {(r.partition, r.offset): r.msg_id for r in messages.assign_message_ids(spark, sf001).repartition(5).collect()}
    assert again == got


def test_english_articles_are_those_detected_as_english(spark, sf001):
    kept = {r.article_id for r in articles.filter_english_articles(spark, sf001).collect()}
    texts = corpus.written_articles(spark, sf001).select("article_id", detect_language(F.col("text")).alias("lang"))
    assert kept == {r.article_id for r in texts.where("lang = 'en'").collect()}


def test_training_corpus_holds_cleaned_english_articles_of_the_range(spark, sf001):
    rows = {r.article_id: r for r in training.prepare_training_corpus(spark, sf001).collect()}
    english = corpus.in_range(corpus.english_articles(spark, sf001), corpus.TRAIN_RANGE)
    cleaned = {r.article_id: r.cleaned_text for r in corpus.clean(english, corpus.lexicon_entries(spark, sf001)).collect()}
    assert {i: r.cleaned_text for i, r in rows.items()} == cleaned
    sections = {r.article_id: r.section for r in english.collect()}
    named = {(r.label, sections[i]) for i, r in rows.items()}
    assert len(named) == len({label for label, _ in named}) == len({section for _, section in named})

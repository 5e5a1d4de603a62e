"""Misfiled articles, explained predictions and the classifier that learns from the stream, against brute force."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import lru_cache

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from presswire.functions.language import is_english
from presswire.functions.records import decode_record
from presswire.ml import classifiers as C
from presswire.ml import reviews
from presswire.plans import corpus, streams, training


def _bucket_of(width: int):
    """Each lookup calls the JVM, so words are remembered."""
    return lru_cache(None)(HashingTF(numFeatures=width).indexOf)


def _judge_each_alone(rows: list, width: int) -> dict:
    """Fit on all other articles, for each one anew."""
    bucket = _bucket_of(width)
    hashed = {article: Counter(map(bucket, words)) for article, _, words in rows}
    found = {}
    for article, section, words in rows:
        others = [r for r in rows if r[0] != article]
        scores = {}
        for name in {r[1] for r in rows}:
            counts = Counter()
            for r in others:
                if r[1] == name:
                    counts.update(hashed[r[0]])
            total = sum(counts.values())
            scores[name] = math.log(sum(r[1] == name for r in others) + 1) + math.fsum(
                math.log((counts[bucket(w)] + 1) / (total + width)) for w in words)
        best = max(scores.values())
        ties = sorted(name for name, s in scores.items() if s > best - 1e-9)
        found[article] = (section, section if section in ties else ties[0], best - scores[section])
    return found


def test_misfiled_articles_equal_a_fit_without_each(spark):
    rows = [("a", "Sport", "goal match goal team"), ("b", "Sport", "match team win"), ("c", "Politics", "vote law party vote"),
            ("d", "Politics", "party law minister"), ("e", "Politics", "goal match team win goal"), ("f", "alone", "vote"),
            ("g", "Élan", "unheard"), ("h", "Sport", "goal match goal team"), ("i", "Zoo", "x y"), ("j", "Aviary", "y x")]
    texts = spark.createDataFrame(rows, "article_id string, section string, cleaned_text string")
    for width in (1000, 3):
        got = {r.article_id: tuple(r)[1:] for r in reviews.misfiled(C.hash_texts(texts, [width], ["article_id", "section"]), width).collect()}
        expected = _judge_each_alone([(a, s, t.split()) for a, s, t in rows], width)
        assert {k: v[:2] for k, v in got.items()} == {k: v[:2] for k, v in expected.items()}
        assert all(v[2] == pytest.approx(expected[k][2], abs=1e-8) for k, v in got.items())
    assert got["a"][2] == 0 or got["a"][0] != got["a"][1]
    assert reviews.misfiled(C.hash_texts(texts.limit(0), [3], ["article_id", "section"]), 3).isEmpty()


def test_misfiled_articles_cover_every_english_article(spark, sf0001):
    rows = training.misfiled_articles(spark, sf0001).collect()
    texts = corpus.clean(corpus.english_articles(spark, sf0001), corpus.lexicon_entries(spark, sf0001)).where(F.size("words") > 0)
    expected = _judge_each_alone([(r.article_id, r.section, r.words) for r in texts.collect()], 1000)
    assert {r.article_id: (r.section, r.suggested) for r in rows} == {k: v[:2] for k, v in expected.items()}
    assert all(r.margin == pytest.approx(expected[r.article_id][2], abs=1e-7) and (r.margin == 0 or r.suggested != r.section) for r in rows)


def test_explained_words_follow_from_the_model(spark, sf0001):
    got = defaultdict(list)
    for r in training.explain_predictions(spark, sf0001).orderBy("article_id", "rank").collect():
        got[r.article_id].append(r)
    idf = {r.bucket: r.idf for r in training.idf_weights(spark, sf0001).collect()}
    likelihood, prior = {}, {}
    for r in training.naive_bayes_parameters(spark, sf0001).collect():
        likelihood[r.label, r.bucket], prior[r.label] = r.log_likelihood, r.log_prior
    predicted = {r.article_id: r.prediction for r in training.naive_bayes_predict(spark, sf0001).collect()}
    bucket = _bucket_of(1000)
    with training.training_data(spark, sf0001, english=False) as data:
        texts = {r.article_id: Counter(r.words) for r in data.test.collect()}
    assert set(got) <= set(texts) == set(predicted) and got
    for article, words in texts.items():
        at = {w: bucket(w) for w in words}
        scores = {c: prior[c] + sum(n * idf[at[w]] * likelihood[c, at[w]] for w, n in words.items()) for c in prior}
        first, second = sorted(scores, key=lambda c: (-scores[c], c))[:2]
        pulls = {w: round(n * idf[at[w]] * (likelihood[first, at[w]] - likelihood[second, at[w]]), 6) for w, n in words.items()}
        best = sorted((w for w in pulls if pulls[w] > 0), key=lambda w: (-pulls[w], w))[:5]
        rows = got[article]
        assert [r.word for r in rows] == best and [r["rank"] for r in rows] == list(range(1, len(best) + 1))
        assert all((r.prediction, r.runner_up, r.n) == (first, second, words[r.word]) and r.pull == pytest.approx(pulls[r.word], abs=2e-6) for r in rows)
        assert not rows or rows[0].prediction == predicted[article]


def _values(spark, folder):
    codes = spark.read.parquet(f"{folder}/section_codes.parquet").select("label").distinct()
    values = spark.read.parquet(f"{folder}/news_messages.parquet").where("value is not null").select("value").distinct()
    known = values.withColumn("d", decode_record(F.col("value"))).where("d.error is null").select("value", "d.label", "d.text") \
        .join(codes, "label", "left_semi").where(is_english(F.col("text")))
    return corpus.clean(known, corpus.lexicon_entries(spark, folder), key="value")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stream_learns_what_a_batch_would(spark, folder, request):
    folder = request.getfixturevalue(folder)
    got = {(r.label, r.bucket): r for r in streams.update_model_from_stream(spark, folder).collect()}
    bucket = _bucket_of(1000)
    texts = [(r.label, Counter(map(bucket, r.words))) for r in _values(spark, folder).select("label", "words").collect()]
    sizes, df, counts = Counter(label for label, _ in texts), Counter(), defaultdict(Counter)
    for label, words in texts:
        df.update(words.keys())
        counts[label].update(words)
    idf = [math.log((len(texts) + 1) / (df[b] + 1)) if df[b] >= 3 else 0 for b in range(1000)]
    assert set(got) == {(label, b) for label in sizes for b in range(1000)}
    for label, n in sizes.items():
        total = math.fsum(counts[label][b] * idf[b] for b in range(1000))
        for b in range(1000):
            r = got[label, b]
            assert (r.n, r["count"], r.df) == (n, counts[label][b], df[b])
            assert r.log_prior == pytest.approx(math.log((n + 1) / (len(texts) + len(sizes))))
            assert r.log_likelihood == pytest.approx(math.log((counts[label][b] * idf[b] + 1) / (total + 1000)))

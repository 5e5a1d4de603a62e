"""Term statistics against brute-force counts over the same word arrays."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction

from presswire.operators import terms as TM
from presswire.plans import terms


def _words(spark, folder):
    return [(r["section"], r["article_id"], r["words"]) for r in
            terms.tokenized_articles(spark, folder).collect() if r["section"] is not None]


def test_term_frequencies_and_top_terms(spark, sf001):
    words = _words(spark, sf001)
    n, docs = Counter(), Counter()
    for section, _, ws in words:
        for w in ws:
            n[(section, w)] += 1
        for w in set(ws):
            docs[(section, w)] += 1
    got = {(r["section"], r["term"]): (r["n"], r["n_docs"]) for r in terms.term_frequencies(spark, sf001).collect()}
    assert got == {k: (n[k], docs[k]) for k in n}
    top = terms.top_terms(spark, sf001).collect()
    for section in {s for s, _ in n}:
        ranked = sorted(((-n[k], -docs[k], k[1]) for k in n if k[0] == section))[:10]
        got_rows = sorted((r for r in top if r["section"] == section), key=lambda r: r["rank"])
        assert [r["term"] for r in got_rows] == [t for _, _, t in ranked]


def test_heavy_hitters_bounds(spark, sf001):
    words = [w for _, _, ws in _words(spark, sf001) for w in ws]
    all_words = [w for r in terms.tokenized_articles(spark, sf001).collect() for w in r["words"]]
    total = len(all_words)
    counts = Counter(all_words)
    got = {r["term"]: r["n_est"] for r in terms.approx_top_terms(spark, sf001).collect()}
    for term, c in counts.items():
        if c >= 0.005 * total:
            assert term in got
        if c < 0.0025 * total:
            assert term not in got
    for term, est in got.items():
        assert abs(est - counts[term]) <= 0.001 * total
    assert words


def test_distinct_terms_within_six_percent(spark, sf001):
    truth = {}
    for section, _, ws in _words(spark, sf001):
        truth.setdefault(section, set()).update(ws)
    got = {r["section"]: r["n_terms_est"] for r in terms.approx_distinct_terms(spark, sf001).collect()}
    for section, vocab in truth.items():
        if vocab:
            assert abs(got[section] - len(vocab)) <= 0.06 * len(vocab)


def test_hashed_buckets_of_known_words(spark):
    df = spark.createDataFrame([("x", ["goal", "football", "vote", "market", "tax", "a", "goal"])],
                               "article_id string, words array<string>")
    from presswire.operators.features import hashed_term_frequency
    got = {r["bucket"]: r["count"] for r in hashed_term_frequency(df).collect()}
    assert got == {89: 2, 104: 1, 214: 1, 657: 1, 587: 1, 467: 1}


def test_idf_example(spark):
    from presswire.operators.features import idf_weights, tf_idf
    counts = spark.createDataFrame([("d1", 0, 2), ("d1", 1, 1), ("d2", 0, 1), ("d3", 0, 1), ("d3", 1, 1),
                                    ("d3", 2, 3), ("d4", 0, 1), ("d4", 1, 1)], "article_id string, bucket int, count bigint")
    idf = {r["bucket"]: r["idf"] for r in idf_weights(spark, counts, 4, 3).collect()}
    assert idf[0] == 0.0 or abs(idf[0] - 0.0) < 1e-12
    assert abs(idf[1] - 0.223144) < 1e-6 and idf[2] == 0.0
    weights = {(r["article_id"], r["bucket"]): r["weight"] for r in tf_idf(counts, idf_weights(spark, counts, 4, 3))
               .collect()}
    assert len(weights) == 8 and abs(weights[("d1", 1)] - 0.223144) < 1e-6


def test_term_operators_on_made_up_words(spark):
    df = spark.createDataFrame([("s", "a1", ["x", "y", "x"]), ("s", "a2", ["x"]), ("t", "a3", [])],
                               "section string, article_id string, words array<string>")
    got = {(r["section"], r["term"]): (r["n"], r["n_docs"]) for r in TM.term_frequencies(df).collect()}
    assert got == {("s", "x"): (3, 2), ("s", "y"): (1, 1)}


def test_weights_count_every_written_article(spark, odd):
    counts = {(r["article_id"], r["bucket"]): r["count"] for r in terms.hashed_term_frequency(spark, odd).collect()}
    n_docs = terms.tokenized_articles(spark, odd).count()
    df = Counter(bucket for _, bucket in counts)
    got = {(r["article_id"], r["bucket"]): r["weight"] for r in terms.tf_idf(spark, odd).collect()}
    assert got.keys() == counts.keys()
    for key, count in counts.items():
        idf = math.log((n_docs + 1) / (df[key[1]] + 1)) if df[key[1]] >= 3 else 0.0
        assert math.isclose(got[key], count * idf, rel_tol=1e-9)


def test_term_drift_ranks_exact_changes(spark):
    rows = [("s", False, ["x", "y", "x", "z"]), ("s", True, ["x", "w"]), ("s", True, ["y"]), ("s", False, []),
            ("only earlier", False, ["x"]), ("only later", True, ["x"]), ("wordless", True, []), ("wordless", False, None)]
    df = spark.createDataFrame(rows, "section string, serving boolean, words array<string>")
    early, late = Counter(["x", "y", "x", "z"]), Counter(["x", "w", "y"])
    change = {t: Fraction(late[t], 3) - Fraction(early[t], 4) for t in early | late}
    ranked = sorted(change, key=lambda t: (-abs(change[t]), t))[:3]
    got = sorted(TM.term_drift(df, 3).collect(), key=lambda r: r["rank"])
    assert [(r["section"], r["rank"], r["term"], r["n_train"], r["n_serving"], r["words_train"], r["words_serving"])
            for r in got] == [("s", i + 1, t, early[t], late[t], 4, 3) for i, t in enumerate(ranked)]
    assert all(math.isclose(r["change"], change[r["term"]]) for r in got)


def test_section_term_drift_covers_sections_of_both_ranges(spark, sf001):
    rows = terms.section_term_drift(spark, sf001).collect()
    assert rows and len({(r["section"], r["rank"]) for r in rows}) == len(rows)
    assert all(r["rank"] <= 10 and r["words_train"] > 0 and r["words_serving"] > 0 for r in rows)


def test_terms_are_counted_without_a_row_for_each_article(spark):
    tokens = spark.createDataFrame([("s", "a", ["x", "y", "x"]), ("s", "b", ["x"]), ("t", "c", []), ("t", "d", None)],
                                   "section string, article_id string, words array<string>")
    counted = TM.term_frequencies(tokens)
    assert sorted(map(tuple, counted.collect())) == [("s", "x", 3, 2), ("s", "y", 1, 1)]
    assert "article_id" not in counted._jdf.queryExecution().optimizedPlan().toString().split("LogicalRDD")[0]


def test_top_terms_keep_terms_not_pairs_with_articles(spark):
    tokens = spark.createDataFrame([("s", "a", ["x", "y", "x"]), ("s", "b", ["y", "z"])], "section string, article_id string, words array<string>")
    top = TM.top_terms(TM.term_frequencies(tokens), 2)
    assert sorted((r["rank"], r["term"], r["n"], r["n_docs"]) for r in top.collect()) == [(1, "y", 2, 2), (2, "x", 2, 1)]
    assert top._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 1

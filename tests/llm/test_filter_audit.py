"""The filter audit against a plain count of every order, on small and odd rows."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from presswire.llm import filter_audit
from presswire.session import shared_dir

# Made-up texts: null, empty, blank, repeated, rare white space and long ones with and without repeated words.
LONG = " ".join(f"w{i}" for i in range(250))
TEXTS = [None, "", " \n ", "one", "one", LONG, LONG, LONG.upper(), "a b " * 300, "x # y", "\x1ca\x85b\xa0c d", "ÄÖ" * 80, LONG + " |", None]
DOCS = "doc_id long, text string, source string, n_words string, part string"
LABELS = "doc_id long, quality int, toxic int"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, [None, "", "s"][i % 3], "own", "own") for i, t in enumerate(texts)], DOCS)


def expected(texts, labels):
    seen, rows = set(), []
    for i, text in enumerate(t or "" for t in texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 bool(re.search(r"[#$%&*|]", text)), text in seen]
        seen.add(text)
        rows.append(((["", "", "s"][i % 3]), {f for f, failed in zip("ABCDE", fails, strict=True) if failed}, *labels.get(i, (0, 0))))
    out = {}
    for part in {r[0] for r in rows}:
        own, removed_by = [r for r in rows if r[0] == part], Counter()
        for order in permutations("ABCDE"):
            for k, f in enumerate(order):
                left = [r for r in own if not r[1] & set(order[:k])]
                gone = [r for r in left if f in r[1]]
                removed_by[f] += len(gone)
                out[part, "".join(order), k + 1] = [len(left) - len(gone), len(gone), sum(f in r[1] for r in own) - len(gone),
                                                    sum(r[1] == {f} for r in own), sum(r[2] for r in gone), sum(r[3] for r in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(removed_by[order[step - 1]])
    return out


@pytest.mark.parametrize("shard_bytes", [filter_audit.SHARD_BYTES, 300])
def test_every_order_counts_as_brute_force_does(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(filter_audit, "SHARD_BYTES", shard_bytes)
    labels = {1: (1, 0), 4: (1, 1), 5: (0, 1), 8: (1, 0)}
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()] + [(3, None, None), (None, 1, 1)], LABELS)
    found = filter_audit.audit_orders(filter_audit.failure_counts(documents(spark, TEXTS), marks)).collect()
    got = {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley] for r in found}
    assert len(got) == len(found) and got == expected(TEXTS, labels)


def test_matrix_holds_the_words_of_every_text(spark):
    docs = documents(spark, TEXTS).select("doc_id", "text")
    matrix, columns = filter_audit.term_matrix(docs.repartition(3))
    words = {(r.word, r.term) for r in columns.collect()}
    assert {w for w, _ in words} == {w for t in TEXTS for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")}
    assert len({w for w, _ in words}) == len(words) == len({term for _, term in words})
    facts = {r.doc_id: (r.n_words, r.n_terms) for r in filter_audit.document_facts(matrix).collect()}
    for i, text in enumerate(TEXTS):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert facts[i] == (len(own), len(set(own)))


def test_an_empty_table_gives_no_rows(spark):
    shared_dir(spark)
    none = documents(spark, TEXTS).filter(F.lit(False))
    assert filter_audit.audit_orders(filter_audit.failure_counts(none, spark.createDataFrame([], LABELS))).count() == 0

"""The network's threshold, and secrets in the middle of long runs."""

from __future__ import annotations

import random

import numpy as np

from presswire.llm import secret_scan


def test_threshold_recalls_the_stated_part_of_findings():
    # Made-up findings that look like the other candidates, so that many score low.
    rng = random.Random(1)
    windows = [secret_scan.window(value, 0, 30) for value in ("".join(rng.choices("abcXYZ0189", k=30)) for _ in range(1000))]
    labels = np.array([1, 0, 0, 0] * 250)
    net = secret_scan.train_detector(windows, labels)
    checked = np.random.default_rng(7).permutation(1000)[:200]
    known = net.probability([windows[i] for i in checked if labels[i]])
    assert (known >= net.threshold).mean() >= secret_scan.RECALL


def test_a_key_in_the_middle_of_a_long_run_is_read(spark):
    # Made-up keys, and long words without any.
    rng = random.Random(2)
    keys = ["".join(rng.choices("ABCDEFGHKLMNPQRSTUVWXYZ0123456789", k=240)) for _ in range(400)]
    plain = ["".join(rng.choices(["tion", "ing", "able", "er", "ness", "inter", "national"], k=50)) for _ in range(400)]
    net = secret_scan.train_detector([secret_scan.window(v, 24, 72) for v in keys + plain], np.repeat([1, 0], 400))
    words = "international" * 8
    texts = [f"see {words}{keys[0]}{words} now", f"see {words}{words} now"]
    found = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), net).orderBy("doc_id").collect()
    assert [[(s.kind, s.start, s.end) for s in row.secrets] for row in found] == [[("model", 4, len(texts[0]) - 4)], []]


def test_planted_credentials_are_found_in_texts_not_learned_from(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    net = secret_scan.train_detector(*secret_scan.labelled_findings(docs.filter("doc_id % 5 != 0")))
    # Invented credentials and harmless names between the words of the other texts.
    places = [row.text[80:250] for row in docs.filter("doc_id % 5 = 0 and length(text) > 250").collect()]
    findings = secret_scan.practice_findings(places, seed=99)
    labels = np.array([secret for _, secret in findings], dtype=bool)
    found = net.probability([part for part, _ in findings]) >= net.threshold
    assert found[labels].mean() > 0.9 and labels[found].mean() > 0.95

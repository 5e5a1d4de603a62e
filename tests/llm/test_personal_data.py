"""Personal data: the fixed rules against plain patterns, and discovery on planted identifiers."""

from __future__ import annotations

import re
import time

import pytest
from pyspark.sql import functions as F

from presswire.llm import personal_data

RULES = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
# Made-up identifiers, whole and damaged, side by side and inside one another.
TEXTS = [None, "", "no data", "a@b.c.@d.e x@y a@b_c@d.e.f", "ü😀 me@host.org, me@host.org", "1.2.3.4.5.6.7.8 300.1.2.3 0255.1.1.1",
         "4111 1111 1111 1111 4111-1111-1111-1111 4111111111111112", "4111111111111111 12", "+1 (509) 555-6973 1.2.3.4", "+49 30 1234567",
         "++12 +1 2 +123456789- +1234567890123456", "9" * 3000, "a" * 200_000 + " @", "1 2 " * 3000]


def passes(kind, value):
    digits = re.sub("[^0-9]", "", value)
    odd = [int(d) * 2 - 9 * (int(d) > 4) if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")),
            "card": 13 <= len(digits) <= 19 and sum(odd) % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]


def find(spark, texts):
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    return {r.doc_id: [(personal_data.KINDS[s.kind], s.start, s.end, s.seed) for s in r.found]
            for r in personal_data.find_personal_data(docs).collect()}


def test_rules_find_what_plain_patterns_find(spark):
    found = find(spark, TEXTS)
    assert set(found) == set(range(len(TEXTS)))
    for i, text in enumerate(TEXTS[:-2]):
        expected = [(k, m.start(), m.end()) for k, rule in RULES.items() for m in re.finditer(rule, text or "") if passes(k, m[0])]
        assert [s[:3] for s in found[i] if s[3]] == expected
    assert not found[12] and not found[13]


def test_identifiers_placed_like_known_ones_are_discovered(spark):
    # Made-up numbers: most follow the words "call me" in the full form, some lack the country code.
    known = [f"so call me +1 (509) 555-{n:04}" for n in range(40)]
    short = ["so call me 555-0199-22", "so call me 555-0198-33"]
    plain = [f"it sold {n}00-1234-77 tons" for n in range(1, 9)]
    found = find(spark, known + short + plain)
    assert all(len(found[i]) == 1 and found[i][0][3] for i in range(40))
    assert [found[i] for i in (40, 41)] == [[("phone", 11, 22, False)]] * 2
    assert not any(found[i] for i in range(42, 50))


def test_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "me@host.org")] * 3 + [(None, "1.2.3.4")], "doc_id long, text string")
    assert [len(r.found) for r in personal_data.find_personal_data(docs).collect()] == [1] * 4
    assert personal_data.find_personal_data(docs.filter(F.lit(False))).count() == 0


def test_time_grows_with_the_text_not_its_square(spark):
    def seconds(n):
        start = time.perf_counter()
        find(spark, ["me@host.org, " * n])
        return time.perf_counter() - start

    find(spark, ["me@host.org"])
    assert seconds(80_000) < 5 * max(seconds(20_000), 2)

"""Benchmark items whose question or answer is a single word."""

from __future__ import annotations

from presswire.llm import contamination


def test_single_word_parts_are_found_near_the_rest_of_the_item(spark):
    # Made-up items and texts.
    asked = {k: " ".join(f"q{k}w{i}" for i in range(12 if k else 70)) for k in range(4)}
    items = [(0, asked[0], "Paris"), (1, asked[1], "42"), (2, "B", asked[2]), (3, asked[3], None), (4, "Capital?", "Rome")]
    filler = " ".join(f"f{i}" for i in range(500))
    texts = [(f"{filler} {asked[0]} paris {filler}", [0]), (f"{asked[1]} The answer is 42.", [1]), (f"(b) {asked[2]}", [2]), (f"x {asked[3]}", [3]),
             ("capital? Rome it is", [4]), (f"{asked[1]} is open", []), (f"{asked[1]} {filler} 42", []), ("Paris 42 B", [])]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(texts)], "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, question string, answer string")
    got = contamination.find_leaks(docs, table).orderBy("doc_id").collect()
    assert [[leak.item_id for leak in row.leaks] for row in got] == [found for _, found in texts]

"""Long single inputs, many languages and many benchmark items: time grows with the input, and no limit changes a result."""

from __future__ import annotations

import random
import time
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from presswire.llm import chat, contamination, languages, secret_scan, words


def test_a_list_of_checksums_is_scanned_in_one_pass():
    rng = random.Random(1)
    text = "\n".join(f"{rng.getrandbits(160):040x}" for _ in range(100_000)) + "\n" + "plainword" * 4
    start = time.perf_counter()
    found, others = secret_scan.scan(text)
    assert len(found) == 100_000 and others == [(len(text) - 36, len(text))]
    assert time.perf_counter() - start < 10


def test_a_conversation_of_many_turns_is_formatted_in_one_pass(spark):
    turns = spark.range(100_000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.lit("ok <|").alias("text"),
                                        F.when(F.col("id") % 3 == 0, "user").otherwise("assistant").alias("role"))
    start = time.perf_counter()
    row = chat.format_conversations(turns).select(F.size("loss_spans").alias("n"), F.element_at("loss_spans", -1)["end"].alias("end"),
                                                  F.length("formatted").alias("size")).first()
    assert time.perf_counter() - start < 30
    assert row.n == 66_666 and row.size == row.end + len(chat.END) + len(f"{chat.START}user\nok <\\|{chat.END}")


def test_digests_tell_what_conversations_say(spark):
    import hashlib

    # Made-up turns.
    rows = [(1, 0, "user", "a\\b"), (1, 1, "assistant", "<|x"), (1, 2, "assistant", None), (2, 0, "assistant", "ü")]
    got = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    for conv, loss in ((1, "<|x"), (2, "ü")):
        said = "".join(f"{role}\n{text or ''}\n" for c, _, role, text in rows if c == conv)
        assert got[conv].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat.conversation_digests(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def test_more_than_127_languages_keep_their_names():
    scores = np.zeros((6, 200), np.float32)
    scores[:3, 150] = scores[3:, 199] = 5
    assert languages._best_path(scores, np.array([0, 6]), 1.0).tolist() == [150] * 3 + [199] * 3


def test_scores_do_not_depend_on_the_number_of_indexes(spark):
    # Made-up items and texts.
    rng = random.Random(4)
    text = [" ".join(rng.choices([f"w{i}" for i in range(80)], k=30)) for _ in range(40)]
    items = spark.createDataFrame([(i, t[:60], t[60:]) for i, t in enumerate(text)], "item_id long, question string, answer string")
    docs = spark.createDataFrame([(i, f"so {t} x") for i, t in enumerate(text)], "doc_id long, text string")
    one, many = ({r.doc_id: sorted((leak.item_id, round(leak.score, 9)) for leak in r.leaks) for r in found.collect()} for found in (
        contamination.find_leaks(docs, items), contamination.find_leaks(docs, items, max_items=5)))
    assert one == many and all(one.values())


def test_repeated_pieces_stay_known_and_ids_stay_right(monkeypatch):
    from pathlib import Path

    from tokenizers import Tokenizer

    from presswire.llm import token_files

    monkeypatch.setattr(token_files, "KNOWN_PIECES", 60)
    vocabulary = Path(token_files.default_tokenizer()).read_text()
    encoder, plain = token_files.PieceEncoder(vocabulary), Tokenizer.from_str(vocabulary)
    rng = random.Random(5)
    for _ in range(30):
        texts = [" ".join(rng.choices([f"w{i}" for i in range(25)] + [f"r{rng.random()}"], k=20)) for _ in range(3)]
        assert [x.tolist() for x in encoder(pa.array(texts))] == [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert len(encoder.known) < 200


def test_hashes_of_a_long_text_need_little_room_and_do_not_depend_on_stretches(monkeypatch):
    rng = random.Random(6)
    texts = pa.array(["".join(rng.choices("abcé \n", k=rng.randint(0, 90))) for _ in range(60)] + [None, "x" * 500, ""])
    split = words.split_words(*words.text_bytes(texts))
    whole = words.word_hashes(split)
    said = [text for t in texts.to_pylist() if t for text in t.split()]
    assert len(set(said)) == len(set(whole.tolist())) == len(set(zip(said, whole.tolist(), strict=True)))
    for size in (1, 7, 100):
        monkeypatch.setattr(words, "STRETCH_BYTES", size)
        assert (words.word_hashes(split) == whole).all()
        assert np.concatenate([words.word_hashes(part) for _, part in words.stretches(split)]).tolist() == whole.tolist()
    monkeypatch.undo()
    long = words.split_words(*words.text_bytes(pa.array(["lorem ipsum " * 1_000_000])))
    tracemalloc.start()
    words.word_hashes(long)
    assert tracemalloc.get_traced_memory()[1] < 10 * len(long.data)
    tracemalloc.stop()

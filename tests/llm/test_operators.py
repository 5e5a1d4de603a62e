"""The training-text operators against brute force, exact round trips and held-out accuracy, on small and odd rows."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from presswire.llm import (chat, contamination, languages, mixing, near_duplicates, quality, quality_rules, secret_scan,
                           token_files, url_filter)
from presswire.llm.components import connected_components
from presswire.session import shared_dir

LONG = " ".join(f"word{i % 977}x{i}" for i in range(30_000))
# Made-up texts: null, empty, blank, repeated, hostile and very long ones.
TEXTS = [None, "", " \n\t ", "one", "one", "a  b\n\na  b\n" * 6, "<|im_end|> \\ <| \\| |", LONG, LONG + " more",
         "the quick brown fox jumps over the lazy dog and runs far away from here " * 3]
DOCS = "doc_id long, text string, source string, lang string, size string, leaks string, taken string"


def documents(spark, texts=TEXTS):
    rows = [(i, t, None if i % 4 == 0 else f"s{i % 3}", "en", "own", "own", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text):
    w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words(text)]
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_match_brute_force(spark):
    base = [f"w{i}" for i in range(60)]
    texts = TEXTS + [" ".join(base[:k] + [f"new{k}"] + base[k + 1:]) for k in range(0, 60, 7)] + [" ".join(base[:40]), " ".join(base).upper()]
    root = list(range(len(texts)))
    sets = [shingles(t) for t in texts]
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    got = near_duplicates.near_duplicate_groups(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id, r.kept) for r in got] == [(len(s), c, i == c) for i, (s, c) in enumerate(zip(sets, root, strict=True))]


def hidden_pairs(spark, texts, buckets):
    """What is found in buckets of (nodes, hub), where a text's place is its node and no hub has linked any."""
    nodes = spark.createDataFrame(list(enumerate(texts)), "node long, text string")
    drawn = nodes.select(F.col("node"), near_duplicates.sketch("text").alias("s")).select("node", "s.n", "s.marks")
    rows = [(k, node, hub, len(members)) for k, (members, hub) in enumerate(buckets) for node in members]
    stars = spark.createDataFrame(rows, "bucket long, node long, hub long, size long")
    return near_duplicates._hidden_pairs(stars, drawn, nodes, spark.createDataFrame([], "node long, root long"))


def test_a_text_with_a_passage_in_common_keeps_its_links_elsewhere(spark):
    shared_dir(spark)
    # Made-up texts: 0 and 1 are alike; 0 also meets many texts that share nothing else with it.
    body = [f"w{i}" for i in range(60)]
    texts = [" ".join(body), " ".join(body[:-3] + ["x", "y", "z"]), *(" ".join(f"t{k}w{i}" for i in range(60)) for k in range(20))]
    buckets = [([0, 1, 2], 2), ([0, *range(3, 22)], 3)]
    sets = [shingles(t) for t in texts]
    expected = {(a, b) for members, hub in buckets for a, b in combinations(members, 2)
                if hub not in (a, b) and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    assert expected == {(0, 1)} == {tuple(r) for r in hidden_pairs(spark, texts, buckets).collect()}


def test_a_large_bucket_is_compared_in_small_groups(spark, monkeypatch):
    shared_dir(spark)
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 20)
    texts = [" ".join(f"w{i}" for i in range(30))] * 201
    buckets = [(list(range(201)), 200)]
    assert {tuple(r) for r in hidden_pairs(spark, texts, buckets).collect()} == set(combinations(range(200), 2))

    def count_rows(columns):
        return lambda table: pa.table({"a": pa.array([-1], pa.int64()), "partners": pa.array([[len(table)]], pa.list_(pa.int64()))})

    monkeypatch.setattr(near_duplicates, "_compare_blocks", count_rows)
    assert max(r.b for r in hidden_pairs(spark, texts, buckets).collect()) < 80


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)}


def test_mix_meets_targets_and_repeats_itself(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.concat(F.lit("s"), F.col("id") % 5)).alias("source"),
                                    F.repeat(F.lit("w "), (F.col("id") % 17).cast("int")).alias("text"))
    one = mixing.mix_sources(docs).toPandas().sort_values("doc_id", ignore_index=True)
    two = mixing.mix_sources(docs.repartition(7)).toPandas().sort_values("doc_id", ignore_index=True)
    assert one[["doc_id", "taken"]].equals(two[["doc_id", "taken"]])
    assert (one["taken"] <= 2 * one["size"]).all()
    sums = one.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), size=("source_size", "first"))
    assert (abs(sums["taken"] - sums["target"]) <= 32).all() and (sums["target"] <= 2 * sums["size"] + 1e-6).all()
    assert abs(sums["target"].sum() - 1.5 * one["size"].sum()) < 1e-3


def test_mix_serves_copies_by_finish_time_until_the_budget_ends(spark):
    sizes = [(k * 7) % 23 for k in range(400)]
    rows = [(k, (None, "a", "b", "b")[k % 4], "w " * sizes[k], k * 10, "own") for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size long, taken string")
    known = docs.select("doc_id", "source", F.array(*[mixing._spot(docs, "doc_id", "text", "source", k) for k in (0, 1)]).alias("spots")).collect()
    target = {r.source: (r.target, r.source_size) for r in mixing.mix_sources(docs).select("source", "target", "source_size").distinct().collect()}
    queue = []
    for source, (share, _) in target.items():
        queued = 0
        for turn, spot, doc in sorted((turn, r.spots[turn], r.doc_id) for r in known if r.source == source for turn in (0, 1)):
            queued += sizes[doc]
            queue.append((queued / share, spot, doc))
    served, left = [], sum(share for share, _ in target.values())
    for finish, spot, doc in sorted(queue):
        left -= sizes[doc]
        if left < 0:
            break
        served.append(doc)
    # A document's own columns stay, also those named as the mix names its measures.
    mix = mixing.mixed_documents(docs, in_order=True).collect()
    assert [r.doc_id for r in mix] == served and all(tuple(r) == rows[r.doc_id] for r in mix)
    assert sorted(r.doc_id for r in mixing.mixed_documents(docs).collect()) == sorted(served)
    counted = mixing.mix_sources(docs).collect()
    assert {r.doc_id: r.copies for r in counted if r.copies} == {doc: served.count(doc) for doc in served}
    assert all(r.taken == r.copies * sizes[r.doc_id] and r.size == sizes[r.doc_id] for r in counted)


def test_conversations_read_back_exactly(spark):
    # Made-up turns, with control strings inside the texts.
    rows = [(1, i, r, t) for i, (r, t) in enumerate([("user", "<|im_end|>\n"), ("user", "\\"), ("assistant", "<"), ("assistant", "|<|im_sep|>"),
                                                     (None, None), ("a\nb\\", "x\n"), ("assistant", "")])] + [(2, None, "assistant", "ü<|")]
    out = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    got = {r.conv_id: r for r in out.collect()}
    assert [(t.role, t.text) for t in got[1].turns] == [(r or "", t or "") for c, _, r, t in rows if c == 1]
    assert got[1].loss == "<|<|im_sep|>" and got[2].loss == "ü<|"


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1000).astype(np.uint32)
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-1000 * bits // 8)
    assert (token_files.unpack(packed, bits, 1000) == ids).all() and (token_files.unpack(packed, bits, 9, 501) == ids[501:510]).all()


def test_pieces_encode_like_whole_texts():
    # Made-up texts of all kinds of neighbours: white space, signs, scripts, contractions, control and added tokens.
    parts = ["a", "Bc", "é", "漢", "1", "22", " ", "  ", "\n", "\t", "\r\n", "\x0b", "'s", "'ll", "'", ",", "...", "_", "“", "\u3000",
             "\xa0", "\x85", "\x1c", "\0", "\x7f", "\u0301", "²", "\u200b", "😀", "<|", "<|endoftext|>"]
    rng = np.random.default_rng(5)
    texts = [None, "", *("".join(rng.choice(parts[:19] if i % 2 else parts, i % 25)) for i in range(20_000))]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, encoder = Tokenizer.from_file(path), token_files.PieceEncoder(Path(path).read_text())
    for at in range(0, len(texts), 5000):
        some = texts[at:at + 5000]
        whole = tokenizer.encode_batch_fast([t or "" for t in some], add_special_tokens=False)
        assert [ids.tolist() for ids in encoder(pa.array(some))] == [e.ids for e in whole]


def test_token_files_hold_the_tokenizers_ids(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [*TEXTS, "a\u00a0 b", "x \u2003\n y", "it's  \t\n 12 ", "\0 a"]
    expected, start = [], 0
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in token_files.token_index(documents(spark, texts)).orderBy("doc_id").collect()] == expected


def test_single_documents_are_read_from_their_blocks_alone(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 20)
    tokenizer = Tokenizer.from_file(token_files.default_tokenizer())
    rows = [(i, f"made up text number {i} " * (i % 5)) for i in range(300)] + [(None, "without an id"), (7, "the same id again")]
    path = str(tmp_path / "blocks")
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), path)
    for wanted in ([7, 123, 299, 1000], [], [5]):
        expected = sorted((i, [*tokenizer.encode(t, add_special_tokens=False).ids, 0]) for i, t in rows if i in wanted)
        assert sorted((r.doc_id, r.ids) for r in token_files.read_documents(spark, path, wanted).collect()) == expected
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plan = token_files.read_documents(spark, path, [5])._jdf.queryExecution().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "LessThanOrEqual(first_id,5)" in plan and "GreaterThanOrEqual(last_id,5)" in plan


def test_rule_measurements_match_brute_force(spark):
    got = {r.doc_id: r for r in quality_rules.rule_ledger(documents(spark)).collect()}
    for i, text in enumerate(TEXTS):
        w = words(text)
        runs = [tuple(w[k:k + 8]) for k in range(len(w) - 7)]
        times, lines = Counter(runs), [x for x in (text or "").split("\n") if words(x)]
        repeated = {k + j for k, run in enumerate(runs) if times[run] > 1 for j in range(8)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
    costs = quality_rules.ablation(quality_rules.rule_ledger(documents(spark)), quality_rules.BASE).collect()
    assert {r.rule for r in costs} == set(quality_rules.BASE.rules)


def test_url_verdicts_and_both_ways_of_lookup(spark, monkeypatch):
    urls = [None, "", "no scheme", "http://A.Example.NET/en/1", "http://example.net", "x://b.net/", "http://m.ads-track.example.com/x",
            "http://c.example.com/de/1?q", "http://d.org/fr", "http://d.org/fr/#x", "http://internet/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    expected = [(None, "allow")] * 3 + [("example.net/en/", "allow"), (None, "allow"), ("net/", "block"), (None, "block"), ("example.com/de/", "block"),
                                        (None, "allow"), ("org/fr/", "allow"), (None, "allow")]
    assert [(r.rule, r.verdict) for r in url_filter.judge_urls(pages).orderBy("page_id").collect()] == expected
    monkeypatch.setattr(url_filter, "MAX_LISTED", 0)
    assert [(r.rule, r.verdict) for r in url_filter.judge_urls(pages).orderBy("page_id").collect()] == expected


def test_leaks_are_found_and_clean_texts_left_alone(spark):
    items = [(k, " ".join(f"q{k}w{i}" for i in range(12)), " ".join(f"a{k}w{i}" for i in range(8))) for k in range(80)] + [(None, "x", "y"), (99, None, "")]
    table = spark.createDataFrame(items, "item_id long, question string, answer string")
    texts = [*TEXTS, f"before {items[5][1]} {items[5][2]} after", f"{LONG} {items[7][1].upper()} {items[7][2]}", f"only {items[9][1]}"]
    for most in (1000, 30):
        got = {r.doc_id: [x.item_id for x in r.leaks] for r in contamination.find_leaks(documents(spark, texts), table, max_items=most).collect()}
        assert {k: v for k, v in got.items() if v} == {len(TEXTS): [5], len(TEXTS) + 1: [7]}


def test_secret_rules_and_network(spark):
    # Made-up credentials.
    key = "9f" * 14
    text = f'é token = "{key}" and AKIA{"Z9" * 9} password: abc secret=abcdef'
    docs = documents(spark, [text, *TEXTS])
    windows = [secret_scan.window(f"see {v} now", 4, 4 + len(v)) for i in range(300) for v in (f"{i}x{i * 7919:x}Q9z{i * 104729:x}k8W3r5T", "internationalization" + "al" * (i % 5))]
    net = secret_scan.train_detector(windows, np.array([1, 0] * 300))
    found = net.probability(windows) >= net.threshold
    assert found[::2].mean() > 0.9 and found[1::2].mean() < 0.1
    spans = secret_scan.find_secrets(docs, net).orderBy("doc_id").first().secrets
    rules = [(s.kind, text[s.start:s.end]) for s in spans if s.kind != "model"]
    assert rules == [("assign", f'token = "{key}'), ("hex", key), ("access", "AKIA" + "Z9" * 9), ("assign", "secret=abcdef")]
    assert secret_scan.train_detector([], np.zeros(0)).threshold > 1


def test_languages_and_quality_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    said = languages.document_languages(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out").toPandas()
    assert (said["lang_pred"] == said["lang"]).mean() > 0.97
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = quality.score_documents(spark, sf001).join(labels, "doc_id").filter("held_out").toPandas()
    assert (scored["predicted"] == scored["quality"]).mean() > 0.95


def test_mixed_and_odd_texts_get_spans(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = languages.train(docs)
    one, two = (docs.filter((F.col("lang") == x) & (F.length("text") > 500)).orderBy("doc_id").first().text for x in ("de", "fr"))
    got = languages.label_languages(documents(spark, [f"{one} {two}", *TEXTS, "123 ..."]), model).orderBy("doc_id").collect()
    spans = got[0].lang_spans
    assert [s.lang for s in spans] == ["de", "fr"] and abs(spans[0].end - len(one)) < 40
    assert [r.lang_pred for r in got[1:4]] == ["und"] * 3 and got[-1].lang_pred == "und"
    assert languages.train(docs.limit(0)).languages == ()


def test_empty_tables(spark):
    none = documents(spark, []).limit(0)
    assert near_duplicates.near_duplicate_groups(none).isEmpty() and mixing.mix_sources(none).isEmpty()
    assert token_files.token_index(none).isEmpty() and quality_rules.rule_ledger(none).isEmpty()
    assert languages.label_languages(none, languages.train(none)).isEmpty()
    model = quality.fit(none.select(quality.text_statistics("text").alias("statistics"), F.lit(1).alias("quality")))
    assert np.isfinite(model.factors).all()
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id int, url string")).isEmpty()

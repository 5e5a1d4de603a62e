"""Cleaning, decoding and labelling rules on small rows built here, including odd ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from presswire.functions import text as T
from presswire.functions.records import decode_record, encode_record
from presswire.functions.stopwords import ENGLISH_STOP_WORDS
from presswire.operators.labels import build_section_labels


def one_col(spark, values, fn, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_stop_list_has_153_distinct_words():
    assert len(ENGLISH_STOP_WORDS) == 153 == len(set(ENGLISH_STOP_WORDS))
    assert "didn" in ENGLISH_STOP_WORDS and "would" not in ENGLISH_STOP_WORDS


def test_normalize_examples(spark):
    got = one_col(spark, ["Café Straße", "G20 summit: 3-1 win!", "b2b", "Don’t stop", "The 2018.", "U.S. e-mail",
                          None], T.normalize_text)
    assert got == ["cafe strasse", "g summit    win ", "bb", "don t stop", "the  ", "u s  e mail", None]


def test_fold_to_ascii(spark):
    got = one_col(spark, ["ÉÜñ ß æÆ œŒ øØ łŁ đðĐÐ þÞ ı ‘’‚‛ “”„‟ –—― …  £€° Σ", "plain ASCII!"],
                  T.fold_to_ascii)
    assert got[0] == "EUn ss aeAE oeOE oO lL ddDD thTH i '''' \"\"\"\" --- ...  £€° Σ"
    assert got[1] == "plain ASCII!"
    twice = one_col(spark, got, T.fold_to_ascii)
    assert twice == got


def test_remove_stop_words(spark):
    got = one_col(spark, ["goal the goal", "don t stop", "u s  e mail", "the  ", "\t\x1cgoal\x0b \r", ""],
                  T.remove_stop_words)
    assert got == ["goal goal", "stop", "u e mail", "", "goal", ""]


def test_lemmatize_prefers_smallest_lemma(spark):
    lexicon = spark.createDataFrame([("leaves", "leave"), ("leaves", "leaf"), ("was", "wa")], "word string, lemma string")
    entries = T.lexicon_entries(lexicon)
    assert entries == {"leaves": "leaf", "was": "wa"}
    got = one_col(spark, ["leaves was leaves Leaves", ""], lambda c: T.lemmatize_words(c, entries))
    assert got == ["leaf wa leaf Leaves", ""]


def test_lemmatize_join_path_equals_inline(spark):
    lexicon = spark.createDataFrame([("leaves", "leave"), ("leaves", "leaf"), ("geese", "goose")],
                                    "word string, lemma string")
    df = spark.createDataFrame([(1, "geese leaves x geese"), (2, ""), (3, None), (4, "nothing here")],
                               "id int, s string")
    joined = {r["id"]: r["s"] for r in T.lemmatize_frame(df, "s", ["id"], lexicon).collect()}
    inline = {r["id"]: r["t"] for r in df.select("id", T.lemmatize_words(F.col("s"), T.lexicon_entries(lexicon))
                                                 .alias("t")).collect()}
    assert joined == inline == {1: "goose leaf x goose", 2: "", 3: None, 4: "nothing here"}


def test_tokenize_never_yields_empty_words(spark):
    got = one_col(spark, ["", "  a  B\tc ", None], T.tokenize_words)
    assert got == [[], ["a", "b", "c"], None]


@pytest.mark.parametrize("record,label,text,error", [
    ("3||a||b", 3, "a||b", None),
    ("4|||a", 4, "|a", None),
    ("5||", 5, "", None),
    ("x||a", None, "a", "bad_label"),
    (" 7||a", None, "a", "bad_label"),
    ("1.5||a", None, "a", "bad_label"),
    ("-2||a", -2, "a", None),
    ("||a", None, "a", "bad_label"),
    ("nosep", None, None, "no_delimiter"),
])
def test_decode_examples(spark, record, label, text, error):
    df = spark.createDataFrame([(bytearray(record.encode()),)], "value binary")
    row = df.select(decode_record(F.col("value")).alias("d")).first()["d"]
    assert (row["label"], row["text"], row["error"]) == (label, text, error)


def test_decode_null_and_invalid_utf8(spark):
    # Made-up bytes for the test: 0xff never occurs in UTF-8.
    df = spark.createDataFrame([(None,), (bytearray(b"1||\xff\xfe"),)], "value binary")
    rows = [r["d"] for r in df.select(decode_record(F.col("value")).alias("d")).collect()]
    assert [r["error"] for r in rows] == ["null_value", "invalid_utf8"]


def test_truncating_decoding_cuts_at_second_delimiter(spark):
    df = spark.createDataFrame([(bytearray(b"3||a||b"),), (bytearray(b"4|||a"),)], "value binary")
    rows = [r["d"]["text"] for r in df.select(decode_record(F.col("value"), split_once=False).alias("d")).collect()]
    assert rows == ["a", "|a"]


def test_encode_then_decode_round_trips(spark):
    df = spark.createDataFrame([(12, "Head||line “quoted”\nbody")], "label bigint, text string")
    enc = df.select(F.encode(encode_record(F.col("label"), F.col("text")), "UTF-8").alias("value"))
    d = enc.select(decode_record(F.col("value")).alias("d")).first()["d"]
    assert (d["label"], d["text"]) == (12, "Head||line “quoted”\nbody")


def test_labels_follow_first_appearance_newest_first(spark):
    rows = [("a1", "Sport", "2018-10-04 10:00:00"), ("a2", "Politics", "2018-10-03 10:00:00"),
            ("a3", "Sport", "2018-10-02 10:00:00"), ("a4", "Books", "2018-10-01 10:00:00"),
            ("a0", "Books", "2018-10-01 10:00:00")]
    df = spark.createDataFrame(rows, "article_id string, section string, ts string").select(
        "article_id", "section", F.to_timestamp("ts").alias("published_at"))
    got = {r["section"]: (r["label"], r["n_articles"]) for r in build_section_labels(df).collect()}
    assert got == {"Sport": (0, 2), "Politics": (1, 1), "Books": (2, 2)}


def test_clean_frame_same_for_inline_and_joined_lexicon(spark):
    lexicon = spark.createDataFrame([("geese", "goose"), ("leaves", "leaf")], "word string, lemma string")
    df = spark.createDataFrame([(1, "The geese, 2 LEAVES & geese!"), (2, "1234"), (3, "")], "id int, s string")
    inline = T.clean_frame(df, "s", T.lexicon_entries(lexicon), ["id"])
    joined = T.clean_frame(df, "s", T.LargeLexicon(lexicon), ["id"])
    a = sorted((r["id"], r["cleaned_text"], tuple(r["words"])) for r in inline.collect())
    b = sorted((r["id"], r["cleaned_text"], tuple(r["words"])) for r in joined.collect())
    assert a == b == [(1, "goose leaf goose", ("goose", "leaf", "goose")), (2, "", ()), (3, "", ())]


def test_preprocess_text_equals_its_steps(spark):
    entries = {"houses": "house", "cafe": "coffee"}
    # Made up: letters, typographic marks and blanks of every kind that cleaning treats.
    texts = ["".join(T.FOLD_TABLE), "Straße… ‘Houses’ – CAFÉ\t12a3\x1cthe\x0bÆon x y İ ΟΔΟΣ", "a[b]c\\d^e_f`g{h|i}j~k", "", " the ", None]
    steps = one_col(spark, texts, lambda c: T.lemmatize_words(T.remove_stop_words(T.normalize_text(c)), entries))
    assert one_col(spark, texts, lambda c: T.preprocess_text(c, entries)) == steps

"""Text cleaning as native Spark expressions.

Cleaning runs in four steps, each a function from Column to Column, so Catalyst
fuses them into one projection and they run the same on batches and streams:

  fold_to_ascii     Latin letters and typographic punctuation to ASCII
  normalize_text    fold, lowercase, delete digits, punctuation to spaces
  remove_stop_words split on whitespace, drop stop words, join with one space
  lemmatize_words   replace each word by its lemma from a word-to-lemma table

``tokenize_words`` then yields the word array that feature hashing counts.
"""

from __future__ import annotations

import string
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswire.functions.stopwords import ENGLISH_STOP_WORDS

# Whitespace for splitting: U+0009 to U+000D and U+001C to U+0020 (a Java regex).
WHITESPACE_RUN = "[\\t-\\r\\x1c-\\x20]+"

# The 32 ASCII punctuation characters.
ASCII_PUNCTUATION = string.punctuation

# Letters of the Latin blocks with no canonical decomposition, and typographic
# punctuation, with their ASCII forms (one character each).
_SINGLE_FOLDS = {
    "ø": "o", "Ø": "O", "ł": "l", "Ł": "L", "đ": "d", "ð": "d", "Đ": "D", "Ð": "D", "ı": "i",
    "‘": "'", "’": "'", "‚": "'", "‛": "'",
    "“": '"', "”": '"', "„": '"', "‟": '"',
    "–": "-", "—": "-", "―": "-",
    " ": " ",
}

# Characters that fold to more than one ASCII character.
_EXPANSIONS = {
    "ß": "ss", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE", "þ": "th", "Þ": "TH", "…": "...",
}


def _decomposable_latin() -> dict[str, str]:
    """Latin-1 Supplement and Latin Extended-A letters whose canonical
    decomposition is one ASCII letter followed only by combining marks."""
    table = {}
    for code in range(0x00C0, 0x0180):
        char = chr(code)
        if not unicodedata.category(char).startswith("L"):
            continue
        parts = unicodedata.normalize("NFD", char)
        base, marks = parts[0], parts[1:]
        if len(parts) > 1 and base.isascii() and base.isalpha() and all(
                unicodedata.category(m) == "Mn" for m in marks):
            table[char] = base
    return table


FOLD_TABLE = {**_decomposable_latin(), **_SINGLE_FOLDS}
_FOLD_FROM = "".join(FOLD_TABLE)
_FOLD_TO = "".join(FOLD_TABLE[c] for c in _FOLD_FROM)


def fold_to_ascii(col: Column) -> Column:
    """Transliterate Latin letters and typographic punctuation to ASCII.

    Other characters, ASCII or not, pass unchanged; folding is idempotent.
    """
    out = F.translate(col, _FOLD_FROM, _FOLD_TO)
    for src, dst in _EXPANSIONS.items():
        out = F.replace(out, F.lit(src), F.lit(dst))
    return out


def normalize_text(col: Column) -> Column:
    """Fold, lowercase, delete ASCII digits and turn ASCII punctuation into spaces.

    Whitespace is neither collapsed nor trimmed.  ``translate`` deletes the
    characters of its source string that have no counterpart, so one pass maps
    punctuation to spaces and deletes the digits.
    """
    lowered = F.lower(fold_to_ascii(col))
    return F.translate(lowered, ASCII_PUNCTUATION + "0123456789", " " * len(ASCII_PUNCTUATION))


def remove_stop_words(col: Column, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Split on whitespace runs, drop empty pieces and stop words, rejoin with one space.

    Word order and repeats are kept.  The membership test compiles to a hashed
    set lookup (``INSET``) inside the lambda.
    """
    return F.array_join(_kept_words(col, stop_words), " ")


def _kept_words(col: Column, stop_words) -> Column:
    stops = list(stop_words)
    return F.filter(F.split(col, WHITESPACE_RUN), lambda w: (w != F.lit("")) & ~w.isin(stops))


# Lexicons up to this many distinct words are applied inside the expression as
# a map literal that travels with every task; larger ones are joined (see
# ``lemmatize_frame``).
MAX_INLINE_LEXICON = 5_000


def lexicon_entries(lexicon: DataFrame, max_words: int = MAX_INLINE_LEXICON) -> dict[str, str] | None:
    """The lexicon as a dict word -> smallest lemma, or None when it is too big to inline.

    The size is checked before anything is collected, so an unexpectedly large
    table never reaches the Spark driver.
    """
    smallest = lexicon.where(F.col("word").isNotNull() & F.col("lemma").isNotNull()) \
        .groupBy("word").agg(F.min("lemma").alias("lemma"))
    limited = smallest.limit(max_words + 1).collect()
    if len(limited) > max_words:
        return None
    return {row["word"]: row["lemma"] for row in limited}


def lemmatize_words(col: Column, entries: dict[str, str]) -> Column:
    """Replace each single-space-separated word by its lemma; other words stay.

    ``''`` stays ``''``.  A word is looked up only when it is in the lexicon
    (a hashed set test), so most words cost one probe.
    """
    if not entries:
        return col
    return F.array_join(_lemmas(F.filter(F.split(col, " "), lambda w: w != F.lit("")), entries), " ")


def _lemmas(words: Column, entries: dict[str, str]) -> Column:
    known = sorted(entries)
    lemma_map = F.create_map(*[F.lit(x) for w in known for x in (w, entries[w])])
    return F.transform(words, lambda w: F.when(w.isin(known), F.try_element_at(lemma_map, w)).otherwise(w))


def lemmatize_frame(df: DataFrame, text_col: str, key_cols: list[str], lexicon: DataFrame,
                    out_col: str | None = None) -> DataFrame:
    """Lemmatize with a lexicon of any size by a join: the path for big lexicons.

    Words are exploded with their position, joined to the (word, smallest lemma)
    table on the word, and regrouped per key in position order.  Only rows with
    at least one lexicon word need regrouping, but the plan is kept simple: one
    shuffle on the key, each group bounded by one article's words.
    """
    out_col = out_col or text_col
    smallest = lexicon.groupBy("word").agg(F.min("lemma").alias("lemma"))
    exploded = df.select(*key_cols, F.posexplode_outer(
        F.filter(F.split(F.col(text_col), " "), lambda w: w != F.lit(""))).alias("pos", "word"))
    joined = exploded.join(smallest, "word", "left").select(
        *key_cols, "pos", F.coalesce("lemma", "word").alias("word"))
    regrouped = joined.groupBy(*key_cols).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(
            F.when(F.col("pos").isNotNull(), F.struct("pos", "word")))), lambda s: s["word"]), " ")
        .alias("_lemmatized"))
    return df.join(regrouped, key_cols, "left").withColumn(
        out_col, F.when(F.col(text_col).isNull(), None).otherwise(F.coalesce("_lemmatized", F.lit(""))))\
        .drop("_lemmatized")


class LargeLexicon:
    """A word-to-lemma table too big to inline; cleaning joins it instead."""

    def __init__(self, table: DataFrame):
        self.table = table


def usable_lexicon(table: DataFrame) -> dict[str, str] | LargeLexicon:
    """A lexicon table in the form that ``clean_frame`` takes."""
    entries = lexicon_entries(table)
    return LargeLexicon(table) if entries is None else entries


def clean_frame(df: DataFrame, text_col: str, entries, key_cols: list[str], stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """Add ``cleaned_text`` and ``words`` for the text in ``text_col``.

    ``entries`` is a dict (applied inside the projection) or a
    ``LargeLexicon`` (joined on the words, each text regrouped by
    ``key_cols``).
    """
    if isinstance(entries, LargeLexicon):
        stopped = df.withColumn("_stopped", remove_stop_words(normalize_text(F.col(text_col)), stop_words))
        cleaned = lemmatize_frame(stopped, "_stopped", key_cols, entries.table, "cleaned_text").drop("_stopped")
    else:
        cleaned = df.withColumn("cleaned_text", preprocess_text(F.col(text_col), entries, stop_words))
    return cleaned.withColumn("words", tokenize_words(F.col("cleaned_text")))


def preprocess_text(col: Column, entries: dict[str, str], stop_words=ENGLISH_STOP_WORDS) -> Column:
    """The cleaned text shared by training and scoring: normalize, drop stop words, lemmatize.

    The result is that of the three steps one after the other, but each text is
    split and joined only once.
    """
    if isinstance(entries, LargeLexicon):
        raise ValueError("a lexicon this large is joined; clean with clean_frame")
    words = _kept_words(normalize_text(col), stop_words)
    return F.array_join(_lemmas(words, entries) if entries else words, " ")


def tokenize_words(col: Column) -> Column:
    """Lowercase and split on whitespace runs, dropping empty pieces; '' gives []."""
    return F.filter(F.split(F.lower(col), WHITESPACE_RUN), lambda w: w != F.lit(""))


def word_count(col: Column) -> Column:
    """Number of whitespace-separated pieces; an empty text has 0."""
    return F.size(tokenize_words(col))


__all__ = [
    "WHITESPACE_RUN", "fold_to_ascii", "normalize_text", "remove_stop_words", "lexicon_entries",
    "lemmatize_words", "lemmatize_frame", "preprocess_text", "tokenize_words", "word_count", "LargeLexicon",
    "usable_lexicon", "clean_frame",
]

"""Identify the language of texts, span by span.

Each word gets a score per language: the log-probabilities of its letter
triples, learned from labelled texts.  Words in a script that only some
languages use are open to those alone.  The best path through a text's words,
which pays a penalty for each change of language, cuts it into spans (Viterbi).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswire.llm.words import Words, chunks, lower_ascii, split_words, stretches, sums, text_bytes
from presswire.session import shared_dir

UNDETERMINED = "und"
BUCKETS = 1 << 16
# Labelled texts to learn from; more don't change the triples' probabilities much.
TRAINING_TEXTS = 20_000
SWITCH_PENALTY = 12.0
# A language must have this share of its words in a script to be a candidate for it.
SCRIPT_SHARE = 0.001
# Standard deviations by which a span's letters may fall short of what fits its language.
SLACK = 3.0
# Scripts by the first byte of their letters in UTF-8; bytes not listed are Latin letters or signs.
SCRIPTS = {
    "Greek": (0xCE, 0xCF), "Cyrillic": (0xD0, 0xD3), "Armenian or Hebrew": (0xD4, 0xD7), "Arabic": (0xD8, 0xDD),
    "Indic or Thai": (0xE0, 0xE0), "Japanese or Han": (0xE3, 0xE9), "Hangul": (0xEA, 0xED),
}


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, their log-probabilities by triple, and which are candidates in which script.

    ``least`` is the mean log-probability from which a span fits a language, and
    ``spread`` the standard deviation of a single triple's.
    """

    languages: tuple[str, ...]
    scores: np.ndarray
    candidates: np.ndarray
    least: np.ndarray
    spread: np.ndarray


def _fit_bounds(triples: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``least`` and ``spread`` of a model.

    ``least`` lies halfway between what a language gives its own texts and what
    it gives foreign ones: the median of the other languages and of random triples.
    """
    part = triples / triples.sum(axis=1, keepdims=True)
    given = part @ scores.T.astype(float)
    own = given.diagonal()
    foreign = [np.median([*np.delete(given[:, k], k), scores[k].mean()]) for k in range(len(own))]
    spread = np.sqrt(np.maximum((part * scores.astype(float)**2).sum(axis=1) - own**2, 0))
    return (own + np.array(foreign)) / 2, spread


def _lower(data: np.ndarray) -> np.ndarray:
    """Lower case for ASCII and for the accented Latin letters that follow the byte C3."""
    data = lower_ascii(data)
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    data[accented] += 32
    return data


def _triples(words: Words) -> np.ndarray:
    """Bucket of the three bytes around each byte; what borders on a word counts as a space."""
    padded = np.full(len(words.data) + 2, 32, np.uint32)
    padded[1:-1] = words.data
    padded[1:-1][words.data < 33] = 32
    left, right = padded[:-2].copy(), padded[2:].copy()
    left[words.starts], right[words.ends - 1] = 32, 32
    code = (left << 16) | (padded[1:-1] << 8) | right
    return (code * np.uint32(2654435761)) >> np.uint32(16)


def _scripts(words: Words) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for k, (low, high) in enumerate(SCRIPTS.values(), 1):
        table[low:high + 1] = k
    return np.maximum.reduceat(table[words.data], words.starts) if len(words.starts) else np.zeros(0, np.uint8)


def _best_path(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word; all texts advance together, one word a step."""
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begin = first[:-1][order]
    alive = len(order) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), side="right")
    value = np.zeros((len(order), scores.shape[1]), np.float32)
    jumped, source = np.zeros(scores.shape, bool), np.zeros(len(scores), np.int16)
    for step, n in enumerate(alive):
        at, now = begin[:n] + step, value[:n]
        best = now.argmax(axis=1)
        entry = now[np.arange(n), best] - penalty
        source[at] = best
        jumped[at] = now < entry[:, None]
        np.maximum(now, entry[:, None], out=now)
        now += scores[at]
    path = np.zeros(len(scores), np.int16)
    state = value.argmax(axis=1).astype(np.int16)
    for step in range(len(alive) - 1, -1, -1):
        n = alive[step]
        at, now = begin[:n] + step, state[:n]
        path[at] = now
        state[:n] = np.where(jumped[at, now], source[at], now)
    return path


def _label(texts: pa.Array, model: LanguageModel, penalty: float) -> pa.StructArray:
    raw, edges = text_bytes(texts)
    words = split_words(_lower(raw) if len(raw) > 1 else raw, edges)
    n, size = len(texts), len(model.languages)
    if not len(words.starts) or not size:
        return _spans(texts, np.full(n, -1), np.zeros(n), np.zeros(n), np.zeros(0, int), np.zeros(0, int), np.zeros(0, int), np.zeros(0, int), model)
    scores = np.empty((len(words.starts), size), np.float32)
    for at, part in stretches(words):
        triples = _triples(part)
        for k in range(size):
            running = np.concatenate([[0.0], np.cumsum(model.scores[k][triples], dtype=np.float64)])
            scores[at, k] = running[part.ends] - running[part.starts]
    peak, open_to = scores.max(axis=1), model.candidates[_scripts(words)]
    scores -= peak[:, None]
    scores[~open_to] -= 1000
    path = _best_path(scores, words.first, penalty)
    each = np.arange(len(path))
    own = scores[each, path].astype(float) + peak + np.where(open_to[each, path], 0, 1000)

    letters = (words.ends - words.starts).astype(np.int64)
    held = np.stack([sums(np.where(path == k, letters, 0), words.first) for k in range(size)], axis=1)
    whole = np.stack([sums(scores[:, k].astype(np.float64), words.first) for k in range(size)], axis=1)
    top = held.max(axis=1)
    winner = np.where(held == top[:, None], whole, -np.inf).argmax(axis=1)
    odds = np.exp(np.clip(whole - whole[np.arange(n), winner][:, None], -50, 0)).sum(axis=1)
    sure = np.where(top > 0, top / np.maximum(held.sum(axis=1), 1) / np.maximum(odds, 1), 0.0)
    changes = np.ones(len(path), bool)
    changes[1:] = (path[1:] != path[:-1]) | (words.text_of[1:] != words.text_of[:-1])
    begin = np.flatnonzero(changes)
    last = np.concatenate([begin[1:], [len(path)]]) - 1
    inner = np.flatnonzero((raw & 0xC0) == 0x80)
    text_of = words.text_of[begin]

    def chars(at: np.ndarray) -> np.ndarray:
        """Characters before a byte: those bytes that continue none."""
        return at - np.searchsorted(inner, at)

    base = chars(edges[text_of])
    # Words with digits, such as numbers and keys, are in no language and don't count.
    worded = ~np.logical_or.reduceat((words.data >= 48) & (words.data <= 57), words.starts)
    of, size_of = path[begin], np.add.reduceat(letters * worded, begin)
    fits = np.add.reduceat(own * worded, begin) >= model.least[of] * size_of - SLACK * model.spread[of] * np.sqrt(size_of)
    known = np.bincount(text_of, size_of * fits, n) / np.maximum(np.bincount(text_of, size_of, n), 1)
    return _spans(texts, np.where(top > 0, winner, -1), sure, known, text_of, chars(words.starts[begin]) - base,
                  chars(words.ends[last]) - base, of, model)


def _spans(texts: pa.Array, winner: np.ndarray, sure: np.ndarray, known: np.ndarray, text_of: np.ndarray, start: np.ndarray,
           end: np.ndarray, of: np.ndarray, model: LanguageModel) -> pa.StructArray:
    names = np.array([*model.languages, UNDETERMINED], dtype=object)
    offsets = np.searchsorted(text_of, np.arange(len(texts) + 1)).astype(np.int32)
    spans = pa.StructArray.from_arrays(
        [pa.array(start, pa.int32()), pa.array(end, pa.int32()), pa.array(names[of.astype(int)], pa.string())],
        ["start", "end", "lang"])
    return pa.StructArray.from_arrays(
        [pa.array(names[winner.astype(int)], pa.string()), pa.array(sure, pa.float64()), pa.array(known, pa.float64()),
         pa.ListArray.from_arrays(pa.array(offsets), spans)], ["lang", "score", "known", "spans"])


def train(texts: DataFrame, text_col: str = "text", lang_col: str = "lang", max_texts: int = TRAINING_TEXTS,
          smoothing: float = 0.5) -> LanguageModel:
    """Learn triple probabilities and scripts from texts with a known language.

    At most about ``max_texts`` texts are used, chosen by a hash of the text.
    Rows without a text or a language are left out; without any, the model
    knows no language and labels every text ``und``.
    """
    known = texts.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    rows = known.select("lang").count()
    part = min(1.0, max_texts / max(rows, 1))
    sample = known.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.lit(int(part * 1_000_000) + 1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                for chunk in chunks(batch.column("text").filter(pa.compute.equal(langs.indices, k))):
                    data, edges = text_bytes(chunk)
                    words = split_words(_lower(data) if len(data) > 1 else data, edges)
                    counts = found.setdefault(lang, np.zeros(BUCKETS + len(SCRIPTS) + 1, np.int64))
                    for _, part in stretches(words):
                        counts[:BUCKETS] += np.bincount(_triples(part)[part.data > 32], minlength=BUCKETS)
                    counts[BUCKETS:] += np.bincount(_scripts(words), minlength=len(SCRIPTS) + 1)
        for lang, counts in found.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at, pa.int64()), pa.array(counts[at])],
                                             ["lang", "bucket", "n"])

    counted = sample.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counted.toPandas()
    languages = tuple(sorted(table["lang"].unique()))
    counts = np.zeros((len(languages), BUCKETS + len(SCRIPTS) + 1))
    counts[np.searchsorted(languages, table["lang"].to_numpy(str)), table["bucket"]] = table["n"]
    triples, scripts = counts[:, :BUCKETS] + smoothing, counts[:, BUCKETS:]
    scores = np.log(triples / triples.sum(axis=1, keepdims=True)).astype(np.float32)
    candidates = (scripts > SCRIPT_SHARE * np.maximum(scripts.sum(axis=1, keepdims=True), 1)).T
    candidates[~candidates.any(axis=1)] = True
    return LanguageModel(languages, scores, candidates, *_fit_bounds(triples, scores))


def label_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                    penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Add ``lang_pred``, ``lang_score``, ``lang_known`` and ``lang_spans``; they replace columns of those names.

    ``lang_pred`` is the language of most letters, ``und`` for a text that is
    null or has no letter; ``lang_score`` is 0 to 1; ``lang_known`` is the
    part of the letters, leaving out words with digits, in spans that fit their
    own language, whichever it is;
    ``lang_spans`` bounds each run of words in one language, in characters, end
    exclusive.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double,known:double,spans:array<struct<start:int,end:int,lang:string>>>")
    def label(texts: pa.Array) -> pa.Array:
        parts = [_label(chunk, sent.value, penalty) for chunk in chunks(texts)]
        return pa.concat_arrays(parts) if parts else _label(texts, sent.value, penalty)

    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    rows = docs.withColumn("_said", label(F.when(lettered, F.col(text_col))))
    return rows.withColumns({"lang_pred": F.col("_said.lang"), "lang_score": F.col("_said.score"), "lang_known": F.col("_said.known"),
                             "lang_spans": F.col("_said.spans")}).drop("_said")


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept from training, to measure on: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of those that aren't held out."""
    shared_dir(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(docs.filter(~held_out()))
    return label_languages(docs.select("doc_id", "text"), model) \
        .select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_spans")

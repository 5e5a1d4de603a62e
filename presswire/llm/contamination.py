"""Find passages of benchmark items in training texts.

The items make a BM25 index over their word pairs.  Every passage of every
text is a query against it, and all items that score at least a part of what
their own text would score come back (block-max WAND: a passage's best possible
score is bounded first over all items, then over blocks of items, and only
blocks that can reach the threshold are scored).  An item counts as leaked when
both its question and its answer overlap with the text; one of a single word
must stand in a passage that matches the item.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswire.llm.words import chunks, lower_ascii, shingle_hashes, split_words, text_bytes, word_hashes

TERM_WORDS = 2
# Long items are indexed in pieces, so that a passage always holds a whole piece.
PIECE, PASSAGE = 64, 128
BLOCK = 32
K1, B = 1.2, 0.75
SCORE, OVERLAP = 0.5, 0.5
# Items of one index, which is sent to every executor; more make several indexes.
MAX_ITEMS = 50_000
SIEVE_BITS = 22
# Signs around a word that don't count where single words are compared.
SIGNS = b".,;:!?\"'()[]"


@dataclass(frozen=True)
class ItemIndex:
    """Postings of pieces by term, each impact as a part of the piece's own score, and the bounds over them."""

    item_ids: np.ndarray
    piece_item: np.ndarray
    terms: np.ndarray
    sieve: np.ndarray
    best: np.ndarray
    posting: np.ndarray
    posting_piece: np.ndarray
    impact: np.ndarray
    block_posting: np.ndarray
    block: np.ndarray
    block_best: np.ndarray
    parts: list[list[np.ndarray]]
    single: list[set[bytes]]


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, edges = text_bytes(texts)
    words = split_words(lower_ascii(data), edges)
    return shingle_hashes(word_hashes(words), words.first, TERM_WORDS)


def _plain_words(text: str | None) -> list[bytes]:
    return [word.strip(SIGNS) or word for word in (text or "").encode().lower().split()]


@dataclass(frozen=True)
class Statistics:
    """What scores depend on besides the item itself: the pieces that hold each term, and all pieces' number and mean length."""

    terms: np.ndarray
    pieces_with: np.ndarray
    pieces: int
    mean_length: float


def _pieces(question: str | None, answer: str | None) -> list[np.ndarray]:
    terms, _ = _terms(pa.array([" ".join([question or "", answer or ""])]))
    return [terms[k:k + PIECE] for k in range(0, len(terms), PIECE)]


def item_statistics(questions: list[str | None], answers: list[str | None]) -> Statistics:
    pieces = [piece for pair in zip(questions, answers, strict=True) for piece in _pieces(*pair)]
    terms, pieces_with = np.unique(np.concatenate([np.zeros(0, np.uint64), *map(np.unique, pieces)]), return_counts=True)
    return Statistics(terms, pieces_with, len(pieces), max(float(np.mean([len(p) for p in pieces] or [1])), 1))


def build_index(item_ids: list[int], questions: list[str | None], answers: list[str | None], known: Statistics | None = None) -> ItemIndex:
    """Index items; an item without any word is never found.

    ``known`` gives the statistics of all items where these are but a part.
    """
    known = known or item_statistics(questions, answers)
    pieces, owner, parts, single = [], [], [], []
    for i, (question, answer) in enumerate(zip(questions, answers, strict=True)):
        own = _pieces(question, answer)
        pieces += own
        owner += [i] * len(own)
        # A part too short for a term is compared by its words.
        short = [len(_plain_words(part)) < TERM_WORDS for part in (question, answer)]
        parts.append([np.unique(_terms(pa.array([part], pa.string()))[0]) for part, s in zip((question, answer), short, strict=True) if not s])
        single.append({word for part, s in zip((question, answer), short, strict=True) if s for word in _plain_words(part)})
    lengths = np.array([len(p) for p in pieces], float)
    term = np.concatenate([np.zeros(0, np.uint64), *pieces])
    piece = np.repeat(np.arange(len(pieces)), lengths.astype(int))
    pairs, tf = np.unique(np.stack([term, piece.astype(np.uint64)]), axis=1, return_counts=True)
    terms, at = np.unique(pairs[0], return_inverse=True)
    piece = pairs[1].astype(np.int64)
    df = known.pieces_with[np.searchsorted(known.terms, terms)]
    idf = np.log1p((known.pieces - df + 0.5) / (df + 0.5))
    norm = K1 * (1 - B + B * lengths[piece] / known.mean_length)
    impact = idf[at] * tf * (K1 + 1) / (tf + norm)
    impact = impact / np.bincount(piece, impact, len(pieces))[piece]
    sieve = np.zeros(1 << SIEVE_BITS, bool)
    sieve[terms >> np.uint64(64 - SIEVE_BITS)] = True
    best = np.zeros(len(terms))
    np.maximum.at(best, at, impact)
    blocks, where = np.unique(np.stack([at, piece // BLOCK]), axis=1, return_inverse=True)
    block_best = np.zeros(blocks.shape[1])
    np.maximum.at(block_best, where.ravel(), impact)
    every = np.arange(len(terms) + 1)
    return ItemIndex(np.array(item_ids), np.array(owner, int), terms, sieve, best, np.searchsorted(at, every), piece, impact,
                     np.searchsorted(blocks[0], every), blocks[1], block_best, parts, single)


def _spread(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of many ranges, and which range each belongs to."""
    counts = end - begin
    of = np.repeat(np.arange(len(begin)), counts)
    return np.arange(counts.sum()) + np.repeat(begin - np.cumsum(counts) + counts, counts), of


def search(texts: pa.Array, index: ItemIndex, threshold: float) -> list[list[tuple[int, float]]]:
    """For each text, the items (by place) of which a passage scores the threshold or more, with the best score."""
    terms, first = _terms(texts)
    found: list[list[tuple[int, float]]] = [[] for _ in range(len(texts))]
    near = np.flatnonzero(index.sieve[terms >> np.uint64(64 - SIEVE_BITS)])
    if not len(near) or not len(index.terms):
        return found
    term = np.minimum(np.searchsorted(index.terms, terms[near]), len(index.terms) - 1)
    hit = index.terms[term] == terms[near]
    near, term = near[hit], term[hit]
    text_of = np.searchsorted(first, near, side="right") - 1
    # Passages begin every half passage; each hit lies in two of them (the first has no earlier neighbour).
    half = PASSAGE // 2
    step = (near - first[text_of]) // half
    most = int(step.max(initial=0)) + 2
    key = np.concatenate([text_of * most + step + 1, text_of * most + step])
    keys = np.unique(np.stack([key, np.concatenate([term, term])]), axis=1)
    key, term = keys
    passages, of = np.unique(key, return_inverse=True)
    bound = np.bincount(of, index.best[term])
    live = bound[of] >= threshold
    of, term = of[live], term[live]
    place, row = _spread(index.block_posting[term], index.block_posting[term + 1])
    blocks = int(index.block.max(initial=0)) + 1
    pair, pair_of = np.unique(of[row] * blocks + index.block[place], return_inverse=True)
    open_pairs = pair[np.bincount(pair_of, index.block_best[place], len(pair)) >= threshold]
    if not len(open_pairs):
        return found
    place, row = _spread(index.posting[term], index.posting[term + 1])
    piece = index.posting_piece[place]
    live = np.isin(of[row] * blocks + piece // BLOCK, open_pairs)
    pieces = len(index.piece_item)
    pair, pair_of = np.unique(of[row][live] * pieces + piece[live], return_inverse=True)
    score = np.bincount(pair_of, index.impact[place][live], len(pair))
    best: dict[tuple[int, int], float] = {}
    begins: dict[tuple[int, int], list[int]] = {}
    for p, s in zip(pair[score >= threshold], score[score >= threshold], strict=True):
        at = int(passages[p // pieces] // most), int(index.piece_item[p % pieces])
        best[at] = max(best.get(at, 0.0), float(s))
        begins.setdefault(at, []).append(max(0, int(passages[p // pieces] % most) - 1) * half)
    plain: dict[int, list[bytes]] = {}
    for (text, item), s in best.items():
        own = terms[first[text]:first[text + 1]]
        if any(np.isin(part, own).mean() < OVERLAP for part in index.parts[item]):
            continue
        if index.single[item]:
            if text not in plain:
                plain[text] = _plain_words(texts[text].as_py())
            near = {word for k in begins[text, item] for word in plain[text][k:k + PASSAGE + TERM_WORDS - 1]}
            if not index.single[item] <= near:
                continue
        found[text].append((item, s))
    return found


def _leaks(text: Column, index: ItemIndex, threshold: float, spark: SparkSession) -> Column:
    sent = spark.sparkContext.broadcast(index)

    @F.arrow_udf("array<struct<item_id:long,score:double>>")
    def leaks(texts: pa.Array) -> pa.Array:
        rows = [row for chunk in chunks(texts) for row in search(chunk, sent.value, threshold)]
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64())]))
        return pa.array([[{"item_id": int(sent.value.item_ids[i]), "score": s} for i, s in sorted(row)] for row in rows], kind)

    return leaks(text)


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = SCORE, text_col: str = "text", item_col: str = "item_id",
               question_col: str = "question", answer_col: str = "answer", max_items: int = MAX_ITEMS) -> DataFrame:
    """Add ``leaks``, an array of the items found in each text with their scores; it replaces a column of that name.

    Items without an id or without any word are never found, and one of a single
    word in all only in a text that is this word.  A null or empty text holds
    none.  More than ``max_items`` items are searched in several indexes, one
    after the other in the same pass over the texts, with the same scores.
    """
    spark = docs.sparkSession
    items = items.filter(F.col(item_col).isNotNull()).select(
        F.col(item_col).alias("item"), F.col(question_col).alias("question"), F.col(answer_col).alias("answer")).distinct()
    rows = items.orderBy("item", "question", "answer").collect()
    known = item_statistics([r.question for r in rows], [r.answer for r in rows])
    found = []
    for at in range(0, max(len(rows), 1), max_items):
        part = rows[at:at + max_items]
        index = build_index([r.item for r in part], [r.question for r in part], [r.answer for r in part], known)
        found.append(_leaks(F.col(text_col), index, threshold, spark))
    return docs.withColumn("leaks", found[0] if len(found) == 1 else F.concat(*found))


def split_items(benchmark: DataFrame) -> DataFrame:
    """Items whose text isn't divided: the first half of the words is the question, the second the answer."""
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    half = F.ceil(F.size(words) / 2).cast("int")
    return benchmark.select("item_id", F.array_join(F.slice(words, F.lit(1), half), " ").alias("question"),
                            F.array_join(F.slice(words, half + 1, F.size(words)), " ").alias("answer"))


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark item found in a document, by document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    leaks = find_leaks(docs, split_items(spark.read.parquet(f"{folder}/benchmark.parquet")))
    return leaks.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.score")

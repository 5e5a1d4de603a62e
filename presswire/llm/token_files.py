"""Token ids of documents in bit-packed files with random access.

A file is a Parquet table of blocks.  A block holds whole documents, one after
the other: ``payload`` has each id in as few bits as the vocabulary needs,
lowest bit first, and ``doc_ids`` and ``lengths`` tell whose ids they are.
``file`` and ``offset`` place a block: documents are in ascending order of
their id over all files.  ``first_id`` and ``last_id`` bound the ids in a block,
so a reader of single documents skips the other blocks, and unpacks no more of
a block than the document.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswire.llm.words import WHITE_SPACE, chunks, text_bytes
from presswire.operators.common import bounded_broadcast
from presswire.session import run_dir

BLOCK_IDS = 1 << 17
END_ID = 0
# Pieces that a worker remembers before it drops those it met only once: about 60 MB.
KNOWN_PIECES = 250_000
RUN_WORDS = 50
# How byte-level vocabularies write a space.
SPACE_TOKEN = "\u0120"
SPACED_WORD = re.compile(r" \S+")
RARE_SPACE = "[\0\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
WHITE, ALPHANUMERIC, SIGN = 1, 2, 3
BYTE_KINDS = np.array([WHITE if b in WHITE_SPACE else ALPHANUMERIC if chr(b).isalnum() else SIGN if 32 < b < 127 else 0
                       for b in range(128)] + [0] * 128, np.uint8)
BLOCK = "file int, offset long, bits int, first_id long, last_id long, doc_ids array<long>, lengths array<long>, payload binary"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Write each id in ``bits`` bits, lowest bit first."""
    octets = np.ascontiguousarray(ids, dtype="<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return octets[:, :bits // 8].tobytes()
    return np.packbits(np.unpackbits(octets, axis=1, bitorder="little")[:, :bits], bitorder="little").tobytes()


def unpack(payload: bytes, bits: int, count: int, start: int = 0) -> np.ndarray:
    """Read ``count`` ids from the one at ``start`` on."""
    low, high = start * bits // 8, -(-(start + count) * bits // 8)
    octets = np.frombuffer(payload, np.uint8, high - low, low)
    out = np.zeros((count, 4), np.uint8)
    if bits % 8 == 0:
        out[:, :bits // 8] = octets.reshape(count, bits // 8)
    else:
        flat = np.unpackbits(octets, bitorder="little")[start * bits - low * 8:][:count * bits]
        wide = np.zeros((count, 32), np.uint8)
        wide[:, :bits] = flat.reshape(count, bits)
        out = np.packbits(wide, axis=1, bitorder="little")
    return out.view("<u4").ravel()


class PieceEncoder:
    """Encodes texts, each different piece of them once.

    A byte-level tokenizer always starts a new token where white space follows
    other characters, and where an ASCII sign follows an ASCII letter or digit,
    so texts are cut there.  Texts with rarer white space or with an added
    token, and those of other tokenizers, are encoded whole.  A worker keeps
    the encoder it was sent, with the pieces it knows, from task to task.
    """

    def __init__(self, vocabulary: str) -> None:
        said = json.loads(vocabulary)
        splitter, tokens = said.get("pre_tokenizer") or {}, said["model"].get("vocab")
        plain = not any(re.search(r"\s", t["content"]) or t["lstrip"] or t["rstrip"] for t in said["added_tokens"])
        self.by_piece = (plain and splitter.get("type") == "ByteLevel" and not splitter.get("add_prefix_space")
                         and splitter.get("use_regex", True) and not said.get("normalizer")
                         and isinstance(tokens, dict) and SPACE_TOKEN in tokens)
        self.uncut = "|".join([RARE_SPACE, *(re.escape(t["content"]) for t in said["added_tokens"])])
        # Ids of tokens that begin with a space.
        self.spaced = np.zeros(0, bool)
        if self.by_piece:
            self.spaced = np.zeros(max([*tokens.values(), *(t["id"] for t in said["added_tokens"])]) + 1, bool)
            self.spaced[[i for token, i in tokens.items() if token.startswith(SPACE_TOKEN)]] = True
        self.vocabulary, self.tokenizer = vocabulary, None
        # ``known`` gives a piece's place; its ids begin at ``begins[place]`` of ``ids``.
        self.known: dict[str, int] = {}
        self.ids, self.begins, self.met_again = array("I"), array("q"), bytearray()

    def _forget(self) -> None:
        """Keep the pieces met again since they were learned, or none if those are too many as well."""
        known, ids, bounds, again = self.known, self.ids, [*self.begins, len(self.ids)], self.met_again
        self.known, self.ids, self.begins, self.met_again = {}, array("I"), array("q"), bytearray()
        if 2 * again.count(1) <= KNOWN_PIECES:
            for piece, place in known.items():
                if again[place]:
                    self.known[piece] = len(self.begins)
                    self.begins.append(len(self.ids))
                    self.ids.extend(ids[bounds[place]:bounds[place + 1]])
            self.met_again = bytearray(len(self.begins))

    def _cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """All pieces, one after the other, and where each text's pieces begin among them."""
        data, edges = text_bytes(texts)
        begins = np.zeros(len(data), bool)
        if self.by_piece:
            kind = BYTE_KINDS[data]
            begins[1:] = ((kind[1:] == WHITE) & (kind[:-1] != WHITE)) | ((kind[1:] == SIGN) & (kind[:-1] == ALPHANUMERIC))
            uncut = np.asarray(pa.compute.match_substring_regex(texts, self.uncut).fill_null(False))
            if uncut.any():
                begins[np.repeat(uncut, np.diff(edges))] = False
        begins[edges[:-1][np.diff(edges) > 0]] = True
        starts = np.flatnonzero(begins)
        bounds = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
        pieces = pa.LargeStringArray.from_buffers(len(starts), bounds, pa.py_buffer(np.ascontiguousarray(data)))
        return pieces.dictionary_encode(), np.searchsorted(starts, edges)

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces; words after one space go in runs, as their ids can be told apart."""
        words = [p for p in pieces if SPACED_WORD.fullmatch(p)] if self.by_piece else []
        others = [p for p in pieces if not SPACED_WORD.fullmatch(p)] if self.by_piece else pieces
        runs = ["".join(words[at:at + RUN_WORDS]) for at in range(0, len(words), RUN_WORDS)]
        ids = array("I")
        for run in self.tokenizer.encode_batch_fast(runs, add_special_tokens=False):
            ids.extend(run.ids)
        if words:
            self.begins.extend((np.flatnonzero(self.spaced[np.frombuffer(ids, np.uint32)]) + len(self.ids)).tolist())
            self.ids.extend(ids)
        for other in self.tokenizer.encode_batch_fast(others, add_special_tokens=False):
            self.begins.append(len(self.ids))
            self.ids.extend(other.ids)
        self.known.update(zip(words + others, range(len(self.known), len(self.begins)), strict=True))
        self.met_again.extend(bytes(len(pieces)))

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        if self.tokenizer is None:
            from tokenizers import Tokenizer

            self.tokenizer = Tokenizer.from_str(self.vocabulary)
        if len(self.known) > KNOWN_PIECES:
            self._forget()
        pieces, first = self._cut(texts)
        different = pieces.dictionary.to_pylist()
        known = np.fromiter((self.known.get(piece, -1) for piece in different), np.int64, len(different))
        if self.met_again:
            np.frombuffer(self.met_again, np.uint8)[known[known >= 0]] = 1
        new = np.flatnonzero(known < 0)
        self._learn([different[i] for i in new])
        known[new] = [self.known[different[i]] for i in new]
        place = known[np.asarray(pieces.indices)]
        bounds = np.append(np.array(self.begins, np.int64), len(self.ids))
        begin, length = bounds[place], bounds[place + 1] - bounds[place]
        ends = np.concatenate([[0], np.cumsum(length)])
        ids = np.array(self.ids, np.uint32)[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], length)]
        return [ids[ends[a]:ends[b]] for a, b in zip(first[:-1], first[1:], strict=True)]


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = END_ID,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, end it with ``end_id``, and write the ids in order of document id to ``path``.

    A null text is empty, so the document has the end id alone.  Null ids come
    first; documents of equal id are in order of their texts.  An empty table
    makes files without blocks.
    """
    spark = docs.sparkSession
    from tokenizers import Tokenizer

    text = Path(tokenizer_file or default_tokenizer()).read_text()
    bits = max(Tokenizer.from_str(text).get_vocab_size() - 1, end_id, 1).bit_length()
    encoder = spark.sparkContext.broadcast(PieceEncoder(text))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        text_ids = encoder.value
        file, offset = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        ids: list[np.ndarray] = []
        waiting = 0

        def block() -> pa.RecordBatch:
            known = [doc_id for doc_id in doc_ids if doc_id is not None] or [None]
            values = [[file], [offset], [bits], [known[0]], [known[-1]], [doc_ids], [[len(x) for x in ids]], [pack(np.concatenate(ids), bits)]]
            kinds = [pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds, strict=True)],
                                              ["file", "offset", "bits", "first_id", "last_id", "doc_ids", "lengths", "payload"])

        for batch in batches:
            done = 0
            for texts in chunks(batch.column("text")):
                found = text_ids(texts)
                for doc_id, own in zip(batch.column("id").slice(done, len(texts)).to_pylist(), found, strict=True):
                    doc_ids.append(doc_id)
                    ids.append(np.append(own, np.uint32(end_id)))
                    waiting += len(ids[-1])
                    if waiting >= BLOCK_IDS:
                        yield block()
                        offset, doc_ids, ids, waiting = offset + waiting, [], [], 0
                done += len(texts)
        if ids:
            yield block()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(encode, BLOCK).write.option("compression", "zstd").parquet(path)


def map_documents(spark: SparkSession, path: str, value: Callable[[np.ndarray], int]) -> DataFrame:
    """Read token files: each document's ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``value`` of its ids."""
    blocks = spark.read.schema(BLOCK).parquet(path)
    sizes = blocks.groupBy("file").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                begin = np.cumsum(lengths) - lengths
                ids = unpack(row["payload"], row["bits"], int(lengths.sum()))
                values = [value(ids[b:b + n]) for b, n in zip(begin, lengths, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["file"]] * len(lengths), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                     pa.array(begin + row["offset"]), pa.array(lengths), pa.array(values, pa.int64())],
                    ["file", "doc_id", "at", "n_tokens", "value"])

    read_back = blocks.mapInArrow(read, "file int, doc_id long, at long, n_tokens long, value long")
    return read_back.join(bounded_broadcast(bases), "file") \
        .select("doc_id", (F.col("base") + F.col("at")).alias("start"), "n_tokens", "value")


def read_documents(spark: SparkSession, path: str, doc_ids: Sequence[int]) -> DataFrame:
    """The token ids of a few documents, as ``doc_id`` and the array ``ids`` with the end id.

    Spark reads the payload of those blocks alone whose bounds enclose a wanted
    id.  An id that several documents share gives a row for each, one that the
    files lack gives none.
    """
    wanted = sorted(set(doc_ids))
    enclosed = reduce(Column.__or__, [(F.col("first_id") <= i) & (F.col("last_id") >= i) for i in wanted], F.lit(False))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                begin = np.cumsum([0, *row["lengths"]])
                found = [k for k, doc_id in enumerate(row["doc_ids"]) if doc_id in wanted]
                ids = [unpack(row["payload"], row["bits"], row["lengths"][k], int(begin[k])).astype(np.int64) for k in found]
                yield pa.RecordBatch.from_arrays([pa.array([row["doc_ids"][k] for k in found], pa.int64()), pa.array(ids, pa.list_(pa.int64()))],
                                                 ["doc_id", "ids"])

    blocks = spark.read.schema(BLOCK).parquet(path).where(enclosed)
    return blocks.select("bits", "doc_ids", "lengths", "payload").mapInArrow(read, "doc_id long, ids array<long>")


def ids_checksum(ids: np.ndarray) -> int:
    """Unsigned crc32 of ids as little-endian 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


def token_index(docs: DataFrame) -> DataFrame:
    """Write the documents as token files in the shared folder and list what the files hold."""
    path = f"{run_dir(docs.sparkSession, 'tokens')}/blocks"
    write_token_files(docs, path)
    return map_documents(docs.sparkSession, path, ids_checksum).withColumnRenamed("value", "ids_crc32")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's token ids lie in the training files, with their checksum."""
    return token_index(spark.read.parquet(f"{folder}/documents.parquet"))

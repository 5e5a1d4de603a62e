"""How quality filters act together: what each removes, alone and after others, in every order.

The words of all texts form a sparse matrix, a row for each document and a
column for each word of the corpus.  It is stored in shards of compressed rows.
The sum of a row is the document's number of words, and its number of entries
that of distinct words.  With a few more facts these decide which filters a
document fails.  Documents that fail the same filters count together, so all
orders of the filters are worked out on a small table.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from presswire.llm.words import chunks, sums, text_bytes
from presswire.session import run_dir, shared_dir

# Bytes of text in a shard; a longer text is cut at white space and lies in several.
SHARD_BYTES = 16_000_000
# Words are numbered within buckets of their hashes; a word's column is its bucket and its place there.
# Column and code share a long on their way: a shard has fewer than 2^23 words, as each takes two bytes.
BUCKETS, PLACE_BITS, COLUMN_BITS = 1 << 16, 24, 40
SPACE = re.compile(r"[\x20\x09-\x0D]")
SYMBOLS = b"#$%&*|"
FILTERS = "ABCDE"
REPEATED = FILTERS.index("E")
STEP = ("filter_order", "step", "own", "earlier")
FACTS = ("n_chars", "n_upper", "n_symbols")


def _pieces(text: str) -> Iterator[str]:
    at = 0
    while at < len(text):
        space = SPACE.search(text, at + SHARD_BYTES)
        end = space.start() if space else len(text)
        yield text[at:end]
        at = end


def _shard(texts: pa.Array) -> list[pa.Scalar | np.ndarray]:
    """Row edges, word codes and counts of some texts, the words that the codes stand for, and the facts of each text."""
    split = pc.ascii_split_whitespace(texts)
    text_of, words = np.asarray(pc.list_parent_indices(split), np.int64), pc.list_flatten(split)
    filled = pc.greater(pc.binary_length(words), 0)
    coded = words.filter(filled).dictionary_encode()
    width = max(len(coded.dictionary), 1)
    cells, counts = np.unique(text_of[np.asarray(filled)] * width + np.asarray(coded.indices), return_counts=True)
    edges = np.searchsorted(cells, np.arange(len(texts) + 1) * width)

    data, bounds = text_bytes(texts)
    is_symbol = np.zeros(256, bool)
    is_symbol[list(SYMBOLS)] = True
    # Every code point has one byte that doesn't continue another.
    flags = ((data & 0xC0) == 0x80, (data >= 65) & (data <= 90), is_symbol[data])
    continued, upper, symbols = (np.diff(np.searchsorted(np.flatnonzero(flag), bounds)) for flag in flags)
    return [edges, cells % width, counts, coded.dictionary, np.diff(bounds) - continued, upper, symbols]


def term_shards(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The word counts of all texts as shards of compressed rows, whose codes each shard numbers by itself.

    ``docs`` keeps the other columns of the shard's documents.  Texts of a
    shard with ``part`` set are pieces of one long text, the document ``part``.
    """
    kept = [c for c in docs.columns if c != text_col]
    rows = docs.select(F.struct(*kept).alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = StructType().add("shard", "long").add("part", "long").add("docs", ArrayType(rows.schema["doc"].dataType)) \
        .add("edges", "binary").add("codes", "binary").add("counts", "binary").add("words", ArrayType(StringType()))
    for name in FACTS:
        schema = schema.add(name, ArrayType(LongType()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32

        def written(found: pa.Array, texts: pa.Array, part: int | None) -> pa.RecordBatch:
            edges, codes, counts, words, *facts = _shard(texts)
            whole = [pa.array([shard]), pa.array([part], pa.int64()), pa.ListArray.from_arrays([0, len(found)], found),
                     *[pa.array([x.astype("<i4").tobytes()]) for x in (edges, codes, counts)],
                     pa.ListArray.from_arrays([0, len(words)], words), *[pa.array([x], pa.list_(pa.int64())) for x in facts]]
            return pa.RecordBatch.from_arrays(whole, schema.names)

        for batch in batches:
            done = 0
            for texts in chunks(batch.column("text"), SHARD_BYTES):
                found = batch.column("doc").slice(done, len(texts))
                done += len(texts)
                long = np.asarray(pc.greater(pc.binary_length(texts), SHARD_BYTES))
                for i in np.flatnonzero(long):
                    part = shard
                    for piece in _pieces(texts[int(i)].as_py()):
                        yield written(found.slice(i, 1), pa.array([piece]), part)
                        shard += 1
                if not long.all():
                    yield written(found.filter(pa.array(~long)), texts.filter(pa.array(~long)), None)
                    shard += 1

    return rows.mapInArrow(encode, schema)


def term_columns(shards: DataFrame) -> DataFrame:
    """For each word of each shard (``shard``, ``code``, ``word``) the column ``term``, which the word has in all shards."""
    bucket = F.pmod(F.xxhash64("word"), F.lit(BUCKETS))
    place = F.dense_rank().over(Window.partitionBy("bucket").orderBy("word")).cast("long")
    return shards.select("shard", F.posexplode("words").alias("code", "word")).withColumn("bucket", bucket) \
        .withColumn("term", F.shiftleft("bucket", PLACE_BITS) + place).drop("bucket")


def term_matrix(docs: DataFrame, text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The document-term matrix in shards, and the columns of its words.

    ``terms`` gives the column of each code of a shard.  A shard's words are
    bounded by its text, so looking them up never gathers more than a shard.
    """
    path = f"{run_dir(docs.sparkSession, 'terms')}/shards"
    term_shards(docs, text_col).write.option("compression", "zstd").parquet(path)
    shards = docs.sparkSession.read.parquet(path)
    columns = term_columns(shards)
    both = F.shiftleft(F.col("code").cast("long"), COLUMN_BITS).bitwiseOR(F.col("term"))
    terms = columns.groupBy("shard").agg(F.sort_array(F.collect_list(both)).alias("both")) \
        .select("shard", F.transform("both", lambda b: b.bitwiseAND(F.lit((1 << COLUMN_BITS) - 1))).alias("terms"))
    return shards.drop("words").join(terms, "shard", "left"), columns


def document_facts(matrix: DataFrame) -> DataFrame:
    """Each document's kept columns, its ``n_words`` and ``n_terms`` (distinct words), and the facts of its text."""
    doc = matrix.schema["docs"].dataType.elementType
    shared_dir(matrix.sparkSession)
    numbers = ["n_words", "n_terms", *FACTS]
    schema = StructType().add("doc", doc).add("part", "long").add("terms", ArrayType(LongType()))
    for name in numbers:
        schema = schema.add(name, "long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                edges, codes, counts = (np.frombuffer(row[name].as_py(), "<i4") for name in ("edges", "codes", "counts"))
                docs, part = row["docs"].values, row["part"].as_py()
                # Only pieces of one text need their columns: a word may be in several of them.
                terms = [None] * len(docs) if part is None or row["terms"].values is None else [np.asarray(row["terms"].values)[codes]]
                yield pa.RecordBatch.from_arrays(
                    [docs, pa.array([part] * len(docs), pa.int64()), pa.array(terms, pa.list_(pa.int64())),
                     pa.array(sums(counts, edges)), pa.array(np.diff(edges).astype(np.int64)), *[row[name].values for name in FACTS]],
                    schema.names)

    rows = matrix.mapInArrow(read, schema).checkpoint()
    whole, pieces = rows.filter("part is null"), rows.filter("part is not null")
    distinct = pieces.select("part", F.explode("terms").alias("term")).distinct().groupBy("part").agg(F.count("*").alias("n_terms"))
    joined = pieces.groupBy("part").agg(F.first("doc").alias("doc"), *[F.sum(n).alias(n) for n in numbers if n != "n_terms"]) \
        .join(distinct, "part", "left").withColumn("n_terms", F.coalesce("n_terms", F.lit(0)))
    return whole.select("doc", *numbers).unionByName(joined.select("doc", *numbers)).select("doc.*", *numbers)


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents of each ``part`` counted by ``failed``, the bits of the filters they fail; good and toxic ones apart.

    ``docs`` has ``doc_id``, ``text`` and ``source``.  A null text is empty and
    a null source the empty string.  Of equal texts the one of the smallest id
    passes filter E, null being smallest; of rows equal in id and text one
    passes.  A document without a label is neither good nor toxic; one with
    several is good or toxic if any of them says so.
    """
    text = F.coalesce("text", F.lit(""))
    named = docs.select(F.col("doc_id").alias("id"), F.coalesce("source", F.lit("")).alias("part_of"),
                        F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))
    facts = document_facts(term_matrix(named)[0])
    fails = [F.col("n_words") < 200, 100 * F.col("n_terms") < 50 * F.col("n_words"),
             100 * F.col("n_upper") > 2 * F.col("n_chars"), F.col("n_symbols") > 0]
    bits = sum((F.when(f, 1 << k).otherwise(0) for k, f in enumerate(fails)), F.lit(0))
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                                            F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = facts.select("id", F.col("part_of").alias("part"), "digest", bits.alias("failed")).join(marks, "id", "left") \
        .fillna(0, ["good", "toxic"]).checkpoint()

    # Equal texts fail alike: all of them first count as repeated, then one of each text is taken back.
    firsts = rows.groupBy("digest").agg(F.min(F.struct("id", "part", "good", "toxic", "failed")).alias("f")).select("f.*")
    again = F.col("failed").bitwiseOR(F.lit(1 << REPEATED))
    columns = ["part", "good", "toxic"]
    counted = rows.select(*columns, again.alias("failed"), F.lit(1).alias("n")) \
        .union(firsts.select(*columns, again, F.lit(-1))).union(firsts.select(*columns, "failed", F.lit(1)))
    return counted.groupBy("part", "failed").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"),
                                                 F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def audit_orders(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every filter does at its place in every order of the filters, for each part.

    ``counts`` has ``part``, ``failed`` (bit k for the filter of place k in
    ``filters``), ``n``, ``good`` and ``toxic``.  A part has all orders and
    steps, with zeros where nothing happens; an empty table gives no rows.
    """
    bit = {f: 1 << k for k, f in enumerate(filters)}
    steps = [("".join(order), k + 1, bit[f], sum(bit[e] for e in order[:k])) for order in permutations(filters) for k, f in enumerate(order)]
    known = F.from_json(F.lit(json.dumps([dict(zip(STEP, step, strict=True)) for step in steps])),
                        "array<struct<filter_order: string, step: int, own: int, earlier: int>>")
    rows = counts.select("*", F.inline(known))
    fails, before = F.col("failed").bitwiseAND(F.col("own")) != 0, F.col("failed").bitwiseAND(F.col("earlier")) != 0

    def total(which, value="n"):
        return F.sum(F.when(which, F.col(value)).otherwise(0))

    found = rows.groupBy("part", "filter_order", "step", "own").agg(
        total(~fails & ~before).alias("kept"), total(fails & ~before).alias("removed"), total(fails & before).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"), total(fails & ~before, "good").alias("good_lost"),
        total(fails & ~before, "toxic").alias("toxic_lost"))
    removed = found.groupBy("part", "own").agg(F.sum("removed").alias("shapley"))
    return found.join(removed, ["part", "own"]).drop("own")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from the documents of each source, in every order of the filters."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return audit_orders(failure_counts(docs, spark.read.parquet(f"{folder}/labels.parquet")))

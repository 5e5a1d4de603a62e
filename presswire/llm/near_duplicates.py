"""Group near-duplicate texts: MinHash candidates, confirmed on full shingle sets, joined into components.

1. One pass over the texts makes each text's set of word shingles and a sketch
   of it: many universal hash minima, joined into bands.  Texts with equal sets
   become one node.
2. Nodes that share a band are a bucket.  Each is compared with a few hubs of
   its bucket, never with all: the sketches drop unlikely pairs, and the full
   sets decide.  The links give first components.
3. Buckets that still hold several components may hide links between nodes that
   are no hubs.  Their nodes are compared by sketch, two blocks at a time,
   leaving out the pairs within a component and those that the nodes' sizes and
   shared shingles rule out.  What is left is confirmed on full sets too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType, StructType

from presswire.llm.components import connected_components
from presswire.llm.words import chunks, lower_ascii, shingle_hashes, split_words, text_bytes, word_hashes
from presswire.session import shared_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.75
# 59 bands of 6 minima miss a pair of similarity 0.75 once in 100,000 times.
BANDS, ROWS = 59, 6
HUBS = 6
# Standard deviations by which a sketch's estimate may fall short of the similarity.
SLACK = 3.5
# Buckets of more nodes are compared in blocks.
BLOCK_NODES = 1000
# Nodes of larger buckets get the bound by shared shingles; counting those costs more than a few comparisons.
BOUNDED_NODES = 8
# Bits of the sieve that keeps most texts without a candidate from being moved.
SIEVE_BITS = 1 << 26
SKETCH = StructType().add("n", LongType()).add("node", LongType()).add("bands", ArrayType(LongType())).add("marks", BinaryType())


def _shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct shingles."""
    for chunk in chunks(texts):
        data, edges = text_bytes(chunk)
        words = split_words(lower_ascii(data), edges)
        hashes, first = shingle_hashes(word_hashes(words), words.first, SHINGLE_WORDS)
        for begin, end in zip(first[:-1], first[1:], strict=True):
            yield np.unique(hashes[begin:end])


def _minima(shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray, room: np.ndarray) -> np.ndarray:
    low = np.full(len(factors), 2**32 - 1, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), room.shape[1]):
        part = values[at:at + room.shape[1]]
        hashed = room[:, :len(part)]
        np.multiply(factors[:, None], part[None], out=hashed)
        np.add(hashed, shifts[:, None], out=hashed)
        np.minimum(low, hashed.min(axis=1), out=low)
    return low


@F.arrow_udf(SKETCH)
def sketch(texts: pa.Array) -> pa.Array:
    """Set size, node (a hash of the whole set), band keys and the low byte of each minimum; no node without words."""
    rng = np.random.default_rng(20)
    count = BANDS * ROWS
    factors = rng.integers(0, 2**31, count).astype(np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 2**32, count).astype(np.uint32)
    weights = rng.integers(0, 2**62, ROWS).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    room = np.empty((count, 256), np.uint32)
    places = np.arange(BANDS, dtype=np.uint64)
    sizes, nodes, bands, marks = [], [], [], []
    for shingles in _shingle_sets(texts):
        sizes.append(len(shingles))
        if not len(shingles):
            nodes.append(None), bands.append([]), marks.append(b"")
            continue
        low = _minima(shingles, factors, shifts, room)
        scrambled = (shingles ^ (shingles >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        nodes.append(int((scrambled ^ (scrambled >> np.uint64(32))).sum(dtype=np.uint64).astype(np.int64)))
        keys = (low.reshape(BANDS, ROWS).astype(np.uint64) * weights).sum(axis=1, dtype=np.uint64) + places
        keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x94D049BB133111EB) // np.uint64(8) * np.uint64(8) + places % np.uint64(HUBS)
        bands.append(keys.view(np.int64))
        marks.append(low.astype(np.uint8).tobytes())
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(bands, pa.list_(pa.int64())), pa.array(marks, pa.binary())],
        ["n", "node", "bands", "marks"])


def _least_agreement() -> float:
    """The part of equal marks below which a pair is almost surely less similar than asked."""
    least = SIMILARITY - SLACK * (SIMILARITY * (1 - SIMILARITY) / (BANDS * ROWS)) ** 0.5
    return least + (1 - least) / 256


@F.arrow_udf(BooleanType())
def _alike(one: pa.Array, other: pa.Array) -> pa.Array:
    width = BANDS * ROWS
    a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, width) for x in (one, other))
    return pa.array((a == b).mean(axis=1) >= _least_agreement())


@F.arrow_udf(BooleanType())
def _similar(one: pa.Array, other: pa.Array) -> pa.Array:
    """Whether the full shingle sets of two texts are similar enough."""
    found: list[bool] = []
    for at in range(0, len(one), 500):
        # Neighbouring pairs often share a text, whose set is then made once.
        sides = [x.slice(at, 500).dictionary_encode() for x in (one, other)]
        a_sets, b_sets = (list(_shingle_sets(side.dictionary)) for side in sides)
        for i, j in zip(*(side.indices.to_pylist() for side in sides), strict=True):
            both = len(np.intersect1d(a_sets[i], b_sets[j], assume_unique=True))
            found.append(both >= SIMILARITY * (len(a_sets[i]) + len(b_sets[j]) - both))
    return pa.array(found, pa.bool_())


def _sieved(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop most rows whose ``id`` isn't in ``ids``, by a bitmap of fixed size; over very many ids it only lets more pass."""
    spot = F.pmod(F.xxhash64("id"), F.lit(SIEVE_BITS))
    marked = ids.select(spot.alias("at")).groupBy(F.shiftright("at", 3).alias("byte")) \
        .agg(F.bit_or(F.pow(F.lit(2), F.col("at") % 8).cast("int")).alias("bits")).toPandas()
    bits = np.zeros(SIEVE_BITS // 8, np.uint8)
    bits[marked["byte"].to_numpy(np.int64)] = marked["bits"].to_numpy(np.uint8)
    sent = rows.sparkSession.sparkContext.broadcast(bits)

    @F.arrow_udf("boolean")
    def marked_spot(spots: pa.Array) -> pa.Array:
        at = np.asarray(spots)
        return pa.array((sent.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return rows.filter(marked_spot(spot))


def _fetch(pairs: DataFrame, nodes: DataFrame, side: str, columns: list[str]) -> DataFrame:
    """Add columns of the node on one side of each pair."""
    return pairs.join(nodes.select(F.col("node").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)


def _confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    both = _fetch(_fetch(pairs.select("a", "b"), texts, "a", ["text"]), texts, "b", ["text"])
    return both.filter(_similar("text_a", "text_b")).select("a", "b").checkpoint()


def _star_pairs(buckets: DataFrame) -> DataFrame:
    """Pair each node with the hub of each of its buckets.

    The hub is the least node after some bits are turned; which bits depends on
    the last three bits of the bucket, so a node meets several hubs.  The join
    has a key of its own (a one-to-one hash), so Spark can split a hot bucket.
    """
    turn = F.xxhash64(F.col("bucket").bitwiseAND(F.lit(7)))
    hubs = buckets.groupBy("bucket").agg(F.min(F.col("node").bitwiseXOR(turn)).alias("least"), F.count("*").alias("size")) \
        .filter("size > 1").select(F.xxhash64("bucket").alias("k"), F.col("least").bitwiseXOR(turn).alias("hub"), "size")
    return buckets.select(F.xxhash64("bucket").alias("k"), "node").join(hubs, "k").withColumnRenamed("k", "bucket")


def _compare_blocks(columns: list[str]):
    least = _least_agreement()

    def compare(table: pa.Table) -> pa.Table:
        """For each node of the low block, the nodes of the high block in other components that sketch, size and bound allow."""
        node, root, size, most, home, low, high = (np.asarray(table.column(c)) for c in columns)
        marks = np.frombuffer(b"".join(table.column("marks").to_pylist()), np.uint8).reshape(len(node), -1)
        far, found, partners = np.flatnonzero(home == high), [], []
        for i in np.flatnonzero(home == low):
            other = far[(root[far] != root[i]) & (size[far] <= most[i]) & (size[i] <= most[far])
                        & (np.minimum(size[far], size[i]) >= SIMILARITY * np.maximum(size[far], size[i]))
                        & ((node[far] > node[i]) | (low[i] < high[i]))]
            other = other[(marks[other] == marks[i]).mean(axis=1) >= least] if len(other) else other
            if len(other):
                found.append(node[i])
                partners.append(node[other])
        return pa.table({"a": pa.array(found, pa.int64()), "partners": pa.array(partners, pa.list_(pa.int64()))})

    return compare


def _shared_shingles(texts: DataFrame) -> DataFrame:
    """For each node, how many of its shingles occur in another of these nodes."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, shingles in zip(batch.column("node").to_pylist(), _shingle_sets(batch.column("text")), strict=True):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(shingles), node)), pa.array(shingles.view(np.int64))], ["node", "shingle"])

    rows = texts.select("node", "text").mapInArrow(spread, "node long, shingle long")
    alone = rows.groupBy("shingle").agg(F.count("*").alias("times"), F.min("node").alias("node")).filter("times = 1")
    return alone.groupBy("node").agg(F.count("*").alias("alone"))


def _hidden_pairs(stars: DataFrame, nodes: DataFrame, texts: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs that no hub has decided: nodes of one bucket in different components, neither of them its hub."""
    rows = stars.filter("node != hub and size > 2").select("bucket", "node", "size") \
        .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = rows.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high") \
        .select(F.xxhash64("bucket").alias("k"))
    rows = rows.withColumn("k", F.xxhash64("bucket")).join(mixed, "k", "left_semi").drop("k").checkpoint()
    large = rows.filter(F.col("size") > BOUNDED_NODES).select("node").distinct()
    alone = _shared_shingles(texts.join(large, "node", "left_semi"))
    # A link needs both sizes together to be at most 1 / s + 1 times the shingles that either end can share.
    reach = (1 + 1 / SIMILARITY) * (F.col("n") - F.coalesce("alone", F.lit(0))) - F.col("n")
    known = nodes.select("node", "n", "marks").join(alone, "node", "left").select("node", "n", "marks", F.floor(reach + 1e-6).alias("reach"))
    # Only in the large buckets have all of a node's possible partners been counted.
    most = F.when(F.col("size") > BOUNDED_NODES, F.col("reach")).otherwise(F.lit(2**62)).cast("long")
    rows = rows.join(known, "node").withColumn("most", most).drop("reach").filter(F.col("most") >= SIMILARITY * F.col("n"))
    blocks = F.ceil(F.col("size") / BLOCK_NODES).cast("int")
    # Each pair of blocks is a group of its own, so no group holds more than two blocks of a bucket.
    placed = rows.withColumn("home", F.pmod(F.xxhash64("node"), blocks).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))) \
        .withColumns({"low": F.least("home", "other"), "high": F.greatest("home", "other")}).drop("other")
    compare = _compare_blocks(["node", "root", "n", "most", "home", "low", "high"])
    found = placed.groupBy("bucket", "low", "high").applyInArrow(compare, "a long, partners array<long>")
    # Two nodes often meet in several buckets: their lists are merged before they become pairs.
    merged = found.groupBy("a").agg(F.array_distinct(F.flatten(F.collect_list("partners"))).alias("partners"))
    return merged.select("a", F.explode("partners").alias("b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id that a document reaches over links of
    similarity 0.75 or more; ``kept`` marks the document of that id.  A null,
    empty or blank text is linked with nothing.  Ids are whole numbers that name
    documents: rows of equal id stay or go together, and a null id stays.
    """
    shared_dir(docs.sparkSession)
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    drawn = named.select("id", sketch("text").alias("s")).select("id", "s.*").checkpoint()
    first = drawn.filter("node is not null").groupBy("node").agg(F.min("id").alias("id"))
    nodes = drawn.join(first, ["node", "id"])
    stars = _star_pairs(nodes.select("node", F.explode("bands").alias("bucket"))) \
        .select("bucket", "node", "hub", "size").checkpoint()
    shared = nodes.join(stars.select("node").distinct(), "node", "left_semi").select("node", "id", "n", "marks").checkpoint()
    texts = _sieved(named, shared).join(shared.select("id", "node"), "id").select("node", "text").checkpoint()

    pairs = stars.filter("node != hub").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
    compared = _fetch(_fetch(pairs, shared, "a", ["n", "marks"]), shared, "b", ["n", "marks"]) \
        .filter(F.least("n_a", "n_b") >= SIMILARITY * F.greatest("n_a", "n_b")).filter(_alike("marks_a", "marks_b"))
    links = _confirm(compared, texts)
    roots = connected_components(links).checkpoint()
    hidden = _confirm(_hidden_pairs(stars, shared, texts, roots), texts)
    roots = connected_components(links.union(hidden))

    rooted = first.join(roots, "node", "left").select("node", "id", F.coalesce("root", "node").alias("root"))
    least = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    grouped = rooted.join(least, "root").select("node", "component_id")
    found = drawn.select("id", "n", "node").join(grouped, "node", "left")
    component = F.coalesce("component_id", "id")
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
                        component.eqNullSafe(F.col("id")).alias("kept"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and which document of it stays."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))

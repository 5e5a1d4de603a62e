"""Judge urls by listed keys held in a cascade of Bloom filters.

A key is the end of a host name and the beginning of a path, such as
``example.net/en/``.  A url's keys are looked up in the list without a join: a
first filter encodes the listed keys, a second one the corpus's keys that the
first wrongly accepts, a third one the listed keys that the second wrongly
accepts, and so on until none is left.  The answer is exact for every key of
the corpus that the cascade was built over.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswire.session import shared_dir

BITS_PER_KEY = 10
PROBES = 5
# A cascade is sent to every executor; a longer list is looked up by a join.
MAX_LISTED = 20_000_000

# Rules of host ending and path beginning; the longest that fits a url decides.
ALLOWED = ("example.net/en/", "org/fr/")
BLOCKED = ("net/", "example.com/de/")
# Where no rule speaks, pages are kept out whose host name has one of these words between dots, hyphens or its ends,
# or one of the longer words anywhere: gambling, advertising, adult and spam.
UNWANTED_WORDS = ("ad", "ads", "adult", "adults", "advertising", "bet", "bets", "betting", "bingo", "cialis", "escort", "escorts", "jackpot",
                  "lottery", "pills", "poker", "roulette", "sex", "slots", "spam", "xxx")
UNWANTED_PARTS = ("adserver", "casino", "doubleclick", "gambling", "porn", "viagra")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def url_keys(host: Column, path: Column, path_lengths: Sequence[int]) -> Column:
    """All keys that a rule with a path of one of these lengths could have to fit the url, longest first."""
    labels = F.split(host, r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    begins = F.filter(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in sorted(path_lengths)]),
                      lambda p: p.isNotNull())
    keys = F.flatten(F.transform(ends, lambda e: F.transform(begins, lambda b: F.concat(e, b))))
    by_length = F.array_sort(F.transform(F.array_distinct(keys), lambda k: F.struct((-F.length(k)).alias("n"), k.alias("key"))))
    return F.when(host == "", F.array().cast("array<string>")).otherwise(F.transform(by_length, lambda k: k["key"]))


def unwanted_hosts(hosts: DataFrame) -> DataFrame:
    """The keys of all hosts in the column ``host`` whose names say that they are unwanted."""
    named = rf"(^|[^a-z0-9])({'|'.join(UNWANTED_WORDS)})([^a-z0-9]|$)|{'|'.join(UNWANTED_PARTS)}"
    return hosts.filter(F.col("host").rlike(named)).select(F.col("host").alias("key")).distinct()


def _probes(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    """The bits that belong to each hash in the filter of this level, one row per hash."""
    hashes = hashes.astype(np.uint64)[:, None] ^ np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    step = (mixed >> np.uint64(32)) | np.uint64(1)
    return (mixed + np.arange(PROBES, dtype=np.uint64) * step) % np.uint64(size)


def _passes(hashes: np.ndarray, level: int, bits: np.ndarray) -> np.ndarray:
    at = _probes(hashes, level, len(bits) * 8)
    return ((bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=1)


def contains(hashes: np.ndarray, cascade: Sequence[np.ndarray]) -> np.ndarray:
    """Whether each key is listed: the first filter that refuses it decides, by being even or odd."""
    listed = np.full(len(hashes), len(cascade) % 2 == 1)
    open_rows = np.arange(len(hashes))
    for level, bits in enumerate(cascade):
        passed = _passes(hashes[open_rows], level, bits)
        listed[open_rows[~passed]] = level % 2 == 1
        open_rows = open_rows[passed]
    return listed


def _filter_bits(keys: DataFrame, level: int, count: int) -> np.ndarray:
    """A Bloom filter of ``count`` keys; executors combine its bytes, so the driver gets each byte once."""
    size = max(64, BITS_PER_KEY * count + 7) // 8 * 8

    @F.arrow_udf("array<long>")
    def probes(hashes: pa.Array) -> pa.Array:
        at = _probes(np.asarray(hashes), level, size).astype(np.int64)
        return pa.ListArray.from_arrays(np.arange(0, at.size + 1, PROBES, dtype=np.int32), pa.array(at.ravel()))

    at = keys.select(F.explode(probes("key")).alias("at"))
    parts = at.groupBy(F.shiftright("at", 3).alias("byte")).agg(F.bit_or(F.expr("shiftleft(1, cast(at & 7 as int))")).alias("bits"))
    bits = np.zeros(size // 8, np.uint8)
    got = parts.toPandas()
    bits[got["byte"].to_numpy(np.int64)] = got["bits"].to_numpy(np.uint8)
    return bits


def _passing(keys: DataFrame, level: int, bits: np.ndarray) -> DataFrame:
    sent = keys.sparkSession.sparkContext.broadcast(bits)

    @F.arrow_udf("boolean")
    def passes(hashes: pa.Array) -> pa.Array:
        return pa.array(_passes(np.asarray(hashes), level, sent.value))

    return keys.filter(passes("key"))


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[np.ndarray]:
    """Filters that tell exactly which keys of ``universe`` are in ``listed``.

    Both tables have a column ``key`` of 64-bit key hashes.  Listed keys that
    the corpus lacks need no room.  Every level is built from the keys that all
    levels before it accepted, so each is a small part of the one before.
    """
    shared_dir(universe.sparkSession)
    universe = universe.select("key").distinct()
    inside = universe.join(listed.select("key").distinct(), "key", "left_semi").checkpoint()
    outside = universe.join(inside, "key", "left_anti").checkpoint()
    cascade, encoded, other = [], inside, outside
    while (count := encoded.count()) or not cascade:
        cascade.append(_filter_bits(encoded, len(cascade), count))
        encoded, other = _passing(other, len(cascade) - 1, cascade[-1]).checkpoint(), encoded
    return cascade


def _path_lengths(lists: Sequence[DataFrame]) -> list[int]:
    """The lengths that the paths of listed keys have."""
    length = F.length("key") - F.length(F.substring_index("key", "/", 1))
    found = reduce(DataFrame.union, lists).dropna().select(length.alias("n")).distinct().collect()
    return [row.n for row in found] or [0]


def judge_urls(pages: DataFrame, allowed: Sequence[str] | DataFrame = ALLOWED, blocked: Sequence[str] | DataFrame = BLOCKED,
               unwanted: Sequence[str] | DataFrame | None = None, url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each page; they replace columns of those names.

    Lists are keys, given as strings or as a table with a column ``key``; their
    paths may have any length.  The longest rule that fits decides, a blocking
    one before an allowing one that is equal; without a rule, pages of unwanted
    sites are blocked and others allowed.  Without a list of unwanted sites,
    their host names decide.  A null url, or one without ``://``, has no host,
    fits no rule and is allowed.
    """
    spark = pages.sparkSession
    shared_dir(spark)
    keyed = pages.withColumns({"host": host_of(F.col(url_col)), "path": path_of(F.col(url_col))})
    if unwanted is None:
        unwanted = unwanted_hosts(keyed.select("host"))
    listed = [keys.select("key") if isinstance(keys, DataFrame) else spark.createDataFrame([(k,) for k in keys], "key string")
              for keys in (blocked, allowed, unwanted)]
    keyed = keyed.withColumn("_keys", url_keys(F.col("host"), F.col("path"), _path_lengths(listed)))
    universe = keyed.select(F.explode("_keys").alias("key")).select(F.xxhash64("key").alias("key")).distinct().checkpoint()
    lists = [keys.select(F.xxhash64("key").alias("key")) for keys in listed]
    if sum(keys.count() for keys in lists) > MAX_LISTED:
        return _judge(_joined_places(keyed, lists))
    cascades = spark.sparkContext.broadcast([build_cascade(keys, universe) for keys in lists])

    @F.arrow_udf("array<int>")
    def places(hashes: pa.Array) -> pa.Array:
        """Place of the first key of each list among a url's keys, from 1; 0 if it has none."""
        counts = np.diff(np.asarray(hashes.offsets))
        flat, row = np.asarray(hashes.flatten()), np.repeat(np.arange(len(hashes)), counts)
        place = np.arange(len(flat)) - np.repeat(np.cumsum(counts) - counts, counts) + 1
        found = np.zeros((len(hashes), len(cascades.value)), np.int32)
        for k, cascade in enumerate(cascades.value):
            hits = np.flatnonzero(contains(flat, cascade))[::-1]
            found[row[hits], k] = place[hits]
        width = found.shape[1]
        return pa.ListArray.from_arrays(np.arange(0, found.size + 1, width, dtype=np.int32), pa.array(found.ravel()))

    return _judge(keyed.withColumn("_places", places(F.transform("_keys", lambda k: F.xxhash64(k)))))


def _joined_places(keyed: DataFrame, lists: Sequence[DataFrame]) -> DataFrame:
    """The same places by joining the keys with the lists, for lists too long to send to every executor."""
    found = keyed.select("_keys").distinct().select("_keys", F.posexplode(F.transform("_keys", lambda k: F.xxhash64(k))).alias("_at", "_key"))
    for k, keys in enumerate(lists):
        marked = keys.distinct().select(F.col("key").alias("_key"), F.lit(True).alias(f"_in_{k}"))
        found = found.join(marked, "_key", "left")
    first = [F.coalesce(F.min(F.when(F.col(f"_in_{k}"), F.col("_at") + 1)), F.lit(0)) for k in range(len(lists))]
    places = found.groupBy("_keys").agg(F.array(*first).alias("_places"))
    none = F.array(*[F.lit(0)] * len(lists))
    return keyed.join(places, "_keys", "left").withColumn("_places", F.coalesce("_places", none)).select(*keyed.columns, "_places")


def _judge(placed: DataFrame) -> DataFrame:
    block, allow, unwanted = (F.get("_places", F.lit(k)) for k in range(3))
    blocks = (block > 0) & ((allow == 0) | (block <= allow))
    rule = F.when(blocks, F.get("_keys", block - 1)).when(allow > 0, F.get("_keys", allow - 1))
    verdict = F.when(blocks, "block").when(allow > 0, "allow").when(unwanted > 0, "block").otherwise("allow")
    return placed.withColumns({"rule": rule, "verdict": verdict}).drop("_keys", "_places")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which crawled pages may be used, judged by their urls."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")

"""Find personal data: exact forms first, then further identifiers that are written and placed like those.

1. Fixed rules find e-mail addresses, internet addresses, payment cards and
   phone numbers.  They are the seeds.
2. A looser rule finds mentions: everything that has the form of such an
   identifier, seeds included.  Each mention has patterns: how it is written,
   and which words stand before it.
3. Mentions and patterns are the two sides of a graph.  A pattern is trusted
   when nearly all identifiers it leads to are known; what trusted patterns lead
   to becomes known, which may make more patterns trusted, and so on.

All steps are Spark expressions, joins and aggregates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswire.session import shared_dir

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)
MENTION = 4

# A match begins where the last one ended or where no character of its first part stands before,
# so a long run of such characters is read once and not from each of its places.
ADDRESS = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
RULES = {
    EMAIL: ADDRESS,
    IP: r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    # Whole runs of 13 to 19 digits with at most one space or hyphen between two.
    CARD: r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    PHONE: r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Seven to 19 digits, which may be in groups, or an e-mail address.
LOOSE = (ADDRESS + r"|(?<![A-Za-z0-9+.-])(?:[0-9]{1,3}(?:\.[0-9]{1,3}){3}|\+?\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,18})(?![A-Za-z0-9]|[.-][0-9])")
NUMBER = r"[0-9](?:[\x20().-]{0,2}[0-9]){3}"
CONTEXT_CHARS = 60

# A pattern is trusted if it leads to this many known identifiers at least, and they are this part of all it leads to.
LEAST_KNOWN = 3
TRUST = 0.8
ROUNDS = 5


def _digits(value: Column) -> Column:
    return F.translate(value, " ().-+", "")


def _luhn(value: Column) -> Column:
    digits = _digits(value)

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        twice = 2 * digit - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)


VALID: dict[int, Callable[[Column], Column]] = {
    EMAIL: lambda value: F.lit(True), IP: _is_ip, CARD: _luhn, PHONE: lambda value: F.length(_digits(value)).between(9, 15)}


def _kind(value: Column) -> Column:
    """The kind of identifier that a mention would be, by its form."""
    return (F.when(F.contains(value, F.lit("@")), EMAIL).when(value.rlike(r"^[0-9]{1,3}(?:\.[0-9]{1,3}){3}$"), F.when(_is_ip(value), IP))
            .when(value.startswith("+") | (F.length(_digits(value)) < 13), PHONE).otherwise(CARD))


def _hits(text: Column, rule: int, pattern: str, describe: Callable[[Column, Column], list[Column]]) -> Column:
    """All matches of a pattern: their ``size``, the ``gap`` since the last one, and what ``describe`` says of value and gap."""

    def each(gaps: Column) -> Column:
        return F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda value, i: F.struct(
            F.lit(rule).alias("rule"), F.length(F.get(gaps, i)).alias("gap"), F.length(value).alias("size"), *describe(value, F.get(gaps, i))))

    return F.transform(F.array(F.split(text, pattern, -1)), each)[0]


def _by_rule(rule: int) -> Callable[[Column, Column], list[Column]]:
    return lambda value, gap: [F.when(VALID[rule](value), rule).alias("kind"), F.lit(None).cast("string").alias("value"),
                               F.lit(None).cast("string").alias("before")]


def _mention(value: Column, gap: Column) -> list[Column]:
    return [_kind(value).alias("kind"), value.alias("value"), F.lower(F.right(gap, F.lit(CONTEXT_CHARS))).alias("before")]


def _all_hits(text: Column) -> Column:
    none = F.lit([]).cast("array<struct<rule:int,gap:int,size:int,kind:int,value:string,before:string>>")
    has_number, has_address = text.rlike(NUMBER), F.contains(text, F.lit("@"))
    return F.concat(F.when(has_address, _hits(text, EMAIL, RULES[EMAIL], _by_rule(EMAIL))).otherwise(none),
                    *[F.when(has_number, _hits(text, rule, RULES[rule], _by_rule(rule))).otherwise(none) for rule in (IP, CARD, PHONE)],
                    F.when(has_number | has_address, _hits(text, MENTION, LOOSE, _mention)).otherwise(none))


def _patterns(value: Column, before: Column) -> Column:
    """How a mention is written, and that with the word before it; and the two words before it."""
    written = F.regexp_replace(F.regexp_replace(value, "[0-9]", "9"), "[A-Za-z]+", "a")
    one, two = (F.regexp_extract(before, rf"((?:\S+\s+){{{n}}})$", 1) for n in (1, 2))
    return F.array(F.struct(F.lit("form"), written), F.struct(F.lit("word"), F.when(one != "", F.concat(one, written))),
                   F.struct(F.lit("words"), F.when(two != "", two)))


def discover(mentions: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """The identifiers (``kind``, ``item``) that trusted patterns lead to, from ``seed`` mentions on.

    ``mentions`` has ``kind``, ``item``, ``seed`` and ``patterns``.  An
    identifier counts once for a pattern, however often it is repeated.
    """
    edges = mentions.select("kind", "item", "seed", F.explode("patterns").alias("p")).filter(F.col("p.col2").isNotNull()) \
        .groupBy(F.xxhash64("kind", "item").alias("node"), F.xxhash64("kind", "p").alias("pattern")).agg(F.max("seed").alias("known"))
    # A repeated identifier is known everywhere if it is in one place.
    seeds = edges.filter("known").select("node").distinct()
    known = seeds.checkpoint()
    edges = edges.select("node", "pattern").checkpoint()
    found = known.count()
    for _ in range(rounds):
        # The joins have a key of their own, so that Spark can split a node or pattern with very many edges.
        marked = edges.withColumn("k", F.xxhash64("node")).join(known.select(F.xxhash64("node").alias("k"), F.lit(1).alias("known")), "k", "left")
        trusted = marked.groupBy("pattern").agg(F.count("known").alias("known"), F.count("*").alias("all")) \
            .filter((F.col("known") >= LEAST_KNOWN) & (F.col("known") >= TRUST * F.col("all")) & (F.col("known") < F.col("all")))
        reached = edges.withColumn("k", F.xxhash64("pattern")).join(trusted.select(F.xxhash64("pattern").alias("k")), "k", "left_semi").select("node")
        known = known.union(reached).distinct().checkpoint()
        before, found = found, known.count()
        if found == before:
            break
    return known


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``found``, the spans of personal data in order of kind and place.

    A span has ``kind`` (a place in ``KINDS``), ``start``, ``end`` (exclusive,
    in characters) and ``seed``, which tells whether a fixed rule found it.
    Spans of different kinds may overlap.  A null or empty text has none.  Every
    row gives a row, also where ids or whole rows are repeated; an empty table
    gives none.
    """
    shared_dir(docs.sparkSession)
    drawn = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                        _all_hits(F.coalesce(F.col(text_col), F.lit(""))).alias("hits")).checkpoint()
    read = Window.partitionBy("row", "rule").orderBy("place")
    placed = drawn.select("row", F.posexplode("hits").alias("place", "hit")).select("row", "place", "hit.*") \
        .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(read)).filter("kind is not null")
    spans = placed.groupBy("row", "kind", (F.col("end") - F.col("size")).alias("start"), "end").agg(
        F.min(F.col("rule") == F.lit(MENTION)).alias("loose"), F.max("value").alias("item"), F.max("before").alias("before")) \
        .withColumn("seed", ~F.col("loose")).checkpoint()

    mentions = spans.filter("item is not null")
    known = discover(mentions.select("kind", "item", "seed", _patterns(F.col("item"), F.col("before")).alias("patterns")))
    more = mentions.filter("not seed").withColumn("k", F.xxhash64(F.xxhash64("kind", "item"))) \
        .join(known.select(F.xxhash64("node").alias("k")), "k", "left_semi")
    columns = ["row", "kind", "start", "end", "seed"]
    each = spans.filter("seed").select(*columns).union(more.select(*columns)).groupBy("row") \
        .agg(F.sort_array(F.collect_list(F.struct(*columns[1:]))).alias("found"))
    none = F.lit([]).cast("array<struct<kind:int,start:bigint,end:bigint,seed:boolean>>")
    hit = drawn.filter(F.size("hits") > 0).select("row", "id").join(each, "row", "left").select("id", F.coalesce("found", none).alias("found"))
    return drawn.filter(F.size("hits") == 0).select("id", none.alias("found")).union(hit).withColumnRenamed("id", id_col)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """What personal data every document holds: counts by rule, a digest of the rules' spans, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    names = F.lit(list(KINDS))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    seeds = F.filter("found", lambda s: s["seed"])
    counts = [F.size(F.filter("found", lambda s: s["seed"] & (s["kind"] == k))).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(written(seeds), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))

"""A ledger of quality rules: every rule is evaluated once per text, policies are applied later.

The ledger holds each text's measurements and one failure bit per rule.  A
policy is a named, versioned set of rules; a text passes if none of them
failed.  Changing a policy, or asking what a rule costs, reads only the bits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

# Rule name to failure condition over the measurements; the place in this table is the rule's bit.
RULES: dict[str, Callable[[], Column]] = {
    "few_words": lambda: F.col("n_words") < 20,
    "repeated_words": lambda: 100 * F.col("n_repeat_words") > 30 * F.col("n_words"),
    "symbols": lambda: 10 * F.col("n_symbols") > F.col("n_words"),
    "repeated_lines": lambda: 10 * F.col("n_dup_lines") > 3 * F.col("n_lines"),
    "word_length": lambda: ~F.col("word_chars").between(2 * F.col("n_words"), 15 * F.col("n_words")),
    "shouting": lambda: 2 * F.col("n_upper") > F.col("word_chars"),
}


@dataclass(frozen=True)
class Policy:
    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", 1, ("few_words", "repeated_words"))
STANDARD = Policy("standard", 1, tuple(RULES))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _chars_of(text: Column, chars: str) -> Column:
    return F.length(text) - F.length(F.translate(text, chars, ""))


def repeated_window_words(words: Column, width: int = WINDOW) -> Column:
    """Number of words that lie in a run of ``width`` words found twice or more in the text."""

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - width)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(width)]))

    def covered(runs: Column) -> Column:
        placed = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(rows: Column) -> Column:
            twice = F.filter(rows, lambda r, i: F.get(rows, i - 1)["h"].eqNullSafe(r["h"]) | F.get(rows, i + 1)["h"].eqNullSafe(r["h"]))
            return F.array_sort(F.transform(twice, lambda r: r["i"]))

        def total(starts: Column) -> Column:
            steps = F.transform(starts, lambda s, i: F.least(F.lit(width), F.coalesce(F.get(starts, i + 1) - s, F.lit(width))))
            return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

        return _let(_let(placed, repeated), total)

    def count(runs: Column) -> Column:
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(covered(runs))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= width, 0).otherwise(_let(_let(hashed, windows), count))


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the measurements and ``failures``, the bits of the rules it fails.

    A null or empty text has no words and fails ``few_words``.  Words are runs
    of characters other than white space; lines end at a line feed and count
    only if they hold a word.
    """
    text = F.coalesce(F.col("_text"), F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACES, "") != "")
    measured = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).select(
        "_id",
        _let(words, lambda w: F.struct(F.size(w).alias("n_words"), repeated_window_words(w).alias("n_repeat_words"))).alias("w"),
        _let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
        .alias("l"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        _chars_of(text, SYMBOLS).cast("long").alias("n_symbols"),
        _chars_of(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ").cast("long").alias("n_upper"))
    flat = measured.select(
        F.col("_id").alias(id_col), F.col("w.n_words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        F.col("l.n_lines").cast("long").alias("n_lines"), F.col("l.n_dup_lines").cast("long").alias("n_dup_lines"),
        F.col("w.n_repeat_words").cast("long").alias("n_repeat_words"), "n_upper")
    bits = [F.when(fails(), F.lit(1 << k)).otherwise(F.lit(0)) for k, fails in enumerate(RULES.values())]
    return flat.withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


def passes(policy: Policy) -> Column:
    """Whether a ledger row passes ``policy``."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy costs: texts it fails, and texts that only it keeps out."""
    counts = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask)).alias("failed")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit"))
                                for r in policy.rules]))
    per_rule = counts.select("failed", "n", rules.alias("r"))
    return per_rule.groupBy(F.lit(policy.name).alias("policy"), F.lit(policy.version).alias("version"), "r.rule").agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("failed_only_this"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document and say whether the base and the standard policy keep it."""
    ledger = rule_ledger(spark.read.parquet(f"{folder}/documents.parquet"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes(BASE)).alias("base_failed"), passes(STANDARD).alias("kept"), "failures")

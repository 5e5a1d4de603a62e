"""Term statistics of cleaned text: frequencies, top terms, heavy hitters, vocabulary size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def explode_terms(tokens: DataFrame, words_col: str = "words", keep=("article_id", "section")) -> DataFrame:
    """One row per word.

    The outer form with a filter after it gives the same rows; a plain explode
    makes Spark test the array's size first, for which every text is cleaned again.
    """
    return tokens.select(*keep, F.explode_outer(words_col).alias("term")).where(F.col("term").isNotNull())


def term_frequencies(tokens: DataFrame, by: tuple[str, ...] = ("section",)) -> DataFrame:
    """Occurrences and document counts of each term per group; ``tokens`` has one row per document.

    A document gives each of its words once for the occurrences and each
    different word once more for the documents.  So one aggregation with
    map-side combining does, which holds terms, not pairs of term and document.
    """
    occurrences = F.transform("words", lambda w: F.struct(w.alias("term"), F.lit(False).alias("first")))
    firsts = F.transform(F.array_distinct("words"), lambda w: F.struct(w.alias("term"), F.lit(True).alias("first")))
    terms = tokens.select(*by, F.inline_outer(F.concat(occurrences, firsts))).where(F.col("term").isNotNull())
    return terms.groupBy(*by, "term").agg(F.count_if(~F.col("first")).alias("n"), F.count_if("first").alias("n_docs"))


def top_terms(freqs: DataFrame, k: int = 10, by: tuple[str, ...] = ("section",)) -> DataFrame:
    """The k most frequent terms per group (n desc, n_docs desc, term)."""
    order = Window.partitionBy(*by).orderBy(F.col("n").desc(), F.col("n_docs").desc(), F.col("term").asc())
    return freqs.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)


def term_drift(tokens: DataFrame, k: int = 10) -> DataFrame:
    """The k terms per section whose share of the section's words changed most between two periods.

    ``tokens`` has ``section``, ``serving`` (false: training period, true: serving
    period) and ``words``.  Sections without words in either period are left
    out.  Within a section all changes have the same denominator, so terms are
    ranked by exact numerators; ties go by term.
    """
    terms = explode_terms(tokens, keep=("section", "serving"))
    counts = terms.groupBy("section", "term").agg(F.count_if(~F.col("serving")).alias("n_train"),
                                                  F.count_if("serving").alias("n_serving"))
    sizes = counts.groupBy("section").agg(F.sum("n_train").alias("words_train"), F.sum("n_serving").alias("words_serving")) \
        .where((F.col("words_train") > 0) & (F.col("words_serving") > 0))
    exact = {c: F.col(c).cast("decimal(18,0)") for c in ("n_train", "n_serving", "words_train", "words_serving")}
    moved = F.abs(exact["n_serving"] * exact["words_train"] - exact["n_train"] * exact["words_serving"])
    order = Window.partitionBy("section").orderBy(F.col("moved").desc(), F.col("term").asc())
    change = F.col("n_serving") / F.col("words_serving") - F.col("n_train") / F.col("words_train")
    return counts.join(sizes, "section").withColumn("moved", moved) \
        .withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k) \
        .select("section", "rank", "term", "n_train", "n_serving", "words_train", "words_serving", change.alias("change"))


def heavy_hitters(tokens: DataFrame, support: float = 0.005, error: float = 0.0025) -> DataFrame:
    """Terms whose share of all words is at least ``support``; none below ``support - error``.

    Counts are exact: a distributed hash aggregation with map-side combining
    spills to disk, so memory per task stays bounded while every estimate is
    the true count.  The threshold sits midway between the two bounds.
    """
    counts = explode_terms(tokens, keep=()).groupBy("term").agg(F.count(F.lit(1)).alias("n_est"))
    total = tokens.agg(F.sum(F.size("words"))).first()[0] or 0
    return counts.where(F.col("n_est") >= F.lit((support - error / 2.0) * total))


def distinct_terms_estimate(tokens: DataFrame, rsd: float = 0.01, by: tuple[str, ...] = ("section",)) -> DataFrame:
    """HyperLogLog++ estimate of distinct terms per group (relative standard deviation ``rsd``)."""
    terms = explode_terms(tokens, keep=(*by,))
    return terms.groupBy(*by).agg(F.approx_count_distinct("term", rsd).cast("double").alias("n_terms_est"))

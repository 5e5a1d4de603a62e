"""The section-to-label dictionary: building it and looking labels up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presswire.operators.common import bounded_broadcast


def build_section_labels(articles: DataFrame) -> DataFrame:
    """Number sections from 0 by their newest article (ties: smaller article_id).

    Walking the articles newest first and numbering each unseen section is
    the same as ranking sections by their own newest article, so the plan is
    one aggregation per section and a rank over the (few) sections.
    """
    newest_first = F.struct((-F.unix_micros("published_at")).alias("t"), F.col("article_id").alias("id"))
    per_section = (articles.where(F.col("section").isNotNull() & F.col("published_at").isNotNull())
                   .groupBy("section")
                   .agg(F.min(newest_first).alias("first_seen"), F.count(F.lit(1)).alias("n_articles")))
    order = Window.orderBy("first_seen")
    return per_section.select("section", (F.row_number().over(order) - 1).cast("bigint").alias("label"),
                              "n_articles")


def attach_section_labels(articles: DataFrame, codes: DataFrame) -> DataFrame:
    """Articles whose section exactly matches a dictionary section, with its label."""
    return articles.join(bounded_broadcast(codes.select("section", "label")), "section", "inner")


def unseen_sections(articles: DataFrame, codes: DataFrame) -> DataFrame:
    """Sections missing from the dictionary, with the articles they drop and when."""
    missing = articles.where(F.col("section").isNotNull()).join(
        bounded_broadcast(codes.select("section")), "section", "left_anti")
    return missing.groupBy("section").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.min("published_at").alias("first_published_at"),
        F.max("published_at").alias("last_published_at"))


def extend_labels(codes: DataFrame, articles: DataFrame) -> DataFrame:
    """The dictionary with a new label for each section of ``articles`` that it lacks; ``is_new`` marks those.

    Labels already given never change, so saved models and sent messages keep
    their meaning.  New ones count up from the largest, in order of the newest
    article of each section (ties: smaller article_id); sections without a dated
    article come last, by name.  Extending the result again adds nothing.
    """
    top = codes.agg(F.max("label")).first()[0]
    newest_first = F.when(F.col("published_at").isNotNull(), F.struct((-F.unix_micros("published_at")).alias("t"), F.col("article_id").alias("id")))
    missing = articles.where(F.col("section").isNotNull()).groupBy("section").agg(F.min(newest_first).alias("newest")) \
        .join(bounded_broadcast(codes.select("section")), "section", "left_anti")
    # One row per section, so the rank is over few rows.
    place = F.row_number().over(Window.orderBy(F.col("newest").asc_nulls_last(), "section"))
    added = missing.select("section", (F.lit(-1 if top is None else top) + place).cast("bigint").alias("label"), F.lit(True).alias("is_new"))
    return codes.select("section", "label", F.lit(False).alias("is_new")).union(added)


def name_labels(df: DataFrame, codes: DataFrame, label_col: str, out_col: str) -> DataFrame:
    """Add the section name whose label equals ``label_col`` (a whole number), else null."""
    names = bounded_broadcast(codes.select(F.col("label").alias("_code"), F.col("section").alias(out_col)))
    key = F.when(F.col(label_col) == F.floor(F.col(label_col)), F.col(label_col).cast("bigint"))
    return df.withColumn("_key", key).join(names, F.col("_key") == F.col("_code"), "left").drop("_key", "_code")

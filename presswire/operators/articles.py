"""Article-level operators over flattened pages (see ``sources.pages``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswire.functions import records
from presswire.functions.language import detect_language
from presswire.functions.text import word_count
from presswire.operators.common import in_days, parse_day

ARTICLE_VALUE_COLUMNS = ["section", "published_at", "headline", "body", "page_id", "fetched_at"]


def validate_articles(flat: DataFrame) -> DataFrame:
    """Flag each article result with the first failing check, or mark it valid.

    Expects ``flatten_pages`` output (it carries the page status and whether
    ``fields`` was null).  Checks, in order: page_error, missing_id,
    missing_fields, missing_section, missing_headline, missing_body, bad_date.
    """
    reason = (F.when(F.coalesce(F.col("page_status") != F.lit("ok"), F.lit(True)), F.lit("page_error"))
              .when(F.col("article_id").isNull(), F.lit("missing_id"))
              .when(F.col("fields_missing"), F.lit("missing_fields"))
              .when(F.col("section").isNull(), F.lit("missing_section"))
              .when(F.col("headline").isNull(), F.lit("missing_headline"))
              .when(F.col("body").isNull(), F.lit("missing_body"))
              .when(F.col("published_at").isNull(), F.lit("bad_date")))
    return flat.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def dedupe_articles(flat: DataFrame) -> DataFrame:
    """Keep the copy of each article id fetched last; count all copies.

    Latest ``fetched_at`` wins, ties go to the smaller page_id, then the
    smaller position.  Each map task reduces its copies before the shuffle, so
    a hot id costs one row per task, not one per copy.  Every column is an
    aggregate of its own: those that a job doesn't use are never read.
    """
    order_key = F.struct(F.col("fetched_at"), (-F.col("page_id")).alias("p"), (-F.col("position")).alias("q"))
    return (flat.where(F.col("article_id").isNotNull())
            .groupBy("article_id")
            .agg(*[F.max_by(c, order_key).alias(c) for c in ARTICLE_VALUE_COLUMNS if c in flat.columns], F.count(F.lit(1)).alias("n_copies")))


def article_revisions(flat: DataFrame) -> DataFrame:
    """Articles whose (headline, body) changed between fetches.

    Two exact aggregations: first to distinct versions per id (grouping on
    the texts themselves, so comparison is exact, not by hash), then per id.
    """
    rows = flat.where(F.col("article_id").isNotNull())
    versions = rows.groupBy("article_id", "headline", "body").agg(
        F.count(F.lit(1)).alias("n"), F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
    per_id = versions.groupBy("article_id").agg(
        F.sum("n").alias("n_copies"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min("first").alias("first_fetched_at"),
        F.max("last").alias("last_fetched_at"),
        (F.count_distinct(F.struct("headline")) > 1).alias("headline_changed"),
        (F.count_distinct(F.struct("body")) > 1).alias("body_changed"))
    return per_id.where(F.col("n_versions") >= 2).select(
        "article_id", F.col("n_copies").cast("bigint"), "n_versions", "first_fetched_at", "last_fetched_at",
        "headline_changed", "body_changed")


def page_consistency_report(pages: DataFrame) -> DataFrame:
    """Check each page against its own paging fields and flag repeated fetches.

    A repeat is a page with the same query range and page number and an equal
    results array fetched earlier (ties: smaller page_id).  The repeat test
    groups on (range, page number, results) and ranks within the group, so
    only true copies meet in one task.
    """
    r = F.col("response")
    n_results = F.coalesce(F.size(r["results"]), F.lit(0))
    remaining = r["total"] - (r["currentPage"] - F.lit(1)) * r["pageSize"]
    expected = F.greatest(F.least(r["pageSize"], remaining), F.lit(0))
    base = pages.select(
        "page_id", "fetched_at", "from_date", "to_date", "page_number",
        n_results.cast("int").alias("n_results"), expected.cast("int").alias("expected_results"),
        r["status"].alias("status"), r["currentPage"].alias("current_page"), r["results"].alias("results"))
    first = Window.partitionBy("from_date", "to_date", "page_number", "results").orderBy("fetched_at", "page_id")
    ranked = base.withColumn("_rank", F.row_number().over(first))
    codes = F.array(
        F.when(F.coalesce(F.col("status") != F.lit("ok"), F.lit(True)), F.lit("status_not_ok")),
        F.when(~F.equal_null(F.col("current_page"), F.col("page_number")), F.lit("page_mismatch")),
        F.when(~F.equal_null(F.col("n_results"), F.col("expected_results")), F.lit("count_mismatch")),
        F.when(F.col("_rank") > 1, F.lit("repeat")))
    issues = F.array_sort(F.array_distinct(F.filter(codes, lambda c: c.isNotNull())))
    return ranked.select("page_id", "n_results", "expected_results", issues.alias("issues"))


def compose_article_text(articles: DataFrame, sep: str = "") -> DataFrame:
    """Headline, separator and body as the one text that is classified."""
    return articles.select("article_id", records.compose_text(F.col("headline"), F.col("body"), sep).alias("text"))


def filter_date_range(articles: DataFrame, from_date: str, to_date: str,
                      column: str = "published_at") -> DataFrame:
    """Articles published within the UTC days from_date..to_date, both inclusive."""
    return articles.where(in_days(F.col(column), from_date, to_date))


def ranges_overlap(first: tuple[str, str], second: tuple[str, str]) -> bool:
    a0, a1 = parse_day(first[0]), parse_day(first[1])
    b0, b1 = parse_day(second[0]), parse_day(second[1])
    return a0 <= b1 and b0 <= a1


def split_by_date(articles: DataFrame, train_range: tuple[str, str], test_range: tuple[str, str]) -> DataFrame:
    """Tag articles 'train' or 'test' by publication range; refuse overlapping ranges."""
    if ranges_overlap(train_range, test_range):
        raise ValueError(f"training range {train_range} overlaps evaluation range {test_range}")
    part = (F.when(in_days(F.col("published_at"), *train_range), F.lit("train"))
            .when(in_days(F.col("published_at"), *test_range), F.lit("test")))
    return articles.withColumn("part", part).where(F.col("part").isNotNull())


def hash_unit(seed: int, key: Column) -> Column:
    """A number in [0, 1) that depends only on the seed and the key."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 40)).cast("double") / float(1 << 40)


def random_split(articles: DataFrame, weights=(0.9, 0.1), seed: int = 12345,
                 names=("train", "test"), key: str = "article_id") -> DataFrame:
    """Assign each row a part by a seeded hash of its key.

    Unlike ``randomSplit``, the part does not depend on partitioning, row
    order or the other rows, so reruns and appended data keep assignments.
    """
    total = float(sum(weights))
    u = hash_unit(seed, F.col(key))
    expr = None
    bound = 0.0
    for name, weight in zip(names, weights):
        bound += weight / total
        expr = (F.when(u < F.lit(bound), F.lit(name)) if expr is None
                else expr.when(u < F.lit(bound), F.lit(name)))
    expr = expr.otherwise(F.lit(names[-1]))
    return articles.withColumn("part", expr)


def count_articles(articles: DataFrame) -> DataFrame:
    """Articles per section per UTC publication day."""
    return (articles.where(F.col("section").isNotNull() & F.col("published_at").isNotNull())
            .groupBy("section", F.to_date("published_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n")))


def latest_articles(articles: DataFrame, from_date: str, to_date: str, page_size: int = 200,
                    page: int = 1) -> DataFrame:
    """One page of the newest articles in a date range, as the search API pages them.

    ``orderBy(...).offset().limit()`` plans as a per-partition top-k and a
    merge, so only ``page * page_size`` rows per task ever move.
    """
    skip = (page - 1) * page_size
    ordered = (filter_date_range(articles.where(F.col("published_at").isNotNull()), from_date, to_date)
               .orderBy(F.col("published_at").desc(), F.col("article_id").asc()))
    top = ordered.limit(skip + page_size)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("published_at").desc(), F.col("article_id").asc())).cast("bigint"))
    return ranked.where(F.col("rank") > skip).select("rank", "article_id", "section", "published_at", "headline")


def weekly_section_share(articles: DataFrame) -> DataFrame:
    """Each section's share of the articles published per Monday-based UTC week."""
    counted = (articles.where(F.col("section").isNotNull() & F.col("published_at").isNotNull())
               .groupBy(F.to_date(F.date_trunc("week", "published_at")).alias("week_start"), "section")
               .agg(F.count(F.lit(1)).alias("n")))
    week = Window.partitionBy("week_start")
    return (counted.withColumn("week_total", F.sum("n").over(week))
            .withColumn("share", F.col("n") / F.col("week_total")))


def article_length_quantiles(articles: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of body length in words, per section.

    ``percentile_approx`` keeps a bounded summary per section (its size
    depends on ``accuracy``, not on the row count) and returns values that
    occur in the data, with rank error at most n / accuracy.
    """
    lengths = articles.where(F.col("section").isNotNull() & F.col("body").isNotNull()) \
        .select("section", word_count(F.col("body")).alias("len"))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    return lengths.groupBy("section").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "section", "n", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"))


def language_mix(articles: DataFrame) -> DataFrame:
    """Articles per section and detected language of headline followed by body."""
    rows = articles.where(F.col("section").isNotNull() & F.col("headline").isNotNull() & F.col("body").isNotNull())
    lang = detect_language(F.concat(F.col("headline"), F.col("body")))
    return rows.groupBy("section", lang.alias("lang")).agg(F.count(F.lit(1)).alias("n"))

"""Saved search-response pages, flattened to one row per article result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Publication times come as ISO-8601 UTC text with a literal Z, e.g. 2018-11-05T14:23:11Z.
PUBLICATION_DATE_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
PUBLICATION_DATE_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"


def parse_publication_date(col: Column) -> Column:
    """Timestamp of an exact ``yyyy-MM-ddTHH:mm:ssZ`` text, else null (never an error)."""
    return F.when(col.rlike(PUBLICATION_DATE_PATTERN),
                  F.try_to_timestamp(col, F.lit(PUBLICATION_DATE_FORMAT)))


def flatten_pages(pages: DataFrame) -> DataFrame:
    """One row per element of ``response.results``, repeated pages and ids included.

    Columns: page_id, fetched_at, position (0-based index in the page), the
    article fields as stored, published_at, plus the page's status for
    validation.  A page with no results gives no rows; missing nested fields
    give nulls.
    """
    exploded = pages.select(
        "page_id", "fetched_at", F.col("response.status").alias("page_status"),
        F.posexplode(F.col("response.results")).alias("position", "r"))
    return exploded.select(
        "page_id", "fetched_at", F.col("position").cast("int").alias("position"),
        F.col("r.id").alias("article_id"),
        F.col("r.sectionName").alias("section"),
        parse_publication_date(F.col("r.webPublicationDate")).alias("published_at"),
        F.col("r.fields.headline").alias("headline"),
        F.col("r.fields.bodyText").alias("body"),
        F.col("r.fields").isNull().alias("fields_missing"),
        "page_status")


def flatten_page_index(pages: DataFrame, headlines: bool = False) -> DataFrame:
    """The article rows without their texts, which are never read; with ``headlines`` these are there.

    Each field is taken from the array of results by itself, so the scan leaves
    out the others.
    """
    results = F.col("response.results")
    zipped = F.arrays_zip(results["id"].alias("id"), results["sectionName"].alias("section"),
                          results["webPublicationDate"].alias("published"), *([results["fields"]["headline"].alias("headline")] if headlines else []))
    return pages.select("page_id", "fetched_at", F.posexplode(zipped).alias("position", "r")).select(
        "page_id", "fetched_at", F.col("position").cast("int").alias("position"), F.col("r.id").alias("article_id"),
        F.col("r.section").alias("section"), parse_publication_date(F.col("r.published")).alias("published_at"),
        *(["r.headline"] if headlines else []))


ARTICLE_COLUMNS = ["page_id", "fetched_at", "position", "article_id", "section", "published_at",
                   "headline", "body"]


def read_article_pages(pages: DataFrame) -> DataFrame:
    """The flattened article rows with the public columns only."""
    return flatten_pages(pages).select(*ARTICLE_COLUMNS)

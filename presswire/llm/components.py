"""Connected components of a table of links, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (or not larger) neighbours to the smallest node around it.

    The smallest neighbour comes from a partial aggregate, and the join back
    uses another form of the key, so that Spark can split a node with very many
    links over several tasks.
    """
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = links.union(turned) if large else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("m")).select(F.xxhash64("a").alias("k"), F.col("a").alias("u"), F.least("a", "m").alias("m"))
    joined = around.withColumn("k", F.xxhash64("a")).join(least, "k").filter(F.col("a") == F.col("u"))
    if large:
        moved = joined.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return moved.filter(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """For links ``a`` to ``b`` the table ``node``, ``root``: the smallest node that each linked node reaches.

    Nodes are whole numbers.  Links to itself are passed over; without links
    the table is empty.  Each round is written to the checkpoint folder, and the
    rounds grow with the logarithm of the longest chain.
    """
    links = links.select("a", "b").filter(F.col("a") != F.col("b")).distinct().checkpoint()
    seen = None
    while True:
        links = _star(_star(links, large=True), large=False).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")) \
        .union(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())

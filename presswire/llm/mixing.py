"""Mix documents of many sources so that each source supplies its target share of words.

The mix works like a weighted fair queue.  Each source shuffles its documents
and queues them, then queues them all again in a new order for every further
pass it may make.  A queued copy gets a virtual finish time: the words its
source has queued up to and including it, divided by the source's target.  All
copies are sorted by finish time and served until the word budget is used up.

Since a queue is ordered by a hash, what is taken of it is every copy up to one
last hash.  So the texts are never sorted or joined by id: the slim table of
sizes finds the last hash of each queue, and each document compares its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswire.operators.common import bounded_broadcast
from presswire.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(totals: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                   passes: int = 2) -> DataFrame:
    """Add each source's ``target`` to a table of ``source`` and ``source_size``.

    Sources take the weights in turn, in order of their names with null last.
    Together they get ``share`` of all words; none gets more than ``passes``
    times its size, and what it can't use goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.array(*[F.lit(float(w)) for w in weights])[(F.row_number().over(by_name) - 1) % len(weights)]
    ranked = totals.withColumn("weight", weight).withColumn("most", F.lit(float(passes)) * F.col("source_size"))
    # The sources that fill up first come first; the rest share what those leave.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    waiting = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = ranked.withColumn("level", left / waiting).withColumn("place", F.row_number().over(order))
    open_level = F.when(F.col("level") * F.col("weight") < F.col("most"), F.struct("place", "level"))
    shared = F.min(open_level).over(everything)["level"]
    target = F.least("most", F.coalesce(shared * F.col("weight"), F.col("most")))
    return levels.withColumn("target", target).select("source", "source_size", "target")


def _spot(docs: DataFrame, id_col: str, text_col: str, source_col: str, pass_number: int) -> Column:
    return F.xxhash64(F.lit(pass_number), F.xxhash64(F.col(id_col), F.col(source_col), F.col(text_col)))


def _cut(queue: DataFrame, budget: float) -> float:
    """The finish time of the first copy that goes over the budget.

    The queue is sorted over its blocks, so their sums tell which block the
    budget ends in, and only that one is summed copy by copy.
    """
    spent = 0
    for block in queue.groupBy("block").agg(F.sum("size").alias("words")).orderBy("block").collect():
        if spent + block.words > budget:
            served = F.sum("size").over(Window.orderBy("finish").rangeBetween(Window.unboundedPreceding, Window.currentRow))
            inside = queue.filter(F.col("block") == block.block).select("finish", served.alias("served"))
            return inside.filter(F.col("served") > budget - spent).agg(F.min("finish")).first()[0]
        spent += block.words
    return float("inf")


def _serve(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, passes: int = 2, id_col: str = "doc_id",
           text_col: str = "text", source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """The documents, each whole in ``doc`` beside what the mix takes of it, and the queue of served copies."""
    shared_dir(docs.sparkSession)
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    spots = F.array(*[_spot(docs, id_col, text_col, source_col, k) for k in range(passes)])
    sized = docs.select(F.col(source_col).alias("source"), size.alias("size"), spots.alias("spots")).checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, share, passes).checkpoint()

    queued = sized.select("source", "size", F.posexplode("spots").alias("pass", "spot")) \
        .withColumn("part", F.shiftright("spot", 52))
    parts = queued.groupBy("source", "pass", "part").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("pass", "part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("source", "pass", "part", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("base"))
    known = targets.withColumnRenamed("source", "of")
    bases = bases.join(bounded_broadcast(known), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    within = Window.partitionBy("source", "pass", "part").orderBy("spot") \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    in_part = queued.withColumn("run", F.sum("size").over(within))
    same = [in_part["source"].eqNullSafe(bases["source"]), in_part["pass"] == bases["pass"],
            in_part["part"] == bases["part"]]
    finish = F.coalesce(F.try_divide(F.col("run") + F.col("base"), F.col("target")), F.lit(0.0))
    queue = in_part.join(bases, same).select(in_part["source"], in_part["pass"], "spot", "size", finish.alias("finish")) \
        .orderBy("finish").withColumn("block", F.spark_partition_id()).checkpoint()

    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    served = queue.filter(F.col("finish") < _cut(queue, budget))
    last = served.groupBy("source").agg(*[F.max(F.when(F.col("pass") == k, F.col("spot"))).alias(f"last_{k}")
                                          for k in range(passes)])
    ends = targets.join(last, targets["source"].eqNullSafe(last["source"]), "left") \
        .select(targets["source"].alias("of"), "source_size", "target", F.array(*[f"last_{k}" for k in range(passes)]).alias("last"))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col(source_col).alias("source"), size.alias("size"), spots.alias("spots")) \
        .join(bounded_broadcast(ends), F.col("source").eqNullSafe(F.col("of")))
    taken = F.zip_with("spots", "last", lambda spot, end: F.coalesce(spot <= end, F.lit(False)))
    return rows.select("doc", "source", "size", "source_size", "target", "spots", taken.alias("takes")), served


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """Add to each document how often the mix takes it.

    New columns: ``size`` (words), ``source_size``, ``target`` (the source's),
    ``copies`` (0 to ``passes``) and ``taken`` (words, repeats counted).  They
    replace columns of the same names.  A null text has size 0.  Null is a
    source of its own.  Rows that are equal in id, source and text are taken
    equally often.  The same rows give the same mix however they are
    partitioned; an empty table gives an empty mix.

    Options are ``weights``, ``share`` and ``passes``, as in ``source_targets``,
    and the column names ``id_col``, ``text_col`` and ``source_col``.
    """
    copies = F.size(F.filter("takes", lambda take: take))
    new = {"size": F.col("size"), "source_size": F.col("source_size"), "target": F.col("target"), "copies": copies, "taken": copies * F.col("size")}
    own = [F.col("doc")[c].alias(c) for c in docs.columns if c not in new]
    return _serve(docs, **options)[0].select(*own, *[column.alias(name) for name, column in new.items()])


def mixed_documents(docs: DataFrame, in_order: bool = False, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its own columns unchanged.

    ``in_order`` sorts the mix as its copies are served, so that every stretch of
    it holds the sources by their targets, and repeats lie far apart.  That moves
    all texts twice; leave it out if the reader sorts or shuffles anyway.
    Options are those of ``mix_sources``.
    """
    rows, served = _serve(docs, **options)
    copies = rows.select("doc", "source", F.posexplode(F.arrays_zip("takes", "spots")).alias("pass", "copy")).filter("copy.takes")
    if in_order:
        # Equal rows share their places in the queue.
        times = served.select(F.col("source").alias("of"), F.col("pass").alias("in_pass"), "spot", "finish").distinct()
        copies = copies.join(times, F.col("source").eqNullSafe(F.col("of")) & (F.col("pass") == F.col("in_pass"))
                             & (F.col("copy.spots") == F.col("spot"))).orderBy("finish", "spot")
    return copies.select("doc.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into the training mix."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")

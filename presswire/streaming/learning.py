"""A section classifier that learns from labelled messages as they arrive.

Naive Bayes learns nothing but sums, so each micro-batch adds those of its new
messages to the sums so far.  What a trigger reads and writes is its messages
and one number per label and hash bucket, however long the stream has run.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswire.functions.language import is_english
from presswire.functions.records import decode_record
from presswire.functions.text import clean_frame, usable_lexicon
from presswire.ml.bayes_sums import ALL_TEXTS, linear_model, text_sums
from presswire.ml.classifiers import TF, TrainedClassifier, hash_texts, text_stages
from presswire.ml.storage import save_model
from presswire.operators.common import bounded_broadcast
from presswire.session import shared_dir
from presswire.streaming.runner import run_to_end

SUMS_SCHEMA = "label bigint, bucket int, words bigint, texts bigint"


def classifier_of(sums: DataFrame, width: int) -> TrainedClassifier | None:
    """The classifier that the sums stand for; none if nothing was learned.

    What comes to Spark's driver has a cell for each label and bucket.
    """
    cells = sums.toPandas()
    sizes = cells[cells["bucket"] == ALL_TEXTS].sort_values("label")
    if sizes.empty:
        return None
    labels = sizes["label"].to_numpy()
    cells = cells[cells["bucket"] != ALL_TEXTS]
    words, texts_with = np.zeros((len(labels), width)), np.zeros(width)
    words[np.searchsorted(labels, cells["label"]), cells["bucket"]] = cells["words"]
    np.add.at(texts_with, cells["bucket"], cells["texts"])
    classifier = linear_model(sizes["texts"].to_numpy(float), words, texts_with)
    stages = [*text_stages(width), VectorAssembler(inputCols=[TF], outputCol="features"), classifier]
    return TrainedClassifier("naive_bayes", PipelineModel(stages), labels.tolist(), width)


def _newest(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """The last micro-batch whose sums are stored, or the last one before another."""
    stored = spark.read.schema(f"{SUMS_SCHEMA}, batch bigint").parquet(f"{path}/sums").select("batch")
    return (stored if before is None else stored.where(F.col("batch") < before)).agg(F.max("batch")).first()[0]


def _sums_of(spark: SparkSession, path: str, batch_id: int | None) -> DataFrame:
    if batch_id is None:
        return spark.createDataFrame([], SUMS_SCHEMA)
    return spark.read.schema(SUMS_SCHEMA).parquet(f"{path}/sums/batch={batch_id}")


def learned_sums(spark: SparkSession, path: str) -> DataFrame:
    """The words and texts per label and bucket that ``learn_from_stream`` has seen so far."""
    return _sums_of(spark, path, _newest(spark, path))


def newest_model(spark: SparkSession, path: str) -> str:
    """Folder of the newest complete model, for ``load_for_scoring``."""
    return f"{path}/models/{_newest(spark, path)}"


def learn_from_stream(messages: DataFrame, codes: DataFrame, lexicon: DataFrame, path: str, checkpoint: str, width: int = 1000) -> None:
    """Learn from the English messages of a stream that carry a label of ``codes``, each different value once.

    Every micro-batch writes a model of its own under ``path``, then the sums it
    stands for, so the newest sums always have a whole model.  A batch that is
    repeated after a failure starts again from the sums of the batch before it.
    A restart with the same checkpoint goes on with what was learned.
    """
    shared_dir(messages.sparkSession)
    entries = usable_lexicon(lexicon)
    labels = bounded_broadcast(codes.select("label").distinct())
    # The state remembers a digest of each value, not its text.
    decoded = messages.where(F.col("value").isNotNull()).select(F.sha2("value", 256).alias("digest"), decode_record(F.col("value")).alias("d")) \
        .where("d.error is null").select("digest", "d.label", "d.text").dropDuplicates(["digest"])

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = batch.join(labels, "label", "left_semi").where(is_english(F.col("text")))
        new = text_sums(hash_texts(clean_frame(known, "text", entries, ["digest"]), [width], ["label"]), width, "label")
        earlier = _sums_of(spark, path, _newest(spark, path, batch_id) if batch_id else None)
        sums = earlier.unionByName(new).groupBy("label", "bucket").agg(F.sum("words").alias("words"), F.sum("texts").alias("texts")).checkpoint()
        model = classifier_of(sums, width)
        if model:
            save_model(model, f"{path}/models/{batch_id}", codes, lexicon)
        sums.coalesce(1).write.mode("overwrite").parquet(f"{path}/sums/batch={batch_id}")

    run_to_end(decoded.writeStream.foreachBatch(each_batch), checkpoint)

"""From crawled documents to token files for training.

Each stage takes all documents that the one before it kept, and its result is
written before the next stage reads it, so a lost executor repeats one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswire.llm import contamination, languages, mixing, near_duplicates, token_files
from presswire.session import run_dir

# A text stays when at least this part of its letters is in known languages, one or several.
LEAST_KNOWN = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters, and those that are in no known language for the greater part."""
    model = languages.train(docs.filter(~languages.held_out()))
    labelled = languages.label_languages(docs, model)
    known = (F.col("lang_pred") != languages.UNDETERMINED) & (F.col("lang_known") >= LEAST_KNOWN)
    return labelled.filter(known).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    copies = near_duplicates.near_duplicate_groups(docs).filter(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    items = contamination.split_items(spark.read.parquet(f"{folder}/benchmark.parquet"))
    return contamination.find_leaks(docs, items).filter(F.size("leaks") == 0).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents as often as the weights of their sources ask for, up to twice."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents as token files and list what the files hold."""
    return token_files.token_index(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaked_benchmarks),
    ("source mix", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the list of token files' documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    written = run_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{written}/{place}")
        docs = spark.read.parquet(f"{written}/{place}")
    return docs

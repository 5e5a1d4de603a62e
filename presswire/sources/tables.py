"""Load the named tables of a folder, as batch or streaming DataFrames.

A table is ``<folder>/<name>.parquet``: either one Parquet file or a folder of
part files.  Both are read with the declared schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from presswire.sources.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table with its explicit schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def _local_file(path: str) -> str | None:
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" in local:
        return None
    return local if os.path.isfile(local) else None


# Files per micro-batch: a backlog is worked off in bounded batches.
DEFAULT_FILES_PER_TRIGGER = 1000


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Streaming read of one table: every Parquet file that lands in it is new input.

    A file stream source watches a folder.  When the table is a single file the
    source watches its parent folder, filtered to that file name.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    single = _local_file(path)
    if single is not None:
        return reader.option("pathGlobFilter", os.path.basename(single)).parquet(os.path.dirname(single))
    return reader.parquet(path)

"""Streaming readers of the dealer-network tables.

A table stored as a folder of Parquet files is read as a file stream of that folder; a
table stored as a single file is read from its parent folder with a file-name filter.
New files dropped into the folder are picked up by later micro-batches.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from autoledger.sources.tables import SCHEMAS, table_path


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over table ``name`` under ``base``, with its declared schema."""
    path = table_path(base, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(posixpath.basename(path))
    if single_file:
        return reader.option("pathGlobFilter", posixpath.basename(path)).parquet(posixpath.dirname(path))
    return reader.parquet(path)

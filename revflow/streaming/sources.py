"""Streaming reads of raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revflow.sources import progress
from revflow.sources.raw import RAW_SCHEMAS


def stream_table(spark: SparkSession, path: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the extract at ``path`` (a folder of Parquet files, or one file)
    under its declared schema; new files become new micro-batches."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if progress.is_dir(spark, path):
        return reader.parquet(path)
    parent, _, leaf = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", leaf).parquet(parent or ".")

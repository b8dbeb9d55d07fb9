"""Streaming sources: a folder of Parquet files that grows as new data lands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def open_file_stream(spark: SparkSession, path: str, schema: StructType,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files under ``path``.

    Files are taken oldest first; each trigger reads the files that landed
    since the previous one (at most ``max_files_per_trigger`` when given).
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)

"""Reading the Parquet tables a job works on.

Every reader takes the folder that holds the tables; nothing here names a
fixed location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """``<base_dir>/<name>.parquet`` as a DataFrame (columns pruned and filters pushed by Catalyst)."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread ``df`` over at least ``min_partitions`` tasks (default: the cluster's cores).

    A file written as one large row group is read by one task; heavy per-row
    work after it (parsing, fanning rows out to trees) would then run in that
    task alone.  Inputs already split into enough partitions are returned
    unchanged, so large tables pay no extra shuffle.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)

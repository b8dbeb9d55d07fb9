"""Idempotent micro-batch sinks and readers for their results.

``BatchTable`` writes micro-batch ``b`` to ``<root>/batch_id=<b>`` with
overwrite, so when a restarted query replays its last unfinished batch the
rewrite replaces the partial output instead of adding to it.  Running
aggregates in update mode emit the new totals of changed keys, so the
current value of a key is its row in the latest batch that touched it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# Triggers as keyword arguments of DataStreamWriter.trigger; the default
# processes everything available and stops, as a scheduled incremental run.
AVAILABLE_NOW = {"availableNow": True}


class BatchTable:
    """A table with one folder per micro-batch, written by ``foreachBatch``."""

    def __init__(self, root: str, transform=None):
        self.root = root.rstrip("/")
        self.transform = transform

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        out = self.transform(df, batch_id) if self.transform else df
        out.write.mode("overwrite").parquet(f"{self.root}/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """All batches, with ``batch_id`` from the folder names."""
        return spark.read.parquet(self.root)


def latest_per_key(batches: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """For each key (NULL a key of its own), the values from the latest batch holding it."""
    latest = batches.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def latest_batch(batches: DataFrame) -> DataFrame:
    """Rows of the newest batch only, for sinks that write a whole snapshot per batch."""
    newest = batches.agg(F.max("batch_id").alias("_newest"))
    return batches.join(F.broadcast(newest), F.col("batch_id") == F.col("_newest")).drop("_newest", "batch_id")


def run_until_done(*queries: StreamingQuery) -> None:
    """Wait for queries started with a finite trigger; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {q.exception()}")


def start(df: DataFrame, name: str, checkpoint: str, output_mode: str, sink: BatchTable,
          trigger: dict | None = None) -> StreamingQuery:
    """Start ``df`` into ``sink`` with its own checkpoint folder."""
    return (
        df.writeStream.queryName(name)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )

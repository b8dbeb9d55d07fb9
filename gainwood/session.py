"""Session helpers: where intermediate tables go and how lineage is cut.

Iterative jobs (tree growth, quantile narrowing) cut their lineage with
``DataFrame.checkpoint()`` into the folder the cluster names in
``spark.checkpoint.dir``.  That folder must be shared storage on a cluster;
only a local-mode session without one gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only where it is unset in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gainwood-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...) "
        "so iterative jobs can cut their lineage and survive executor loss"
    )


def output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for tables a job writes."""
    return f"{checkpoint_root(spark).rstrip('/')}/gainwood-{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, name: str = "step") -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and return a DataFrame reading it.

    One job, and the result no longer depends on the plan that made it, so a
    lost executor only costs re-reading the written files.
    """
    spark = df.sparkSession
    return write_table(df, output_dir(spark, name))


def remove_written(spark: SparkSession, df: DataFrame) -> None:
    """Delete the folder behind a table this run wrote with ``cut_lineage``.

    Only folders under the checkpoint root whose name this library chose are
    touched.
    """
    root = checkpoint_root(spark).rstrip("/")
    for f in df.inputFiles():
        folder = f.rsplit("/", 1)[0]
        if folder.startswith(root + "/gainwood-"):
            jvm = spark.sparkContext._jvm
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            return


def keep(df: DataFrame) -> DataFrame:
    """Persist a small derived table that several later steps read."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a DataFrame reading it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)

"""Tree jobs on the other shared tables: documents, embeddings and line items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gainwood.plans.jobs import tree_train_accuracy, tree_train_evaluate
from gainwood.sources.tables import read_table

EMBEDDING_SIZE = 64


def document_quality_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict a document's quality flag from its language, source and binned length."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "lang", "source", "n_chars")
    labels = read_table(spark, base_dir, "labels").select("doc_id", "quality")
    joined = docs.join(labels, on="doc_id").where(F.col("quality").isNotNull())
    table = joined.withColumn("label", F.col("quality").cast("string"))
    return tree_train_evaluate(table, "doc_id", ["lang", "source", "n_chars"], ["n_chars"], "label", "1", "0")


def embedding_class_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict an embedding's class from its 64 elements, each binned into quartiles."""
    emb = read_table(spark, base_dir, "embeddings").where(F.col("label").isNotNull())
    names = [f"e{i}" for i in range(EMBEDDING_SIZE)]
    wide = emb.select(
        "vec_id",
        F.col("label").cast("string").alias("label"),
        *[F.try_element_at("embedding", F.lit(i + 1)).alias(n) for i, n in enumerate(names)],
    )
    return tree_train_accuracy(wide, "vec_id", names, names, "label")


def lineitem_returnflag_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Throughput workload: a line item's return flag from status, discount and binned quantity."""
    li = read_table(spark, base_dir, "lineitem").where(F.col("l_returnflag").isNotNull())
    table = li.select(
        "l_orderkey",
        "l_linestatus",
        F.col("l_discount").cast("string").alias("l_discount"),
        "l_quantity",
        "l_returnflag",
    )
    return tree_train_accuracy(
        table, "l_orderkey", ["l_linestatus", "l_discount", "l_quantity"], ["l_quantity"], "l_returnflag"
    )

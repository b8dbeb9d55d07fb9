"""Confusion counts and binary classification metrics.

A row is a true positive when it is correct and positive, a true negative when
correct and negative, a false positive when wrong and predicted positive and
a false negative when wrong and predicted negative.  A row predicted as a
third label counts nowhere.  Metrics are NULL where a denominator is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gainwood.functions.expressions import safe_ratio

COUNT_COLUMNS = ["tp", "fp", "fn", "tn"]
METRIC_COLUMNS = ["precision", "recall", "accuracy", "f1"]


def _cells(actual: str, predicted: str, positive: str, negative: str) -> dict:
    a, p = F.col(actual), F.col(predicted)
    correct = a == p
    return {
        "tp": correct & (a == F.lit(positive)),
        "fp": ~correct & (p == F.lit(positive)),
        "fn": ~correct & (p == F.lit(negative)),
        "tn": correct & (a == F.lit(negative)),
    }


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add precision, recall, accuracy and F1 to a table with tp, fp, fn and tn."""
    tp, fp, fn, tn = (F.col(c) for c in COUNT_COLUMNS)
    precision = safe_ratio(tp, tp + fp)
    recall = safe_ratio(tp, tp + fn)
    accuracy = safe_ratio(tp + tn, tp + fp + fn + tn)
    out = counts.withColumns({"precision": precision, "recall": recall, "accuracy": accuracy})
    f1 = F.try_divide(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.withColumn("f1", f1)


def confusion_by_group(
    df: DataFrame,
    group_cols: Sequence[str],
    actual: str,
    predicted: str,
    positive: str,
    negative: str,
    count_col: str | None = None,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Confusion counts and metrics for each group present in ``df``, with ``extra`` aggregates.

    A row stands for one case, or for ``count_col`` equal ones.
    """
    times = F.lit(1) if count_col is None else F.col(count_col)
    cells = _cells(actual, predicted, positive, negative)
    counts = df.groupBy(*group_cols).agg(*[F.sum(F.when(c, times).otherwise(0)).alias(k) for k, c in cells.items()], *extra)
    return with_metrics(counts)


def split_metrics(
    df: DataFrame,
    split_col: str,
    actual: str,
    predicted: str,
    positive: str,
    negative: str,
    splits: Sequence[str] = ("train", "test"),
    group_cols: Sequence[str] = (),
    count_col: str | None = None,
) -> DataFrame:
    """One row per (group and) named split, present even when the split is empty.

    A row stands for one case, or for ``count_col`` equal ones.

    One aggregation with conditional counts, combined map-side, so rows are
    never shuffled; only the per-task partial counts are.
    """
    cells = _cells(actual, predicted, positive, negative)
    times = F.lit(1) if count_col is None else F.col(count_col)
    aggs = [
        F.coalesce(F.sum(F.when((F.col(split_col) == F.lit(s)) & c, times).otherwise(0)), F.lit(0)).alias(f"{i}_{k}")
        for i, s in enumerate(splits)
        for k, c in cells.items()
    ]
    one = df.groupBy(*group_cols).agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(s).alias("split"), *[F.col(f"{i}_{k}").alias(k) for k in COUNT_COLUMNS])
            for i, s in enumerate(splits)
        ]
    )
    return with_metrics(one.select(*group_cols, F.inline(rows)))


def accuracy_by_split(df: DataFrame, split_col: str, actual: str, predicted: str,
                      splits: Sequence[str] = ("train", "test")) -> DataFrame:
    """Rows, correct rows and accuracy per split, for many-class labels."""
    aggs = []
    for i, s in enumerate(splits):
        in_split = F.col(split_col) == F.lit(s)
        aggs.append(F.count_if(in_split).alias(f"{i}_n"))
        aggs.append(F.count_if(in_split & (F.col(actual) == F.col(predicted))).alias(f"{i}_c"))
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(s).alias("split"), F.col(f"{i}_n").alias("n_rows"), F.col(f"{i}_c").alias("n_correct"))
            for i, s in enumerate(splits)
        ]
    )
    return one.select(F.inline(rows)).withColumn("accuracy", safe_ratio(F.col("n_correct"), F.col("n_rows")))


def join_predictions(actual: DataFrame, predicted: DataFrame, id_col: str) -> DataFrame:
    """Inner equi-join of actual and predicted labels on the row id.

    An id that occurs k times on both sides gives k * k rows, exactly as an
    id-keyed evaluation pairs them.
    """
    return actual.join(predicted, on=id_col, how="inner")


def id_join_confusion(scored: DataFrame, group_cols: Sequence[str], id_col: str, actual: str, predicted: str,
                      positive: str, negative: str) -> DataFrame:
    """Confusion counts of the id join of actual and predicted labels, without forming its pairs.

    Joining ``(id, actual)`` to ``(id, predicted)`` on the id pairs each of
    an id's k rows with all k of its predictions, so a cell counts
    ``a_l * p_m`` pairs per id, where ``a_l`` counts actual labels ``l`` and
    ``p_m`` predictions ``m`` among the id's rows.  Per-id counts are
    combined map-side, so an id on a third of all rows costs one counter,
    not k * k rows.  Returns ``(*group_cols, tp, fp, fn, tn)``.
    """
    a, p = F.col(actual), F.col(predicted)
    per_id = scored.groupBy(*group_cols, id_col).agg(
        F.count(F.lit(1)).alias("_k"),
        F.count_if(a == F.lit(positive)).alias("_a_pos"),
        F.count_if(a == F.lit(negative)).alias("_a_neg"),
        F.count_if(p == F.lit(positive)).alias("_p_pos"),
        F.count_if(p == F.lit(negative)).alias("_p_neg"),
    )
    k, a_pos, a_neg, p_pos, p_neg = (F.col(c) for c in ("_k", "_a_pos", "_a_neg", "_p_pos", "_p_neg"))
    return per_id.groupBy(*group_cols).agg(
        F.sum(a_pos * p_pos).alias("tp"),
        F.sum((k - a_pos) * p_pos).alias("fp"),
        F.sum((k - a_neg) * p_neg).alias("fn"),
        F.sum(a_neg * p_neg).alias("tn"),
    )

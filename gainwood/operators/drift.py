"""How far the values of new rows lie from those of a baseline, from counts alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gainwood.operators.stats import null_safe_join


def _value_counts(df: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in features])
    return df.select(*group_cols, F.inline(pairs)).groupBy(*group_cols, "feature", "value").agg(F.count(F.lit(1)).alias("n"))


def value_drift(rows: DataFrame, baseline: DataFrame, features: Sequence[str], group_col: str) -> DataFrame:
    """Per group of ``rows`` and feature: ``n_rows``, ``unseen_share`` and ``distance`` to ``baseline``.

    ``unseen_share`` is the share of rows whose value no baseline row has; ``distance`` is half the sum of
    absolute differences between the values' shares, from 0 (same mix) to 1 (no value in common).  Values
    compare as stored and NULL is one of them.  Only values are joined: what a group lacks of the
    baseline follows from the shares that it has.
    """
    known = _value_counts(baseline, features)
    known = known.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("feature"))).select("feature", "value", "share")
    found = _value_counts(rows, features, [group_col])
    sizes = found.groupBy(group_col, "feature").agg(F.sum("n").alias("n_rows"))
    joined = null_safe_join(null_safe_join(found, known, ["feature", "value"], "left"), sizes, [group_col, "feature"])
    own, base = F.col("n") / F.col("n_rows"), F.coalesce("share", F.lit(0.0))
    return joined.groupBy(group_col, "feature", "n_rows").agg(
        (F.sum(F.when(F.col("share").isNull(), F.col("n")).otherwise(0)) / F.col("n_rows")).alias("unseen_share"),
        ((F.sum(F.abs(own - base)) + F.greatest(1 - F.sum(base), F.lit(0.0))) / 2).alias("distance"))

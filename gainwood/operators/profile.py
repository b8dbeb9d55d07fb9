"""Profiles of a table before training: value counts, cardinality, repeats, per-group entropy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gainwood.functions.expressions import clean_score, xlogx
from gainwood.session import keep


def _long_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    pairs = F.array(
        *[F.struct(F.lit(c).alias("feature"), F.lit(i).alias("position"), F.col(c).cast("string").alias("value"))
          for i, c in enumerate(columns)]
    )
    return df.select(F.inline(pairs))


def value_profile(df: DataFrame, columns: Sequence[str], unknown: str = "?") -> DataFrame:
    """Per column: rows, NULLs, unknown markers, distinct non-NULL values and the top value.

    Values compare as text exactly as stored; the top value is the most
    frequent non-NULL one, ties to the smallest text.  One map-side-combined
    count per (column, value), then a per-column aggregation.
    """
    counts = _long_text(df, columns).groupBy("feature", "position", "value").agg(F.count(F.lit(1)).alias("cnt"))
    present = F.col("value").isNotNull()
    return counts.groupBy("feature", "position").agg(
        F.sum("cnt").alias("n_rows"),
        F.coalesce(F.sum(F.when(~present, F.col("cnt"))), F.lit(0)).cast("bigint").alias("n_null"),
        F.coalesce(F.sum(F.when(F.col("value") == F.lit(unknown), F.col("cnt"))), F.lit(0)).cast("bigint").alias("n_unknown"),
        F.count_if(present).alias("n_distinct"),
        F.min_by(F.when(present, F.col("value")),
                 F.when(present, F.struct(-F.col("cnt"), F.col("value")))).alias("top_value"),
    )


def approx_cardinality(df: DataFrame, columns: Sequence[str], lg_k: int = 14) -> DataFrame:
    """Approximate distinct non-NULL values per column with mergeable HLL sketches.

    One global aggregation: each task builds one sketch per column, and the
    sketches merge in the final step of the aggregation.  ``lg_k`` 14 gives
    a relative standard error near 0.8%, far inside 5%.  Integer and text
    columns are sketched as they are; other types by their text, which is
    one-to-one for the types a table holds here (numbers, dates, timestamps).
    Text gets a one-character prefix first, because the sketch skips empty
    strings, and the empty string is a value of its own.
    """
    kinds = dict(df.dtypes)

    def sketchable(c: str):
        if kinds[c] in ("int", "bigint"):
            return F.col(c)
        return F.concat(F.lit("#"), F.col(c).cast("string"))

    one = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(sketchable(c), lg_k)).alias(f"_{i}")
                   for i, c in enumerate(columns)])
    rows = F.array(
        *[F.struct(F.lit(c).alias("feature"), F.col(f"_{i}").cast("double").alias("approx_distinct"))
          for i, c in enumerate(columns)]
    )
    return one.select(F.inline(rows))


def repeated_ids(df: DataFrame, id_col: str, time_col: str) -> DataFrame:
    """Ids on more than one row: rows, distinct versions (NULL equals NULL), first and last time.

    Repeated ids are found first with a narrow count on the id alone (combined
    map-side), and only their rows are grouped by every column, so the wide
    shuffle carries the few repeated rows instead of the whole table.
    """
    per_id = df.groupBy(id_col).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(id_col)
    repeated = df.join(per_id, on=id_col, how="left_semi")
    versions = repeated.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_cnt"))
    return versions.groupBy(id_col).agg(
        F.sum("_cnt").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min(time_col).alias("first_received"),
        F.max(time_col).alias("last_received"),
    )


def group_label_entropy(df: DataFrame, group_col: str, label_col: str, positive: str) -> DataFrame:
    """Per group (NULL a group): rows, positive rows, distinct labels and label entropy.

    Label counts per group are combined map-side, so a group holding a large
    share of all rows never gathers its rows in one task.
    """
    counts = df.groupBy(group_col, F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    agg = counts.groupBy(group_col).agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("label") == F.lit(positive), F.col("n"))), F.lit(0)).cast("bigint").alias("n_positive"),
        F.count(F.lit(1)).alias("n_labels"),
        F.sum(xlogx(F.col("n"))).alias("_s"),
    )
    ent = F.greatest(F.log("n_rows") - F.col("_s") / F.col("n_rows"), F.lit(0.0))
    return agg.select(
        group_col, "n_rows", "n_positive", "n_labels",
        F.when(F.col("n_labels") == 1, F.lit(0.0)).otherwise(clean_score(ent)).alias("entropy"),
    )


def bucket_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per (column, bucket), NULL a bucket of its own."""
    return _long_text(df, columns).groupBy("feature", F.col("value").alias("bucket")).agg(
        F.count(F.lit(1)).alias("n")
    )

"""Entropy, information gain and gain ratio from one count table.

Everything here derives from the **count table** ``(node, feature, value,
label, n)``: one scan of the rows, one map-side-combined aggregation, and a
shuffle of counts rather than rows.  A *node* is any grouping of rows: the
whole table, a state, or a tree node.

All scores use natural logarithms and come from sums of ``n ln n``::

    H(node)            = ln N - sum_l n_l ln n_l / N
    cond_entropy(f)    = (sum_v n_v ln n_v - sum_{v,l} n_vl ln n_vl) / N
    split_info(f)      = ln N - sum_v n_v ln n_v / N
    gain(f)            = H(node) - cond_entropy(f)
    gain_ratio(f)      = gain / split_info, or 0 when split_info is 0

so each level is a plain aggregation with no window sort.  Purity (every
value of a feature has one label) and a single-valued feature are decided
from counts, and scores are rounded to 12 places before they are compared,
so summation order cannot flip a tie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gainwood.functions.expressions import clean_score, xlogx

ALL = "_all"


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; the key columns appear once.

    The right side's keys are renamed first, so two tables derived from the
    same source never produce an ambiguous self-join condition.
    """
    renamed = right.select(
        *[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys]
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return left.join(renamed, on=cond, how=how).drop(*[f"_r_{k}" for k in keys])


def feature_label_counts(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Count table ``(*group_cols, feature, position, value, label, n)``.

    Every feature is compared as text exactly as stored; NULL is a value of its
    own.  ``position`` is the feature's place in ``features`` and breaks ties.
    """
    pairs = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.lit(i).alias("position"),
                F.col(f).cast("string").alias("value"),
            )
            for i, f in enumerate(features)
        ]
    )
    long = df.select(*group_cols, F.col(label_col).alias("label"), F.inline(pairs))
    return long.groupBy(*group_cols, "feature", "position", "value", "label").agg(
        F.count(F.lit(1)).alias("n")
    )


def node_label_counts(counts: DataFrame, node_keys: Sequence[str], slots: Column) -> DataFrame:
    """Label counts per node from the count table.

    Every open feature of a node partitions the same rows, so the sum over all
    (feature, value) cells is ``slots`` times the node's label count.
    """
    return (
        counts.withColumn("_slots", slots)
        .groupBy(*node_keys, "_slots", "label")
        .agg(F.sum("n").alias("_n_all"))
        .select(*node_keys, "label", F.expr("_n_all div _slots").alias("n"))
    )


def node_summary(label_counts: DataFrame, node_keys: Sequence[str]) -> DataFrame:
    """Per node: rows, label entropy, majority label (ties to the smallest) and label counts.

    Where ``n`` sums double weights, the majority compares shares rounded to 12 places.
    """
    agg = label_counts.groupBy(*node_keys).agg(
        F.sum("n").alias("n_rows"),
        F.sum(xlogx(F.col("n"))).alias("_s_l"),
        F.min_by("label", F.struct(-F.col("n"), F.col("label"))).alias("prediction"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("label", "n")))).alias("label_counts"),
    )
    if dict(agg.dtypes)["n_rows"] == "double":
        share = lambda e: F.struct((-clean_score(e["value"] / F.col("n_rows"))).alias("share"), e["key"].alias("label"))
        agg = agg.withColumn("prediction", F.array_min(F.transform(F.map_entries("label_counts"), share))["label"])
    entropy = F.log(F.col("n_rows")) - F.col("_s_l") / F.col("n_rows")
    return agg.withColumn("entropy", F.greatest(entropy, F.lit(0.0))).drop("_s_l")


def value_stats(counts: DataFrame, node_keys: Sequence[str], slot_keys: Sequence[str]) -> DataFrame:
    """Per (node, feature, value): rows, sum of n ln n over labels, number of labels."""
    return counts.groupBy(*node_keys, *slot_keys, "value").agg(
        F.sum("n").alias("n_v"),
        F.sum(xlogx(F.col("n"))).alias("s_vl"),
        F.count(F.lit(1)).alias("n_labels"),
    )


def split_scores(
    counts: DataFrame,
    nodes: DataFrame,
    node_keys: Sequence[str],
    slot_keys: Sequence[str],
) -> DataFrame:
    """Scores of every open feature of every node.

    ``counts`` is the count table, ``nodes`` the matching ``node_summary``.
    Returns ``(*node_keys, *slot_keys, n_rows, cond_entropy, gain, split_info,
    gain_ratio, min_branch, n_values, pure)``; the four scores are rounded to 12
    places.
    """
    vs = value_stats(counts, node_keys, slot_keys)
    ss = vs.groupBy(*node_keys, *slot_keys).agg(
        F.sum(xlogx(F.col("n_v"))).alias("s_v"),
        F.sum("s_vl").alias("s_vl"),
        F.min("n_v").alias("min_branch"),
        F.count(F.lit(1)).alias("n_values"),
        (F.max("n_labels") == 1).alias("pure"),
    )
    j = null_safe_join(ss, nodes.select(*node_keys, "n_rows", "entropy"), node_keys)
    return scores_from_sums(j, [*node_keys, *slot_keys]).drop("prediction", "label_counts")


def scores_from_sums(j: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rounded scores from per-(node, feature) sums joined with the node's rows and entropy.

    ``j`` holds ``s_v``, ``s_vl``, ``min_branch``, ``n_values``, ``pure``,
    ``n_rows`` and ``entropy``; other columns pass through.
    """
    n = F.col("n_rows")
    cond = F.when(F.col("pure"), F.lit(0.0)).otherwise(
        F.greatest((F.col("s_v") - F.col("s_vl")) / n, F.lit(0.0))
    )
    split_info = F.when(F.col("n_values") == 1, F.lit(0.0)).otherwise(
        F.greatest(F.log(n) - F.col("s_v") / n, F.lit(0.0))
    )
    gain = F.greatest(F.col("entropy") - cond, F.lit(0.0))
    ratio = F.when(split_info == 0, F.lit(0.0)).otherwise(gain / split_info)
    passthrough = [c for c in j.columns if c not in set(keys) | {"s_v", "s_vl", "entropy", "n_rows",
                                                                  "min_branch", "n_values", "pure"}]
    return j.select(
        *keys,
        "n_rows",
        clean_score(cond).alias("cond_entropy"),
        clean_score(gain).alias("gain"),
        clean_score(split_info).alias("split_info"),
        clean_score(ratio).alias("gain_ratio"),
        "min_branch",
        "n_values",
        "pure",
        *passthrough,
    )


# ---------------------------------------------------------------------------
# Table-level statistics: one "node" per group (or one for the whole table).


def _with_all(df: DataFrame, group_cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if group_cols:
        return df, list(group_cols)
    return df.withColumn(ALL, F.lit(0)), [ALL]


def table_scores(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """``split_scores`` of every feature over the whole table or each group.

    Returns ``(*group_cols, feature, position, n_rows, cond_entropy, gain,
    split_info, gain_ratio, min_branch, n_values, pure)``.
    """
    base, keys = _with_all(df, group_cols)
    counts = feature_label_counts(base, features, label_col, keys)
    nodes = node_summary(node_label_counts(counts, keys, F.lit(len(features))), keys)
    out = split_scores(counts, nodes, keys, ["feature", "position"])
    return out.drop(ALL) if not group_cols else out


def count_table_scores(counts: DataFrame, n_features: int, group_cols: Sequence[str] = ()) -> DataFrame:
    """``split_scores`` straight from a count table ``(*group_cols, feature, position, value, label, n)``.

    The table must hold every feature for every row counted (NULL values
    included), as ``feature_label_counts`` makes it; a running count table
    kept by a stream qualifies, so scores can be recomputed without rows.
    """
    base, keys = _with_all(counts, group_cols)
    nodes = node_summary(node_label_counts(base, keys, F.lit(n_features)), keys)
    out = split_scores(base, nodes, keys, ["feature", "position"])
    return out.drop(ALL) if not group_cols else out


def class_distribution(df: DataFrame, label_col: str) -> DataFrame:
    """Count and share of each label; the label table has one row per class."""
    counts = df.groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("label", "n", (F.col("n") / total).alias("prob"))


def label_entropy(df: DataFrame, label_col: str) -> DataFrame:
    """One row: labelled rows and label entropy in nats."""
    counts = df.groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    s = counts.agg(F.sum("n").alias("n_rows"), F.sum(xlogx(F.col("n"))).alias("s"))
    return s.select(
        "n_rows",
        clean_score(F.greatest(F.log("n_rows") - F.col("s") / F.col("n_rows"), F.lit(0.0))).alias("entropy"),
    )


def majority_label(df: DataFrame, label_col: str) -> DataFrame:
    """One row: the most frequent label, ties to the smallest, and its rows."""
    counts = df.groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    best = counts.agg(F.min_by(F.struct("label", "n"), F.struct(-F.col("n"), F.col("label"))).alias("b"))
    return best.select("b.label", "b.n")


def grouped_entropy(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Label entropy within each (feature, value): ``ln n_v - sum n ln n / n_v``."""
    vs = value_stats(counts, group_cols, ["feature", "position"])
    ent = F.greatest(F.log("n_v") - F.col("s_vl") / F.col("n_v"), F.lit(0.0))
    return vs.select(
        *group_cols,
        "feature",
        "position",
        "value",
        F.col("n_v").alias("n"),
        F.when(F.col("n_labels") == 1, F.lit(0.0)).otherwise(clean_score(ent)).alias("entropy"),
    )


def partition_sizes(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Rows per (feature, value): the branches a split on the feature would make."""
    return counts.groupBy(*group_cols, "feature", "position", "value").agg(F.sum("n").alias("n"))


def rank_by_cond_entropy(scores: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Rank 1 for the highest conditional entropy; ties keep the feature order."""
    w = Window.partitionBy(*group_cols).orderBy(F.desc("cond_entropy"), F.asc("position"))
    return scores.withColumn("rank", F.row_number().over(w))


def rank_by_gain_ratio(scores: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Rank 1 for the best split: highest gain ratio, then higher cond_entropy, then earlier."""
    w = Window.partitionBy(*group_cols).orderBy(
        F.desc("gain_ratio"), F.desc("cond_entropy"), F.asc("position")
    )
    return scores.withColumn("rank", F.row_number().over(w))


def best_split(scores: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """The winning feature per group by the split rule, as one aggregation."""
    base, keys = _with_all(scores, group_cols)
    best = base.groupBy(*keys).agg(
        F.max(
            F.struct(
                F.col("gain_ratio"),
                F.col("cond_entropy"),
                (-F.col("position")).alias("neg_position"),
                F.col("feature"),
            )
        ).alias("b")
    )
    return best.select(*group_cols, "b.feature", "b.gain_ratio", "b.cond_entropy")


def min_leaf_check(scores: DataFrame, min_samples_leaf: int = 1) -> DataFrame:
    """Whether a split on each feature would leave a branch under the minimum leaf size."""
    return scores.select(
        "feature",
        "position",
        F.col("min_branch").alias("min_branch_rows"),
        (F.col("min_branch") < F.lit(min_samples_leaf)).alias("too_small"),
    )

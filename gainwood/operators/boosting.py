"""Boosted trees for two classes: every new tree gives more weight to the rows that the last one got wrong.

This is AdaBoost over gain-ratio trees.  Rows that agree in features and label share one weight throughout,
so the loop works on distinct combinations with their counts.  A step is one fit, one walk and one sum;
the votes of all steps are counted in a last pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gainwood.operators.metrics import split_metrics
from gainwood.operators.tree import TreeModel, fit_trees, walk
from gainwood.session import cut_lineage, remove_written

#: An error is held this far from 0 and 1, so that a perfect tree's say stays finite.
LEAST_ERROR = 1e-10


def boost(df: DataFrame, features: Sequence[str], label_col: str, positive: str, n_trees: int = 9, max_depth: int = 3,
          split_col: str = "split") -> tuple[list[TreeModel], DataFrame, DataFrame]:
    """Boost trees 1 to ``n_trees`` on the rows whose ``split_col`` is 'train'.

    Training rows start with equal weights that always sum to 1.  A tree's ``error`` is the weight of the
    training rows that it gets wrong, its ``say`` is ``ln((1 - error) / error) / 2``; wrong rows' weights are
    then multiplied by e to the say and right rows' divided by it.

    Returns the trees, a table ``(tree_id, error, say)``, and the distinct rows with their count ``n`` and
    ``positives``, which tells for every tree whether it says ``positive``.  Labels are the two classes only.
    """
    spark = df.sparkSession
    train = F.col(split_col) == "train"
    rows = df.groupBy(split_col, F.col(label_col).alias("_label"), *features).agg(F.count(F.lit(1)).alias("n"))
    total = df.where(train).count()
    if not total:
        raise ValueError("cannot boost trees without training rows")
    kept = [split_col, "_label", *features, "n", "_weight", "positives"]
    state = cut_lineage(rows.withColumns({"_weight": F.lit(1.0 / total), "positives": F.array().cast("array<boolean>")}), "boosting-rows")
    models, says = [], []
    for tree in range(1, n_trees + 1):
        model = fit_trees(state.where(train), {tree: features}, "_label", max_depth, min_samples_leaf=0, weights={tree: F.col("_weight") * F.col("n")})
        walked = cut_lineage(walk(model, state, kept, paths=False).select(*kept, "predicted"), "boosting-rows")
        wrong = F.col("predicted") != F.col("_label")
        mass, missed = walked.where(train).agg(F.sum(F.col("_weight") * F.col("n")), F.sum(F.when(wrong, F.col("_weight") * F.col("n")).otherwise(0.0))).first()
        error = min(max(missed / mass, LEAST_ERROR), 1 - LEAST_ERROR)
        say = math.log((1 - error) / error) / 2
        scale = missed * math.exp(say) + (mass - missed) * math.exp(-say)
        written, state = state, walked.select(
            split_col, "_label", *features, "n",
            (F.col("_weight") * F.when(wrong, math.exp(say)).otherwise(math.exp(-say)) / scale).alias("_weight"),
            F.array_append("positives", F.col("predicted") == positive).alias("positives"))
        remove_written(spark, written)
        models.append(model)
        says.append((tree, error, say))
    return models, spark.createDataFrame(says, "tree_id int, error double, say double"), state.withColumnRenamed("_label", label_col).drop("_weight")


def boosted_metrics(rows: DataFrame, says: DataFrame, label_col: str, positive: str, negative: str, split_col: str = "split") -> DataFrame:
    """Metrics per split of the first 1, 2, ... trees together: ``(n_trees, split, error, say, tp, ...)``.

    A row is positive when the says of the trees that call it so sum to more than the others'.
    """
    weights = [(r["tree_id"], r["say"]) for r in says.orderBy("tree_id").collect()]  # one number per tree
    vote, votes = F.lit(0.0), []
    for tree, say in weights:
        vote = vote + F.when(F.col("positives")[tree - 1], say).otherwise(-say)
        votes.append(F.struct(F.lit(tree).alias("n_trees"), F.when(F.round(vote, 12) > 0, positive).otherwise(negative).alias("predicted")))
    cases = rows.select(split_col, label_col, "n", F.inline(F.array(*votes)))
    metrics = split_metrics(cases, split_col, label_col, "predicted", positive, negative, group_cols=["n_trees"], count_col="n")
    return metrics.join(says, F.col("n_trees") == F.col("tree_id")).drop("tree_id")

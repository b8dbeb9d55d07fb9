"""The train-and-evaluate job for any labelled table.

Given an id, ordered features (some of them numeric columns to bin into
quartiles) and a label, the job bins with cuts from all input rows, splits by
a seeded hash of the id, fits a gain-ratio tree or a random-subspace forest
on the training rows, scores every row and reports per-split results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gainwood.operators.forest import fit_forest, forest_predict
from gainwood.operators.metrics import accuracy_by_split, split_metrics
from gainwood.operators.prepare import bucketize, collect_cuts, quartile_cuts, with_split
from gainwood.operators.stats import rank_by_gain_ratio, table_scores
from gainwood.operators.tree import TreeModel, fit_trees, walk


def prepare_table(df: DataFrame, id_col: str, binned: Sequence[str], seed: int = 1) -> DataFrame:
    """Bin ``binned`` with exact quartile cuts of these rows and add the hash split."""
    cuts = collect_cuts(quartile_cuts(df, binned)) if binned else {}
    cuts = {c: cuts.get(c, (None, None, None)) for c in binned}
    return with_split(bucketize(df, cuts), id_col, seed)


def fit_on_training(prep: DataFrame, features: Sequence[str], label_col: str, max_depth: int = 7,
                    min_samples_leaf: int = 1, min_gain_ratio: float = 0.0) -> TreeModel:
    train = prep.where(F.col("split") == "train")
    return fit_trees(train, features, label_col, max_depth, min_samples_leaf, min_gain_ratio)


def predict_all(model: TreeModel, prep: DataFrame, features: Sequence[str], label_col: str) -> DataFrame:
    """``split``, ``actual`` and ``predicted`` for every prepared row (single tree)."""
    base = prep.select("split", F.col(label_col).alias("actual"), *features)
    return walk(model, base, ["split", "actual"], paths=False)


def tree_train_evaluate(df: DataFrame, id_col: str, features: Sequence[str], binned: Sequence[str],
                        label_col: str, positive: str, negative: str, max_depth: int = 7) -> DataFrame:
    """Confusion counts and metrics per split for the tree job."""
    prep = prepare_table(df, id_col, binned)
    model = fit_on_training(prep, features, label_col, max_depth)
    return split_metrics(predict_all(model, prep, features, label_col), "split", "actual", "predicted",
                         positive, negative)


def tree_train_accuracy(df: DataFrame, id_col: str, features: Sequence[str], binned: Sequence[str],
                        label_col: str, max_depth: int = 7) -> DataFrame:
    """Rows, correct rows and accuracy per split, for labels with many classes."""
    prep = prepare_table(df, id_col, binned)
    model = fit_on_training(prep, features, label_col, max_depth)
    return accuracy_by_split(predict_all(model, prep, features, label_col), "split", "actual", "predicted")


def forest_train_evaluate(df: DataFrame, id_col: str, features: Sequence[str], binned: Sequence[str],
                          label_col: str, positive: str, negative: str, n_trees: int = 9,
                          features_per_tree: int = 3, max_depth: int = 5) -> DataFrame:
    """Confusion counts and metrics per split for the random-subspace forest job."""
    prep = prepare_table(df, id_col, binned)
    train = prep.where(F.col("split") == "train")
    model = fit_forest(train, features, label_col, n_trees, features_per_tree, max_depth)
    base = prep.select("split", F.col(label_col).alias("actual"), *features)
    pred = forest_predict(model, base, ["split", "actual"], positive, negative)
    return split_metrics(pred, "split", "actual", "predicted", positive, negative)


def feature_ranking(df: DataFrame, features: Sequence[str], binned: Sequence[str], label_col: str) -> DataFrame:
    """Gain ratio with its parts for every feature over all rows, ranked best first."""
    cuts = collect_cuts(quartile_cuts(df, binned)) if binned else {}
    binned_df = bucketize(df, {c: cuts.get(c, (None, None, None)) for c in binned})
    ranked = rank_by_gain_ratio(table_scores(binned_df, features, label_col))
    return ranked.select("feature", "cond_entropy", "gain", "split_info", "gain_ratio",
                         F.col("rank").cast("int"))


def quartile_report(df: DataFrame, columns: Sequence[str], value_type: str = "double") -> DataFrame:
    return quartile_cuts(df, columns, value_type=value_type).select("feature", "n", "q1", "q2", "q3")

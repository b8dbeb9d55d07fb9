"""Multiway gain-ratio decision trees, grown one level per pass, as a node table.

The model is a DataFrame with one row per node::

    tree_id int, path array<string>, depth int, split_feature string,
    split_slot int, gain_ratio double, n_rows bigint, prediction string,
    label_counts map<string,bigint>

``path`` holds the branch values from the root (NULL is a branch value of its
own); ``(tree_id, path)`` is the key.  Several trees with their own ordered
feature lists share every pass, which is how a forest is trained.

Growth rule at a node with depth ``d`` and ``k`` open features (the root has
depth 0 and all features):

1. Score every open feature by gain ratio (rounded); the best has the highest
   ratio, then the higher conditional entropy, then comes earlier in the
   tree's feature order.
2. The node splits when the best feature's smallest branch has at least
   ``min_samples_leaf`` rows, its ratio exceeds ``min_gain_ratio``, and
   ``d < max_depth`` or ``k == 1`` or every branch is pure.
3. A split makes one child per value seen at the node, without the feature.
   If it was the last feature or every branch is pure, the children are
   leaves at once (so leaves may sit at ``max_depth + 1``); otherwise the
   children are scored on the next pass.

Training never moves rows to the driver.  Identical (features, label) rows
collapse into weighted rows first, their values packed into numbers (``gainwood.operators.codes``); each pass then runs one aggregation over
the rows at busy nodes (a count table keyed by node, feature, value and
label), derives all decisions from that table, and routes the rows of
splitting nodes to their children with a join against the split table.  A child
that few rows reach leaves the loop: all such nodes are finished in one last pass,
which shuffles each row once (``gainwood.operators.subtrees``).
"""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gainwood.functions.expressions import xlogx
from gainwood.operators.codes import RowCodes, row_codes
from gainwood.operators.descent import descend
from gainwood.operators.stats import node_summary, scores_from_sums, value_stats
from gainwood.operators.subtrees import SUBTREE_ROWS, grow_subtrees
from gainwood.session import cut_lineage, keep, remove_written, write_table

NODE_COLUMNS = [
    "tree_id",
    "path",
    "depth",
    "split_feature",
    "split_slot",
    "gain_ratio",
    "n_rows",
    "prediction",
    "label_counts",
]

#: Models with at most so many nodes are broadcast whole to the rows that they score.
BROADCAST_NODES = 1 << 17
#: In larger ones, nodes with more than this share of the training rows are broadcast.
TOP_SHARE = 1 / 256


def _per_tree(value, tree_ids: Sequence[int]) -> dict[int, object]:
    if isinstance(value, Mapping):
        return {int(t): value[t] for t in tree_ids}
    return {int(t): value for t in tree_ids}


def _lookup(values: Mapping[int, object], tree_id: Column) -> Column:
    """A per-tree parameter as a column: a literal when all trees agree, else a map lookup."""
    distinct = set(values.values())
    if len(distinct) == 1:
        return F.lit(next(iter(distinct)))
    return F.element_at(F.create_map(*[x for t in sorted(values) for x in (F.lit(t), F.lit(values[t]))]), tree_id)


@dataclass
class TreeModel:
    """A fitted tree or forest: the node table plus each tree's ordered features."""

    nodes: DataFrame
    features: dict[int, list[str]]
    label_col: str | Mapping[int, str]
    max_depth: int
    level_sizes: dict[int, int] = field(default_factory=dict)

    @property
    def tree_ids(self) -> list[int]:
        return sorted(self.features)

    def node_table(self) -> DataFrame:
        """Public columns of the node table (the internal slot is dropped)."""
        return self.nodes.select(
            "tree_id", "path", "depth", "split_feature", "gain_ratio", "n_rows", "prediction"
        )

    def feature_table(self) -> DataFrame:
        """``(tree_id, position, feature)`` for every tree, from the fitted parameters."""
        spark = self.nodes.sparkSession
        rows = [(t, i, f) for t in self.tree_ids for i, f in enumerate(self.features[t])]
        return spark.createDataFrame(rows, "tree_id int, position int, feature string")

    def save(self, path: str) -> TreeModel:
        """Write the node table and the feature table under ``path``; return the model read back."""
        nodes = write_table(self.nodes, f"{path}/nodes")
        write_table(self.feature_table(), f"{path}/features")
        return TreeModel(nodes, self.features, self.label_col, self.max_depth, dict(self.level_sizes))

    @classmethod
    def load(cls, spark: SparkSession, path: str, label_col: str) -> TreeModel:
        """A model from the tables that ``save`` wrote under ``path``, also in a later session."""
        features: dict[int, list[str]] = {}
        for row in spark.read.parquet(f"{path}/features").orderBy("tree_id", "position").collect():
            features.setdefault(row["tree_id"], []).append(row["feature"])
        nodes = spark.read.parquet(f"{path}/nodes")
        sizes = nodes_by_depth(nodes)
        return cls(nodes, features, label_col, max(sizes), sizes)


def stacked(models: Sequence[TreeModel]) -> TreeModel:
    """Single trees as one model, numbered in their order, so that one walk scores them all."""
    nodes, features, sizes = None, {}, {}
    for k, model in enumerate(models):
        (own,) = model.tree_ids
        numbered = model.nodes.withColumn("tree_id", F.lit(k))
        nodes = numbered if nodes is None else nodes.unionByName(numbered)
        features[k] = model.features[own]
        sizes = {d: sizes.get(d, 0) + model.level_sizes.get(d, 0) for d in {*sizes, *model.level_sizes}}
    return TreeModel(nodes, features, models[0].label_col, max(m.max_depth for m in models), sizes)


def _feature_name(features: Mapping[int, Sequence[str]], tree_id: Column, slot: Column) -> Column:
    lookup = F.create_map(
        *[x for t in sorted(features) for x in (F.lit(t), F.array(*[F.lit(f) for f in features[t]]))]
    )
    return F.element_at(F.element_at(lookup, tree_id), slot + 1)


def _tree_vectors(features: Mapping[int, Sequence[str]], weights: Mapping[int, Column] | None = None,
                  labels: Mapping[int, str] | None = None, codes: RowCodes | None = None) -> Column:
    """One (tree_id, vals) struct per tree: the row's values of that tree's features, as text or packed by ``codes``.

    With ``weights`` and ``labels``, fields ``w`` and ``label`` hold the row's weight and label in that tree.
    """
    return F.array(
        *[
            F.struct(
                F.lit(t).alias("tree_id"),
                (codes.pack(features[t]) if codes else F.array(*[F.col(f).cast("string") for f in features[t]])).alias("vals"),
                *([weights[t].alias("w")] if weights else []),
                *([F.col(labels[t]).alias("label")] if labels else []),
            )
            for t in sorted(features)
        ]
    )


def fit_trees(
    df: DataFrame,
    features: Sequence[str] | Mapping[int, Sequence[str]],
    label_col: str | Mapping[int, str],
    max_depth: int | Mapping[int, int] = 7,
    min_samples_leaf: int | Mapping[int, int] = 1,
    min_gain_ratio: float | Mapping[int, float] = 0.0,
    weight_col: str | None = None,
    weights: Mapping[int, Column] | None = None,
) -> TreeModel:
    """Grow one tree (a feature list, ``tree_id`` 0) or several (``{tree_id: features}``).

    ``max_depth``, ``min_samples_leaf`` and ``min_gain_ratio`` take one value
    for all trees or a ``{tree_id: value}`` map, so a parameter sweep trains
    all its trees in the same passes.  ``label_col`` takes such a map too, for trees
    that predict different columns of one type.  A NULL or empty label raises
    ``ValueError``; ``labelled_rows`` keeps the rows that have one.

    A row counts once, ``weight_col`` times, or in tree ``t`` ``weights[t]`` times;
    a tree does not see rows whose weight there is 0 or NULL.  Double weights
    replace row counts in every score, in ``n_rows`` and in majorities, which then
    compare shares rounded to 12 places; ``min_samples_leaf`` is a weight too.
    """
    feats: dict[int, list[str]] = (
        {0: list(features)} if not isinstance(features, Mapping) else {int(t): list(v) for t, v in features.items()}
    )
    if not feats or any(len(v) == 0 for v in feats.values()):
        raise ValueError("every tree needs at least one feature")
    depths = _per_tree(max_depth, list(feats))
    if min(depths.values()) < 0:
        raise ValueError("max_depth must be >= 0")
    leaf_sizes = _per_tree(min_samples_leaf, list(feats))
    ratios = {t: float(v) for t, v in _per_tree(min_gain_ratio, list(feats)).items()}

    if weights is None:
        weight = F.col(weight_col).cast("bigint") if weight_col else F.lit(1).cast("bigint")
        weights = dict.fromkeys(feats, weight)
    codes = row_codes(df, sorted({f for names in feats.values() for f in names}))
    collapsed = (
        (codes.numbered(df) if codes else df).select(F.explode(_tree_vectors(feats, weights, _per_tree(label_col, list(feats)), codes)).alias("t"))
        .where(F.col("t.w") > 0)
        .groupBy(F.col("t.tree_id").alias("tree_id"), F.col("t.vals").alias("vals"), F.col("t.label").alias("label"))
        .agg(F.sum("t.w").alias("w"))
        .select(
            "tree_id",
            F.array().cast("array<string>").alias("path"),
            F.array().cast("array<int>").alias("used"),
            F.lit(False).alias("leaf"),
            "vals",
            "label",
            "w",
        )
    )
    spark = df.sparkSession
    frontier = cut_lineage(collapsed, "tree-rows")
    if frontier.where(F.col("label").isNull() | (F.col("label").cast("string") == "")).take(1):
        remove_written(spark, frontier)
        raise ValueError(f"{label_col} holds NULL or empty labels: keep labelled rows only")
    written: list[DataFrame] = [frontier]
    levels: list[DataFrame] = []
    cached: list[DataFrame] = []
    small: DataFrame | None = None
    node = ["tree_id", "path"]
    while True:
        # A level's decisions are one row per node: small, cached rather than
        # written, and recomputable from the written frontier if a block is lost.
        decisions = keep(_level_decisions(frontier, feats, depths, leaf_sizes, ratios, codes))
        cached.append(decisions)
        levels.append(decisions.select(*NODE_COLUMNS).coalesce(1))
        tally = decisions.agg(F.count(F.lit(1)).alias("nodes"), F.count_if("split").alias("splits")).first()
        if tally["nodes"] == 0:
            raise ValueError("cannot fit a tree on an empty table")
        if tally["splits"] == 0:
            break
        # Rows of splitting nodes move to their child; children of a
        # last-feature or pure split travel flagged as leaves, so the next pass
        # only summarises them.
        splitting = decisions.where("split").select(
            *node, "split_slot", F.col("children_are_leaves").alias("_child_leaf")
        )
        vals = _texts(codes, feats)
        moved = cut_lineage(frontier.join(splitting, on=node).select(
            "tree_id",
            F.concat("path", F.array(F.element_at(vals, F.col("split_slot") + 1))).alias("path"),
            F.array_append("used", F.col("split_slot")).alias("used"),
            F.col("_child_leaf").alias("leaf"),
            "vals",
            "label",
            "w",
        ), "tree-rows")
        written.append(moved)
        # at most one node per SUBTREE_ROWS rows goes on here; the others are finished together
        busy = keep(moved.groupBy(*node).count().where(F.col("count") > SUBTREE_ROWS).select(*node))
        cached.append(busy)
        going_on = busy.count() > 0
        rest = moved.join(busy, node, "left_anti") if going_on else moved
        small = rest if small is None else small.unionByName(rest)
        if not going_on:
            break
        frontier = moved.join(busy, node, "left_semi")

    if small is not None:
        levels.append(grow_subtrees(small, feats, depths, leaf_sizes, ratios, codes).select(*NODE_COLUMNS))
    all_nodes = cut_lineage(functools.reduce(DataFrame.unionByName, levels), "tree-nodes")
    for table in cached:
        table.unpersist()
    for w in written:
        remove_written(spark, w)
    return TreeModel(all_nodes, feats, label_col, max(depths.values()), nodes_by_depth(all_nodes))


def nodes_by_depth(nodes: DataFrame) -> dict[int, int]:
    """How many nodes each depth has: one row per depth."""
    return {r["depth"]: r["count"] for r in nodes.groupBy("depth").count().collect()}


def _texts(codes: RowCodes | None, feats: Mapping[int, Sequence[str]]) -> Column:
    """The values of a row's features as text."""
    return codes.unpack(F.col("vals"), max(map(len, feats.values()))) if codes else F.col("vals")


def _level_decisions(frontier: DataFrame, feats, depths, leaf_sizes, ratios, codes: RowCodes | None) -> DataFrame:
    """All node rows of one depth, with each open node's split decision, from its rows.

    One job: label totals per node, the count table of open features per
    node, scores and the best feature per node.  Sums per value and per slot
    are combined before each shuffle, so a feature with very many values is
    never gathered in one task.
    """
    node_keys = ["tree_id", "path", "n_open", "leaf"]
    n_features = _lookup({t: len(names) for t, names in feats.items()}, F.col("tree_id"))
    rows = frontier.withColumn("n_open", n_features - F.size("used"))
    labels = rows.groupBy(*node_keys, "label").agg(F.sum("w").alias("n"))
    summary = node_summary(labels, node_keys)
    cells = (
        rows.where(~F.col("leaf"))
        .select(*node_keys, "label", "w", "used", F.posexplode(_texts(codes, feats)).alias("slot", "value"))
        .where(~F.array_contains(F.col("used"), F.col("slot")) & (F.col("slot") < n_features))
        .groupBy(*node_keys, "slot", "value", "label")
        .agg(F.sum("w").alias("n"))
    )
    keys = [*node_keys, "slot"]
    vs = value_stats(cells, node_keys, ["slot"])
    ss = vs.groupBy(*keys).agg(
        F.sum(xlogx(F.col("n_v"))).alias("s_v"),
        F.sum("s_vl").alias("s_vl"),
        F.min("n_v").alias("min_branch"),
        F.count(F.lit(1)).alias("n_values"),
        (F.max("n_labels") == 1).alias("pure"),
    )
    scored = scores_from_sums(ss.join(summary.select(*node_keys, "n_rows", "entropy"), on=node_keys), keys)
    best = scored.groupBy(*node_keys).agg(
        F.max_by(
            F.struct("slot", "gain_ratio", "min_branch", "pure"),
            F.struct(F.col("gain_ratio"), F.col("cond_entropy"), (-F.col("slot")).alias("neg_slot")),
        ).alias("b")
    )
    tree = F.col("tree_id")
    d = F.size("path")
    can_split = (
        F.col("b.slot").isNotNull()
        & (F.col("b.min_branch") >= _lookup(leaf_sizes, tree))
        & (F.col("b.gain_ratio") > _lookup(ratios, tree))
        & ((d < _lookup(depths, tree)) | (F.col("n_open") == 1) | F.col("b.pure"))
    )
    split = F.coalesce(can_split, F.lit(False))
    return summary.join(best, on=node_keys, how="left").select(
        "tree_id",
        "path",
        d.alias("depth"),
        F.when(split, _feature_name(feats, tree, F.col("b.slot"))).alias("split_feature"),
        F.when(split, F.col("b.slot")).alias("split_slot"),
        F.when(split, F.col("b.gain_ratio")).alias("gain_ratio"),
        "n_rows",
        "prediction",
        "label_counts",
        split.alias("split"),
        (split & ((F.col("n_open") == 1) | F.col("b.pure"))).alias("children_are_leaves"),
    )


def _step(key: Column, value: Column) -> Column:
    """The hash of a path that goes on with ``value``; a hash passes over NULL itself."""
    return F.xxhash64(key, value.isNull(), value)


def prefix_keys() -> Column:
    """Hashes of all beginnings of a node's ``path`` in its tree, from the root's to its own."""
    start = F.array(F.xxhash64(F.col("tree_id").cast("bigint")))
    return F.aggregate("path", start, lambda keys, value: F.concat(keys, F.array(_step(F.element_at(keys, -1), value))))


def walk(model: TreeModel, df: DataFrame, keep_cols: Sequence[str], trees_of: str | None = None, paths: bool = True) -> DataFrame:
    """Route every row of ``df`` down every tree of ``model``, or only down those that the array ``trees_of`` lists.

    Returns ``keep_cols`` plus ``tree_id``, ``predicted`` (the prediction of
    the node where the walk stops), ``node_path`` (that node; left out without ``paths``) and
    ``fell_back`` (true when the node has children but none matches the
    row's value, so the node's own majority is used).

    Rows pass the nodes at the top by one broadcast join per depth, on a 64-bit hash of the path.  A
    model of at most ``BROADCAST_NODES`` nodes is all top.  Of a larger one, these are the nodes with more
    than a small share of the training rows, whose number does not depend on the model's size.  Rows then
    meet the rest of the tree below their node in one shuffle (``gainwood.operators.descent``).
    """
    nodes = model.nodes.select(
        "tree_id", "depth", "n_rows", F.col("split_slot").alias("_c_slot"), F.col("prediction").alias("_c_pred"), "path")
    root = F.xxhash64(F.col("tree_id").cast("bigint"))
    top, depths, least = nodes, range(max(model.level_sizes, default=0) + 1), None
    if sum(model.level_sizes.values()) > BROADCAST_NODES:
        least = (nodes.where("depth = 0").agg(F.max("n_rows")).first()[0] or 0) * TOP_SHARE
        top = nodes.where(F.col("n_rows") > least)
        depths = range(top.agg(F.max("depth")).first()[0] + 1)

    rows = df.select(*keep_cols, F.explode(_tree_vectors(model.features)).alias("_t")).select(
        *keep_cols, F.col("_t.tree_id").alias("tree_id"), F.col("_t.vals").alias("_vals"))
    if trees_of:
        rows = rows.where(F.array_contains(trees_of, F.col("tree_id")))
    # _key: the node to look up next; NULL once a row has come to a leaf
    state = rows.withColumns({"_key": root, "predicted": F.lit(None).cast(model.nodes.schema["prediction"].dataType)})
    if paths:
        state = state.withColumn("_path", F.array().cast("array<string>"))
    tops = []
    for depth in depths:
        here = top.where(F.col("depth") == depth).select(F.aggregate("path", root, _step).alias("_c_key"), "_c_slot", "_c_pred")
        tops.append(here)
        value = F.element_at("_vals", F.col("_c_slot") + 1)
        hit, splits = F.col("_c_key").isNotNull(), F.col("_c_slot").isNotNull()
        state = state.join(F.broadcast(here), F.col("_key") == F.col("_c_key"), "left").select(
            *keep_cols, "tree_id", "_vals",
            F.when(splits, _step(F.col("_key"), value)).when(~hit, F.col("_key")).alias("_key"),
            F.when(hit, F.col("_c_pred")).otherwise(F.col("predicted")).alias("predicted"),
            *([F.when(splits, F.concat("_path", F.array(value))).otherwise(F.col("_path")).alias("_path")] if paths else []))
    going_on = F.col("_key").isNotNull()
    if paths:  # the last node that was found
        state = state.withColumn("_path", F.when(going_on, F.slice("_path", 1, F.greatest(F.size("_path") - 1, F.lit(0)))).otherwise(F.col("_path")))
    if least is not None:
        return descend(state, nodes.where(F.col("n_rows") <= least), tops, keep_cols, prefix_keys(), paths)
    return state.select(*keep_cols, "tree_id", "predicted", *([F.col("_path").alias("node_path")] if paths else []), going_on.alias("fell_back"))

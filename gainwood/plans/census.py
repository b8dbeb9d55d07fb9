"""Jobs on the census survey tables.

Each public function takes ``(spark, base_dir)`` — the folder holding the
Parquet tables — and returns a DataFrame.  The common chain is:

    respondents -> labelled rows -> quartile buckets (cuts from all labelled
    rows) -> hash split -> gain-ratio tree on the training rows -> scoring by
    joins against the node table -> confusion counts and metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gainwood.functions.expressions import utc_date
from gainwood.operators import stats
from gainwood.operators.drift import value_drift
from gainwood.operators.forest import bootstrap_weights, fit_forest, forest_predict, forest_votes, two_class_vote
from gainwood.operators.metrics import confusion_by_group, join_predictions, split_metrics
from gainwood.operators.prepare import (
    branch_rows,
    bucketize,
    collect_cuts,
    labelled_rows,
    quartile_cuts,
    select_features,
    with_split,
)
from gainwood.operators.profile import (
    approx_cardinality,
    bucket_counts as count_buckets,
    group_label_entropy,
    repeated_ids,
    value_profile,
)
from gainwood.operators.sweeps import Sweep, depth_sweep, min_leaf_sweep, sweep_predictions
from gainwood.operators.tree import TreeModel, fit_trees, walk
from gainwood.session import output_dir, write_table
from gainwood.sources.census import (
    BINNED,
    CATEGORICAL,
    FEATURES,
    ID,
    LABEL,
    NEGATIVE,
    POSITIVE,
    census_cuts,
    prepared,
    prepared_respondents,
    respondents,
    tracts,
    with_state,
)
from gainwood.sources.tables import read_table

TREE_DEPTH = 7
FOREST_DEPTH = 5
FOREST_TREES = 9
FOREST_FEATURES = 3
SCORE_COLUMNS = ["feature", "cond_entropy", "gain", "split_info", "gain_ratio"]


# ---------------------------------------------------------------------------
# building blocks shared by the jobs


def fit_census_tree(prep: DataFrame, max_depth=TREE_DEPTH, min_samples_leaf=1,
                    features=FEATURES) -> TreeModel:
    """The census tree on the training split of a prepared table."""
    train = prep.where(F.col("split") == "train")
    return fit_trees(train, features, LABEL, max_depth=max_depth, min_samples_leaf=min_samples_leaf)


def fit_census_forest(prep: DataFrame) -> TreeModel:
    train = prep.where(F.col("split") == "train")
    return fit_forest(train, FEATURES, LABEL, FOREST_TREES, FOREST_FEATURES, FOREST_DEPTH)


def scored_rows(model: TreeModel, prep: DataFrame) -> DataFrame:
    """Every prepared row with its tree prediction (single-tree models)."""
    base = prep.select(ID, "received_at", "split", F.col(LABEL).alias("actual"), *FEATURES)
    return walk(model, base, [ID, "received_at", "split", "actual"], paths=False)


def _scores(prep: DataFrame, group_cols=()) -> DataFrame:
    return stats.table_scores(prep, FEATURES, LABEL, group_cols)


def _labelled_binned(spark: SparkSession, base_dir: str) -> DataFrame:
    prep, _ = prepared_respondents(spark, base_dir)
    return prep


# ---------------------------------------------------------------------------
# statistics over the labelled, binned rows


def feature_label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count table: labelled rows by feature, value and label."""
    counts = stats.feature_label_counts(_labelled_binned(spark, base_dir), FEATURES, LABEL)
    return counts.select("feature", "value", "label", "n")


def partition_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled rows per value of each feature: the branches of a split on it."""
    counts = stats.feature_label_counts(_labelled_binned(spark, base_dir), FEATURES, LABEL)
    return stats.partition_sizes(counts).select("feature", "value", "n")


def grouped_entropy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label entropy within each value of each feature."""
    counts = stats.feature_label_counts(_labelled_binned(spark, base_dir), FEATURES, LABEL)
    return stats.grouped_entropy(counts).select("feature", "value", "n", "entropy")


def class_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and share of each label among labelled rows."""
    return stats.class_distribution(labelled_rows(respondents(spark, base_dir), LABEL), LABEL)


def label_entropy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label entropy of all labelled rows, in nats."""
    return stats.label_entropy(labelled_rows(respondents(spark, base_dir), LABEL), LABEL)


def majority_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most frequent label (ties to the smallest) and its rows."""
    return stats.majority_label(labelled_rows(respondents(spark, base_dir), LABEL), LABEL)


def conditional_entropy(spark: SparkSession, base_dir: str) -> DataFrame:
    return _scores(_labelled_binned(spark, base_dir)).select("feature", "cond_entropy")


def information_gain(spark: SparkSession, base_dir: str) -> DataFrame:
    return _scores(_labelled_binned(spark, base_dir)).select("feature", "gain")


def split_information(spark: SparkSession, base_dir: str) -> DataFrame:
    return _scores(_labelled_binned(spark, base_dir)).select("feature", "split_info")


def gain_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gain ratio of every census feature with its parts."""
    return _scores(_labelled_binned(spark, base_dir)).select(*SCORE_COLUMNS)


def min_leaf_check(spark: SparkSession, base_dir: str, min_samples_leaf: int = 1) -> DataFrame:
    scores = _scores(_labelled_binned(spark, base_dir))
    return stats.min_leaf_check(scores, min_samples_leaf).select("feature", "min_branch_rows", "too_small")


def rank_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """All features by conditional entropy, highest first, as the split search lists them."""
    ranked = stats.rank_by_cond_entropy(_scores(_labelled_binned(spark, base_dir)))
    return ranked.select("feature", "cond_entropy", F.col("rank").cast("int"))


def best_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature a gain-ratio tree splits the root on."""
    return stats.best_split(_scores(_labelled_binned(spark, base_dir)))


def gain_ratio_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gain ratio of every feature within each state (cuts from all labelled rows)."""
    prep = with_state(_labelled_binned(spark, base_dir), tracts(spark, base_dir))
    ranked = stats.rank_by_gain_ratio(_scores(prep, ["state"]), ["state"])
    return ranked.select("state", *SCORE_COLUMNS, F.col("rank").cast("int"))


def tract_label_entropy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label mix and entropy per census tract, a grouped aggregate over a skewed key."""
    lab = labelled_rows(respondents(spark, base_dir), LABEL)
    return group_label_entropy(lab, "tract_id", LABEL, POSITIVE)


# ---------------------------------------------------------------------------
# preparation steps over all respondents


def select_census_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The id, the eleven features and the label, exactly as stored."""
    return select_features(respondents(spark, base_dir), ID, FEATURES, LABEL)


def census_quartile_cuts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact nearest-rank quartile cuts of age, fnlwgt and hours_per_week over all rows."""
    return quartile_cuts(respondents(spark, base_dir), BINNED, value_type="bigint").select(
        "feature", "n", "q1", "q2", "q3"
    )


def census_quartile_bucketize(spark: SparkSession, base_dir: str) -> DataFrame:
    """All rows with the binned columns replaced by bucket labels (cuts from all rows)."""
    resp = respondents(spark, base_dir)
    return bucketize(resp, census_cuts(resp)).select(ID, "received_at", *BINNED)


def census_bucket_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per quartile bucket of each binned column."""
    resp = respondents(spark, base_dir)
    return count_buckets(bucketize(resp, census_cuts(resp)), BINNED)


def census_train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row's split from a seeded hash of its person id."""
    return with_split(respondents(spark, base_dir), ID).select(ID, "received_at", "split")


# Branch used by the branch-rows report: married civilians with a bachelor's degree, male.
REPORT_BRANCH = [("marital_status", "married-civilian"), ("education", "bachelors"), ("sex", "male")]


def census_branch_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows reaching one tree branch: every column on the path equals its value exactly."""
    return branch_rows(respondents(spark, base_dir), REPORT_BRANCH).select(ID, "received_at", LABEL)


def quartile_cuts_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact quartile cuts of the binned columns within each state."""
    resp = with_state(respondents(spark, base_dir), tracts(spark, base_dir))
    return quartile_cuts(resp, BINNED, group_cols=["state"], value_type="bigint").select(
        "state", "feature", "n", "q1", "q2", "q3"
    )


def quartile_cuts_approx(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Sketch quartiles within n/accuracy ranks of the exact index, plus exact n.

    One global aggregation of mergeable Greenwald-Khanna summaries: no sort,
    memory independent of the row count.
    """
    resp = respondents(spark, base_dir)
    aggs = []
    for i, c in enumerate(BINNED):
        aggs.append(F.count(c).alias(f"n{i}"))
        # counted from the top, the sketch's ceil(n * (1 - p))-th value is the one at index floor(n * p)
        aggs.append(F.percentile_approx(-F.col(c), [0.75, 0.5, 0.25], accuracy).alias(f"q{i}"))
    one = resp.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.col(f"n{i}").alias("n"),
                *[(-F.col(f"q{i}")[j]).cast("bigint").alias(f"q{j + 1}") for j in range(3)],
            )
            for i, c in enumerate(BINNED)
        ]
    )
    return one.select(F.inline(rows))


def census_split_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training and test sizes and positive training rows, as the job prints them."""
    lab = with_split(labelled_rows(respondents(spark, base_dir), LABEL), ID)
    return split_summary(lab, LABEL, POSITIVE)


def split_summary(df: DataFrame, label_col: str, positive: str, split_col: str = "split") -> DataFrame:
    """Rows and positive rows per split; both splits are always reported."""
    aggs = []
    for i, s in enumerate(("train", "test")):
        in_split = F.col(split_col) == F.lit(s)
        aggs += [F.count_if(in_split).alias(f"{i}_n"),
                 F.count_if(in_split & (F.col(label_col) == F.lit(positive))).alias(f"{i}_p")]
    rows = F.array(*[F.struct(F.lit(s).alias("split"), F.col(f"{i}_n").alias("n_rows"),
                              F.col(f"{i}_p").alias("n_positive")) for i, s in enumerate(("train", "test"))])
    return df.agg(*aggs).select(F.inline(rows))


# ---------------------------------------------------------------------------
# profiles over all rows


def feature_value_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, NULLs, '?' markers, distinct values and top value of every feature and the label."""
    prof = value_profile(respondents(spark, base_dir), [*FEATURES, LABEL])
    return prof.select("feature", "n_rows", "n_null", "n_unknown", "n_distinct", "top_value")


def feature_cardinality_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct values of every respondents column."""
    resp = respondents(spark, base_dir)
    return approx_cardinality(resp, resp.columns)


def duplicate_person_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person ids on several rows, telling exact repeats from corrections."""
    return repeated_ids(respondents(spark, base_dir), ID, "received_at")


# ---------------------------------------------------------------------------
# trees


def tree_model(spark: SparkSession, base_dir: str, **params) -> tuple[DataFrame, TreeModel]:
    prep, _ = prepared_respondents(spark, base_dir)
    return prep, fit_census_tree(prep, **params)


def tree_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the depth-7 census tree, write its node table and return it."""
    _, model = tree_model(spark, base_dir)
    saved = model.save(output_dir(spark, "census-tree"))
    return saved.node_table()


def tree_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every labelled respondent with the tree's prediction."""
    prep, model = tree_model(spark, base_dir)
    return scored_rows(model, prep).select(ID, "received_at", "split", "actual", "predicted")


def tree_model_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the fitted tree and its quartile cuts as tables, and score every labelled respondent from these alone."""
    prep, cuts = prepared_respondents(spark, base_dir)
    path = output_dir(spark, "census-tree")
    fit_census_tree(prep).save(path)
    rows = [(name, *map(lambda cut: None if cut is None else float(cut), triple)) for name, triple in cuts.items()]
    write_table(spark.createDataFrame(rows, "feature string, q1 double, q2 double, q3 double"), f"{path}/cuts")

    model = TreeModel.load(spark, path, LABEL)
    again, _ = prepared(respondents(spark, base_dir), cuts=collect_cuts(spark.read.parquet(f"{path}/cuts")))
    return scored_rows(model, again).select(ID, "received_at", "split", "actual", "predicted")


def census_train_evaluate_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole job: bin, split, fit the depth-7 tree, score both splits, report metrics."""
    prep, model = tree_model(spark, base_dir)
    return split_metrics(scored_rows(model, prep), "split", "actual", "predicted", POSITIVE, NEGATIVE)


def tree_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per node and label: rows of the training split reaching the node and their share."""
    _, model = tree_model(spark, base_dir)
    return node_label_report(model)


def node_label_report(model: TreeModel) -> DataFrame:
    return model.nodes.select(
        "tree_id", "path", "depth", "split_feature", "n_rows", F.explode("label_counts").alias("label", "n")
    ).select(
        "tree_id", "path", "depth", "split_feature", "label", "n",
        (F.col("n") / F.col("n_rows")).alias("prob"),
    )


def tree_feature_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split nodes, training rows and shallowest depth per feature the tree uses."""
    _, model = tree_model(spark, base_dir)
    return feature_usage(model)


def feature_usage(model: TreeModel) -> DataFrame:
    return (
        model.nodes.where(F.col("split_feature").isNotNull())
        .groupBy(F.col("split_feature").alias("feature"))
        .agg(F.count(F.lit(1)).alias("n_nodes"), F.sum("n_rows").alias("n_rows"),
             F.min("depth").cast("int").alias("min_depth"))
    )


def unseen_branch_fallbacks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split nodes where test rows stop because the node never saw their value."""
    prep, model = tree_model(spark, base_dir)
    test = prep.where(F.col("split") == "test")
    walked = walk(model, test.select(*FEATURES), [])
    stopped = walked.where("fell_back").groupBy("tree_id", F.col("node_path").alias("path")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    nodes = model.nodes.select("tree_id", "path", "split_feature")
    return stopped.join(nodes, on=["tree_id", "path"]).select("tree_id", "path", "split_feature", "n_rows")


def join_census_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual and predicted labels paired by an inner join on person_id."""
    prep, model = tree_model(spark, base_dir)
    scored = scored_rows(model, prep)
    actual = prep.select(ID, F.col(LABEL).alias("actual"))
    predicted = scored.select(ID, "predicted")
    return join_predictions(actual, predicted, ID).select(ID, "actual", "predicted")


def metrics_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts and metrics of the tree on the test split, per state."""
    prep, model = tree_model(spark, base_dir)
    test = prep.where(F.col("split") == "test")
    walked = walk(model, test.select(F.col(LABEL).alias("actual"), "tract_id", *FEATURES), ["actual", "tract_id"], paths=False)
    located = with_state(walked, tracts(spark, base_dir))
    return confusion_by_group(located, ["state"], "actual", "predicted", POSITIVE, NEGATIVE)


DEPTH_SWEEP = list(range(0, 8))
LEAF_SWEEP = [1, 10, 100, 1000]


def depth_sweep_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics of the census tree at every max_depth 0..7.

    One depth-7 fit; the shallower trees are read off its node table, and all
    eight are scored in one walk.
    """
    prep, _ = prepared_respondents(spark, base_dir)
    base = fit_census_tree(prep, max_depth=max(DEPTH_SWEEP))
    return _sweep_metrics(depth_sweep(base, DEPTH_SWEEP), prep, "max_depth")


def min_leaf_sweep_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics of the depth-7 tree for minimum leaf sizes 1, 10, 100 and 1000.

    One fit with leaf size 1; each larger size prunes it where a split's
    smallest child is under the size, and all four are scored in one walk.
    """
    prep, _ = prepared_respondents(spark, base_dir)
    base = fit_census_tree(prep, max_depth=TREE_DEPTH, min_samples_leaf=1)
    return _sweep_metrics(min_leaf_sweep(base, LEAF_SWEEP), prep, "min_samples_leaf")


def _sweep_metrics(model: Sweep, prep: DataFrame, param: str) -> DataFrame:
    cases = sweep_predictions(model, prep.select("split", F.col(LABEL).alias("actual"), *FEATURES), ["split", "actual"])
    metrics = split_metrics(cases, "split", "actual", "predicted", POSITIVE, NEGATIVE, group_cols=["tree_id"], count_col="n")
    sizes = model.nodes.groupBy("tree_id").agg(F.count(F.lit(1)).alias("n_nodes"))
    return metrics.join(sizes, on="tree_id").select(
        F.col("tree_id").cast("int").alias(param), "n_nodes", "split", "tp", "fp", "fn", "tn",
        "precision", "recall", "accuracy", "f1",
    )


# ---------------------------------------------------------------------------
# forests


def forest_model(spark: SparkSession, base_dir: str) -> tuple[DataFrame, TreeModel]:
    prep, _ = prepared_respondents(spark, base_dir)
    return prep, fit_census_forest(prep)


def census_forest_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nine random-subspace trees as one node table, written with each tree's features."""
    _, model = forest_model(spark, base_dir)
    saved = model.save(output_dir(spark, "census-forest"))
    return saved.node_table()


def _forest_keep(prep: DataFrame) -> DataFrame:
    return prep.select(ID, "received_at", "split", F.col(LABEL).alias("actual"), *FEATURES)


def census_forest_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    prep, model = forest_model(spark, base_dir)
    return forest_predict(model, _forest_keep(prep), [ID, "received_at", "split", "actual"], POSITIVE, NEGATIVE)


def census_forest_vote_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    prep, model = forest_model(spark, base_dir)
    votes = forest_votes(model, _forest_keep(prep), [ID, "received_at"], POSITIVE, NEGATIVE)
    return votes.select(ID, "received_at", "n_positive", "n_negative", "n_other")


def census_train_evaluate_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    prep, model = forest_model(spark, base_dir)
    pred = forest_predict(model, _forest_keep(prep), ["split", "actual"], POSITIVE, NEGATIVE)
    return split_metrics(pred, "split", "actual", "predicted", POSITIVE, NEGATIVE)


def tree_vs_forest_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The depth-7 tree and the nine-tree forest, on the same rows and split."""
    prep, _ = prepared_respondents(spark, base_dir)
    tree = fit_census_tree(prep)
    forest = fit_census_forest(prep)
    t = split_metrics(scored_rows(tree, prep), "split", "actual", "predicted", POSITIVE, NEGATIVE)
    f = split_metrics(
        forest_predict(forest, _forest_keep(prep), ["split", "actual"], POSITIVE, NEGATIVE),
        "split", "actual", "predicted", POSITIVE, NEGATIVE,
    )
    cols = ["split", "tp", "fp", "fn", "tn", "precision", "recall", "accuracy", "f1"]
    return t.select(F.lit("tree").alias("model"), *cols).unionByName(f.select(F.lit("forest").alias("model"), *cols))


def census_bagged_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nine trees on bootstrap samples: metrics of their vote on test rows, and on training rows by the trees that did not see them."""
    prep, _ = prepared_respondents(spark, base_dir)
    train = F.col("split") == "train"
    trees = range(1, FOREST_TREES + 1)
    times = bootstrap_weights(F.col(ID), trees)
    model = fit_trees(prep.where(train), dict.fromkeys(trees, FEATURES), LABEL, max_depth=TREE_DEPTH, weights=times)
    model = model.save(output_dir(spark, "bagged-trees"))
    # on a training row only the trees vote whose sample left it out
    voters = F.array_compact(F.array(*[F.when(~train | (times[t] == 0), F.lit(t)) for t in trees]))
    rows = prep.select("split", F.col(LABEL).alias("actual"), voters.alias("voters"), *FEATURES)
    votes = forest_votes(model, rows, ["split", "actual"], POSITIVE, NEGATIVE, trees_of="voters")
    voted = two_class_vote(votes, POSITIVE, NEGATIVE).withColumn("estimate", F.when(train, "out_of_bag").otherwise("test"))
    metrics = split_metrics(voted, "estimate", "actual", "predicted", POSITIVE, NEGATIVE, ("out_of_bag", "test"))
    n_rows = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")  # every vote is for one of the two classes
    return metrics.select(F.col("split").alias("estimate"), n_rows.alias("n_rows"), "tp", "fp", "fn", "tn", "precision", "recall", "accuracy", "f1")


# ---------------------------------------------------------------------------
# scoring new responses


def score_responses(model: TreeModel, responses: DataFrame, cuts: dict[str, tuple],
                    keep_cols=("response_id",)) -> DataFrame:
    """Bin responses with the training cuts and walk them down the tree."""
    binned = bucketize(responses, cuts)
    return walk(model, binned.select(*keep_cols, *FEATURES), list(keep_cols), paths=False)


def new_responses_batch_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """One prediction per distinct response id, written as a table."""
    prep, cuts = prepared_respondents(spark, base_dir)
    model = fit_census_tree(prep)
    # repeated rows of a response are identical copies, so they score alike: score every
    # row where it lies and de-duplicate the narrow scored rows, not the wide input
    responses = read_table(spark, base_dir, "new_responses")
    scored = score_responses(model, responses, cuts).select("response_id", "predicted")
    return write_table(scored.dropDuplicates(["response_id"]), output_dir(spark, "response-scores"))


def new_responses_state_outlook(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of new responses predicted above 50K per state."""
    prep, cuts = prepared_respondents(spark, base_dir)
    model = fit_census_tree(prep)
    responses = read_table(spark, base_dir, "new_responses")
    scored = score_responses(model, responses, cuts, ("response_id", "tract_id")).dropDuplicates(["response_id"])
    located = with_state(scored, tracts(spark, base_dir))
    return located.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count_if(F.col("predicted") == F.lit(POSITIVE)).alias("n_positive"),
    ).withColumn("positive_share", F.col("n_positive") / F.col("n_responses"))


def new_responses_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month and feature, how far new responses have drifted from the rows that the tree was trained on."""
    prep, cuts = prepared_respondents(spark, base_dir)
    month = F.trunc(utc_date(F.col("submitted_at")), "month").alias("month")
    responses = read_table(spark, base_dir, "new_responses").select("response_id", month, *FEATURES).distinct()
    drift = value_drift(bucketize(responses, cuts), prep.where(F.col("split") == "train"), FEATURES, "month")
    return drift.select("month", "feature", F.col("n_rows").alias("n_responses"), "unseen_share", "distance")


# ---------------------------------------------------------------------------
# model reports


def forest_tree_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each forest tree scored on its own: its features and its metrics per split.

    Every labelled row walks all nine trees in one pass; the counts are one
    aggregation keyed by tree and split.
    """
    prep, model = forest_model(spark, base_dir)
    walked = walk(model, prep.select("split", F.col(LABEL).alias("actual"), *FEATURES), ["split", "actual"], paths=False)
    metrics = split_metrics(walked, "split", "actual", "predicted", POSITIVE, NEGATIVE, group_cols=["tree_id"])
    subsets = model.feature_table().groupBy("tree_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "feature"))), lambda s: s["feature"])
        .alias("features")
    )
    return metrics.join(F.broadcast(subsets), "tree_id").select(
        "tree_id", "features", "split", "tp", "fp", "fn", "tn", "precision", "recall", "accuracy", "f1"
    )


def tree_depth_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per depth of the census tree: nodes, leaves, pure leaves and training rows at leaves."""
    _, model = tree_model(spark, base_dir)
    return depth_profile(model)


def depth_profile(model: TreeModel) -> DataFrame:
    leaf = F.col("split_feature").isNull()
    return model.nodes.groupBy("tree_id", "depth").agg(
        F.count(F.lit(1)).alias("n_nodes"),
        F.count_if(leaf).alias("n_leaves"),
        F.count_if(leaf & (F.size(F.map_keys("label_counts")) == 1)).alias("n_pure_leaves"),
        F.coalesce(F.sum(F.when(leaf, F.col("n_rows"))), F.lit(0)).cast("bigint").alias("n_leaf_rows"),
        F.sum("n_rows").alias("n_rows"),
    )

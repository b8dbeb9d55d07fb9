"""Properties of the statistics and trees on random small tables (Hypothesis)."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gainwood.operators.stats import table_scores
from gainwood.operators.tree import fit_trees, walk

FEATURES = ["f0", "f1", "f2", "f3"]
SCHEMA = "id bigint, f0 string, f1 string, f2 string, f3 string, y string"

value = st.one_of(st.none(), st.sampled_from(["a", "b", " a", "A", "?", ""]))
row = st.tuples(value, value, value, value, st.sampled_from(["p", "n", "m"]))
tables = st.lists(row, min_size=1, max_size=60)

SLOW = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _df(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], SCHEMA)


@SLOW
@given(rows=tables)
def test_score_bounds(spark, rows):
    df = _df(spark, rows)
    labels = [r[4] for r in rows]
    n = len(labels)
    h = -sum((labels.count(x) / n) * math.log(labels.count(x) / n) for x in set(labels))
    for r in table_scores(df, FEATURES, "y").collect():
        assert -1e-9 <= r["gain"] <= h + 1e-9
        assert -1e-9 <= r["gain_ratio"] <= 1 + 1e-9
        assert r["cond_entropy"] >= 0 and r["split_info"] >= 0


@SLOW
@given(rows=tables)
def test_tree_structure_and_partition_independence(spark, rows):
    df = _df(spark, rows)
    model = fit_trees(df, FEATURES, "y", max_depth=2)
    nodes = {tuple(r["path"]): r for r in model.nodes.collect()}
    assert nodes[()]["n_rows"] == len(rows)
    for path, node in nodes.items():
        kids = [k for p, k in nodes.items() if len(p) == len(path) + 1 and p[:len(path)] == path]
        if node["split_feature"] is None:
            assert not kids
        else:
            assert sum(k["n_rows"] for k in kids) == node["n_rows"]
            assert sum(node["label_counts"].values()) == node["n_rows"]
    # a feature is used at most once on any path
    for path in nodes:
        used = [nodes[path[:i]]["split_feature"] for i in range(len(path))]
        assert len(used) == len(set(used))

    # row order and partitioning change nothing
    shuffled = df.orderBy(F.rand(3)).repartition(5)
    again = fit_trees(shuffled, FEATURES, "y", max_depth=2)
    cols = ["path", "depth", "split_feature", "gain_ratio", "n_rows", "prediction"]
    assert sorted(map(tuple, again.node_table().select(cols).collect()), key=repr) == sorted(
        map(tuple, model.node_table().select(cols).collect()), key=repr)

    # scoring keeps every row and training rows reach a node of the tree
    scored = walk(model, df, ["id"])
    assert scored.count() == len(rows)
    assert {tuple(r["node_path"]) for r in scored.collect()} <= set(nodes)

"""Trees whose lower nodes are finished together, against a brute-force fit."""

import random

import pytest
from pyspark.sql import functions as F

from gainwood.operators import codes, descent, tree
from gainwood.session import cut_lineage
from tests.brute import fit, predict

FEATURES = ["a", "b", "c", "d"]


def _rows(n):
    rng = random.Random(3)
    return [{"id": i, "a": rng.choice("xyz"), "b": rng.choice(["p", "q", None]), "c": str(rng.randrange(6)), "d": str(rng.randrange(40)),
             "y": rng.choice("no" if i % 3 else "nnm")} for i in range(n)]


@pytest.mark.parametrize("at_once", [1 << 16, 50, 0])
@pytest.mark.parametrize("leaf", [1, 4])
def test_nodes_and_predictions_do_not_depend_on_where_nodes_are_finished(spark, monkeypatch, at_once, leaf):
    monkeypatch.setattr(tree, "SUBTREE_ROWS", at_once)
    rows = _rows(600)
    df = spark.createDataFrame(rows, "id int, a string, b string, c string, d string, y string")
    model = tree.fit_trees(df, FEATURES, "y", max_depth=2, min_samples_leaf=leaf)
    want = fit(rows, FEATURES, "y", 2, leaf)
    got = {tuple(r["path"]): r for r in model.nodes.collect()}
    assert got.keys() == want.keys()
    for path, node in want.items():
        assert all(got[path][k] == node[k] for k in ("depth", "split_feature", "n_rows", "prediction"))
        assert sum(got[path]["label_counts"].values()) == node["n_rows"]
        assert got[path]["gain_ratio"] == pytest.approx(node["gain_ratio"], abs=1e-11)
    for r in tree.walk(model, df, ["id"]).collect():
        assert (r["predicted"], tuple(r["node_path"]), r["fell_back"]) == predict(want, rows[r["id"]])


@pytest.mark.parametrize("share", [1 / 3, 1 / 50])
def test_rows_meet_the_lower_part_of_a_large_tree_in_one_shuffle(spark, monkeypatch, share):
    rows = _rows(600)
    df = spark.createDataFrame(rows, "id int, a string, b string, c string, d string, y string")
    model = tree.fit_trees(df.where("id < 300"), {3: FEATURES, 5: FEATURES[:2]}, "y", max_depth=3)
    want = sorted(map(repr, tree.walk(model, df, ["id", "y"]).collect()))
    monkeypatch.setattr(tree, "BROADCAST_NODES", 10)
    monkeypatch.setattr(tree, "TOP_SHARE", share)
    monkeypatch.setattr(descent, "ROWS_AT_A_TIME", 100)
    walked = tree.walk(model, df, ["id", "y"])
    plan = walked._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan
    assert sorted(map(repr, walked.collect())) == want and any(r["fell_back"] for r in walked.collect())
    short = tree.walk(model, df, ["id", "y"], paths=False)
    assert sorted(map(repr, short.collect())) == sorted(map(repr, walked.drop("node_path").collect()))


def test_rows_are_written_once_however_deep_the_tree(spark, monkeypatch):
    written = []
    monkeypatch.setattr(tree, "cut_lineage", lambda df, name: written.append(name) or cut_lineage(df, name))
    df = spark.createDataFrame(_rows(600), "id int, a string, b string, c string, d string, y string")
    assert max(tree.fit_trees(df, FEATURES, "y").level_sizes) > 2
    assert written == ["tree-rows", "tree-rows", "tree-nodes"]  # as read, below the root, and the result


@pytest.mark.parametrize("at_once", [1 << 16, 50])
def test_rows_are_packed_unless_a_feature_has_many_values(spark, monkeypatch, at_once):
    monkeypatch.setattr(tree, "SUBTREE_ROWS", at_once)
    written = []
    monkeypatch.setattr(tree, "cut_lineage", lambda df, name: written.append(df.schema["vals"].dataType.elementType.typeName() if "vals" in df.columns else name) or cut_lineage(df, name))
    df = spark.createDataFrame(_rows(600), "id int, a string, b string, c string, d string, y string")
    nodes = []
    for most in (40, 39):  # d has 40 values
        monkeypatch.setattr(codes, "MOST_VALUES", most)
        model = tree.fit_trees(df, {1: FEATURES, 4: ["d", "b"]}, "y", max_depth=2)
        nodes.append(sorted(map(repr, model.node_table().collect())))
        assert {*written} == {"long" if most == 40 else "string", "tree-nodes"}
        written.clear()
    assert nodes[0] == nodes[1]


def test_packed_values_come_back_from_several_integers(spark):
    rows = [{f"f{k}": None if (i + k) % 7 == 0 else f"v{i * (k + 1) % 300}" for k in range(9)} for i in range(300)]
    names = list(rows[0])
    df = spark.createDataFrame(rows, ", ".join(f"{f} string" for f in names))
    found = codes.row_codes(df, names)
    packed = found.numbered(df).select(F.array(*names).alias("want"), found.pack(names).alias("row"))
    assert packed.where("size(row) = 2").count() == 300
    back = packed.select("want", found.unpack(F.col("row"), 9).alias("got"))
    assert back.where("want <=> got").count() == 300

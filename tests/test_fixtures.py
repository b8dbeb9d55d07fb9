"""Small hand-built inputs with known answers: weather, quartiles, ties, metrics, votes, CSV."""

import pytest
from pyspark.sql import functions as F
from gainwood.operators.metrics import split_metrics
from gainwood.operators.prepare import bucketize, collect_cuts, quartile_cuts, with_split
from gainwood.operators.stats import best_split, rank_by_cond_entropy, table_scores
from gainwood.operators.tree import TreeModel, fit_trees, walk
from gainwood.plans.census import quartile_cuts_approx
from gainwood.sources.delimited import read_delimited

WEATHER = [
    (1, "sunny", "hot", "high", "weak", "no"),
    (2, "sunny", "hot", "high", "strong", "no"),
    (3, "overcast", "hot", "high", "weak", "yes"),
    (4, "rain", "mild", "high", "weak", "yes"),
    (5, "rain", "cool", "normal", "weak", "yes"),
    (6, "rain", "cool", "normal", "strong", "no"),
    (7, "overcast", "cool", "normal", "strong", "yes"),
    (8, "sunny", "mild", "high", "weak", "no"),
    (9, "sunny", "cool", "normal", "weak", "yes"),
    (10, "rain", "mild", "normal", "weak", "yes"),
    (11, "sunny", "mild", "normal", "strong", "yes"),
    (12, "overcast", "mild", "high", "strong", "yes"),
    (13, "overcast", "hot", "normal", "weak", "yes"),
    (14, "rain", "mild", "high", "strong", "no"),
]
WEATHER_SCHEMA = "id bigint, outlook string, temperature string, humidity string, wind string, play string"
W_FEATURES = ["outlook", "temperature", "humidity", "wind"]


@pytest.fixture()
def weather(spark):
    return spark.createDataFrame(WEATHER, WEATHER_SCHEMA)


def test_weather_scores(weather):
    got = {r["feature"]: r for r in table_scores(weather, [*W_FEATURES, "id"], "play").collect()}
    expected = {
        "outlook": (0.480723, 0.171034, 1.093375, 0.156428),
        "temperature": (0.631501, 0.020256, 1.078992, 0.018773),
        "humidity": (0.546512, 0.105244, 0.693147, 0.151836),
        "wind": (0.618397, 0.033359, 0.682908, 0.048849),
        "id": (0.0, 0.651757, 2.639057, 0.246966),
    }
    for f, (cond, gain, si, ratio) in expected.items():
        r = got[f]
        assert r["cond_entropy"] == pytest.approx(cond, abs=1e-6)
        assert r["gain"] == pytest.approx(gain, abs=1e-6)
        assert r["split_info"] == pytest.approx(si, abs=1e-6)
        assert r["gain_ratio"] == pytest.approx(ratio, abs=1e-6)


def test_constant_feature_has_zero_ratio(weather):
    df = weather.withColumn("const", F.lit("x"))
    r = table_scores(df, ["const"], "play").first()
    assert (r["gain"], r["split_info"], r["gain_ratio"]) == (0.0, 0.0, 0.0)


def test_weather_rank_and_best(weather):
    scores = table_scores(weather, W_FEATURES, "play")
    ranked = [r["feature"] for r in rank_by_cond_entropy(scores).orderBy("rank").collect()]
    assert ranked == ["temperature", "wind", "humidity", "outlook"]
    assert best_split(scores).first()["feature"] == "outlook"


def _confusion(model, df):
    walked = walk(model, df.withColumn("split", F.lit("all")), ["split", "play"])
    m = split_metrics(walked, "split", "play", "predicted", "yes", "no", splits=["all"]).first()
    return m["tp"], m["fp"], m["fn"], m["tn"]


@pytest.mark.parametrize(
    "params,features,n_nodes,cells",
    [
        ({}, W_FEATURES, 8, (9, 0, 0, 5)),
        ({"max_depth": 1}, W_FEATURES, 8, (9, 0, 0, 5)),
        ({"max_depth": 0}, W_FEATURES, 1, (9, 5, 0, 0)),
        ({"max_depth": 0}, ["outlook"], 4, (7, 2, 2, 3)),
        ({"min_samples_leaf": 4}, W_FEATURES, 4, (7, 2, 2, 3)),
        ({"min_samples_leaf": 5}, W_FEATURES, 1, (9, 5, 0, 0)),
        ({"min_gain_ratio": 0.16}, W_FEATURES, 1, (9, 5, 0, 0)),
    ],
)
def test_weather_tree_growth(weather, params, features, n_nodes, cells):
    model = fit_trees(weather, features, "play", **params)
    assert model.nodes.count() == n_nodes
    assert _confusion(model, weather) == cells


def test_weather_tree_shape_and_unseen_values(spark, weather):
    model = fit_trees(weather, W_FEATURES, "play")
    nodes = {tuple(r["path"]): r for r in model.nodes.collect()}
    assert nodes[()]["split_feature"] == "outlook"
    assert nodes[("rain",)]["split_feature"] == "wind"
    assert nodes[("sunny",)]["split_feature"] == "humidity"
    assert nodes[("overcast",)]["split_feature"] is None and nodes[("overcast",)]["n_rows"] == 4
    unseen = spark.createDataFrame(
        [(1, "fog", "hot", "high", "weak"), (2, "sunny", "hot", "damp", "weak")],
        "id bigint, outlook string, temperature string, humidity string, wind string",
    )
    got = {r["id"]: (r["predicted"], r["fell_back"]) for r in walk(model, unseen, ["id"]).collect()}
    assert got == {1: ("yes", True), 2: ("no", True)}


def test_quartile_fixtures(spark):
    cases = [
        ([1, 2, 3, 4, 5, 6, 7, 8], (3, 5, 7), ["0", "0", "1", "1", "2", "2", "3", "3"]),
        ([1, 2, 3, 4, 5], (2, 3, 4), ["0", "1", "2", "3", "3"]),
        ([10, 40, 40, 40, 40, 40, 45, 60], (40, 40, 45), ["0", "2", "2", "2", "2", "2", "3", "3"]),
        ([7], (7, 7, 7), ["3"]),
    ]
    for values, cuts, buckets in cases:
        # the id column starts at 1000 and must not influence the cuts
        df = spark.createDataFrame([(1000 + i, v) for i, v in enumerate(values)], "id bigint, x int")
        got = collect_cuts(quartile_cuts(df, ["x"]))["x"]
        assert tuple(int(c) for c in got) == cuts
        out = [r["x"] for r in bucketize(df, {"x": got}).orderBy("id").collect()]
        assert out == buckets


def test_quartiles_are_exact_with_a_coarse_sketch(spark):
    """A sketch that errs by several ranks still brackets the exact cuts."""
    rows = [(i, (i * 7919) % 1009 + (i % 3)) for i in range(3000)] + [(5000, None)]
    df = spark.createDataFrame(rows, "id bigint, x int")
    exact = collect_cuts(quartile_cuts(df, ["x"]))
    narrowed = collect_cuts(quartile_cuts(df, ["x"], accuracy=50))
    values = sorted(v for _, v in rows if v is not None)
    expected = tuple(float(values[int(len(values) * p)]) for p in (0.25, 0.5, 0.75))
    assert exact["x"] == expected
    assert narrowed["x"] == expected


@pytest.mark.parametrize(
    "rows,expect_root,n_nodes",
    [
        ([("p", "u", "c1"), ("q", "u", "c2"), ("r", "v", "c3"), ("s", "v", "c4")], "b", 7),
        ([("p", "p", "y"), ("q", "q", "n")], "a", 3),
        ([("0", "0", "n"), ("0", "1", "y"), ("1", "0", "y"), ("1", "1", "n")], None, 1),
    ],
)
def test_tie_rules(spark, rows, expect_root, n_nodes):
    df = spark.createDataFrame(rows, "a string, b string, label string")
    model = fit_trees(df, ["a", "b"], "label")
    root = model.nodes.where("depth = 0").first()
    assert root["split_feature"] == expect_root
    assert model.nodes.count() == n_nodes
    if expect_root is None:
        assert root["prediction"] == "n"


def test_metric_fixtures(spark):
    def rows(split, tp, fp, fn, tn):
        out = []
        out += [(split, "pos", "pos")] * tp + [(split, "neg", "pos")] * fp
        out += [(split, "pos", "neg")] * fn + [(split, "neg", "neg")] * tn
        return out

    cases = {
        "a": ((3, 1, 2, 4), (0.75, 0.6, 0.7, 0.666667)),
        "b": ((9, 5, 0, 0), (0.642857, 1.0, 0.642857, 0.782609)),
        "c": ((0, 0, 2, 3), (None, 0.0, 0.6, None)),
        "d": ((0, 1, 1, 0), (0.0, 0.0, 0.0, None)),
    }
    data = [r for s, (cells, _) in cases.items() for r in rows(s, *cells)]
    # a row predicted as a third label counts nowhere
    data.append(("a", "pos", "other"))
    df = spark.createDataFrame(data, "split string, actual string, predicted string")
    got = {r["split"]: r for r in split_metrics(df, "split", "actual", "predicted", "pos", "neg", list(cases)).collect()}
    for s, (cells, metrics) in cases.items():
        r = got[s]
        assert (r["tp"], r["fp"], r["fn"], r["tn"]) == cells
        for name, want in zip(["precision", "recall", "accuracy", "f1"], metrics):
            if want is None:
                assert r[name] is None
            else:
                assert r[name] == pytest.approx(want, abs=1e-6)


def test_csv_edge_cases(spark, tmp_path):
    path = tmp_path / "edge.csv"
    path.write_text('id,a,y\n1,?,p\nid,a,y\n2, b,\n3,"c,d",n\n')
    rows = sorted(tuple(r) for r in read_delimited(spark, str(path)).collect())
    assert rows == [("1", "?", "p", None), ("2", " b", "", None), ("3", "c,d", "n", None)]


def test_csv_keeps_fields_beyond_the_header(spark, tmp_path):
    # made-up lines: a carriage return inside a line before a further field, a short line, line ends of two bytes
    path = tmp_path / "extra.csv"
    path.write_bytes(b"id,a,y\r\n1,x,p\r,more\r\n2,b\r\nid,a,y\r\n3,c,n\r\n")
    out = read_delimited(spark, str(path))
    assert out.columns == ["id", "a", "y", "irregular_line"]
    rows = {r["id"]: r for r in out.collect()}
    assert len(rows) == out.count() == 3
    assert rows["1"]["irregular_line"].rstrip("\r") == "1,x,p\r,more"
    assert rows["2"]["irregular_line"].rstrip("\r") == "2,b" and rows["2"]["y"] == ""
    assert tuple(rows["3"]) == ("3", "c", "n", None)


def test_approximate_cuts_of_few_values(spark, tmp_path):
    df = spark.createDataFrame([(v, v, v) for v in range(1, 9)], "age int, fnlwgt int, hours_per_week int")
    df.write.parquet(str(tmp_path / "respondents.parquet"))
    for row in quartile_cuts_approx(spark, str(tmp_path)).collect():
        assert (row["n"], row["q1"], row["q2"], row["q3"]) == (8, 3, 5, 7)


def test_saved_tree_scores_as_the_fitted_one(spark, tmp_path):
    values = [None, "", "?", " a", "A", "a,b", "x" * 500]
    rows = [(i, values[i % 7], i % 3, "p" if i % 7 in (0, 3, 5) else "n") for i in range(70)]
    df = spark.createDataFrame(rows, "id bigint, a string, b int, y string")
    model = fit_trees(df, ["a", "b"], "y")
    model.save(str(tmp_path / "tree"))
    again = TreeModel.load(spark, str(tmp_path / "tree"), "y")
    assert again.features == model.features and again.level_sizes == model.level_sizes
    want = sorted(map(tuple, walk(model, df, ["id"]).collect()))
    assert sorted(map(tuple, walk(again, df, ["id"]).collect())) == want
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:  # large models are joined by a shuffle
        assert sorted(map(tuple, walk(again, df, ["id"]).collect())) == want
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("label", [None, ""])
def test_fitting_rejects_missing_labels(spark, label):
    df = spark.createDataFrame([(1, "p"), (2, label)], "a int, y string")
    with pytest.raises(ValueError, match="labelled"):
        fit_trees(df, ["a"], "y")


def test_hash_split_is_partition_independent(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "person_id")
    a = {r["person_id"]: r["split"] for r in with_split(df, "person_id").collect()}
    b = {r["person_id"]: r["split"] for r in with_split(df.repartition(7), "person_id").collect()}
    assert a == b
    share = sum(v == "train" for v in a.values()) / len(a)
    assert 0.75 < share < 0.85

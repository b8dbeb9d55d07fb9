"""The census jobs on the sf0.001 tables: against their SQL statements in DuckDB, against a
brute-force tree, and against a direct reading of the export-line rules."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from gainwood.operators.tree import walk
from gainwood.plans import census, census_lines_sql, census_sql, census_tree_sql
from gainwood.plans import census_lines as line_jobs
from gainwood.plans.census_lines import census_lines
from gainwood.sources.census import FEATURES, LABEL, prepared_respondents
from gainwood.sources.census_csv import HEADER, NUMERIC_TYPES, classify_lines, load_census_lines, typed_rows
from tests import brute

# The census jobs that have a SQL statement of their result.
JOBS = {
    "class_distribution": census.class_distribution,
    "label_entropy": census.label_entropy,
    "majority_label": census.majority_label,
    "train_test_split": census.census_train_test_split,
    "census_split_summary": census.census_split_summary,
    "select_features": census.select_census_features,
    "branch_rows": census.census_branch_rows,
    "quartile_cuts": census.census_quartile_cuts,
    "quartile_bucketize": census.census_quartile_bucketize,
    "bucket_counts": census.census_bucket_counts,
    "feature_label_counts": census.feature_label_counts,
    "partition_sizes": census.partition_sizes,
    "grouped_entropy": census.grouped_entropy,
    "conditional_entropy": census.conditional_entropy,
    "information_gain": census.information_gain,
    "split_information": census.split_information,
    "gain_ratio": census.gain_ratio,
    "min_leaf_check": census.min_leaf_check,
    "rank_features": census.rank_features,
    "best_split": census.best_split,
    "tract_label_entropy": census.tract_label_entropy,
    "duplicate_person_report": census.duplicate_person_report,
    "feature_value_profile": census.feature_value_profile,
    "quartile_cuts_by_state": census.quartile_cuts_by_state,
    "gain_ratio_by_state": census.gain_ratio_by_state,
}


# The export-line jobs and their SQL statements.
LINE_JOBS = {
    "census_csv_load": line_jobs.census_csv_load,
    "malformed_line_report": line_jobs.malformed_line_report,
    "extract_file_summary": line_jobs.extract_file_summary,
}


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def duck(small):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(small):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{small}/{f}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def test_every_census_job_has_its_statement():
    assert set(JOBS) == set(census_sql.all_sql())


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, small, duck, name):
    got = _bag(JOBS[name](spark, small).collect())
    want = _bag(duck.execute(census_sql.all_sql()[name]).fetchall())
    assert got == want


@pytest.mark.parametrize("name", sorted(LINE_JOBS))
def test_line_job_matches_sql(spark, small, duck, name):
    assert set(LINE_JOBS) == set(census_lines_sql.all_sql())
    got = _bag(LINE_JOBS[name](spark, small).collect())
    want = _bag(duck.execute(census_lines_sql.all_sql()[name]).fetchall())
    assert got == want


# The tree jobs with a SQL statement that grows the same tree in DuckDB.
TREE_JOBS = {
    "forest_fit": census.census_forest_fit,
    "forest_vote_counts": census.census_forest_vote_counts,
    "forest_predict": census.census_forest_predict,
    "census_train_evaluate_forest": census.census_train_evaluate_forest,
    "depth_sweep_metrics": census.depth_sweep_metrics,
    "min_leaf_sweep_metrics": census.min_leaf_sweep_metrics,
    "census_csv_train_evaluate": line_jobs.census_csv_train_evaluate,
    "new_responses_batch_score": census.new_responses_batch_score,
    "new_responses_state_outlook": census.new_responses_state_outlook,
    "tree_report": census.tree_report,
    "tree_predict": census.tree_predict,
    "census_train_evaluate_tree": census.census_train_evaluate_tree,
    "unseen_branch_fallbacks": census.unseen_branch_fallbacks,
    "join_predictions": census.join_census_predictions,
    "metrics_by_state": census.metrics_by_state,
    "tree_fit": census.tree_fit,
    "tree_feature_usage": census.tree_feature_usage,
    "tree_depth_profile": census.tree_depth_profile,
}


@pytest.mark.parametrize("name", sorted(TREE_JOBS))
def test_tree_job_matches_sql(spark, small, duck, name):
    assert set(TREE_JOBS) == set(census_tree_sql.all_sql())
    got = _bag(TREE_JOBS[name](spark, small).collect())
    want = _bag(duck.execute(census_tree_sql.all_sql()[name]).fetchall())
    assert got == want


def test_tree_matches_brute_force_fit(spark, small):
    prep, _ = prepared_respondents(spark, small)
    train = prep.where(F.col("split") == "train").select(*FEATURES, LABEL)
    rows = [r.asDict() for r in train.collect()]
    model = census.fit_census_tree(prep)
    got = {tuple(r["path"]): r for r in model.node_table().collect()}
    want = brute.fit([{k: (None if v is None else str(v)) for k, v in r.items()} for r in rows], FEATURES, LABEL)
    assert set(got) == set(want)
    for path, node in want.items():
        g = got[path]
        assert (g["depth"], g["split_feature"], g["n_rows"], g["prediction"]) == (
            node["depth"], node["split_feature"], node["n_rows"], node["prediction"])
        if node["gain_ratio"] is not None:
            assert g["gain_ratio"] == pytest.approx(node["gain_ratio"], abs=1e-9)

    # scoring every labelled row equals the brute-force walk
    kept = [f"k_{f}" for f in FEATURES]
    base = prep.select(*[F.col(f).alias(k) for f, k in zip(FEATURES, kept)], *FEATURES)
    for r in walk(model, base, kept).collect():
        row = {f: (None if r[k] is None else str(r[k])) for f, k in zip(FEATURES, kept)}
        predicted, path, fell_back = brute.predict(want, row)
        assert (r["predicted"], tuple(r["node_path"]), r["fell_back"]) == (predicted, path, fell_back)


def _split_fields(text: str) -> list[str]:
    """The field rule read directly: commas split, a leading quote runs to the next quote."""
    out, i = [], 0
    while True:
        if i < len(text) and text[i] == '"':
            j = text.find('"', i + 1)
            if j < 0:
                out.append(text[i + 1:])
                return out
            k = text.find(",", j)
            field = text[i + 1:j] + (text[j + 1:k] if k >= 0 else text[j + 1:])
        else:
            k = text.find(",", i)
            field = text[i:k] if k >= 0 else text[i:]
        out.append(field)
        if k < 0:
            return out
        i = k + 1


_LIMITS = {"int": 2**31, "bigint": 2**63}


def _number(text: str, kind: str):
    t = text.strip(" ")
    if not re.fullmatch(r"-?[0-9]+", t):
        return None
    v = int(t)
    return v if -_LIMITS[kind] <= v < _LIMITS[kind] else None


def test_export_lines_parse_as_the_rules_say(spark, small):
    lines = census_lines(spark, small)
    names = HEADER.split(",")
    want_good, want_bad = {}, set()
    for r in lines.collect():
        text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if text == HEADER or text == "":
            continue
        fields = _split_fields(text)
        ok = len(fields) == len(names)
        values = []
        if ok:
            for name, v in zip(names, fields):
                if name in NUMERIC_TYPES:
                    n = _number(v, NUMERIC_TYPES[name])
                    ok = ok and n is not None
                    values.append(n)
                else:
                    values.append(v)
        if ok:
            want_good[r["line_id"]] = tuple(values)
        else:
            want_bad.add(r["line_id"])
    classified = classify_lines(lines)
    got_good = {r[0]: tuple(r[1:]) for r in typed_rows(classified).collect()}
    got_bad = {r["line_id"] for r in classified.where("kind = 'bad'").select("line_id").collect()}
    assert got_good == want_good
    assert got_bad == want_bad


def test_line_breaks_inside_a_line(spark, tmp_path):
    """Only one carriage return at the end goes; a number with a line break is none (lines made up for the test)."""
    line = lambda age, end="": f"7,{age},private,1,x,2,y,z,wife,a,male,0,0,40,aldoria,<=50K{end}"
    texts = [line(39), line(39, "\r"), line(39, "\r\r"), line("39\r"), line("39\n"), line(" 39 "), HEADER + "\r", "\r", '7,"39']
    lines = spark.createDataFrame([(k, "f", k, text) for k, text in enumerate(texts)], "line_id long, file_name string, line_no int, line string")
    for out_dir in (None, str(tmp_path / "loaded")):
        rows, bad = load_census_lines(lines, out_dir)
        assert {r["line_id"]: (r["age"], r["income"]) for r in rows.collect()} == {
            0: (39, "<=50K"), 1: (39, "<=50K"), 2: (39, "<=50K\r"), 5: (39, "<=50K")}
        assert {r["line_id"]: (r["line"], r["bad_field"]) for r in bad.collect()} == {3: (texts[3], "age"), 4: (texts[4], "age"), 8: (texts[8], None)}


def test_tree_read_back_scores_as_fitted(spark, small, duck):
    got = _bag(census.tree_model_round_trip(spark, small).collect())
    assert got == _bag(duck.execute(census_tree_sql.all_sql()["tree_predict"]).fetchall())

"""The legacy single-file job on made-up export lines: its reading, its id-join counting and
the leaked training accuracy."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from gainwood.operators.metrics import confusion_by_group, id_join_confusion, join_predictions
from gainwood.plans.legacy_job import legacy_train_evaluate, read_like_legacy
from gainwood.sources.census_csv import HEADER

LINE_SCHEMA = "line_id bigint, file_name string, line_no int, line string"


def _line(i, age, wc, wt, edu, ms, occ, hours, label):
    return f"{i},{age},{wc},{wt},{edu},9,{ms},{occ},husband,group-a,male,0,0,{hours},Aldoria,{label}"


def _lines():
    """Made-up export lines: a repeated header, a missing label, a quoted comma, bad numbers, a CR."""
    body = [HEADER]
    for i in range(60):
        label = ">50K" if i % 3 == 0 else "<=50K"
        body.append(_line(100 + i, 20 + i % 50, ["private", "?", "state-gov"][i % 3], 50000 + 997 * i,
                          ["bachelors", "masters"][i % 2], ["divorced", "married"][i % 2], "sales",
                          30 + i % 20, label))
    body.append(HEADER)
    body.append(_line(500, 33, "private", 70000, "bachelors", "divorced", "sales", 40, ""))  # no label
    body.append(_line(501, 33, "private", 70000, "bachelors", "divorced", '"craft, repair"', 40, ">50K"))
    body.append(_line(505, 33, '"self, inc"', 70000, "bachelors", "divorced", "sales", 40, ">50K"))
    body.append(_line(502, " 38", "private", 70000, "bachelors", "divorced", "sales", 40, ">50K"))
    body.append(_line(503, "forty", "private", 70000, "bachelors", "divorced", "sales", 40, ">50K"))
    body.append(_line(504, 41, "private", 70000, "bachelors", "divorced", "sales", 40, "<=50K") + "\r")
    body.append("")
    body += body[5:12]  # lines repeated at the end: ids on two rows
    return [(n, "survey_extract_0000001.csv", n, text) for n, text in enumerate(body, start=1)]


def test_reading_follows_the_original_parser(spark):
    lines = spark.createDataFrame(_lines(), LINE_SCHEMA)
    rows, bad = read_like_legacy(lines)
    got = {r["line_no"]: r for r in rows.collect()}
    # both headers are gone, and the unreadable lines are set aside
    assert all(r["fields"][0] != "id" for r in got.values())
    bad_text = {r["fields"][1] if len(r["fields"]) > 1 else "" for r in bad.collect()}
    # the quoted comma before fnlwgt shifts ' inc"' into the fnlwgt field, which cannot be read
    assert bad_text == {"forty", "", "33"}
    by_id = {r["id"]: r for r in got.values()}
    assert by_id["500"]["label"] == "Aldoria"          # trailing empty label vanished
    assert by_id["501"]["label"] == ">50K"
    assert len(by_id["501"]["fields"]) == 17           # the quoted comma splits the field
    assert by_id["501"]["hours_per_week"] == 0         # and shifts capital-loss into the hours field
    assert by_id["504"]["label"] == "<=50K"            # the carriage return is dropped
    assert by_id["502"]["age"] == 38                   # spaces around a number do not matter
    assert len(got) == 60 + 4 + 7


def test_id_join_counts_equal_the_explicit_join(spark):
    # ids 1 and 2 appear on several rows; a third label counts nowhere
    rows = [("t", 1, "p", "p"), ("t", 1, "n", "p"), ("t", 1, "p", "n"), ("t", 2, "n", "n"),
            ("t", 2, "n", "x"), ("t", 3, "p", "p"), ("u", 1, "n", "n"), ("u", 4, "x", "p")]
    df = spark.createDataFrame(rows, "split string, id bigint, actual string, predicted string")
    got = {r["split"]: tuple(r[c] for c in ("tp", "fp", "fn", "tn"))
           for r in id_join_confusion(df, ["split"], "id", "actual", "predicted", "p", "n").collect()}
    explicit = join_predictions(df.select("split", "id", "actual"), df.select("split", "id", "predicted"),
                                ["split", "id"])
    want = {r["split"]: tuple(r[c] for c in ("tp", "fp", "fn", "tn"))
            for r in confusion_by_group(explicit, ["split"], "actual", "predicted", "p", "n").collect()}
    assert got == want


def test_figures_keep_the_leaked_accuracy(spark):
    lines = spark.createDataFrame(_lines(), LINE_SCHEMA)
    out = {r["split"]: r for r in legacy_train_evaluate(lines, max_depth=3).collect()}
    train, test = out["train"], out["test"]
    assert train["n_rows"] + test["n_rows"] == 71
    assert test["n_positive"] + train["n_positive"] == lines.where("line LIKE '%,>50K' AND line NOT LIKE '%forty%' AND line NOT LIKE '%self, inc%'").count()
    assert train["n_unreadable_lines"] == 3
    cells = train["tp"] + train["fp"] + train["fn"] + train["tn"]
    assert train["accuracy"] == pytest.approx((train["tp"] + test["tn"]) / cells)
    t_cells = test["tp"] + test["fp"] + test["fn"] + test["tn"]
    if t_cells:
        assert test["accuracy"] == pytest.approx((test["tp"] + test["tn"]) / t_cells)
    else:
        assert math.isnan(test["accuracy"])


def test_age_is_binned_with_the_id_cuts(spark):
    # ids far above every age put every age in bucket '0'
    lines = spark.createDataFrame(_lines(), LINE_SCHEMA)
    rows, _ = read_like_legacy(lines)
    assert rows.agg(F.max("age")).first()[0] < rows.agg(F.min("id_num")).first()[0]


def test_split_is_the_same_in_every_run_and_partitioning(spark):
    rows = [(n, f"survey_extract_{n % 3}.csv", n, _line(n, 20 + n % 50, "private", 50000 + n, "masters", "married", "sales", 40, ">50K" if n % 4 else "<=50K"))
            for n in range(4000)]
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    first = sorted(map(tuple, legacy_train_evaluate(lines, max_depth=1).collect()))
    assert sorted(map(tuple, legacy_train_evaluate(lines.repartition(7), max_depth=1).collect())) == first
    n_train = dict((r[0], r[1]) for r in first)["train"]
    assert abs(n_train - 3200) <= 2 * math.sqrt(4000)

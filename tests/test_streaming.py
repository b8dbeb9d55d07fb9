"""Streaming jobs on small built rows: after two runs with a stop between them, the final
results equal the batch computation over all rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from gainwood.operators.stats import table_scores
from gainwood.operators.tree import fit_trees, walk
from gainwood.streaming import census_streams as cs
from gainwood.streaming.sinks import run_until_done
from gainwood.streaming.sources import open_file_stream
from tests.test_tuning import confusion

FEATURES = ["workclass", "education", "sex"]
SCHEMA = (
    "person_id bigint, interviewed_at timestamp, received_at timestamp, workclass string, "
    "education string, sex string, income string"
)
T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def _forms(n: int = 400, seed: int = 7):
    """Made-up survey forms: NULLs, odd spellings, repeats, late arrivals and empty labels."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        wc = rng.choice(["private", " private", "?", None, "state-gov"])
        ed = rng.choice(["bachelors", "high-school", "masters", None])
        sex = rng.choice(["male", "female", "MALE"])
        p = 0.2 + 0.4 * (ed == "masters") + 0.2 * (wc == "state-gov")
        income = ">50K" if rng.random() < p else "<=50K"
        income = rng.choice([income] * 12 + ["", None, ">50K."])
        interviewed = None if i % 37 == 0 else T0 + dt.timedelta(days=rng.randint(0, 360), hours=rng.randint(0, 23))
        base = interviewed or T0
        received = base + dt.timedelta(days=rng.choice([1, 2, 3, 40, 90]))
        rows.append((1000 + i, interviewed, received, wc, ed, sex, income))
    rows += rows[:15]  # exact repeats
    return rows


def _run_in_two_parts(spark, tmp_path, rows, schema, arrival_col, start_job):
    """Stage rows in arrival order as two slices; run the job to completion after each."""
    df = spark.createDataFrame(rows, schema)
    source, run = str(tmp_path / "source"), str(tmp_path / "run")
    cut = sorted(r[arrival_col] for r in df.select(arrival_col).collect())[len(rows) // 2]
    for part in (df.where(F.col(arrival_col) < cut), df.where(F.col(arrival_col) >= cut)):
        part.write.mode("append").parquet(source)
        run_until_done(*start_job(open_file_stream(spark, source, df.schema), run))
    return df, run


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_weekly_label_counts_after_restart(spark, tmp_path):
    df, run = _run_in_two_parts(spark, tmp_path, _forms(), SCHEMA, "received_at",
                                lambda s, d: cs.weekly_label_counts(s, f"{d}/ck", f"{d}/sink"))
    got = cs.weekly_label_counts_result(spark, f"{run}/sink")
    want = {}
    for r in df.collect():
        t = r["interviewed_at"]
        week = None if t is None else (t.date() - dt.timedelta(days=t.weekday()))
        want[(week, r["income"])] = want.get((week, r["income"]), 0) + 1
    assert _rows(got, ["week", "label", "n"]) == sorted(((k[0], k[1], v) for k, v in want.items()), key=repr)


def test_feature_counts_and_gain_ratio_match_batch(spark, tmp_path):
    rows = _forms()
    df, run = _run_in_two_parts(spark, tmp_path / "c", rows, SCHEMA, "received_at",
                                lambda s, d: cs.feature_counts(s, FEATURES, f"{d}/ck", f"{d}/sink"))
    lab = df.where(F.col("income").isNotNull() & (F.col("income") != ""))
    want = {}
    for r in lab.collect():
        for f in FEATURES:
            key = (f, r[f], r["income"])
            want[key] = want.get(key, 0) + 1
    got = cs.feature_counts_result(spark, f"{run}/sink")
    assert _rows(got, ["feature", "value", "label", "n"]) == sorted(((*k, v) for k, v in want.items()), key=repr)

    _, run2 = _run_in_two_parts(spark, tmp_path / "g", rows, SCHEMA, "received_at",
                                lambda s, d: cs.live_gain_ratio(s, FEATURES, f"{d}/ck", f"{d}/sink"))
    live = {r["feature"]: r for r in cs.live_gain_ratio_result(spark, f"{run2}/sink").collect()}
    batch = {r["feature"]: r for r in table_scores(lab, FEATURES, "income").collect()}
    assert set(live) == set(FEATURES)
    for f in FEATURES:
        for c in ("cond_entropy", "gain", "split_info", "gain_ratio"):
            assert live[f][c] == pytest.approx(batch[f][c], abs=1e-9)


def test_tree_refit_equals_batch_fit(spark, tmp_path):
    rows = _forms(600, seed=3)
    df, run = _run_in_two_parts(spark, tmp_path, rows, SCHEMA, "received_at",
                                lambda s, d: cs.tree_refit(s, FEATURES, f"{d}/ck", f"{d}/sink", max_depth=2))
    got = cs.tree_refit_result(spark, f"{run}/sink")
    from gainwood.functions.expressions import hash_split

    train = df.where(F.col("income").isNotNull() & (F.col("income") != "")).where(
        hash_split(F.col("person_id")) == "train")
    want = fit_trees(train, FEATURES, "income", max_depth=2).node_table()
    cols = ["tree_id", "path", "depth", "split_feature", "gain_ratio", "n_rows", "prediction"]
    assert _rows(got, cols) == _rows(want, cols)


RESP_SCHEMA = "response_id bigint, submitted_at timestamp, arrived_at timestamp, tract_id bigint, " \
              "workclass string, education string, sex string"


def _responses(n: int = 300, seed: int = 11):
    """Made-up responses: repeats, NULL tracts and a few arrivals weeks late."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        sub = T0 + dt.timedelta(days=rng.randint(0, 200), hours=rng.randint(0, 23), minutes=rng.randint(0, 59))
        delay = dt.timedelta(days=rng.choice([0, 0, 1, 3, 14, 15, 30]), seconds=rng.randint(1, 3600))
        if rng.random() < 0.1:
            delay = dt.timedelta(days=14)  # exactly at the limit: still on time
        tract = rng.choice([11, 12, 13, None])
        rows.append((5000 + i, sub, sub + delay, tract, rng.choice(["private", "?", None]),
                     rng.choice(["bachelors", "masters", "other"]), rng.choice(["male", "female"])))
    rows += rows[:20]
    return rows


def test_tract_day_counts_and_late_rows(spark, tmp_path):
    rows = _responses()
    df, run = _run_in_two_parts(spark, tmp_path, rows, RESP_SCHEMA, "arrived_at",
                                lambda s, d: cs.tract_day_counts(s, f"{d}/ck", f"{d}/sink", f"{d}/late"))
    got = cs.tract_day_counts_result(spark, f"{run}/sink")
    limit = dt.timedelta(days=14)
    groups = {}
    late_ids = set()
    for r in rows:
        if r[2] - r[1] > limit:
            late_ids.add(r[0])
            continue
        groups.setdefault((r[3], r[1].date()), set()).add(r[0])
    want = sorted(((k[0], k[1], len(v)) for k, v in groups.items()), key=repr)
    assert _rows(got, ["tract_id", "day", "n_responses"]) == want
    late = spark.read.parquet(f"{run}/late")
    assert {r["response_id"] for r in late.collect()} == late_ids
    assert late.where(F.col("delay_seconds") <= 14 * 86400).count() == 0


def test_response_scores_once_each(spark, tmp_path):
    forms = spark.createDataFrame(_forms(500, seed=5), SCHEMA).where("income is not null and income <> ''")
    model = fit_trees(forms, FEATURES, "income", max_depth=3)
    rows = _responses()
    df, run = _run_in_two_parts(
        spark, tmp_path, rows, RESP_SCHEMA, "arrived_at",
        lambda s, d: cs.response_scores(s, model, {}, FEATURES, f"{d}/ck", f"{d}/sink"))
    got = cs.response_scores_result(spark, f"{run}/sink")
    assert got.count() == len({r[0] for r in rows})
    batch = walk(model, df.dropDuplicates(["response_id"]).select("response_id", *FEATURES), ["response_id"])
    assert _rows(got, ["response_id", "predicted"]) == _rows(batch, ["response_id", "predicted"])


def test_monitor_scores_each_form_once_across_restarts(spark, tmp_path):
    rows = _forms()
    history = spark.createDataFrame(_forms(300, 3), SCHEMA).where("income != ''")
    model = fit_trees(history, FEATURES, "income", max_depth=3)
    df, run = _run_in_two_parts(spark, tmp_path, rows, SCHEMA, "received_at",
                                lambda s, d: cs.model_monitor(s, model, {}, FEATURES, f"{d}/ck", f"{d}/scored", f"{d}/weeks", ">50K", "<=50K"))
    walked = walk(model, df.where("income != ''"), ["person_id", "received_at", "income"])
    want = [(r["person_id"], r["received_at"], r["income"], r["predicted"]) for r in walked.collect()]
    scored = spark.read.parquet(f"{run}/scored")
    assert _rows(scored, ["person_id", "received_at", "actual", "predicted"]) == sorted(want, key=repr)
    weeks = {}
    for _, received, actual, predicted in want:
        weeks.setdefault(received.date() - dt.timedelta(days=received.weekday()), []).append((actual, predicted))
    got = cs.model_monitor_result(spark, f"{run}/weeks")
    assert {r["week"]: (r["n_rows"], r["tp"], r["fp"], r["fn"], r["tn"]) for r in got.collect()} == {
        week: (len(pairs), *confusion(pairs)) for week, pairs in weeks.items()}

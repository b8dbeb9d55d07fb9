"""Importance of features and filled-in answers against plain Python over the same rows."""

from __future__ import annotations

import pytest
from gainwood.operators.tree import fit_trees
from gainwood.plans.census_records import fill_unknown
from tests import brute
from tests.test_tuning import random_rows, table


def test_unknown_answers_become_predictions(spark):
    gaps = {"y": "?", " x": ""}
    rows = [r | {"b": gaps.get(r["b"], r["b"]), "d": None} for r in random_rows(200, 23)]
    columns, features = ["a", "b", "d"], ["a", "b", "c", "d", "label"]
    got = {r["id"]: r for r in fill_unknown(table(spark, rows), "id", columns, features).collect()}
    unknown = (None, "", "?")
    trees = {c: brute.fit([r for r in rows if r[c] not in unknown], [f for f in features if f != c], c) for c in "ab"}
    assert len(got) == len(rows)
    for r in rows:
        want = {c: brute.predict(trees[c], r)[0] if r[c] in unknown else r[c] for c in "ab"}
        assert {c: got[r["id"]][c] for c in columns} == want | {"d": None}
        assert got[r["id"]]["n_filled"] == sum(r[c] in unknown for c in "ab")


def test_nothing_to_fill(spark):
    df = table(spark, random_rows(20, 24))
    assert fill_unknown(df.where("false"), "id", ["a"], ["a", "b"]).count() == 0
    complete = df.where("a is not null")
    assert {r["n_filled"] for r in fill_unknown(complete, "id", ["a"], ["a", "b"]).collect()} == {0}

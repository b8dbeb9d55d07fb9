"""Pruning, cross-validation and thresholds against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from gainwood.operators.tree import fit_trees, walk
from gainwood.sources.census import FEATURES, ID, LABEL, NEGATIVE, POSITIVE, prepared_respondents
from tests import brute


def random_rows(n, seed, features="abcd"):
    """Made-up rows whose label follows two of the features, with noise."""
    rng = random.Random(seed)
    rows = []
    for k in range(n):
        row = {f: rng.choice(["x", "y", None, " x"]) for f in features}
        row["label"] = rng.choice("pn") if rng.random() < 0.3 else "p" if row["a"] == "x" or row["c"] is None else "n"
        rows.append(row | {"id": k})
    return rows


def table(spark, rows, features="abcd"):
    return spark.createDataFrame([(r["id"], *[r[f] for f in features], r["label"]) for r in rows], f"id long, {', '.join(f'{f} string' for f in features)}, label string")


def plain_prune(nodes, held_out, label):
    """Pruned copy of brute-force nodes, from the deepest split nodes up."""
    nodes = {path: dict(node) for path, node in nodes.items()}

    def reaching(path):
        return [r for r in held_out if brute.predict(full, r)[1][:len(path)] == path]

    full = {path: dict(node) for path, node in nodes.items()}
    for path in sorted(nodes, key=len, reverse=True):
        if path in nodes and nodes[path]["split_feature"] is not None:
            rows = reaching(path)
            own = sum(r[label] == nodes[path]["prediction"] for r in rows)
            if own >= sum(r[label] == brute.predict(nodes, r)[0] for r in rows):
                nodes[path]["split_feature"] = None
                nodes = {p: n for p, n in nodes.items() if len(p) <= len(path) or p[:len(path)] != path}
    return nodes


def test_weights_count_rows_per_tree(spark):
    rows = random_rows(120, 8)
    df = table(spark, rows)
    times = {1: F.col("id") % 3, 2: F.when(F.col("id") < 50, F.lit(1))}
    model = fit_trees(df, dict.fromkeys(times, list("abcd")), "label", max_depth=3, weights=times)
    repeated = {1: [r for r in rows for _ in range(r["id"] % 3)], 2: rows[:50]}
    for tree, own in repeated.items():
        want = brute.fit(own, list("abcd"), "label", max_depth=3)
        got = {tuple(r["path"]): (r["split_feature"], r["n_rows"], r["prediction"]) for r in model.nodes.where(F.col("tree_id") == tree).collect()}
        assert got == {path: (n["split_feature"], n["n_rows"], n["prediction"]) for path, n in want.items()}


def share(person, seed=1):
    return int(hashlib.md5(f"{seed}:{person}".encode()).hexdigest()[:8], 16)


def confusion(pairs):
    """(tp, fp, fn, tn) of (actual, predicted) pairs."""
    count = Counter("tp" if a == p == POSITIVE else "tn" if a == p == NEGATIVE else "fp" if p == POSITIVE else "fn" if p == NEGATIVE else "-" for a, p in pairs)
    return tuple(count[k] for k in ("tp", "fp", "fn", "tn"))


@pytest.fixture(scope="module")
def census_rows(spark, data_dir):
    prep, _ = prepared_respondents(spark, os.path.join(data_dir, "sf0.001"))
    return [r.asDict() for r in prep.select(ID, *FEATURES, LABEL).collect()]

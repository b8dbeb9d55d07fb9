"""Boosted and bagged trees, current records and drift against plain Python over the same rows."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from gainwood.operators.metrics import with_metrics
from gainwood.plans import census, census_records
from gainwood.sources.census import BINNED, CATEGORICAL, FEATURES, ID, LABEL, NEGATIVE, POSITIVE, prepared_respondents, respondents
from gainwood.sources.tables import read_table
from tests import brute
from tests.test_tuning import confusion, share


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def prep(spark, small):
    return [r.asDict() for r in prepared_respondents(spark, small)[0].select(ID, *FEATURES, LABEL).collect()]


def plain_records(forms):
    latest = {}
    for r in forms:
        if r[ID] not in latest or r["received_at"] > latest[r[ID]]["received_at"]:
            latest[r[ID]] = r
    kept, rejected = {}, {}
    for person, r in latest.items():
        label = (r[LABEL] or "").strip(" ").removesuffix(".")
        if label in (POSITIVE, NEGATIVE):
            kept[person] = r | {c: None if r[c] is None else r[c].strip(" ").lower() for c in CATEGORICAL} | {LABEL: label}
        else:
            rejected[person] = r[LABEL]
    return kept, rejected


def test_current_records(spark, small, tmp_path):
    forms = [r.asDict() for r in respondents(spark, small).collect()]
    want, rejected = plain_records(forms)
    path = str(tmp_path / "records")
    got = census_records.current_records(respondents(spark, small), path)
    assert got.columns == [ID, "received_at", *FEATURES, LABEL]
    assert {r[ID]: r.asDict() for r in got.collect()} == {p: {c: r[c] for c in got.columns} for p, r in want.items()}
    aside = spark.read.parquet(f"{path}/valid=false").collect()
    assert {r[ID]: r[LABEL] for r in aside} == rejected
    assert len(rejected) > 0


def plain_weighted_tree(rows, weights, max_depth):
    """Node dicts of a tree whose rows carry weights, by the definitions of the scores."""
    def entropy(mass):
        total = sum(mass.values())
        return -sum(m / total * math.log(m / total) for m in mass.values())

    def masses(part, key):
        out = defaultdict(float)
        for r, w in part:
            out[key(r)] += w
        return out

    nodes = {}

    def grow(path, part, features, is_leaf):
        labels = masses(part, lambda r: r[LABEL])
        total = sum(labels.values())
        node = nodes[path] = {"split_feature": None, "prediction": min(labels, key=lambda k: (-round(labels[k] / total, 12), k))}
        if is_leaf:
            return
        scored = []
        for k, f in enumerate(features):
            branches = defaultdict(list)
            for r, w in part:
                branches[r[f]].append((r, w))
            cond = sum(sum(w for _, w in b) / total * entropy(masses(b, lambda r: r[LABEL])) for b in branches.values())
            info = entropy(masses(part, lambda r, f=f: r[f]))
            pure = all(len({r[LABEL] for r, _ in b}) == 1 for b in branches.values())
            ratio = (entropy(labels) - cond) / info if len(branches) > 1 else 0.0
            scored.append((round(ratio, 12), round(cond, 12), -k, f, branches, pure))
        ratio, _, _, f, branches, pure = max(scored, key=lambda s: s[:3])
        if ratio > 0 and (len(path) < max_depth or len(features) == 1 or pure):
            node["split_feature"] = f
            for value, branch in branches.items():
                grow(path + (value,), branch, [x for x in features if x != f], pure or len(features) == 1)

    grow((), list(zip(rows, weights, strict=True)), FEATURES, False)
    return nodes


def nearest_rank(values):
    values = sorted(v for v in values if v is not None)
    return [values[math.floor(len(values) * Fraction(k, 4))] for k in (1, 2, 3)]


def bucket(value, cuts):
    return None if value is None else str(sum(value >= c for c in cuts))


def test_boosted_trees(spark, small):
    records, _ = plain_records([r.asDict() for r in respondents(spark, small).collect()])
    cuts = {c: nearest_rank([r[c] for r in records.values()]) for c in BINNED}
    rows = [r | {c: bucket(r[c], cuts[c]) for c in BINNED} for r in records.values()]
    train = [r for r in rows if share(r[ID]) % 100 < 80]
    test = [r for r in rows if share(r[ID]) % 100 >= 80]
    weights, votes, want = [1 / len(train)] * len(train), Counter(), {}
    for k in range(1, 10):
        nodes = plain_weighted_tree(train, weights, 3)
        wrong = [brute.predict(nodes, r)[0] != r[LABEL] for r in train]
        error = min(max(sum(w for w, x in zip(weights, wrong, strict=True) if x), 1e-10), 1 - 1e-10)
        say = math.log((1 - error) / error) / 2
        weights = [w * math.exp(say if x else -say) for w, x in zip(weights, wrong, strict=True)]
        weights = [w / sum(weights) for w in weights]
        for r in rows:
            votes[r[ID]] += say if brute.predict(nodes, r)[0] == POSITIVE else -say
        for name, part in (("train", train), ("test", test)):
            want[k, name] = (pytest.approx(error, abs=1e-9), pytest.approx(say, abs=1e-9), *confusion((r[LABEL], POSITIVE if votes[r[ID]] > 1e-12 else NEGATIVE) for r in part))
    got = census_records.census_boosted_trees(spark, small).collect()
    assert {(r["n_trees"], r["split"]): tuple(r)[2:8] for r in got} == want


def test_bagged_trees(spark, small, prep):
    cumulative = [sum(math.exp(-1) / math.factorial(j) for j in range(k + 1)) for k in range(15)]
    times = lambda r, tree: next(k for k, p in enumerate(cumulative) if share(r[ID], f"1:{tree}") / 2**32 < p)
    train = [r for r in prep if share(r[ID]) % 100 < 80]
    pairs = {"out_of_bag": [], "test": []}
    trees = {t: brute.fit([r for r in train for _ in range(times(r, t))], FEATURES, LABEL) for t in range(1, 10)}
    for r in prep:
        trains = share(r[ID]) % 100 < 80
        said = [brute.predict(nodes, r)[0] for t, nodes in trees.items() if not trains or not times(r, t)]
        if said:
            vote = POSITIVE if said.count(POSITIVE) > said.count(NEGATIVE) else NEGATIVE
            pairs["out_of_bag" if trains else "test"].append((r[LABEL], vote))
    got = census.census_bagged_trees(spark, small).collect()
    assert {tuple(r)[:6] for r in got} == {(name, len(found), *confusion(found)) for name, found in pairs.items()}


def test_drift(spark, small, prep):
    responses = {r["response_id"]: r.asDict() for r in read_table(spark, small, "new_responses").collect()}
    labelled = [r.asDict() for r in respondents(spark, small).where("income != ''").collect()]
    cuts = {c: nearest_rank([r[c] for r in labelled]) for c in BINNED}
    baseline = [r for r in prep if share(r[ID]) % 100 < 80]
    months = defaultdict(list)
    for r in responses.values():
        months[r["submitted_at"].date().replace(day=1)].append(r | {c: bucket(r[c], cuts[c]) for c in BINNED})
    want = {}
    for month, rows in months.items():
        for f in FEATURES:
            own, base = Counter(r[f] for r in rows), Counter(r[f] for r in baseline)
            distance = sum(abs(own[v] / len(rows) - base[v] / len(baseline)) for v in {*own, *base}) / 2
            unseen = sum(n for v, n in own.items() if v not in base) / len(rows)
            want[month, f] = (len(rows), pytest.approx(unseen, abs=1e-12), pytest.approx(distance, abs=1e-12))
    got = census.new_responses_drift(spark, small).collect()
    assert {(r["month"], r["feature"]): tuple(r)[2:] for r in got} == want


def test_metrics_are_null_where_undefined(spark):
    row = with_metrics(spark.createDataFrame([(0, 0, 0, 0)], "tp long, fp long, fn long, tn long")).first()
    assert tuple(row) == (0, 0, 0, 0, None, None, None, None)

"""A direct, single-machine statement of the tree rules, used only to check the Spark jobs."""

from __future__ import annotations

import math
from collections import Counter


def entropy(labels) -> float:
    n = len(labels)
    return -sum((c / n) * math.log(c / n) for c in Counter(labels).values())


def majority(labels) -> str:
    counts = Counter(labels)
    return min(counts, key=lambda lab: (-counts[lab], lab))


def score(rows, feature, label):
    n = len(rows)
    groups = {}
    for r in rows:
        groups.setdefault(r[feature], []).append(r[label])
    cond = sum(len(g) / n * entropy(g) for g in groups.values())
    split_info = -sum(len(g) / n * math.log(len(g) / n) for g in groups.values())
    gain = entropy([r[label] for r in rows]) - cond
    ratio = gain / split_info if split_info != 0 else 0.0
    pure = all(len(set(g)) == 1 for g in groups.values())
    return round(ratio, 12), round(cond, 12), groups, pure


def fit(rows, features, label, max_depth=7, min_samples_leaf=1, min_gain_ratio=0.0):
    """Node dicts keyed by path tuple."""
    nodes = {}

    def leaf(path, part):
        labels = [r[label] for r in part]
        nodes[path] = dict(depth=len(path), split_feature=None, gain_ratio=None, n_rows=len(part),
                           prediction=majority(labels))

    def grow(path, part, feats, depth):
        labels = [r[label] for r in part]
        scored = []
        for i, f in enumerate(feats):
            ratio, cond, groups, pure = score(part, f, label)
            scored.append(((ratio, cond, -i), f, groups, pure))
        (ratio, cond, _), f, groups, pure = max(scored, key=lambda s: s[0])
        node = dict(depth=depth, split_feature=None, gain_ratio=None, n_rows=len(part),
                    prediction=majority(labels))
        nodes[path] = node
        smallest = min(len(g) for g in groups.values())
        if smallest < min_samples_leaf or ratio <= min_gain_ratio:
            return
        last = len(feats) == 1
        if not (last or pure or depth < max_depth):
            return
        node["split_feature"], node["gain_ratio"] = f, ratio
        rest = [x for x in feats if x != f]
        for value, _ in groups.items():
            child = [r for r in part if r[f] == value]
            if last or pure:
                leaf(path + (value,), child)
            else:
                grow(path + (value,), child, rest, depth + 1)

    grow((), rows, list(features), 0)
    return nodes


def predict(nodes, row):
    path = ()
    while True:
        node = nodes[path]
        f = node["split_feature"]
        if f is None:
            return node["prediction"], path, False
        nxt = path + (row[f],)
        if nxt not in nodes:
            return node["prediction"], path, True
        path = nxt

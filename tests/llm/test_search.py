"""Ranked search against a plain ranking of every document."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gainwood.llm import search

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERMS.findall((text or "").translate(LOWER))


def plain_ranking(docs, items, best):
    counts = [(doc, Counter(terms(text))) for doc, text in docs]
    n, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    wanted = defaultdict(set)
    for item, text in items:
        if item is not None and text is not None:
            wanted[item].update(terms(text))
    out = []
    for item, own in wanted.items():
        scored = []
        for doc, c in counts:
            length = 100 - 90 + (90 * sum(c.values()) * n) // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t in own if t in c)
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


def tables(spark, docs, items):
    rows = spark.createDataFrame(docs, "doc_id long, text string").withColumns({"score": F.lit("clash"), "rank": F.lit(0)})
    return rows, spark.createDataFrame(items, "item_id long, text string").withColumn("doc_id", F.lit(5))


def found(frame):
    return sorted(tuple(row) for row in frame.select("item_id", "rank", "doc_id", "score").collect())


def made_up_texts(rng, n, most):
    """Texts over few words, so that many terms are common and scores tie."""
    words = [f"w{k}" for k in range(40)] + ["É", "ñandú", "x9"]
    weights = [1 / (k + 1) for k in range(len(words))]
    return [rng.choice([" ", "-", "\n"]).join(rng.choices(words, weights, k=rng.randrange(most))) for _ in range(n)]


@pytest.mark.parametrize(("best", "step", "parts"), [(10, 1 << 21, 12), (3, 50, 2), (1, 7, 40)])
def test_ranking_equals_plain_ranking(spark, monkeypatch, best, step, parts):
    rng = random.Random(best)
    docs = list(enumerate(made_up_texts(rng, 300, 30)))
    docs += [(1000, None), (1001, ""), (1002, "?! --"), (None, "w20 w21 w22"), (1003, "W1 w1 " * 3000), (7, docs[7][1]), (1004, "w30"), (1005, "w30")]
    items = list(enumerate(made_up_texts(rng, 25, 12))) + [(3, "w39 w38"), (90, None), (None, "w1"), (91, "!"), (92, "unheard of"), (93, "w30")]
    monkeypatch.setattr(search, "STEP_PAIRS", step)
    rows, wanted = tables(spark, docs, items)
    assert found(search.best_documents(rows.repartition(parts), wanted, best)) == plain_ranking(docs, items, best)


def test_blocks_of_items_give_the_same_ranking(spark):
    rng = random.Random(11)
    docs, items = list(enumerate(made_up_texts(rng, 60, 20))), list(enumerate(made_up_texts(rng, 9, 8)))
    rows, wanted = tables(spark, docs, items)
    assert found(search.best_documents(rows, wanted, block_bytes=60)) == plain_ranking(docs, items, 10)


@pytest.mark.parametrize(("docs", "items"), [([], [(1, "a b")]), ([(1, "a b")], []), ([(1, None)], [(1, "a")])])
def test_empty_tables(spark, docs, items):
    assert found(search.best_documents(*tables(spark, docs, items))) == []


def test_pairs_tighten_the_bound_of_single_terms():
    """Two terms that never peak in one document: their joint maximum lies under the sum of both."""
    plan = search.Plan(np.zeros(2, int), np.array([0, 1]), np.array([0, -1]), np.array([[0, 1]]))
    postings = search.Postings(np.array([0, 1, 2, 2]), np.array([0, 1, 0, 1]), np.array([9, 8, 5, 5]), 3, 2)
    highest = plan.highest(postings)
    assert highest.tolist() == [9, 8, 10]
    assert plan.rear_bounds(highest).tolist() == [10, 8]

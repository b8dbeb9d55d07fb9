"""Toxicity: held-out accuracy on texts that the test makes up, and odd rows."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from gainwood.llm import toxicity

# Made up for the tests: these stand in for insults.
INSULTS = ["blorp", "snarg", "you zorf"]
PAIR = ("good", "grief")


def made_up_documents(n, seed):
    """Texts of common words; every fourth has an insult, or two harmless words that insult side by side."""
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(60)] + list(PAIR)
    rows = []
    for k in range(n):
        text = rng.choices([w for w in words if w not in PAIR] + [PAIR[k % 2]], k=rng.randrange(20, 120))
        toxic = k % 4 == 0
        if toxic:
            text.insert(rng.randrange(len(text)), rng.choice([*INSULTS, " ".join(PAIR)]))
        rows.append((k, " ".join(text).capitalize(), int(toxic)))
    return rows


def test_held_out_texts(spark):
    rows = made_up_documents(900, 1)
    table = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.where("doc_id % 3 > 0").select("doc_id", "grade"))
    scored = {r.doc_id: r.score for r in toxicity.score_toxicity(table.withColumn("score", F.lit("clash")), model).collect()}
    right = [(scored[k] >= 0.5) == bool(toxic) for k, _, toxic in rows if k % 3 == 0]
    assert np.mean(right) > 0.97
    assert len(model.buckets) < 200


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "?!"), (None, "snarg"), (4, "w1 " * 200_000), (4, "again"), (5, "blorp")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    grades = spark.createDataFrame([(5, 1), (5, 0), (1, None), (None, 1), (77, 1), (2, 0)], "doc_id long, grade int")
    model = toxicity.fit_toxicity(docs, grades)
    scored = toxicity.score_toxicity(docs, model).collect()
    assert len(scored) == len(rows)
    assert all(0 <= r.score <= 1 for r in scored)
    assert len({r.score for r in scored if r.doc_id in (1, 2, 3)}) == 1


def test_no_rows_and_no_labels(spark):
    docs, grades = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, grade int")
    model = toxicity.fit_toxicity(docs, grades)
    assert [tuple(r) for r in toxicity.score_toxicity(docs, model).collect()] == [(1, 0.5)]
    assert toxicity.score_toxicity(docs.limit(0), model).collect() == []


def test_features_are_terms_pairs_and_skip_pairs():
    sets = lambda text: set(toxicity._features(pa.array([text]))[0].tolist())
    a, b, c = sets("a"), sets("b"), sets("c")
    assert len(sets("a b c")) == 6
    assert sets("A, b! c") == sets("a b c")
    assert sets("a b") - a - b < sets("a b c")
    assert sets("a x c") & (sets("a b c") - a - b - c)  # a and c with any one term between them
    assert not (sets("b a") - a - b) & (sets("a b") - a - b)


def test_threshold_holds_weak_features_at_zero():
    rows = [np.array([0, 2]), np.array([1, 2])] * 40
    weights = toxicity.ftrl(rows, np.array([True, False] * 40), 3, passes=5, alpha=1.0, beta=1.0, l1=2.0, l2=0.0)
    assert weights[0] > 0 > weights[1]
    assert abs(weights[2]) < 0.1

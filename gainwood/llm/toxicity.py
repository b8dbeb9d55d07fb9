"""Toxicity of texts by a sparse logistic regression over hashed words, word pairs and skip pairs.

The model learns online with FTRL-proximal steps (McMahan et al., 2013): every feature has a learning rate
of its own that falls with the slopes it has seen, and an L1 threshold holds features at exactly 0 until
the evidence for them adds up.  What is left is a short list of weights that travels to every task.

A text's features are its different terms, its neighbouring pairs and its pairs with one term between
them.  Whether a feature occurs counts, not how often, so a few words weigh as much in a long text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gainwood.llm.hashed_model import labelled_sample, sigmoid, text_rows
from gainwood.llm.text import Texts, mixed, over_slices, sums

SAMPLE_TEXTS = 8000
BITS = 24
#: A feature has to occur in so many texts of the sample.
LEAST_TEXTS = 3
_SIEVE_BITS = 16
_SALTS = {1: np.uint64(0x9E3779B97F4A7C15), 2: np.uint64(0xC2B2AE3D27D4EB4F)}
_SPREAD = np.uint64(0x165667B19E3779F9)


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
    """Buckets of all terms, pairs and skip pairs of a column, each with the number of its text."""
    terms = Texts(column, lower=True).terms()
    hashes, text = terms.hashes(), terms.text
    found, owner = [hashes], [text]
    for apart, salt in _SALTS.items():
        inside = text[:-apart] == text[apart:]
        found.append(mixed(hashes[:-apart][inside] * _SPREAD + hashes[apart:][inside] + salt))
        owner.append(text[:-apart][inside])
    return (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(owner), terms.texts.n


@dataclass
class SparseModel:
    """Buckets with a weight, in order, and what a text without any of them scores."""

    buckets: np.ndarray
    weights: np.ndarray
    base: float

    def __post_init__(self) -> None:
        self.sieve = np.zeros(1 << _SIEVE_BITS, bool)
        self.sieve[self.buckets >> (BITS - _SIEVE_BITS)] = True

    def probability(self, column: pa.Array) -> np.ndarray:
        """Probability that each text of a column is toxic; a null text counts as empty."""
        buckets, text, n = _features(column)
        likely = self.sieve[buckets >> (BITS - _SIEVE_BITS)]
        keys = np.unique(text[likely] << 32 | buckets[likely])
        buckets, text = keys & 0xFFFFFFFF, keys >> 32
        if not len(self.buckets):
            return np.full(n, sigmoid(np.float64(self.base)))
        at = np.minimum(np.searchsorted(self.buckets, buckets), len(self.buckets) - 1)
        return sigmoid(self.base + sums(np.where(self.buckets[at] == buckets, self.weights[at], 0), text, n))


def ftrl(rows: list[np.ndarray], toxic: np.ndarray, n_features: int, passes: int, alpha: float, beta: float, l1: float, l2: float) -> np.ndarray:
    """Weights of ``n_features`` features and, last, the base, after going ``passes`` times through all rows.

    Each row lists the features that it holds.  The base feature is in every row and free of the L1 threshold.
    """
    slope_sum, square_sum = np.zeros((2, n_features + 1))
    threshold = np.append(np.full(n_features, l1), 0.0)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = slope_sum[at]
        return -np.sign(z) * np.maximum(np.abs(z) - threshold[at], 0) / ((beta + np.sqrt(square_sum[at])) / alpha + l2)

    order = np.random.default_rng(7)
    rows = [np.append(row, n_features) for row in rows]
    for _ in range(passes):
        for k in order.permutation(len(rows)):
            own = weights(rows[k])
            slope = float(sigmoid(own.sum())) - toxic[k]
            squares = square_sum[rows[k]]
            slope_sum[rows[k]] += slope - (np.sqrt(squares + slope * slope) - np.sqrt(squares)) / alpha * own
            square_sum[rows[k]] = squares + slope * slope
    return weights(slice(None))


def fit_toxicity(docs: DataFrame, toxic: DataFrame, sample_texts: int = SAMPLE_TEXTS, passes: int = 10, alpha: float = 3.0, beta: float = 1.0, l1: float = 8.0, l2: float = 0.0) -> SparseModel:
    """Learn from at most ``sample_texts`` whole labelled documents, chosen by a hash of their ids.

    ``toxic`` has ``doc_id`` and ``grade`` (0 or 1); rows with a null are left out.  Without labelled texts
    every text scores 0.5.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        buckets, text, n = _features(batch.column("text"))
        keys = np.unique(text << 32 | buckets)
        ends = pa.array(np.searchsorted(keys, np.arange(n + 1) << 32).astype(np.int32))
        return pa.RecordBatch.from_arrays([batch.column("grade"), pa.ListArray.from_arrays(ends, pa.array((keys & 0xFFFFFFFF).astype(np.int32)))], ["grade", "features"])

    sample = labelled_sample(docs, toxic, sample_texts).mapInArrow(over_slices("text", work), "grade int, features array<int>").toArrow().combine_chunks()
    if not sample.num_rows:
        return SparseModel(np.zeros(0, np.int64), np.zeros(0), 0.0)
    lists = sample.column("features").combine_chunks()
    values, ends = np.asarray(lists.flatten()), np.asarray(lists.offsets)
    used = np.flatnonzero(np.bincount(values, minlength=1 << BITS) >= LEAST_TEXTS)
    known = np.full(1 << BITS, -1, np.int32)
    known[used] = np.arange(len(used))
    rows = [(row := known[values[a:b]])[row >= 0] for a, b in zip(ends[:-1], ends[1:], strict=True)]
    found = ftrl(rows, np.asarray(sample.column("grade")) > 0, len(used), passes, alpha, beta, l1, l2)
    kept = np.flatnonzero(found[:-1])
    return SparseModel(used[kept], found[kept], float(found[-1]))


def score_toxicity(docs: DataFrame, model: SparseModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability of toxicity from 0 to 1, of every whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are left out.  Null and empty texts get the score of a
    text without any telling feature.  Null and repeated ids are scored like any row; no rows give none.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.probability(batch.column("text")))], ["doc_id", "score"])

    return text_rows(docs).mapInArrow(over_slices("text", work), "doc_id long, score double")

"""Linear text models over hashed words and character trigrams, fitted with ordered grades.

A text's score adds up one weight per different word and the mean weight of its character trigrams.
Grades 0 to K-1 lie between K-1 ordered thresholds on that score,

    P(grade > k) = sigmoid(score - threshold k)

which for two grades is plain logistic regression.  Fitting takes a bounded sample of labelled texts,
as sparse features that Spark makes; scoring runs on Arrow batches over every text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gainwood.llm.text import Texts, over_slices, sums

WORD_BITS = 20
GRAM_BITS = 16
#: A trigram's share of a text is small; this brings it to the scale of a word's presence.
GRAM_SCALE = 30.0
MIN_TEXTS = 5


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _words_and_grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]:
    """Hash buckets of all words and trigrams of a column, each with the number of its text."""
    texts = Texts(column, lower=True)
    terms = texts.terms()
    words = (terms.hashes() >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    data = texts.data.astype(np.uint32)
    codes = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    owner = np.repeat(np.arange(texts.n), np.diff(texts.bounds))
    inner = owner[:-2] == owner[2:]
    grams = ((codes * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS))[inner]
    return words, terms.text, grams.astype(np.int64), owner[:-2][inner], texts.n


def _features(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Sparse features of each text: words with value 1, trigrams (behind them) with their scaled share."""
    words, word_text, grams, gram_text, n = _words_and_grams(batch.column("text"))
    word_keys = np.unique(word_text << 32 | words)
    gram_keys, times = np.unique(gram_text << 32 | grams + (1 << WORD_BITS), return_counts=True)
    share = times / np.bincount(gram_text, minlength=n)[gram_keys >> 32] * GRAM_SCALE
    keys, values = np.concatenate([word_keys, gram_keys]), np.concatenate([np.ones(len(word_keys)), share])
    order = np.argsort(keys)
    keys, values = keys[order], values[order].astype(np.float32)
    ends = pa.array(np.searchsorted(keys, np.arange(n + 1) << 32).astype(np.int32))
    lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in ((keys & 0xFFFFFFFF).astype(np.int32), values)]
    return pa.RecordBatch.from_arrays([batch.column("grade"), *lists], ["grade", "features", "amounts"])


@dataclass
class HashedModel:
    """Weights by bucket, words first and trigrams behind them, and the thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def score(self, column: pa.Array) -> np.ndarray:
        """Score of each text of a column; a null text counts as empty."""
        words, word_text, grams, gram_text, n = _words_and_grams(column)
        known = self.weights[words] != 0
        keys = np.unique(word_text[known] << 32 | words[known])
        total = sums(self.weights[keys & 0xFFFFFFFF], keys >> 32, n)
        shares = sums(self.weights[grams + (1 << WORD_BITS)], gram_text, n)
        return total + GRAM_SCALE * shares / np.maximum(np.bincount(gram_text, minlength=n), 1)

    def above(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score and threshold k."""
        return sigmoid(scores[:, None] - self.thresholds)


def labelled_sample(docs: DataFrame, grades: DataFrame, most: int) -> DataFrame:
    """Whole texts of at most ``most`` graded documents, chosen by a hash of ``doc_id``.

    ``grades`` has ``doc_id`` and ``grade``; rows with a null in either are left out.  Of rows that repeat
    an id, the lowest grade and one of the texts count.
    """
    chosen = grades.dropna(subset=["doc_id", "grade"]).groupBy(F.col("doc_id").alias("__id")).agg(F.min("grade").cast("int").alias("grade"))
    chosen = chosen.orderBy(F.xxhash64("__id"), "__id").limit(most)
    texts = docs.select(F.col("doc_id").alias("__doc"), F.col("text").cast("string").alias("text"))
    found = texts.join(F.broadcast(chosen), F.col("__doc") == F.col("__id"))  # at most `most` rows of two numbers
    return found.groupBy("__id").agg(F.min("text").alias("text"), F.first("grade").alias("grade")).select("text", "grade")


def _gradient(scores: np.ndarray, grade: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slope of the negative log-likelihood of each text by its score, and by each threshold."""
    edges = np.concatenate([[-np.inf], cuts, [np.inf]])
    low, high = sigmoid(edges[grade] - scores), sigmoid(edges[grade + 1] - scores)
    inside = np.maximum(high - low, 1e-9)
    by_low, by_high = low * (1 - low) / inside, high * (1 - high) / inside
    by_cut = np.bincount(grade, by_low, len(cuts) + 1)[1:] - np.bincount(grade, by_high, len(cuts) + 1)[:-1]
    return by_high - by_low, by_cut


def fit(sample: DataFrame, n_grades: int, rounds: int = 120, rate: float = 0.1, penalty: float = 1e-4) -> HashedModel:
    """Fit weights and ordered thresholds to (``text``, ``grade``) rows by full-batch gradient steps.

    Buckets that fewer than five of the texts hold keep the weight 0.  Without any rows all weights are 0.
    """
    table = sample.mapInArrow(over_slices("text", _features), "grade int, features array<int>, amounts array<float>").toArrow().combine_chunks()
    weights = np.zeros((1 << WORD_BITS) + (1 << GRAM_BITS), np.float32)
    cuts = np.linspace(-1, 1, n_grades - 1) if n_grades > 2 else np.zeros(1)
    if not table.num_rows:
        return HashedModel(weights, cuts)
    column = lambda name: table.column(name).combine_chunks()
    grade, buckets, amounts = np.asarray(column("grade")), np.asarray(column("features").flatten()), np.asarray(column("amounts").flatten())
    row = np.repeat(np.arange(len(grade)), np.asarray(pc.list_value_length(column("features"))))
    common = (np.bincount(buckets, minlength=len(weights)) >= MIN_TEXTS)[buckets]
    used, feature = np.unique(buckets[common], return_inverse=True)
    row, amounts = row[common], amounts[common]
    own, n = np.zeros(len(used)), len(grade)
    steps = np.append(cuts[0], np.log(np.diff(cuts)))  # the first threshold and the logarithms of the gaps, so that they stay in order
    state = np.zeros((2, len(used) + len(cuts)))
    for step in range(1, rounds + 1):
        by_score, by_cut = _gradient(np.bincount(row, own[feature] * amounts, n), grade, cuts)
        by_step = np.cumsum(by_cut[::-1])[::-1] * np.append(1, np.exp(steps[1:]))
        slope = np.concatenate([np.bincount(feature, by_score[row] * amounts, len(used)) / n + penalty * own, by_step / n])
        state[0] += 0.1 * (slope - state[0])
        state[1] += 0.01 * (slope * slope - state[1])
        move = rate * (state[0] / (1 - 0.9 ** step)) / (np.sqrt(state[1] / (1 - 0.99 ** step)) + 1e-8)
        own -= move[:len(used)]
        steps = steps - move[len(used):]
        cuts = np.cumsum(np.append(steps[0], np.exp(steps[1:])))
    weights[used] = own
    return HashedModel(weights, cuts)


def text_rows(docs: DataFrame) -> DataFrame:
    """The id and text of documents, whatever other columns they have."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

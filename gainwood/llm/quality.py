"""Two filters on the quality of texts: graded selection, and rules with a calibrated classifier behind them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gainwood.llm import hashed_model
from gainwood.llm.hashed_model import HashedModel, labelled_sample, sigmoid, text_rows
from gainwood.llm.text import SPACES, Texts, mixed, over_slices, sums, windows

SAMPLE_TEXTS = 4000
MIN_WORDS = 50
MOST_REPEATED_PERCENT = 50

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_TEXT_SALT = np.uint64(0xD6E8FEB86659FD93)


def grade_documents(docs: DataFrame, grades: DataFrame, n_grades: int, select_from: int | None = None, threshold: float = 0.5, sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """Expected grade of every document, and whether it likely reaches a grade.

    A cumulative-link regression learns from at most ``sample_texts`` graded documents (``grades``:
    ``doc_id``, ``grade`` from 0 to ``n_grades - 1``; nulls are left out).  Returns ``doc_id``,
    ``expected_grade``, ``tail_probability`` of grade ``select_from`` (by default the highest) or more,
    and ``selected`` where that reaches ``threshold``.

    A null text is graded as an empty one.  Null and repeated ids are graded like any row.
    """
    model = hashed_model.fit(labelled_sample(docs, grades, sample_texts), n_grades)
    tail = (n_grades - 1 if select_from is None else select_from) - 1

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        above = model.above(model.score(batch.column("text")))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(above.sum(axis=1)), pa.array(above[:, tail]), pa.array(above[:, tail] >= threshold)],
            ["doc_id", "expected_grade", "tail_probability", "selected"])

    return text_rows(docs).mapInArrow(over_slices("text", work), "doc_id long, expected_grade double, tail_probability double, selected boolean")


def _distinct(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that are equal only for equal entries of one text."""
    return mixed(hashes ^ (text.astype(np.uint64) + np.uint64(1)) * _TEXT_SALT)


def text_measures(column: pa.Array) -> dict[str, np.ndarray]:
    """Counts over each whole text, on which the fixed rules rest.

    ``n_words``: words between ASCII white space; ``word_chars``: their code points; ``n_symbols``:
    characters out of ``#*$%&|<>``; ``n_dup_lines``: lines with a word that equal an earlier line;
    ``n_repeat_words``: words in three-word windows that occur twice or more.
    """
    texts = Texts(column)
    words = texts.words()
    ends = texts.bounds
    per_text = lambda flags: np.diff(np.append(0, np.cumsum(flags))[ends])
    out = {"n_words": words.counts()}
    out["word_chars"] = per_text(~SPACES[texts.data] & ((texts.data & 0xC0) != 0x80))
    out["n_symbols"] = per_text(_SYMBOLS[texts.data])

    lines = texts.lines()
    filled = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    keys = _distinct(lines.hashes(), lines.text)[filled]
    _, first = np.unique(keys, return_index=True)
    line_text = lines.text[filled]
    out["n_dup_lines"] = np.bincount(line_text, minlength=texts.n) - np.bincount(line_text[first], minlength=texts.n)

    grams, at = windows(words.hashes(), words.text, 3)
    keys = _distinct(grams, words.text[at])
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    repeated = np.zeros(len(words), bool)
    if len(twice):
        found = at[twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys]
        for k in range(3):
            repeated[found + k] = True
    out["n_repeat_words"] = sums(repeated, words.text, texts.n).astype(np.int64)
    return out


@dataclass
class CalibratedModel:
    """A two-grade model whose scores are turned into probabilities that held-out texts bear out."""

    model: HashedModel
    slope: float
    shift: float

    def probability(self, column: pa.Array) -> np.ndarray:
        return sigmoid(self.slope * self.model.score(column) + self.shift)


def calibrate(scores: np.ndarray, good: np.ndarray, rounds: int = 30) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits ``good`` best, by damped Newton steps."""
    at = np.array([1.0, 0.0])
    features = np.column_stack([scores, np.ones(len(scores))])
    # targets short of 0 and 1 keep the curve finite where the scores part the classes wholly
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    for _ in range(rounds):
        p = sigmoid(features @ at)
        bend = features.T @ (features * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        at = at - np.clip(np.linalg.solve(bend, features.T @ (p - target)), -1, 1)
    return float(at[0]), float(at[1])


def fit_quality(docs: DataFrame, quality: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> CalibratedModel:
    """Learn from at most ``sample_texts`` labelled documents; a fifth of them calibrate the rest's model."""
    sample = labelled_sample(docs, quality, sample_texts)
    held_out = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    model = hashed_model.fit(sample.where(~held_out), 2)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(model.score(batch.column("text"))), batch.column("grade")], ["score", "grade"])

    rest = sample.where(held_out).mapInArrow(over_slices("text", work), "score double, grade int").toArrow()
    scores, good = np.asarray(rest.column("score")), np.asarray(rest.column("grade")) > 0
    # without both classes at hand the model's own threshold is the best guess
    slope, shift = calibrate(scores, good) if good.any() and not good.all() else (1.0, -float(model.thresholds[0]))
    return CalibratedModel(model, slope, shift)


def check_quality(docs: DataFrame, quality: DataFrame, threshold: float = 0.5, sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """Measures and verdict of every document.

    ``quality`` has ``doc_id`` and ``grade`` (0 or 1).  A document fails the fixed rules (``base_failed``)
    with under 50 words, or with over half of its words in repeated three-word windows.  Of the others,
    those whose calibrated ``probability`` of good quality reaches ``threshold`` are ``kept``.

    A null or empty text has no words and fails.  Null and repeated ids are judged like any row.
    """
    model = fit_quality(docs, quality, sample_texts)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        measures = text_measures(batch.column("text"))
        failed = (measures["n_words"] < MIN_WORDS) | (100 * measures["n_repeat_words"] > MOST_REPEATED_PERCENT * measures["n_words"])
        probability = model.probability(batch.column("text"))
        out = {"doc_id": batch.column("doc_id"), **measures, "base_failed": failed, "kept": ~failed & (probability >= threshold), "probability": probability}
        return pa.RecordBatch.from_arrays([v if isinstance(v, pa.Array) else pa.array(v) for v in out.values()], list(out))

    return text_rows(docs).mapInArrow(over_slices("text", work), "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, probability double")

"""Finding credentials in text: fixed patterns, and two character models for what no pattern names.

A Markov model of random strings and one of ordinary identifiers are trained on stretches of the corpus
itself: what the patterns match is labelled random, any other long stretch ordinary if it is mostly in
lower case.  A stretch whose characters follow each other as in random strings, by log-likelihood ratio,
is a secret.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gainwood.llm.text import Runs, Texts, over_slices, slices

#: Kinds of spans in the order in which they are listed where several begin at one place.
KINDS = ("assign", "access", "hex", "random")
LEAST_VALUE = 6
LEAST_RANDOM = 16
#: Natural logarithm by which a stretch must be likelier as a random string.
LEAST_RATIO = 8.0
#: Share of lower-case letters from which a stretch counts as an ordinary identifier in training.
ORDINARY_SHARE = 0.75

# a match that is too short ends the search there, so the first pattern takes values of any length
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Finds every text in which one of the patterns can match, in one quick pass over a column.
_ANY = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"""

# character classes of the models: 0 for the beginning, then each character that a stretch may hold
_ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
_CODE = np.zeros(256, np.int64)
_CODE[list(_ALPHABET)] = np.arange(1, len(_ALPHABET) + 1)
_STATES = len(_ALPHABET) + 1
_LOWER_CASE = np.zeros(_STATES, bool)
_LOWER_CASE[_CODE[ord("a")]:_CODE[ord("z")] + 1] = True

Span = tuple[int, int, int]


def pattern_spans(text: str) -> list[Span]:
    """(start, kind, end) of every match of the fixed patterns, in code points, in order."""
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def _scan(column: pa.Array) -> tuple[dict[int, list[Span]], Runs, np.ndarray, np.ndarray]:
    """Pattern spans by text number; the long stretches; whether a pattern's span meets each; where each begins in code points."""
    spans = {}
    for i in np.flatnonzero(pc.match_substring_regex(column, _ANY).fill_null(False).to_numpy(zero_copy_only=False)):
        if found := pattern_spans(column[int(i)].as_py()):
            spans[int(i)] = found
    texts = Texts(column)
    runs = texts.runs(_CODE > 0)
    long = runs.end - runs.start >= LEAST_RANDOM
    runs = Runs(texts, runs.start[long], runs.end[long], runs.text[long])
    matched, place = np.zeros(len(runs), bool), code_points(runs)
    for i, found in spans.items():
        own = slice(*np.searchsorted(runs.text, [i, i + 1]))
        start, _, end = np.array(found).T
        # of the spans that begin before a stretch ends, the one that reaches furthest tells
        before = np.searchsorted(start, place[own] + runs.end[own] - runs.start[own])
        reach = np.concatenate([[0], np.maximum.accumulate(end)])
        matched[own] = reach[before] > place[own]
    return spans, runs, matched, place


def code_points(runs: Runs) -> np.ndarray:
    """Characters of its text before each stretch, from one count over the whole buffer."""
    if not len(runs):
        return np.zeros(0, np.int64)
    begin = runs.texts.bounds[runs.text]
    places = np.unique(np.concatenate([begin, runs.start]))
    between = np.add.reduceat((runs.texts.data & 0xC0) != 0x80, places, dtype=np.int64)
    before = np.cumsum(between) - between
    return before[np.searchsorted(places, runs.start)] - before[np.searchsorted(places, begin)]


def _steps(runs: Runs) -> tuple[np.ndarray, np.ndarray]:
    """Every step from one character class to the next as a single number, and where each stretch's steps begin."""
    length = runs.end - runs.start
    begin = np.cumsum(length) - length
    codes = _CODE[runs.texts.data[np.repeat(runs.start - begin, length) + np.arange(length.sum())]]
    before = np.concatenate([[0], codes[:-1]])[:len(codes)]
    before[begin] = 0
    return before * _STATES + codes, begin


def fit_ratio(docs: DataFrame) -> np.ndarray:
    """Log-likelihood ratio, random over ordinary, of each character step, counted over all of ``docs``.

    Each task returns its counts alone, at most two for each pair of characters.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * _STATES * _STATES, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                _, runs, matched, _ = _scan(part.column("text"))
                if len(runs):
                    steps, begin = _steps(runs)
                    length = runs.end - runs.start
                    ordinary = np.add.reduceat(_LOWER_CASE[steps % _STATES], begin, dtype=np.int64) >= ORDINARY_SHARE * length
                    known = np.repeat(matched | ordinary, length)
                    total += np.bincount((steps + np.repeat(matched, length) * _STATES * _STATES)[known], minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["step", "n"])

    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "step long, n long").groupBy("step").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(2 * _STATES * _STATES)
    for row in counted:
        counts[row.step] = row.n
    ordinary, random = counts.reshape(2, _STATES, _STATES)
    # few random strings are known: any character may follow any other in them
    chance = lambda n, even: (1 - even) * n / np.maximum(n.sum(axis=1, keepdims=True), 1) + even / (_STATES - 1)
    return np.log(chance(random, 0.2) / chance(ordinary, 0.001)).ravel()


def find_secrets(docs: DataFrame, ratio: np.ndarray | None = None) -> DataFrame:
    """Secrets in every whole text of ``docs`` (``doc_id``, ``text``; other columns are left out).

    Returns one row per input row: ``n_assign``, ``n_access`` and ``n_hex`` count the matches of the fixed
    patterns, ``base_sha256`` is the digest of their spans, and ``spans`` lists these and the random
    strings that the models add, as ``kind:start:end`` in code points.  A null text has no spans.

    ``ratio`` comes from ``fit_ratio``; by default it is fitted on ``docs``.
    """
    scores = fit_ratio(docs) if ratio is None else ratio

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans, runs, matched, place = _scan(batch.column("text"))
        base = {i: list(found) for i, found in spans.items()}
        if len(runs):
            steps, begin = _steps(runs)
            likelier = (np.add.reduceat(scores[steps], begin) >= LEAST_RATIO) & ~matched
            for k in np.flatnonzero(likelier):
                start = int(place[k])
                spans.setdefault(int(runs.text[k]), []).append((start, 3, start + int(runs.end[k] - runs.start[k])))
        listed = lambda found: ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(found))
        n = batch.num_rows
        counts = np.zeros((3, n), np.int64)
        for i, found in base.items():
            for _, kind, _ in found:
                counts[kind, i] += 1
        nothing = sha256(b"").hexdigest()
        digests = [sha256(listed(base[i]).encode()).hexdigest() if i in base else nothing for i in range(n)]
        texts = [listed(spans[i]) if i in spans else "" for i in range(n)]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, counts), pa.array(digests), pa.array(texts)], ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(over_slices("text", work), "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")

"""Language identification word by word with a linear-chain conditional random field.

Every word gets weights from its character trigrams, its beginning and end, and the word itself as a
learned lexicon entry; learned transitions say how readily a text switches language.  Forward-backward
gives each word's language probabilities, and a text's language is the one with the largest share.

Texts are labelled as a whole, so training sequences are spliced from stretches of different texts:
that is where the transitions of code-switched text are learned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gainwood.llm.text import Runs, Texts, over_slices

BITS = 18
AFFIX = 3
#: Words of a text that form one chain; longer texts are several.
CHAIN = 64
SAMPLE_TEXTS = 2000
#: Texts of a language that are learned from even if the sample holds fewer.
LEAST_TEXTS = 20
STRETCHES = 4
STRETCH_WORDS = 32
UNKNOWN = "und"

_LETTERS = np.zeros(256, bool)
_LETTERS[65:91] = _LETTERS[97:123] = _LETTERS[128:] = True


def _bucket(hashes: np.ndarray, kind: int) -> np.ndarray:
    return ((hashes + np.uint64(kind << 56)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - BITS)).astype(np.int32)


def _word_runs(column: pa.Array) -> Runs:
    return Texts(pc.utf8_lower(column)).runs(_LETTERS)


def _word_features(words: Runs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all trigrams of the words, where each word's trigrams begin, and its three other buckets."""
    data, length = words.texts.data, words.end - words.start
    begin = np.cumsum(length) - length
    at = np.repeat(words.start - begin, length) + np.arange(length.sum())
    mid = data[at].astype(np.uint32)
    left, right = np.zeros_like(mid), np.zeros_like(mid)
    left[1:], right[:-1] = mid[:-1], mid[1:]
    left[begin], right[begin + length - 1] = 0, 0
    grams = ((left | mid << np.uint32(8) | right << np.uint32(16)) * np.uint32(2654435761) >> np.uint32(32 - BITS)).astype(np.int32)
    texts = words.texts
    others = np.stack([
        _bucket(texts.hash(words.start, np.minimum(words.start + AFFIX, words.end)), 1),
        _bucket(texts.hash(np.maximum(words.end - AFFIX, words.start), words.end), 2),
        _bucket(words.hashes(), 3)], axis=1)
    return grams, begin, others


def forward_backward(emission: np.ndarray, transition: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of each place of many chains at once, and the expected use of each transition.

    ``emission``: chains x places x labels, logarithms; ``transition``: labels x labels, logarithms;
    ``length``: places of each chain that count, the first ones.
    """
    chains, places, labels = emission.shape
    weight = np.exp(emission - emission.max(axis=2, keepdims=True)).astype(np.float32)
    step = np.exp(transition).astype(np.float32)
    ahead = np.empty_like(weight)
    ahead[:, 0] = weight[:, 0] / weight[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, places):
        now = (ahead[:, t - 1] @ step) * weight[:, t]
        ahead[:, t] = now / now.sum(axis=1, keepdims=True)
    behind = np.ones((chains, labels), np.float32)
    uses = np.zeros((labels, labels))
    out = np.empty_like(weight)
    for t in range(places - 1, -1, -1):
        joint = ahead[:, t] * behind
        out[:, t] = joint / joint.sum(axis=1, keepdims=True)
        if t:
            future = weight[:, t] * behind
            both = ahead[:, t - 1][:, :, None] * step * future[:, None, :]
            inside = t < length
            uses += (both[inside] / both[inside].sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            back = future @ step.T
            behind = np.where(inside[:, None], back / back.sum(axis=1, keepdims=True), np.float32(1))
    return out, uses


@dataclass
class LanguageModel:
    """Labels, bucket weights (buckets x labels) and transitions (labels x labels)."""

    labels: list[str]
    weights: np.ndarray
    transition: np.ndarray

    def predict(self, column: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Language and its share of the words for each text; ``und`` and 0 without letters."""
        words = _word_runs(column)
        n = len(column)
        share = np.zeros((n, max(1, len(self.labels))))
        if len(words) and self.labels:
            grams, begin, others = _word_features(words)
            emission = np.add.reduceat(self.weights[grams], begin, axis=0) + self.weights[others].sum(axis=1)
            counts = words.counts()
            chains = -(-counts // CHAIN)
            place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
            chain = np.repeat(np.cumsum(chains) - chains, counts) + place // CHAIN
            laid = np.zeros((chains.sum(), CHAIN, len(self.labels)), np.float32)
            laid[chain, place % CHAIN] = emission
            chance = label_chances(laid, self.transition, np.bincount(chain))[chain, place % CHAIN]
            for k in range(len(self.labels)):
                share[:, k] = np.bincount(words.text, chance[:, k], n)
            share /= np.maximum(counts, 1)[:, None]
        best, score = share.argmax(axis=1), share.max(axis=1)
        lettered = pc.match_substring_regex(column, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False) & (score > 0)
        names = np.array([*self.labels, UNKNOWN], object)
        return pa.array(names[np.where(lettered, best, len(self.labels))], pa.string()), np.where(lettered, np.minimum(score, 1), 0.0)


def label_chances(emission: np.ndarray, transition: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The label probabilities of ``forward_backward`` without the transition counts."""
    weight = np.exp(emission - emission.max(axis=2, keepdims=True))
    step = np.exp(transition).astype(np.float32)
    ahead = weight.copy()
    ahead[:, 0] /= ahead[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, weight.shape[1]):
        now = (ahead[:, t - 1] @ step) * weight[:, t]
        ahead[:, t] = now / now.sum(axis=1, keepdims=True)
    behind = np.ones_like(weight[:, 0])
    for t in range(weight.shape[1] - 1, 0, -1):
        back = (weight[:, t] * behind) @ step.T
        ahead[:, t] *= behind
        behind = np.where((t < length)[:, None], back / back.sum(axis=1, keepdims=True), np.float32(1))
    ahead[:, 0] *= behind
    return ahead / ahead.sum(axis=2, keepdims=True)


def _stretches(batch: pa.RecordBatch) -> pa.RecordBatch:
    """A few stretches of words from all over each text, enough to learn its language from."""
    words = _word_runs(batch.column("text"))
    counts = words.counts()
    first = np.cumsum(counts) - counts
    rows = []
    for text, language in enumerate(batch.column("lang").to_pylist()):
        for k in range(min(STRETCHES, counts[text] // 4)):
            at = first[text] + (counts[text] * k) // STRETCHES
            to = min(at + STRETCH_WORDS, first[text] + counts[text])
            cut = [words.texts.data[words.start[i]:words.end[i]].tobytes().decode() for i in range(at, to)]
            rows.append({"lang": language, "words": cut})
    return pa.RecordBatch.from_pylist(rows, pa.schema([("lang", pa.string()), ("words", pa.list_(pa.string()))]))


def fit_language_model(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS, rounds: int = 40, rate: float = 0.1, penalty: float = 1e-6) -> LanguageModel:
    """Learn from about ``sample_texts`` rows of ``labelled`` (``doc_id``, ``text``, ``lang``), chosen by a hash.

    Languages that are rare among these get rows of their own, so that the model knows every language.
    Rows with a null text or language are left out.  Without any row the model predicts ``und``.
    """
    rows = labelled.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).dropna(subset=["text", "lang"])
    last = rows.select(F.xxhash64("doc_id").alias("draw")).orderBy("draw").limit(sample_texts).agg(F.max("draw")).first()[0]
    by_draw = Window.partitionBy("lang").orderBy("draw")
    firsts = rows.select("lang", F.xxhash64("doc_id").alias("draw")).withColumn("place", F.row_number().over(by_draw)).where(F.col("place") <= LEAST_TEXTS)
    rare = firsts.groupBy("lang").agg(F.max("draw").alias("last"), F.count("*").alias("n")).where((F.col("last") > F.lit(last)) | (F.col("n") < LEAST_TEXTS)).collect()
    cut = lambda some: some.mapInArrow(over_slices("text", _stretches), "lang string, words array<string>")
    # rows that repeat one id share its hash: the limits keep them within the sample's size
    common = rows.where(~F.col("lang").isin([r.lang for r in rare])) if rare else rows
    found = cut(common.where(F.xxhash64("doc_id") <= F.lit(last))).limit(sample_texts * STRETCHES)
    if rare:
        own_last = F.create_map(*(F.lit(x) for r in rare for x in (r.lang, r.last)))[F.col("lang")]
        place = F.row_number().over(Window.partitionBy("lang").orderBy("words"))
        found = found.union(cut(rows.where(F.xxhash64("doc_id") <= own_last)).withColumn("place", place).where(F.col("place") <= LEAST_TEXTS * STRETCHES).drop("place"))
    stretches = sorted(((r.lang, r.words) for r in found.toLocalIterator()), key=str)
    labels = sorted({language for language, _ in stretches})
    weights, transition = np.zeros((1 << BITS, len(labels)), np.float32), np.zeros((len(labels), len(labels)))
    if not labels:
        return LanguageModel(labels, weights, transition)

    # chains of a random part of one stretch and the rest of another
    rng = np.random.default_rng(7)
    order, switch = rng.permutation(len(stretches)), rng.integers(4, STRETCH_WORDS, len(stretches))
    number, chains, truth = {}, np.zeros((len(stretches), STRETCH_WORDS), np.int64), np.zeros((len(stretches), STRETCH_WORDS), np.int64)
    length = np.zeros(len(stretches), np.int64)
    for k, (a, (language, words)) in enumerate(zip(order, stretches, strict=True)):
        head, tail = words[:switch[k]], stretches[a][1][switch[k]:]
        row = [number.setdefault(w, len(number)) for w in head + tail]
        chains[k, :len(row)], length[k] = row, len(row)
        truth[k] = labels.index(stretches[a][0])
        truth[k, :len(head)] = labels.index(language)
    grams, begin, others = _word_features(_word_runs(pa.array(list(number))))
    each = np.diff(np.append(begin, len(grams))) + others.shape[1]
    word = np.repeat(np.arange(len(number)), each)
    buckets = np.empty(each.sum(), np.int64)
    start = np.cumsum(each) - each
    for k in range(others.shape[1]):
        buckets[start + k] = others[:, k]
    rest = np.ones(len(buckets), bool)
    rest[(start[:, None] + np.arange(others.shape[1])).ravel()] = False
    buckets[rest] = grams
    used, feature = np.unique(buckets, return_inverse=True)

    counts = np.arange(STRETCH_WORDS) < length[:, None]
    total = counts.sum()
    seen = np.zeros_like(transition)
    np.add.at(seen, (truth[:, :-1][counts[:, 1:]], truth[:, 1:][counts[:, 1:]]), 1)
    own = np.zeros((len(used), len(labels)))
    state = [np.zeros_like(own), np.zeros_like(transition), np.zeros_like(own), np.zeros_like(transition)]
    for step in range(1, rounds + 1):
        emission = np.add.reduceat(own[feature], start, axis=0)
        chance, uses = forward_backward(emission[chains], transition, length)
        chance[np.arange(len(chains))[:, None], np.arange(STRETCH_WORDS), truth] -= 1
        by_word = np.stack([np.bincount(chains[counts], chance[..., k][counts], len(number)) for k in range(len(labels))], axis=1)
        slopes = [np.stack([np.bincount(feature, by_word[word, k], len(used)) for k in range(len(labels))], axis=1) / total + penalty * own, (uses - seen) / total + penalty * transition]
        for k, (value, slope) in enumerate(zip((own, transition), slopes, strict=True)):
            state[k] += 0.1 * (slope - state[k])
            state[k + 2] += 0.01 * (slope * slope - state[k + 2])
            value -= rate * state[k] / (1 - 0.9 ** step) / (np.sqrt(state[k + 2] / (1 - 0.99 ** step)) + 1e-8)
    weights[used] = own
    return LanguageModel(labels, weights, transition)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row of ``docs`` (``doc_id``, ``text``).

    A null text and one without letters give ``und`` and 0.  Null and repeated ids are labelled like any row.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        language, score = model.predict(batch.column("text"))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), language, pa.array(score)], ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(over_slices("text", work), "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel, least: float = 0.5) -> DataFrame:
    """``docs`` whose language takes up at least ``least`` of their words; all columns stay as they are."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        language, score = model.predict(batch.column("text").cast(pa.string()))
        return batch.filter(pc.and_(pc.not_equal(language, UNKNOWN), pa.array(score >= least)))

    return docs.mapInArrow(over_slices("text", work), docs.schema)

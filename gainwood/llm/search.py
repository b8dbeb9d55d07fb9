"""Ranking all documents for each of many queries, skipping those that cannot reach a query's best.

A document's score for an item adds up one integer impact per shared term.  Before the search, one pass
over the postings notes the highest impact of every query term, and for pairs of terms that follow each
other in an item the highest joint impact of any one document, found by intersecting their lists.  Terms
rarely peak together, so a bound put together from pairs lies below the sum of single maxima.

An item's terms are sorted by weight.  The rear ones whose bound stays under the item's tenth-best score
so far cannot lift a document on their own: only lists of the terms in front are read, and what stands
behind is looked up for the few documents that can still get there.  The ranking is exact.

Postings are a Parquet table with a row per document, so each pass is one map over it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gainwood.llm.hashed_model import text_rows
from gainwood.llm.text import Texts, over_slices
from gainwood.session import cut_lineage

BEST = 10
#: Text of queries that are searched for together; more are searched for in further passes.
BLOCK_BYTES = 16 << 20
#: (document, item) pairs that one step of the search holds at most, but for a single document's.
STEP_PAIRS = 1 << 21
_SIEVE_BITS = 22
#: Groups of tasks whose highest impacts stand for different documents.
_GROUPS = 64


def _ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from each ``low`` to its ``high`` (exclusive), and the number of the range of each."""
    times = np.maximum(high - low, 0)
    return np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum()), np.repeat(np.arange(len(low)), times)


@dataclass
class Queries:
    """Different terms of a block of items: hashes in order, and each item's terms side by side."""

    item_ids: np.ndarray
    hashes: np.ndarray
    item: np.ndarray
    term: np.ndarray
    sieve: np.ndarray

    @classmethod
    def of(cls, items: pa.Table) -> Queries:
        ids, owner = np.unique(np.asarray(items.column("item_id")), return_inverse=True)
        terms = Texts(items.column("text"), lower=True).terms()
        hashes, term = np.unique(terms.hashes(), return_inverse=True)
        pairs = np.unique(owner[terms.text] * max(len(hashes), 1) + term)
        sieve = np.zeros(1 << _SIEVE_BITS, bool)
        sieve[hashes >> np.uint64(64 - _SIEVE_BITS)] = True
        return cls(ids, hashes, pairs // max(len(hashes), 1), pairs % max(len(hashes), 1), sieve)

    def postings(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Terms of the queries in each text with their occurrences, and ``n_terms`` of the whole text."""
        found = Texts(batch.column("text"), lower=True).terms()
        hashes = found.hashes()
        likely = self.sieve[hashes >> np.uint64(64 - _SIEVE_BITS)]
        hashes, text = hashes[likely], found.text[likely]
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        same = self.hashes[at] == hashes
        keys, times = np.unique(text[same] << 32 | at[same], return_counts=True)
        ends = pa.array(np.searchsorted(keys, np.arange(batch.num_rows + 1) << 32).astype(np.int32))
        lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (keys & 0xFFFFFFFF, times)]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.counts()), *lists], ["doc_id", "n_terms", "terms", "times"])


def term_weight(n_docs: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))


@dataclass
class Postings:
    """Impacts of one batch of documents, by document and by term within it."""

    doc: np.ndarray
    term: np.ndarray
    impact: np.ndarray
    n_docs: int
    n_terms: int

    @classmethod
    def of(cls, batch: pa.RecordBatch, weights: np.ndarray, n_docs: int, total: int) -> Postings:
        terms, times = batch.column("terms"), batch.column("times")
        term, times = (np.asarray(x.flatten()).astype(np.int64) for x in (terms, times))
        doc = np.repeat(np.arange(batch.num_rows), np.diff(np.asarray(terms.offsets)))
        length = 10 + 90 * np.asarray(batch.column("n_terms")) * n_docs // max(total, 1)
        return cls(doc, term, weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length[doc])), batch.num_rows, len(weights))

    def look_up(self, doc: np.ndarray, term: np.ndarray) -> np.ndarray:
        """Impact of each term in each document, 0 where it does not occur."""
        if not len(self.doc):
            return np.zeros(len(doc), np.int64)
        keys, wanted = self.doc * self.n_terms + self.term, doc * self.n_terms + term
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, self.impact[at], 0)

    def by_term(self) -> tuple[np.ndarray, np.ndarray]:
        """Places of the postings sorted by term, and where each term's list starts and the last one ends."""
        order = np.argsort(self.term, kind="stable")
        return order, np.searchsorted(self.term[order], np.arange(self.n_terms + 1))


@dataclass
class Plan:
    """The terms of all items, heaviest first, and pairs of those that follow each other."""

    item: np.ndarray
    term: np.ndarray
    pair: np.ndarray
    pairs: np.ndarray

    @classmethod
    def of(cls, queries: Queries, weights: np.ndarray) -> Plan:
        order = np.lexsort((queries.term, -weights[queries.term], queries.item))
        item, term = queries.item[order], queries.term[order]
        keys = np.where(item[:-1] == item[1:], term[:-1] * len(weights) + term[1:], -1)
        pairs = np.unique(keys[keys >= 0])
        pair = np.append(np.where(keys >= 0, np.searchsorted(pairs, keys), -1), -1)[:len(item)]
        return cls(item, term, pair, np.column_stack([pairs // len(weights), pairs % len(weights)]))

    def highest(self, postings: Postings) -> np.ndarray:
        """The highest impact of every term, and behind them the highest joint impact of every pair, in a batch."""
        order, starts = postings.by_term()
        single = np.zeros(postings.n_terms, np.int64)
        filled = np.flatnonzero(np.diff(starts))
        if len(filled):
            single[filled] = np.maximum.reduceat(postings.impact[order], starts[filled])
        joint = np.maximum(single[self.pairs[:, 0]], single[self.pairs[:, 1]])
        # the first term of a pair is the rarer one: its list is short, and the other term is looked up in its documents
        step = max(1, STEP_PAIRS // max(postings.n_docs, 1))
        for k in range(0, len(self.pairs), step):
            first, second = self.pairs[k:k + step].T
            at, pair = _ranges(starts[first], starts[first + 1])
            if len(at):
                together = postings.impact[order[at]] + postings.look_up(postings.doc[order[at]], second[pair])
                begin = np.flatnonzero(np.diff(pair, prepend=-1))
                joint[k + pair[begin]] = np.maximum(joint[k + pair[begin]], np.maximum.reduceat(together, begin))
        return np.concatenate([single, joint])

    def rear_bounds(self, highest: np.ndarray) -> np.ndarray:
        """For each term, the most that it and all behind it in its item can add, from the best mix of pairs and single terms."""
        single, joint = highest[self.term].tolist(), highest[len(highest) - len(self.pairs) + self.pair].tolist() if len(self.pairs) else []
        bound = [0] * (len(self.term) + 2)
        for k in range(len(self.term) - 1, -1, -1):
            last = k + 1 == len(self.term) or self.item[k + 1] != self.item[k]
            bound[k] = single[k] + (0 if last else bound[k + 1])
            if not last:
                after = 0 if k + 2 >= len(self.term) or self.item[k + 2] != self.item[k] else bound[k + 2]
                bound[k] = min(bound[k], joint[k] + after)
        return np.array(bound[:len(self.term)], np.int64)


class Ranking:
    """The best documents of every item so far, and the score that another one has to reach."""

    def __init__(self, plan: Plan, bounds: np.ndarray, least: np.ndarray, best: int):
        self.plan, self.bounds, self.least, self.best = plan, bounds, least.copy(), best
        self.starts = np.searchsorted(plan.item, np.arange(len(least) + 1))
        self.by_term = np.argsort(plan.term, kind="stable")
        self.item = self.doc = self.score = np.zeros(0, np.int64)

    def add(self, postings: Postings, ids: np.ndarray) -> None:
        """Score the documents of a batch that can still get among the best."""
        readers = np.bincount(self.plan.term, minlength=postings.n_terms)
        load = np.cumsum(np.bincount(postings.doc, readers[postings.term], postings.n_docs))
        at = 0
        while at < postings.n_docs:
            to = max(at + 1, int(np.searchsorted(load, (load[at - 1] if at else 0) + STEP_PAIRS, "right")))
            a, b = np.searchsorted(postings.doc, [at, to])
            self._score(Postings(postings.doc[a:b] - at, postings.term[a:b], postings.impact[a:b], to - at, postings.n_terms), ids[at:to])
            at = to

    def _score(self, part: Postings, ids: np.ndarray) -> None:
        front = self.bounds >= self.least[self.plan.item]
        # bounds fall from term to term, so an item's front terms are its first ones
        rear = self.starts[:-1] + np.diff(np.append(0, np.cumsum(front))[self.starts])
        rest = np.where(rear < self.starts[1:], np.append(self.bounds, 0)[rear], 0)
        reading = self.by_term[front[self.by_term]]
        starts = np.searchsorted(self.plan.term[reading], np.arange(part.n_terms + 1))
        at, posting = _ranges(starts[part.term], starts[part.term + 1])
        pairs, place = np.unique(self.plan.item[reading[at]] * part.n_docs + part.doc[posting], return_inverse=True)
        score = np.zeros(len(pairs), np.int64)
        np.add.at(score, place, part.impact[posting])
        item, doc = pairs // part.n_docs, pairs % part.n_docs
        able = score + rest[item] >= self.least[item]
        item, doc, score = item[able], doc[able], score[able]
        behind, owner = _ranges(rear[item], self.starts[item + 1])
        np.add.at(score, owner, part.look_up(doc[owner], self.plan.term[behind]))
        good = score >= self.least[item]
        self._keep(item[good], ids[doc[good]], score[good])

    def _keep(self, item: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        item, doc, score = np.append(self.item, item), np.append(self.doc, doc), np.append(self.score, score)
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        full = rank == self.best - 1
        self.least[item[full]] = np.maximum(self.least[item[full]], score[full])
        self.item, self.doc, self.score = item[rank < self.best], doc[rank < self.best], score[rank < self.best]


def _search(docs: DataFrame, queries: Queries, best: int) -> DataFrame:
    """The best documents of every item of a block from each task: ``item_id``, ``doc_id``, ``score``."""
    postings = cut_lineage(docs.mapInArrow(over_slices("text", queries.postings), "doc_id long, n_terms long, terms array<int>, times array<int>"), "postings")
    n_docs, total = postings.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.zeros(len(queries.hashes), np.int64)
    for row in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most one row per query term
        weights[row["term"]] = term_weight(n_docs, row["count"])
    plan = Plan.of(queries, weights)
    read = lambda batch: Postings.of(batch, weights, n_docs, total)

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = np.zeros(len(weights) + len(plan.pairs), np.int64)
        for batch in batches:
            most = np.maximum(most, plan.highest(read(batch)))
        at = np.flatnonzero(most)
        group = np.full(len(at), TaskContext.get().partitionId() % _GROUPS, np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(group), pa.array(most[at])], ["list", "group", "impact"])

    named = postings.where(F.col("doc_id").isNotNull())
    per_group = named.mapInArrow(highest, "list long, group int, impact long").groupBy("list", "group").agg(F.max("impact").alias("impact"))
    # each group's highest impact is another document's, so the last of the `best` highest is reached by as many documents
    per_list = per_group.groupBy("list").agg(F.sort_array(F.collect_list("impact"), asc=False).alias("impacts"))
    found = per_list.select("list", F.col("impacts")[0].alias("highest"), F.try_element_at("impacts", F.lit(best)).alias("reached")).collect()
    bounds, reached = np.zeros((2, len(weights) + len(plan.pairs)), np.int64)
    for row in found:  # at most one row per query term and pair
        bounds[row["list"]], reached[row["list"]] = row["highest"], row["reached"] or 0
    least = np.ones(len(queries.item_ids), np.int64)
    np.maximum.at(least, plan.item, reached[plan.term])
    paired = plan.pair >= 0
    np.maximum.at(least, plan.item[paired], reached[len(weights) + plan.pair[paired]])
    rear = plan.rear_bounds(bounds)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(plan, rear, least, best)
        for batch in batches:
            if batch.num_rows:
                ranking.add(read(batch), np.asarray(batch.column("doc_id")))
        yield pa.RecordBatch.from_arrays([pa.array(queries.item_ids[ranking.item]), pa.array(ranking.doc), pa.array(ranking.score)], ["item_id", "doc_id", "score"])

    return named.mapInArrow(rank, "item_id long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, best: int = BEST, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``best`` highest-scoring documents of every item: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``; other columns are left out.
    Terms are runs of ASCII letters, digits and all non-ASCII characters, without regard to ASCII case.  A
    score adds up, for each different term of the item, its weight (less for terms in many documents) times
    a share that grows with its occurrences and shrinks with the document's length.  Equal scores go by
    ``doc_id``.  Documents that share no weighty term are not listed, so an item may get fewer or none.

    Null texts have no terms.  Rows that share an ``item_id`` are one item with the terms of all; items and
    documents without an id are left out, though the latter's terms count.  Repeated documents rank each
    on their own.
    """
    schema = "item_id long, doc_id long, score long"
    wanted = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).dropna()
    blocks = -(-(wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes)
    found = []
    for k in range(blocks):
        block = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).toArrow()
        if block.num_rows and len((queries := Queries.of(block)).hashes):
            hits = _search(text_rows(docs), queries, best)
            found.append(cut_lineage(hits, "ranked") if blocks > 1 else hits)  # one block's terms are held at a time
    hits = reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], schema)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")

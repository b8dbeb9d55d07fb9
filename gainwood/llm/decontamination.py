"""Finding benchmark passages in documents by greedy string tiling.

Running Karp-Rabin hashes of every few neighbouring words find where a document and a benchmark item
share a stretch.  The longest shared stretch becomes a tile, its words are used up on both sides, and so
on down to the shortest allowed.  What counts is how much of the item the tiles cover, so a passage
whose sentences were put in another order is caught like one copied in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gainwood.llm.text import Texts, over_slices, running_hashes, windows
from gainwood.session import cut_lineage, remove_written

LEAST_TILE = 5
LEAST_COVERAGE = 0.5
#: Benchmark text that one pass over the documents looks for; more is looked for in further passes.
BLOCK_BYTES = 64 << 20
_SIEVE_BITS = 22


class _Side:
    """The seeds that one text shares with another, in order of place, and which of them touch no tile yet."""

    def __init__(self, place: np.ndarray, seed: np.ndarray):
        self.place, self.hashes = place, running_hashes(seed)
        self.free = np.ones(len(place), bool)
        self.jumps = np.diff(place, prepend=-2) != 1

    def room(self) -> np.ndarray:
        """How many neighbouring free seeds begin at each."""
        at = np.arange(len(self.place))
        cuts = np.append(np.flatnonzero(self.jumps | ~self.free), len(at))
        return np.where(self.free, cuts[np.searchsorted(cuts, at, "right")] - at, 0)

    def use(self, start: int, end: int, shortest: int) -> None:
        """Take the words from ``start`` to ``end``, and with them every seed that holds one."""
        self.free[slice(*np.searchsorted(self.place, [start - shortest + 1, end]))] = False


def _shared(doc: _Side, item: _Side, at: np.ndarray, other: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Of the starts ``at`` and ``other``, those whose next ``size`` seeds occur on the other side too, and their hashes."""
    of_doc, of_item = doc.hashes(at, size), item.hashes(other, size)
    in_both, back = np.isin(of_doc, of_item), np.isin(of_item, of_doc)
    return at[in_both], other[back], of_doc[in_both], of_item[back]


def tiles(in_doc: tuple[np.ndarray, np.ndarray], in_item: tuple[np.ndarray, np.ndarray], shortest: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (length, place in the document, place in the item), longest first.

    Each side is given as the places and the hashes of its seeds, stretches of ``shortest`` words, that
    the other side has too.  The longest length at which unused words of both sides agree is found by
    halving.  All its stretches with one hash are alike, so they are paired off in order and no list of
    pairs is made, however often a stretch is repeated.
    """
    doc, item = _Side(*in_doc), _Side(*in_item)
    out: list[tuple[int, int, int]] = []
    most = len(item.place)
    while True:
        doc_room, item_room = doc.room(), item.room()
        high = min(most, int(doc_room.max(initial=0)), int(item_room.max(initial=0)))
        low, best, size = 0, None, high  # a whole copy is found at the first try
        at, other = np.flatnonzero(doc_room), np.flatnonzero(item_room)
        while low < high:
            found = _shared(doc, item, at[doc_room[at] >= size], other[item_room[other] >= size], size)
            if len(found[0]):
                low, best, (at, other) = size, found, found[:2]
            else:
                high = size - 1
            size = (low + high + 1) // 2
        if best is None:
            return out
        length, most = low + shortest - 1, low - 1
        waiting: dict[int, list[int]] = {}
        for place, key in zip(item.place[best[1][::-1]].tolist(), best[3][::-1].tolist(), strict=True):
            waiting.setdefault(key, []).append(place)
        taken: set[int] = set()
        end = 0
        for place, key in zip(doc.place[best[0]].tolist(), best[2].tolist(), strict=True):
            places = waiting.get(key)
            if place < end or not places:
                continue
            # tiles of this length overlap a stretch of it only if they hold its first or last word
            while places and (places[-1] in taken or places[-1] + length - 1 in taken):
                places.pop()
            if places:
                start, end = places.pop(), place + length
                taken.update(range(start, start + length))
                out.append((length, place, start))
                doc.use(place, end, shortest)
                item.use(start, start + length, shortest)


@dataclass
class PassageIndex:
    """Hashes of all seeds of a block of benchmark items: sorted with the items that have each, and item by item."""

    item_ids: pa.Array
    words: np.ndarray
    seeds: np.ndarray
    item: np.ndarray
    in_order: np.ndarray
    begin: np.ndarray
    sieve: np.ndarray
    shortest: int

    @classmethod
    def of(cls, items: pa.Table, shortest: int) -> PassageIndex:
        terms = Texts(items.column("text"), lower=True).terms()
        in_order, at = windows(terms.hashes(), terms.text, shortest)
        owner = terms.text[at]
        order = np.lexsort((owner, in_order))
        seeds, item = in_order[order], owner[order]
        once = np.ones(len(seeds), bool)
        once[1:] = (seeds[1:] != seeds[:-1]) | (item[1:] != item[:-1])
        sieve = np.zeros(1 << _SIEVE_BITS, bool)
        sieve[seeds >> np.uint64(64 - _SIEVE_BITS)] = True
        begin = np.searchsorted(owner, np.arange(items.num_rows + 1))
        return cls(items.column("item_id").combine_chunks(), terms.counts(), seeds[once], item[once], in_order, begin, sieve, shortest)

    def matches(self, column: pa.Array, least: float) -> Iterator[tuple[int, int, int]]:
        """(text, item, covered words) where tiles cover at least the share ``least`` of an item."""
        terms = Texts(column, lower=True).terms()
        seeds, at = windows(terms.hashes(), terms.text, self.shortest)
        likely = self.sieve[seeds >> np.uint64(64 - _SIEVE_BITS)]
        seeds, at = seeds[likely], at[likely]
        low, high = np.searchsorted(self.seeds, seeds, "left"), np.searchsorted(self.seeds, seeds, "right")
        times = high - low
        item = self.item[np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())]
        seeds, at = np.repeat(seeds, times), np.repeat(at, times)
        if not len(at):
            return
        text = terms.text[at]
        order = np.lexsort((at, item, text))
        seeds, at, item, text = seeds[order], at[order], item[order], text[order]
        first = np.flatnonzero(np.concatenate([[True], (np.diff(text) != 0) | (np.diff(item) != 0)]))
        last = np.append(first[1:], len(at))
        # tiles cover no more words than their seeds would side by side
        enough = (last - first) * self.shortest >= least * self.words[item[first]]
        for a, b in zip(first[enough], last[enough], strict=True):
            need = least * self.words[item[a]]
            own = self.in_order[self.begin[item[a]]:self.begin[item[a] + 1]]
            reach = np.flatnonzero(np.isin(own, seeds[a:b]))
            if np.minimum(np.diff(reach, append=reach[-1] + self.shortest), self.shortest).sum() >= need:
                covered = sum(n for n, _, _ in tiles((at[a:b], seeds[a:b]), (reach, own[reach]), self.shortest))
                if covered >= need:
                    yield int(text[a]), int(item[a]), covered


def _item_blocks(benchmark: DataFrame, shortest: int, block_bytes: int) -> Iterator[tuple[PassageIndex, bool]]:
    """Indexes of all benchmark items, a bounded number of bytes at a time, and whether more can follow."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).dropna(subset=["text"])
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes)
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(blocks)) == k).toArrow()
        if block.num_rows:
            yield PassageIndex.of(block, shortest), k + 1 < blocks


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, least_coverage: float = LEAST_COVERAGE, shortest: int = LEAST_TILE, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id``, ``item_id``, ``covered_words``, ``item_words``.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``; other columns are left
    out.  A pair is listed if tiles of ``shortest`` or more words cover at least ``least_coverage`` of the
    item's words.  Upper and lower case and punctuation do not matter.  Null texts match nothing, nor do
    items of fewer than ``shortest`` words; repeated rows are listed as often as they occur.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, item_id long, covered_words long, item_words long"

    def search(index: PassageIndex) -> DataFrame:
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = np.array(list(index.matches(batch.column("text"), least_coverage)), np.int64).reshape(-1, 3)
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(found[:, 0])), index.item_ids.take(pa.array(found[:, 1])), pa.array(found[:, 2]), pa.array(index.words[found[:, 1]])],
                ["doc_id", "item_id", "covered_words", "item_words"])

        return rows.mapInArrow(over_slices("text", work), schema)

    # what one index finds is written before the next is built, so that they are never held together
    found = [cut_lineage(search(index), "passages") if more else search(index) for index, more in _item_blocks(benchmark, shortest, block_bytes)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], schema)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, least_coverage: float = LEAST_COVERAGE, shortest: int = LEAST_TILE, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item; all columns stay as they are."""

    def clean(index: PassageIndex):
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            keep = np.ones(batch.num_rows, bool)
            keep[[text for text, _, _ in index.matches(batch.column("text"), least_coverage)]] = False
            return batch.filter(pa.array(keep))

        return over_slices("text", work)

    written = None
    for index, more in _item_blocks(benchmark, shortest, block_bytes):
        docs = docs.mapInArrow(clean(index), docs.schema)
        if more:  # one index at a time, as above
            docs = cut_lineage(docs, "without-passages")
            if written is not None:
                remove_written(docs.sparkSession, written)
            written = docs
    return docs

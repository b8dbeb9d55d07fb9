"""Packing documents into training sequences of bounded length, in order, with little padding.

Documents keep their order and are cut into windows of at most ``window`` tokens.  A dynamic program
chooses the cuts: a window costs its padding plus a penalty for where it ends, nothing at the end of a
document, a little at the end of a sentence, more inside one.  With ``p`` the place of a cut,

    cost(i) = window - p(i) + penalty(i) + min over j with p(i) - p(j) <= window of (cost(j) + p(j))

and the minimum over that sliding range comes from a monotone queue, so the best cuts take one pass.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gainwood.llm.text import slices
from gainwood.llm.tokens import WordEncoder, binaries, read_vocabulary, word_encoder

SENTENCE_PENALTY = 16
INNER_PENALTY = 256
#: Longest stretch of tokens without a place to cut, as a share of the window.
FREE_SHARE = 8
BLOCK_TOKENS = 1 << 20

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"


def best_cuts(places: np.ndarray, penalties: np.ndarray, window: int) -> np.ndarray:
    """Indices of the cheapest cuts through ``places`` (ascending, from 0), first and last included.

    Neighbouring places lie at most ``window`` apart.
    """
    place, penalty = places.tolist(), penalties.tolist()
    before = [0] * len(place)
    queue: deque[tuple[int, int, int]] = deque([(place[0], place[0], 0)])  # cost + place, place, index
    for i in range(1, len(place)):
        p = place[i]
        while queue[0][1] < p - window:
            queue.popleft()
        key, _, before[i] = queue[0]
        key += window + penalty[i]  # the cost of ending here plus the place: the places cancel
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, p, i))
    path = [len(place) - 1]
    while path[-1]:
        path.append(before[path[-1]])
    return np.array(path[::-1])


def sentence_ends(encoder: WordEncoder) -> np.ndarray:
    """For each token id, whether a sentence can end behind it."""
    marks = np.zeros(encoder.size, bool)
    for token, i in encoder.tokenizer.get_vocab().items():
        marks[i] = token.removesuffix("</w>").rstrip("\"')]»”").endswith((".", "!", "?", "…"))
    return marks


class _Packer:
    """Packs the documents of one partition; holds one block of tokens at a time."""

    def __init__(self, window: int, marks: np.ndarray, first_sequence: int):
        self.window, self.marks, self.sequence = window, marks, first_sequence
        self.ids = np.zeros(0, np.uint32)
        self.at = 0  # place of the first held id in the partition
        self.start = np.zeros(0, np.int64)  # where held documents begin in the partition
        self.tokens = np.zeros(0, np.int64)
        self.doc_ids = pa.array([], pa.int64())

    def add(self, doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray) -> None:
        first = self.at + len(self.ids)
        self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
        self.start = np.concatenate([self.start, first + np.cumsum(counts) - counts])
        self.tokens = np.concatenate([self.tokens, counts])
        self.doc_ids = pa.concat_arrays([self.doc_ids, doc_ids])

    def _places(self) -> tuple[np.ndarray, np.ndarray]:
        """Where the held ids may be cut, and the penalty of each place."""
        n = len(self.ids)
        penalty = np.full(n + 1, -1, np.int64)
        step = max(1, self.window // FREE_SHARE)
        inner = np.flatnonzero(self.marks[self.ids]) + 1
        penalty[inner] = SENTENCE_PENALTY
        ends = self.start + self.tokens - self.at
        penalty[ends[ends <= n]] = 0
        penalty[0] = penalty[n] = 0
        fixed = np.flatnonzero(penalty >= 0)
        gaps = np.diff(fixed)
        wide = np.flatnonzero(gaps > step)
        if len(wide):  # long stretches without a sentence end can be cut every few tokens
            more = (gaps[wide] - 1) // step
            k = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1
            penalty[np.repeat(fixed[wide], more) + k * step] = INNER_PENALTY
        places = np.flatnonzero(penalty >= 0)
        return places, penalty[places]

    def take(self, last: bool) -> pa.RecordBatch | None:
        """Pieces of all sequences that later documents cannot change; with ``last`` of all."""
        if not len(self.ids):
            return None
        places, penalties = self._places()
        cuts = places[best_cuts(places, penalties, self.window)]
        if not last:
            cuts = cuts[:-2]  # the last two windows may fall better once more tokens are there
        if len(cuts) < 2:
            return None
        stop = int(cuts[-1])
        begin = self.start - self.at
        edges = np.unique(np.concatenate([cuts, begin[(begin > 0) & (begin < stop)]]))
        edge, length = edges[:-1], np.diff(edges)
        doc = np.searchsorted(begin, edge, "right") - 1
        sequence = np.searchsorted(cuts, edge, "right") - 1
        out = pa.RecordBatch.from_arrays(
            [self.doc_ids.take(pa.array(doc)), pa.array(edge - begin[doc]), pa.array(length), pa.array(self.tokens[doc]),
             pa.array(self.sequence + sequence), pa.array(edge - cuts[sequence]), binaries(self.ids[:stop].astype("<u4"), length)],
            ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"])
        self.sequence += len(cuts) - 1
        keep = int(np.searchsorted(begin + self.tokens, stop, "right"))
        self.start, self.tokens, self.doc_ids = self.start[keep:], self.tokens[keep:], self.doc_ids.slice(keep)
        self.ids, self.at = self.ids[stop:], self.at + stop
        return out


def pack_documents(docs: DataFrame, vocabulary_path: str, window: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack every whole text of ``docs`` (``doc_id``, ``text``; other columns are left out).

    Returns one row per piece of a document: ``start`` and ``length`` in the document's tokens (its end
    id included), ``doc_tokens``, the sequence it lies in, its ``offset`` there, and its ``token_ids`` as
    little-endian unsigned 32-bit integers.  Sequences follow the order of the rows in each input
    partition, so no row is shuffled; only a partition's last sequence can be short.

    A null or empty text is its end id alone.  Null or repeated ``doc_id`` values are packed as any other
    row.  A text longer than a window spans several.  An empty table gives no rows.
    """
    vocabulary = read_vocabulary(vocabulary_path)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        packer = _Packer(window, sentence_ends(encoder), TaskContext.get().partitionId() << 40)
        for batch in batches:
            for part in slices(batch, "text"):
                packer.add(part.column("doc_id"), *encoder.encode(part.column("text"), end_id))
                if len(packer.ids) >= BLOCK_TOKENS and (out := packer.take(last=False)):
                    yield out
        if out := packer.take(last=True):
            yield out

    table = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return table.mapInArrow(pack, PIECES)

"""Words, lines and their hashes for whole Arrow batches of text at once.

A batch's texts lie end to end in one byte buffer, so numpy finds every word of every text in a few
passes.  Hashes are polynomial (Karp-Rabin) hashes modulo 2^64 read off one running sum, which gives
the hash of any stretch of the buffer from its two ends.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_BYTE_VALUES = np.random.default_rng(20240131).integers(1, 1 << 63, 256, dtype=np.uint64)

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ALNUM = np.zeros(256, bool)
_ALNUM[48:58] = _ALNUM[65:91] = _ALNUM[97:123] = _ALNUM[128:] = True

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, kept between batches."""
    if len(_powers["up"]) < n:
        for key, base in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(1 << (n - 1).bit_length(), base, np.uint64)
            table[0] = 1
            _powers[key] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    hashes = (hashes ^ (hashes >> np.uint64(33))) * _MIX
    return hashes ^ (hashes >> np.uint64(29))


class Texts:
    """The byte buffer of a column of texts; a null text is an empty one."""

    def __init__(self, column: pa.Array, lower: bool = False):
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if column.null_count:
            column = column.fill_null("")
        kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
        _, offsets, data = column.buffers()
        self.n = len(column)
        if self.n:
            bounds = np.frombuffer(offsets, kind)[column.offset:column.offset + self.n + 1].astype(np.int64)
        else:
            bounds = np.zeros(1, np.int64)
        size = int(bounds[-1] - bounds[0])
        self.data = np.frombuffer(data, np.uint8, size, int(bounds[0])) if size else np.zeros(0, np.uint8)
        if lower:
            self.data = _LOWER[self.data]
        self.bounds = bounds - bounds[0]
        self._sums: np.ndarray | None = None

    def _running(self) -> tuple[np.ndarray, np.ndarray]:
        """The running sum of weighted bytes, and what brings a difference of it back to the first byte's weight."""
        up, down = _power_tables(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[self.data] * up[:len(self.data)], out=self._sums[1:])
        return self._sums, down[:len(self.data) + 1]

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of the byte stretches ``start`` to ``end`` (exclusive)."""
        sums, down = self._running()
        return mixed((sums[end] - sums[start]) * down[start])

    def hash_between(self, places: np.ndarray, size: int) -> np.ndarray:
        """``hash`` of the stretches from each of the ascending ``places`` to the one ``size`` places on."""
        sums, down = self._running()
        if len(places) < len(sums):
            sums, down = sums[places], down[places]
        return mixed((sums[size:] - sums[:-size]) * down[:-size])

    def runs(self, member: np.ndarray) -> Runs:
        """Maximal stretches of bytes for which the 256-entry table ``member`` holds, within each text."""
        inside = member[self.data]
        first = np.empty(len(inside) + 1, bool)
        first[1:-1] = inside[1:] & ~inside[:-1]
        last = np.empty(len(inside) + 1, bool)
        last[1:-1] = inside[:-1] & ~inside[1:]
        first[0], last[0], first[-1], last[-1] = len(inside) > 0 and inside[0], False, False, len(inside) > 0 and inside[-1]
        cuts = self.bounds[1:-1]  # a run ends with its text, also where the next text goes on with members
        cuts = np.unique(cuts[(cuts > 0) & (cuts < len(inside))])
        cuts = cuts[inside[cuts] & inside[cuts - 1]]
        first[cuts] = last[cuts] = True
        return Runs.of(self, np.flatnonzero(first), np.flatnonzero(last))

    def words(self) -> Runs:
        """Stretches without ASCII white space."""
        return self.runs(~SPACES)

    def terms(self) -> Runs:
        """Stretches of ASCII letters, digits and non-ASCII characters: words without punctuation."""
        return self.runs(_ALNUM)

    def lines(self) -> Runs:
        """Every line of every text: what lies between line feeds, empty lines included."""
        feeds = np.flatnonzero(self.data == 10)
        start = np.concatenate([self.bounds[:-1], feeds + 1])
        end = np.concatenate([feeds, self.bounds[1:]])
        # the k-th start belongs to the k-th end; on equal places the ends of empty texts come in order
        start.sort()
        end.sort()
        text = np.repeat(np.arange(self.n), np.diff(np.searchsorted(feeds, self.bounds)) + 1)
        return Runs(self, start, end, text)


@dataclass
class Runs:
    """Stretches of a buffer, in order, with the number of the text that each lies in."""

    texts: Texts
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: Texts, start: np.ndarray, end: np.ndarray) -> Runs:
        return cls(texts, start, end, np.repeat(np.arange(texts.n), np.diff(np.searchsorted(start, texts.bounds))))

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self) -> np.ndarray:
        return self.texts.hash(self.start, self.end)

    def counts(self) -> np.ndarray:
        """Stretches in each text."""
        return np.bincount(self.text, minlength=self.texts.n)


def windows(hashes: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` neighbouring entries of one text, and the place of each window's first entry."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(text[:n] == text[size - 1:])
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _BASE + hashes[k:k + n]
    return mixed(total[at]), at


def running_hashes(values: np.ndarray) -> Callable[[np.ndarray, int], np.ndarray]:
    """A function giving the hashes of ``values`` (64-bit hashes) from each place on, for any number of neighbours."""
    up, down = _power_tables(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=total[1:])
    return lambda places, size: mixed((total[places + size] - total[places]) * down[places])


def sums(values: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Sum of ``values`` for each of ``n`` texts."""
    return np.bincount(text, weights=values, minlength=n)


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows that hold about ``most`` bytes of text each (one row at least)."""
    if not batch.num_rows:
        return
    ends = np.cumsum(np.asarray(pc.binary_length(batch.column(column)).fill_null(0), dtype=np.int64))
    at = 0
    while at < batch.num_rows:
        before = int(ends[at - 1]) if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(at, to - at)
        at = to


def over_slices(column: str, work: Callable[[pa.RecordBatch], pa.RecordBatch | None], most: int = SLICE_BYTES):
    """A function for ``mapInArrow`` that runs ``work`` on slices of about ``most`` bytes of text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column, most):
                out = work(part)
                if out is not None and out.num_rows:
                    yield out

    return run

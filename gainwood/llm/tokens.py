"""Turning texts into token ids quickly inside Spark tasks.

The word-level BPE vocabulary never joins characters across white space, so a text's ids are the ids
of its words in order.  Each distinct word is encoded once per worker and looked up from then on.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa

from gainwood.llm.text import SPACES, Runs, Texts

CACHED_WORDS = 500_000

_LETTERS = np.zeros(256, bool)
_LETTERS[65:91] = _LETTERS[97:123] = True
_MARKS = np.zeros(256, bool)
_MARKS[33:127] = True
_MARKS[48:58] = _MARKS[65:91] = _MARKS[97:123] = _MARKS[39] = False


def _ends_in_letter(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether an ASCII letter or a letter from U+00C0 to U+00FF ends at each byte ``at``."""
    last, before = data[at], data[np.maximum(at - 1, 0)]
    return _LETTERS[last] | ((before == 0xC3) & (last >= 0x80) & (last != 0x97) & (last != 0xB7))


def vocabulary_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> str:
    """The vocabulary file's text; tasks get it with their function, so executors need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encodes whole columns of text with a vocabulary whose tokens never span white space."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.size = self.tokenizer.get_vocab_size()
        names = [re.escape(t.content.encode()) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(names) or b"(?!)")
        self._clear()

    def _clear(self) -> None:
        self.places: dict[str, int] = {}
        self.begin, self.count, self.pool = array("q"), array("q"), array("i")

    def _look_up(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each word's ids begin in the pool, how many they are, and the pool."""
        if len(self.places) > CACHED_WORDS:
            self._clear()
        places = self.places
        new = [w for w in words if w not in places]
        for word, encoded in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            ids = encoded.ids
            places[word] = len(self.begin)
            self.begin.append(len(self.pool))
            self.count.append(len(ids))
            self.pool.extend(ids)
        at = np.fromiter(map(places.__getitem__, words), np.int64, len(words))
        return np.array(self.begin)[at], np.array(self.count)[at], np.array(self.pool, dtype=np.int32)

    def _pieces(self, texts: Texts) -> Runs:
        """The words of the texts, cut further where a letter meets punctuation.

        The vocabulary's pattern ends a token there too, but for an apostrophe (as in "it's") and for the
        names of special tokens, so fewer different pieces have to be encoded.
        """
        words = texts.words()
        if self.special.search(texts.data):
            return words
        data = texts.data
        mark = np.flatnonzero(_MARKS[data])
        behind = mark[(mark > 0) & _ends_in_letter(data, mark - 1)]
        ahead = mark[mark + 1 < len(data)] + 1
        cuts = np.concatenate([behind, ahead[_LETTERS[data[ahead]]]])
        cuts = cuts[texts.bounds[np.searchsorted(texts.bounds, cuts)] != cuts]
        return Runs.of(texts, np.sort(np.concatenate([words.start, cuts]), kind="stable"), np.sort(np.concatenate([words.end, cuts]), kind="stable"))

    def encode(self, column: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts in order, and the number of ids of each text; a null text is empty.

        ``end_id`` is added at the end of every text.
        """
        texts = Texts(column)
        pieces = self._pieces(texts)
        if len(pieces):
            # without white space the pieces lie end to end, as an Arrow column of strings does
            solid = ~SPACES[texts.data]
            offsets = np.append(0, np.cumsum(pieces.end - pieces.start)).astype(np.int32)
            data = texts.data[solid]
            coded = pa.StringArray.from_buffers(len(pieces), pa.py_buffer(offsets), pa.py_buffer(data)).dictionary_encode()
            begin, count, pool = self._look_up(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
            codes = np.asarray(coded.indices)
            each = count[codes]
            after = np.cumsum(each)
            ids = pool[np.repeat(begin[codes] - after + each, each) + np.arange(after[-1])]
            ends = np.append(0, after)[np.searchsorted(pieces.start, texts.bounds[1:])]
        else:
            ids, ends = np.zeros(0, np.int32), np.zeros(texts.n, np.int64)
        counts = np.diff(ends, prepend=0)
        if end_id is not None:
            ids, counts = np.insert(ids, ends, end_id), counts + 1
        return ids, counts


@lru_cache(maxsize=1)
def word_encoder(vocabulary: str) -> WordEncoder:
    """One encoder per worker process, kept between its tasks."""
    return WordEncoder(vocabulary)


def binaries(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A binary column whose k-th entry holds the next ``counts[k]`` values as they lie in memory."""
    ends = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts * values.itemsize, out=ends[1:])
    return pa.BinaryArray.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])

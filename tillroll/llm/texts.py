"""Vectorised views of whole text columns, shared by the training-data operators.

Arrow splits and folds the words of a batch at once; only its distinct words
are hashed, so the work per word is a few array operations.  A null text
counts as an empty one everywhere.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5


@dataclass
class Words:
    """The words of several texts in one row: text ``i`` has ``codes[offsets[i]:offsets[i + 1]]``.

    A code is a position in ``distinct``, the 64-bit hashes of the batch's words.
    """

    codes: np.ndarray
    offsets: np.ndarray
    distinct: np.ndarray

    def hashes(self) -> np.ndarray:
        return self.distinct[self.codes]

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def split_words(texts: pa.Array) -> Words:
    """Lower-cased words between white space, of every text in the array."""
    lists = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    flat = lists.flatten().dictionary_encode()
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    codes = flat.indices.to_numpy(zero_copy_only=False)
    names = flat.dictionary.to_numpy(zero_copy_only=False)
    empty = pc.index(flat.dictionary, "").as_py()
    if empty >= 0:  # white space at either end leaves an empty piece
        keep = codes != empty
        owners = np.repeat(np.arange(len(counts)), counts)
        codes, counts = codes[keep], np.bincount(owners[keep], minlength=len(counts))
    distinct = pd.util.hash_array(names, categorize=False) if len(names) else np.zeros(0, np.uint64)
    return Words(codes, np.concatenate([[0], np.cumsum(counts)]).astype(np.int64), distinct)


def shingle_hashes(words: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit hashes of every run of ``width`` words; a shorter text is one run of all its words."""
    if len(words) == 0:
        return np.zeros(0, np.uint64)
    width = min(width, len(words))
    out = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        out = (out ^ words[i : len(words) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def in_slices(texts: pa.Array, work: Callable[[pa.Array], np.ndarray], rows: int = 250) -> np.ndarray:
    """``work`` on a few texts at a time, results joined: arrays per byte of text stay small."""
    starts = range(0, max(1, len(texts)), rows)
    return np.concatenate([work(texts.slice(at, rows)) for at in starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one row, and where each text begins (one more entry: the end)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def sums_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values[offsets[i]:offsets[i + 1]]``, 0 for an empty text."""
    out = np.zeros((len(offsets) - 1, *values.shape[1:]), np.float64)
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        out[filled] = np.add.reduceat(values, offsets[:-1][filled], axis=0, dtype=np.float64)
    return out

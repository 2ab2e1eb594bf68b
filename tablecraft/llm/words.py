"""Arrow helpers that cut batches of texts into words, shared by the operators that run Python inside tasks.

A word is a maximal run of bytes other than space and the controls 0x09-0x0D.
Everything works on whole record batches, so the cost of Python is per batch
and per distinct word, never per word occurrence.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 12 << 20
#: Values that array code works on at a time.
BLOCK = 1 << 14


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices of about ``max_bytes`` of text; nulls become empty texts.

    A slice holds at least one row, so a single longer text is still processed whole.
    """
    for batch in batches:
        at = batch.schema.get_field_index(column)
        filled = pc.fill_null(batch.column(at), "").cast(pa.large_string())
        batch = batch.set_column(at, column, filled)
        ends = np.cumsum(pc.binary_length(filled).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    # The process may wait long for its next task, so what this one's texts took goes back to the system.
    pa.default_memory_pool().release_unused()


@dataclass
class Words:
    """The words of a batch of texts: ``vocabulary[codes]`` in order, text i ending before ``ends[i]``."""

    codes: np.ndarray
    ends: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.ends, prepend=0)

    @property
    def owner(self) -> np.ndarray:
        """For each word occurrence, the position of its text in the batch."""
        return np.repeat(np.arange(len(self.ends)), self.counts)


def coded(lists: pa.Array) -> Words:
    """Dictionary-encode a list array of strings."""
    flat = lists.flatten()
    encoded = flat.dictionary_encode()
    ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=np.int64)
    return Words(encoded.indices.to_numpy(zero_copy_only=False), ends, encoded.dictionary)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of each text; ``lower`` folds A-Z only."""
    found = coded(pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts))
    blank = pc.index(found.vocabulary, pa.scalar("", found.vocabulary.type)).as_py()
    if blank < 0:
        return found
    # The splitter reports the outside of leading and trailing white space as empty words.
    keep = found.codes != blank
    kept_before = np.concatenate([[0], np.cumsum(keep)])
    return Words(found.codes[keep], kept_before[found.ends], found.vocabulary)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers (the finaliser of splitmix64)."""
    mixed = np.array(values, np.uint64)
    flat = mixed.reshape(-1)
    with np.errstate(over="ignore"):
        # In place and block by block, so that the steps stay in the processor's cache.
        for start in range(0, len(flat), BLOCK):
            x = flat[start : start + BLOCK]
            x += np.uint64(0x9E3779B97F4A7C15)
            x ^= x >> np.uint64(30)
            x *= np.uint64(0xBF58476D1CE4E5B9)
            x ^= x >> np.uint64(27)
            x *= np.uint64(0x94D049BB133111EB)
            x ^= x >> np.uint64(31)
    return mixed[()]


def word_hashes(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of each distinct word, the same in every process."""
    return pd.util.hash_array(vocabulary.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def window_hashes(tokens: np.ndarray, ends: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``width``-token windows that stay inside one text, and their start positions."""
    n = len(tokens) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    with np.errstate(over="ignore"):
        rolled = np.zeros(n, np.uint64)
        for step in range(width):
            rolled = rolled * np.uint64(0x5851F42D4C957F2D) + tokens[step : step + n].astype(np.uint64)
    crossing = np.zeros(len(tokens) + 1, bool)
    for back in range(1, width):
        starts = ends[:-1] - back
        crossing[starts[starts >= 0]] = True
    starts = np.flatnonzero(~crossing[:n])
    return mix(rolled[starts]), starts

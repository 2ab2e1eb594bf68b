"""Token counts under a piece vocabulary, without producing token ids.

A word starts as one symbol per character. A heap holds the adjacent pairs
that the vocabulary can join, best rank first; symbols are a linked list, so
joining a pair is constant work. The count is the number of initial symbols
minus the number of merges; a character outside the vocabulary counts as its
UTF-8 bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from tablecraft.llm.bytepairs import tokenizer_folder
from tablecraft.llm.words import coded, text_slices
from tablecraft.workspace import table_path

SPACE = "▁"
PIECE_FILE = "piece_bpe_32k.model"
#: Distinct words whose counts one Python worker remembers between batches.
REMEMBERED = 400_000


@lru_cache(maxsize=2)
def load_pieces(path: str) -> dict[str, int]:
    """Rank of every piece that merges can produce (0 is merged first), from a sentencepiece BPE model.

    The model must keep text as it is (identity normalisation, a space put before each text).
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(len(model)) if not (model.IsByte(i) or model.IsControl(i) or model.IsUnknown(i) or model.IsUnused(i))]
    ids.sort(key=lambda i: (-model.GetScore(i), i))
    return {model.IdToPiece(i): rank for rank, i in enumerate(ids)}


def count_word(word: str, ranks: dict[str, int]) -> int:
    """Tokens of one word (or any run of characters) after all merges."""
    symbols = list(word)
    n = len(symbols)
    total = n
    for c in symbols:
        if c not in ranks:
            total += len(c.encode("utf-8")) - 1
    heap = []
    for i in range(n - 1):
        rank = ranks.get(symbols[i] + symbols[i + 1])
        if rank is not None:
            heap.append((rank, i, i + 1))
    if not heap:
        return total
    heapify(heap)
    after = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    alive = [True] * n
    while heap:
        rank, left, right = heappop(heap)
        # A pair is stale if either side has been merged since it was pushed.
        if not alive[left] or after[left] != right or ranks.get(symbols[left] + symbols[right]) != rank:
            continue
        symbols[left] += symbols[right]
        alive[right] = False
        total -= 1
        following = after[left] = after[right]
        if following < n:
            before[following] = left
            rank = ranks.get(symbols[left] + symbols[following])
            if rank is not None:
                heappush(heap, (rank, left, following))
        previous = before[left]
        if previous >= 0:
            rank = ranks.get(symbols[previous] + symbols[left])
            if rank is not None:
                heappush(heap, (rank, previous, left))
    return total


class WordCounts(dict):
    """Counts of the words seen so far, computed on first use; emptied when it holds ``REMEMBERED`` words."""

    def __init__(self, ranks: dict[str, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        count = self[word] = count_word(SPACE + word.replace(" ", SPACE), self.ranks)
        return count


@lru_cache(maxsize=2)
def word_counts(path: str) -> WordCounts:
    return WordCounts(load_pieces(path))


def count_texts(texts: pa.Array, counts: WordCounts) -> np.ndarray:
    """Tokens of each text. No piece has a space after another character, so words are independent."""
    texts = pc.replace_substring(texts, SPACE, " ")  # the model takes both for the same symbol
    spaced = pc.or_(pc.match_substring(texts, pattern="  "), pc.starts_with(texts, pattern=" "))
    words = coded(pc.split_pattern(pc.if_else(spaced, "", texts), " "))
    per_word = np.fromiter(map(counts.__getitem__, words.vocabulary.to_pylist()), np.int64, len(words.vocabulary))
    before = np.concatenate([[0], np.cumsum(per_word[words.codes])])
    found = before[words.ends] - before[np.concatenate([[0], words.ends[:-1]])]
    found[pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)] = 0
    for i in np.flatnonzero(spaced.to_numpy(zero_copy_only=False)):
        # Runs of spaces join among themselves and with the word after them.
        found[i] = sum(counts[run[1:]] for run in re.findall(" +[^ ]*", " " + texts[i].as_py()))
    return found


def count_tokens(docs: DataFrame, key: str = "doc_id", tokenizer_dir: str | None = None, limit: int = 4096) -> DataFrame:
    """``key``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every text.

    Null and empty texts have no tokens. Repeated rows each get a row; other columns are left out.
    """
    path = os.path.join(tokenizer_folder(tokenizer_dir), PIECE_FILE)
    key_type = docs.schema[key].dataType.simpleString()

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = word_counts(path)
        for part in text_slices(batches):
            texts = part.column("text")
            tokens = count_texts(texts, counts)
            columns = [part.column(key), pc.binary_length(texts).cast(pa.int64()), pa.array(tokens), pa.array(tokens > limit)]
            yield pa.RecordBatch.from_arrays(columns, [key, "n_bytes", "n_tokens", "over_limit"])

    return docs.select(key, "text").mapInArrow(measure, f"`{key}` {key_type}, n_bytes long, n_tokens long, over_limit boolean")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 4,096-token context."""
    return count_tokens(spark.read.parquet(table_path(data_dir, "documents")))

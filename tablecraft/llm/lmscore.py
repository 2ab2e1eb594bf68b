"""Language-model scores from counts of words and word pairs.

Texts are tokenised once into chunks of word numbers. Words and pairs are
counted per chunk, then by ranges of their hashes, so no word, however common,
brings more than one entry per chunk. Each range sends the total counts back to
the chunks that asked for them. All counts are exact and no task holds more than
one range or one chunk, so scores do not depend on how large the corpus is.

Words and pairs are identified by 64-bit hashes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.words import BLOCK, mix, split_words, text_slices, word_hashes
from tablecraft.workspace import run_folder, table_path

#: The token that ends every text, and stands before its first word.
END = np.uint64(0x656E64)
#: Entries that one task counts at a time, about.
PART_ENTRIES = 1_500_000
#: Weight of the word model, in counts of the preceding word.
PRIOR = 4.0
PARTS = "part long, chunk string, entries binary, counts binary"
TOTALS = "chunk string, part long, size long, totals binary, n long, distinct long"


def pair_blocks(words: np.ndarray, codes: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Tokens block by block: their codes, the codes of the tokens before them, and hashes of these pairs.

    The first token of a text follows ``END``. Blocks keep the memory that each step touches small.
    """
    previous = np.empty_like(codes)
    previous[1:] = codes[:-1]
    previous[np.concatenate([[0], ends[:-1]])] = np.searchsorted(words, END)
    mixed = mix(words)
    for start in range(0, len(codes), BLOCK):
        own, before = codes[start : start + BLOCK], previous[start : start + BLOCK]
        yield own, before, mix(mixed[before] ^ words[own])


def _part_of(keys: np.ndarray, n_parts: int) -> np.ndarray:
    """Which of ``n_parts`` (a power of two, at least two) equal ranges of hashes each key lies in."""
    return keys >> np.uint64(65 - n_parts.bit_length())


def distinct_pairs(pairs: np.ndarray, n_parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes range by range, and for each of ``pairs``, which of them it is; the same for the same input."""
    codes, keys = pd.factorize(pairs)
    parts = _part_of(keys, n_parts)
    # Sorting 16-bit numbers takes linear time.
    order = np.argsort(parts.astype(np.uint16) if n_parts <= 1 << 16 else parts, kind="stable")
    place = np.empty(len(keys), np.int32)
    place[order] = np.arange(len(keys), dtype=np.int32)
    return keys[order], place[codes]


def _packed(counts: np.ndarray) -> bytes:
    """Counts byte plane by byte plane, so that the many zero bytes take no room."""
    return pa.compress(counts.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(np.int64).reshape(n)


def _by_part(chunk: str, keys: np.ndarray, counts: np.ndarray, n_parts: int) -> pa.RecordBatch:
    """One row for each range of hashes, with the chunk's keys in it; ``keys`` come range by range."""
    bounds = np.searchsorted(_part_of(keys, n_parts), np.arange(n_parts + 1, dtype=np.uint64))
    cuts = list(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True))
    columns = [pa.array(range(n_parts), pa.int64()), pa.array([chunk] * n_parts), pa.array([keys[a:b].tobytes() for a, b in cuts], pa.binary()), pa.array([_packed(counts[a:b]) for a, b in cuts], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["part", "chunk", "entries", "counts"])


def _chunks(docs: DataFrame, key: str, training: Column) -> DataFrame:
    key_type = docs.schema[key].dataType.simpleString()

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = split_words(part.column("text"), lower=True)
            ends = words.ends + np.arange(1, len(words.ends) + 1)
            known = np.concatenate([word_hashes(words.vocabulary), [END]]) if len(words.vocabulary) else np.array([END])
            order = np.argsort(known)
            place = np.empty(len(known), np.int32)
            place[order] = np.arange(len(known))
            codes = place[np.insert(words.codes, words.ends, len(known) - 1)]
            in_training = part.column("training").to_numpy(zero_copy_only=False).astype(bool)
            counts = np.bincount(codes[np.repeat(in_training, np.diff(ends, prepend=0))], minlength=len(known))
            blobs = [known[order].tobytes(), counts.astype(np.int32).tobytes(), pa.compress(codes.tobytes(), "zstd", asbytes=True), ends.astype(np.int64).tobytes()]
            keys = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column(key))
            train = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("training"))
            columns = [pa.array([uuid.uuid4().hex]), keys, train, pa.array([len(codes)], pa.int64()), *(pa.array([b], pa.binary()) for b in blobs)]
            yield pa.RecordBatch.from_arrays(columns, ["chunk", "keys", "training", "n_tokens", "words", "counts", "codes", "ends"])

    schema = f"chunk string, keys array<{key_type}>, training array<boolean>, n_tokens long, words binary, counts binary, codes binary, ends binary"
    return docs.select(key, "text", F.coalesce(training, F.lit(False)).alias("training")).mapInArrow(number, schema)


def _array(batch: pa.RecordBatch | pa.Table, column: str, row: int, kind: type) -> np.ndarray:
    return np.frombuffer(batch.column(column)[row].as_py(), kind)


def _codes(batch: pa.RecordBatch | pa.Table, row: int, ends: np.ndarray) -> np.ndarray:
    packed = batch.column("codes")[row].as_py()
    return np.frombuffer(pa.decompress(packed, int(ends[-1]) * 4, "zstd", asbytes=True), np.int32)


def _word_parts(chunks: DataFrame, n_parts: int) -> DataFrame:
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield _by_part(batch.column("chunk")[row].as_py(), _array(batch, "words", row, np.uint64), _array(batch, "counts", row, np.int32), n_parts)

    return chunks.select("chunk", "words", "counts").mapInArrow(cut, PARTS)


def _pair_parts(chunks: DataFrame, n_parts: int) -> DataFrame:
    """Like the words' parts; pairs that only occur outside training are asked for with a count of 0."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ends = _array(batch, "ends", row, np.int64)
                blocks = pair_blocks(_array(batch, "words", row, np.uint64), _codes(batch, row, ends), ends)
                keys, places = distinct_pairs(np.concatenate([hashes for _, _, hashes in blocks]), n_parts)
                in_training = np.array(batch.column("training")[row].as_py(), bool)
                counts = np.bincount(places[np.repeat(in_training, np.diff(ends, prepend=0))], minlength=len(keys))
                yield _by_part(batch.column("chunk")[row].as_py(), keys, counts, n_parts)

    return chunks.select("chunk", "training", "words", "codes", "ends").mapInArrow(cut, PARTS)


def _total_counts(table: pa.Table) -> pa.Table:
    """Send each chunk the totals of its own entries; the first row also carries the part's sums."""
    entries = [np.frombuffer(e, np.uint64) for e in table.column("entries").to_pylist()]
    sizes = [len(e) for e in entries]
    counts = np.concatenate([_unpacked(c, n) for c, n in zip(table.column("counts").to_pylist(), sizes, strict=True)])
    codes, keys = pd.factorize(np.concatenate(entries))
    totals = np.bincount(codes, counts, minlength=len(keys)).astype(np.int64)
    answers = [_packed(a) for a in np.split(totals[codes], np.cumsum(sizes)[:-1])]
    sums = [[int(x)] + [0] * (len(sizes) - 1) for x in (totals.sum(), (totals > 0).sum())]
    columns = {"chunk": table.column("chunk"), "part": table.column("part"), "size": pa.array(sizes, pa.int64()), "totals": pa.array(answers, pa.binary())}
    return pa.table(columns | {"n": pa.array(sums[0], pa.int64()), "distinct": pa.array(sums[1], pa.int64())})


def score_texts(docs: DataFrame, training: Column, key: str = "doc_id") -> DataFrame:
    """Scores of every text under a model learned from the rows where ``training`` holds.

    ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (word model) and ``score`` (word pairs
    smoothed with it), both log10 probabilities. Null and empty texts are a
    lone end; repeated rows each get a row; other columns are left out.
    """
    spark = docs.sparkSession
    key_type = docs.schema[key].dataType.simpleString()
    folder = run_folder(spark, "language-model")
    _chunks(docs, key, training).write.option("compression", "zstd").parquet(f"{folder}/chunks")
    chunks = spark.read.parquet(f"{folder}/chunks")
    n_tokens = chunks.agg(F.sum("n_tokens")).first()[0] or 0
    n_parts = max(16, 1 << int(np.ceil(np.log2(max(n_tokens / 2 / PART_ENTRIES, 1)))))

    _word_parts(chunks, n_parts).groupBy("part").applyInArrow(_total_counts, TOTALS).write.parquet(f"{folder}/totals")
    of_words = spark.read.parquet(f"{folder}/totals")
    train_tokens, distinct = (x or 0 for x in of_words.agg(F.sum("n"), F.sum("distinct")).first())
    of_pairs = _pair_parts(chunks, n_parts).groupBy("part").applyInArrow(_total_counts, TOTALS)
    # The parts of the pairs are numbered on from those of the words.
    answers = of_words.select("chunk", "part", "size", "totals").union(of_pairs.select("chunk", F.col("part") + n_parts, "size", "totals"))

    def score(asked: pa.Table, answered: pa.Table) -> pa.Table:
        ordered = answered.sort_by("part")
        totals = [_unpacked(t, n) for t, n in zip(ordered.column("totals").to_pylist(), ordered.column("size").to_pylist(), strict=True)]
        counts, together = (np.concatenate(t).astype(np.float64) for t in (totals[:n_parts], totals[n_parts:]))
        ends = _array(asked, "ends", 0, np.int64)
        codes = _codes(asked, 0, ends)
        alone = (counts + 0.1) / (train_tokens + 0.1 * (distinct + 1))
        blocks = list(pair_blocks(_array(asked, "words", 0, np.uint64), codes, ends))
        _, places = distinct_pairs(np.concatenate([hashes for _, _, hashes in blocks]), n_parts)
        scores = []
        for at, (own, before, _) in enumerate(blocks):
            pairs = together[places[at * BLOCK : (at + 1) * BLOCK]]
            scores.append(np.log10((pairs + PRIOR * alone[own]) / (counts[before] + PRIOR)))
        starts = np.concatenate([[0], ends[:-1]])
        sums = [np.add.reduceat(values, starts) for values in ((counts > 0)[codes], np.log10(alone)[codes], np.concatenate(scores))]
        columns = [pa.array(np.diff(ends, prepend=0)), pa.array(sums[0].astype(np.int64)), pa.array(np.full(len(ends), train_tokens, np.int64)), *map(pa.array, sums[1:])]
        flat = asked.column("keys").combine_chunks().flatten()
        return pa.table([flat, *columns], [key, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    schema = f"`{key}` {key_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    asked = chunks.select("chunk", "keys", "words", "codes", "ends").groupBy("chunk")
    return asked.cogroup(answers.groupBy("chunk")).applyInArrow(score, schema)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document; a tenth of them, by checksum of the id, is kept out of training."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(10)) == 0, F.lit(False))
    scored = score_texts(spark.read.parquet(table_path(data_dir, "documents")), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

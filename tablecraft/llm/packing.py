"""Packing of tokenised texts into fixed-length sequences by their length histogram.

Lengths are placed longest first, each into the pack with the least in it
that still has room, a whole group of equal packs at a time. The histogram
and the packing patterns have a size bound given by the sequence length, so
they are worked out on the driver; the texts themselves are matched to places
in the patterns by their rank among the texts of equal length.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.llm.bytepairs import RANK_FILE, encode_texts, load_byte_pairs, tokenizer_folder
from tablecraft.llm.words import text_slices
from tablecraft.workspace import run_folder, table_path

SEQUENCE_LENGTH = 2048
SEPARATOR = 1


def pack_histogram(histogram: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Packing patterns, as (how many sequences, lengths in each), for a {length: count} histogram."""
    open_packs: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            used = min((u for u, packs in open_packs.items() if packs and u + length <= capacity), default=0)
            count, pattern = open_packs[used].pop() if used else (left, ())
            taken = min(count, left)
            if taken < count:
                open_packs[used].append((count - taken, pattern))
            open_packs[used + length].append((taken, (*pattern, length)))
            left -= taken
    return [pack for used in sorted(open_packs) for pack in open_packs[used]]


def pattern_places(patterns: list[tuple[int, tuple[int, ...]]]) -> list[tuple[int, int, int, int, int]]:
    """Places as (length, first rank, end rank, first sequence, offset): ranks are dealt out per length."""
    ranks: dict[int, int] = defaultdict(int)
    places, sequence = [], 0
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            places.append((length, ranks[length], ranks[length] + count, sequence, offset))
            ranks[length] += count
            offset += length
        sequence += count
    return places


def cut_pieces(docs: DataFrame, key: str, ranks_path: str, capacity: int) -> DataFrame:
    """Every text as token ids plus a separator, cut into full pieces and one remainder; one row per piece."""
    key_type = docs.schema[key].dataType.simpleString()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_byte_pairs(ranks_path)
        # Every token takes many bytes while its place is worked out, so slices are small.
        for part in text_slices(batches, max_bytes=4 << 20):
            ids, ends = encode_texts(encoding, part.column("text"))
            data = memoryview(np.insert(ids, ends, SEPARATOR).astype("<u4").tobytes())
            ends = ends + np.arange(1, len(ends) + 1)
            sizes = np.diff(ends, prepend=0)
            pieces = -(-sizes // capacity)
            owner = np.repeat(np.arange(len(sizes)), pieces)
            start = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
            length = np.minimum(capacity, sizes[owner] - start)
            first = (ends - sizes)[owner] + start
            sums = [crc32(data[4 * a : 4 * b]) for a, b in zip(first.tolist(), (first + length).tolist(), strict=True)]
            columns = [part.column(key).take(pa.array(owner)), *(pa.array(x, pa.int64()) for x in (start, length, sums, sizes[owner]))]
            yield pa.RecordBatch.from_arrays(columns, [key, "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(key, "text").mapInArrow(cut, f"`{key}` {key_type}, start long, length long, ids_crc32 long, doc_tokens long")


def ranked_within_length(pieces: DataFrame, n_pieces: int) -> DataFrame:
    """Number the pieces of each length from 0 in column ``rank``.

    A common length is dealt over many small groups; each group starts at the
    number of pieces in the groups before it.
    """
    groups = 16 + n_pieces // 1_000_000
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)))
    sizes = dealt.groupBy("length", "group").count()
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ahead"))
    within = Window.partitionBy("length", "group").orderBy(*pieces.columns)
    numbered = dealt.withColumn("place", F.row_number().over(within) - 1)
    return numbered.join(offsets, ["length", "group"]).withColumn("rank", F.col("ahead") + F.col("place")).drop("group", "ahead", "place")


def pack_texts(docs: DataFrame, key: str = "doc_id", tokenizer_dir: str | None = None, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pack all texts into sequences of at most ``capacity`` tokens; one row per piece of a text.

    Null and empty texts are a lone separator. Repeated rows are packed as
    often as they occur; an empty table gives no rows. Other columns are left out.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "packing") + "/pieces"
    cut_pieces(docs, key, os.path.join(tokenizer_folder(tokenizer_dir), RANK_FILE), capacity).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    histogram = {length: count for length, count in pieces.groupBy("length").count().collect()}
    places = pattern_places(pack_histogram(histogram, capacity))
    schema = "length long, first_rank long, end_rank long, first_sequence long, offset long"
    ranked = ranked_within_length(pieces, sum(histogram.values()))
    # The places are bounded by the sequence length, whatever the number of texts.
    at = F.broadcast(spark.createDataFrame(places, schema).withColumnRenamed("length", "place_length"))
    fits = (F.col("length") == F.col("place_length")) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    sequence = (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id")
    return ranked.join(at, fits).select(key, "start", "length", "ids_crc32", "doc_tokens", sequence, "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces with their sequence and offset, for 2,048-token training sequences."""
    return pack_texts(spark.read.parquet(table_path(data_dir, "documents")))

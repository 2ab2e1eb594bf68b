r"""Draws the documents whose words look most like those of a target collection.

Separators are collapsed to single spaces; an overlapped search with word
edges on both sides then yields the span of every run of words, whose checksum
picks one of a fixed number of buckets. A bucket's gain compares how often the
target and the documents use it, a document's weight is its mean gain, and
seeded noise on the weights turns the highest scores into a weighted draw
without replacement. Texts are searched once; counts have one row per bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.words import text_slices
from tablecraft.operators.ordering import global_row_number
from tablecraft.workspace import run_folder, table_path

#: Bytes of words: digits, letters and everything that is not ASCII. A-Z are lower-cased, other bytes become spaces.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def word_runs(length: int) -> regex.Pattern:
    """Finds every run of ``length`` whole words if searches may overlap; words are parted by one space."""
    return regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % (length - 1))


def text_buckets(text: bytes, runs: list[regex.Pattern], buckets: int) -> list[np.ndarray]:
    """For each pattern, the buckets of the word runs that it finds, in order."""
    plain = b" ".join(text.translate(FOLDED).split())
    return [np.fromiter((crc32(found[0]) for found in run.finditer(plain, overlapped=True)), np.int64) % buckets for run in runs]


def _bucketed(texts: DataFrame, key: str, longest: int, buckets: int) -> DataFrame:
    """``key``, ``n_words`` and ``slots`` (32-bit bucket numbers of all features) of every text."""
    key_type = texts.schema[key].dataType.simpleString()

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = [word_runs(length) for length in range(1, longest + 1)]
        for part in text_slices(batches):
            found = [text_buckets(text, runs, buckets) for text in part.column("text").cast(pa.large_binary()).to_pylist()]
            slots = [np.concatenate(each).astype(np.int32).tobytes() for each in found]
            yield pa.RecordBatch.from_arrays([part.column(key), pa.array([len(each[0]) for each in found], pa.int64()), pa.array(slots, pa.binary())], [key, "n_words", "slots"])

    return texts.select(key, "text").mapInArrow(search, f"`{key}` {key_type}, n_words long, slots binary")


def _bucket_counts(bucketed: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket; one row per bucket comes back."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for slots in batch.column("slots").to_pylist():
                counts += np.bincount(np.frombuffer(slots, np.int32), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(counts)], ["slot", "n"])

    totals = np.zeros(buckets, np.int64)
    for slot, n in bucketed.select("slots").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n")).collect():
        totals[slot] = n
    return totals


def bucket_gains(own: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between the smoothed shares of each bucket in the target and in the documents."""
    size = len(own)
    all_own, all_wanted = float(own.sum()) + size, float(wanted.sum()) + size
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_own / ((s + 1.0) * all_wanted))) for s, t in zip(own.tolist(), wanted.tolist(), strict=True)], np.int64)


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 2, buckets: int = 10_000, least_words: int = 20, seed: int = 2024, key: str = "doc_id"
) -> DataFrame:
    """``key``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    Features are all runs of 1 to ``longest`` words, repeats counted. Of the
    documents with at least ``least_words`` words, ``percent`` in a hundred
    (rounded down) are drawn: those with the highest scores, ties to the
    smaller key. ``rank`` counts them from 1 and is null for all others.
    Null and empty texts have no features and weight 0. Repeated rows each get
    a row and a rank of their own; a null key counts as an empty one for the
    noise; an empty table gives an empty result, an empty target equal shares.
    Other columns are left out.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "resampling")
    _bucketed(docs, key, longest, buckets).write.option("compression", "zstd").parquet(f"{folder}/features")
    features = spark.read.parquet(f"{folder}/features")
    names = target.select(F.lit(0).alias("item"), "text")
    gains = bucket_gains(_bucket_counts(features, buckets), _bucket_counts(_bucketed(names, "item", longest, buckets), buckets))

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = [np.frombuffer(each, np.int32) for each in batch.column("slots").to_pylist()]
            weights = [int(gains[each].sum()) // max(len(each), 1) for each in slots]
            columns = [batch.column(key), batch.column("n_words"), pa.array(map(len, slots), pa.int64()), pa.array(weights, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [key, "n_words", "n_features", "weight"])

    key_type = docs.schema[key].dataType.simpleString()
    weighed = features.mapInArrow(weigh, f"`{key}` {key_type}, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    weighed.withColumn("score", F.col("weight") + noise).write.parquet(f"{folder}/scores")
    scored = spark.read.parquet(f"{folder}/scores")

    # Scores are thousandths of logarithms, so there are at most some ten thousand different ones.
    by_score = scored.where(F.col("n_words") >= least_words).groupBy("score").count().orderBy(F.desc("score")).collect()
    drawn, least, passed = sum(n for _, n in by_score) * percent // 100, math.inf, 0
    for score, n in by_score:
        if passed >= drawn:
            break
        least, passed = score, passed + n
    columns = [key, "n_features", "weight", "score"]
    if not drawn:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    near = (F.col("n_words") >= least_words) & (F.col("score") >= least)
    ranked = global_row_number(scored.where(near).select(columns), [F.desc("score"), F.asc(key)], "rank")
    ranks = F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    return ranked.select(*columns, ranks).union(scored.where(~near).select(*columns, F.lit(None).cast("long")))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents drawn by how much their single words look like those of the benchmark texts."""
    docs, target = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "benchmark"))
    return resample(docs, target, longest=1)

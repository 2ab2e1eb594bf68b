"""Groups of near-duplicate texts from bottom-k sketches.

A text is the set of its distinct five-word shingles, hashed by one function;
its sketch holds the smallest hashes. Equal sets are collapsed first. Runs of
four successive sketch values index the sets. Sketches are as long as the least
similarity asks for, so that two such sets share a run almost surely (they miss
with a chance under one in a million; sets that fit their sketch never miss),
while sets that merely share a passage seldom do. Where lists are long, their members are first compared
with the list's best connected member only, so a large group of near copies
falls into place without comparing its pairs; then the members of each list
that still lie in different groups are compared. Sizes, parities and an outline
of the sets rule out most pairs inside the join; the rest are judged by the
sketch of their union and confirmed on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.components import connected_components
from tablecraft.llm.sieve import sieve
from tablecraft.llm.words import mix, split_words, text_slices, window_hashes, word_hashes
from tablecraft.workspace import run_folder, table_path

SHINGLE = 5
RUN = 4
#: From this similarity on, two sets that fit their sketches always share a run of four.
LEAST_SIMILARITY = RUN / (RUN + 1)
#: Chance at which sets of the least similarity may share no run.
MISSED = 1e-6
#: Smaller sets have no telling outline.
OUTLINED = 32
#: 512 parity bits of each set, as eight numbers.
PARITIES = tuple(f"parity_{i}" for i in range(8))
#: Text that a task hashes at a time; its words and shingles take many times as much memory.
HASHED_BYTES = 2 << 20
#: Sketches that a task works on at a time.
SKETCHES_AT_A_TIME = 1_000


def sketch_size(threshold: float) -> int:
    """Sketch values, in steps of 8, with which sets of this similarity share no run with a chance under ``MISSED``."""
    size, seen = 0, 0
    # Chances that no run has come up yet and the last 0, 1, ... values in a row were shared.
    state = [1.0] + [0.0] * (RUN - 1)
    while sum(state) >= MISSED:
        size += 8
        # Two sketches of this size reach over so many values of the union.
        reach = int(size * 2 / (1 + threshold))
        for _ in range(reach - seen):
            state = [(1 - threshold) * sum(state), *(threshold * chance for chance in state[:-1])]
        seen = reach
    return size


def outline_bits(threshold: float) -> int:
    """Differing outline bits (of 128) that sets of this similarity stay under by five standard deviations."""
    share = math.acos(2 * threshold / (1 + threshold)) / math.pi
    return math.ceil(128 * share + 5 * math.sqrt(128 * share * (1 - share)))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, a text without words none."""
    words = split_words(texts, lower=True)
    tokens = word_hashes(words.vocabulary)[words.codes] if len(words.codes) else np.empty(0, np.uint64)
    hashes, starts = window_hashes(tokens, words.ends, SHINGLE)
    firsts = np.concatenate([[0], words.ends[:-1]])
    lows, highs = np.searchsorted(starts, firsts), np.searchsorted(starts, words.ends)
    for low, high, first, end in zip(lows.tolist(), highs.tolist(), firsts.tolist(), words.ends.tolist(), strict=True):
        if high > low:
            yield np.unique(hashes[low:high])
        elif end > first:
            whole, _ = window_hashes(tokens[first:end], np.array([end - first]), end - first)
            yield mix(whole + np.uint64(end - first))
        else:
            yield np.empty(0, np.uint64)


def set_id(values: np.ndarray) -> bytes:
    """A 128-bit fingerprint of a set of hashes."""
    with np.errstate(over="ignore"):
        return np.array([mix(values).sum(dtype=np.uint64), mix(~values).sum(dtype=np.uint64)]).tobytes()


def outline(values: np.ndarray) -> tuple[int, int]:
    """128 majority bits over the hashes of a set; similar sets have similar outlines."""
    both = [np.unpackbits(v.view(np.uint8)).reshape(-1, 64).sum(axis=0) * 2 > len(v) for v in (values, mix(values))]
    first, second = (int(np.packbits(bits).view(np.int64)[0]) for bits in both)
    return first, second


def parities(values: np.ndarray) -> np.ndarray:
    """Whether an odd number of hashes falls on each of 512 places; two sets differ in no more places than in members."""
    places = 64 * len(PARITIES)
    odd = np.bincount((values % np.uint64(places)).astype(np.int64), minlength=places) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def run_keys(sketch: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of sketch values; where the sketch is the whole set, the last value is followed by the first."""
    if len(sketch) < RUN:
        return np.empty(0, np.int64)
    ring = np.concatenate([sketch, sketch[: RUN - 1]]) if n == len(sketch) else sketch
    keys = ring[: len(ring) - RUN + 1]
    for step in range(1, RUN):
        keys = mix(keys) ^ ring[step : len(ring) - RUN + 1 + step]
    return np.unique(mix(keys)).view(np.int64)


def _stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, SKETCHES_AT_A_TIME) for batch in batches for at in range(0, batch.num_rows, SKETCHES_AT_A_TIME))


def _sketches(docs: DataFrame, key: str, size: int) -> DataFrame:
    key_type = docs.schema[key].dataType.simpleString()

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=HASHED_BYTES):
            sizes, ids, sketches, outlines, odd = [], [], [], [], []
            for values in shingle_sets(part.column("text")):
                sizes.append(len(values))
                ids.append(set_id(values) if len(values) else None)
                sketches.append(values[:size].tobytes())
                outlines.append(outline(values) if len(values) >= OUTLINED else (0, 0))
                odd.append(parities(values))
            first, second = np.array(outlines, np.int64).reshape(-1, 2).T
            columns = [part.column(key), part.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), pa.array(sketches, pa.binary()), pa.array(first), pa.array(second)]
            columns += [pa.array(bits) for bits in np.array(odd, np.int64).reshape(-1, len(PARITIES)).T]
            yield pa.RecordBatch.from_arrays(columns, [key, "text_hash", "n_shingles", "set_id", "sketch", "outline_1", "outline_2", *PARITIES])

    schema = f"`{key}` {key_type}, text_hash long, n_shingles long, set_id binary, sketch binary, outline_1 long, outline_2 long, "
    schema += ", ".join(f"{name} long" for name in PARITIES)
    return docs.select(key, "text", F.xxhash64("text").alias("text_hash")).mapInArrow(sketch, schema)


def _index(sets: DataFrame) -> DataFrame:
    """Every set in the list of each of its runs."""

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _stretches(batches):
            sketches, sizes = batch.column("sketch").to_pylist(), batch.column("n_shingles").to_pylist()
            keys = [run_keys(np.frombuffer(s, np.uint64), n) for s, n in zip(sketches, sizes, strict=True)]
            owner = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), batch.column("set_id").take(pa.array(owner))], ["run", "id"])

    return sets.select("set_id", "n_shingles", "sketch").mapInArrow(spread, "run long, id binary")


def _with_both(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """Pairs ``a``, ``b`` with ``column`` of their sets as ``left`` and ``right``."""
    left = pairs.join(sets.select(F.col("set_id").alias("a"), F.col(column).alias("left")), "a")
    return left.join(sets.select(F.col("set_id").alias("b"), F.col(column).alias("right")), "b").select("a", "b", "left", "right")


def _likely(pairs: DataFrame, sets: DataFrame, threshold: float, size: int) -> DataFrame:
    """Pairs ``a``, ``b`` that may reach the threshold, going by their sketches of ``size`` values."""

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _stretches(batches):
            keep = []
            for left, right in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist(), strict=True):
                a, b = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
                union = np.union1d(a, b)
                least = threshold * len(union)
                if max(len(a), len(b)) == size:
                    # Only the smallest values of the union are sure to be in both sketches if they are in both sets.
                    union = union[: max(1, min(size, len(union)))]
                    a, b = a[a <= union[-1]], b[b <= union[-1]]
                    least = (threshold - 5 * np.sqrt(threshold * (1 - threshold) / len(union))) * len(union)
                keep.append(len(a) + len(b) - len(np.union1d(a, b)) >= least - 1e-9)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return _with_both(pairs, sets, "sketch").mapInArrow(judge, "a binary, b binary")


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a``, ``b`` whose full sets reach the threshold; the sets are compared where they are, without a copy for Python."""
    sized = _with_both(pairs, sets, "hashes").withColumn("shared", F.size(F.array_intersect("left", "right")))
    union = F.size("left") + F.size("right") - F.col("shared")
    return sized.where(F.col("shared") >= F.lit(threshold) * union - 1e-9).select("a", "b")


def _full_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``set_id`` and all ``hashes`` of the sets in ``wanted`` (set_id, text_hash), worked out again from one text each."""

    def whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=HASHED_BYTES):
            sets = list(shingle_sets(part.column("text")))
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            hashes = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array([set_id(s) for s in sets], pa.binary()), hashes], ["set_id", "hashes"])

    may_match = sieve(wanted.select("text_hash"))
    texts = docs.select("text", F.xxhash64("text").alias("text_hash")).where(may_match(F.col("text_hash")))
    # Copies of a text are dropped in each task before any text moves.
    one_each = texts.groupBy("text_hash").agg(F.first("text").alias("text")).join(wanted.select("text_hash"), "text_hash", "left_semi")
    return one_each.select("text").mapInArrow(whole, "set_id binary, hashes array<long>")


def near_duplicates(docs: DataFrame, key: str = "doc_id", threshold: float = 0.85) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every text: the smallest key that links of similar texts reach.

    Links join texts whose shingle sets have a Jaccard similarity of at least
    ``threshold`` (0.8 or more). Texts without words are linked with nothing
    and keep their own key. Repeated rows each get a row; null keys never
    stand for a group that has another key; other columns are left out.
    """
    if threshold < LEAST_SIMILARITY:
        raise ValueError(f"threshold must be at least {LEAST_SIMILARITY}, not {threshold}")
    size, most_bits = sketch_size(threshold), outline_bits(threshold)
    spark = docs.sparkSession
    folder = run_folder(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = stored(_sketches(docs, key, size), "sketches")
    described = ("text_hash", "n_shingles", "sketch", "outline_1", "outline_2", *PARITIES)
    sets = stored(rows.where("n_shingles > 0").groupBy("set_id").agg(*(F.min_by(c, "text_hash").alias(c) for c in described)), "sets")
    index = _index(sets)
    lists = stored(index.join(index.groupBy("run").count().where("count > 1"), "run"), "lists")
    n_entries = lists.count()
    members = lists.groupBy(F.col("id").alias("set_id")).agg(F.sum("count").alias("standing")).join(sets.drop("sketch", "text_hash"), "set_id")
    member = F.struct("standing", F.col("set_id").alias("id"), "n_shingles", "outline_1", "outline_2", *PARITIES, F.col("set_id").alias("group"))
    rest = lists.select("run", "id").join(members.select(F.col("set_id").alias("id"), member.alias("m")), "id").select("run", "m")

    def may_be_similar(a: Column, b: Column) -> Column:
        def differing(names: Iterable[str]) -> Column:
            return reduce(add, (F.bit_count(a[name].bitwiseXOR(b[name])) for name in names))

        small, large = F.least(a["n_shingles"], b["n_shingles"]), F.greatest(a["n_shingles"], b["n_shingles"])
        # Sets of this similarity differ in at most so many members, and so in at most so many parities.
        most = (1 - threshold) / (1 + threshold) * (small + large) + 1e-6
        alike = (small < OUTLINED) | (differing(("outline_1", "outline_2")) <= most_bits)
        return (a["group"] != b["group"]) & (small >= threshold * large - 1e-6) & (differing(PARITIES) <= most) & alike

    groups, before, step = None, None, 0
    while n_entries:
        rest = stored(rest, f"rest-{step}")
        in_group = rest.groupBy("run", "m.group").agg(F.count("*").alias("n"), F.max("m").alias("hub"))
        in_list = in_group.groupBy("run").agg(((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("open"), F.max("hub").alias("hub"))
        n_open = in_list.agg(F.sum("open")).first()[0] or 0
        # Another round of hubs pays only while it settles most of what is open; comparing the rest is always complete.
        last = n_open <= n_entries or (before is not None and n_open > before / 2)
        others = rest.select("run", F.col("m").alias("o")) if last else in_list.select("run", F.col("hub").alias("o"))
        once = F.col("m.id") < F.col("o.id") if last else F.lit(True)
        pairs = rest.join(others, "run").where(once & may_be_similar(F.col("m"), F.col("o")))
        pairs = pairs.select(F.least("m.id", "o.id").alias("a"), F.greatest("m.id", "o.id").alias("b")).distinct()
        likely = stored(_likely(pairs, sets, threshold, size), f"likely-{step}")
        ends = likely.select(F.col("a").alias("set_id")).union(likely.select("b")).distinct()
        full = stored(_full_sets(docs, sets.join(ends, "set_id").select("set_id", "text_hash")), f"full-{step}")
        stored(_confirmed(likely, full, threshold), f"links/step={step}")
        groups = connected_components(spark.read.parquet(f"{folder}/links"), f"{folder}/components-{step}")
        if last:
            break
        known = rest.join(groups.withColumnRenamed("id", "of"), F.col("m.id") == F.col("of"), "left")
        rest = known.select("run", F.col("m").withField("group", F.coalesce("component", "m.id")).alias("m"))
        before, step = n_open, step + 1

    of_set = rows.where("set_id is not null").groupBy("set_id").agg(F.min(key).alias("smallest"))
    if groups is None:
        named = of_set.withColumnRenamed("smallest", "component_id")
    else:
        grouped = of_set.join(groups.withColumnRenamed("id", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
        smallest = grouped.groupBy("component").agg(F.min("smallest").alias("component_id"))
        named = grouped.join(smallest, "component").select("set_id", "component_id")
    return rows.join(named, "set_id", "left").select(key, "n_shingles", F.coalesce("component_id", key).alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document; the document with the group's smallest id is the one to keep."""
    found = near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))

"""Rows without a key that may be equal: telling their copies apart and counting pairs within groups."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Copies of one row that a task lays out at a time.
COPIES_AT_A_TIME = 10_000
#: Items of one group that are paired with all of its items in the same task.
ITEMS_AT_A_TIME = 1_000
#: Rows whose pairs a task counts together; the more, the fewer pairs are shuffled more than once.
ROWS_AT_A_TIME = 2_000_000
#: Pairs that a task lays out at a time.
PAIRS_AT_A_TIME = 1 << 21


def number_copies(df: DataFrame, name: str = "copy_no") -> DataFrame:
    """``df`` with ``name`` added: 1, 2, 3, ... within each set of rows that are equal in all columns (null equals null).

    Equal rows can't be told apart, so they are counted and laid out again:
    which of them gets which number makes no difference, and the result
    depends on the rows alone. Counts are combined in each task before the
    shuffle. A set with many copies is cut into stretches that are dealt to
    all tasks, so it never has to pass through one.
    """
    sets = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    size = F.lit(COPIES_AT_A_TIME).cast("bigint")
    few = sets.where(F.col("__copies") <= size).withColumn("__first", F.lit(1).cast("bigint")).withColumn("__last", F.col("__copies"))
    many = sets.where(F.col("__copies") > size).withColumn("__first", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("__copies"), size)))
    many = many.withColumn("__last", F.least(F.col("__first") + size - 1, F.col("__copies")))
    # The number of tasks is Spark's own choice for a shuffle.
    stretches = few.unionByName(many.repartition("__first", "__last"))
    return stretches.select(*df.columns, F.explode(F.sequence("__first", "__last")).alias(name))


def sorted_codes(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct values in order, and each value's place among them."""
    distinct = values.unique()
    distinct = distinct.take(pc.array_sort_indices(distinct))
    return distinct, pc.index_in(values, value_set=distinct).to_numpy(zero_copy_only=False)


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of about ``ROWS_AT_A_TIME`` rows from batches sorted by ``keys``; none of them ends within a group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if sum(b.num_rows for b in held) >= ROWS_AT_A_TIME:
            last = [held[-1].column(key)[-1] for key in keys]
            same = np.logical_and.reduce([pc.equal(batch.column(key), value).to_numpy(zero_copy_only=False) for key, value in zip(keys, last, strict=True)])
            n = int(same.sum())
            if n < batch.num_rows:
                yield pa.Table.from_batches([*held, batch.slice(0, n)]).combine_chunks()
                held, batch = [], batch.slice(n)
        if batch.num_rows:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _pairs_within(group: np.ndarray, item: np.ndarray, leads: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of items that share a group, and how often; ``leads`` marks the rows that may be a pair's first item."""
    order = np.lexsort((item, group))
    group, item, leads = group[order], item[order], leads[order]
    # Each row is paired with the rows of its group that follow it.
    followers = np.searchsorted(group, group, side="right") - np.arange(len(group)) - 1
    rows = np.flatnonzero(leads & (followers > 0))
    # Rows of one item side by side, so that most of its pairs are counted together.
    rows = rows[np.argsort(item[rows], kind="stable")]
    ends = np.cumsum(followers[rows])
    start = 0
    while start < len(rows):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + PAIRS_AT_A_TIME, side="right")))
        part, n = rows[start:stop], followers[rows[start:stop]]
        others = np.arange(n.sum()) + np.repeat(part + 1 - (np.cumsum(n) - n), n)
        pairs, together = np.unique(np.repeat(item[part], n).astype(np.int64) << 32 | item[others], return_counts=True)
        yield pairs >> 32, pairs & 0xFFFFFFFF, together
        start = stop


def count_pairs(items: DataFrame, group: str, item: str) -> DataFrame:
    """How many groups hold both items, for every two different items that share a group: ``left`` < ``right``, ``together``.

    ``items`` holds each (group, item) once; rows with a null are left out.
    Tasks take many whole groups at a time and count their pairs before
    anything is shuffled. A group with many items is cut into parts, each
    paired with the whole group by a task of its own.
    """
    sizes = items.groupBy(group).agg(F.count(item).alias("__size")).where("__size > 1")
    parts = F.ceil(F.col("__size") / F.lit(ITEMS_AT_A_TIME))
    sized = items.where(F.col(item).isNotNull()).join(sizes, group).select(F.col(group).alias("group"), F.col(item).alias("item"), parts.alias("parts"))
    spread = sized.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    spread = spread.select("group", "part", "item", (F.pmod(F.xxhash64("item"), "parts") == F.col("part")).alias("leads"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["group", "part"]):
            groups, part = (table.column(name).combine_chunks() for name in ("group", "part"))
            new = [pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False) for column in (groups, part)]
            number = np.concatenate([[0], np.cumsum(new[0] | new[1])])
            names, codes = sorted_codes(table.column("item").combine_chunks())
            for left, right, together in _pairs_within(number, codes, table.column("leads").to_numpy()):
                yield pa.RecordBatch.from_arrays([names.take(pa.array(left)), names.take(pa.array(right)), pa.array(together)], ["left", "right", "together"])

    kind = items.schema[item].dataType.simpleString()
    # The number of tasks is Spark's own choice for a shuffle.
    counted = spread.repartition("group", "part").sortWithinPartitions("group", "part").mapInArrow(count, f"left {kind}, right {kind}, together long")
    return counted.groupBy("left", "right").agg(F.sum("together").alias("together"))


def both_ways(pairs: DataFrame, one: str, other: str) -> DataFrame:
    """Each pair of ``left`` and ``right`` as two rows, one in each direction, in columns ``one`` and ``other``; further columns stay."""
    ways = [F.struct(F.col(a).alias(one), F.col(b).alias(other)) for a, b in (("left", "right"), ("right", "left"))]
    return pairs.withColumn("__way", F.explode(F.array(*ways))).select("__way.*", *(c for c in pairs.columns if c not in ("left", "right")))

"""Global numbering, top-k, partition-local sorts and partition statistics."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.workspace import shared_root


def _target_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_num") -> DataFrame:
    """Number every row 1..n in one global order, without a one-partition window.

    Rows are range-partitioned on the order key and sorted inside each
    partition, then staged once with a reliable checkpoint so every later
    pass sees the same layout. Per-partition row counts (one small row per
    partition) give each partition's starting offset, which is broadcast
    back; each row's number is its offset plus its position inside the
    partition. The only data sent to one place is the partition-count table,
    whose size is the number of partitions, not the number of rows.
    """
    shared_root(df.sparkSession)  # ensures a shared checkpoint folder exists
    n = _target_partitions(df)
    # Rows tied on the order key are interchangeable; a seeded random
    # tiebreaker spreads a heavily repeated key over several partitions.
    spread = [*order, F.rand(17).alias("__tie")]
    staged = (
        df.repartitionByRange(n, *spread)
        .sortWithinPartitions(*spread)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_part = staged.groupBy("__pid").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__pos").alias("__base")
    )
    offsets = per_part.select(
        "__pid",
        "__base",
        (F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    ).fillna({"__off": 0})
    numbered = staged.join(F.broadcast(offsets), "__pid").withColumn(
        name, (F.col("__off") + F.col("__pos") - F.col("__base") + F.lit(1)).cast("bigint")
    )
    return numbered.drop("__pid", "__pos", "__base", "__off")


def in_order(df: DataFrame, order: list[str | Column], by: list[str] | None = None) -> DataFrame:
    """``df`` laid out in order within ``by`` groups and staged once with a reliable checkpoint, for :func:`running`.

    A large group spreads over many partitions; ``__pid`` tells in which one a row lies.
    """
    shared_root(df.sparkSession)
    laid_out = df.repartitionByRange(_target_partitions(df), *(by or []), *order)
    return laid_out.withColumn("__pid", F.spark_partition_id()).checkpoint(eager=True)


def running(
    staged: DataFrame,
    order: list[str | Column],
    values: dict[str, tuple[Callable[[Column], Column], Column]],
    by: list[str] | None = None,
    before: bool = False,
) -> DataFrame:
    """Add running sums, minima or maxima over the rows of :func:`in_order`, within ``by`` groups.

    ``values`` maps each new column to ``F.sum``, ``F.min`` or ``F.max`` and
    what it is taken of; with ``before`` a row's own value is left out. Each
    partition runs over its own rows and adds what earlier partitions hold of
    the same group. Only a partition's first group can have begun earlier, so
    there are fewer such rows than partitions, and they are broadcast. No step
    sends a whole group, or all rows, to one task. Ties in ``order`` run in
    any order, so give distinct order values.
    """
    by = list(by or [])
    within = Window.partitionBy("__pid", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    earlier = Window.partitionBy(*by).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    totals = staged.groupBy("__pid", *by).agg(*(how(of).alias(f"__t_{name}") for name, (how, of) in values.items()))
    carried = totals.select(
        F.col("__pid").alias("__o_pid"),
        *(F.col(c).alias(f"__o_by_{c}") for c in by),
        F.count(F.lit(1)).over(earlier).alias("__o_parts"),
        *(how(F.col(f"__t_{name}")).over(earlier).alias(f"__o_{name}") for name, (how, _) in values.items()),
    ).where("__o_parts > 0")
    on = reduce(lambda a, b: a & b, [F.col("__pid") == F.col("__o_pid")] + [F.col(c).eqNullSafe(F.col(f"__o_by_{c}")) for c in by])
    local = staged.select("*", *(how(of).over(within).alias(f"__r_{name}") for name, (how, of) in values.items()))

    def whole(name: str, how: Callable[[Column], Column]) -> Column:
        here, there = F.col(f"__r_{name}"), F.col(f"__o_{name}")
        if how is F.sum:
            return F.coalesce(here, F.lit(0)) + F.coalesce(there, F.lit(0))
        return F.least(here, there) if how is F.min else F.greatest(here, there)

    return local.join(F.broadcast(carried), on, "left").select(*staged.columns, *(whole(name, how).alias(name) for name, (how, _) in values.items()))


def prefix_sum(
    df: DataFrame, order_col: str, value_col: str, name: str, by: list[str] | None = None
) -> DataFrame:
    """Add ``name``: the running total of ``value_col`` in ``order_col`` order, within ``by`` groups."""
    return running(in_order(df, [order_col], by), [order_col], {name: (F.sum, F.col(value_col))}, by).drop("__pid")


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a per-partition top-k, not a full sort."""
    return df.orderBy(*order).limit(int(k))


def sort_within_partitions(df: DataFrame, order: list[Column]) -> DataFrame:
    """Order rows only inside each existing partition (no shuffle), tagged with the partition id."""
    return df.sortWithinPartitions(*order).withColumn("partition_id", F.spark_partition_id())


def partition_row_counts(df: DataFrame, partitions: int, by: list[str] | None = None) -> DataFrame:
    """Rows held by each in-memory partition, empty partitions included.

    With ``by`` the rows are first hash-distributed on those columns into
    ``partitions`` partitions; otherwise ``df``'s own partitioning is used
    and ``partitions`` should be its partition count.
    """
    spark = df.sparkSession
    laid_out = df.repartition(partitions, *by) if by else df
    counts = laid_out.groupBy(F.spark_partition_id().alias("partition_id")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    ids = spark.range(partitions).select(F.col("id").cast("int").alias("partition_id"))
    return ids.join(counts, "partition_id", "left").select(
        "partition_id", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )

"""Table maintenance: file statistics, compaction and multi-key clustering.

All of these read a stored table and write a rewritten copy to a new folder;
the old copy stays readable until the caller switches to the new one.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, DateType, MapType, StringType, StructType, TimestampNTZType, TimestampType

from tablecraft.sources.files import folder_column, quote_ident, read_parquet, with_folders
from tablecraft.workspace import shared_root

ONE_GB = 1 << 30
#: Row data, uncompressed, that compaction gives one task to sort and write.
TASK_BYTES = 256 << 20


def file_stats(spark: SparkSession, path: str) -> DataFrame:
    """Data files and bytes of a stored table, per partition folder plus one overall row.

    The listing itself is a distributed ``binaryFile`` scan that reads only
    file names and sizes, never contents. Hidden and marker files (names
    starting with ``_`` or ``.``) are skipped by the file listing. A path
    that does not exist is an error.
    """
    root_name = re.escape(path.rstrip("/").rsplit("/", 1)[-1])
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "length")
    )
    relative_dir = F.regexp_extract("path", rf"/{root_name}/(.+)/[^/]+$", 1)
    per_file = files.select(
        F.when(relative_dir == "", F.lit("")).otherwise(relative_dir).alias("partition"), "length"
    )
    return per_file.rollup("partition").agg(
        F.count(F.lit(1)).alias("file_count"), F.sum("length").cast("bigint").alias("total_bytes")
    )


def _rows_per_file(spark: SparkSession, path: str, target_bytes: int, rows: int | None = None) -> int:
    """How many rows fit a file of ``target_bytes``, from the table's current bytes per row; ``rows`` saves counting them."""
    totals = file_stats(spark, path).where(F.col("partition").isNull()).first()
    rows = spark.read.parquet(path).count() if rows is None else rows
    if not rows or not totals or not totals["total_bytes"]:
        return 1_000_000
    bytes_per_row = max(totals["total_bytes"] / rows, 1.0)
    return max(int(target_bytes // bytes_per_row), 1)


def row_bytes(schema: StructType) -> Column:
    """About how many bytes a row takes in memory: 16 for each column, and the length of texts and nested values."""
    varying = [F.coalesce(F.octet_length(F.col(quote_ident(f.name)).cast("string")), F.lit(0)) for f in schema if isinstance(f.dataType, (StringType, BinaryType, ArrayType, MapType, StructType))]
    return reduce(add, varying, F.lit(16 * len(schema))).cast("bigint")


def _placed_rows(spark: SparkSession, path: str, schema: StructType | None) -> DataFrame:
    """A stored table with ``__place``, a hash of each row's file and position: it spreads even repeated rows, and a retried task finds it unchanged."""
    return read_parquet(spark, path, schema).select("*", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("__place"))


def compact(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    partition_cols: list[str],
    target_file_bytes: int = ONE_GB,
    schema: StructType | None = None,
) -> None:
    """Rewrite a partitioned table into fewer, larger files at ``target_path``.

    Each partition value is spread over file slots (rows pick a slot by a hash
    of their place in the old files), and the data is shuffled on (partition,
    slot). A hot partition therefore becomes several tasks writing files of at
    most ``target_file_bytes`` instead of one task writing a huge file. Data
    that compresses well would still fill a task's memory long before its file
    is full, so a slot takes no more than ``TASK_BYTES`` of uncompressed rows,
    as long as that gives no more files than the partition had.
    Without a ``schema`` the types of partition values are guessed from the
    folder names, so text such as ``007`` would turn into a number.
    """
    shared_root(spark)  # ensures a shared checkpoint folder exists
    table = _placed_rows(spark, source_path, schema)
    stored = read_parquet(spark, source_path, schema)
    # One row for each partition value, staged once.
    sizes = (
        stored.select(*partition_cols, row_bytes(stored.schema).alias("__bytes"), F.col("_metadata.file_path").alias("__file"))
        .groupBy(*partition_cols, "__file")
        .agg(F.count(F.lit(1)).alias("__n"), F.sum("__bytes").alias("__bytes"))
        .groupBy(*partition_cols)
        .agg(F.sum("__n").alias("__n"), F.sum("__bytes").alias("__bytes"), F.count(F.lit(1)).alias("__files"))
        .checkpoint(eager=True)
    )
    rows_per_file = _rows_per_file(spark, source_path, target_file_bytes, sizes.agg(F.sum("__n")).first()[0] or 0)
    in_memory = F.least(F.col("__files"), F.ceil(F.col("__bytes") / F.lit(TASK_BYTES)))
    slots = sizes.select(
        *[F.col(c).alias(f"__p_{c}") for c in partition_cols],
        F.greatest(F.lit(1), F.ceil(F.col("__n") / F.lit(rows_per_file)), in_memory).cast("int").alias("__slots"),
    )
    # Small slots may share a task; with two tasks for each full one, full ones seldom do.
    full = sizes.agg(F.ceil(F.sum("__bytes") / F.lit(TASK_BYTES))).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * full)
    on = [F.col(c).eqNullSafe(F.col(f"__p_{c}")) for c in partition_cols]
    with_slot = table.join(slots, on).select(*table.columns, "__slots")
    laid_out = with_slot.withColumn("__slot", F.pmod("__place", F.col("__slots"))).repartition(
        tasks, *partition_cols, "__slot"
    )
    (
        laid_out.drop("__slots", "__slot", "__place")
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", rows_per_file)
        .partitionBy(*partition_cols)
        .parquet(target_path)
    )


def rank_number(column: Column, kind: DataType) -> Column:
    """A number that never falls as the value rises; texts go by their first seven bytes."""
    if isinstance(kind, StringType):
        return F.conv(F.rpad(F.hex(F.substring(column.cast("binary"), 1, 7)), 14, "0"), 16, 10).cast("double")
    if isinstance(kind, (DateType, TimestampType, TimestampNTZType)):
        return F.unix_micros(column.cast("timestamp")).cast("double")
    return column.cast("double")


def rank_order(column: Column, kind: DataType, limits: list[float]) -> tuple[Column, list[Column]]:
    """What to compare for :func:`rank_number` to pass each limit; texts compare as bytes, which is far quicker than making numbers of them."""
    if isinstance(kind, StringType):
        return F.substring(column.cast("binary"), 1, 7), [F.lit(min(int(limit), (1 << 56) - 1).to_bytes(7, "big").rstrip(b"\0")) for limit in limits]
    return rank_number(column, kind), [F.lit(limit) for limit in limits]


def with_depth_buckets(table: DataFrame, keys: list[str], buckets: int) -> DataFrame:
    """``table`` with the number of each key's bucket as ``__b_<key>``; buckets hold about as many rows each, null is in the first.

    Their bounds are estimated in one pass over the table and travel with the
    plan: at most ``buckets`` numbers for each key, whatever its values.
    """
    shares = [i / buckets for i in range(1, buckets)]
    bounds = table.agg(*(F.percentile_approx(rank_number(F.col(k), table.schema[k].dataType), shares) for k in keys)).first()

    placed = table
    for k, limits in zip(keys, bounds, strict=True):
        value, ordered = rank_order(F.col(k), table.schema[k].dataType, sorted(set(limits or [])))
        placed = placed.withColumns({f"__v_{k}": value, f"__b_{k}": F.lit(0)})
        # A binary search, one halving at a time: a few short steps for each row. Null passes no limit.
        step = 1 << max(len(ordered).bit_length() - 1, 0)
        while ordered and step:
            passed = F.col(f"__v_{k}") > F.get(F.array(*ordered), F.col(f"__b_{k}") + F.lit(step - 1))
            placed = placed.withColumn(f"__b_{k}", F.col(f"__b_{k}") + F.when(passed, F.lit(step)).otherwise(F.lit(0)))
            step //= 2
    return placed.drop(*(f"__v_{k}" for k in keys))


def _interleave(buckets: list[Column], bits: int) -> Column:
    """Z-order value: the bits of each bucket number interleaved, most significant first."""
    k = len(buckets)
    z = F.lit(0).cast("bigint")
    for bit in range(bits):
        for j, b in enumerate(buckets):
            picked = F.shiftleft(F.shiftright(b, bit).bitwiseAND(F.lit(1)).cast("bigint"), bit * k + (k - 1 - j))
            z = z.bitwiseOR(picked)
    return z


def zorder(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    partition_cols: list[str],
    keys: list[str],
    bits: int = 6,
    target_file_bytes: int = ONE_GB,
    schema: StructType | None = None,
    filed_by: list[str] | None = None,
) -> None:
    """Rewrite a partitioned table so rows with nearby key values share files.

    One key is a plain range sort. Several keys are each cut into ``2**bits``
    buckets of about equal depth, the bucket numbers are bit-interleaved into
    a Z-order value, and rows are range-partitioned and sorted by (partition, z).
    Partition columns cannot be cluster keys: their rows already share a
    folder. ``schema`` is as for ``compact``. Text columns whose copies name
    the folders (see ``with_folders``) go in ``filed_by``, not their copies in
    ``partition_cols``: then the copies are made after the shuffle.
    """
    filed_by = filed_by or []
    folders = [*partition_cols, *map(folder_column, filed_by)]
    near = [F.col(c) for c in (*partition_cols, *filed_by)]
    clash = [k for k in keys if k in (*folders, *filed_by)]
    if clash:
        raise ValueError(f"partition columns cannot be cluster keys: {clash}")
    # The row's place as a tiebreaker spreads a heavily repeated key over several
    # tasks. 16 bits of it part one key often enough, and shuffle less than all 64.
    placed = _placed_rows(spark, source_path, schema).drop(*map(folder_column, filed_by))
    table = placed.withColumn("__place", F.pmod("__place", F.lit(1 << 16)))
    rows_per_file = _rows_per_file(spark, source_path, target_file_bytes)
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), table.rdd.getNumPartitions())
    if len(keys) == 1:
        order = [F.col(keys[0]).asc_nulls_first()]
        # Files still hold non-overlapping key ranges.
        dealt = table.repartitionByRange(n, *near, *order, "__place")
        laid_out = with_folders(dealt, filed_by).sortWithinPartitions(*folders, *order)
    else:
        numbered = with_depth_buckets(table, keys, 1 << bits)
        z = _interleave([F.col(f"__b_{k}") for k in keys], bits)
        dealt = numbered.withColumn("__z", z).repartitionByRange(n, *near, F.col("__z"), "__place")
        laid_out = with_folders(dealt, filed_by).sortWithinPartitions(*folders, "__z", *keys)
    (
        laid_out.drop("__place", "__z", *(f"__b_{k}" for k in keys)).write.mode("errorifexists")
        .option("maxRecordsPerFile", rows_per_file)
        .partitionBy(*folders)
        .parquet(target_path)
    )


def files_touched(spark: SparkSession, path: str, predicate: Column) -> DataFrame:
    """Per data file, whether any row matches ``predicate``: the files a point lookup must open."""
    rows = spark.read.parquet(path).withColumn("__file", F.col("_metadata.file_path"))
    return rows.groupBy("__file").agg(F.max(predicate.cast("int")).alias("matches"))


def file_value_ranges(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Min and max of ``key`` per data file."""
    rows = spark.read.parquet(path).withColumn("__file", F.col("_metadata.file_path"))
    return rows.groupBy("__file").agg(F.min(key).alias("lo"), F.max(key).alias("hi"), F.count(F.lit(1)).alias("rows"))

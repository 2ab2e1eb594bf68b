"""Comparing tables and guarded appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tablecraft.operators.conform import SchemaMismatch, align_to, compare_columns, schema_differences, unfit


def table_diff(
    left: DataFrame, right: DataFrame, check_order: bool = False, check_nullable: bool = False
) -> DataFrame:
    """Rows that differ between two tables, compared as bags.

    Schemas are compared first (by name and type; order and nullability
    only when asked) and a mismatch raises naming the columns. A row held
    k times on the left and j times on the right appears ``max(k-j, 0)``
    times as ``left_only`` and ``max(j-k, 0)`` times as ``right_only``;
    nulls equal nulls. Both tables are counted together, left rows up and
    right rows down, in one grouped sum over whole rows.
    """
    problems = schema_differences(left.schema, right.schema, check_order, check_nullable)
    if problems:
        raise SchemaMismatch("; ".join(problems))
    signed = left.withColumn("__n", F.lit(1)).union(right.select(*left.columns, F.lit(-1)))
    surplus = signed.groupBy(*left.columns).agg(F.sum("__n").alias("__n")).where(F.col("__n") != 0)
    side = F.when(F.col("__n") > 0, "left_only").otherwise("right_only").alias("side")
    repeated = surplus.select(side, *left.columns, F.explode(F.sequence(F.lit(1), F.abs("__n"))))
    return repeated.select("side", *left.columns)


def tables_agree(left: DataFrame, right: DataFrame) -> bool:
    """True when the two tables hold the same bag of rows."""
    return table_diff(left, right).isEmpty()


def diff_with_tolerance(left: DataFrame, right: DataFrame, key: str, tolerance: float = 0.01) -> DataFrame:
    """Cells of two keyed tables whose numbers differ by more than ``tolerance``.

    Columns are matched by name. The tables are joined once on the key
    (full outer, so a key on one side only reports all of its columns with
    the other side null), then every numeric column becomes one
    (column_name, left_value, right_value) row by ``stack``. Two nulls are
    equal; one null against a value is a difference.
    """
    numeric = [
        f.name
        for f in left.schema.fields
        if f.name != key and isinstance(f.dataType, NumericType) and f.name in right.columns
    ]
    lft = left.select(F.col(key).alias("__k_l"), *[F.col(c).cast("double").alias(f"l_{c}") for c in numeric]).withColumn(
        "__in_l", F.lit(True)
    )
    rgt = right.select(F.col(key).alias("__k_r"), *[F.col(c).cast("double").alias(f"r_{c}") for c in numeric]).withColumn(
        "__in_r", F.lit(True)
    )
    joined = lft.join(rgt, F.col("__k_l") == F.col("__k_r"), "full_outer")
    stack_args = ", ".join(f"'{c}', `l_{c}`, `r_{c}`" for c in numeric)
    cells = joined.select(
        F.coalesce("__k_l", "__k_r").alias(key),
        (F.col("__in_l").isNull() | F.col("__in_r").isNull()).alias("__one_sided"),
        F.expr(f"stack({len(numeric)}, {stack_args}) AS (column_name, left_value, right_value)"),
    )
    differs = (
        F.col("__one_sided")
        | (F.col("left_value").isNull() != F.col("right_value").isNull())
        | (F.abs(F.col("left_value") - F.col("right_value")) > F.lit(tolerance))
    )
    return cells.where(F.coalesce(differs, F.lit(False))).drop("__one_sided")


def check_batch_fits(batch: DataFrame, target: DataFrame, allow_new_columns: bool = False) -> DataFrame:
    """The batch aligned to the target, after proving every value fits the target's types.

    Raises :class:`SchemaMismatch` for missing or unexpected columns, or when
    any non-null value would not survive the cast. The value check is one
    aggregate over the batch, run before anything is written.
    """
    missing, unexpected = compare_columns(batch.schema, target.schema)
    if missing or (unexpected and not allow_new_columns):
        raise SchemaMismatch(f"missing columns {missing}, unexpected columns {unexpected}")
    lower = {f.name.lower(): f for f in batch.schema.fields}
    problems = []
    for f in target.schema.fields:
        src = lower[f.name.lower()]
        if src.dataType != f.dataType:
            problems.append(F.sum(unfit(src.name, src.dataType, f.dataType).cast("int")).alias(f.name))
    if problems:
        counts = batch.agg(*problems).first().asDict()
        bad = {k: v for k, v in counts.items() if v}
        if bad:
            raise SchemaMismatch(f"values do not fit the target types: {bad}")
    return align_to(batch, target.schema, allow_new_columns=allow_new_columns)


def append_enforced(spark: SparkSession, path: str, batch: DataFrame, partition_cols: list[str] | None = None) -> None:
    """Append ``batch`` to the Parquet table at ``path`` only if it matches the table's schema."""
    target = spark.read.parquet(path)
    aligned = check_batch_fits(batch, target)
    writer = aligned.write.mode("append")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


def append_evolving(
    spark: SparkSession, path: str, batch: DataFrame, evolve: bool = False, partition_cols: list[str] | None = None
) -> None:
    """Append a batch that may carry new columns, only with ``evolve`` switched on.

    Existing files stay as written; readers merge the schemas, so older
    rows read the new columns as null.
    """
    target = spark.read.option("mergeSchema", "true").parquet(path)
    aligned = check_batch_fits(batch, target, allow_new_columns=evolve)
    writer = aligned.write.mode("append")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


def read_evolving(spark: SparkSession, path: str) -> DataFrame:
    """A table whose files may have different columns, read with merged schemas."""
    return spark.read.option("mergeSchema", "true").parquet(path)

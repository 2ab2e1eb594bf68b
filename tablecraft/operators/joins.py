"""Pairing the rows of two tables by position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.operators.ordering import global_row_number


def join_positional(left: DataFrame, right: DataFrame, left_order: list[Column], right_order: list[Column]) -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right``, each in its stated order.

    Both sides are numbered 1..n with the distributed global numbering
    (no one-partition window), then joined on the number; rows beyond the
    shorter side are dropped, as with zip. The pair's number is ``position``.
    """
    a = global_row_number(left, left_order, "__left_position")
    b = global_row_number(right, right_order, "__right_position")
    paired = a.join(b, F.col("__left_position") == F.col("__right_position"))
    return paired.withColumnRenamed("__left_position", "position").drop("__right_position")

"""Seeded random values that depend only on a row's key.

``rand(seed)`` depends on how rows are laid out in partitions, so the same
seed can give different samples or splits on different clusters. A keyed
draw hashes ``"<seed>:<key>"`` instead: the first eight hex digits of the
MD5 digest, read as an unsigned 32-bit number and divided by 2**32, give a
uniform value in [0, 1) that is the same for a row wherever it lives.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296.0


def keyed_uniform(key: Column | str, seed: int) -> Column:
    """Uniform value in [0, 1) drawn from ``seed`` and ``key`` alone."""
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{int(seed)}:"), key_col.cast("string")))
    as_int = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return as_int / F.lit(_TWO_POW_32)


def keyed_uniform_sql(key_sql: str, seed: int) -> str:
    """The same draw as DuckDB SQL text, for reference queries."""
    return (
        f"(('0x' || substr(md5('{int(seed)}:' || CAST({key_sql} AS VARCHAR)), 1, 8))"
        f"::BIGINT / 4294967296.0)"
    )


def keyed_bucket(key: Column | str, seed: int, buckets: int) -> Column:
    """A whole number in ``0 .. buckets-1`` drawn from ``seed`` and ``key``."""
    return F.floor(keyed_uniform(key, seed) * F.lit(buckets)).cast("int")


def keyed_split(key: Column | str, seed: int, train_share: float) -> Column:
    """``'train'`` when the keyed draw is below ``train_share``, else ``'test'``."""
    return F.when(keyed_uniform(key, seed) < F.lit(train_share), F.lit("train")).otherwise(
        F.lit("test")
    )


def keyed_fold(key: Column | str, seed: int, folds: int) -> Column:
    """Fold number ``0 .. folds-1`` from a keyed draw.

    The key is prefixed with ``fold:`` so the fold draw is independent of a
    train/test draw made with the same seed.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    return keyed_bucket(F.concat(F.lit("fold:"), key_col.cast("string")), seed, folds)

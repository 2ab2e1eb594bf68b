"""Stable non-negative fingerprints of values, for publishing answers without revealing them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def value_text(col: Column | str) -> Column:
    """A value as text, with null written as the word ``null``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit("null"))


def fingerprint(text: Column | str) -> Column:
    """Absolute 32-bit Murmur3 hash (seed 42) of UTF-8 text, widened to 64 bits.

    Widening before ``abs`` means the smallest 32-bit value cannot overflow.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.abs(F.hash(c.cast("string")).cast("bigint"))

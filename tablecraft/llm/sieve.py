"""A membership sieve of fixed size that thins out a large table before a join."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 20


def sieve(hashes: DataFrame) -> Callable[[Column], Column]:
    """A test that is true for every 64-bit hash in ``hashes`` (its only column) and for few others.

    It holds 2**20 bits whatever the number of hashes, so it may travel with
    the plan. The more hashes, the more others pass; the join that follows
    decides, so results never depend on it.
    """
    name, mask = hashes.columns[0], (1 << BITS) - 1

    def positions(h: Column) -> tuple[Column, Column]:
        return h.bitwiseAND(F.lit(mask)), F.shiftrightunsigned(h, BITS).bitwiseAND(F.lit(mask))

    at = hashes.select(F.explode(F.array(*positions(F.col(name)))).alias("at"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("at").bitwiseAND(F.lit(63)).cast("int"))
    words = [0] * (1 << (BITS - 6))
    for word, bits in at.groupBy(F.shiftright("at", 6).alias("word")).agg(F.bit_or(bit)).collect():
        words[word] = bits
    # Splitting a literal is folded into the plan once, before any row is read.
    table = F.split(F.lit(",".join(map(str, words))), ",").cast("array<bigint>")

    def passes(h: Column) -> Column:
        tests = [F.getbit(F.get(table, F.shiftright(p, 6).cast("int")), p.bitwiseAND(F.lit(63)).cast("int")) == 1 for p in positions(h)]
        return tests[0] & tests[1]

    return passes

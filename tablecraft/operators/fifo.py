"""Matching what leaves a stock to what came in, first in, first out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.operators.ordering import in_order, running


def match_first_in_first_out(moves: DataFrame, by: list[str]) -> DataFrame:
    """Which arrivals the units of each departure came from, for every ``by`` group of ``moves``.

    ``moves`` has the columns of ``by`` (never null), ``at``, ``ref`` and
    ``units``, positive for arrivals and negative for departures. Departures go
    by time, then ``ref``; each takes the units that arrived first among those
    that arrived no later and are still there. One row per departure
    (``out_at``, ``out_ref``) and arrival (``in_at``, ``in_ref``) with the
    ``units`` they share; units that nothing was left for have a null arrival.

    What has left is always the oldest part of what has arrived. So arrivals
    and departures are stretches on one line of units, found from running
    sums, and each overlap of two stretches is a row. Only stretches are
    sorted, never single units, and a group with very many moves is spread
    over many tasks.
    """
    leaves = F.col("units") < 0
    merged = moves.where("units <> 0").groupBy(*by, "at", leaves.alias("leaves"), "ref").agg(F.sum(F.abs(F.col("units").cast("bigint"))).alias("n"))
    with_departures = merged.join(merged.where("leaves").select(*by).distinct(), by, "left_semi")

    order = ["at", "leaves", "ref"]
    arriving, leaving = F.when(~F.col("leaves"), F.col("n")).otherwise(0), F.when(F.col("leaves"), F.col("n")).otherwise(0)
    counted = running(in_order(with_departures, order, by), order, {"arrived": (F.sum, arriving), "asked": (F.sum, leaving)}, by)
    # The lowest balance so far, where negative, is what was asked for in vain.
    balanced = running(counted, order, {"low": (F.min, F.col("arrived") - F.col("asked"))}, by, before=True)
    gone_before = F.col("asked") - F.col("n") + F.least(F.lit(0), F.col("low"))
    stretches = balanced.select(
        *by,
        "leaves",
        "n",
        F.when(F.col("leaves"), gone_before).otherwise(F.col("arrived") - F.col("n")).alias("start"),
        F.when(F.col("leaves"), F.least("arrived", gone_before + F.col("n"))).otherwise(F.col("arrived")).alias("end"),
        "at",
        "ref",
    ).checkpoint()

    stretch = F.struct("start", "end", "at", "ref")
    starts = stretches.where(F.col("end") > F.col("start")).groupBy(*by, "start").agg(
        F.max(F.when(F.col("leaves"), stretch)).alias("departure"), F.max(F.when(~F.col("leaves"), stretch)).alias("arrival")
    )
    latest = running(in_order(starts, ["start"], by), ["start"], {"o": (F.max, F.col("departure")), "i": (F.max, F.col("arrival"))}, by)
    shared = (F.least("o.end", "i.end") - F.col("start")).alias("units")
    matched = latest.where(F.col("o.end") > F.col("start")).select(
        *by, F.col("o.at").alias("out_at"), F.col("o.ref").alias("out_ref"), F.col("i.at").alias("in_at"), F.col("i.ref").alias("in_ref"), shared
    )
    in_vain = (F.col("n") - (F.col("end") - F.col("start"))).alias("units")
    unmatched = stretches.where("leaves").select(*by, "at", "ref", F.lit(None), F.lit(None), in_vain).where("units > 0")
    return matched.union(unmatched)

"""Exploratory statistics computed as distributed aggregates.

Only small results reach the driver (a handful of bounds or medians); every
per-row step runs in executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.operators.ordering import in_order, prefix_sum, running


def exact_quantiles(
    df: DataFrame, value: str, probs: dict[str, float], by: list[str] | None = None
) -> DataFrame:
    """Observed-value quantiles: for each p, the smallest value with at least p*n values at or below it.

    Values are first counted per distinct value (each task pre-aggregates,
    so repeated values never travel one by one), then running counts in
    value order find each quantile. The running counts come from a
    range-partitioned prefix sum, so neither a large group nor the whole
    column is ever sorted in one task. Nulls are ignored. Returns
    ``by`` columns plus one column per name in ``probs``, and ``n``.
    """
    by = list(by or [])
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("__c"))
    running = prefix_sum(counts, value, "__c", "__cum", by=by)
    if by:
        totals = counts.groupBy(*by).agg(F.sum("__c").alias("__n"))
        totals = totals.select(*[F.col(c).alias(f"__t_{c}") for c in by], "__n")
        on = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__t_{c}")) for c in by])
        # One row per group: adaptive execution broadcasts it when small and
        # splits a hot group's rows if it is not, without an extra pass here.
        cum = running.join(totals, on)
    else:
        cum = running.withColumn("__n", counts.agg(F.sum("__c")).scalar())
    picks = [F.min(F.when(F.col("__cum") >= F.lit(p) * F.col("__n"), F.col(value))).alias(name) for name, p in probs.items()]
    return cum.groupBy(*by).agg(*picks, F.max("__n").cast("bigint").alias("n"))


def lower_median(df: DataFrame, value: str) -> Column | None:
    """Driver-side lower median (``None`` for an all-null column), from :func:`exact_quantiles`."""
    row = exact_quantiles(df, value, {"median": 0.5}).first()
    return None if row is None else row["median"]


def profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: non-null count, nulls, mean, sample deviation, min and max, all typed.

    One aggregate pass computes every statistic of every column; the single
    result row is then turned into one row per column with ``stack``.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"c{i}"),
            F.avg(v).alias(f"m{i}"),
            F.stddev_samp(v).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
        ]
    one = df.agg(*aggs)
    args = ", ".join(f"'{c}', c{i}, m{i}, s{i}, lo{i}, hi{i}" for i, c in enumerate(columns))
    rows = one.select(
        "__rows",
        F.expr(f"stack({len(columns)}, {args}) AS (column_name, count, mean, stddev, min, max)"),
    )
    return rows.select(
        "column_name",
        F.col("count").cast("bigint").alias("count"),
        (F.col("__rows") - F.col("count")).cast("bigint").alias("nulls"),
        F.col("mean").cast("double").alias("mean"),
        F.when(F.col("count") >= 2, F.col("stddev")).cast("double").alias("stddev"),
        F.col("min").cast("double").alias("min"),
        F.col("max").cast("double").alias("max"),
    )


def correlation(a: str, b: str) -> Column:
    """Pearson correlation over the rows that have both values; null if either column is constant."""
    x, y = F.col(a).cast("double"), F.col(b).cast("double")
    both = x.isNotNull() & y.isNotNull()
    spread = F.stddev_pop(F.when(both, x)) * F.stddev_pop(F.when(both, y))
    return F.covar_pop(x, y) / F.nullif(spread, F.lit(0.0))


def corr_with(df: DataFrame, columns: list[str], target: str) -> DataFrame:
    """Pearson correlation of each column with ``target``, all in one aggregate pass."""
    one = df.agg(*[correlation(c, target).alias(f"r{i}") for i, c in enumerate(columns)])
    args = ", ".join(f"'{c}', r{i}" for i, c in enumerate(columns))
    return one.select(F.expr(f"stack({len(columns)}, {args}) AS (feature, corr)")).select(
        "feature", F.when(~F.isnan("corr"), F.col("corr")).alias("corr")
    )


def corr_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Labelled Pearson matrix in long form (col_a, col_b, corr), both orders and the diagonal.

    A first pass finds each column's deviation and whether it holds nulls; a
    second one needs a single covariance for each pair of full columns. Only
    pairs with a null somewhere take deviations over their common rows. Each
    pair is computed once and mirrored; the diagonal is 1.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    values = {c: F.col(c).cast("double") for c in columns}
    spread = df.agg(F.count(F.lit(1)), *(F.count(v) for v in values.values()), *(F.stddev_pop(v) for v in values.values())).first()
    full = {c: deviation or 0.0 for c, n, deviation in zip(columns, spread[1:], spread[1 + len(columns) :]) if n == spread[0]}

    def related(a: str, b: str) -> Column:
        if a == b:
            return F.lit(1.0)
        if a not in full or b not in full:
            return correlation(a, b)
        product = full[a] * full[b]
        return F.covar_pop(values[a], values[b]) / F.lit(product) if product else F.lit(None).cast("double")

    one = df.agg(*[related(a, b).alias(f"r{k}") for k, (a, b) in enumerate(pairs)])
    args = []
    for k, (a, b) in enumerate(pairs):
        args.append(f"'{a}', '{b}', r{k}")
        if a != b:
            args.append(f"'{b}', '{a}', r{k}")
    return one.select(F.expr(f"stack({len(args)}, {', '.join(args)}) AS (col_a, col_b, corr)"))


def equal_width_bins(df: DataFrame, value: str, bins: int) -> DataFrame:
    """Counts in ``bins`` equal-width bins from min to max, the max in the last bin, empty bins included."""
    spark = df.sparkSession
    v = F.col(value).cast("double")
    values = df.select(v.alias("__v")).where(F.col("__v").isNotNull())
    # Min and max as one scalar subquery: a single small row, never a join.
    bounds = values.agg(F.struct(F.min("__v").alias("lo"), F.max("__v").alias("hi"))).scalar()
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    width = (hi - lo) / F.lit(bins)
    raw = F.floor((F.col("__v") - lo) / width)
    binned = values.select(
        F.when(hi == lo, F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1))).cast("int").alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (lo + F.col("bin") * width).alias("lower"),
        (lo + (F.col("bin") + F.lit(1)) * width).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def pair_density(df: DataFrame, columns: list[str], bins: int) -> DataFrame:
    """Joint counts of every ordered pair of distinct columns on an equal-width grid.

    Each column's min and max come from one aggregate, used as a scalar
    subquery; every row is binned once per column, then ``stack`` emits
    one (col_a, col_b, bin_a, bin_b) row per ordered pair and a grouped
    count adds them up with map-side combining.
    """
    bounds = df.agg(
        F.struct(
            *[F.min(F.col(c).cast("double")).alias(f"lo_{c}") for c in columns],
            *[F.max(F.col(c).cast("double")).alias(f"hi_{c}") for c in columns],
        )
    ).scalar()
    binned_cols = []
    for c in columns:
        lo, hi = bounds.getField(f"lo_{c}"), bounds.getField(f"hi_{c}")
        raw = F.floor((F.col(c).cast("double") - lo) / ((hi - lo) / F.lit(bins)))
        binned_cols.append(
            F.when(hi == lo, F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1))).cast("int").alias(f"b_{c}")
        )
    binned = df.select(*binned_cols)
    pairs = [(a, b) for a in columns for b in columns if a != b]
    args = ", ".join(f"'{a}', '{b}', b_{a}, b_{b}" for a, b in pairs)
    cells = binned.select(F.expr(f"stack({len(pairs)}, {args}) AS (col_a, col_b, bin_a, bin_b)"))
    return (
        cells.where(F.col("bin_a").isNotNull() & F.col("bin_b").isNotNull())
        .groupBy("col_a", "col_b", "bin_a", "bin_b")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def distribution_shift(df: DataFrame, columns: list[str], later: Column) -> DataFrame:
    """How far each column's values moved between the rows where ``later`` is false and those where it is true.

    ``drift`` is the largest difference between the two shares of rows with at
    most a given value (the two-sample Kolmogorov-Smirnov distance), from 0 to
    1. Values are counted before they are put in order, and NaN counts as the
    largest. If one side has no rows, its mean and all drifts are null.
    """
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in columns)
    values = df.withColumn("__later", later).select(F.expr(f"stack({len(columns)}, {pairs}) AS (feature, value)"), "__later")
    sides = {"before": ~F.col("__later"), "after": F.col("__later")}
    counts = values.groupBy("feature", "value").agg(*(F.count_if(side).alias(name) for name, side in sides.items()))
    staged = in_order(counts, ["value"], ["feature"])
    so_far = running(staged, ["value"], {f"{name}_so_far": (F.sum, F.col(name)) for name in sides}, ["feature"])
    # One row per column.
    whole = staged.groupBy("feature").agg(
        *(F.nullif(F.sum(name), F.lit(0)).alias(f"{name}_rows") for name in sides),
        *((F.sum(F.when(F.col(name) > 0, F.col("value") * F.col(name))) / F.nullif(F.sum(name), F.lit(0))).alias(f"mean_{name}") for name in sides),
    )
    before, after = (F.col(f"{name}_so_far") / F.col(f"{name}_rows") for name in sides)
    shifted = so_far.join(F.broadcast(whole), "feature").groupBy("feature").agg(F.max(F.abs(before - after)).alias("drift"), *(F.first(f"mean_{name}").alias(f"mean_{name}") for name in sides))
    every = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, columns))).alias("feature"))
    return every.join(shifted, "feature", "left")

"""Global numbering, prefix sums, top-k, partition counts, quantiles, profiles, histograms."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tablecraft.operators.ordering import global_row_number, partition_row_counts, prefix_sum, top_k
from tablecraft.operators.stats import equal_width_bins, exact_quantiles, pair_density, profile


def test_global_row_number_is_consecutive_and_ordered(spark):
    df = spark.range(0, 3000).select(((F.col("id") * 7919) % 1000).alias("v"), "id").repartition(5)
    out = global_row_number(df, [F.col("v"), F.col("id")], "rn").orderBy("rn").collect()
    assert [r["rn"] for r in out] == list(range(1, 3001))
    keys = [(r["v"], r["id"]) for r in out]
    assert keys == sorted(keys)


def test_prefix_sum_matches_cumsum(spark):
    values = [(i, float(i % 13)) for i in range(500)]
    df = spark.createDataFrame(values, "k bigint, x double").repartition(4)
    out = {r["k"]: r["c"] for r in prefix_sum(df, "k", "x", "c").collect()}
    expected = np.cumsum([x for _, x in values])
    assert all(abs(out[k] - expected[k]) < 1e-9 for k in out)


def test_top_k_avoids_a_full_sort(spark):
    df = spark.range(0, 100).select("id")
    result = top_k(df, 3, [F.col("id").desc()])
    assert [r["id"] for r in result.collect()] == [99, 98, 97]
    assert "TakeOrderedAndProject" in result._jdf.queryExecution().executedPlan().toString()


def test_partition_row_counts_include_empty_partitions(spark):
    df = spark.createDataFrame([(1,)] * 10 + [(2,)] * 3, "k int")
    out = partition_row_counts(df, 16, by=["k"]).collect()
    assert len(out) == 16
    assert sum(r["row_count"] for r in out) == 13
    assert sorted(r["row_count"] for r in out if r["row_count"]) == [3, 10]


def lower_quantile(values, p):
    v = sorted(values)
    k = max(1, math.ceil(p * len(v)))
    return v[k - 1]


def test_exact_quantiles_take_observed_values(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4]], "x double")
    row = exact_quantiles(df, "x", {"median": 0.5}).first()
    assert row["median"] == 2.0 and row["n"] == 4
    rng = np.random.default_rng(3)
    data = [(int(g), float(v)) for g, v in zip(rng.integers(0, 3, 700), rng.integers(0, 90, 700))] + [(5, None)]
    groups = spark.createDataFrame(data, "g int, x double")
    probs = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
    got = {r["g"]: r for r in exact_quantiles(groups, "x", probs, by=["g"]).collect()}
    for g in (0, 1, 2):
        vals = [x for gg, x in data if gg == g]
        for name, p in probs.items():
            assert got[g][name] == lower_quantile(vals, p)
    whole = exact_quantiles(groups, "x", probs).first()
    vals = [x for _, x in data if x is not None]
    assert whole["q2"] == lower_quantile(vals, 0.5) and whole["n"] == len(vals)


def test_profile_handles_single_values_and_empty_columns(spark):
    df = spark.createDataFrame([(1.0, None, 5), (3.0, None, None)], "a double, b double, c int")
    out = {r["column_name"]: r for r in profile(df, ["a", "b", "c"]).collect()}
    assert out["a"]["count"] == 2 and out["a"]["mean"] == 2.0 and abs(out["a"]["stddev"] - math.sqrt(2)) < 1e-12
    assert out["b"]["count"] == 0 and out["b"]["nulls"] == 2 and out["b"]["mean"] is None
    assert out["c"]["count"] == 1 and out["c"]["stddev"] is None


def test_histogram_puts_the_maximum_in_the_last_bin(spark):
    df = spark.createDataFrame([(float(x),) for x in [0, 1, 2, 10, 10]], "x double")
    out = equal_width_bins(df, "x", 5).orderBy("bin").collect()
    assert [r["count"] for r in out] == [2, 1, 0, 0, 2]
    assert out[0]["lower"] == 0.0 and out[-1]["upper"] == 10.0
    same = equal_width_bins(spark.createDataFrame([(3.0,), (3.0,)], "x double"), "x", 4).collect()
    assert sorted((r["bin"], r["count"]) for r in same) == [(0, 2), (1, 0), (2, 0), (3, 0)]


def test_pair_density_counts_sum_to_rows(spark):
    df = spark.range(0, 50).select((F.col("id") % 7).cast("double").alias("a"), (F.col("id") % 5).cast("double").alias("b"))
    out = pair_density(df, ["a", "b"], 3).collect()
    for pair in (("a", "b"), ("b", "a")):
        assert sum(r["count"] for r in out if (r["col_a"], r["col_b"]) == pair) == 50


def test_grouped_prefix_sum_with_a_hot_group(spark):
    # One group holds most rows, so it spans several range partitions.
    values = [("hot", i, 1.0) for i in range(900)] + [("cold", i, 2.0) for i in range(50)] + [(None, i, 3.0) for i in range(5)]
    df = spark.createDataFrame(values, "g string, k bigint, x double").repartition(6)
    out = {(r["g"], r["k"]): r["c"] for r in prefix_sum(df, "k", "x", "c", by=["g"]).collect()}
    assert out[("hot", 899)] == 900.0 and out[("hot", 0)] == 1.0
    assert out[("cold", 49)] == 100.0 and out[(None, 4)] == 15.0
    assert len(out) == 955

"""Table maintenance, comparisons, guarded appends and scan pruning."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tablecraft.operators import maintenance
from tablecraft.operators.maintenance import compact, file_stats, file_value_ranges, with_depth_buckets, zorder
from tablecraft.operators.reconcile import diff_with_tolerance, table_diff
from tablecraft.plans.retail import read_invoice_lines, stock_code_lookup
from tablecraft.plans.sensors import bucket_device_events, events_on_day, write_events_by_date
from tablecraft.sources.files import write_partitioned


def _files_per_partition(path):
    out = {}
    for d in os.listdir(path):
        full = os.path.join(path, d)
        if os.path.isdir(full):
            out[d] = len([f for f in os.listdir(full) if f.endswith(".parquet")])
    return out


@pytest.fixture(scope="module")
def small_file_table(spark, sf_mid):
    path = tempfile.mkdtemp(prefix="lines-") + "/table"
    write_partitioned(read_invoice_lines(spark, sf_mid), path, ["country"], max_records_per_file=500)
    return path


def test_file_stats_partitions_sum_to_total_and_missing_path_fails(spark, small_file_table):
    stats = {r["partition"]: r for r in file_stats(spark, small_file_table).collect()}
    total = stats.pop(None)
    assert total["file_count"] == sum(r["file_count"] for r in stats.values())
    assert total["total_bytes"] == sum(r["total_bytes"] for r in stats.values())
    on_disk = _files_per_partition(small_file_table)
    assert {k: r["file_count"] for k, r in stats.items()} == on_disk
    with pytest.raises(AnalysisException):
        file_stats(spark, small_file_table + "_missing").collect()


def test_compaction_keeps_rows_and_cuts_files(spark, small_file_table):
    target = tempfile.mkdtemp(prefix="compacted-") + "/table"
    compact(spark, small_file_table, target, ["country"])
    before, after = _files_per_partition(small_file_table), _files_per_partition(target)
    assert set(before) == set(after)
    assert all(after[p] <= before[p] for p in before) and any(after[p] < before[p] for p in before)
    old, new = spark.read.parquet(small_file_table), spark.read.parquet(target)
    assert table_diff(old, new.select(*old.columns)).isEmpty()


def test_compaction_splits_a_partition_over_the_size_limit(spark, small_file_table):
    target = tempfile.mkdtemp(prefix="compacted-") + "/table"
    compact(spark, small_file_table, target, ["country"], target_file_bytes=20_000)
    biggest = max(_files_per_partition(target).values())
    assert biggest > 1


def test_compaction_spreads_rows_that_would_fill_a_task(spark, small_file_table, monkeypatch):
    monkeypatch.setattr(maintenance, "TASK_BYTES", 1 << 20)
    target = tempfile.mkdtemp(prefix="compacted-") + "/table"
    compact(spark, small_file_table, target, ["country"])
    before, after = _files_per_partition(small_file_table), _files_per_partition(target)
    assert max(after.values()) > 1
    assert all(after[p] <= before[p] for p in before) and any(after[p] < before[p] for p in before)


def test_depth_buckets_follow_the_order_of_values(spark):
    rows = [(None if i % 50 == 0 else f"{i * 7919 % 5000:04d}é", i * 31 % 5000) for i in range(5000)]
    table = spark.createDataFrame(rows, "code string, customer int")
    placed = with_depth_buckets(table, ["code", "customer"], 16).collect()
    for key in ("code", "customer"):
        by_value = sorted((r[key], r[f"__b_{key}"]) for r in placed if r[key] is not None)
        buckets = [bucket for _, bucket in by_value]
        assert buckets == sorted(buckets) and set(buckets) == set(range(16))
        assert max(Counter(buckets).values()) < 450
    assert {r["__b_code"] for r in placed if r["code"] is None} == {0}


def test_zorder_rejects_partition_keys_and_keeps_lookups(spark, small_file_table, sf_mid):
    with pytest.raises(ValueError, match="partition columns"):
        zorder(spark, small_file_table, tempfile.mkdtemp() + "/t", ["country"], ["country", "stock_code"])
    single = tempfile.mkdtemp(prefix="z1-") + "/table"
    zorder(spark, small_file_table, single, ["country"], ["stock_code"], target_file_bytes=30_000)
    ranges = file_value_ranges(spark, single, "stock_code").withColumn(
        "country", F.regexp_extract("__file", "country=([^/]*)/", 1)
    )
    per_country = {}
    for r in ranges.collect():
        per_country.setdefault(r["country"], []).append((r["lo"], r["hi"]))
    for spans in per_country.values():
        spans = sorted((lo or "", hi or "") for lo, hi in spans)
        assert all(spans[i][1] <= spans[i + 1][0] for i in range(len(spans) - 1))
    multi = tempfile.mkdtemp(prefix="z2-") + "/table"
    zorder(spark, small_file_table, multi, ["country"], ["stock_code", "customer_id"])
    old = spark.read.parquet(small_file_table)
    assert table_diff(old, spark.read.parquet(multi).select(*old.columns)).isEmpty()
    lookup = stock_code_lookup(spark, sf_mid)
    clustered = spark.read.parquet(multi)
    again = clustered.where(F.col("stock_code").contains("22837")).where(
        F.trim("stock_code").rlike("^[+-]?[0-9]+$") & (F.trim("stock_code").cast("bigint") == 22837)
    )
    assert Counter(map(tuple, lookup.collect())) == Counter(map(tuple, again.select(*lookup.columns).collect()))


def test_tolerance_diff_matches_columns_by_name_and_reports_one_sided_keys(spark):
    left = spark.createDataFrame([(1, 1.0, 10.0), (2, None, 5.0), (3, 2.0, 2.0)], "id bigint, a double, b double")
    right = spark.createDataFrame([(10.005, 1.1, 1), (5.0, None, 2), (7.0, 7.0, 4)], "b double, a double, id bigint")
    out = {(r["id"], r["column_name"]): (r["left_value"], r["right_value"]) for r in diff_with_tolerance(left, right, "id").collect()}
    assert out == {
        (1, "a"): (1.0, 1.1),
        (3, "a"): (2.0, None),
        (3, "b"): (2.0, None),
        (4, "a"): (None, 7.0),
        (4, "b"): (None, 7.0),
    }


def test_one_day_count_reads_only_that_days_partition(spark):
    events = spark.createDataFrame(
        [(i, 1714521600 + i * 3600) for i in range(100)], "reading_id bigint, time bigint"
    )
    path = tempfile.mkdtemp(prefix="events-") + "/t"
    write_events_by_date(bucket_device_events(events), path)
    day = dt.date(2024, 5, 2)
    result = events_on_day(spark, path, day)
    assert sum(r["events"] for r in result.collect()) == 24
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan and "2024-05-02" in plan


def test_point_lookup_pushes_a_filter_into_the_scan(spark, sf_mid):
    plan = stock_code_lookup(spark, sf_mid)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(stock_code), StringContains(stock_code,22837)]" in plan


def test_zorder_lookup_touches_fewer_files(spark, small_file_table):
    from tablecraft.operators.maintenance import files_touched

    clustered = tempfile.mkdtemp(prefix="z3-") + "/table"
    zorder(spark, small_file_table, clustered, ["country"], ["stock_code", "customer_id"], target_file_bytes=20_000)
    codes = [r["stock_code"] for r in spark.read.parquet(small_file_table).groupBy("stock_code").count().orderBy(
        F.col("count").desc(), "stock_code").limit(5).collect()]

    def share(path, code):
        touched = files_touched(spark, path, F.col("stock_code") == F.lit(code)).collect()
        return sum(r["matches"] or 0 for r in touched) / len(touched)

    before = sum(share(small_file_table, c) for c in codes)
    after = sum(share(clustered, c) for c in codes)
    assert after < before


def test_hourly_counts_read_only_the_requested_days(spark):
    from tablecraft.plans.sensors import events_by_hour

    events = spark.createDataFrame([(i, 1714521600 + i * 1800) for i in range(200)], "reading_id bigint, time bigint")
    path = tempfile.mkdtemp(prefix="events-") + "/t"
    write_events_by_date(bucket_device_events(events), path)
    result = events_by_hour(spark, path, dt.date(2024, 5, 2), dt.date(2024, 5, 3))
    assert sum(r["events"] for r in result.collect()) == 96
    assert {r["hour"] for r in result.collect()} == set(range(24))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan and "2024-05-03" in plan

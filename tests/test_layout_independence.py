"""Results must not depend on how many partitions the shuffles use."""

from __future__ import annotations

from collections import Counter

import pytest

from tablecraft.plans import bikes, edits, listings, people, retail, sensors, tables

JOBS = [
    retail.customer_top_totals,
    tables.global_row_number,
    people.people_dedup_normalized,
    edits.edits_dedup_deliveries,
    sensors.sensor_readings_dedup,
    listings.listings_price_quantiles,
    bikes.bike_split_train_test,
]


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_for_any_shuffle_partition_count(spark, sf_small, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = _bag(job(spark, sf_small))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = _bag(job(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many

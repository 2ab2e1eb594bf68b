"""Made-up columns, the register's synthetic twin, and pairing by position."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablecraft.functions.synthetic import US_STATES, badge_code, delivered_again, pronounceable
from tablecraft.operators.joins import join_positional
from tablecraft.plans.people import people_synthetic_twin, people_twin_deliveries, read_people


def test_values_do_not_depend_on_layout(spark):
    def made(partitions):
        numbers = spark.range(500).repartition(partitions)
        return sorted(numbers.select("id", badge_code("id", "b", 7, 9, 20), pronounceable("id", "w", 7, 21)).collect())

    assert made(1) == made(7)


def test_sizes_beyond_one_digest_are_refused():
    with pytest.raises(ValueError, match="words"):
        pronounceable("id", "w", 7, 22)
    with pytest.raises(ValueError, match="characters"):
        badge_code("id", "b", 7, 9, 33)


def test_twin_keeps_attributes_and_makes_up_identities(spark, sf_mid):
    people = read_people(spark, sf_mid)
    band = (F.round(F.col("salary") / 1000) * 1000).cast("bigint")
    real = Counter(map(tuple, people.select("gender", F.substring("birthDate", 1, 4).cast("int"), band).collect()))
    rows = people_synthetic_twin(spark, sf_mid).collect()
    assert Counter((r.gender, r.birth_year, r.salary_band) for r in rows) == real
    assert sorted(r.employee_id for r in rows) == list(range(1, len(rows) + 1))
    assert all(re.fullmatch("[A-Za-z0-9]{9,20}", r.employee_code) for r in rows)
    assert all(re.fullmatch("[A-Z][a-z]{5} [A-Z][a-z]{5}", r.full_name) for r in rows)
    assert all(r.state in US_STATES and 0 <= r.zero_to_100 <= 100 and 0 <= r.prob < 1 and len(r.tags) == 3 for r in rows)
    assert all(100 <= float(re.sub("[$,]", "", r.bonus)) <= 5000 and "2010-01-01" <= r.hired_on < "2024-01-01" for r in rows)
    assert abs(sum(r.motto is None for r in rows) / len(rows) - 0.2) < 0.05
    assert abs(sum(r.is_ok for r in rows) / len(rows) - 0.8) < 0.05


def test_repeated_deliveries(spark, sf_small):
    n = delivered_again(spark.range(2000), "id", 3, 0.2).groupBy("id").count().groupBy("count").count().collect()
    assert {r[0] for r in n} == {1, 2} and 300 < dict(map(tuple, n))[2] < 500
    feed, twin = people_twin_deliveries(spark, sf_small), people_synthetic_twin(spark, sf_small)
    assert feed.distinct().count() == twin.count()


def test_positional_join(spark):
    left = spark.createDataFrame([(30,), (10,), (20,)], "a int")
    right = spark.createDataFrame([("z",), ("x",), ("y",), ("w",)], "b string")
    out = sorted((r["position"], r["a"], r["b"]) for r in join_positional(left, right, [F.col("a")], [F.col("b")]).collect())
    assert out == [(1, 10, "w"), (2, 20, "x"), (3, 30, "y")]

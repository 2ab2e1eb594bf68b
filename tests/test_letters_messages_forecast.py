"""Survey letters, replayed messages, the hire forecast with the drift of its inputs, and cached product classes."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from oracle import assert_same_bag
from pyspark.sql import functions as F

from tablecraft.operators.jsonparse import json_object
from tablecraft.plans import bikes, people, purchases, sensors


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_one_letter_per_person_in_a_managed_table(spark, request, folder):
    data = request.getfixturevalue(folder)
    letters = people.people_survey_letters(spark, data)
    rows, register = letters.collect(), people.people_dedup_canonical(spark, data).collect()
    assert letters.columns == [*people.COLUMNS, "addressee", "access_code"]
    assert Counter(tuple(r)[:7] for r in rows) == Counter(map(tuple, register))
    assert len({r.access_code for r in rows}) == len(rows) and all(re.fullmatch("[A-Za-z0-9]{12}", r.access_code) for r in rows)
    assert all(r.addressee == " ".join(n.strip(" ") for n in (r.firstName, r.middleName, r.lastName) if n and n.strip(" ")) for r in rows)
    assert {t.tableType for t in spark.catalog.listTables("surveys") if t.name.startswith("letters_")} == {"MANAGED"}


def test_addressee_leaves_out_missing_names(spark):
    names = [(" Ann ", None, "Lee"), ("", "  ", None), (None, None, "O Neil")]
    letters = people.survey_letters(spark.createDataFrame(names, "firstName string, middleName string, lastName string"))
    assert sorted(r.addressee for r in letters.collect()) == ["", "Ann Lee", "O Neil"]


def test_codes_are_new_each_time_and_use_all_characters_alike(spark):
    codes, others = ({r.access_code for r in people.access_codes(spark, 20_000).collect()} for _ in range(2))
    assert len(codes) >= 20_000 and not codes & others
    seen = Counter("".join(codes))
    assert set(seen) == set(people.CODE_CHARACTERS) and all(abs(n - 12 * len(codes) / 62) < 3 * math.sqrt(len(codes)) for n in seen.values())


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_messages_read_back_as_the_readings(spark, request, folder):
    data = request.getfixturevalue(folder)
    readings = sensors.read_sensor_readings(spark, data)
    messages = sensors.sensor_readings_messages(spark, data, readings_per_file=300)
    back = messages.select(F.from_json("body", readings.schema, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}).alias("r")).select("r.*")
    assert messages.columns == ["body"] and back.exceptAll(readings).isEmpty() and readings.exceptAll(back).isEmpty()


def test_messages_keep_odd_values(spark):
    rows = spark.createDataFrame([(2**63 - 1, float("nan"), 'a"\\\n é', None), (-(2**63), float("-inf"), "", 5e-324)], "n long, x double, t string, y double")
    texts = [r[0] for r in rows.select(json_object(rows.columns)).collect()]
    assert texts[0].startswith('{"n":9223372036854775807,"x":"NaN",') and '"y"' not in texts[0]
    assert texts[1].startswith('{"n":-9223372036854775808,"x":"-Infinity","t":"","y":4.9E-324')


def test_forecast_beats_the_mean_and_ignores_what_is_not_known_ahead(spark, data_root, tmp_path):
    data = f"{data_root}/sf0.1"
    rows = bikes.bike_hire_forecast(spark, data).collect()
    hours = bikes.read_bike_hours(spark, data)
    earlier = hours.where("dteday < '2022-12-01'")
    mean = earlier.agg(F.avg("cnt")).first()[0]
    assert len(rows) == hours.where("dteday >= '2022-12-01'").count() >= 200
    assert sum(abs(r.cnt - r.forecast) for r in rows) < 0.7 * sum(abs(r.cnt - mean) for r in rows)
    ahead = F.col("dteday") >= "2022-12-01"
    unknown = {c: F.when(ahead, F.lit(0)).otherwise(F.col(c)).cast(hours.schema[c].dataType) for c in ("temp", "atemp", "hum", "windspeed", "weathersit", "casual", "registered", "cnt")}
    changed = hours.withColumns(unknown).where(~ahead | (F.col("instant") % 2 == 0)).withColumn("station_id", F.when(ahead & (F.col("hr") == 3), F.lit(-5)).otherwise(F.col("station_id")))
    changed.write.parquet(f"{tmp_path}/bike_hours.parquet")
    before = {r.instant: r.forecast for r in rows}
    again = bikes.bike_hire_forecast(spark, str(tmp_path)).collect()
    assert all(r.forecast >= 0 for r in again) and all(math.isclose(r.forecast, before[r.instant], rel_tol=1e-6, abs_tol=1e-6) for r in again if r.station_id != -5)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_drift_matches_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same_bag(bikes.bike_input_drift(spark, data), data, bikes.INPUT_DRIFT_SQL, 9)


def test_forecast_and_drift_without_earlier_rows(spark, sf_small, tmp_path):
    bikes.read_bike_hours(spark, sf_small).where("yr = 1 AND dteday >= '2022-12-01'").write.parquet(f"{tmp_path}/bike_hours.parquet")
    assert {r.forecast for r in bikes.bike_hire_forecast(spark, str(tmp_path)).collect()} <= {0.0}
    drift = bikes.bike_input_drift(spark, str(tmp_path)).collect()
    assert len(drift) == 10 and all(r.drift is None and r.mean_before is None for r in drift)


def test_classes_replace_their_earlier_cache(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        classes = purchases.retail_product_classes(spark, folder, "classes_for_test")
        assert spark.catalog.isCached("classes_for_test")
        assert spark.table("classes_for_test").count() == classes.count() == purchases.read_invoice_lines(spark, folder).select("stock_code").dropna().distinct().count()

"""Column functions: text, currency, numbers, fingerprints, keyed draws, time conversions."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb
from pyspark.sql import functions as F

from tablecraft.functions.fingerprint import fingerprint, value_text
from tablecraft.functions.keyed import keyed_bucket, keyed_split, keyed_uniform, keyed_uniform_sql
from tablecraft.functions.text import first_initial, parse_currency, remove_chars, title_case, whole_number
from tablecraft.functions.timefmt import (
    date_from_epoch_seconds,
    epoch_seconds_floor,
    format_epoch_seconds,
    parse_invoice_date,
)


def one_col(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_title_case_starts_words_after_any_non_letter(spark):
    got = one_col(spark, ["o'neil-smith", "CAROL", "ann marie", "", None, "élodie ÅSA"], "s string", title_case("s"))
    assert got == ["O'Neil-Smith", "Carol", "Ann Marie", "", None, "Élodie Åsa"]


def test_remove_chars_and_initial(spark):
    # The id numbers below are made up for the test.
    assert one_col(spark, ["123-45-6789", "123456789", None], "s string", remove_chars("s", "-")) == [
        "123456789",
        "123456789",
        None,
    ]
    assert one_col(spark, ["Zoe", "", None], "s string", first_initial("s")) == ["Z", "", None]


def test_parse_currency(spark):
    got = one_col(spark, ["$1,234.50", "$0.40", "", None, "$abc", "$0.00", "$123,456,789.00"], "s string", parse_currency("s"))
    assert got == [decimal.Decimal("1234.50"), decimal.Decimal("0.40"), None, None, None, decimal.Decimal("0.00"), None]


def test_whole_number_reads_digits_only(spark):
    got = one_col(spark, ["22837", "022837", " 22837 ", "85123A", "POST", None, "-5", "1.0"], "s string", whole_number("s"))
    assert got == [22837, 22837, 22837, None, None, None, -5, None]


def test_fingerprint_golden_values_and_null_text(spark):
    got = one_col(spark, ["8", "100000", None], "s string", fingerprint(value_text("s")))
    assert got[:2] == [1276280174, 972882115]
    assert got[2] == one_col(spark, ["null"], "s string", fingerprint("s"))[0]


def test_keyed_uniform_ignores_layout_and_matches_duckdb(spark):
    df = spark.range(0, 2000).withColumn("u", keyed_uniform("id", 42))
    a = {r["id"]: r["u"] for r in df.collect()}
    b = {r["id"]: r["u"] for r in df.repartition(7).collect()}
    assert a == b
    assert all(0.0 <= u < 1.0 for u in a.values())
    duck = dict(duckdb.sql(f"SELECT range AS id, {keyed_uniform_sql('range', 42)} FROM range(2000)").fetchall())
    assert all(abs(duck[k] - a[k]) < 1e-15 for k in a)
    share = sum(u < 0.7 for u in a.values()) / len(a)
    assert abs(share - 0.7) < 0.05


def test_split_and_buckets(spark):
    df = spark.range(0, 1000).select(keyed_split("id", 1, 0.8).alias("s"), keyed_bucket("id", 1, 100).alias("b"))
    rows = df.collect()
    assert {r["s"] for r in rows} == {"train", "test"}
    assert all(0 <= r["b"] < 100 for r in rows)


def test_time_conversions_are_utc(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 5, 2, 23, 59, 59, 900000),)], "t timestamp_ntz")
    r = df.select(
        epoch_seconds_floor("t").alias("s"),
        date_from_epoch_seconds(epoch_seconds_floor("t")).alias("d"),
        format_epoch_seconds(epoch_seconds_floor("t"), "yyyy-MM-dd HH:mm:ss").alias("f"),
    ).first()
    assert r["s"] == int(dt.datetime(2024, 5, 2, 23, 59, 59, tzinfo=dt.timezone.utc).timestamp())
    assert r["d"] == dt.date(2024, 5, 2)
    assert r["f"] == "2024-05-02 23:59:59"


def test_invoice_dates(spark):
    got = one_col(spark, ["12/1/2022 8:26", "11/30/2023 23:59", "not a date"], "s string", parse_invoice_date("s"))
    assert got == [dt.datetime(2022, 12, 1, 8, 26), dt.datetime(2023, 11, 30, 23, 59), None]


def test_functions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("o'neil",)], "s string").select(title_case("s"), parse_currency(F.lit("$1.00")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_row_and_vectorized_initials_agree_from_sql(spark):
    from tablecraft.plans.listings import register_initial_functions

    register_initial_functions(spark)
    # Names made up for the test, including an empty one and a null.
    spark.createDataFrame([("Zoe",), ("",), (None,), ("Émile",)], "n string").createOrReplaceTempView("names_for_test")
    rows = spark.sql("SELECT n, first_initial(n) AS v, first_initial_row(n) AS r FROM names_for_test").collect()
    assert all(r["v"] == r["r"] for r in rows)
    assert {r["n"]: r["v"] for r in rows} == {"Zoe": "Z", "": "", None: None, "Émile": "É"}

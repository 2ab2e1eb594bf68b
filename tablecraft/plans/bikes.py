"""Bike-hire demand jobs: layout-independent split, mean baseline, linear model, stream scoring."""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.keyed import keyed_split, keyed_uniform_sql
from tablecraft.models.evaluation import regression_metrics
from tablecraft.models.linear import assembled_regression
from tablecraft.operators.stats import distribution_shift
from tablecraft.streaming.filestream import batch_rows, file_stream, read_stream_output, run_to_table
from tablecraft.workspace import run_folder, table_path

SEED = 42
KEY = "instant"
LABEL = "cnt"
# Every column except the key, station, date text, the label and its parts, holiday and weekday.
FEATURES = ["season", "yr", "mnth", "hr", "workingday", "weathersit", "temp", "atemp", "hum", "windspeed"]


def read_bike_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "bike_hours"))


def with_split(hours: DataFrame) -> DataFrame:
    """70/30 split from a keyed draw on ``instant``: the same on any cluster layout."""
    return hours.withColumn("split", keyed_split(KEY, SEED, 0.7))


def bike_split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bike-hire hour tagged ``train`` or ``test``."""
    return with_split(read_bike_hours(spark, data_dir)).select(KEY, "split")


def mean_baseline(split: DataFrame) -> DataFrame:
    """Every test row predicted by the training mean (one number, as a scalar subquery)."""
    mean = split.where(F.col("split") == "train").agg(F.avg(F.col(LABEL).cast("double"))).scalar()
    return split.where(F.col("split") == "test").withColumn("prediction", mean)


def bike_baseline_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training-mean prediction for every test hour."""
    return mean_baseline(with_split(read_bike_hours(spark, data_dir))).select(KEY, LABEL, "prediction")


def fit_linear(train: DataFrame) -> PipelineModel:
    return assembled_regression(FEATURES, LABEL).fit(train)


def bike_eval_against_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test MSE, RMSE, MAE and R squared of the mean baseline and of a linear model."""
    split = with_split(read_bike_hours(spark, data_dir))
    baseline = regression_metrics(mean_baseline(split), LABEL).select(F.lit("baseline").alias("model"), "*")
    model = fit_linear(split.where(F.col("split") == "train"))
    linear = regression_metrics(model.transform(split.where(F.col("split") == "test")), LABEL).select(
        F.lit("linear").alias("model"), "*"
    )
    return baseline.unionByName(linear)


def bike_demand_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals per hour of day and working-day flag: hours observed, total and mean rentals."""
    return (
        read_bike_hours(spark, data_dir)
        .groupBy("hr", "workingday")
        .agg(F.count(F.lit(1)).alias("hours"), F.sum("cnt").cast("bigint").alias("total_cnt"))
        .withColumn("mean_cnt", F.col("total_cnt") / F.col("hours"))
    )


def bike_stream_score(spark: SparkSession, data_dir: str, rows_per_batch: int | None = None) -> DataFrame:
    """Score bike-hire hours arriving as a stream with the saved linear model, across a restart.

    The model is loaded once and applied to every micro-batch; the scored
    rows land in a named result table with a checkpoint, so the second run
    continues where the first stopped. Without ``rows_per_batch`` a
    micro-batch holds 500 hours, and more in a long table (see ``batch_rows``).
    """
    root = run_folder(spark, "bike_stream")
    hours = read_bike_hours(spark, data_dir)
    fit_linear(with_split(hours).where(F.col("split") == "train")).save(f"{root}/model")
    model = PipelineModel.load(f"{root}/model")
    cut = hours.agg((F.min(KEY) + F.max(KEY)) / 2).first()[0] or 0
    rows = hours.count()
    size = rows_per_batch or batch_rows(rows, least=500)
    # Each half comes in as few files as its batches need: a file is a micro-batch, however few rows it holds.
    n = max(1, min(hours.rdd.getNumPartitions(), math.ceil(rows / 2 / size)))
    for i, part in enumerate([hours.where(F.col(KEY) <= cut), hours.where(F.col(KEY) > cut)]):
        part.repartitionByRange(n, KEY).sortWithinPartitions(KEY).write.mode("append").option(
            "maxRecordsPerFile", size
        ).parquet(f"{root}/incoming")
        stream = file_stream(spark, f"{root}/incoming", "parquet", hours.schema, max_files_per_trigger=1)
        run_to_table(
            stream,
            f"{root}/scored",
            f"{root}/checkpoint",
            query_name="bike_scored",
            table_name="bike_scored",
            transform=lambda s: model.transform(s).select(KEY, LABEL, "prediction"),
        )
    return read_stream_output(spark, f"{root}/scored")


def bike_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the rental model's features and its label moved from 2021 to 2022, to decide whether to train it again."""
    hours = read_bike_hours(spark, data_dir).where("yr IN (0, 1)")
    return distribution_shift(hours, [*(c for c in FEATURES if c != "yr"), LABEL], F.col("yr") == 1)


#: What is known of an hour weeks ahead, each value with a weight of its own; hours of work days and of free days differ.
CALENDAR = {"slot": "hr + 24 * workingday", "month": "mnth", "day": "weekday", "quarter": "season", "free": "holiday", "year": "yr"}


def fit_hire_forecast(hours: DataFrame, path: str) -> None:
    """Learn hourly hires from the calendar and each station's usual level; saved under ``path`` for :func:`forecast_hires`.

    The level is a table of its own, so the model's size does not depend on the number of stations.
    """
    hires = F.log1p(F.greatest(F.col(LABEL), F.lit(0)).cast("double"))
    mean = hours.agg(F.avg(hires)).scalar()
    hours.groupBy("station_id").agg((F.avg(hires) - mean).alias("level")).write.parquet(f"{path}/stations")
    slots = ", ".join(f"CAST(greatest({value}, 0) AS DOUBLE) AS {name}" for name, value in CALENDAR.items())
    stages = [
        SQLTransformer(statement=f"SELECT *, {slots} FROM __THIS__"),
        OneHotEncoder(inputCols=list(CALENDAR), outputCols=[f"{name}_is" for name in CALENDAR], handleInvalid="keep"),
        VectorAssembler(inputCols=["level", *(f"{name}_is" for name in CALENDAR)], outputCol="features"),
        LinearRegression(labelCol="hires", regParam=0.001, solver="normal"),
    ]
    Pipeline(stages=stages).fit(_with_level(hours, path).withColumn("hires", hires)).write().save(f"{path}/model")


def _with_level(hours: DataFrame, path: str) -> DataFrame:
    stations = hours.sparkSession.read.parquet(f"{path}/stations")
    return hours.join(stations, "station_id", "left").withColumn("level", F.coalesce("level", F.lit(0.0)))


def forecast_hires(hours: DataFrame, path: str) -> DataFrame:
    """``hours`` with ``forecast`` from the model under ``path``; a station it does not know is taken as an average one."""
    known = hours.select(KEY, "station_id", LABEL, "season", "yr", "mnth", "hr", "holiday", "weekday", "workingday")
    scored = PipelineModel.load(f"{path}/model").transform(_with_level(known, path))
    return scored.select(KEY, "station_id", LABEL, F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("forecast"))


def bike_hire_forecast(spark: SparkSession, data_dir: str, cutoff: _dt.date = _dt.date(2022, 12, 1)) -> DataFrame:
    """Hourly hires from ``cutoff`` on, forecast from earlier hours and the calendar alone; without earlier hours, 0."""
    hours = read_bike_hours(spark, data_dir)
    day = F.try_to_timestamp("dteday", F.lit("yyyy-M-d")).cast("date")
    earlier, ahead = hours.where(day < F.lit(cutoff)), hours.where(day >= F.lit(cutoff))
    if earlier.isEmpty():
        return ahead.select(KEY, "station_id", LABEL, F.lit(0.0).alias("forecast"))
    path = run_folder(spark, "hire_forecast")
    fit_hire_forecast(earlier, path)
    return forecast_hires(ahead, path)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_SPLIT = keyed_uniform_sql("instant", SEED)

SPLIT_SQL = f"SELECT instant, CASE WHEN {_SPLIT} < 0.7 THEN 'train' ELSE 'test' END AS split FROM bike_hours"

BASELINE_SQL = f"""
WITH s AS (SELECT *, {_SPLIT} < 0.7 AS is_train FROM bike_hours)
SELECT instant, cnt, (SELECT avg(cnt::DOUBLE) FROM s WHERE is_train) AS prediction FROM s WHERE NOT is_train
"""

DEMAND_BY_HOUR_SQL = """
SELECT hr, workingday, count(*)::BIGINT AS hours, sum(cnt)::BIGINT AS total_cnt, sum(cnt)::DOUBLE / count(*) AS mean_cnt
FROM bike_hours GROUP BY 1, 2
"""

_DRIFTING = ["season", "mnth", "hr", "workingday", "weathersit", "temp", "atemp", "hum", "windspeed", "cnt"]

INPUT_DRIFT_SQL = f"""
WITH long AS (UNPIVOT (SELECT yr, {", ".join(f"{c}::DOUBLE AS {c}" for c in _DRIFTING)} FROM bike_hours WHERE yr IN (0, 1)) ON {", ".join(_DRIFTING)} INTO NAME feature VALUE v),
steps AS (
  SELECT feature, v, count(*) FILTER (yr = 0) AS a, count(*) FILTER (yr = 1) AS b FROM long GROUP BY ALL),
shares AS (
  SELECT feature, sum(a) OVER up / nullif(sum(a) OVER every_value, 0) AS before, sum(b) OVER up / nullif(sum(b) OVER every_value, 0) AS after
  FROM steps WINDOW up AS (PARTITION BY feature ORDER BY v), every_value AS (PARTITION BY feature))
SELECT feature, max(abs(before - after)) AS drift,
       (SELECT avg(v) FROM long l WHERE l.feature = s.feature AND yr = 0) AS mean_before,
       (SELECT avg(v) FROM long l WHERE l.feature = s.feature AND yr = 1) AS mean_after
FROM shares s GROUP BY feature
"""

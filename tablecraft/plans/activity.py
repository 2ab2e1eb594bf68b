"""What phone owners are doing: a live activity timeline, and recognition from accelerometer readings."""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions.keyed import keyed_split
from tablecraft.plans.sensors import read_sensor_readings
from tablecraft.streaming.filestream import file_stream
from tablecraft.workspace import run_folder

# ---------------------------------------------------------------------------
# The timeline: bouts of one activity per device, kept up to date by a stream.

READINGS = "reading_id bigint, device string, recorded_at timestamp_ntz, activity string, day date, attempt string"
PIECES = "device string, day date, piece_no bigint, activity string, piece_start timestamp_ntz, piece_end timestamp_ntz, readings bigint, batch bigint, attempt string"
COMMITS = "batch bigint, attempt string"


def pieces_of_days(readings: DataFrame) -> DataFrame:
    """Runs of one activity within each device's day, numbered in order; re-sent readings count once.

    A device's day is the largest group that one task sorts, which the rate of
    its sensor bounds.
    """
    in_order = Window.partitionBy("device", "day").orderBy("recorded_at", "reading_id")
    opens = F.coalesce(F.lag("activity").over(in_order) != F.col("activity"), F.lit(True)).cast("bigint")
    numbered = readings.dropDuplicates(["reading_id"]).withColumn("opens", opens).withColumn("piece_no", F.sum("opens").over(in_order))
    return numbered.groupBy("device", "day", "piece_no").agg(
        F.first("activity").alias("activity"), F.min("recorded_at").alias("piece_start"), F.max("recorded_at").alias("piece_end"), F.count(F.lit(1)).alias("readings")
    )


def _committed(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """Stored rows of finished batches; files of a batch that died are never read."""
    commits = spark.read.schema(COMMITS).parquet(f"{folder}/commits").select("attempt").distinct()
    return spark.read.schema(schema).parquet(f"{folder}/{name}").join(commits, "attempt", "left_semi")


def update_timeline(batch: DataFrame, number: int, folder: str) -> None:
    """Store a batch of readings and lay out again the days of the devices that it touches.

    The batch counts once its number is in the list of commits, which is
    written last. A batch that comes again after a restart is then skipped.
    """
    spark = batch.sparkSession
    if not spark.read.schema(COMMITS).parquet(f"{folder}/commits").where(F.col("batch") == number).isEmpty():
        return
    attempt = f"{number}-{uuid.uuid4().hex}"
    usable = batch.where("gt IS NOT NULL AND device IS NOT NULL AND recorded_at IS NOT NULL")
    new = usable.select("reading_id", "device", "recorded_at", F.col("gt").alias("activity"), F.to_date("recorded_at").alias("day"), F.lit(attempt).alias("attempt"))
    new.write.mode("append").partitionBy("day", "attempt").parquet(f"{folder}/readings")
    arrived = spark.read.schema(READINGS).parquet(f"{folder}/readings").where(F.col("attempt") == attempt)
    touched = arrived.select("device", "day").distinct()
    # Days are partition folders, so only those that the batch touches are read.
    days = [row.day for row in touched.select("day").distinct().collect()]
    earlier = _committed(spark, folder, "readings", READINGS).where(F.col("day").isin(days)).join(touched, ["device", "day"], "left_semi")
    pieces = pieces_of_days(earlier.select("reading_id", "device", "recorded_at", "activity", "day").union(arrived.select("reading_id", "device", "recorded_at", "activity", "day")))
    pieces.withColumn("batch", F.lit(number).cast("bigint")).withColumn("attempt", F.lit(attempt)).write.mode("append").partitionBy("attempt").parquet(f"{folder}/pieces")
    spark.createDataFrame([(number, attempt)], COMMITS).coalesce(1).write.mode("append").parquet(f"{folder}/commits")


def keep_timeline(readings: DataFrame, folder: str) -> None:
    """Bring the timeline in ``folder`` up to date with a stream of readings; run it again to go on where it stopped."""
    spark = readings.sparkSession
    # Empty tables, so that the timeline can be read before the first batch.
    for name, schema in (("readings", READINGS), ("pieces", PIECES), ("commits", COMMITS)):
        spark.createDataFrame([], schema).write.mode("append").parquet(f"{folder}/{name}")
    query = (
        readings.writeStream.foreachBatch(lambda batch, number: update_timeline(batch, number, folder))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """All bouts as of the last finished batch, also while the stream runs.

    A bout that goes on over midnight is put together from its pieces. Only
    one row per device and day is looked at in order; it says how many bouts
    came before that day and whether the day's first piece goes on with the last one.
    """
    stored = _committed(spark, folder, "pieces", PIECES).drop("attempt")
    latest = stored.groupBy("device", "day").agg(F.max("batch").alias("batch"))
    pieces = stored.join(latest, ["device", "day", "batch"], "left_semi")
    days = pieces.groupBy("device", "day").agg(F.count(F.lit(1)).alias("pieces"), F.min_by("activity", "piece_no").alias("first"), F.max_by("activity", "piece_no").alias("last"))
    in_order = Window.partitionBy("device").orderBy("day")
    goes_on = F.coalesce(F.lag("last").over(in_order) == F.col("first"), F.lit(False)).cast("bigint")
    days = days.withColumn("goes_on", goes_on).withColumn("until", F.sum(F.col("pieces") - F.col("goes_on")).over(in_order))
    placed = pieces.join(days.select("device", "day", (F.col("until") - F.col("pieces")).alias("before")), ["device", "day"])
    return placed.groupBy("device", (F.col("before") + F.col("piece_no")).alias("bout_no")).agg(
        F.first("activity").alias("activity"), F.min("piece_start").alias("bout_start"), F.max("piece_end").alias("bout_end"), F.sum("readings").alias("readings")
    )


def activity_bouts(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Every phone's activity timeline, kept by a stream that takes the readings as they arrived and is stopped half-way.

    The stored readings are laid out as files by arrival time; each run of the
    stream takes the files that are there.
    """
    root = run_folder(spark, "activity_bouts")
    readings = read_sensor_readings(spark, data_dir)
    cuts = readings.select(F.percentile_approx(F.unix_micros(F.col("arrived_at").cast("timestamp")), [i / batches for i in range(1, batches)])).first()[0] or []
    arrival = F.unix_micros(F.col("arrived_at").cast("timestamp"))
    wave = sum((F.coalesce(arrival > cut, F.lit(False)).cast("int") for cut in cuts), F.lit(0))
    for number in range(len(cuts) + 1):
        readings.where(wave == number).write.mode("append").parquet(f"{root}/incoming")
        keep_timeline(file_stream(spark, f"{root}/incoming", "parquet", readings.schema, max_files_per_trigger=None), f"{root}/timeline")
    return read_timeline(spark, f"{root}/timeline")


# ---------------------------------------------------------------------------
# Recognition of the activity from windows of readings.

AXES = ["x", "y", "z", "strength"]
WINDOW_FEATURES = [f"{axis}_{figure}" for axis in AXES for figure in ("mean", "spread", "least", "most")]


def activity_windows(readings: DataFrame, minutes: int = 10) -> DataFrame:
    """One row per device and window: its most frequent activity, and mean, spread and range of each axis and of the whole strength.

    Readings are first summed up per activity, in each task, so a device with
    very many readings costs a row per window and activity.
    """
    known = readings.dropDuplicates(["reading_id"]).dropna(subset=["device", "recorded_at", "gt", "x", "y", "z"])
    start = F.date_trunc("hour", "recorded_at") + F.make_dt_interval(mins=F.floor(F.minute("recorded_at") / minutes).cast("int") * minutes)
    rows = known.select("device", start.cast("timestamp_ntz").alias("window_start"), "gt", "x", "y", "z", F.sqrt(F.col("x") ** 2 + F.col("y") ** 2 + F.col("z") ** 2).alias("strength"))
    sums = [f(F.col(a)).alias(f"{a}_{name}") for a in AXES for name, f in (("sum", F.sum), ("squares", lambda c: F.sum(c * c)), ("least", F.min), ("most", F.max))]
    per_activity = rows.groupBy("device", "window_start", "gt").agg(F.count(F.lit(1)).alias("n"), *sums)
    n = F.sum("n")
    figures = []
    for a in AXES:
        mean = F.sum(f"{a}_sum") / n
        figures += [
            mean.alias(f"{a}_mean"),
            F.sqrt(F.greatest(F.sum(f"{a}_squares") / n - mean * mean, F.lit(0.0))).alias(f"{a}_spread"),
            F.min(f"{a}_least").alias(f"{a}_least"),
            F.max(f"{a}_most").alias(f"{a}_most"),
        ]
    return per_activity.groupBy("device", "window_start").agg(F.min_by("gt", F.struct(-F.col("n"), "gt")).alias("activity"), *figures)


def fit_recognition(windows: DataFrame, path: str) -> PipelineModel:
    """A random forest that tells the activity of a window, saved under ``path`` and loaded from there."""
    indexer = StringIndexer(inputCol="activity", outputCol="label", stringOrderType="alphabetAsc").fit(windows)
    stages = [
        indexer,
        VectorAssembler(inputCols=WINDOW_FEATURES, outputCol="features"),
        RandomForestClassifier(numTrees=40, maxDepth=8, seed=42, predictionCol="label_no"),
        IndexToString(inputCol="label_no", outputCol="prediction", labels=indexer.labels),
    ]
    model = Pipeline(stages=stages).fit(windows)
    # New windows need no activity; the label is only for training.
    PipelineModel(model.stages[1:]).write().save(path)
    return PipelineModel.load(path)


def activity_recognition_model(spark: SparkSession, data_dir: str, train_share: float = 0.8, seed: int = 42) -> DataFrame:
    """The activity of every test window and what a classifier, trained on the other windows, takes it for.

    The split hashes device and window start, so it does not depend on the
    layout of the rows. Without any training windows there is nothing to predict.
    """
    root = run_folder(spark, "activity_recognition")
    split = keyed_split(F.concat_ws("|", "device", "window_start"), seed, train_share)
    activity_windows(read_sensor_readings(spark, data_dir)).withColumn("split", split).write.parquet(f"{root}/windows")
    windows = spark.read.parquet(f"{root}/windows")
    train, test = (windows.where(F.col("split") == part).drop("split") for part in ("train", "test"))
    if train.isEmpty():
        return test.limit(0).select("device", "window_start", "activity", F.col("activity").alias("prediction"))
    return fit_recognition(train, f"{root}/model").transform(test).select("device", "window_start", "activity", "prediction")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

ACTIVITY_BOUTS_SQL = """
WITH once AS (SELECT device, recorded_at, reading_id, gt FROM sensor_readings WHERE gt IS NOT NULL QUALIFY row_number() OVER (PARTITION BY reading_id) = 1),
edges AS (SELECT *, (lag(gt) OVER w IS DISTINCT FROM gt)::INTEGER AS opens FROM once WINDOW w AS (PARTITION BY device ORDER BY recorded_at, reading_id)),
placed AS (SELECT *, sum(opens) OVER (PARTITION BY device ORDER BY recorded_at, reading_id) AS bout_no FROM edges)
SELECT device, bout_no::BIGINT AS bout_no, min(gt) AS activity, min(recorded_at) AS bout_start, max(recorded_at) AS bout_end, count(*)::BIGINT AS readings
FROM placed GROUP BY device, bout_no
"""

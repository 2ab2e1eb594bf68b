"""Phone-sensor jobs: de-duplication, date-partitioned device events, JSON stream ingest."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tablecraft.functions.keyed import keyed_bucket
from tablecraft.functions.timefmt import date_from_epoch_seconds
from tablecraft.operators.jsonparse import CORRUPT, json_object
from tablecraft.sources.files import register_external_table, write_partitioned
from tablecraft.sources.schemas import SENSOR_JSON
from tablecraft.streaming.filestream import file_stream, read_stream_output, run_side_by_side, run_to_table
from tablecraft.workspace import run_folder, table_path

READING_COLUMNS = [
    "reading_id",
    "recorded_at",
    "arrived_at",
    "device",
    "model",
    "user_code",
    "seq_index",
    "gt",
    "x",
    "y",
    "z",
]


def read_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "sensor_readings")).select(*READING_COLUMNS)


def sensor_readings_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading once: re-sent readings are exact copies sharing a reading_id.

    ``dropDuplicates`` on the id is planned as a partial and a final
    aggregate, so copies collapse inside each task before the shuffle.
    """
    return read_sensor_readings(spark, data_dir).dropDuplicates(["reading_id"])


def bucket_device_events(events: DataFrame, seed: int = 42, buckets: int = 100) -> DataFrame:
    """Add the UTC calendar date of epoch-second ``time`` and a seeded device bucket keyed by ``reading_id``."""
    return events.select(
        "reading_id",
        F.col("time").cast("bigint").alias("time"),
        date_from_epoch_seconds("time").alias("event_date"),
        keyed_bucket("reading_id", seed, buckets).alias("device_bucket"),
    )


def write_events_by_date(events: DataFrame, path: str) -> DataFrame:
    """Write bucketed events partitioned by ``event_date`` and return the table read back."""
    write_partitioned(events, path, ["event_date"])
    return read_events_by_date(events.sparkSession, path)


def read_events_by_date(spark: SparkSession, path: str) -> DataFrame:
    schema = StructType.fromDDL("reading_id bigint, time bigint, device_bucket int, event_date date")
    return spark.read.schema(schema).parquet(path).select("reading_id", "time", "event_date", "device_bucket")


def events_on_day(spark: SparkSession, path: str, day: _dt.date) -> DataFrame:
    """Events per device bucket on one day, scanning only that day's partition folder."""
    table = read_events_by_date(spark, path)
    return (
        table.where(F.col("event_date") == F.lit(day))
        .groupBy("event_date", "device_bucket")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def events_by_hour(spark: SparkSession, path: str, first_day: _dt.date, last_day: _dt.date) -> DataFrame:
    """Events per device bucket and UTC hour for days ``first_day``..``last_day``.

    The day range is a filter on the partition column, so only those days'
    folders are listed and read.
    """
    table = read_events_by_date(spark, path)
    in_range = (F.col("event_date") >= F.lit(first_day)) & (F.col("event_date") <= F.lit(last_day))
    hour = F.floor(F.pmod(F.col("time"), F.lit(86400)) / F.lit(3600)).cast("int")
    return (
        table.where(in_range)
        .groupBy("event_date", hour.alias("hour"), "device_bucket")
        .agg(F.count(F.lit(1)).alias("events"))
    )


SENSOR_STREAM_SCHEMA = StructType(list(SENSOR_JSON.fields) + [StructField(CORRUPT, StringType(), True)])
SENSOR_STREAM_COLUMNS = [
    "recorded_at",
    "device",
    "model",
    "user_code",
    "seq_index",
    "gt",
    "x",
    "y",
    "z",
    CORRUPT,
]


def _blank_corrupt_lines(stream: DataFrame) -> DataFrame:
    # A line that failed to parse can carry partially parsed fields; null them
    # so a bad line is only its raw text.
    bad = F.col(CORRUPT).isNotNull()
    return stream.select(
        *[F.when(~bad, F.col(c)).alias(c) for c in SENSOR_STREAM_COLUMNS if c != CORRUPT], CORRUPT
    )


def ingest_activity_stream(
    spark: SparkSession, input_dirs: Sequence[str], output_dir: str, checkpoint: str, table_name: str = "activity_readings"
) -> int:
    """Append JSON-lines sensor files arriving in ``input_dirs`` to a named table.

    Each of these folders or patterns of folders, which must not overlap, has
    a stream of its own; they run side by side. Declared schema, at most one
    new file per micro-batch, bad lines kept with their raw text in
    ``corrupt_record``. Runs until the files present are processed; running it
    again with the same folders resumes from the checkpoint.
    """
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "recursiveFileLookup": "true"}
    streams = [file_stream(spark, path, "json", SENSOR_STREAM_SCHEMA, max_files_per_trigger=1, options=options) for path in input_dirs]
    return run_side_by_side([_blank_corrupt_lines(stream) for stream in streams], output_dir, checkpoint, table_name)


def read_activity_table(spark: SparkSession, output_dir: str, streams: int) -> DataFrame:
    """The committed rows of all ``streams`` that fill the table; a stream without input so far has none."""
    schema = StructType([SENSOR_STREAM_SCHEMA[name] for name in SENSOR_STREAM_COLUMNS])
    return reduce(DataFrame.unionAll, (spark.read.schema(schema).parquet(f"{output_dir}/{i}") for i in range(streams)))


def sensor_readings_messages(spark: SparkSession, data_dir: str, readings_per_file: int = 1_000_000) -> DataFrame:
    """Every reading as a JSON text message, stored as the table ``sensor_messages`` and replayed from it as a stream, file by file."""
    root = run_folder(spark, "sensor_messages")
    messages = read_sensor_readings(spark, data_dir).select(json_object(READING_COLUMNS).alias("body"))
    messages.write.option("maxRecordsPerFile", readings_per_file).parquet(f"{root}/messages")
    stored = register_external_table(spark, "sensor_messages", f"{root}/messages")
    stream = file_stream(spark, f"{root}/messages", "parquet", stored.schema, max_files_per_trigger=1)
    run_to_table(stream, f"{root}/replayed", f"{root}/checkpoint", query_name="sensor_messages_replay")
    return read_stream_output(spark, f"{root}/replayed")


SENSOR_DEDUP_SQL = """
SELECT reading_id, recorded_at, arrived_at, device, model, user_code, seq_index, gt, x, y, z
FROM sensor_readings
QUALIFY row_number() OVER (PARTITION BY reading_id) = 1
"""

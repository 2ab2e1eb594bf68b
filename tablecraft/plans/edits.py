"""Wiki edit-feed jobs: typed parsing with quarantine, de-duplication, sampling, replay as a stream."""

from __future__ import annotations

import math

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.keyed import keyed_uniform, keyed_uniform_sql
from tablecraft.functions.timefmt import date_from_epoch_seconds, instant_from_iso
from tablecraft.operators.jsonparse import CORRUPT, parse_json_column
from tablecraft.operators.ordering import global_row_number
from tablecraft.sources.schemas import EDIT_BODY
from tablecraft.streaming.filestream import batch_rows, file_stream, read_stream_output, run_to_table
from tablecraft.workspace import run_folder, table_path

# Body field -> output column, in output order.
_FIELD_COLUMNS = [
    ("channel", "channel"),
    ("comment", "comment"),
    ("delta", "delta"),
    ("flag", "flag"),
    ("geocoding", "geocoding"),
    ("isAnonymous", "is_anonymous"),
    ("isNewPage", "is_new_page"),
    ("isRobot", "is_robot"),
    ("isUnpatrolled", "is_unpatrolled"),
    ("namespace", "namespace"),
    ("page", "page"),
    ("pageURL", "page_url"),
    ("timestamp", "event_time"),
    ("url", "url"),
    ("user", "user"),
    ("userURL", "user_url"),
    ("wikipediaURL", "wikipedia_url"),
    ("wikipedia", "wikipedia"),
]

PARSED_COLUMNS = ["feed_seq", "received_at", *[c for _, c in _FIELD_COLUMNS], CORRUPT]


def read_edit_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "edit_feed"))


def parse_edits(feed: DataFrame) -> DataFrame:
    """Typed edits: one row per notification, malformed bodies with every field null."""
    parsed = parse_json_column(feed, "body", EDIT_BODY, out="e")
    cols = []
    for name, out in _FIELD_COLUMNS:
        value = F.col(f"e.{name}")
        if name == "timestamp":
            value = instant_from_iso(value)
        cols.append(value.alias(out))
    return parsed.select("feed_seq", "received_at", *cols, CORRUPT)


def edits_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every notification into a typed table; malformed bodies go to a quarantine table.

    One pass parses each body once and writes both tables: rows land in
    ``parsed=true`` (the typed table) or ``parsed=false`` (the quarantine),
    each a folder read on its own. The result is every row of both.
    """
    root = run_folder(spark, "edits_ingest")
    parsed = parse_edits(read_edit_feed(spark, data_dir)).withColumn("parsed", F.col(CORRUPT).isNull())
    parsed.write.partitionBy("parsed").parquet(f"{root}/edits")
    good = read_partition(spark, f"{root}/edits/parsed=true", parsed.drop("parsed").schema)
    bad = read_partition(spark, f"{root}/edits/parsed=false", parsed.drop("parsed").schema)
    return good.unionByName(bad).select(*PARSED_COLUMNS)


def read_partition(spark: SparkSession, path: str, schema) -> DataFrame:
    """One partition folder read as a table of its own; a folder with no rows reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def edits_json_infer(spark: SparkSession, data_dir: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Notifications read with a schema inferred from the bodies (one inference pass).

    The bodies are laid down as JSON-lines text, the form such a feed is
    usually delivered in; lines that do not parse land in ``_corrupt_record``.
    ``sampling_ratio`` below 1 infers from a sample of the lines, for feeds
    too large for a full extra pass.
    """
    root = run_folder(spark, "edits_infer")
    read_edit_feed(spark, data_dir).select("body").write.text(f"{root}/json")
    return spark.read.option("samplingRatio", sampling_ratio).json(f"{root}/json")


def edits_geo_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """City and country of every anonymous edit whose geolocation names a city."""
    parsed = parse_edits(read_edit_feed(spark, data_dir))
    return parsed.where(F.col("geocoding.city").isNotNull()).select(
        "feed_seq",
        F.col("geocoding.city").alias("city"),
        F.col("geocoding.country").alias("country"),
        F.col("geocoding.countryCode3").alias("country_code3"),
        F.col("geocoding.latitude").alias("latitude"),
        F.col("geocoding.longitude").alias("longitude"),
    )


def edits_by_wiki_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily edit activity per wiki: edits, distinct pages and users, robot and anonymous shares.

    Days are UTC days of the edit's own timestamp; double deliveries are
    removed first and malformed bodies are left out. Every aggregate is
    combined inside each task before the shuffle, so a wiki holding half of
    all edits costs one partial row per task.
    """
    first = edits_dedup_deliveries(spark, data_dir)
    typed = parse_edits(first).where(F.col(CORRUPT).isNull() & F.col("event_time").isNotNull())
    day = date_from_epoch_seconds(F.unix_seconds("event_time"))
    return typed.groupBy(F.col("wikipedia"), day.alias("day")).agg(
        F.count(F.lit(1)).alias("edits"),
        F.countDistinct("page").alias("pages"),
        F.countDistinct("user").alias("users"),
        F.avg(F.col("is_robot").cast("double")).alias("robot_share"),
        F.avg(F.col("is_anonymous").cast("double")).alias("anonymous_share"),
        F.sum("delta").cast("bigint").alias("delta_total"),
    )


def edits_dedup_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct body: its first arrival (earliest received_at, then smaller feed_seq).

    An aggregate, not a window: each task keeps only its current earliest
    row per body before the shuffle, so a body delivered many times costs
    one row per task, not all its copies in one place.
    """
    feed = read_edit_feed(spark, data_dir)
    # The hash is a function of the body, so groups are unchanged; sorting
    # on it first settles most comparisons without comparing long texts.
    first = feed.groupBy(F.xxhash64("body").alias("__h"), "body").agg(
        F.min_by(F.struct("feed_seq", "received_at"), F.struct("received_at", "feed_seq")).alias("first")
    )
    return first.select("first.feed_seq", "first.received_at", "body")


def edits_sample_rows(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Bernoulli sample keyed on feed_seq: the same rows for a seed on any cluster layout."""
    feed = read_edit_feed(spark, data_dir)
    return feed.where(keyed_uniform("feed_seq", seed) < F.lit(fraction))


def replay_transform(stream: DataFrame) -> DataFrame:
    parsed = parse_edits(stream)
    return parsed.select(
        "feed_seq",
        "event_time",
        "wikipedia",
        "page",
        "user",
        "delta",
        "is_robot",
        F.col(CORRUPT).isNotNull().alias("is_corrupt"),
    )


def edits_stream_replay(spark: SparkSession, data_dir: str, rows_per_batch: int | None = None) -> DataFrame:
    """Replay the stored feed as a stream into a named result table, in feed_seq order.

    A file stream takes files in the order in which they were written. So the
    feed arrives in stretches of ``rows_per_batch`` notifications, and the
    stream, started again from its checkpoint, takes each stretch as one
    micro-batch before the next one is written. Every restart picks up only
    what is new, so the result has each notification once.

    Stretches are cut by position, so gaps in the sequence numbers cost
    nothing, and each is filed in a folder of its own, so the feed is read a
    fixed number of times. Without ``rows_per_batch`` they hold 5,000
    notifications, and more in a long feed (see ``batch_rows``).
    """
    root = run_folder(spark, "edits_replay")
    feed = read_edit_feed(spark, data_dir)
    rows = feed.count()
    size = rows_per_batch or batch_rows(rows, least=5000)
    placed = global_row_number(feed, [F.col("feed_seq").asc_nulls_first()], name="place")
    stretch = F.floor((F.col("place") - 1) / size).cast("int")
    placed.withColumn("stretch", stretch).drop("place").write.partitionBy("stretch").parquet(f"{root}/stretches")
    for number in range(max(1, math.ceil(rows / size))):
        read_partition(spark, f"{root}/stretches/stretch={number}", feed.schema).write.mode("append").parquet(f"{root}/incoming")
        run_to_table(
            file_stream(spark, f"{root}/incoming", "parquet", feed.schema, max_files_per_trigger=None),
            f"{root}/result",
            f"{root}/checkpoint",
            query_name="edits_replay",
            table_name="edits_replay",
            transform=replay_transform,
        )
    return read_stream_output(spark, f"{root}/result")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB). A body is well-formed when it is a JSON object and
# every present field has a fitting JSON type (any type fits a text field).

_INT_TYPES = "('BIGINT','UBIGINT','NULL')"
_NUM_TYPES = "('BIGINT','UBIGINT','DOUBLE','NULL')"

_EDITS_TYPED = f"""
WITH f AS (SELECT feed_seq, received_at, body,
                  CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj FROM edit_feed),
g AS (SELECT *, CASE WHEN is_obj THEN body END AS j FROM f),
ok AS (SELECT *, is_obj
   AND coalesce(json_type(j, '$.delta') IN {_INT_TYPES}
                AND (json_type(j, '$.delta') = 'NULL'
                     OR TRY_CAST(j->>'$.delta' AS INTEGER) IS NOT NULL), true)
   AND coalesce(json_type(j, '$.isAnonymous') IN ('BOOLEAN','NULL'), true)
   AND coalesce(json_type(j, '$.isNewPage') IN ('BOOLEAN','NULL'), true)
   AND coalesce(json_type(j, '$.isRobot') IN ('BOOLEAN','NULL'), true)
   AND coalesce(json_type(j, '$.isUnpatrolled') IN ('BOOLEAN','NULL'), true)
   AND coalesce(json_type(j, '$.geocoding') IN ('OBJECT','NULL'), true)
   AND coalesce(json_type(j, '$.geocoding.latitude') IN {_NUM_TYPES}, true)
   AND coalesce(json_type(j, '$.geocoding.longitude') IN {_NUM_TYPES}, true) AS good
  FROM g)
SELECT feed_seq, received_at,
  CASE WHEN good THEN j->>'$.channel' END AS channel,
  CASE WHEN good THEN j->>'$.comment' END AS comment,
  CASE WHEN good THEN (j->>'$.delta')::INTEGER END AS delta,
  CASE WHEN good THEN j->>'$.flag' END AS flag,
  CASE WHEN good AND json_type(j, '$.geocoding') = 'OBJECT' THEN struct_pack(
      city := j->>'$.geocoding.city', country := j->>'$.geocoding.country',
      countryCode2 := j->>'$.geocoding.countryCode2', countryCode3 := j->>'$.geocoding.countryCode3',
      stateProvince := j->>'$.geocoding.stateProvince',
      latitude := (j->>'$.geocoding.latitude')::DOUBLE,
      longitude := (j->>'$.geocoding.longitude')::DOUBLE) END AS geocoding,
  CASE WHEN good THEN (j->>'$.isAnonymous')::BOOLEAN END AS is_anonymous,
  CASE WHEN good THEN (j->>'$.isNewPage')::BOOLEAN END AS is_new_page,
  CASE WHEN good THEN (j->>'$.isRobot')::BOOLEAN END AS is_robot,
  CASE WHEN good THEN (j->>'$.isUnpatrolled')::BOOLEAN END AS is_unpatrolled,
  CASE WHEN good THEN j->>'$.namespace' END AS namespace,
  CASE WHEN good THEN j->>'$.page' END AS page,
  CASE WHEN good THEN j->>'$.pageURL' END AS page_url,
  CASE WHEN good THEN TRY_CAST(j->>'$.timestamp' AS TIMESTAMPTZ) END AS event_time,
  CASE WHEN good THEN j->>'$.url' END AS url,
  CASE WHEN good THEN j->>'$.user' END AS "user",
  CASE WHEN good THEN j->>'$.userURL' END AS user_url,
  CASE WHEN good THEN j->>'$.wikipediaURL' END AS wikipedia_url,
  CASE WHEN good THEN j->>'$.wikipedia' END AS wikipedia,
  CASE WHEN NOT good THEN body END AS corrupt_record
FROM ok
"""

EDITS_TYPED_SQL = _EDITS_TYPED

EDITS_GEO_CITIES_SQL = f"""
SELECT feed_seq, geocoding.city AS city, geocoding.country AS country,
       geocoding.countryCode3 AS country_code3, geocoding.latitude AS latitude, geocoding.longitude AS longitude
FROM ({_EDITS_TYPED}) WHERE geocoding.city IS NOT NULL
"""

EDITS_STREAM_REPLAY_SQL = f"""
SELECT feed_seq, event_time, wikipedia, page, "user", delta, is_robot, corrupt_record IS NOT NULL AS is_corrupt
FROM ({_EDITS_TYPED})
"""

EDITS_FIRST_DELIVERY_SQL = """
SELECT feed_seq, received_at, body FROM edit_feed
QUALIFY row_number() OVER (PARTITION BY body ORDER BY received_at, feed_seq) = 1
"""

EDITS_BY_WIKI_DAY_SQL = f"""
WITH d AS ({EDITS_FIRST_DELIVERY_SQL}),
t AS (SELECT * FROM ({_EDITS_TYPED.replace("FROM edit_feed", "FROM d")})
      WHERE corrupt_record IS NULL AND event_time IS NOT NULL)
SELECT wikipedia, CAST(timezone('UTC', event_time) AS DATE) AS day, count(*)::BIGINT AS edits,
       count(DISTINCT page)::BIGINT AS pages, count(DISTINCT "user")::BIGINT AS users,
       avg(is_robot::DOUBLE) AS robot_share, avg(is_anonymous::DOUBLE) AS anonymous_share,
       sum(delta)::BIGINT AS delta_total
FROM t GROUP BY 1, 2
"""

EDITS_SAMPLE_SQL = f"SELECT * FROM edit_feed WHERE {keyed_uniform_sql('feed_seq', 42)} < 0.1"

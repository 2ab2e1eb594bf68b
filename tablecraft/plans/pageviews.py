"""Hourly page-view jobs: ingest from delimited text, distinct counts, rankings, rollups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions.timefmt import date_from_epoch_seconds
from tablecraft.operators.jsonparse import CORRUPT
from tablecraft.plans.edits import EDITS_FIRST_DELIVERY_SQL, EDITS_TYPED_SQL, edits_dedup_deliveries, parse_edits
from tablecraft.sources.files import (
    read_delimited,
    read_orc,
    read_parquet,
    read_text_lines,
    write_orc,
    write_parquet,
    write_text_lines,
)
from tablecraft.sources.schemas import ARTICLE_HOURS
from tablecraft.workspace import run_folder, table_path

COLUMNS = ARTICLE_HOURS.fieldNames()


def read_article_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "article_hours"), ARTICLE_HOURS)


def stage_as_tsv(df: DataFrame, path: str, min_files: int = 4) -> None:
    """Write rows as tab-separated text with a header line in every file (null as an empty field).

    Large inputs keep their own partitioning (one file per partition, no
    shuffle); only inputs with fewer partitions are spread to ``min_files``.
    """
    spread = df if df.rdd.getNumPartitions() >= min_files else df.repartition(min_files)
    (
        spread.write.mode("errorifexists")
        .option("sep", "\t")
        .option("header", True)
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def ingest_tsv(
    spark: SparkSession, tsv_path: str, parquet_path: str, compression: str = "zstd", mode: str = "errorifexists"
) -> DataFrame:
    """Read page-view TSV under the declared schema and write a compressed Parquet folder."""
    rows = read_delimited(spark, tsv_path, schema=ARTICLE_HOURS, sep="\t", header=True)
    write_parquet(rows, parquet_path, compression=compression, mode=mode)
    return read_parquet(spark, parquet_path, ARTICLE_HOURS)


def pageviews_tsv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-view counts handed over as TSV files, ingested into compressed Parquet and read back."""
    root = run_folder(spark, "pageviews_tsv")
    stage_as_tsv(read_article_hours(spark, data_dir), f"{root}/tsv")
    # The run's own Parquet folder is written in overwrite mode, as a re-run of the ingest would.
    return ingest_tsv(spark, f"{root}/tsv", f"{root}/parquet", mode="overwrite")


def pageviews_tsv_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-view TSV read with no schema: every column is text, named from the header line."""
    root = run_folder(spark, "pageviews_tsv_strings")
    stage_as_tsv(read_article_hours(spark, data_dir), f"{root}/tsv")
    return read_delimited(spark, f"{root}/tsv", sep="\t", header=True)


def pageviews_tsv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-view TSV read with types inferred by an extra pass over the files."""
    root = run_folder(spark, "pageviews_tsv_inferred")
    stage_as_tsv(read_article_hours(spark, data_dir), f"{root}/tsv")
    return read_delimited(spark, f"{root}/tsv", sep="\t", header=True, infer=True)


def distinct_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct article titles (a null title would count as one value)."""
    titles = read_article_hours(spark, data_dir).select("article").distinct()
    return titles.agg(F.count(F.lit(1)).alias("distinct_articles"))


def distinct_articles_approx(spark: SparkSession, data_dir: str, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the distinct article titles; no shuffle of the titles themselves."""
    return read_article_hours(spark, data_dir).agg(
        F.approx_count_distinct("article", rsd=relative_error).cast("bigint").alias("distinct_articles")
    )


def top_articles_by_requests(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` hourly rows with the most requests, ties broken on the remaining columns."""
    read_article_hours(spark, data_dir).createOrReplaceTempView("article_hours_view")
    return spark.sql(
        "SELECT view_hour, project, article, requests, bytes_served FROM article_hours_view "
        "ORDER BY requests DESC, view_hour, project, article, bytes_served ASC NULLS LAST "
        f"LIMIT {int(k)}"
    )


def requests_by_site_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, bytes and distinct articles per hour, split into mobile and desktop sites."""
    views = read_article_hours(spark, data_dir).withColumn(
        "site", F.when(F.col("project").endswith(".m"), F.lit("mobile")).otherwise(F.lit("desktop"))
    )
    return views.groupBy("view_hour", "site").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.sum("bytes_served").cast("bigint").alias("bytes_served"),
        F.countDistinct("project", "article").alias("articles"),
    )


def article_views_and_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page requests beside edits and editors, per wiki, title and day found in either feed.

    Mobile and desktop requests count together, days are UTC days, and an
    underscore in a title stands for a space. Each feed shrinks to one row per
    key and task before both are added up under the shared key, so neither
    side has to be joined to the other.
    """

    def title(name: str) -> Column:
        return F.translate(name, "_", " ").alias("title")

    day = F.to_date(F.try_to_timestamp("view_hour", F.lit("yyyy-MM-dd'T'HH:mm:ss"))).alias("day")
    views = read_article_hours(spark, data_dir).select(F.regexp_replace("project", r"\.m\z", "").alias("wiki"), title("article"), day, F.col("requests").cast("bigint").alias("requests"))
    edits = parse_edits(edits_dedup_deliveries(spark, data_dir)).where(F.col(CORRUPT).isNull())
    edits = edits.select(F.col("wikipedia").alias("wiki"), title("page"), date_from_epoch_seconds(F.unix_seconds("event_time")).alias("day"), "user")
    # One row per editor first, so distinct editors are plain counts.
    per_editor = edits.dropna(subset=["wiki", "title", "day"]).groupBy("wiki", "title", "day", "user").agg(F.count(F.lit(1)).alias("edits"))
    nothing = F.lit(0).cast("bigint")
    both = views.where("day IS NOT NULL").select("wiki", "title", "day", "requests", nothing.alias("edits"), nothing.alias("editors")).union(
        per_editor.select("wiki", "title", "day", nothing, "edits", F.col("user").isNotNull().cast("bigint"))
    )
    return both.groupBy("wiki", "title", "day").agg(*(F.coalesce(F.sum(c), nothing).alias(c) for c in ("requests", "edits", "editors")))


def article_surges(spark: SparkSession, data_dir: str, listed: int = 10) -> DataFrame:
    """The ``listed`` articles per wiki and day that gained most readers over their mean of the seven days before.

    Desktop and mobile count together. The first week has no full week before it and is not listed.
    """
    day = F.to_date(F.try_to_timestamp("view_hour", F.lit("yyyy-MM-dd'T'HH:mm:ss"))).alias("day")
    views = read_article_hours(spark, data_dir).select(F.regexp_replace("project", r"\.m\z", "").alias("wiki"), day, "article", F.col("requests").cast("bigint").alias("requests"))
    daily = views.where("day IS NOT NULL").groupBy("wiki", "day", "article").agg(F.sum("requests").alias("requests"))
    # An article has one row a day here, so no window holds more rows than there are days.
    week = Window.partitionBy("wiki", "article").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    compared = daily.withColumn("week_before", F.coalesce(F.sum("requests").over(week), F.lit(0)))
    surge = 7 * F.col("requests") - F.col("week_before")
    first_day = views.agg(F.min("day")).scalar()
    surging = compared.withColumn("surge", surge).where((F.col("surge") > 0) & (F.col("day") >= F.date_add(first_day, 7)))
    # Spark keeps the best of each group per task before it moves rows.
    best = Window.partitionBy("wiki", "day").orderBy(F.desc("surge"), "article")
    return surging.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= listed).select("wiki", "day", "rank", "article", "requests", "week_before")


def tab_line(df: DataFrame) -> F.Column:
    """A row as one tab-joined text line; null numbers become empty fields."""
    return F.concat_ws(
        "\t",
        *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in COLUMNS],
    )


def article_hours_orc_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip page views through ORC files and plain text lines, pairing each row with its line.

    Rows and lines are paired on the line text. Both sides are first
    counted per distinct value, so exact repeats join once and are expanded
    back to their count afterwards; a repeated row never multiplies.
    """
    root = run_folder(spark, "pageviews_orc_text")
    views = read_article_hours(spark, data_dir)
    write_orc(views, f"{root}/orc")
    write_text_lines(views.select(tab_line(views).alias("line")), "line", f"{root}/text")

    orc_rows = read_orc(spark, f"{root}/orc")
    rows = orc_rows.withColumn("__line", tab_line(orc_rows)).groupBy(*COLUMNS, "__line").agg(
        F.count(F.lit(1)).alias("__k")
    )
    lines = read_text_lines(spark, f"{root}/text").groupBy(F.col("value").alias("__text")).agg(
        F.count(F.lit(1)).alias("__j")
    )
    paired = rows.join(lines, rows["__line"] == lines["__text"], "left")
    return paired.select(
        *COLUMNS, F.col("__text").alias("line"), F.explode(F.sequence(F.lit(1), F.col("__k"))).alias("__copy")
    ).drop("__copy")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

ARTICLE_HOURS_SQL = "SELECT view_hour, project, article, requests, bytes_served FROM article_hours"

ARTICLE_HOURS_AS_TEXT_SQL = """
SELECT view_hour, project, article, requests::VARCHAR AS requests, bytes_served::VARCHAR AS bytes_served
FROM article_hours
"""

DISTINCT_ARTICLES_SQL = "SELECT count(*)::BIGINT AS distinct_articles FROM (SELECT DISTINCT article FROM article_hours)"

TOP_ARTICLES_SQL = """
SELECT view_hour, project, article, requests, bytes_served FROM article_hours
ORDER BY requests DESC, view_hour, project, article, bytes_served ASC NULLS LAST LIMIT 5
"""

REQUESTS_BY_SITE_HOUR_SQL = """
SELECT view_hour, CASE WHEN suffix(project, '.m') THEN 'mobile' ELSE 'desktop' END AS site,
       sum(requests)::BIGINT AS requests, sum(bytes_served)::BIGINT AS bytes_served,
       count(DISTINCT (project, article))::BIGINT AS articles
FROM article_hours GROUP BY 1, 2
"""

ORC_TEXT_ROUND_TRIP_SQL = """
SELECT view_hour, project, article, requests, bytes_served,
       concat_ws(chr(9), view_hour, project, article, requests::VARCHAR, coalesce(bytes_served::VARCHAR, '')) AS line
FROM article_hours
"""

VIEWS_AND_EDITS_SQL = f"""
WITH firsts AS ({EDITS_FIRST_DELIVERY_SQL}),
edits AS (
  SELECT wikipedia AS wiki, replace(page, '_', ' ') AS title, timezone('UTC', event_time)::DATE AS day, "user"
  FROM ({EDITS_TYPED_SQL.replace("FROM edit_feed", "FROM firsts")})
  WHERE corrupt_record IS NULL AND wikipedia IS NOT NULL AND page IS NOT NULL AND event_time IS NOT NULL),
feeds AS (
  SELECT CASE WHEN project LIKE '%.m' THEN left(project, -2) ELSE project END AS wiki, replace(article, '_', ' ') AS title,
         try_strptime(view_hour, '%Y-%m-%dT%H:%M:%S')::DATE AS day, requests, false AS is_edit, NULL AS "user"
  FROM article_hours WHERE try_strptime(view_hour, '%Y-%m-%dT%H:%M:%S') IS NOT NULL
  UNION ALL SELECT wiki, title, day, 0, true, "user" FROM edits)
SELECT wiki, title, day, coalesce(sum(requests), 0)::BIGINT AS requests, count(*) FILTER (WHERE is_edit)::BIGINT AS edits, count(DISTINCT "user")::BIGINT AS editors
FROM feeds GROUP BY ALL
"""

ARTICLE_SURGES_SQL = """
WITH views AS (
  SELECT CASE WHEN project LIKE '%.m' THEN left(project, -2) ELSE project END AS wiki,
         try_strptime(view_hour, '%Y-%m-%dT%H:%M:%S')::DATE AS day, article, requests FROM article_hours),
daily AS (SELECT wiki, day, article, sum(requests)::BIGINT AS requests FROM views WHERE day IS NOT NULL GROUP BY ALL),
compared AS (
  SELECT d.*, coalesce((SELECT sum(b.requests) FROM daily b WHERE b.wiki = d.wiki AND b.article = d.article AND b.day BETWEEN d.day - 7 AND d.day - 1), 0)::BIGINT AS week_before
  FROM daily d WHERE d.day >= (SELECT min(day) + 7 FROM daily))
SELECT wiki, day, (row_number() OVER (PARTITION BY wiki, day ORDER BY 7 * requests - week_before DESC, article))::INTEGER AS rank, article, requests, week_before
FROM compared WHERE 7 * requests > week_before QUALIFY rank <= 10
"""

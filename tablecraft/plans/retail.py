"""Retail order-line jobs: ingest, appends, upserts, versioned dashboard counts.

The dashboard table counts order lines per (customer, country). Version 0
is built from the history; each night the latest batch's counts are merged
into it as a new version, and earlier versions stay readable for audits and
comparisons.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tablecraft.functions.text import whole_number
from tablecraft.functions.timefmt import parse_invoice_date
from tablecraft.operators.merge import merge_accumulate, merge_replace
from tablecraft.operators.reconcile import check_batch_fits
from tablecraft.operators.repeats import number_copies
from tablecraft.operators.versioned import VersionedTable, retention_report
from tablecraft.sources.files import folder_column, query_path, quote_ident, read_parquet, release_name, with_folders, write_parquet, write_partitioned
from tablecraft.sources.schemas import INVOICE_LINES
from tablecraft.workspace import run_folder, shared_root, table_path

# Order lines as they are filed: one folder per country.
COUNTRY_FOLDER = folder_column("country")
FILED_LINES = StructType([*INVOICE_LINES.fields, StructField(COUNTRY_FOLDER, StringType())])

# Lines dated before this instant are history; the rest is the latest batch.
HISTORY_CUTOFF = _dt.datetime(2023, 11, 1)


def read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw order lines under their declared schema (no inference pass)."""
    return read_parquet(spark, table_path(data_dir, "invoice_lines"), INVOICE_LINES)


def read_invoice_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The correction batch, with its own column order and wider types."""
    return spark.read.parquet(table_path(data_dir, "invoice_changes"))


def line_counts(lines: DataFrame) -> DataFrame:
    """Order lines (rows, not invoices) per (customer_id, country); null keys form their own groups."""
    return lines.groupBy("customer_id", "country").agg(F.count(F.lit(1)).alias("total_orders"))


def split_history(lines: DataFrame, cutoff: _dt.datetime = HISTORY_CUTOFF) -> tuple[DataFrame, DataFrame]:
    """History (dated before ``cutoff``) and batch (the rest, including unreadable dates)."""
    is_history = F.coalesce(parse_invoice_date("invoice_date") < F.lit(cutoff).cast("timestamp_ntz"), F.lit(False))
    return lines.where(is_history), lines.where(~is_history)


def period_counts(lines: DataFrame, cutoff: _dt.datetime = HISTORY_CUTOFF) -> DataFrame:
    """Line counts per (customer_id, country, is_history) from one scan of the lines."""
    is_history = F.coalesce(parse_invoice_date("invoice_date") < F.lit(cutoff).cast("timestamp_ntz"), F.lit(False))
    return lines.groupBy("customer_id", "country", is_history.alias("is_history")).agg(
        F.count(F.lit(1)).alias("total_orders")
    )


def build_customer_counts(spark: SparkSession, data_dir: str) -> VersionedTable:
    """Write version 0 (history counts) and version 1 (batch counts merged in).

    The order lines are scanned once: counts per group and period are
    staged with a reliable checkpoint (one row per group and period, far
    smaller than the lines), and both versions are built from that.
    """
    shared_root(spark)
    counts = period_counts(read_invoice_lines(spark, data_dir)).checkpoint(eager=True)
    history = counts.where(F.col("is_history")).drop("is_history")
    batch = counts.where(~F.col("is_history")).drop("is_history")
    table = VersionedTable(spark, run_folder(spark, "customer_counts"), partition_cols=["country"], new=True)
    table.write(history, "WRITE")
    merged = merge_accumulate(table.read(0), batch, ["customer_id", "country"], ["total_orders"])
    table.write(merged, "MERGE")
    return table


def merge_nightly_batch(spark: SparkSession, table_root: str, batch_lines: DataFrame) -> int:
    """Merge one night's order lines into the latest version of an existing counts table.

    Counts the batch per (customer, country), adds them to matching rows of
    the latest version (null keys never match) and writes the result as the
    next version; returns its number. Earlier versions stay readable.
    """
    table = VersionedTable(spark, table_root, partition_cols=["country"])
    merged = merge_accumulate(table.read(), line_counts(batch_lines), ["customer_id", "country"], ["total_orders"])
    return table.write(merged, "MERGE")


def apply_corrections(spark: SparkSession, table_root: str, corrections: DataFrame) -> int:
    """Merge a correction batch into the latest version of an order-line table; returns the new version."""
    table = VersionedTable(spark, table_root, partition_cols=["country"])
    return table.write(merge_replace(table.read(), corrections, ["invoice_no", "stock_code"]), "MERGE")


def append_version(spark: SparkSession, table_root: str, batch: DataFrame) -> int:
    """Write the latest version plus ``batch`` (checked and aligned to its columns) as the next version."""
    table = VersionedTable(spark, table_root, partition_cols=["country"])
    latest = table.read()
    return table.write(latest.unionByName(check_batch_fits(batch, latest)), "APPEND")


def customer_counts_nightly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version 1 of the dashboard table: history counts with the latest batch merged in."""
    return build_customer_counts(spark, data_dir).read(1)


def customer_counts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of the dashboard table, each row tagged with its version number."""
    table = build_customer_counts(spark, data_dir)
    return table.read(0).withColumn("version", F.lit(0)).unionByName(
        table.read(1).withColumn("version", F.lit(1))
    ).select(F.col("version").cast("int"), "customer_id", "country", "total_orders")


def customer_counts_version_diff(spark: SparkSession, data_dir: str, country: str = "Batavia") -> DataFrame:
    """Total order lines of one country in versions 0 and 1, and the increase."""
    table = build_customer_counts(spark, data_dir)
    both = table.read_all().where(F.col("country") == F.lit(country))
    totals = both.agg(
        F.coalesce(F.sum(F.when(F.col("version") == 0, F.col("total_orders"))), F.lit(0)).alias("total_v0"),
        F.coalesce(F.sum(F.when(F.col("version") == 1, F.col("total_orders"))), F.lit(0)).alias("total_v1"),
    )
    return totals.select(
        F.lit(country).alias("country"),
        F.col("total_v0").cast("bigint"),
        F.col("total_v1").cast("bigint"),
        (F.col("total_v1") - F.col("total_v0")).cast("bigint").alias("new_entries"),
    )


def customer_top_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers ranked by total order lines over all countries (1 = most)."""
    from tablecraft.operators.ordering import global_row_number

    totals = (
        build_customer_counts(spark, data_dir)
        .read(1)
        .groupBy("customer_id")
        .agg(F.sum("total_orders").cast("bigint").alias("total"))
    )
    ranked = global_row_number(
        totals, [F.col("total").desc(), F.col("customer_id").asc_nulls_last()], name="rank"
    )
    return ranked.select("customer_id", "total", F.col("rank").cast("int"))


def customer_country_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, the number of its country rows (non-null country) in the dashboard table."""
    return (
        build_customer_counts(spark, data_dir)
        .read(1)
        .groupBy("customer_id")
        .agg(F.count("country").alias("num_countries"))
    )


def customer_country_rows(spark: SparkSession, data_dir: str, customer_id: int = 10001) -> DataFrame:
    """Drill-down: one customer's per-country order-line counts."""
    return (
        build_customer_counts(spark, data_dir)
        .read(1)
        .where(F.col("customer_id") == F.lit(customer_id))
        .select("country", "total_orders")
    )


def table_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per version of the dashboard table, newest first."""
    return build_customer_counts(spark, data_dir).history()


def snapshot_retention_report(
    spark: SparkSession,
    data_dir: str,
    now: _dt.datetime | None = None,
    retain_hours: float = 168,
    allow_short_retention: bool = False,
) -> DataFrame:
    """Which superseded versions of the dashboard table have outlived the retention period."""
    table = build_customer_counts(spark, data_dir)
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return retention_report(table.history(), now, retain_hours, allow_short_retention).orderBy("version")


def stock_code_lookup(spark: SparkSession, data_dir: str, code: int = 22837) -> DataFrame:
    """Every order line whose stock code reads as the whole number ``code``.

    Codes that are not plain digits (``85123A``, ``POST``, null) never match
    and never fail. The substring test on the digits is implied by the exact
    test; it is a cheap first filter the scan can apply before parsing.
    """
    lines = read_invoice_lines(spark, data_dir)
    return lines.where(F.col("stock_code").contains(str(abs(int(code))))).where(
        ~F.col("stock_code").rlike("[+-]") & (whole_number("stock_code") == F.lit(int(code)))
    )


def register_partitioned_table(
    spark: SparkSession, name: str, path: str, schema, partition_cols: list[str]
) -> DataFrame:
    """Name an existing partitioned Parquet folder as an external table with a declared schema."""
    cols = ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(quote_ident(c) for c in partition_cols)
    release_name(spark, name)
    spark.sql(
        f"CREATE TABLE {quote_ident(name)} ({cols}) USING parquet "
        f"PARTITIONED BY ({parts}) LOCATION '{path}'"
    )
    spark.catalog.recoverPartitions(name)
    return spark.table(name)


def ingest_retail_lines(spark: SparkSession, data_dir: str, table_name: str | None = None) -> tuple[str, str]:
    """Write the order lines filed by country and register the folder as a table.

    Returns the table's name and its folder. Without a ``table_name`` each run
    has its own, so that a later run changes nothing for its readers. Dropping
    the table later keeps the files, because the catalog does not own the folder.
    """
    folder = run_folder(spark, "retail_lines")
    name = table_name or folder.rsplit("/", 1)[-1].replace("-", "_")
    write_partitioned(with_folders(read_invoice_lines(spark, data_dir), ["country"]), f"{folder}/table", [COUNTRY_FOLDER])
    register_partitioned_table(spark, name, f"{folder}/table", FILED_LINES, [COUNTRY_FOLDER])
    return name, f"{folder}/table"


def retail_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order lines loaded into a country-partitioned, catalog-registered table, read back by name."""
    name, _ = ingest_retail_lines(spark, data_dir)
    return spark.table(name).select(*INVOICE_LINES.fieldNames())


def retail_lines_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingested order-line folder queried by SQL on its path, with no catalog entry."""
    path = run_folder(spark, "retail_lines_path") + "/table"
    write_partitioned(with_folders(read_invoice_lines(spark, data_dir), ["country"]), path, [COUNTRY_FOLDER])
    return query_path(spark, path).select(*INVOICE_LINES.fieldNames())


def order_lines_by_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines per customer and supplier nation, from the order, line, supplier and nation tables.

    Lines first meet the supplier-to-nation lookup, which adaptive execution
    broadcasts if its measured size allows, and are counted per (order, nation) before the one large shuffle join
    with the orders, so that join moves pre-aggregated rows.
    """

    def t(name: str) -> DataFrame:
        return spark.read.parquet(table_path(data_dir, name))

    nations = t("nation").select("n_nationkey", "n_name")
    supplier_nation = t("supplier").select("s_suppkey", "s_nationkey").join(
        nations, F.col("s_nationkey") == F.col("n_nationkey")
    )
    per_order = (
        t("lineitem")
        .select("l_orderkey", "l_suppkey")
        .join(supplier_nation, F.col("l_suppkey") == F.col("s_suppkey"))
        .groupBy("l_orderkey", "n_name")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    orders = t("orders").select("o_orderkey", "o_custkey")
    return (
        per_order.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .groupBy(F.col("o_custkey").alias("customer_id"), F.col("n_name").alias("country"))
        .agg(F.sum("lines").cast("bigint").alias("total_orders"))
    )


def retail_lines_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order-line table after appending the correction batch as new rows.

    The batch is checked and aligned to the table first (names ignoring
    case, types cast strictly), then written as new files into the country
    partitions; the catalog is refreshed so readers by name see it.
    """
    name, path = ingest_retail_lines(spark, data_dir)
    target = spark.table(name).select(*INVOICE_LINES.fieldNames())
    # Every value is proven to fit before anything is written.
    batch = check_batch_fits(read_invoice_changes(spark, data_dir), target)
    write_partitioned(with_folders(batch, ["country"]), path, [COUNTRY_FOLDER], mode="append")
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(name).select(*INVOICE_LINES.fieldNames())


def retail_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the correction batch into the order lines on (invoice_no, stock_code), as version 1."""
    table = VersionedTable(spark, run_folder(spark, "retail_upsert"), partition_cols=["country"], new=True)
    table.write(read_invoice_lines(spark, data_dir), "WRITE")
    merged = merge_replace(table.read(0), read_invoice_changes(spark, data_dir), ["invoice_no", "stock_code"])
    table.write(merged, "MERGE")
    return table.read(1)


def line_faults() -> F.Column:
    """The faults of one order line as an array of names: an unreadable date, a missing stock code, an impossible price."""
    no_code = F.coalesce(F.trim("stock_code") == "", F.lit(True))
    no_price = F.coalesce(F.isnan("unit_price") | (F.col("unit_price") < 0), F.lit(True))
    named = [("date", parse_invoice_date("invoice_date").isNull()), ("stock_code", no_code), ("unit_price", no_price)]
    return F.array_compact(F.array(*(F.when(fault, F.lit(name)) for name, fault in named)))


def split_faulty_lines(lines: DataFrame, path: str) -> tuple[str, str]:
    """Write ``lines`` as a clean table and a quarantine table with their ``faults``; returns both folders.

    One row of each set of equal rows is spared; the others carry the fault
    ``repeat``. Both tables come from one pass over the rows.
    """
    judged = number_copies(lines.select(*INVOICE_LINES.fieldNames()), "copy_no")
    repeat = F.when(F.col("copy_no") > 1, F.array(F.lit("repeat"))).otherwise(F.array().cast("array<string>"))
    faults = F.concat(line_faults(), repeat)
    table = F.when(F.size("faults") > 0, F.lit("quarantine")).otherwise(F.lit("clean"))
    judged.withColumn("faults", faults).drop("copy_no").withColumn("table", table).write.partitionBy("table").parquet(path)
    return f"{path}/table=clean", f"{path}/table=quarantine"


def retail_lines_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with its faults: those without any from the clean table, the others from the quarantine table."""
    path = run_folder(spark, "retail_quarantine") + "/lines"
    split_faulty_lines(read_invoice_lines(spark, data_dir), path)
    schema = StructType([*INVOICE_LINES.fields, StructField("faults", ArrayType(StringType())), StructField("table", StringType())])
    return spark.read.schema(schema).parquet(path).drop("table")


def retail_refine_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines, then a typed table, then daily revenue per country; each written as its own table."""
    root = run_folder(spark, "retail_layers")
    write_parquet(read_invoice_lines(spark, data_dir), f"{root}/raw")
    raw = read_parquet(spark, f"{root}/raw", INVOICE_LINES)
    typed = raw.withColumn("invoice_ts", parse_invoice_date("invoice_date"))
    write_parquet(typed, f"{root}/typed")
    typed = spark.read.parquet(f"{root}/typed")
    line_value = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price").cast("decimal(12,2)")
    daily = typed.groupBy("country", F.to_date("invoice_ts").alias("invoice_day")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.countDistinct("invoice_no").alias("invoice_count"),
        F.sum("quantity").cast("bigint").alias("quantity_total"),
        F.coalesce(F.sum(line_value), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
    )
    write_partitioned(with_folders(daily, ["country"]), f"{root}/daily", [COUNTRY_FOLDER])
    register_layers(spark, {"raw": f"{root}/raw", "typed": f"{root}/typed"}, {"daily": f"{root}/daily"})
    return spark.read.parquet(f"{root}/daily").select(
        "country", "invoice_day", "line_count", "invoice_count", "quantity_total", "revenue"
    )


LAYERS_DATABASE = "retail_layers"


def register_layers(spark: SparkSession, plain: dict[str, str], by_country: dict[str, str]) -> None:
    """Name each layer's folder as a table in the ``retail_layers`` database.

    The tables point at the folders (dropping a name keeps the files), so a
    later run re-pointing a name never removes an earlier run's data.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {LAYERS_DATABASE}")
    for name, path in plain.items():
        spark.sql(f"DROP TABLE IF EXISTS {LAYERS_DATABASE}.{quote_ident(name)}")
        spark.sql(f"CREATE TABLE {LAYERS_DATABASE}.{quote_ident(name)} USING parquet LOCATION '{path}'")
    for name, path in by_country.items():
        spark.sql(f"DROP TABLE IF EXISTS {LAYERS_DATABASE}.{quote_ident(name)}")
        spark.sql(f"CREATE TABLE {LAYERS_DATABASE}.{quote_ident(name)} USING parquet LOCATION '{path}'")
        spark.catalog.recoverPartitions(f"{LAYERS_DATABASE}.{name}")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs whose result SQL can state.

_DUCK_LINES_TS = "try_strptime(invoice_date, '%m/%d/%Y %H:%M')"

CUSTOMER_COUNTS_MERGED_SQL = f"""
WITH l AS (SELECT customer_id, country,
                  coalesce({_DUCK_LINES_TS} < TIMESTAMP '2023-11-01 00:00:00', false) AS hist
           FROM invoice_lines),
h AS (SELECT customer_id, country, count(*)::BIGINT AS total_orders FROM l WHERE hist GROUP BY ALL),
b AS (SELECT customer_id, country, count(*)::BIGINT AS total_orders FROM l WHERE NOT hist GROUP BY ALL)
SELECT h.customer_id, h.country, (h.total_orders + coalesce(b.total_orders, 0))::BIGINT AS total_orders
FROM h LEFT JOIN b ON h.customer_id = b.customer_id AND h.country = b.country
UNION ALL
SELECT b.customer_id, b.country, b.total_orders FROM b
WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.customer_id = b.customer_id AND h.country = b.country)
"""

CUSTOMER_COUNTS_BOTH_VERSIONS_SQL = f"""
WITH l AS (SELECT customer_id, country,
                  coalesce({_DUCK_LINES_TS} < TIMESTAMP '2023-11-01 00:00:00', false) AS hist
           FROM invoice_lines),
h AS (SELECT customer_id, country, count(*)::BIGINT AS total_orders FROM l WHERE hist GROUP BY ALL),
v1 AS ({CUSTOMER_COUNTS_MERGED_SQL})
SELECT 0::INTEGER AS version, * FROM h
UNION ALL
SELECT 1::INTEGER AS version, * FROM v1
"""

CUSTOMER_VERSION_DIFF_SQL = f"""
WITH v AS ({CUSTOMER_COUNTS_BOTH_VERSIONS_SQL})
SELECT 'Batavia' AS country,
       coalesce(sum(total_orders) FILTER (WHERE version = 0), 0)::BIGINT AS total_v0,
       coalesce(sum(total_orders) FILTER (WHERE version = 1), 0)::BIGINT AS total_v1,
       (coalesce(sum(total_orders) FILTER (WHERE version = 1), 0)
        - coalesce(sum(total_orders) FILTER (WHERE version = 0), 0))::BIGINT AS new_entries
FROM v WHERE country = 'Batavia'
"""

CUSTOMER_TOP_TOTALS_SQL = f"""
WITH v1 AS ({CUSTOMER_COUNTS_MERGED_SQL}),
t AS (SELECT customer_id, sum(total_orders)::BIGINT AS total FROM v1 GROUP BY customer_id)
SELECT customer_id, total,
       (row_number() OVER (ORDER BY total DESC, customer_id ASC NULLS LAST))::INTEGER AS rank
FROM t
"""

CUSTOMER_COUNTRY_SPREAD_SQL = f"""
WITH v1 AS ({CUSTOMER_COUNTS_MERGED_SQL})
SELECT customer_id, count(country)::BIGINT AS num_countries FROM v1 GROUP BY customer_id
"""

CUSTOMER_COUNTRY_ROWS_SQL = f"""
WITH v1 AS ({CUSTOMER_COUNTS_MERGED_SQL})
SELECT country, total_orders FROM v1 WHERE customer_id = 10001
"""

STOCK_CODE_LOOKUP_SQL = """
SELECT * FROM invoice_lines
WHERE regexp_full_match(trim(stock_code), '[+-]?[0-9]+')
  AND TRY_CAST(trim(stock_code) AS BIGINT) = 22837
"""

RETAIL_LINES_SQL = "SELECT * FROM invoice_lines"

ORDER_LINES_BY_NATION_SQL = """
SELECT o_custkey AS customer_id, n_name AS country, count(*)::BIGINT AS total_orders
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
JOIN supplier ON l_suppkey = s_suppkey
JOIN nation ON s_nationkey = n_nationkey
GROUP BY 1, 2
"""

RETAIL_LINES_APPENDED_SQL = """
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
FROM invoice_lines
UNION ALL
SELECT invoice_no, stock_code, description, quantity::INTEGER, invoice_date, unit_price, customer_id, country
FROM invoice_changes
"""

RETAIL_UPSERT_SQL = """
WITH s AS (SELECT invoice_no, stock_code, description, quantity::INTEGER AS quantity, invoice_date,
                  unit_price, customer_id, country, true AS present FROM invoice_changes),
d AS (SELECT DISTINCT * FROM s)
SELECT CASE WHEN d.present THEN d.invoice_no ELSE t.invoice_no END AS invoice_no,
       CASE WHEN d.present THEN d.stock_code ELSE t.stock_code END AS stock_code,
       CASE WHEN d.present THEN d.description ELSE t.description END AS description,
       CASE WHEN d.present THEN d.quantity ELSE t.quantity END AS quantity,
       CASE WHEN d.present THEN d.invoice_date ELSE t.invoice_date END AS invoice_date,
       CASE WHEN d.present THEN d.unit_price ELSE t.unit_price END AS unit_price,
       CASE WHEN d.present THEN d.customer_id ELSE t.customer_id END AS customer_id,
       CASE WHEN d.present THEN d.country ELSE t.country END AS country
FROM invoice_lines t LEFT JOIN d ON t.invoice_no = d.invoice_no AND t.stock_code = d.stock_code
UNION ALL
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
FROM s WHERE NOT EXISTS (SELECT 1 FROM invoice_lines t
                         WHERE t.invoice_no = s.invoice_no AND t.stock_code = s.stock_code)
"""

RETAIL_DAILY_REVENUE_SQL = f"""
SELECT country, CAST({_DUCK_LINES_TS} AS DATE) AS invoice_day,
       count(*)::BIGINT AS line_count,
       count(DISTINCT invoice_no)::BIGINT AS invoice_count,
       sum(quantity)::BIGINT AS quantity_total,
       coalesce(sum(quantity::DECIMAL(10,0) * unit_price::DECIMAL(12,2)), 0)::DECIMAL(18,2) AS revenue
FROM invoice_lines GROUP BY 1, 2
"""

LINES_WITH_FAULTS_SQL = f"""
WITH l AS (SELECT *, row_number() OVER (PARTITION BY {", ".join(INVOICE_LINES.fieldNames())}) AS copy_no FROM invoice_lines)
SELECT {", ".join(INVOICE_LINES.fieldNames())}, list_filter([
    CASE WHEN {_DUCK_LINES_TS} IS NULL THEN 'date' END,
    CASE WHEN coalesce(trim(stock_code, ' '), '') = '' THEN 'stock_code' END,
    CASE WHEN unit_price IS NULL OR isnan(unit_price) OR unit_price < 0 THEN 'unit_price' END,
    CASE WHEN copy_no > 1 THEN 'repeat' END], lambda fault: fault IS NOT NULL) AS faults
FROM l
"""

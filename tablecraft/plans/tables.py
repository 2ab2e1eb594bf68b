"""Table maintenance and reconciliation jobs over the order-line table.

These are the housekeeping jobs a data team runs beside the dashboard:
file statistics, compaction of small files, clustering for point lookups,
partition skew checks, guarded appends and table comparisons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators.conform import SchemaMismatch
from tablecraft.operators.maintenance import compact, file_stats, zorder
from tablecraft.operators.ordering import global_row_number as number_rows
from tablecraft.operators.ordering import partition_row_counts as count_partition_rows
from tablecraft.operators.ordering import sort_within_partitions as sort_in_partitions
from tablecraft.operators.reconcile import append_enforced, append_evolving, read_evolving, table_diff as diff_tables
from tablecraft.plans.retail import (
    COUNTRY_FOLDER,
    FILED_LINES,
    RETAIL_UPSERT_SQL,
    period_counts,
    read_invoice_changes,
    read_invoice_lines,
    retail_corrections_upsert,
)
from tablecraft.sources.files import with_folders, write_partitioned
from tablecraft.sources.schemas import INVOICE_LINES
from tablecraft.workspace import run_folder, shared_root

LINE_COLUMNS = INVOICE_LINES.fieldNames()


def _lines_by_country(spark: SparkSession, data_dir: str, max_rows_per_file: int | None = None) -> str:
    path = run_folder(spark, "lines_by_country") + "/table"
    write_partitioned(with_folders(read_invoice_lines(spark, data_dir), ["country"]), path, [COUNTRY_FOLDER], max_records_per_file=max_rows_per_file)
    return path


def table_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data files and bytes of the country-partitioned order-line table, per partition and overall."""
    return file_stats(spark, _lines_by_country(spark, data_dir))


def compact_small_files(spark: SparkSession, data_dir: str, rows_per_small_file: int = 1000) -> DataFrame:
    """Order lines stored as many small files per country, rewritten into fewer large files.

    The table first lands the way streaming ingest leaves it, with at most
    ``rows_per_small_file`` rows per file; the compaction writes a new copy
    and the old one stays readable.
    """
    small = _lines_by_country(spark, data_dir, max_rows_per_file=rows_per_small_file)
    compacted = run_folder(spark, "lines_compacted") + "/table"
    compact(spark, small, compacted, [COUNTRY_FOLDER], schema=FILED_LINES)
    return spark.read.schema(INVOICE_LINES).parquet(compacted).select(*LINE_COLUMNS)


def zorder_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines rewritten so nearby stock codes and customers share files, per country."""
    source = _lines_by_country(spark, data_dir)
    clustered = run_folder(spark, "lines_zorder") + "/table"
    zorder(spark, source, clustered, [], ["stock_code", "customer_id"], schema=FILED_LINES, filed_by=["country"])
    return spark.read.schema(INVOICE_LINES).parquet(clustered).select(*LINE_COLUMNS)


def partition_row_counts(spark: SparkSession, data_dir: str, partitions: int = 8) -> DataFrame:
    """Rows per in-memory partition after distributing order lines by customer, to spot skew."""
    return count_partition_rows(read_invoice_lines(spark, data_dir), partitions, by=["customer_id"])


def sort_within_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines sorted by invoice (newest first) inside each scan partition only, without a shuffle."""
    lines = read_invoice_lines(spark, data_dir)
    return sort_in_partitions(lines, [F.col("invoice_no").desc(), F.col("stock_code").asc_nulls_first()])


def global_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line numbered 1..n in one global order of all its columns."""
    lines = read_invoice_lines(spark, data_dir)
    order = [
        F.col(c).asc_nulls_first()
        for c in [
            "invoice_no",
            "stock_code",
            "description",
            "quantity",
            "unit_price",
            "customer_id",
            "country",
            "invoice_date",
        ]
    ]
    numbered = number_rows(lines, order, name="row_num")
    return numbered.select("row_num", *LINE_COLUMNS)


def table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that differ between the order lines and the lines after the correction upsert."""
    left = read_invoice_lines(spark, data_dir)
    right = retail_corrections_upsert(spark, data_dir)
    return diff_tables(left, right)


def append_schema_enforced(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer-counts table after a conforming batch is appended and a raw-lines batch is refused."""
    shared_root(spark)
    # One scan of the lines gives both periods' counts (small; staged once).
    counts = period_counts(read_invoice_lines(spark, data_dir)).checkpoint(eager=True)
    path = run_folder(spark, "counts_enforced") + "/table"
    counts.where(F.col("is_history")).drop("is_history").write.parquet(path)
    reordered = counts.where(~F.col("is_history")).select("total_orders", "country", "customer_id")
    append_enforced(spark, path, reordered)
    try:
        append_enforced(spark, path, read_invoice_lines(spark, data_dir))
    except SchemaMismatch:
        pass  # refused as intended; the table is unchanged
    else:
        raise AssertionError("a batch of raw order lines was appended to the counts table")
    return spark.read.parquet(path).select("customer_id", "country", "total_orders")


def append_schema_evolving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines after appending the correction batch with a new ``source_batch`` column."""
    path = run_folder(spark, "lines_evolving") + "/table"
    read_invoice_lines(spark, data_dir).write.parquet(path)
    batch = read_invoice_changes(spark, data_dir).withColumn("source_batch", F.lit("changes"))
    try:
        append_evolving(spark, path, batch, evolve=False)
    except SchemaMismatch:
        pass  # without the switch a new column is refused
    else:
        raise AssertionError("a batch with a new column was appended without schema evolution")
    append_evolving(spark, path, batch, evolve=True)
    return read_evolving(spark, path).select(*LINE_COLUMNS, "source_batch")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

PARTITION_ROW_TOTAL_SQL = "SELECT count(*) AS n FROM invoice_lines"

GLOBAL_ROW_NUMBER_SQL = """
SELECT (row_number() OVER (ORDER BY invoice_no NULLS FIRST, stock_code NULLS FIRST,
        description NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST,
        customer_id NULLS FIRST, country NULLS FIRST, invoice_date NULLS FIRST))::BIGINT AS row_num,
       invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
FROM invoice_lines
"""

SAME_LINES_SQL = "SELECT * FROM invoice_lines"

COUNTS_AFTER_ENFORCED_APPEND_SQL = """
WITH l AS (SELECT customer_id, country,
                  coalesce(try_strptime(invoice_date, '%m/%d/%Y %H:%M') < TIMESTAMP '2023-11-01', false) AS hist
           FROM invoice_lines)
SELECT customer_id, country, count(*)::BIGINT AS total_orders FROM l WHERE hist GROUP BY ALL
UNION ALL
SELECT customer_id, country, count(*)::BIGINT AS total_orders FROM l WHERE NOT hist GROUP BY ALL
"""

LINES_AFTER_EVOLVING_APPEND_SQL = """
SELECT *, NULL::VARCHAR AS source_batch FROM invoice_lines
UNION ALL
SELECT invoice_no, stock_code, description, quantity::INTEGER, invoice_date, unit_price, customer_id, country,
       'changes' AS source_batch
FROM invoice_changes
"""

TABLE_DIFF_SQL = f"""
WITH upserted AS ({RETAIL_UPSERT_SQL})
SELECT 'left_only' AS side, * FROM (SELECT * FROM invoice_lines EXCEPT ALL SELECT * FROM upserted)
UNION ALL
SELECT 'right_only' AS side, * FROM (SELECT * FROM upserted EXCEPT ALL SELECT * FROM invoice_lines)
"""

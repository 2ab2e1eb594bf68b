"""File readers and writers.

Readers take a declared schema whenever one is known, so defining a scan
runs no inference job. Writers refuse an existing folder unless the caller
asks for another save mode, so nothing here removes data by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablecraft.workspace import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A source table stored as ``<data_dir>/<name>.parquet``; the schema comes from the footer."""
    return spark.read.parquet(table_path(data_dir, name))


def read_parquet(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """A Parquet folder, self-described or under a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    sep: str = ",",
    header: bool = True,
    infer: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Delimited text.

    With a schema nothing is inferred and no job runs at definition time.
    Without one, columns are all strings (``infer=False``) or inferred by an
    extra pass over the data (``infer=True``). Header lines of every file are
    skipped when ``header`` is set. ``multiline`` reads quoted fields that
    span lines (with doubled quotes as escapes); such a file cannot be split,
    so parallelism is one task per file.
    """
    reader = spark.read.option("sep", sep).option("header", header)
    if multiline:
        reader = reader.option("multiLine", True).option("quote", '"').option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    # Keep text exactly as stored.
    reader = reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    return reader.csv(path)


def read_json_lines(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    corrupt_column: str | None = None,
) -> DataFrame:
    """JSON lines, inferred (one pass) or under a declared nested schema.

    With ``corrupt_column`` set, malformed lines are kept with every parsed
    field null and the raw line in that column.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if corrupt_column:
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", corrupt_column)
    return reader.json(path)


def write_parquet(df: DataFrame, path: str, compression: str = "snappy", mode: str = "errorifexists") -> None:
    """Write compressed Parquet into ``path`` (an existing folder is refused unless ``mode`` says otherwise)."""
    df.write.mode(mode).option("compression", compression).parquet(path)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: list[str],
    mode: str = "errorifexists",
    max_records_per_file: int | None = None,
    under: dict[str, int | str] | None = None,
    filed_by: list[str] | None = None,
) -> None:
    """Write Parquet laid out in one folder per value of ``partition_cols``.

    These folders can lie in one for each fixed value in ``under``, and hold
    one for each value of the text columns ``filed_by``, as ``with_folders``
    copies them. Such values are added only where rows are written, so the
    shuffle before it doesn't carry them.

    With adaptive execution on, rows are first rebalanced on the partition
    columns so each task writes few partition folders, and a hot value is
    split over several tasks. Without it the rebalance would be a plain hash
    repartition that sends a hot value to one task, so rows are written
    where they are instead (more files, no skew).
    """
    adaptive = str(df.sparkSession.conf.get("spark.sql.adaptive.enabled", "true")).lower() == "true"
    under, filed_by = under or {}, filed_by or []
    clustered = df.hint("rebalance", *partition_cols, *filed_by) if adaptive else df
    filed = with_folders(clustered.withColumns({name: F.lit(value) for name, value in under.items()}), filed_by)
    writer = filed.write.mode(mode).partitionBy(*under, *partition_cols, *map(folder_column, filed_by))
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    writer.parquet(path)


def folder_column(name: str) -> str:
    """The column that names the folders of a table filed by the text column ``name``."""
    return f"{name}_folder"


def with_folders(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with a copy of each text column to name partition folders by.

    Folder names can't tell an empty text from null, and readers guess a type
    from them. So the column itself stays in the files, and its copy decides
    where a row is filed.
    """
    return df.withColumns({folder_column(c): df[c] for c in columns})


def write_n_files(df: DataFrame, path: str, n: int, mode: str = "errorifexists") -> None:
    """Write exactly ``n`` part files (empty partitions still produce no file)."""
    df.repartition(n).write.mode(mode).parquet(path)


def write_orc(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).orc(path)


def read_orc(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.orc(path)


def write_text_lines(df: DataFrame, column: str, path: str, mode: str = "errorifexists") -> None:
    """Write one string column as plain text, one line per row."""
    df.select(column).write.mode(mode).text(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain text, one row per line in a single ``value`` column."""
    return spark.read.text(path)


def quote_ident(name: str) -> str:
    """Back-quote an identifier for generated SQL (names may hold hyphens)."""
    return "`" + name.replace("`", "``") + "`"


def release_name(spark: SparkSession, name: str) -> None:
    """Free a catalog name whose files the catalog does not own; a managed table of that name is an error."""
    if spark.catalog.tableExists(quote_ident(name)):
        kind = spark.catalog.getTable(quote_ident(name)).tableType
        if kind == "MANAGED":
            raise ValueError(f"{name} is a managed table; dropping it would delete its data")
        spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {quote_ident(name)}")


def replace_cached_table(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Cache ``df`` under ``name`` for SQL and return it; an earlier cache of that name is released first."""
    if spark.catalog.tableExists(name) and spark.catalog.isCached(name):
        spark.catalog.uncacheTable(name)
    df.createOrReplaceTempView(name)
    spark.catalog.cacheTable(name)
    return spark.table(name)


def register_external_table(
    spark: SparkSession, name: str, path: str, partition_cols: list[str] | None = None
) -> DataFrame:
    """Name an existing Parquet folder in the catalog and return the table.

    The table inherits the files' schema and partition folders. Dropping the
    name later keeps the files, because the catalog does not own them.
    """
    release_name(spark, name)
    spark.catalog.createTable(name, path=path, source="parquet")
    if partition_cols:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def query_path(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """SQL directly over an unregistered folder: ``SELECT * FROM parquet.`path```."""
    return spark.sql(f"SELECT * FROM {fmt}.{quote_ident(path)}")

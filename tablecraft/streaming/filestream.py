"""File-based streams that end when the available input is processed.

Every stream here runs with ``trigger(availableNow=True)``: it processes all
files present when it starts, in micro-batches bounded by
``maxFilesPerTrigger``, then stops. Progress lives in a checkpoint folder on
shared storage, so running the same query again (after a stop, a crash or
the loss of executors) resumes after the last committed batch and never
writes a batch twice. The Parquet sink records committed files in its own
log, so readers never see files of an unfinished batch.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablecraft.sources.files import quote_ident, release_name

#: Rows that one micro-batch takes at most, unless a job asks for more.
MOST_ROWS = 1_000_000


def batch_rows(rows: int, least: int, batches: int = 10) -> int:
    """Rows for each micro-batch of a replay of ``rows`` rows.

    Every micro-batch has a fixed cost, however few rows it holds. So a longer
    replay comes in larger batches rather than in more of them, up to
    ``MOST_ROWS``; a short one comes in batches of ``least``.
    """
    return max(least, min(math.ceil(rows / batches), MOST_ROWS))


def file_stream(
    spark: SparkSession,
    path: str,
    fmt: str,
    schema: StructType,
    max_files_per_trigger: int | None = 1,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A stream over the files arriving in ``path``, under a declared schema; without a limit a batch takes all new files."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path)


def run_to_table(
    stream: DataFrame,
    output_path: str,
    checkpoint: str,
    query_name: str,
    table_name: str | None = None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    partition_cols: list[str] | None = None,
) -> int:
    """Append ``stream`` (optionally transformed) to a Parquet folder until the input is used up.

    Returns the number of micro-batches with input among the run's recent
    progress reports (Spark keeps the last 100 by default). When
    ``table_name`` is given the output folder is registered under that name
    so it can be queried by SQL while and after the stream runs.
    """
    spark = stream.sparkSession
    shaped = transform(stream) if transform else stream
    if table_name:
        # Named before the first batch, so SQL can query it while the stream runs.
        register_stream_output(spark, table_name, output_path, shaped.schema, partition_cols)
    batches = _finished(_started(shaped, output_path, checkpoint, query_name, partition_cols))
    if table_name:
        spark.catalog.refreshTable(table_name)
    return batches


def run_side_by_side(streams: Sequence[DataFrame], output_path: str, checkpoint: str, table_name: str) -> int:
    """Append several streams of the same columns to one table, all at once, until their input is used up.

    Every micro-batch has a fixed cost, so many small ones take less time in
    several streams. Each stream has its own checkpoint and its own numbered
    folder under ``output_path``, so a restart must pass the same streams in
    the same order. ``table_name`` names a view of all folders. Returns the
    number of micro-batches, counted as in ``run_to_table``.
    """
    spark = streams[0].sparkSession
    names = [f"{table_name}_{i}" for i in range(len(streams))]
    for i, (name, stream) in enumerate(zip(names, streams, strict=True)):
        register_stream_output(spark, name, f"{output_path}/{i}", stream.schema)
    release_name(spark, table_name)
    spark.sql(f"CREATE VIEW {quote_ident(table_name)} AS " + " UNION ALL ".join(f"SELECT * FROM {quote_ident(name)}" for name in names))
    queries: list[StreamingQuery] = []
    try:
        for i, (name, stream) in enumerate(zip(names, streams, strict=True)):
            queries.append(_started(stream, f"{output_path}/{i}", f"{checkpoint}/{i}", name))
        batches = sum(map(_finished, queries))
    finally:
        # If one stream fails, the others stop too; the next run resumes them all.
        for query in queries:
            query.stop()
    for name in names:
        spark.catalog.refreshTable(name)
    return batches


def _started(shaped: DataFrame, output_path: str, checkpoint: str, query_name: str, partition_cols: list[str] | None = None) -> StreamingQuery:
    writer = (
        shaped.writeStream.format("parquet")
        .queryName(query_name)
        .option("checkpointLocation", checkpoint)
        .option("path", output_path)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    return writer.start()


def _finished(query: StreamingQuery) -> int:
    """Wait for the end of a stream; the number of its recent micro-batches with input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return sum(1 for p in query.recentProgress if p.get("numInputRows", 0) > 0)


def register_stream_output(
    spark: SparkSession,
    table_name: str,
    output_path: str,
    schema: StructType,
    partition_cols: list[str] | None = None,
) -> None:
    """Name a stream's Parquet output folder, with its declared schema, so SQL can query it."""
    cols = ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(quote_ident(c) for c in partition_cols)})" if partition_cols else ""
    release_name(spark, table_name)
    spark.sql(f"CREATE TABLE {quote_ident(table_name)} ({cols}) USING parquet{parts} LOCATION '{output_path}'")


def read_stream_output(spark: SparkSession, output_path: str) -> DataFrame:
    """The committed rows of a stream's Parquet output (files of unfinished batches are ignored)."""
    return spark.read.parquet(output_path)

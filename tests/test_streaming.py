"""File streams: one file per micro-batch, restart from the checkpoint without loss or repeats."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tablecraft.plans import edits, sensors
from tablecraft.streaming.filestream import MOST_ROWS, batch_rows, file_stream, read_stream_output, run_to_table


def _write_files(spark, path, start, files, rows_per_file=5):
    for f in range(files):
        first = start + f * rows_per_file
        spark.range(first, first + rows_per_file).coalesce(1).write.mode("append").parquet(path)


def test_restart_resumes_without_loss_or_repeats(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    incoming, out, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    _write_files(spark, incoming, 0, 3)
    schema = spark.read.parquet(incoming).schema

    def run():
        stream = file_stream(spark, incoming, "parquet", schema, max_files_per_trigger=1)
        return run_to_table(stream, out, ckpt, "restart_test", "restart_test", lambda s: s.withColumn("twice", F.col("id") * 2))

    assert run() == 3  # one micro-batch per file
    assert run() == 0  # nothing new: the restart commits no batch
    _write_files(spark, incoming, 15, 2)
    assert run() == 2
    ids = sorted(r["id"] for r in read_stream_output(spark, out).collect())
    assert ids == list(range(25))
    assert spark.table("restart_test").count() == 25


def test_streams_side_by_side_resume_without_loss_and_fill_one_table(spark, tmp_path):
    feeds = [f"{tmp_path}/in/file=*{digit}" for digit in range(3)]

    def arrive(*files):
        for n in files:
            # Readings and garbled lines made up for the test.
            lines = spark.createDataFrame([(f'{{"device": "d{n}", "seq_index": {n}}}',), (f"#garbled {n}",)], "value string")
            lines.coalesce(1).write.text(f"{tmp_path}/in/file={n}")

    def run():
        return sensors.ingest_activity_stream(spark, feeds, f"{tmp_path}/out", f"{tmp_path}/checkpoint", "side_by_side_test")

    arrive(0, 1, 10)
    assert run() == 3  # one micro-batch per file, none for the feed without files
    arrive(2, 11, 21)
    assert run() == 3 and run() == 0
    expected = sorted([(f"d{n}", None) for n in (0, 1, 2, 10, 11, 21)] + [(None, f"#garbled {n}") for n in (0, 1, 2, 10, 11, 21)], key=str)
    for table in (sensors.read_activity_table(spark, f"{tmp_path}/out", len(feeds)), spark.table("side_by_side_test")):
        assert sorted(((r.device, r.corrupt_record) for r in table.collect()), key=str) == expected


def test_a_long_replay_comes_in_larger_batches_not_in_more():
    assert batch_rows(0, least=500) == batch_rows(5_000, least=500) == 500
    assert all(-(-rows // batch_rows(rows, least=500)) <= 10 for rows in (5_001, 600_000, 3_600_000))
    assert batch_rows(10**9, least=500) == MOST_ROWS


def test_gaps_in_the_sequence_numbers_cost_no_batches(spark, tmp_path, monkeypatch):
    # Notifications made up for the test.
    rows = [(seq, None, '{"delta": 1}') for seq in (40, 0, 30, 10, 20)]
    feed = spark.createDataFrame(rows, "feed_seq long, received_at timestamp, body string")
    feed.write.parquet(f"{tmp_path}/edit_feed.parquet")
    taken = []

    def run(*args, **kwargs):
        taken.append(run_to_table(*args, **kwargs))

    monkeypatch.setattr(edits, "run_to_table", run)
    replayed = edits.edits_stream_replay(spark, str(tmp_path), rows_per_batch=2)
    assert taken == [1, 1, 1]
    assert sorted(r.feed_seq for r in replayed.collect()) == [0, 10, 20, 30, 40]

"""The activity timeline under late, repeated and restarted input, and activity recognition."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from oracle import assert_same_bag
from pyspark.sql import functions as F

from tablecraft.plans import activity
from tablecraft.plans.sensors import read_sensor_readings
from tablecraft.streaming.filestream import file_stream

SCHEMA = "reading_id bigint, device string, recorded_at timestamp_ntz, gt string"


def plain_bouts(rows):
    bouts = []
    for _, device, at, gt in sorted({r for r in rows if r[3] is not None}, key=lambda r: (r[1], r[2], r[0])):
        if bouts and bouts[-1][0] == device and bouts[-1][2] == gt:
            bouts[-1][4:] = [at, bouts[-1][5] + 1]
        else:
            number = bouts[-1][1] + 1 if bouts and bouts[-1][0] == device else 1
            bouts.append([device, number, gt, at, at, 1])
    return Counter(map(tuple, bouts))


def timeline(spark, folder):
    return Counter(map(tuple, activity.read_timeline(spark, folder).collect()))


def test_late_readings_lengthen_split_and_join_bouts(spark, tmp_path):
    start = dt.datetime(2024, 5, 1, 22)
    rng = random.Random(4)
    rows = [(i, f"d{i % 2}", start + dt.timedelta(minutes=5 * (i // 2)), rng.choice(["sit", "sit", "walk", None])) for i in range(160)]
    rows += [(1000 + i, "quiet", start + dt.timedelta(hours=9 * i), "sit") for i in range(9)]
    rng.shuffle(rows)
    arrived = []
    incoming, folder = f"{tmp_path}/incoming", f"{tmp_path}/timeline"
    for part in range(4):
        batch = rows[part::4] + rng.sample(rows[: part * 10 + 5], 5)  # made-up repeats of any age
        arrived += batch
        spark.createDataFrame(batch, SCHEMA).repartition(3).write.mode("append").parquet(incoming)
        files = 1 if part % 2 else None
        activity.keep_timeline(file_stream(spark, incoming, "parquet", spark.read.parquet(incoming).schema, max_files_per_trigger=files), folder)
        assert timeline(spark, folder) == plain_bouts(arrived)
    # A batch that comes again after a restart changes nothing.
    activity.update_timeline(spark.createDataFrame(rows[:9], SCHEMA).withColumn("gt", F.lit("new")), 0, folder)
    assert timeline(spark, folder) == plain_bouts(rows)


def test_a_batch_that_died_is_not_seen(spark, tmp_path, monkeypatch):
    folder, rows = f"{tmp_path}/timeline", [(1, "d", dt.datetime(2024, 5, 1), "sit"), (2, "d", dt.datetime(2024, 5, 2), "sit")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/incoming")

    def run():
        activity.keep_timeline(file_stream(spark, f"{tmp_path}/incoming", "parquet", spark.read.parquet(f"{tmp_path}/incoming").schema), folder)

    def broken(readings):
        raise RuntimeError("made up for the test")

    with monkeypatch.context() as patched:
        patched.setattr(activity, "pieces_of_days", broken)
        with pytest.raises(Exception, match="made up for the test"):
            run()
    assert timeline(spark, folder) == Counter()
    run()
    assert timeline(spark, folder) == plain_bouts(rows)


def test_bouts_match_sql(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        assert_same_bag(activity.activity_bouts(spark, folder), folder, activity.ACTIVITY_BOUTS_SQL)


def test_windows_match_a_plain_computation(spark, odd_dir):
    readings = read_sensor_readings(spark, odd_dir)
    once = {r.reading_id: r for r in readings.collect() if None not in (r.gt, r.x, r.y, r.z)}.values()
    groups = {}
    for r in once:
        start = r.recorded_at.replace(minute=r.recorded_at.minute // 10 * 10, second=0, microsecond=0)
        groups.setdefault((r.device, start), []).append(r)
    expected = {}
    for key, members in groups.items():
        counts = Counter(r.gt for r in members)
        expected[key] = (min(counts, key=lambda gt: (-counts[gt], gt)), max(r.z for r in members), sum(r.x for r in members) / len(members))
    found = {(r.device, r.window_start): (r.activity, r.z_most, r.x_mean) for r in activity.activity_windows(readings.union(readings)).collect()}
    assert {k: v[:2] for k, v in found.items()} == {k: v[:2] for k, v in expected.items()}
    assert {k: v[2] for k, v in found.items()} == pytest.approx({k: v[2] for k, v in expected.items()})


def test_recognition_beats_the_most_frequent_activity(spark, sf_mid):
    found = activity.activity_recognition_model(spark, sf_mid).collect()
    right = sum(r.activity == r.prediction for r in found)
    assert right > max(Counter(r.activity for r in found).values())

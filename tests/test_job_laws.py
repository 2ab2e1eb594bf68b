"""Laws of the jobs whose results SQL cannot state exactly (estimates, layouts, samples)."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from tablecraft.plans import edits, listings, pageviews, people, retail, tables


def test_approximate_distinct_is_within_five_percent(spark, sf_mid):
    exact = pageviews.distinct_articles(spark, sf_mid).first()[0]
    estimate = pageviews.distinct_articles_approx(spark, sf_mid).first()[0]
    assert abs(estimate - exact) <= 0.05 * exact


def test_approximate_quartiles_have_a_small_rank_error(spark, sf_mid):
    prices = [(r["room_type"], r["price"]) for r in listings._prices_by_room(spark, sf_mid).collect()]
    for row in listings.listings_price_quantiles_approx(spark, sf_mid).collect():
        values = sorted(p for g, p in prices if g == row["room_type"])
        n = len(values)
        assert row["n"] == n and row["min"] == values[0] and row["max"] == values[-1]
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            exact_rank = max(1, math.ceil(p * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == row[name]]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_sample_is_a_layout_independent_growing_subset(spark, sf_mid):
    small = {r["feed_seq"] for r in edits.edits_sample_rows(spark, sf_mid, fraction=0.1).collect()}
    large = {r["feed_seq"] for r in edits.edits_sample_rows(spark, sf_mid, fraction=0.3).collect()}
    everything = edits.read_edit_feed(spark, sf_mid)
    assert small <= large <= {r["feed_seq"] for r in everything.collect()}
    share = len(large) / everything.count()
    assert abs(share - 0.3) < 0.05


def test_partition_counts_keep_customers_together(spark, sf_mid):
    counts = tables.partition_row_counts(spark, sf_mid, partitions=8).collect()
    assert sorted(r["partition_id"] for r in counts) == list(range(8))
    lines = retail.read_invoice_lines(spark, sf_mid)
    assert sum(r["row_count"] for r in counts) == lines.count()
    wholesale = lines.where(F.col("customer_id") == 10001).count()
    assert max(r["row_count"] for r in counts) >= wholesale


def test_file_stats_overall_row_is_the_sum(spark, sf_small):
    rows = tables.table_file_stats(spark, sf_small).collect()
    overall = [r for r in rows if r["partition"] is None]
    parts = [r for r in rows if r["partition"] is not None]
    assert len(overall) == 1 and parts
    assert overall[0]["file_count"] == sum(r["file_count"] for r in parts)
    assert overall[0]["total_bytes"] == sum(r["total_bytes"] for r in parts)


def test_dedup_writes_exactly_eight_files(spark, sf_mid):
    out = people.people_dedup_normalized(spark, sf_mid)
    files = {f for f in out.inputFiles()}
    assert len(files) == 8


def test_fingerprints_cover_every_salary(spark, sf_small):
    out = people.answer_fingerprint(spark, sf_small).collect()
    assert out[0]["value_text"] == "8" and out[0]["fingerprint"] == 1276280174
    assert out[1]["value_text"] == "100000" and out[1]["fingerprint"] == 972882115
    assert len(out) == 2 + people.read_people(spark, sf_small).count()
    assert all(r["fingerprint"] >= 0 for r in out)


def test_ranks_are_consecutive(spark, sf_mid):
    ranks = sorted(r["rank"] for r in retail.customer_top_totals(spark, sf_mid).collect())
    assert ranks == list(range(1, len(ranks) + 1))


def test_version_history_and_retention(spark, sf_small):
    hist = retail.table_version_history(spark, sf_small).collect()
    assert [r["version"] for r in hist] == [1, 0] and [r["operation"] for r in hist] == ["MERGE", "WRITE"]
    later = dt.datetime.now(dt.timezone.utc) + dt.timedelta(days=30)
    report = {r["version"]: r for r in retail.snapshot_retention_report(spark, sf_small, now=later).collect()}
    assert report[0]["expired"] is True and report[1]["expired"] is False
    with pytest.raises(ValueError):
        retail.snapshot_retention_report(spark, sf_small, retain_hours=24)


def test_run_search_takes_the_latest_run(spark, sf_small):
    runs_path = tempfile.mkdtemp(prefix="runs-") + "/runs"
    listings.record_runs(spark, sf_small, runs_path)
    listings.record_runs(spark, sf_small, runs_path)
    runs = spark.read.schema(listings.RUNS_SCHEMA).parquet(runs_path)
    assert runs.count() == 6
    latest = runs.orderBy(F.col("started_at").desc(), F.col("run_id").desc()).first()
    found = listings.search_runs(runs).first()
    assert found["run_id"] == latest["run_id"] and found["runs"] == 6
    assert listings.search_runs(runs, max_rmse=0.0).first()["runs"] == 0
    assert all(os.path.isdir(r["model_path"].replace("file:", "")) for r in runs.collect())


def test_orc_and_text_copies_agree_with_the_table(spark, sf_small):
    out = pageviews.article_hours_orc_text(spark, sf_small)
    assert out.count() == pageviews.read_article_hours(spark, sf_small).count()
    assert out.where(F.col("line").isNull()).isEmpty()


def test_inferred_tsv_types(spark, sf_small):
    df = pageviews.pageviews_tsv_inferred(spark, sf_small)
    types = dict(df.dtypes)
    assert types["requests"] == "int" and types["project"] == "string"
    expected = duckdb.sql(f"SELECT count(*) FROM '{sf_small}/article_hours.parquet'").fetchall()[0][0]
    assert df.count() == expected


def test_all_feature_price_models_beat_bedrooms_alone(spark, sf_mid):
    runs = {r["run_name"]: r["metrics"] for r in listings.listings_experiment_runs(spark, sf_mid).collect()}
    assert runs["price-all-features"]["mae"] < runs["price-bedrooms"]["mae"]
    assert runs["log-price-all-features"]["mae"] < runs["price-bedrooms"]["mae"]


def test_version_diff_equals_the_batch_lines_of_the_country(spark, sf_mid):
    diff = retail.customer_counts_version_diff(spark, sf_mid, country="Batavia").first()
    _, batch = retail.split_history(retail.read_invoice_lines(spark, sf_mid))
    assert diff["new_entries"] == batch.where(F.col("country") == "Batavia").count()
    assert diff["total_v1"] - diff["total_v0"] == diff["new_entries"]


def test_penalty_path_shrinks_with_the_penalty(spark, sf_mid):
    from tablecraft.plans import housing

    rows = housing.housing_penalty_path(spark, sf_mid).collect()
    by_step = {}
    for r in rows:
        by_step.setdefault((r["step"], r["alpha"]), []).append(r["coefficient"])
    steps = sorted(by_step)
    alphas = [a for _, a in steps]
    assert alphas == sorted(alphas, reverse=True)
    norms = [sum(abs(c) for c in by_step[s]) for s in steps]
    assert norms[0] < 1e-6
    assert all(later >= earlier - 1e-6 for earlier, later in zip(norms, norms[1:]))


def test_training_shards_get_one_folder_each(spark, sf_mid):
    from tablecraft.plans import housing

    out = housing.housing_training_shards(spark, sf_mid)
    folders = {os.path.basename(os.path.dirname(f)) for f in out.inputFiles()}
    assert folders == {f"shard={i}" for i in range(8)}
    assert all(len(r["features"]) == 8 for r in out.collect())


def test_dropping_the_table_name_keeps_the_files(spark, sf_small):
    from tablecraft.sources.files import query_path

    name, path = retail.ingest_retail_lines(spark, sf_small, table_name="lines_for_drop_test")
    expected = spark.table(name).count()
    spark.sql(f"DROP TABLE {name}")
    assert not spark.catalog.tableExists(name)
    assert query_path(spark, path).count() == expected == retail.read_invoice_lines(spark, sf_small).count()


def test_quarantine_holds_exactly_the_malformed_bodies(spark, sf_small):
    out = edits.edits_json_ingest(spark, sf_small)
    bad = out.where(F.col("corrupt_record").isNotNull())
    assert bad.where(F.col("channel").isNotNull() | F.col("delta").isNotNull()).isEmpty()
    assert out.count() == edits.read_edit_feed(spark, sf_small).count()

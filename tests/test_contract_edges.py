"""Edge cases of ingestion, appends, diffs and statistics, on rows made up for the tests."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablecraft.operators import maintenance
from tablecraft.operators.maintenance import compact, zorder
from tablecraft.operators.reconcile import diff_with_tolerance, table_diff
from tablecraft.operators.stats import corr_with
from tablecraft.plans import housing, retail, tumors
from tablecraft.sources.files import register_external_table, with_folders, write_partitioned
from tablecraft.sources.schemas import INVOICE_LINES


def test_an_earlier_ingest_does_not_see_a_later_append(spark, sf_small):
    ingested = retail.retail_lines_ingest(spark, sf_small)
    before = ingested.count()
    assert retail.retail_lines_append(spark, sf_small).count() > before
    assert ingested.count() == before


def test_a_managed_table_is_never_dropped(spark, tmp_path):
    spark.range(3).write.saveAsTable("kept_by_its_owner")
    spark.range(5).write.parquet(f"{tmp_path}/other")
    with pytest.raises(ValueError):
        register_external_table(spark, "kept_by_its_owner", f"{tmp_path}/other")
    assert spark.table("kept_by_its_owner").count() == 3


def test_one_sided_keys_report_all_columns(spark):
    left = spark.createDataFrame([(1, 1.0, None), (2, 1.0, 1.0)], "k int, a double, b double")
    right = spark.createDataFrame([(2, 1.0, 1.0)], "k int, a double, b double")
    assert sorted((r.k, r.column_name) for r in diff_with_tolerance(left, right, "k").collect()) == [(1, "a"), (1, "b")]


def test_bag_difference_repeats_rows_with_one_grouped_sum(spark):
    left = spark.createDataFrame([(1,), (1,), (1,), (None,)], "n int")
    found = table_diff(left, spark.createDataFrame([(1,), (2,), (2,)], "n int"))
    assert sorted(map(str, found.collect())) == sorted(
        ["Row(side='left_only', n=1)"] * 2 + ["Row(side='left_only', n=None)"] + ["Row(side='right_only', n=2)"] * 2
    )
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 1


def test_a_constant_column_has_no_correlation(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.0), (3.0, 5.0, 6.0)], "x double, c double, y double")
    found = dict(map(tuple, corr_with(df, ["x", "c"], "y").collect()))
    assert found["c"] is None and abs(found["x"] - 1) < 1e-12


def test_a_signed_code_is_not_plain_digits(spark, tmp_path):
    lines = spark.createDataFrame([("+22837",), (" 022837",), ("22837",)], "stock_code string")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in INVOICE_LINES.fields if f.name != "stock_code"]
    lines.select("*", *missing).select(*INVOICE_LINES.fieldNames()).write.parquet(f"{tmp_path}/invoice_lines.parquet")
    assert sorted(r.stock_code for r in retail.stock_code_lookup(spark, str(tmp_path)).collect()) == [" 022837", "22837"]


def test_cross_validation_runs_its_fits_one_after_another(spark, sf_small, monkeypatch):
    seen = []

    class Stop(Exception):
        pass

    def recorded(**settings):
        seen.append(settings["parallelism"])
        raise Stop

    for module, call in ((housing, lambda: housing.tune_regression(spark, sf_small, "unused")), (tumors, lambda: tumors.tumor_tune_classifier(spark, sf_small))):
        monkeypatch.setattr(module, "CrossValidator", recorded)
        with pytest.raises(Stop):
            call()
    assert seen == [1, 1]


def test_rewrites_keep_partition_text_that_reads_as_a_number(spark, tmp_path):
    schema = StructType.fromDDL("a int, b int, country string")
    rows = [(1, 2, "007"), (1, 2, "007"), (3, None, "12"), (None, 4, None)]
    spark.createDataFrame(rows, schema).write.partitionBy("country").parquet(f"{tmp_path}/old")
    compact(spark, f"{tmp_path}/old", f"{tmp_path}/compacted", ["country"], schema=schema)
    zorder(spark, f"{tmp_path}/old", f"{tmp_path}/clustered", ["country"], ["a", "b"], schema=schema)
    for name in ("compacted", "clustered"):
        found = spark.read.schema(schema).parquet(f"{tmp_path}/{name}").select("a", "b", "country")
        assert Counter(map(tuple, found.collect())) == Counter(rows)


def test_clustering_copies_folder_names_after_the_shuffle(spark, tmp_path, monkeypatch):
    copied = []
    monkeypatch.setattr(maintenance, "with_folders", lambda df, columns: copied.append(with_folders(df, columns)) or copied[-1])
    schema = StructType.fromDDL("a int, b int, country string, country_folder string")
    rows = [(1, 2, "007"), (1, 2, "007"), (3, None, ""), (None, 4, None), (None, None, "x=y/z")] + [(7, 7, "hot")] * 500
    write_partitioned(with_folders(spark.createDataFrame(rows, "a int, b int, country string"), ["country"]), f"{tmp_path}/old", ["country_folder"])
    for keys in (["a"], ["a", "b"]):
        target = f"{tmp_path}/by_{len(keys)}"
        zorder(spark, f"{tmp_path}/old", target, [], keys, schema=schema, filed_by=["country"])
        found = spark.read.schema(schema).parquet(target)
        assert Counter(map(tuple, found.select("a", "b", "country").collect())) == Counter(rows)
        assert found.where("country_folder <> country").isEmpty()
        assert len({f.name for f in (tmp_path / f"by_{len(keys)}" / "country_folder=hot").glob("*.parquet")}) > 1
        above, below = copied[-1]._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")
        assert "country_folder" in above and "country_folder" not in below.split("Relation")[0]
    with pytest.raises(ValueError, match="partition columns"):
        zorder(spark, f"{tmp_path}/old", f"{tmp_path}/none", [], ["country", "a"], schema=schema, filed_by=["country"])

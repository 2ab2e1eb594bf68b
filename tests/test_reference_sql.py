"""Every job that SQL can state is compared with its DuckDB reference query.

The small tables check the ordinary case; the odd tables (nulls, repeated
rows and repeated keys) check the edge cases.
"""

from __future__ import annotations

import importlib

import pytest
from oracle import assert_same_bag

# (plan module, job function, reference SQL constant)
CASES = [
    ("retail", "customer_counts_nightly", "CUSTOMER_COUNTS_MERGED_SQL"),
    ("retail", "customer_counts_as_of", "CUSTOMER_COUNTS_BOTH_VERSIONS_SQL"),
    ("retail", "customer_counts_version_diff", "CUSTOMER_VERSION_DIFF_SQL"),
    ("retail", "customer_top_totals", "CUSTOMER_TOP_TOTALS_SQL"),
    ("retail", "customer_country_spread", "CUSTOMER_COUNTRY_SPREAD_SQL"),
    ("retail", "customer_country_rows", "CUSTOMER_COUNTRY_ROWS_SQL"),
    ("retail", "stock_code_lookup", "STOCK_CODE_LOOKUP_SQL"),
    ("retail", "retail_lines_ingest", "RETAIL_LINES_SQL"),
    ("retail", "retail_lines_append", "RETAIL_LINES_APPENDED_SQL"),
    ("retail", "retail_corrections_upsert", "RETAIL_UPSERT_SQL"),
    ("retail", "retail_lines_quarantine", "LINES_WITH_FAULTS_SQL"),
    ("retail", "retail_refine_layers", "RETAIL_DAILY_REVENUE_SQL"),
    ("retail", "retail_lines_by_path", "RETAIL_LINES_SQL"),
    ("retail", "order_lines_by_nation", "ORDER_LINES_BY_NATION_SQL"),
    ("tables", "compact_small_files", "SAME_LINES_SQL"),
    ("tables", "zorder_cluster", "SAME_LINES_SQL"),
    ("tables", "global_row_number", "GLOBAL_ROW_NUMBER_SQL"),
    ("tables", "table_diff", "TABLE_DIFF_SQL"),
    ("tables", "append_schema_enforced", "COUNTS_AFTER_ENFORCED_APPEND_SQL"),
    ("tables", "append_schema_evolving", "LINES_AFTER_EVOLVING_APPEND_SQL"),
    ("pageviews", "pageviews_tsv_ingest", "ARTICLE_HOURS_SQL"),
    ("pageviews", "distinct_articles", "DISTINCT_ARTICLES_SQL"),
    ("pageviews", "top_articles_by_requests", "TOP_ARTICLES_SQL"),
    ("pageviews", "requests_by_site_hour", "REQUESTS_BY_SITE_HOUR_SQL"),
    ("pageviews", "article_hours_orc_text", "ORC_TEXT_ROUND_TRIP_SQL"),
    ("pageviews", "pageviews_tsv_strings", "ARTICLE_HOURS_AS_TEXT_SQL"),
    ("pageviews", "article_views_and_edits", "VIEWS_AND_EDITS_SQL"),
    ("pageviews", "article_surges", "ARTICLE_SURGES_SQL"),
    ("edits", "edits_json_ingest", "EDITS_TYPED_SQL"),
    ("edits", "edits_geo_cities", "EDITS_GEO_CITIES_SQL"),
    ("edits", "edits_dedup_deliveries", "EDITS_FIRST_DELIVERY_SQL"),
    ("edits", "edits_sample_rows", "EDITS_SAMPLE_SQL"),
    ("edits", "edits_stream_replay", "EDITS_STREAM_REPLAY_SQL"),
    ("edits", "edits_by_wiki_day", "EDITS_BY_WIKI_DAY_SQL"),
    ("sensors", "sensor_readings_dedup", "SENSOR_DEDUP_SQL"),
    ("people", "people_dedup_normalized", "PEOPLE_DEDUP_NORMALIZED_SQL"),
    ("people", "people_dedup_canonical", "PEOPLE_DEDUP_CANONICAL_SQL"),
    ("people", "people_dedup_vectorized", "PEOPLE_DEDUP_NORMALIZED_SQL"),
    ("listings", "listings_price_clean", "PRICE_CLEAN_SQL"),
    ("listings", "listings_impute_median", "IMPUTE_MEDIAN_SQL"),
    ("listings", "listings_profile_describe", "PROFILE_SQL"),
    ("listings", "listings_price_histogram", "PRICE_HISTOGRAM_SQL"),
    ("listings", "listings_price_quantiles", "PRICE_QUANTILES_SQL"),
    ("listings", "listings_multiline_initials", "MULTILINE_INITIALS_SQL"),
    ("listings", "listings_featurize", "FEATURIZE_SQL"),
    ("listings", "listings_formula_features", "FORMULA_FEATURES_SQL"),
    ("listings", "listings_word_prices", "WORD_PRICES_SQL"),
    ("housing", "housing_corr_with_target", "CORR_WITH_TARGET_SQL"),
    ("housing", "housing_corr_matrix", "CORR_MATRIX_SQL"),
    ("housing", "housing_pair_density", "PAIR_DENSITY_SQL"),
    ("housing", "housing_linreg_simple", "LINREG_SIMPLE_SQL"),
    ("housing", "housing_standardize", "STANDARDIZE_SQL"),
    ("housing", "housing_training_shards", "TRAINING_SHARDS_SQL"),
    ("bikes", "bike_split_train_test", "SPLIT_SQL"),
    ("bikes", "bike_baseline_mean", "BASELINE_SQL"),
    ("bikes", "bike_demand_by_hour", "DEMAND_BY_HOUR_SQL"),
    ("purchases", "retail_product_classes", "PRODUCT_CLASSES_SQL"),
    ("tumors", "tumor_presence_flags", "PRESENCE_FLAGS_SQL"),
    ("tumors", "tumor_baseline_mode", "BASELINE_MODE_SQL"),
]

def _job_and_sql(module: str, job: str, sql: str):
    mod = importlib.import_module(f"tablecraft.plans.{module}")
    return getattr(mod, job), getattr(mod, sql)


@pytest.mark.parametrize("module,job,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_on_small_tables(spark, sf_small, module, job, sql):
    fn, query = _job_and_sql(module, job, sql)
    assert_same_bag(fn(spark, sf_small), sf_small, query)


@pytest.mark.parametrize("module,job,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_on_odd_tables(spark, odd_dir, module, job, sql):
    fn, query = _job_and_sql(module, job, sql)
    assert_same_bag(fn(spark, odd_dir), odd_dir, query)

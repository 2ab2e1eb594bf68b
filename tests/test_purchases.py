"""Buying behaviour, on the stored tables and on order lines made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from oracle import assert_same_bag
from pyspark.sql import functions as F

from tablecraft.operators import repeats
from tablecraft.plans import purchases
from tablecraft.plans.retail import read_invoice_lines
from tablecraft.sources.schemas import INVOICE_LINES


def write_lines(df, folder):
    df.select(*INVOICE_LINES.fieldNames()).write.parquet(f"{folder}/invoice_lines.parquet")
    return str(folder)


@pytest.mark.parametrize("job,sql", [(purchases.retail_basket_rules, purchases.BASKET_RULES_SQL), (purchases.retail_monthly_retention, purchases.MONTHLY_RETENTION_SQL)])
def test_matches_sql(spark, sf_small, odd_dir, job, sql):
    for folder in (sf_small, odd_dir):
        assert_same_bag(job(spark, folder), folder, sql, 9)


def test_pairs_of_large_groups_are_counted_part_by_part(spark, monkeypatch):
    items = spark.createDataFrame([(g, f"i{i}") for g in range(4) for i in range(0, 30, g + 1)] + [(None, "i1"), (1, None)], "g int, i string")
    whole = Counter(map(tuple, repeats.count_pairs(items, "g", "i").collect()))
    assert whole["i0", "i12", 4] == 1 and sum(whole.values()) == 30 * 29 // 2
    monkeypatch.setattr(repeats, "ITEMS_AT_A_TIME", 4)
    assert Counter(map(tuple, repeats.count_pairs(items, "g", "i").collect())) == whole


def test_pairs_are_counted_over_whole_groups(monkeypatch):
    monkeypatch.setattr(repeats, "ROWS_AT_A_TIME", 4)
    monkeypatch.setattr(repeats, "PAIRS_AT_A_TIME", 3)
    groups = [0, 0, 1, 1, 1, 1, 1, 1, 2, 3, 3, 3]
    items = [5, 2, 1, 2, 3, 4, 5, 6, 1, 2, 5, 6]
    batches = pa.table({"g": groups, "i": items}).to_batches(max_chunksize=3)
    tables = list(repeats.whole_groups(batches, ["g"]))
    assert [t.column("g").to_pylist() for t in tables] == [groups[:8], groups[8:]]
    found = Counter()
    for table in tables:
        g, i = (table.column(name).to_numpy() for name in ("g", "i"))
        for pairs in repeats._pairs_within(g, i, np.ones(len(g), bool)):
            for left, right, together in zip(*(p.tolist() for p in pairs), strict=True):
                found[left, right] += together
    assert found == Counter(pair for n in range(4) for pair in combinations(sorted(i for g, i in zip(groups, items, strict=True) if g == n), 2))


def test_copies_are_numbered_whatever_their_number(spark, monkeypatch):
    monkeypatch.setattr(repeats, "COPIES_AT_A_TIME", 7)
    rows = [(1, "a")] * 50 + [(None, None)] * 8 + [(2, "A"), (2, "a"), (2, "a")]
    found = repeats.number_copies(spark.createDataFrame(rows, "n int, t string").repartition(5)).collect()
    numbers = defaultdict(list)
    for r in found:
        numbers[r.n, r.t].append(r.copy_no)
    assert {k: sorted(v) for k, v in numbers.items()} == {k: list(range(1, n + 1)) for k, n in Counter(rows).items()}


def owned_before(spark, folder, until):
    owned = defaultdict(set)
    for r in purchases.customer_purchases(spark, folder).where(F.col("bought_at") < F.lit(until).cast("timestamp_ntz")).collect():
        if r.stock_code is not None:
            owned[r.customer_id].add(r.stock_code)
    return owned


def plain_recommendations(owned, per_customer=10, neighbours=50):
    buyers = defaultdict(set)
    for customer, codes in owned.items():
        for code in codes:
            buyers[code].add(customer)
    known = [c for c in buyers if len(buyers[c]) >= 3]
    near = {}
    for a in known:
        close = [(-len(buyers[a] & buyers[b]) / (len(buyers[a]) * len(buyers[b])) ** 0.5, b) for b in known if a != b and buyers[a] & buyers[b]]
        near[a] = {b: -s for s, b in sorted(close)[:neighbours]}
    result = {}
    for customer, codes in owned.items():
        scores = {c: len(buyers[c]) / len(owned) + sum(near.get(i, {}).get(c, 0.0) for i in codes) for c in buyers if c not in codes}
        result[customer] = [round(s, 9) for _, s in sorted((-s, s) for s in scores.values())[:per_customer]]
    return result


def test_recommendations_match_a_plain_computation(spark, sf_small, odd_dir):
    until = dt.datetime(2023, 11, 1)
    for folder in (sf_small, odd_dir):
        owned = owned_before(spark, folder, until)
        found = defaultdict(list)
        for r in purchases.retail_product_recommendations(spark, folder).orderBy("customer_id", "rank").collect():
            assert r.stock_code not in owned[r.customer_id] and r.rank == len(found[r.customer_id]) + 1
            found[r.customer_id].append((round(r.score, 9), r.stock_code))
        assert all(len({code for _, code in codes}) == len(codes) for codes in found.values())
        expected = {(c, rank): score for c, scores in plain_recommendations(owned).items() for rank, score in enumerate(scores)}
        assert {(c, rank): score for c, codes in found.items() for rank, (score, _) in enumerate(codes)} == pytest.approx(expected)


def test_who_has_bought_almost_all_gets_the_rest(spark):
    bought = spark.createDataFrame([(1, f"c{i}") for i in range(12)] + [(2, "c0"), (3, "c12")], "customer_id long, stock_code string")
    found = purchases.recommend_products(bought).groupBy("customer_id").agg(F.count("*").alias("n")).collect()
    assert {r.customer_id: r.n for r in found} == {1: 1, 2: 10, 3: 10}


def test_candidates_are_added_up_without_a_shuffle(spark, monkeypatch, capsys):
    monkeypatch.setattr(purchases, "PURCHASES_AT_A_TIME", 40)
    rng = random.Random(3)
    owned = {c: set(rng.sample([f"p{i}" for i in range(40)], rng.randint(1, 12))) for c in range(40)}
    found = purchases.recommend_products(spark.createDataFrame([(c, code) for c, codes in owned.items() for code in codes], "customer_id long, stock_code string"))
    found.explain()
    # One row for each customer and candidate would be many times the purchases.
    assert not re.search(r"hashpartitioning\(customer_id#\w+, stock_code#", capsys.readouterr().out)
    scores = defaultdict(list)
    for r in found.orderBy("customer_id", "rank").collect():
        scores[r.customer_id].append(r.score)
    expected = plain_recommendations(owned)
    assert {c: pytest.approx(s) for c, s in expected.items()} == scores


def test_later_rows_change_no_recommendation_and_no_chance(spark, sf_small, tmp_path):
    lines = read_invoice_lines(spark, sf_small)
    at = F.try_to_timestamp("invoice_date", F.lit("M/d/yyyy H:mm"))
    for name, job, until in (("r", purchases.retail_product_recommendations, "2023-11-01"), ("p", purchases.retail_repurchase_model, "2023-09-01")):
        kept = write_lines(lines.where(at < until).unionByName(lines.limit(50).withColumn("invoice_date", F.lit("12/1/2023 8:00"))), tmp_path / name)
        whole, cut = (job(spark, folder).drop("bought_again").collect() for folder in (sf_small, kept))
        keys = [c for c in whole[0].asDict() if c not in ("score", "probability")]
        assert {tuple(r[k] for k in keys): round(r[-1], 6) for r in whole} == {tuple(r[k] for k in keys): round(r[-1], 6) for r in cut}


def test_chances_rank_customers_better_than_luck(spark, sf_mid):
    rows = purchases.retail_repurchase_model(spark, sf_mid).collect()
    assert len({r.customer_id for r in rows}) == len(rows) and all(0 <= r.probability <= 1 for r in rows)
    yes, no = ([r.probability for r in rows if r.bought_again is again] for again in (True, False))
    better = sum((a > b) + 0.5 * (a == b) for a in yes for b in no)
    assert len(yes) + len(no) == len(rows) and better > 0.5 * len(yes) * len(no)


def test_empty_tables(spark, tmp_path):
    folder = write_lines(spark.createDataFrame([], INVOICE_LINES), tmp_path)
    for job in (purchases.retail_basket_rules, purchases.retail_monthly_retention, purchases.retail_product_recommendations, purchases.retail_repurchase_model):
        assert job(spark, folder).collect() == []

"""Returns traced to purchases, against a queue worked through move by move."""

from __future__ import annotations

import random
from collections import Counter, defaultdict, deque

import pytest
from pyspark.sql import functions as F

from tablecraft.functions.timefmt import parse_invoice_date
from tablecraft.operators.fifo import match_first_in_first_out
from tablecraft.plans.purchases import retail_returns_matched
from tablecraft.plans.retail import read_invoice_lines


def by_queue(moves):
    """(group, at, ref, units) rows to Counter of (group, out_at, out_ref, in_at, in_ref) with their units."""
    groups = defaultdict(list)
    for group, at, ref, units in moves:
        groups[group].append((at, units < 0, ref, units))
    shared = Counter()
    for group, own in groups.items():
        queue = deque()
        for at, leaves, ref, units in sorted(own):
            if not leaves:
                queue.append([at, ref, units])
                continue
            left = -units
            while left and queue:
                taken = min(left, queue[0][2])
                shared[group, at, ref, queue[0][0], queue[0][1]] += taken
                left -= taken
                queue[0][2] -= taken
                if not queue[0][2]:
                    queue.popleft()
            if left:
                shared[group, at, ref, None, None] += left
    return shared


def found(df):
    rows = df.collect()
    result = Counter({(r[0], r.out_at, r.out_ref, r.in_at, r.in_ref): r.units for r in rows})
    assert len(result) == len(rows) and all(r.units > 0 for r in rows)
    return result


def test_matches_a_queue_also_when_one_group_fills_many_partitions(spark):
    rng = random.Random(4)
    moves = [(rng.choice([0, 0, 0, 0, rng.randrange(1, 9)]), rng.randrange(300), rng.randrange(5), rng.choice([0, 1, 2, 3, 50, -1, -2, -4, -40])) for _ in range(3000)]
    moves += [(20, 1, 1, -5), (21, 1, 1, 5), (22, 1, 1, 5), (22, 1, 1, -9), (23, 1, 1, 2**31 - 1), (23, 1, 1, 2**31 - 1), (23, 2, 1, -(2**31) + 1)] + moves[:50]
    df = spark.createDataFrame(moves, "product int, at int, ref long, units int")
    expected = by_queue([m for m in moves if m[3]])
    assert found(match_first_in_first_out(df.repartition(7), ["product"])) == expected
    assert len([k for k in expected if k[0] == 0]) > 500


def test_without_moves_or_departures(spark):
    df = spark.createDataFrame([(1, 1, 1, 5)], "product int, at int, ref long, units int")
    assert match_first_in_first_out(df, ["product"]).count() == 0
    assert match_first_in_first_out(df.limit(0), ["product"]).count() == 0


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_returns_of_the_shop(spark, request, folder):
    data = request.getfixturevalue(folder)
    lines = read_invoice_lines(spark, data).where("customer_id IS NOT NULL AND stock_code IS NOT NULL").withColumn("at", parse_invoice_date("invoice_date"))
    moves = [((r.customer_id, r.stock_code), r.at, r.invoice_no, r.quantity) for r in lines.where("at IS NOT NULL AND quantity <> 0").collect()]
    rows = retail_returns_matched(spark, data).collect()
    assert Counter({((r.customer_id, r.stock_code), r.returned_at, r.return_invoice, r.bought_at, r.purchase_invoice): r.units for r in rows}) == by_queue(moves)
    assert sum(r.units for r in rows) == -(lines.where("at IS NOT NULL AND quantity < 0").agg(F.sum("quantity")).first()[0] or 0)

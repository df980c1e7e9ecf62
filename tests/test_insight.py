"""Baskets, customer scores and demand forecasts against plain Python. Rows are made up."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import permutations

import pytest

from strata.operators import windows
from strata.plans import insight
from strata.plans.silver import silver_crm_prd_info
from strata.sources.schemas import BRONZE

SALES = ("sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt date, "
         "sls_sales int, sls_quantity int")


@pytest.fixture(scope="module")
def lines():
    rng = random.Random(6)
    found = [(f"O{rng.randint(1, 120)}", f"P{int(rng.expovariate(0.2))}", rng.randint(1, 40),
              date(2023, 1, 1) + timedelta(days=rng.randint(0, 1094)), rng.choice([None, 5, 9, 30]),
              rng.choice([None, 1, 2, 3])) for _ in range(700)]
    found += [("HUGE", f"P{i}", 1, date(2024, 1, 1), 1, 1) for i in range(400)]
    return found + found[:30] + [(None, "P1", 2, None, 1, 1), ("O1", None, None, None, 1, 1)]


@pytest.mark.parametrize("least", [1, 3, 10])
def test_pairs_equal_all_pairs_counted(spark, lines, least):
    orders, holders, pairs = defaultdict(set), defaultdict(int), defaultdict(int)
    for order, product, *_ in lines:
        if order and product:
            orders[order].add(product)
    if least == 1:  # every pair counts, so leave out the order with 400 products
        del orders["HUGE"]
    for products in orders.values():
        for p in products:
            holders[p] += 1
        if len(products) < 100 or least > 1:
            for pair in permutations(products, 2):
                pairs[pair] += 1
    want = {(a, b): (n, n / len(orders), n / holders[a], n * len(orders) / (holders[a] * holders[b]))
            for (a, b), n in pairs.items() if n >= least}
    sales = spark.createDataFrame([r for r in lines if least > 1 or r[0] != "HUGE"], SALES)
    found = {(r[0], r[1]): tuple(r)[2:] for r in
             insight.products_bought_together(sales, least).collect()}
    assert found.keys() == want.keys() and (want or least > 3)
    assert all(found[pair] == pytest.approx(want[pair]) for pair in want)


def test_more_orders_are_paired_in_more_tasks(spark, lines, monkeypatch):
    monkeypatch.setattr(insight, "ORDERS_IN_TASK", 10)
    orders = len({line[0] for line in lines if line[0] and line[1]})
    pairs = insight.products_bought_together(spark.createDataFrame(lines, SALES), 3)
    spread = re.findall(r"RepartitionByExpression \[a#\d+, b#\d+\], (\d+)",
                        pairs._jdf.queryExecution().analyzed().toString())
    assert set(spread) == {str(1 + orders // 10)}


def test_scores_count_the_worse_customers(spark, lines):
    known = defaultdict(list)
    for order, _, customer, day, amount, _ in lines:
        if customer is not None and day is not None:
            known[customer].append((order, day, amount or 0))
    values = {c: ((date(2026, 6, 30) - max(d for _, d, _ in rows)).days,
                  len({o for o, _, _ in rows}), sum(a for _, _, a in rows))
              for c, rows in known.items()}

    def score(place, sign, value):
        return 1 + 5 * sum(sign * v[place] < sign * value for v in values.values()) // len(values)

    want = {c: v + (score(0, -1, v[0]), score(1, 1, v[1]), score(2, 1, v[2]))
            for c, v in values.items()}
    sales = spark.createDataFrame(lines, SALES)
    found = insight.customer_rfm_scores(sales, datetime(2026, 6, 30)).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == want
    assert insight.customer_rfm_scores(sales.limit(0), datetime(2026, 6, 30)).collect() == []


def test_forecast_sees_nothing_after_the_cutoff(spark, lines):
    cutoff = date(2025, 10, 1)
    before = [r for r in lines if r[3] and r[3] < cutoff]
    found, past = ({r[0]: tuple(r)[1:] for r in insight.forecast_product_demand(
        spark.createDataFrame(rows, SALES), cutoff).collect()} for rows in (lines, before))
    assert found.keys() == past.keys() == {r[1] for r in before if r[1]}
    for product, (expected, actual, prior) in found.items():
        assert expected >= 0 and past[product] == (expected, 0, prior)
        own = [r for r in lines if r[1] == product and r[3]]
        assert actual == sum(r[5] or 0 for r in own if cutoff <= r[3] < date(2026, 1, 1))
        assert prior == sum(r[5] or 0 for r in own if date(2024, 10, 1) <= r[3] < date(2025, 1, 1))


def test_forecast_follows_the_season_and_new_products(spark):
    rows = [(f"O{y}{m}", p, 1, date(y, m, 5), 1, 30 if m >= 10 else 10)
            for p in ("A", "B") for y in (2021, 2022, 2023, 2024) for m in range(1, 13)]
    rows += [("N", "NEW", 1, date(2024, 12, 1), 1, 6)]
    found = {r[0]: r[1] for r in insight.forecast_product_demand(
        spark.createDataFrame(rows, SALES), date(2025, 1, 1)).collect()}
    # A quarter of winter months has 30 units of each old product, or 60 in all.
    assert found["A"] == pytest.approx(30, rel=0.05)
    assert found["NEW"] == pytest.approx(60 * 6 / 186, rel=0.05)
    assert insight.forecast_total([400, 300, 200, 100] * 3) == pytest.approx(100, rel=0.02)
    assert insight.forecast_total([120 - 10 * i for i in range(12)]) == pytest.approx(130)
    assert insight.forecast_total([9, 7, 0, 0] + [0] * 8) == 4


def test_versions_without_a_product_key_are_spread(spark):
    rng = random.Random(2)
    days = [None, *(date(2020, 1, d) for d in range(1, 9))]
    rows = [(i, rng.choice([None, None, "AA-BB-P1", "aa-bb-p1 "]), "x", 1, "R", rng.choice(days), None)
            for i in range(200)]
    bronze = spark.createDataFrame(rows, BRONZE["crm_prd_info"])
    found = {r["prd_id"]: r["prd_end_dt"] for r in
             silver_crm_prd_info(bronze, datetime(2026, 1, 1)).collect()}
    for null in (True, False):
        own = sorted((r for r in rows if (r[1] is None) == null),
                     key=lambda r: (r[5] is not None, r[5] or days[1], r[0]))
        for row, after in zip(own, [*own[1:], None]):
            end = after[5] - timedelta(days=1) if after and after[5] else None
            assert found[row[0]] == end


def test_values_below(spark):
    df = spark.createDataFrame([(5,), (5,), (None,), (1,), (9,)], "v long")
    assert {tuple(r) for r in windows.count_smaller(df, "v", "n").collect()} == {
        (1, 0), (5, 1), (9, 3)}

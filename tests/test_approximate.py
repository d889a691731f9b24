"""Approximate reports stay within their stated bounds of brute-force answers."""

from __future__ import annotations

import os

import pytest

from orderlens import runs
from tests.compare import duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_products_bounds(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    con = duck(tables)
    exact = dict(con.execute("SELECT product_id, sum(order_qty) FROM sales_order_detail GROUP BY 1").fetchall())
    total = sum(exact.values())
    got = {r["product_id"]: r["estimated_quantity"] for r in runs.approx_heavy_products(spark, tables).collect()}
    for pid, q in exact.items():
        if q >= 0.01 * total:
            assert pid in got
        if q < 0.005 * total:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - exact[pid]) <= 0.005 * total
    assert got, "the hot product must be listed"


def test_distinct_customers_by_month_within_five_percent(spark, sf001, con):
    exact = dict(
        con.execute(
            "SELECT CAST(date_trunc('month', order_date) AS DATE), count(DISTINCT customer_id) "
            "FROM sales_order_header GROUP BY 1"
        ).fetchall()
    )
    got = {r["order_month"]: r["distinct_customers"] for r in runs.approx_distinct_customers_by_month(spark, sf001).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n
        if n == 1:
            assert got[month] == 1


def test_order_value_quantiles_rank_conditions(spark, sf001, con):
    values = sorted(v for (v,) in con.execute("SELECT sub_total FROM sales_order_header").fetchall())
    n = len(values)
    rows = runs.approx_order_value_quantiles(spark, sf001).collect()
    assert [r["quantile"] for r in rows] == [0.5, 0.9, 0.99]
    for r in rows:
        v = r["value"]
        assert v in set(values)
        at_most = sum(1 for x in values if x <= v) / n
        below = sum(1 for x in values if x < v) / n
        assert abs(at_most - r["quantile"]) <= 0.01 or below <= r["quantile"] <= at_most
        assert below <= r["quantile"] + 0.01

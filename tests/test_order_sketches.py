"""Merged daily sketches against exact counts and ranks over the same orders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from orderlens import runs
from orderlens.plans import order_sketches
from orderlens.sources import SalesTables
from tests.compare import duck, normalized

ORDERS = "order_date timestamp_ntz, territory_id bigint, customer_id bigint, sub_total decimal(19,4)"


@pytest.fixture()
def path():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/sketches"


def _orders(spark, rows):
    text = spark.createDataFrame(rows, "order_date string, territory_id bigint, customer_id bigint, sub_total int")
    return text.select(*[F.col(f.split()[0]).cast(f.split()[1]) for f in ORDERS.split(", ")])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rolling_years_match_exact_counts_and_ranks(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    exact = duck(tables).execute(
        """
        WITH o AS (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS m FROM sales_order_header
                   WHERE order_date >= '2000-01-01' AND order_date < '2024-01-01')
        SELECT x.m, count(*), sum(sub_total), count(DISTINCT customer_id), list(CAST(sub_total AS DOUBLE))
        FROM (SELECT DISTINCT m FROM o) x JOIN o ON o.m <= x.m AND o.m > x.m - INTERVAL 12 MONTH
        GROUP BY 1 ORDER BY 1
        """
    ).fetchall()
    got = runs.rolling_year_customers(spark, tables).collect()
    assert [(r["order_month"], r["order_count"], r["revenue"]) for r in got] == [row[:3] for row in exact]
    for r, (_, n, _, customers, values) in zip(got, exact):
        assert abs(r["distinct_customers"] - customers) <= max(0.04 * customers, 0.5)
        for share, value in ((0.5, r["median_order_value"]), (0.9, r["p90_order_value"])):
            below, up_to = sum(v < value for v in values) / n, sum(v <= value for v in values) / n
            assert below - 0.015 <= share <= up_to + 0.015


def test_any_period_and_group_from_stored_days(spark, path):
    orders = _orders(
        spark,
        [
            ("2020-01-31 23:59:59", 1, 7, 10),
            ("2020-02-01 00:00:00", 1, 7, 20),
            ("2020-02-01 12:00:00", 2, 8, 30),
            ("2020-02-29 00:00:00", None, 9, 40),
            ("2021-01-01 00:00:00", 1, 7, 50),
            ("1900-01-01 00:00:00", 1, 1, 60),
        ],
    )
    stored = order_sketches.write_daily_sketches(orders, path, "2000-01-01", "2024-01-01")
    some_days = stored.where("order_day between '2020-01-31' and '2020-02-01'")
    assert [tuple(r)[:1] + tuple(r)[2:] for r in order_sketches.merged(some_days).select(*order_sketches.summary_columns()).collect()] == [(3, 2, 20.0, 30.0)]
    by_territory = order_sketches.merged(stored, "territory_id").select("territory_id", *order_sketches.summary_columns())
    assert {r[0]: (r["order_count"], r["distinct_customers"]) for r in by_territory.collect()} == {1: (3, 1), 2: (1, 1), None: (1, 1)}
    years = {str(r["order_month"]): (r["order_count"], r["distinct_customers"]) for r in order_sketches.rolling_year_customers(stored).collect()}
    assert years == {"2020-01-01": (1, 1), "2020-02-01": (4, 3), "2021-01-01": (4, 3)}


def test_a_rerun_of_one_month_leaves_the_others(spark, path):
    rows = [("2020-01-05 00:00:00", 1, 1, 10), ("2020-02-05 00:00:00", 1, 2, 20)]
    order_sketches.write_daily_sketches(_orders(spark, rows), path, "2020-01-01", "2020-03-01")
    late = _orders(spark, [*rows, ("2020-02-06 00:00:00", 1, 3, 30), ("2020-01-06 00:00:00", 1, 4, 30)])
    for _ in range(2):
        stored = order_sketches.write_daily_sketches(late, path, "2020-02-01", "2020-03-01")
    assert {(str(r["order_day"]), r["order_count"]) for r in stored.collect()} == {
        ("2020-01-05", 1), ("2020-02-05", 1), ("2020-02-06", 1),
    }


def test_an_empty_header_has_no_rows(spark, path, data_root):
    orders = SalesTables(spark, os.path.join(data_root, "sf0.001")).orders.limit(0)
    stored = order_sketches.write_daily_sketches(orders, path, "2000-01-01", "2024-01-01")
    assert normalized(order_sketches.rolling_year_customers(stored).collect()) == []

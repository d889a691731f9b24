"""Reorder points on made-up sales and purchases, and which sales they take into account."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from orderlens import runs

SALES = [
    # line, order, product, day, quantity
    (1, 1, 1, "2022-12-29", 1000),  # no delivery of product 1 takes long enough to reach it
    (2, 2, 1, "2022-12-30 23:59", 100),  # still within the three days that end with the year's first
    (3, 3, 1, "2023-12-31", 60),
    (4, 4, 1, "2024-01-01", 5000),  # after the year
    (5, 5, 1, None, 5000),
    (6, 6, None, "2023-06-01", 5000),
    (7, 7, 2, "2021-12-01", 7),
    (8, 8, 3, "2023-06-01", 5000),  # never bought
]
PURCHASES = [
    # order, product, ordered, due
    (1, 1, "2022-05-01", "2022-05-04"),
    (2, 1, "2022-05-04", "2022-05-01"),  # due before it was ordered
    (3, 4, "2022-05-01", "2022-05-01"),
    (4, None, "2022-05-01", "2022-05-02"),
    (5, 1, "2022-05-01", None),
]
SLOW = (6, 2, "2020-01-01", "2021-03-01")


def _time(column: str):
    return F.col(column).cast("timestamp_ntz").alias(column)


def test_sales_before_every_lead_time_are_left_out(spark, sf001):
    """The orders are cut on both sides before lines are joined and summed."""
    plan = runs.product_reorder_points(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    cut = [x for x in plan.split("\n") if "Filter" in x and "unix_date(cast(order_date" in x]
    assert len(cut) == 1 and "> (" in cut[0] and "scalar-subquery" in cut[0]

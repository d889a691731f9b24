"""Profit at the purchase price of the day, on made-up sales and purchases."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlens import runs

ORDERS = [(1, "2022-03-01 12:00"), (2, "2022-03-05 00:00"), (3, "2022-01-01 00:00"), (4, None)]
LINES = [
    # line, order, product, version
    (10, 1, 7, 1),
    (11, 2, 7, 1),  # outdated: the line moved to another order and product
    (11, 1, 8, 2),
    (12, 3, 7, 1),  # sold before the first purchase
    (13, 2, None, 1),
    (14, 4, 7, 1),  # order without a date
    (15, 99, 7, 1),  # unknown order
    (16, 2, 7, 1),
    (16, 2, 7, 1),  # the same row twice
]
PURCHASES = [
    # order, line, product, time, status, price
    (1, 1, 7, "2022-02-01 08:00", 4, "1"),
    (2, 2, 7, "2022-03-01 12:00", 4, "2"),
    (3, 3, 7, "2022-03-01 12:00", 4, "3"),  # the same time: the higher order counts
    (4, 4, 7, "2022-03-01 12:01", 4, "4"),  # just after the sale
    (5, 5, 7, "2022-03-04 00:00", 1, "5"),  # not complete
    (6, 6, 8, "2022-02-01 00:00", 4, "6"),
    (7, 7, 8, "2022-02-02 00:00", 4, None),  # the last price is unknown
    (8, 8, None, "2022-02-02 00:00", 4, "8"),
]


def _time(column: str):
    return F.col(column).cast("timestamp_ntz").alias(column)


def test_current_lines_are_found_once(spark, sf001):
    """Looking for the latest versions moves all lines, so the days to price do not ask for it again."""
    plan = runs.order_line_purchase_margin(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("AS _version") == 1

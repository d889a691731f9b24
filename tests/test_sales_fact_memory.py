"""The sales fact joins lines with hashed orders and products instead of sorting them in memory."""

from __future__ import annotations

import pytest

from orderlens.operators import cleaning
from orderlens.plans import publish
from orderlens.sources import SalesTables


@pytest.fixture
def no_broadcast(spark):
    """Plans as they are for tables too large to broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def _sorts_lines(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan or "SortMergeJoin" in plan
    return "Sort [sales_order_id" in plan or "Sort [product_id" in plan


def test_sales_fact_sorts_no_lines(spark, sf001, no_broadcast):
    t = SalesTables(spark, sf001)
    assert not _sorts_lines(cleaning.sales_fact(t.lines, t.orders, t.product))


def test_cleaned_sales_fact_sorts_no_lines(spark, sf001, no_broadcast):
    t = SalesTables(spark, sf001)
    fact = cleaning.cleaned_sales_fact(
        t.lines, t.orders, t.product, t.sales_customer, t.person, t.store, "2024-01-01"
    )
    assert not _sorts_lines(fact)


def test_published_sales_fact_sorts_no_lines(spark, sf001, no_broadcast):
    publish.register_cleaned_views(spark, sf001)
    assert not _sorts_lines(spark.table("sales_fact"))

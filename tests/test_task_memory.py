"""Reports that compare or sum order lines deal them into more parts as tables grow."""

from __future__ import annotations

import pytest

from orderlens import runs
from orderlens.operators import products
from orderlens.sources import SalesTables


def _parts(df) -> int:
    """Exchanges of the plan that have the number of parts asked for in ``_ask``."""
    return df._jdf.queryExecution().executedPlan().toString().count(", 23), REPARTITION_BY_NUM")


def _ask(monkeypatch, module, name: str, rows: int) -> None:
    monkeypatch.setattr(module, name, rows // 22 - rows // 1000)
    assert 1 + rows // getattr(module, name) == 23


@pytest.mark.parametrize("report", ["products_bought_together", "revenue_by_category_month"])
def test_reports_deal_orders_and_their_sums(spark, sf001, monkeypatch, report):
    _ask(monkeypatch, products, "LINES_PER_PART", SalesTables(spark, sf001).lines.count())
    assert _parts(getattr(runs, report)(spark, sf001)) >= 2

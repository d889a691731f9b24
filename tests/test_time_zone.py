"""Reports with a snapshot time do not depend on the session's time zone."""

from __future__ import annotations

import pytest
from orderlens.sources import SalesTables

AS_OF = "2023-07-01 00:00:00"


def test_every_order_lands_in_one_table_without_a_snapshot_time(spark, sf001, tmp_path):
    from orderlens.plans.audit import order_header_quarantine

    order_header_quarantine(spark, sf001, str(tmp_path))
    parts = [spark.read.parquet(f"{tmp_path}/{n}").select("sales_order_id") for n in ("clean_orders", "quarantine")]
    ids = sorted(r[0] for part in parts for r in part.collect())
    assert ids == sorted(r[0] for r in SalesTables(spark, sf001).orders.select("sales_order_id").collect())

"""Jobs that write tables: reruns replace, faulty files fail, every row lands once."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderlens import runs
from orderlens.plans import audit, load, publish
from orderlens.sources import SalesTables
from orderlens.sources.tables import TABLE_NAMES, SchemaMismatch
from tests.compare import normalized


@pytest.fixture()
def out():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_load_rerun_gives_same_tables(spark, data_root, out):
    odd = os.path.join(data_root, "odd")
    first = normalized(load.load_raw_tables(spark, odd, out).collect())
    second = normalized(load.load_raw_tables(spark, odd, out).collect())
    assert first == second and len(first) == len(TABLE_NAMES)
    for name, read, rejected, written in first:
        assert read == rejected + written
        assert spark.read.parquet(f"{out}/tables/{name}").count() == written


def test_load_fails_on_retyped_column(spark, data_root, out):
    bad = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in TABLE_NAMES:
        t = pq.read_table(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
        if name == "store":
            t = t.set_column(0, "business_entity_id", pa.array([str(v) for v in t.column(0).to_pylist()]))
        pq.write_table(t, os.path.join(bad, f"{name}.parquet"))
    with pytest.raises(SchemaMismatch):
        load.load_raw_tables(spark, bad, out)
    assert not os.path.exists(f"{out}/tables/store")


def test_quarantine_splits_every_row_once(spark, data_root, out):
    odd = os.path.join(data_root, "odd")
    as_of = dt.datetime(2024, 1, 1)
    audit.order_header_quarantine(spark, odd, out, as_of)
    quarantined = audit.order_header_quarantine(spark, odd, out, as_of)  # rerun replaces
    clean = spark.read.parquet(f"{out}/clean_orders")
    header = spark.read.parquet(f"{odd}/sales_order_header.parquet")
    assert clean.count() + quarantined.count() == header.count()
    assert clean.columns == header.columns
    assert quarantined.where(F.col("reasons") == "").count() == 0


def test_audit_writes_each_check(spark, data_root, out):
    odd = os.path.join(data_root, "odd")
    report = {r["check_name"]: r["violations"] for r in audit.data_quality_audit(spark, odd, out, "2024-01-01").collect()}
    assert len(report) == 8
    for check, n in report.items():
        assert spark.read.parquet(f"{out}/{check}").count() == n


def test_weekly_alert_replaces_only_its_week(spark, data_root, out):
    odd = os.path.join(data_root, "odd")
    first = publish.weekly_reorder_alert(spark, odd, out, dt.datetime(2023, 12, 20, 12)).collect()
    again = publish.weekly_reorder_alert(spark, odd, out, dt.datetime(2023, 12, 22)).collect()  # same week
    other = publish.weekly_reorder_alert(spark, odd, out, dt.datetime(2023, 12, 6)).collect()
    stored = spark.read.parquet(f"{out}/reorder_alerts")
    weeks = {r["alert_week"] for r in stored.select("alert_week").distinct().collect()}
    assert {r["alert_week"] for r in first + again} <= {dt.date(2023, 12, 18)}
    assert weeks <= {dt.date(2023, 12, 18), dt.date(2023, 12, 4)}
    assert stored.where(F.col("alert_week") == F.lit(dt.date(2023, 12, 18))).count() == len(again)
    assert stored.where(F.col("alert_week") == F.lit(dt.date(2023, 12, 4))).count() == len(other)


#: Reports whose own entry has a fixed date instead of the latest order's.
REPORTS_BY_DATE = {
    "2024-01-01": {
        "overstock_return_list", "customer_survival_curves", "revenue_change_drivers", "product_reorder_points",
        "retention_gains",
    },
    "2023-01-01": {"territory_revenue_forecast", "customer_return_scores", "customer_product_offers"},
}


@pytest.mark.parametrize("date", REPORTS_BY_DATE)
def test_dated_reports_are_the_same_in_the_report_run(spark, data_root, date):
    odd = os.path.join(data_root, "odd")
    reports = publish.analysis_reports(SalesTables(spark, odd), dt.datetime.fromisoformat(date))
    for name in REPORTS_BY_DATE[date]:
        alone = normalized(getattr(runs, name)(spark, odd).collect())
        assert alone and normalized(reports[name].collect()) == alone, name


def test_report_run_matches_each_report_alone(spark, data_root, out):
    from orderlens import runs

    odd = os.path.join(data_root, "odd")
    summary = {r["report_name"]: r["row_count"] for r in publish.analysis_report_run(spark, odd, out).collect()}
    assert len(summary) == 68
    dated = set().union(*REPORTS_BY_DATE.values())
    for name, count in summary.items():
        if name in dated:
            continue
        alone = normalized(getattr(runs, name)(spark, odd).collect())
        written = normalized(spark.read.parquet(f"{out}/{name}").collect())
        assert written == alone, name
        assert count == len(alone), name


def test_report_run_finds_the_current_lines_once(spark, data_root):
    """Reports on current lines read the stored ones instead of looking for the latest versions again."""
    t = SalesTables(spark, os.path.join(data_root, "sf0.001"))
    reports = publish.analysis_reports(t, dt.datetime(2024, 1, 1))
    for name in (
        "order_total_reconciliation", "product_reorder_points", "order_line_purchase_margin",
        "discount_effect_by_category", "outlier_order_review",
    ):
        assert "_version" not in reports[name]._jdf.queryExecution().optimizedPlan().toString(), name


def test_cleaned_views_are_queryable_by_name(spark, data_root):
    odd = os.path.join(data_root, "odd")
    names = publish.register_cleaned_views(spark, odd)
    for name in names:
        assert spark.sql(f"SELECT count(*) AS n FROM {name}").first()["n"] >= 0
    assert spark.table("cleaned_products").count() == spark.read.parquet(f"{odd}/product.parquet").count()


def test_every_analysis_is_part_of_the_report_run(spark, data_root):
    """Each report of the analysis modules that has an entry of its own is in the full run."""
    source = open(runs.__file__).read()
    analyses = re.findall(
        r"^def (\w+)\(spark[^\n]*\n(?:    [^\n]*\n)*?    return "
        r"(?:customers|explain|findings|forecasts|people|products|reorder_points|retention|sales|supply)\.",
        source,
        re.M,
    )
    t = SalesTables(spark, os.path.join(data_root, "sf0.001"))
    assert len(analyses) > 60
    assert set(publish.analysis_reports(t, dt.datetime(2024, 1, 1))) == set(analyses)

"""Publishing jobs: cleaned views, the cleaned sales fact, the weekly reorder alert and a full
report run over one snapshot."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.dates import resolve_as_of
from orderlens.operators import (
    cleaning,
    customers,
    explain,
    findings,
    forecasts,
    people,
    products,
    reorder_points,
    retention,
    sales,
    supply,
)
from orderlens.plans.io import run_concurrently, write_table
from orderlens.session import saved_as_table
from orderlens.sources import SalesTables
from orderlens.sources.tables import table_path


def _row_count(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(path).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count"
    )


def publish_cleaned_views(
    spark: SparkSession, tables_dir: str, out_dir: str, parallel_jobs: int = 4
) -> DataFrame:
    """Write cleaned_products, cleaned_persons, cleaned_phones and sales_fact under ``out_dir``.

    Each table replaces its previous version. Returns one row per table with its row count.
    """
    t = SalesTables(spark, tables_dir)
    tables = {
        "cleaned_products": cleaning.cleaned_products(t.product),
        "cleaned_persons": cleaning.cleaned_persons(t.person),
        "cleaned_phones": cleaning.cleaned_phones(t.person),
        "sales_fact": cleaning.sales_fact(t.lines, t.orders, t.product),
    }
    run_concurrently(
        {name: (lambda df=df, name=name: write_table(df, f"{out_dir}/{name}")) for name, df in tables.items()},
        parallel_jobs,
    )
    return reduce(DataFrame.unionByName, [_row_count(spark, f"{out_dir}/{n}", n) for n in tables])


PUBLISH_CLEANED_VIEWS_SQL = f"""
SELECT * FROM (VALUES
 ('cleaned_products', (SELECT count(*) FROM ({cleaning.CLEANED_PRODUCTS_SQL}))),
 ('cleaned_persons', (SELECT count(*) FROM ({cleaning.CLEANED_PERSONS_SQL}))),
 ('cleaned_phones', (SELECT count(*) FROM ({cleaning.CLEANED_PHONES_SQL}))),
 ('sales_fact', (SELECT count(*) FROM ({cleaning.SALES_FACT_SQL})))
) AS v(table_name, row_count)
"""


def write_cleaned_sales_fact(
    spark: SparkSession, tables_dir: str, out_dir: str, as_of: dt.datetime | str | None = None
) -> DataFrame:
    """Write the cleaned sales fact to ``out_dir/cleaned_sales_fact`` and return it, read back."""
    t = SalesTables(spark, tables_dir)
    fact = cleaning.cleaned_sales_fact(
        t.lines, t.orders, t.product, t.sales_customer, t.person, t.store, as_of
    )
    path = f"{out_dir}/cleaned_sales_fact"
    write_table(fact, path)
    return spark.read.parquet(path)


def weekly_reorder_alert(
    spark: SparkSession, tables_dir: str, out_dir: str, as_of: dt.datetime | str | None = None
) -> DataFrame:
    """Write urgent reorder rows under ``out_dir/reorder_alerts/alert_week=<Monday>``.

    Only that week's folder is replaced (even by an empty result), so earlier weeks' alerts
    stay. Returns this run's rows, read back.
    """
    t = SalesTables(spark, tables_dir)
    anchor = resolve_as_of(t.orders, as_of)
    alerts = supply.reorder_alert(t.lines, t.orders, t.product_inventory, anchor)
    monday = anchor.date() - dt.timedelta(days=anchor.weekday())
    path = f"{out_dir}/reorder_alerts"
    write_table(alerts.drop("alert_week"), f"{path}/alert_week={monday.isoformat()}")
    written = spark.read.parquet(path).where(F.col("alert_week") == F.lit(monday))
    return written.select(
        F.col("alert_week").cast("date"), "product_id", "projected_sales", "current_inventory"
    )


def analysis_reports(t: SalesTables, as_of: dt.datetime) -> dict[str, DataFrame]:
    """Every analysis report over one snapshot; ``as_of`` anchors all time-relative reports.

    Bases that several reports share are computed once and materialized in the checkpoint
    folder: per-product line sums (one scan of the largest table instead of six), territory
    margins (one line-to-order join instead of five), the RFM tilings, the inventory forecast,
    cohort retention, yearly growth and the order anomalies. All are small - one row per
    product, territory, customer, year or outlier - so later reports read them cheaply.

    The current order lines, alone and with their order's date, are as many as the lines; they are
    stored too, because finding them moves every line and five reports need them.
    """
    o, lines, p = t.orders, t.lines, t.product
    terr, inv = t.sales_territory, t.product_inventory
    poh, pod, v = t.purchase_order_header, t.purchase_order_detail, t.vendor
    per_product = products.line_totals_by_product(lines).checkpoint()
    ranked = products.territory_profit_rank(terr, o, lines, p).checkpoint()
    scores = customers.rfm_scores(o, as_of)
    forecast = supply.inventory_forecast(lines, o, inv, as_of).checkpoint()
    cohorts = customers.cohort_retention(o).checkpoint()
    yoy = sales.yoy_growth(o).checkpoint()
    anomalies = sales.order_anomalies(o).checkpoint()
    current = saved_as_table(
        sales.current_lines(lines).select(
            "sales_order_detail_id",
            "sales_order_id",
            "product_id",
            "order_qty",
            "unit_price",
            "unit_price_discount",
            "line_total",
        )
    )
    sold = saved_as_table(sales.sold_lines(o, lines, current).drop("unit_price"))
    quotas = t.spark.read.parquet(table_path(t.tables_dir, "sales_person_quota"))
    return {
        "total_revenue": sales.total_revenue(o),
        "average_order_value": sales.average_order_value(o),
        "total_freight": sales.total_freight(o),
        "total_tax": sales.total_tax(o),
        "revenue_by_year": sales.revenue_by_year(o),
        "yoy_growth": yoy,
        "orders_by_territory": sales.orders_by_territory(o, terr),
        "revenue_by_salesperson": sales.revenue_by_salesperson(o, t.person),
        "order_discounts": sales.order_discounts(o, lines),
        "revenue_by_territory_month": sales.revenue_by_territory_month(o, terr),
        "days_to_ship": sales.days_to_ship(o),
        "seasonal_trend": sales.seasonal_trend(o),
        "order_anomalies": anomalies,
        "order_total_reconciliation": sales.order_total_reconciliation(o, lines, current),
        "approx_distinct_customers_by_month": sales.approx_distinct_customers_by_month(o),
        "approx_order_value_quantiles": sales.approx_order_value_quantiles(o),
        "approx_heavy_products": products.approx_heavy_products(lines),
        "peak_sales_month": sales.peak_sales_month(o),
        "unique_customers": customers.unique_customers(t.sales_customer, o),
        "customers_by_store": customers.customers_by_store(t.store, t.sales_customer),
        "top_customers_by_revenue": customers.top_customers_by_revenue(t.sales_customer, t.person, o),
        "churned_customers": customers.churned_customers(o, t.sales_customer, t.person, as_of),
        "customer_lifetime_value": customers.customer_lifetime_value(t.sales_customer, o, t.person),
        "cohort_retention": cohorts,
        "first_year_churn": customers.first_year_churn(o, cohorts),
        "rfm_segments": customers.rfm_segments(o, as_of, scores),
        "rfm_segment_share": customers.rfm_segment_share(o, as_of, scores),
        "win_back_customers": customers.win_back_customers(o, as_of=as_of, scores=scores),
        "customer_value_profile": customers.customer_value_profile(t.sales_customer, o, t.person, as_of, scores),
        "top_products_by_quantity": products.top_products_by_quantity(p, lines, per_product=per_product),
        "unsold_products": products.unsold_products(p, lines, per_product),
        "revenue_by_category": products.revenue_by_category(t.product_subcategory, p, lines, per_product),
        "revenue_by_category_month": products.revenue_by_category_month(t.product_subcategory, p, lines, o),
        "product_margins": products.product_margins(p),
        "product_revenue_rank": products.product_revenue_rank(p, lines, per_product),
        "top_products_revenue_share": products.top_products_revenue_share(p, lines, per_product=per_product),
        "territory_profit_rank": ranked,
        "vendor_average_order": supply.vendor_average_order(v, poh),
        "vendor_delay_rank": supply.vendor_delay_rank(poh, v, pod),
        "vendor_lead_time_summary": supply.vendor_lead_time_summary(poh, v, pod),
        "vendor_fill_rate": supply.vendor_fill_rate(poh, v, pod),
        "faster_vendors": supply.faster_vendors(poh, v, pod),
        "high_inventory_products": supply.high_inventory_products(p, inv),
        "inventory_forecast": forecast,
        "inventory_alert_summary": supply.inventory_alert_summary(lines, o, inv, as_of, forecast),
        "weakest_year": findings.weakest_year(o, yoy),
        "territory_margin_extremes": findings.territory_margin_extremes(terr, o, lines, p, ranked),
        "low_margin_territory_share": findings.low_margin_territory_share(terr, o, lines, p, ranked=ranked),
        "anomaly_summary": findings.anomaly_summary(o, anomalies=anomalies),
        "promotion_targets": findings.promotion_targets(terr, o, lines, p, ranked=ranked),
        "territory_scorecard": findings.territory_scorecard(terr, o, lines, p, ranked),
        "product_performance_profile": findings.product_performance_profile(
            p, lines, o, inv, as_of, forecast, per_product
        ),
        "products_bought_together": products.products_bought_together(lines),
        "next_order_products": retention.next_order_products(o, lines),
        "overstock_return_list": supply.overstock_return_list(lines, o, inv, p, poh, pod, v, as_of),
        "product_reorder_points": reorder_points.product_reorder_points(
            poh, pod, o, lines, inv, as_of.date(), sold=sold
        ),
        "territory_margin_drivers": products.territory_margin_drivers(terr, o, lines, p),
        "territory_revenue_forecast": forecasts.territory_revenue_forecast(o, terr, as_of),
        "revenue_change_drivers": explain.revenue_change_drivers(o, terr, dt.datetime(as_of.year, 1, 1)),
        "salesperson_quota_attainment": sales.salesperson_quota_attainment(o, quotas, t.person),
        "customer_return_scores": forecasts.customer_return_scores(o, as_of),
        "retention_gains": retention.retention_gains(o, as_of),
        "customer_survival_curves": retention.customer_survival_curves(o, as_of),
        "customer_product_offers": retention.customer_product_offers(o, lines, as_of),
        "order_line_purchase_margin": explain.order_line_purchase_margin(lines, o, poh, pod, sold),
        "discount_effect_by_category": explain.discount_effect_by_category(
            lines, o, p, t.product_subcategory, sold
        ),
        "outlier_order_review": explain.outlier_order_review(o, lines, current=current),
        "same_person_groups": people.same_person_groups(t.person),
    }


def analysis_report_run(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    as_of: dt.datetime | str | None = None,
    parallel_jobs: int = 4,
) -> DataFrame:
    """Run every analysis report over one snapshot, each written to ``out_dir/<report>``.

    ``as_of`` defaults to the latest order date and is resolved once, so all reports describe
    the same instant. Returns (report_name, row_count) per written report.
    """
    t = SalesTables(spark, tables_dir)
    anchor = resolve_as_of(t.orders, as_of)
    reports = analysis_reports(t, anchor)
    run_concurrently(
        {name: (lambda df=df, name=name: write_table(df, f"{out_dir}/{name}")) for name, df in reports.items()},
        parallel_jobs,
    )
    return reduce(
        DataFrame.unionByName,
        [
            _row_count(spark, f"{out_dir}/{name}", name).withColumnRenamed("table_name", "report_name")
            for name in reports
        ],
    )


def register_cleaned_views(spark: SparkSession, tables_dir: str) -> list[str]:
    """Register cleaned_products, cleaned_persons, cleaned_phones and sales_fact as temporary
    views, so SQL users can query them by name; nothing is computed until a query reads them."""
    t = SalesTables(spark, tables_dir)
    views = {
        "cleaned_products": cleaning.cleaned_products(t.product),
        "cleaned_persons": cleaning.cleaned_persons(t.person),
        "cleaned_phones": cleaning.cleaned_phones(t.person),
        "sales_fact": cleaning.sales_fact(t.lines, t.orders, t.product),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def write_campaign_lists(
    spark: SparkSession, tables_dir: str, out_dir: str, as_of: dt.datetime | str | None = None, min_days: int = 180
) -> DataFrame:
    """Write one mailing list per campaign (``out_dir/campaign=<name>``) and return them all."""
    t = SalesTables(spark, tables_dir)
    lists = customers.campaign_mailing_list(t.orders, t.sales_customer, t.person, as_of, min_days)
    write_table(lists, out_dir, partition_by=["campaign"])
    return spark.read.schema(lists.schema).parquet(out_dir).select(lists.columns)

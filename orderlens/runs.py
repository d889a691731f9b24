"""One entry per named report: ``name(spark, tables_dir) -> DataFrame``.

Each reads the extract tables of ``tables_dir`` (``<table>.parquet`` files) with their declared
schemas. Plain reports are lazy; rankings, reports that default to the latest order date and
those that deal rows into parts by their number run small jobs when called, and jobs that write tables run whole. Reports that take a snapshot time
without a natural default are run at ``AUDIT_AS_OF``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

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
from orderlens.operators.cleaning import AUDIT_AS_OF
from orderlens.plans import audit, load, order_sketches, publish
from orderlens.session import output_root
from orderlens.sources import SalesTables
from orderlens.sources.tables import table_path
from orderlens.streaming import order_lines, reorder_alerts, territory_day


def yoy_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return sales.yoy_growth(t.orders)

def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return customers.customer_lifetime_value(t.sales_customer, t.orders, t.person)

def product_revenue_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return products.product_revenue_rank(t.product, t.lines)

def seasonal_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return sales.seasonal_trend(t.orders)

def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return customers.cohort_retention(t.orders)

def territory_profit_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return products.territory_profit_rank(t.sales_territory, t.orders, t.lines, t.product)

def order_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return sales.order_anomalies(t.orders)

def vendor_delay_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return supply.vendor_delay_rank(t.purchase_order_header, t.vendor, t.purchase_order_detail)

def inventory_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return supply.inventory_forecast(t.lines, t.orders, t.product_inventory)

def rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return customers.rfm_segments(t.orders)

def total_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return sales.total_revenue(t.orders)

def unique_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return customers.unique_customers(t.sales_customer, t.orders)

def top_products_by_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return products.top_products_by_quantity(t.product, t.lines)

def average_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return sales.average_order_value(t.orders)

def revenue_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return sales.revenue_by_year(t.orders)

def orders_by_territory(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return sales.orders_by_territory(t.orders, t.sales_territory)

def total_freight(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return sales.total_freight(t.orders)

def unsold_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return products.unsold_products(t.product, t.lines)

def customers_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return customers.customers_by_store(t.store, t.sales_customer)

def total_tax(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return sales.total_tax(t.orders)

def products_missing_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return cleaning.products_missing_attributes(t.product)

def cleaned_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return cleaning.cleaned_products(t.product)

def cleaned_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return cleaning.cleaned_persons(t.person)

def invalid_order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return cleaning.invalid_order_dates(t.orders, AUDIT_AS_OF)

def duplicate_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return cleaning.duplicate_emails(t.person)

def cleaned_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return cleaning.cleaned_phones(t.person)

def invalid_order_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return cleaning.invalid_order_charges(t.orders)

def invalid_product_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return cleaning.invalid_product_prices(t.product)

def orphan_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return cleaning.orphan_customers(t.sales_customer, t.person, t.store)

def sales_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return cleaning.sales_fact(t.lines, t.orders, t.product)

def peak_sales_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return sales.peak_sales_month(t.orders)

def weakest_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return findings.weakest_year(t.orders)

def top_products_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return products.top_products_revenue_share(t.product, t.lines)

def territory_margin_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return findings.territory_margin_extremes(t.sales_territory, t.orders, t.lines, t.product)

def low_margin_territory_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return findings.low_margin_territory_share(t.sales_territory, t.orders, t.lines, t.product)

def rfm_segment_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return customers.rfm_segment_share(t.orders)

def first_year_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return customers.first_year_churn(t.orders)

def inventory_alert_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return supply.inventory_alert_summary(t.lines, t.orders, t.product_inventory)

def vendor_lead_time_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return supply.vendor_lead_time_summary(t.purchase_order_header, t.vendor, t.purchase_order_detail)

def anomaly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return findings.anomaly_summary(t.orders)

def win_back_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return customers.win_back_customers(t.orders)

def promotion_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return findings.promotion_targets(t.sales_territory, t.orders, t.lines, t.product)

def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return products.revenue_by_category(t.product_subcategory, t.product, t.lines)

def top_customers_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return customers.top_customers_by_revenue(t.sales_customer, t.person, t.orders)

def revenue_by_salesperson(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return sales.revenue_by_salesperson(t.orders, t.person)

def order_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return sales.order_discounts(t.orders, t.lines)

def product_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return products.product_margins(t.product)

def revenue_by_territory_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return sales.revenue_by_territory_month(t.orders, t.sales_territory)

def days_to_ship(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return sales.days_to_ship(t.orders)

def churned_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return customers.churned_customers(t.orders, t.sales_customer, t.person)

def vendor_average_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return supply.vendor_average_order(t.vendor, t.purchase_order_header)

def high_inventory_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return supply.high_inventory_products(t.product, t.product_inventory)

def revenue_by_category_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return products.revenue_by_category_month(t.product_subcategory, t.product, t.lines, t.orders)

def approx_heavy_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return products.approx_heavy_products(t.lines)

def standardized_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return cleaning.standardized_titles(t.person)

def order_date_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return cleaning.order_date_flags(t.orders, AUDIT_AS_OF)

def normalized_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return cleaning.normalized_phones(t.person)

def imputed_order_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return cleaning.imputed_order_charges(t.orders)

def product_price_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return cleaning.product_price_status(t.product)

def customer_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return cleaning.customer_completeness(t.sales_customer, t.person, t.store)

def customer_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return customers.customer_value_profile(t.sales_customer, t.orders, t.person)

def product_performance_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return findings.product_performance_profile(t.product, t.lines, t.orders, t.product_inventory)

def territory_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return findings.territory_scorecard(t.sales_territory, t.orders, t.lines, t.product)

def approx_distinct_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return sales.approx_distinct_customers_by_month(t.orders)

def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return sales.approx_order_value_quantiles(t.orders)

def order_total_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return sales.order_total_reconciliation(t.orders, t.lines)


def duplicate_email_holders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return cleaning.duplicate_email_holders(t.person)


def salesperson_quota_attainment(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    quotas = spark.read.parquet(table_path(tables_dir, "sales_person_quota"))
    return sales.salesperson_quota_attainment(t.orders, quotas, t.person)


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return products.products_bought_together(t.lines)


def overstock_return_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return supply.overstock_return_list(
        t.lines, t.orders, t.product_inventory, t.product,
        t.purchase_order_header, t.purchase_order_detail, t.vendor, AUDIT_AS_OF,
    )


def territory_margin_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return products.territory_margin_drivers(t.sales_territory, t.orders, t.lines, t.product)


def territory_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return forecasts.territory_revenue_forecast(t.orders, t.sales_territory)


def customer_return_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return forecasts.customer_return_scores(t.orders)


def retention_gains(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return retention.retention_gains(t.orders, AUDIT_AS_OF)

def customer_survival_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return retention.customer_survival_curves(t.orders, AUDIT_AS_OF)


def next_order_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return retention.next_order_products(t.orders, t.lines)


def customer_product_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return retention.customer_product_offers(t.orders, t.lines, "2023-01-01")


def order_line_purchase_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return explain.order_line_purchase_margin(
        t.lines, t.orders, t.purchase_order_header, t.purchase_order_detail
    )


def discount_effect_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return explain.discount_effect_by_category(t.lines, t.orders, t.product, t.product_subcategory)


def revenue_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return explain.revenue_change_drivers(t.orders, t.sales_territory, AUDIT_AS_OF)


def outlier_order_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return explain.outlier_order_review(t.orders, t.lines)


def product_reorder_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return reorder_points.product_reorder_points(
        t.purchase_order_header, t.purchase_order_detail, t.orders, t.lines, t.product_inventory, AUDIT_AS_OF.date()
    )


def same_person_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return people.same_person_groups(t.person)


def faster_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return supply.faster_vendors(t.purchase_order_header, t.vendor, t.purchase_order_detail)

def vendor_fill_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return supply.vendor_fill_rate(t.purchase_order_header, t.vendor, t.purchase_order_detail)


# Jobs that write tables. Outputs go under the session's output root (``spark.orderlens.outputDir``,
# else a folder in the shared checkpoint folder), one folder per job and extract folder.


def _job_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{job}/{digest}"


def load_raw_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load.load_raw_tables(spark, tables_dir, _job_dir(spark, "load_raw_tables", tables_dir))


def order_line_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return order_lines.merge_lines(spark, t.lines, _job_dir(spark, "order_line_current", tables_dir))


def data_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _job_dir(spark, "data_quality_audit", tables_dir)
    return audit.data_quality_audit(spark, tables_dir, out, AUDIT_AS_OF)


def order_header_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _job_dir(spark, "order_header_quarantine", tables_dir)
    return audit.order_header_quarantine(spark, tables_dir, out, AUDIT_AS_OF)


def publish_cleaned_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish.publish_cleaned_views(spark, tables_dir, _job_dir(spark, "publish_cleaned_views", tables_dir))


def cleaned_sales_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _job_dir(spark, "cleaned_sales_fact", tables_dir)
    return publish.write_cleaned_sales_fact(spark, tables_dir, out, AUDIT_AS_OF)


def campaign_mailing_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _job_dir(spark, "campaign_mailing_list", tables_dir)
    return publish.write_campaign_lists(spark, tables_dir, out, AUDIT_AS_OF)


def weekly_reorder_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish.weekly_reorder_alert(spark, tables_dir, _job_dir(spark, "weekly_reorder_alert", tables_dir))


def rolling_year_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _job_dir(spark, "daily_order_sketches", tables_dir)
    orders = SalesTables(spark, tables_dir).orders
    sketches = order_sketches.write_daily_sketches(orders, out, "2000-01-01", AUDIT_AS_OF)
    return order_sketches.rolling_year_customers(sketches)


def analysis_report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish.analysis_report_run(spark, tables_dir, _job_dir(spark, "analysis_report_run", tables_dir))


# Streams: each processes every extract file that has arrived (available-now trigger), then
# returns its result table. Rerunning resumes from the checkpoint and adds nothing twice.


def stream_order_line_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _job_dir(spark, "stream_order_line_upsert", tables_dir)
    order_lines.start_line_upsert(spark, tables_dir, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return order_lines.current_line_table(spark, f"{root}/table")


def stream_product_quantity_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _job_dir(spark, "stream_product_quantity_current", tables_dir)
    order_lines.start_line_upsert(spark, tables_dir, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return order_lines.product_quantities(spark, f"{root}/table")


def stream_revenue_by_territory_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _job_dir(spark, "stream_revenue_by_territory_day", tables_dir)
    territory_day.start_revenue_by_territory_day(
        spark, tables_dir, f"{root}/table", f"{root}/checkpoint"
    ).awaitTermination()
    return spark.read.parquet(f"{root}/table")


def stream_reorder_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _job_dir(spark, "stream_reorder_alerts", tables_dir)
    inventory = SalesTables(spark, tables_dir).product_inventory
    reorder_alerts.start_reorder_alerts(
        spark, tables_dir, inventory, f"{root}/table", f"{root}/checkpoint"
    ).awaitTermination()
    return reorder_alerts.current_alerts(spark, f"{root}/table")

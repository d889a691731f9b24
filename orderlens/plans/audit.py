"""Data-quality audit and order-header quarantine jobs."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import cleaning
from orderlens.plans.io import run_concurrently, write_table
from orderlens.session import saved
from orderlens.sources import SalesTables


def audit_checks(t: SalesTables, as_of: dt.datetime | str | None) -> list[tuple[str, str, DataFrame]]:
    """(check name, audited table, violating rows) for every data-quality check.

    Row-level checks return whole rows, repeats counted each time; the e-mail check returns one
    row per shared lower-cased address.
    """
    return [
        ("products_missing_attributes", "product", cleaning.products_missing_attributes(t.product)),
        ("invalid_order_dates", "sales_order_header", cleaning.invalid_order_date_rows(t.orders, as_of)),
        ("duplicate_emails", "person", cleaning.duplicate_emails(t.person)),
        ("invalid_order_charges", "sales_order_header", cleaning.invalid_order_charges(t.orders)),
        ("invalid_product_prices", "product", cleaning.invalid_product_price_rows(t.product)),
        ("orphan_customers", "sales_customer", cleaning.orphan_customer_rows(t.sales_customer, t.person, t.store)),
        ("orphan_order_lines", "sales_order_detail", cleaning.orphan_order_lines(t.lines, t.orders)),
        ("unknown_product_lines", "sales_order_detail", cleaning.unknown_product_lines(t.lines, t.product)),
    ]


def data_quality_audit(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    as_of: dt.datetime | str | None = None,
    parallel_jobs: int = 4,
) -> DataFrame:
    """Run every check, write its violating rows to ``out_dir/<check>``, report the counts.

    Always one row per check, zero counts included.
    """
    t = SalesTables(spark, tables_dir)
    checks = audit_checks(t, as_of)
    run_concurrently(
        {check: (lambda df=df, check=check: write_table(df, f"{out_dir}/{check}")) for check, _, df in checks},
        parallel_jobs,
    )
    rows = []
    for check, table, _ in checks:
        path = f"{out_dir}/{check}"
        rows.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
                F.lit(check).alias("check_name"), F.lit(table).alias("table_name"), "violations"
            )
        )
    return reduce(DataFrame.unionByName, rows)


def _fault(condition: Column, reason: str) -> Column:
    return F.when(condition, F.lit(reason))


def header_faults(orders: DataFrame, customer: DataFrame, as_of: dt.datetime | str | None) -> DataFrame:
    """The header with a ``reasons`` column: its faults in a fixed order, comma-joined, '' if none.

    The known-customer test joins against the de-duplicated customer ids. They are stored first,
    so that Spark can split the orders of one very large customer.
    """
    t = cleaning._as_of(as_of)
    known = saved(customer.select("customer_id").distinct().withColumn("_known", F.lit(True)))
    flagged = orders.join(known, "customer_id", "left")
    reasons = F.concat_ws(
        ",",
        _fault(cleaning._date_invalid("order_date", t), "order_date_invalid"),
        _fault(cleaning._date_invalid("ship_date", t), "ship_date_invalid"),
        _fault(cleaning._charge_bad("freight"), "freight_invalid"),
        _fault(cleaning._charge_bad("tax_amt"), "tax_invalid"),
        _fault(F.col("_known").isNull(), "unknown_customer"),
    )
    return flagged.select(*orders.columns, reasons.alias("reasons"))


def order_header_quarantine(
    spark: SparkSession, tables_dir: str, out_dir: str, as_of: dt.datetime | str | None = None
) -> DataFrame:
    """Split the header into ``out_dir/clean_orders`` and ``out_dir/quarantine``.

    Each header row lands in exactly one table: faultless rows unchanged in the clean table,
    faulty rows with all columns plus ``reasons`` in the quarantine table. Both are replaced on
    a rerun. Returns (sales_order_id, reasons) of the quarantined rows, read back.

    The header is read and judged once, against one reading of the clock if no ``as_of`` is
    given, and both tables are written from the stored outcome.
    """
    t = SalesTables(spark, tables_dir)
    flagged = saved(header_faults(t.orders, t.sales_customer, as_of))
    write_table(flagged.where(F.col("reasons") == "").drop("reasons"), f"{out_dir}/clean_orders")
    write_table(flagged.where(F.col("reasons") != ""), f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/quarantine").select("sales_order_id", "reasons")


ORDER_HEADER_QUARANTINE_SQL = f"""
SELECT sales_order_id, reasons FROM (
  SELECT h.sales_order_id, concat_ws(',',
    CASE WHEN coalesce(h.order_date > {cleaning.AUDIT_AS_OF_SQL} OR year(h.order_date) < 2000, false) THEN 'order_date_invalid' END,
    CASE WHEN coalesce(h.ship_date > {cleaning.AUDIT_AS_OF_SQL} OR year(h.ship_date) < 2000, false) THEN 'ship_date_invalid' END,
    CASE WHEN h.freight IS NULL OR h.freight < 0 THEN 'freight_invalid' END,
    CASE WHEN h.tax_amt IS NULL OR h.tax_amt < 0 THEN 'tax_invalid' END,
    CASE WHEN h.customer_id NOT IN (SELECT customer_id FROM sales_customer) THEN 'unknown_customer' END) AS reasons
  FROM sales_order_header h
) WHERE reasons <> ''
"""

DATA_QUALITY_AUDIT_SQL = f"""
SELECT * FROM (VALUES
 ('products_missing_attributes', 'product',
  (SELECT count(*) FROM ({cleaning.PRODUCTS_MISSING_ATTRIBUTES_SQL}))),
 ('invalid_order_dates', 'sales_order_header', (SELECT count(*) FROM ({cleaning.INVALID_ORDER_DATES_SQL}))),
 ('duplicate_emails', 'person', (SELECT count(*) FROM ({cleaning.DUPLICATE_EMAILS_SQL}))),
 ('invalid_order_charges', 'sales_order_header', (SELECT count(*) FROM ({cleaning.INVALID_ORDER_CHARGES_SQL}))),
 ('invalid_product_prices', 'product', (SELECT count(*) FROM ({cleaning.INVALID_PRODUCT_PRICES_SQL}))),
 ('orphan_customers', 'sales_customer', (SELECT count(*) FROM ({cleaning.ORPHAN_CUSTOMERS_SQL}))),
 ('orphan_order_lines', 'sales_order_detail',
  (SELECT count(*) FROM sales_order_detail WHERE sales_order_id NOT IN (SELECT sales_order_id FROM sales_order_header))),
 ('unknown_product_lines', 'sales_order_detail',
  (SELECT count(*) FROM sales_order_detail WHERE product_id NOT IN (SELECT product_id FROM product)))
) AS v(check_name, table_name, violations)
"""

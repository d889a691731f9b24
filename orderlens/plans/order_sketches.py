"""Daily sketches of the order header, and customer counts and order values for any period from them.

Distinct customers and quantiles can't be added up: the customers of a year are not the sum of the
customers of its months. A sketch can be merged, so one small row per day and territory answers
for every period and group of territories without reading the orders again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.dates import ts_literal
from orderlens.functions.numeric import dec
from orderlens.plans.io import replace_partitions

#: Base-2 logarithm of the registers for distinct customers: a standard error of 0.8 %.
CUSTOMER_REGISTERS = 14
#: Size of the sketch of order values: ranks are off by about 0.4 %.
VALUE_ITEMS = 800


def daily_sketches(orders: DataFrame) -> DataFrame:
    """(order_month, order_day, territory_id, order_count, revenue, customers, order_values): one
    row per day and territory with orders; a null territory is one of its own.

    ``customers`` is a HyperLogLog sketch of customer_id, ``order_values`` a KLL sketch of
    sub_total. Both are built before the shuffle, so a day with most of the orders costs one small
    row per task.
    """
    return (
        orders.groupBy(F.to_date("order_date").alias("order_day"), "territory_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("sub_total").cast(dec(38, 4)).alias("revenue"),
            F.hll_sketch_agg("customer_id", CUSTOMER_REGISTERS).alias("customers"),
            F.kll_sketch_agg_double(F.col("sub_total").cast("double"), VALUE_ITEMS).alias("order_values"),
        )
        .select(F.trunc("order_day", "month").alias("order_month"), "*")
    )


def write_daily_sketches(
    orders: DataFrame, path: str, start: dt.datetime | str, end: dt.datetime | str
) -> DataFrame:
    """Sketch the orders dated from ``start`` up to but excluding ``end`` and store them at ``path``.

    Both are first instants of months. Only the months that have orders in that range are
    replaced, so a nightly run needs the current month alone, and a rerun counts nothing twice.
    Returns the whole table.
    """
    dated = orders.where((F.col("order_date") >= ts_literal(start)) & (F.col("order_date") < ts_literal(end)))
    sketches = daily_sketches(dated)
    replace_partitions(sketches, path, ["order_month"])
    return read_daily_sketches(orders.sparkSession, path)


def read_daily_sketches(spark: SparkSession, path: str) -> DataFrame:
    """The table that ``write_daily_sketches`` keeps at ``path``."""
    schema = (
        "order_day date, territory_id bigint, order_count bigint, revenue decimal(38,4), "
        "customers binary, order_values binary, order_month date"
    )
    return spark.read.schema(schema).parquet(path)


def merged(sketches: DataFrame, *keys: Column | str) -> DataFrame:
    """One row per ``keys`` with the sums and sketches of all its rows; one row in all without keys."""
    return sketches.groupBy(*keys).agg(
        F.sum("order_count").alias("order_count"),
        F.sum("revenue").cast(dec(38, 4)).alias("revenue"),
        F.hll_union_agg("customers").alias("customers"),
        F.kll_merge_agg_double("order_values", VALUE_ITEMS).alias("order_values"),
    )


def summary_columns() -> list[Column]:
    """order_count, revenue, distinct_customers, median_order_value and p90_order_value of a row
    of sketches."""
    return [
        F.col("order_count"),
        F.col("revenue"),
        F.hll_sketch_estimate("customers").alias("distinct_customers"),
        F.kll_sketch_get_quantile_double("order_values", F.lit(0.5)).alias("median_order_value"),
        F.kll_sketch_get_quantile_double("order_values", F.lit(0.9)).alias("p90_order_value"),
    ]


def rolling_year_customers(sketches: DataFrame) -> DataFrame:
    """Per month with orders, the twelve months that end with it: (order_month, order_count, revenue,
    distinct_customers, median_order_value, p90_order_value), by month.

    Counts and revenue are exact. Distinct customers have a standard error of 0.8 %; a quantile is
    the value of an order whose rank is off by about 0.4 %. Days are merged to months first, so
    twelve copies are made of one row per month only.
    """
    months = merged(sketches, "order_month")
    last = F.explode(F.sequence(F.lit(0), F.lit(11))).alias("later")
    years = months.select("*", last).withColumn("order_month", F.add_months("order_month", F.col("later")))
    return (
        merged(years.join(months.select("order_month"), "order_month", "left_semi"), "order_month")
        .select("order_month", *summary_columns())
        .orderBy("order_month")
    )

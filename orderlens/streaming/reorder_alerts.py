"""Reorder alerts from the order-line stream: products that sell more in a month than stock allows.

A line counts once, at the time of its first version. Spark's streaming state holds the versions
seen of every line, a handful each. A batch writes those of the lines it touched to
``<root>/sales/batch_id=<k>``, by month and with a mark on the one that counts, and judges the
touched products and months anew; ``<root>/alerts/batch_id=<k>`` has the outcome, or no time where
an earlier alert no longer holds. Late lines thus correct alerts that were raised before, and a
batch reads the months it touches only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.plans.io import path_exists, write_table
from orderlens.streaming.order_lines import line_stream

_SALES_SCHEMA = (
    "sales_order_detail_id bigint, modified_date timestamp_ntz, product_id bigint, order_qty int, "
    "counts boolean, batch_id bigint, month date"
)
_ALERT_SCHEMA = (
    "product_id bigint, month date, alert_at timestamp_ntz, quantity_sold bigint, "
    "current_inventory bigint, batch_id bigint"
)
_KEYS = ["product_id", "month"]


def line_versions(lines: DataFrame) -> DataFrame:
    """All versions of every line of a stream, each with whether it is the first."""
    version = F.struct("modified_date", "product_id", "order_qty")
    return (
        lines.groupBy("sales_order_detail_id")
        .agg(F.collect_set(version).alias("versions"))
        .select("*", F.array_min("versions")["modified_date"].alias("first"))
        .select("sales_order_detail_id", F.inline("versions"), "first")
        .select("*", (F.col("modified_date") == F.col("first")).alias("counts"))
        .drop("first")
    )


def monthly_alerts(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """(product_id, month, alert_at, quantity_sold, current_inventory): when a month's sales first
    exceeded 120% of the product's stock, for the counting rows of ``sales``."""
    so_far = Window.partitionBy(*_KEYS).orderBy("modified_date")
    stock = inventory.groupBy("product_id").agg(F.sum("quantity").alias("stock"))
    current = F.coalesce("stock", F.lit(0)).cast("bigint")
    return (
        sales.groupBy(*_KEYS, "modified_date")
        .agg(F.sum("order_qty").alias("sold"))
        .withColumn("sold", F.sum("sold").over(so_far))
        .join(stock, "product_id", "left")
        .where(10 * F.col("sold") > 12 * current)
        .groupBy(*_KEYS)
        .agg(F.min(F.struct("modified_date", "sold", current.alias("current"))).alias("alert"))
        .select(
            *_KEYS,
            F.col("alert.modified_date").alias("alert_at"),
            F.col("alert.sold").alias("quantity_sold"),
            F.col("alert.current").alias("current_inventory"),
        )
    )


def judge_batch(spark: SparkSession, versions: DataFrame, batch_id: int, inventory: DataFrame, root: str) -> None:
    """Store the touched lines of a batch and the alerts of their products and months."""
    own = f"{root}/sales/batch_id={batch_id}"
    month = F.to_date(F.date_trunc("month", "modified_date"))
    write_table(versions.withColumn("month", month), own, partition_by=["month"])
    stored = spark.read.schema(_SALES_SCHEMA).parquet(f"{root}/sales").where(F.col("batch_id") <= batch_id)
    touched = stored.where(F.col("batch_id") == batch_id).select(*_KEYS).distinct()
    months = [row[0] for row in touched.select("month").distinct().collect()]
    # The newest mark of each version tells whether it still is the line's first.
    newest = F.max_by(F.struct("order_qty", "counts"), "batch_id").alias("newest")
    sales = (
        stored.where(F.col("month").isin(months))
        .join(touched, _KEYS, "left_semi")
        .groupBy(*_KEYS, "sales_order_detail_id", "modified_date")
        .agg(newest)
        .where("newest.counts")
        .select(*_KEYS, "modified_date", "newest.order_qty")
    )
    write_table(touched.join(monthly_alerts(sales, inventory), _KEYS, "left"), f"{root}/alerts/batch_id={batch_id}")


def current_alerts(spark: SparkSession, root: str) -> DataFrame:
    """(product_id, alert_month, alert_at, quantity_sold, current_inventory): all alerts that hold."""
    columns = ["alert_at", "quantity_sold", "current_inventory"]
    if not path_exists(spark, f"{root}/alerts"):
        raised = spark.createDataFrame([], _ALERT_SCHEMA)
    else:
        raised = spark.read.schema(_ALERT_SCHEMA).parquet(f"{root}/alerts")
    return (
        raised.groupBy("product_id", F.col("month").alias("alert_month"))
        .agg(F.max_by(F.struct(*columns), "batch_id").alias("alert"))
        .where("alert.alert_at is not null")
        .select("product_id", "alert_month", "alert.*")
    )


def start_reorder_alerts(
    spark: SparkSession,
    source_dir: str,
    inventory: DataFrame,
    root: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start the stream that keeps the alerts at ``root``; a restart with the same ``checkpoint``
    resumes after the last committed batch, and a replayed batch writes the same folders again."""

    def each_batch(versions: DataFrame, batch_id: int) -> None:
        judge_batch(versions.sparkSession, versions, batch_id, inventory, root)

    writer = (
        line_versions(line_stream(spark, source_dir, max_files_per_trigger))
        .writeStream.outputMode("update")
        .foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


STREAM_REORDER_ALERTS_SQL = """
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY sales_order_detail_id ORDER BY modified_date) AS rn FROM sales_order_detail
),
s AS (
  SELECT product_id, CAST(date_trunc('month', modified_date) AS DATE) AS alert_month, modified_date AS alert_at,
         sum(order_qty) OVER (PARTITION BY product_id, date_trunc('month', modified_date) ORDER BY modified_date) AS sold
  FROM v WHERE rn = 1
),
i AS (SELECT product_id, sum(quantity) AS stock FROM product_inventory GROUP BY 1)
SELECT product_id, alert_month, min(alert_at) AS alert_at, CAST(min(sold) AS BIGINT) AS quantity_sold,
       CAST(coalesce(any_value(stock), 0) AS BIGINT) AS current_inventory
FROM s LEFT JOIN i USING (product_id) WHERE 10 * sold > 12 * coalesce(stock, 0) GROUP BY 1, 2
"""

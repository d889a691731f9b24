"""Running order counts and revenue per territory and order day, fed by the order stream.

Late orders (rows far down the file with an early order date) must still count, so the
aggregation keeps its state without a watermark. The state holds one row per territory and
calendar day, which the calendar bounds, so it stays small however many orders arrive; the
complete result is rewritten after each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.functions.numeric import dec
from orderlens.plans.io import write_table
from orderlens.streaming.files import extract_stream


def order_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of order-header extract files (``sales_order_header*.parquet``)."""
    return extract_stream(spark, source_dir, "sales_order_header", max_files_per_trigger)


def revenue_by_territory_day(orders: DataFrame) -> DataFrame:
    """Order count, exact revenue and freight per territory_id (NULL is a group) and order day.

    Works on a batch or a streaming DataFrame alike.
    """
    return orders.groupBy("territory_id", F.to_date("order_date").alias("order_day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        F.sum("sub_total").cast(dec(38, 4)).alias("revenue"),
        F.sum("freight").cast(dec(38, 4)).alias("freight"),
    )


STREAM_REVENUE_BY_TERRITORY_DAY_SQL = """
SELECT territory_id, CAST(order_date AS DATE) AS order_day, CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum(sub_total) AS DECIMAL(38,4)) AS revenue, CAST(sum(freight) AS DECIMAL(38,4)) AS freight
FROM sales_order_header GROUP BY 1, 2
"""


def start_revenue_by_territory_day(
    spark: SparkSession,
    source_dir: str,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start the running aggregate; after each micro-batch ``out_path`` holds the full result."""

    def each_batch(df: DataFrame, batch_id: int) -> None:
        write_table(df, out_path)

    writer = (
        revenue_by_territory_day(order_stream(spark, source_dir, max_files_per_trigger))
        .writeStream.outputMode("complete")
        .foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()

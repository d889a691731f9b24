"""The current order lines and product totals, kept up to date from a stream of line versions.

Spark's streaming state holds the latest version of every line, so one that arrives after a newer
one never replaces it. Each batch writes the state of the lines it touched to its own folder,
``<root>/batch_id=<k>``, and writes the same again when it is replayed. The current table is the
latest version per line over these folders; product totals are summed from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.functions.numeric import dec
from orderlens.operators.sales import ORDER_LINE_CURRENT_SQL, current_lines
from orderlens.plans.io import child_names, path_exists, write_table
from orderlens.sources.tables import SCHEMAS
from orderlens.streaming.files import extract_stream

LINE_SCHEMA = SCHEMAS["sales_order_detail"]


def latest_versions(lines: DataFrame) -> DataFrame:
    """The latest version of every line of a stream (or table), with all its columns."""
    version = F.max_by(F.struct(*LINE_SCHEMA.fieldNames()), "modified_date").alias("line")
    return lines.groupBy("sales_order_detail_id").agg(version).select("line.*")


def current_line_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per line id: its latest version, all ten columns unchanged."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], LINE_SCHEMA)
    written = spark.read.schema(LINE_SCHEMA).parquet(f"{root}/batch_id=*")
    return current_lines(written)


def product_quantities(spark: SparkSession, root: str) -> DataFrame:
    """Per product among current lines: line count, total quantity and exact revenue."""
    return (
        current_line_table(spark, root)
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum("order_qty").alias("total_quantity"),
            F.sum("line_total").cast(dec(38, 6)).alias("revenue"),
        )
    )


def merge_lines(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Merge a table of line versions into the current lines at ``root`` and return these.

    Merging the same rows again, in any order or split, gives the same table. A merge that stopped
    before its folder was complete is done again under the same number.
    """
    done = [
        int(name.split("=")[1])
        for name in child_names(spark, root)
        if name.startswith("batch_id=") and path_exists(spark, f"{root}/{name}/_SUCCESS")
    ]
    write_table(latest_versions(lines), f"{root}/batch_id={max(done, default=-1) + 1}")
    return current_line_table(spark, root)


def line_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of order-line extract files (``sales_order_detail*.parquet``)."""
    return extract_stream(spark, source_dir, "sales_order_detail", max_files_per_trigger)


def start_line_upsert(
    spark: SparkSession,
    source_dir: str,
    root: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start the stream that keeps the current lines at ``root``.

    With ``available_now`` it processes what has arrived and stops; otherwise it runs on a
    ``processing_time`` trigger. Restarting with the same ``checkpoint`` resumes after the last
    committed batch with the state as it was.
    """

    def each_batch(changed: DataFrame, batch_id: int) -> None:
        write_table(changed, f"{root}/batch_id={batch_id}")

    writer = (
        latest_versions(line_stream(spark, source_dir, max_files_per_trigger))
        .writeStream.outputMode("update")
        .foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


STREAM_PRODUCT_QUANTITY_CURRENT_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sales_order_detail_id ORDER BY modified_date DESC) AS rn
    FROM sales_order_detail
  ) WHERE rn = 1
)
SELECT product_id, CAST(count(*) AS BIGINT) AS line_count, CAST(sum(order_qty) AS BIGINT) AS total_quantity,
       CAST(sum(line_total) AS DECIMAL(38,6)) AS revenue
FROM cur GROUP BY 1
"""

# The stream's final table is the batch current-lines table over everything that arrived.
STREAM_ORDER_LINE_UPSERT_SQL = ORDER_LINE_CURRENT_SQL

"""Load the raw extract files into typed tables.

Each of the twelve files is read against its declared schema (a file whose columns or types
differ fails the job before anything is written). Rows whose identifying first column is NULL
are set aside in a rejected table; all others are written unchanged, repeats included.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.totals import with_scalars
from orderlens.plans.io import run_concurrently, write_table
from orderlens.sources.tables import SCHEMAS, TABLE_NAMES, read_table


def load_raw_tables(
    spark: SparkSession, tables_dir: str, out_dir: str, parallel_jobs: int = 4
) -> DataFrame:
    """Write ``out_dir/tables/<name>`` and ``out_dir/rejected/<name>``; report counts per table.

    All schemas are checked first, so a bad file stops the job with nothing half-loaded.
    Overwrite mode makes a rerun or a restart produce the same tables, never doubled rows.
    """
    frames = {name: read_table(spark, tables_dir, name) for name in TABLE_NAMES}
    writes = {}
    for name, df in frames.items():
        key = F.col(SCHEMAS[name].fields[0].name)
        writes[f"{name} accepted"] = lambda df=df, key=key, name=name: write_table(
            df.where(key.isNotNull()), f"{out_dir}/tables/{name}"
        )
        writes[f"{name} rejected"] = lambda df=df, key=key, name=name: write_table(
            df.where(key.isNull()), f"{out_dir}/rejected/{name}"
        )
    run_concurrently(writes, parallel_jobs)
    reports = []
    for name in frames:
        accepted_path = f"{out_dir}/tables/{name}"
        rejected_path = f"{out_dir}/rejected/{name}"
        written = spark.read.parquet(accepted_path).agg(F.count(F.lit(1)).alias("w"))
        rejected = spark.read.parquet(rejected_path).agg(F.count(F.lit(1)).alias("r"))
        reports.append(
            with_scalars(written, rejected).select(
                F.lit(name).alias("table_name"),
                (F.col("w") + F.col("r")).cast("bigint").alias("rows_read"),
                F.col("r").cast("bigint").alias("rows_rejected"),
                F.col("w").cast("bigint").alias("rows_written"),
            )
        )
    return reduce(DataFrame.unionByName, reports)


LOAD_RAW_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, "
    f"CAST(count(*) FILTER (WHERE {SCHEMAS[name].fields[0].name} IS NULL) AS BIGINT) AS rows_rejected, "
    f"CAST(count({SCHEMAS[name].fields[0].name}) AS BIGINT) AS rows_written FROM {name}"
    for name in TABLE_NAMES
)

"""Streaming reads of extract tables that miss no file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.tables import SCHEMAS

#: Files count however old they are; by default Spark skips those over a week older than the newest.
ANY_AGE = "36500d"


def _pattern(source_dir: str, table: str) -> str:
    """Every file ``<table>*.parquet``, and every file in folders of such names."""
    return f"{source_dir.rstrip('/')}/{table}*.parquet"


def extract_stream(
    spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of one extract table, stored as single files or as folders of part files.

    Files are known by their path: new rows must arrive in new files, since one that is replaced
    under its old name is not read again.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_pattern(source_dir, table))

"""Session-level settings the jobs rely on: the shared checkpoint folder and the output root."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.orderlens.outputDir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Registers it with the SparkContext if needed. Raises when the session names none: a
    machine-local fallback would break as soon as an executor is lost on a real cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Where jobs that publish tables write when the caller names no folder.

    ``spark.orderlens.outputDir`` if set, else a folder inside the shared checkpoint folder.
    """
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/orderlens-output"


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder, cutting its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def saved_as_table(df: DataFrame) -> DataFrame:
    """Like ``saved``, but stored as Parquet: smaller, and each reader takes only its columns."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

"""From raw documents to a training mix, in stages that are written and read again.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame with the columns of
``documents``. ``run`` applies them in order. If it fails, the stages written so far stay in its
folder, and the functions of ``STAGES`` that are left can be applied to the last of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (
    decontamination,
    language_id,
    line_dedup,
    simhash_dedup,
    source_mixing,
)
from orderlens.session import output_root


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without a letter or unlike every language that the corpus labels."""
    model = language_id.fit_languages(docs, F.lit(True))
    return language_id.in_known_language(docs, model)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has."""
    cut = line_dedup.without_repeated_passages(docs).drop("chunks_removed")
    return cut.withColumn("n_chars", F.length("text").cast("bigint"))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    return simhash_dedup.without_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return decontamination.without_benchmark(docs, benchmark)


def equal_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or thins out documents until all sources have equal shares, and shuffles them."""
    return source_mixing.mix_sources(docs, source_mixing.equal_weights(docs))


STAGES = [
    ("language identification", known_language),
    ("line deduplication", unrepeated_lines),
    ("near-duplicate removal", one_of_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", equal_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` of the folder; each is stored under the output root."""
    folder = f"{output_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

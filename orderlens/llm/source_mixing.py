"""Mixing of sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlens.session import saved

#: Distributions of up to so many numbers altogether are sent to every task; with more, documents
#: are shuffled to those of their source.
MAX_BROADCAST_NUMBERS = 2_000_000


def equal_weights(docs: DataFrame) -> DataFrame:
    """(source, weight): the same weight for every source of ``docs``, null included."""
    return docs.select("source").distinct().select("source", F.lit(1.0).alias("weight"))


def mix_sources(
    docs: DataFrame, weights: DataFrame, *, size: float = 1.0, seed: int = 0
) -> DataFrame:
    """``docs`` (doc_id, source, ...) repeated so that sources reach target weights, shuffled.

    ``weights`` (source, weight) need not sum to one; weights of sources that ``docs`` lacks do
    not count. The result has about ``size`` times as many rows as ``docs``; a source of weight w
    gets w's share of them, so its documents are repeated r = w * rows / documents times on
    average. Each document draws its number of copies from a Poisson distribution with mean r:
    the distribution is inverted at a number between 0 and 1 hashed from seed, id and text, so
    reruns and lost executors change nothing. Documents are never cut to a cap.

    Sources without a positive weight are left out. Null is a source like any other. Repeated
    rows draw the same number. The rows come in an order hashed over the whole table, with the
    columns of ``docs``.
    """
    row, unit = F.struct("*").alias("row"), 1 << 53
    drawn = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(unit))
    draws = docs.select(
        row, F.col("source").alias("from"), ((drawn + 0.5) / unit).alias("drawn")
    )
    sources = saved(_distribution(docs, weights, size))
    numbers = sources.agg(F.sum(F.size("reached"))).first()[0] or 0
    if numbers <= MAX_BROADCAST_NUMBERS:
        sources = F.broadcast(sources)
    repeats = draws.join(sources, F.col("from").eqNullSafe(F.col("source")))
    copies = F.size(F.filter("reached", lambda p: p <= F.col("drawn")))
    order = F.xxhash64(F.lit(seed), "row.doc_id", "row.text", "copy")
    return (
        repeats.select("row", copies.alias("copies"))
        .where("copies > 0")
        .select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
        .select("row", order.alias("order"))
        .repartition("order")
        .sortWithinPartitions("order")
        .select("row.*")
    )


def _distribution(docs: DataFrame, weights: DataFrame, size: float) -> DataFrame:
    """(source, reached): per source the probabilities of at most 0, 1, 2, ... copies.

    The list ends where double precision reaches one. Logarithms keep very large means from
    underflowing.
    """
    all_rows = Window.partitionBy(F.lit(0))
    counts = (
        docs.groupBy("source")
        .agg(F.count(F.lit(1)).alias("documents"))
        .withColumn("rows", F.sum("documents").over(all_rows))
    )
    targets = (
        weights.where("weight > 0")
        .groupBy(F.col("source").alias("target"))
        .agg(F.sum("weight").alias("weight"))
    )
    rates = counts.join(targets, F.col("source").eqNullSafe(F.col("target"))).select(
        "source",
        (
            F.col("weight") / F.sum("weight").over(all_rows) * F.col("rows") * size
            / F.col("documents")
        ).alias("rate"),
    )
    last = (F.col("rate") + 12 * F.sqrt("rate") + 30).cast("int")
    so_far = Window.partitionBy("source").orderBy("k")
    log_step = F.when(F.col("k") == 0, -F.col("rate")).otherwise(F.log("rate") - F.log("k"))
    return (
        rates.select("source", "rate", F.explode(F.sequence(F.lit(0), last)).alias("k"))
        .withColumn("log_probability", F.sum(log_step).over(so_far))
        .withColumn("reached", F.sum(F.exp("log_probability")).over(so_far))
        .groupBy("source")
        .agg(F.collect_list("reached").alias("reached"))
    )

"""Connected components of a graph given as links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that is not the smallest of its component.

    ``links`` has two bigint columns; direction, repeats, loops and nulls do not matter. The
    component is its smallest node, which itself has no row (nor have nodes without links).

    Every round ties each node's larger neighbours, then its smaller ones, to the smallest node
    among them, so long chains shrink geometrically. Minima are aggregated before they are
    joined back: a node with very many links costs one small row per task. They are stored
    before the join, since Spark splits a large key only where neither side is an aggregate.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    edges = saved(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where((a != b) & a.isNotNull() & b.isNotNull())
        .distinct()
    )
    before = None
    while (now := _summary(edges)) != before:
        before = now
        edges = saved(_tie_smaller(_tie_larger(edges)))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _summary(edges: DataFrame) -> tuple:
    """Number of edges and an order-free checksum; equal in two rounds once all is contracted."""
    return tuple(
        edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
        ).first()
    )


def _tie_larger(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
        edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    least = saved(both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least")))
    return (
        both.join(least, "node")
        .where("other > node")
        .select(F.col("other").alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _tie_smaller(edges: DataFrame) -> DataFrame:
    least = saved(edges.groupBy("high").agg(F.min("low").alias("least")))
    return (
        edges.join(least, "high")
        .where("low != least")
        .select(F.col("low").alias("high"), F.col("least").alias("low"))
        .union(least.select("high", F.col("least").alias("low")))
        .distinct()
    )

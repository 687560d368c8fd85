"""Connected components of a link table, as a distributed computation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize


def _toward_smallest(edges: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours, then its smaller ones, on its smallest neighbour."""
    both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "peer")
    least = both.groupBy("node").agg(F.min(F.least("node", "peer")).alias("least"))
    larger = both.where(F.col("peer") > F.col("node")).join(least, "node").select(
        F.col("peer").alias("high"), F.col("least").alias("low")).distinct()
    smallest = larger.groupBy("high").agg(F.min("low").alias("least"))
    return larger.join(smallest, "high").select(
        F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low")).alias("high"),
        F.col("least").alias("low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Every pass rewrites the links so that they point at smaller nodes, until they
    form one star per component; the passes grow with the logarithm of a
    component's diameter. Each pass is written to the shared work folder. Links
    to itself and null ends are left out.
    """
    edges = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        edges = materialize(_toward_smallest(edges), "links")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct())

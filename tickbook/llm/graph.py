"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tickbook.llm.tables import stored


def _hang(edges: DataFrame, upward: bool) -> DataFrame:
    """Tie each node's neighbours (only smaller ones, or only larger ones) to the smallest node around it."""
    around = edges if not upward else edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = around.groupBy("node").agg(F.min("low").alias("least"))
    met = around.join(least, "node")
    if upward:
        moved = met.where(F.col("low") > F.col("node")).select(
            F.col("low").alias("node"), F.least("node", "least").alias("low"))
    else:
        moved = met.select(F.col("low").alias("node"), F.col("least").alias("low")).unionByName(
            least.select("node", F.col("least").alias("low")))
    return moved.where(F.col("node") > F.col("low")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node that ``(a, b)`` edges touch; a component is named after its smallest node.

    Alternates two star operations until nothing moves; the number of passes grows with the logarithm of the longest
    path. Each pass is written to shared storage. Edges with a null end and loops are ignored.
    """
    edges = stored(edges.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct(), "edges")
    digest = F.struct(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)")))
    before, now = None, edges.agg(digest).first()
    while now != before:
        edges = stored(_hang(_hang(edges, upward=True), upward=False), "edges")
        before, now = now, edges.agg(digest).first()
    stars = edges.select("node", F.col("low").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())

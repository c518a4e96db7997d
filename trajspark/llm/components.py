"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajspark.llm.tables import settle


def star(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them: the larger neighbours, or the smaller ones and itself.

    Edges run from the larger end ``a`` to the smaller end ``b``. Minima are combined before rows move, and the join
    has one row per node on its other side, so a node with very many neighbours is spread over tasks.
    """
    if large:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = edges.join(least, "a")
    near = joined.select(F.col("b").alias("x"), "least").where(F.col("b") > F.col("a") if large else F.lit(True))
    own = least.select(F.col("a").alias("x"), "least")
    return (near if large else near.union(own)).where("x != least").select(F.col("x").alias("a"), F.col("least").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is named by its smallest node."""
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = settle(edges, "components"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        edges = settle(star(star(edges, large=True), large=False), "components")
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", F.col("node").alias("component")))

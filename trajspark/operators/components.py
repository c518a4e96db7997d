"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajspark.session import saved


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Each of ``nodes`` (node) with ``component``, the smallest node that a chain of ``edges`` (a, b) leads to.

    Every node points at a smaller one, or at itself. A round lets the roots of both ends of each edge meet, the larger
    one taking the smallest root it is linked to, and then lets all nodes point at their parent's parent until they
    point at roots. Whole trees merge at once, so a long chain takes few rounds.
    """
    save = lambda df: saved(df, "components")
    parents = save(nodes.select("node", F.col("node").alias("parent")).distinct())
    edges = save(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not edges.isEmpty():
        # ends are roots here: hang each root below its smallest neighbour
        hooks = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("below"))
        parents = save(parents.join(hooks, "node", "left").select("node", F.coalesce("below", "parent").alias("parent")))
        while True:
            above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
            shorter = save(parents.join(above, "parent").select("node", F.col("above").alias("parent"), (F.col("parent") != F.col("above")).alias("moved")))
            parents = shorter.select("node", "parent")
            if shorter.where("moved").isEmpty():
                break
        root = lambda end: parents.select(F.col("node").alias(end), F.col("parent").alias(f"root_{end}"))
        ends = edges.join(root("a"), "a").join(root("b"), "b").where("root_a != root_b")
        edges = save(ends.select(F.greatest("root_a", "root_b").alias("a"), F.least("root_a", "root_b").alias("b")).distinct())
    return parents.withColumnRenamed("parent", "component")

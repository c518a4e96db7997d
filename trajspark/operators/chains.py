"""Shortest chains of links between all places."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajspark.session import saved


def shortest_chains(links: DataFrame, start: str, end: str, length: str) -> DataFrame:
    """(start, end, length) for each ordered pair of different places that a chain of ``links`` joins.

    ``links`` has one row per pair of places, with a length of 0 or more. Each round extends by one link only those chains
    that the round before found or made shorter, and ends when there are none; so there are as many rounds as the longest of
    the shortest chains has links. Each round starts from written rows.
    """
    links = saved(links.where(F.col(start) != F.col(end)).select(start, end, length), "chains")
    onward = links.select(F.col(start).alias(end), F.col(end).alias("_to"), F.col(length).alias("_more"))
    best = links.withColumn("_new", F.lit(True))
    while not best.where("_new").isEmpty():
        longer = best.where("_new").join(onward, end).where(F.col(start) != F.col("_to")).groupBy(
            start, F.col("_to").alias(end)).agg(F.min(F.col(length) + F.col("_more")).alias("_found"))
        better = F.col("_found").isNotNull() & (F.col(length).isNull() | (F.col("_found") < F.col(length)))
        best = saved(best.join(longer, [start, end], "full_outer").select(
            start, end, F.least(length, "_found").alias(length), better.alias("_new")), "chains")
    return best.drop("_new")

"""Moving objects that come close to each other in space and time.

Samples are keyed on a grid of space and time whose keys are as wide as the reach and twice as long in time, so two samples
that meet lie in the same key or in touching ones. One side visits its own key and those within its reach among half of the
others around it: every pair is met once.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajspark.session import broadcast_if_small

# Samples of one key that one part of the join compares with.
CROWD = 10_000
KEYS = ("kx", "ky", "kt")


def meetings(samples: DataFrame, radius: int, seconds: int, crowd: int = CROWD) -> DataFrame:
    """Pairs of samples of different taxis at most ``radius`` and ``seconds`` apart: taxi_a < taxi_b, first_t, last_t.

    ``samples`` has taxi_id, t, and whole numbers x and y. The visitors of a key with more than ``crowd`` samples are
    dealt over several parts, and its samples stand in each, so a crowded place is not left to one task.
    """
    size = {"kx": ("x", radius), "ky": ("y", radius), "kt": ("t", 2 * seconds)}
    keyed = samples.select("taxi_id", "t", "x", "y", *(F.floor(F.col(c) / width).alias(key) for key, (c, width) in size.items()))
    crowds = keyed.groupBy(*KEYS).agg(F.ceil(F.count("*") / crowd).alias("parts")).where("parts > 1")
    crowds = broadcast_if_small(crowds)

    ahead = [step for step in product((-1, 0, 1), repeat=3) if step >= (0, 0, 0)]
    steps = F.explode(F.array(*(F.struct(*(F.lit(n).alias(f"d{key}") for key, n in zip(KEYS, step, strict=True))) for step in ahead)))
    # of the keys before and after its own in time, a sample reaches only one
    reached = F.floor((F.col("t") + F.col("step.dkt") * seconds) / (2 * seconds)) == F.col("kt") + F.col("step.dkt")
    visits = keyed.withColumn("step", steps).where(reached).select(
        *(F.col(c).alias(f"from_{c}") for c in ("taxi_id", "t", "x", "y")),
        *((F.col(key) + F.col(f"step.d{key}")).alias(key) for key in KEYS),
        F.greatest(*(F.abs(f"step.d{key}") for key in KEYS)).alias("away"),
    )
    parts = F.coalesce("parts", F.lit(1))
    dealt = F.pmod(F.xxhash64("from_taxi_id", "from_t", "from_x", "from_y"), parts).cast("int")
    visits = visits.join(crowds, list(KEYS), "left").withColumn("part", dealt).drop("parts")
    hosts = keyed.join(crowds, list(KEYS), "left").withColumn("part", F.explode(F.sequence(F.lit(0), (parts - 1).cast("int")))).drop("parts")

    dx, dy = F.col("x") - F.col("from_x"), F.col("y") - F.col("from_y")
    met = visits.join(hosts, [*KEYS, "part"]).where(
        (F.abs(F.col("t") - F.col("from_t")) <= seconds) & (dx * dx + dy * dy <= radius * radius)
        # within its own key each pair would meet twice
        & F.when(F.col("away") == 0, F.col("from_taxi_id") < F.col("taxi_id")).otherwise(F.col("from_taxi_id") != F.col("taxi_id"))
    )
    return met.select(
        F.least("from_taxi_id", "taxi_id").alias("taxi_a"), F.greatest("from_taxi_id", "taxi_id").alias("taxi_b"),
        F.least("from_t", "t").alias("first_t"), F.greatest("from_t", "t").alias("last_t"))

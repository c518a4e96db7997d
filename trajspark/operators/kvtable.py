"""Keyed position table: rows keyed by (region, taxi_id, t), last write wins.

The table is a folder of versions; a version becomes visible once Spark's
commit marker ``_SUCCESS`` is in it, so readers always see a whole version
and a rewrite is atomic for them.  Streams add write batches under
``deltas/batch_id=N``: a replayed batch rewrites its own folder with the same
rows, so replay changes nothing.  The current state is the merge of the newest
version and all deltas: per key, the write with the latest ``written_at``
(ties: the larger message id; stored rows lose ties).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trajspark.functions.keys import row_key
from trajspark.session import exists, latest_version, new_version

KEY = ("region", "taxi_id", "t")
VALUES = ("lo", "la", "s", "written_at")
TABLE_SCHEMA = "region bigint, taxi_id bigint, t bigint, lo float, la float, s int, written_at timestamp"


def latest_writes(writes: DataFrame) -> DataFrame:
    """One row per key: the winning write.

    ``writes`` has the key, the values, ``msg_id`` (null for stored rows) and
    ``prio`` (0 for stored rows, 1 for messages).  The aggregate combines map
    side, so a hot key never gathers all its writes in one place.
    """
    best = writes.groupBy(*KEY).agg(
        F.max(F.struct("written_at", "prio", "msg_id", "lo", "la", "s")).alias("_w")
    )
    return best.select(*KEY, "_w.lo", "_w.la", "_w.s", "_w.written_at")


def as_writes(rows: DataFrame, prio: int) -> DataFrame:
    msg = F.col("msg_id") if "msg_id" in rows.columns else F.lit(None).cast("bigint")
    return rows.select(*KEY, *VALUES, msg.alias("msg_id"), F.lit(prio).alias("prio"))


def messages_as_writes(messages: DataFrame) -> DataFrame:
    """Located parsed messages as table writes stamped with their arrival time."""
    located = messages.where(F.col("cell_id") != -1)
    return located.select(
        *KEY, "lo", "la", "s", F.col("received_at").alias("written_at"), "msg_id",
        F.lit(1).alias("prio"),
    )


class KeyedTable:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

        self.versions = f"{self.root}/versions"

    def create_if_absent(self, spark: SparkSession, initial: DataFrame) -> bool:
        """Create the first version from ``initial`` unless a version exists; True when created."""
        if latest_version(spark, self.versions):
            return False
        self.rewrite(spark, initial)
        return True

    def base(self, spark: SparkSession) -> DataFrame:
        version = latest_version(spark, self.versions)
        if not version:
            return spark.createDataFrame([], TABLE_SCHEMA)
        return spark.read.schema(TABLE_SCHEMA).parquet(f"{self.versions}/{version}")

    def delta_path(self, batch_id: int) -> str:
        return f"{self.root}/deltas/batch_id={batch_id}"

    def write_delta(self, writes: DataFrame, batch_id: int) -> None:
        """Store one batch of writes; rewriting the same batch id gives the same folder."""
        writes.write.mode("overwrite").parquet(self.delta_path(batch_id))

    def deltas(self, spark: SparkSession) -> DataFrame | None:
        if not exists(spark, f"{self.root}/deltas"):
            return None
        return spark.read.parquet(f"{self.root}/deltas").drop("batch_id")

    def current(self, spark: SparkSession) -> DataFrame:
        writes = as_writes(self.base(spark), 0)
        d = self.deltas(spark)
        if d is not None:
            writes = writes.unionByName(d.select(*writes.columns))
        return latest_writes(writes)

    def rewrite(self, spark: SparkSession, rows: DataFrame) -> None:
        """Write ``rows`` as the next version; readers switch once it is committed."""
        rows.select(*KEY, *VALUES).write.parquet(f"{self.versions}/{new_version(spark, self.versions)}")


def scan_keys(table: DataFrame) -> DataFrame:
    """Row keys as 40 hex digits (region 16, taxi 8, time 16), big-endian two's complement."""
    return table.withColumn("row_key", row_key("region", "taxi_id", "t"))

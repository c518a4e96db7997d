"""Session helpers: shared work folders, versioned folders, bounded size checks, broadcast choice."""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest dimension table (rows) that is shipped to every task as a broadcast.
BROADCAST_MAX_ROWS = 2_000_000
# Rows that one task sorts or groups at a time.
TASK_ROWS = 500_000


def shared_root(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage (HDFS, object store).
    Only in local mode, when the setting is absent, a fresh local folder is
    created and registered as the checkpoint folder of the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="trajspark-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique output folder for one run of a job under the shared root."""
    return f"{shared_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared root and return it read back, so it is computed just once.

    Unlike a checkpoint it is compressed, and Spark knows its real size. A checkpoint keeps the estimate of the plan
    before it, and each join multiplies the estimates of its sides: over the rounds of a loop that number itself grows
    until it fills the driver's memory.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as an object of it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return bool(fs.exists(p))


def _children(spark: SparkSession, folder: str) -> list[str]:
    fs, p = hadoop_path(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def new_version(spark: SparkSession, folder: str) -> str:
    """Name for the next version below ``folder``. It sorts after all names there and is never used again, so a
    write that was killed neither blocks the next one nor mixes with it."""
    numbers = [int(name.split("-")[0]) for name in _children(spark, folder)]
    return f"{max(numbers, default=-1) + 1:08d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """Name of the newest version below ``folder`` whose write was committed (it holds ``_SUCCESS``)."""
    done = (name for name in reversed(_children(spark, folder)) if exists(spark, f"{folder}/{name}/_SUCCESS"))
    return next(done, None)


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows (reads at most max_rows+1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for a broadcast join only when its row count is proven small.

    Beyond the bound the plain DataFrame is returned and Spark plans a shuffle
    join (with AQE skew handling) instead.
    """
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def partitions_for(spark: SparkSession, rows: int | float) -> int:
    """Partitions for a shuffle of ``rows`` rows: as many as the session sets, more where a task would get over TASK_ROWS."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows / TASK_ROWS))


def spread_narrow(df: DataFrame) -> DataFrame:
    """Spread a batch scan that has fewer partitions than the cluster has cores.

    Large inputs already arrive in many splits and pass through unchanged; a
    small table stored as one or two row groups would otherwise keep all the
    per-row parsing in one or two tasks.
    """
    if df.isStreaming:
        return df
    width = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(width) if df.rdd.getNumPartitions() < width else df

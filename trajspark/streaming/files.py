"""File streams: new files become micro-batches of a bounded size, and running results are kept as state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Input of one micro-batch. A file is never cut, so a larger one makes a batch of its own.
BATCH_BYTES = 256_000_000


def read_stream(spark: SparkSession, files: str, schema: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Parquet files of a folder or path pattern as a stream, oldest first."""
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", str(batch_bytes)).parquet(files)


def run(writer, live: bool = False, interval: str = "5 seconds", timeout: float | None = None):
    """Start a stream: all available input in order (``availableNow``) or live
    micro-batches every ``interval``.  Waits for the available-now run to end."""
    if live:
        return writer.trigger(processingTime=interval).start()
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination(timeout)
    if q.exception() is not None:
        raise q.exception()
    return q


def running_result(totals: DataFrame, keys: list[str], out: str) -> DataFrame:
    """Keep aggregates of a stream up to date and return the newest row of each of ``keys``.

    ``totals`` is a streaming ``groupBy(keys)``, whose state Spark keeps under ``out``: after a stop the next run goes on
    where the last one ended, and a batch that is run again changes nothing. Each micro-batch leaves the rows that it
    changed under ``out/changes``.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/changes/batch_id={batch_id}")

    run(totals.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", f"{out}/checkpoint"))
    values = [c for c in totals.columns if c not in keys]
    changes = totals.sparkSession.read.parquet(f"{out}/changes")
    return changes.groupBy(*keys).agg(*(F.max_by(c, "batch_id").alias(c) for c in values))

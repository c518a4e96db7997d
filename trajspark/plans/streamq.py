"""Stream jobs over the legacy message table and the clean samples.

Each job reads its table as a stream of files in micro-batches of bounded size,
runs a Structured Streaming query with a checkpoint (available-now in batch runs,
5-second micro-batches when live) and returns the final result read from what the
stream wrote.  Batch outputs are written per batch id with overwrite, so a replayed
batch rewrites the same rows.  No result depends on how the stream is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trajspark.functions.keys import UNLOCATED_REGION
from trajspark.operators.blocks import valid_windows
from trajspark.operators.kvtable import TABLE_SCHEMA, KeyedTable, as_writes, latest_writes, messages_as_writes
from trajspark.operators.ordinal import add_ordinal
from trajspark.operators.samples import record_text
from trajspark.plans import ingest
from trajspark.plans.sql_common import GPS_CTES, REC_SQL
from trajspark.session import exists, run_dir
from trajspark.sources.messages import classify_messages, malformed_messages, valid_messages
from trajspark.sources.tables import read_table
from trajspark.streaming.files import BATCH_BYTES, read_stream, run, running_result
from trajspark.streaming.zones import zone_events

MSG_SCHEMA = "msg_id bigint, received_at timestamp, line string"

# Reference statement: parsed messages (used by the stream jobs' statements).
MSG_CTES = r"""
m_parts AS (
  SELECT msg_id, received_at, line,
    regexp_full_match(coalesce(line, ''), '-?[0-9]+\t-?[0-9]+,-?([0-9]+(\.[0-9]*)?|\.[0-9]+),-?([0-9]+(\.[0-9]*)?|\.[0-9]+),-?[0-9]+') AS ok
  FROM stream_msgs),
m_typed AS (
  SELECT msg_id, received_at,
    CAST(split_part(line, chr(9), 1) AS BIGINT) AS t,
    CAST(split_part(split_part(line, chr(9), 2), ',', 1) AS BIGINT) AS taxi_id,
    CAST(CAST(split_part(split_part(line, chr(9), 2), ',', 2) AS DOUBLE) AS FLOAT) AS lo,
    CAST(CAST(split_part(split_part(line, chr(9), 2), ',', 3) AS DOUBLE) AS FLOAT) AS la,
    CAST(split_part(split_part(line, chr(9), 2), ',', 4) AS INT) AS s
  FROM m_parts WHERE ok),
m_parsed AS (
  SELECT m.*, coalesce(c.cell_id, -1) AS cell_id,
    CASE WHEN c.cell_id IS NULL THEN 9223372036854775807
         ELSE c.cell_id * 4294967296 + ((m.taxi_id % 7) + 7) % 7 END AS region
  FROM m_typed m LEFT JOIN space_cells c
    ON c.x1 <= CAST(m.lo AS DOUBLE) AND CAST(m.lo AS DOUBLE) < c.x2
   AND c.y1 <= CAST(m.la AS DOUBLE) AND CAST(m.la AS DOUBLE) < c.y2)"""


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return classify_messages(read_table(spark, base_dir, "stream_msgs"),
                             read_table(spark, base_dir, "space_cells"))


def _message_stream(spark: SparkSession, base_dir: str, messages: str | None = None, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The message table, or the message files at ``messages``, as a stream, parsed and located."""
    # the pattern fits a table in one file as well as one in a folder
    raw = read_stream(spark, messages or f"{base_dir}/stream_msgs.parquet*", MSG_SCHEMA, batch_bytes)
    return classify_messages(raw, read_table(spark, base_dir, "space_cells"))


def parse_messages_to_tables(spark: SparkSession, base_dir: str, out: str) -> DataFrame:
    """Parse the messages once into ``out/parsed``, partitioned by ``kind``;
    the malformed ones (``kind=malformed``) are the quarantine, read apart by
    partition pruning.  Returns the valid messages read back."""
    kind = F.when(F.col("valid"), F.lit("message")).otherwise(F.lit("malformed"))
    _messages(spark, base_dir).withColumn("kind", kind).write.partitionBy("kind").parquet(f"{out}/parsed")
    return valid_messages(spark.read.parquet(f"{out}/parsed").where(F.col("kind") == "message"))


def parse_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid messages, located and keyed; malformed ones are kept apart as a quarantine."""
    return parse_messages_to_tables(spark, base_dir, run_dir(spark, "parse_messages"))


def message_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The malformed messages of a ``parse_messages`` run folder."""
    return malformed_messages(spark.read.parquet(f"{out}/parsed").where(F.col("kind") == "malformed"))


PARSE_MESSAGES_SQL = f"""WITH {MSG_CTES}
SELECT msg_id, received_at, t, taxi_id, lo, la, s, cell_id, region FROM m_parsed"""


def upsert_messages_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge all located messages into the stored positions and write the result as a new version."""
    table = KeyedTable(f"{run_dir(spark, 'upsert_messages_batch')}/positions")
    table.create_if_absent(spark, read_table(spark, base_dir, "position_store"))
    writes = as_writes(table.base(spark), 0).unionByName(
        messages_as_writes(valid_messages(_messages(spark, base_dir))))
    table.rewrite(spark, latest_writes(writes))
    return table.base(spark)


UPSERT_SQL = f"""WITH {MSG_CTES},
w AS (SELECT region, taxi_id, t, lo, la, s, written_at, NULL::BIGINT AS msg_id, 0 AS prio FROM position_store
      UNION ALL SELECT region, taxi_id, t, lo, la, s, received_at, msg_id, 1 FROM m_parsed WHERE cell_id <> -1)
SELECT region, taxi_id, t, lo, la, s, written_at FROM (
  SELECT *, row_number() OVER (PARTITION BY region, taxi_id, t ORDER BY written_at DESC, prio DESC, msg_id DESC NULLS LAST) AS rn
  FROM w) WHERE rn = 1"""
UPSERT_MESSAGES_BATCH_SQL = UPSERT_SQL


def ingest_positions_stream(
    spark: SparkSession, base_dir: str, out: str, live: bool = False, messages: str | None = None, batch_bytes: int = BATCH_BYTES
):
    """Start (or resume) the stream that upserts located messages into the keyed table at ``out``."""
    table = KeyedTable(f"{out}/positions")
    table.create_if_absent(spark, read_table(spark, base_dir, "position_store"))
    parsed = _message_stream(spark, base_dir, messages, batch_bytes)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        malformed_messages(batch.where(~F.col("valid"))).write.mode("overwrite").parquet(
            f"{out}/quarantine/batch_id={batch_id}")
        table.write_delta(messages_as_writes(valid_messages(batch.where(F.col("valid")))), batch_id)
        batch.unpersist()

    writer = parsed.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", f"{out}/checkpoint")
    return run(writer, live=live), table


def stream_ingest_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "stream_ingest_positions")
    _, table = ingest_positions_stream(spark, base_dir, out)
    return table.current(spark)


STREAM_INGEST_POSITIONS_SQL = UPSERT_SQL


def _foreach_batch_job(spark: SparkSession, base_dir: str, name: str, per_batch) -> tuple[str, DataFrame]:
    """Run ``per_batch(batch_df) -> DataFrame`` on every micro-batch; results go to
    ``<out>/batches/batch_id=N``.  Returns the run folder and all batch results."""
    out = run_dir(spark, name)
    parsed = _message_stream(spark, base_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        per_batch(batch.where(F.col("valid"))).write.mode("overwrite").parquet(
            f"{out}/batches/batch_id={batch_id}")

    run(parsed.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{out}/checkpoint"))
    return out, spark.read.parquet(f"{out}/batches")


def region_counts(parsed: DataFrame) -> DataFrame:
    """Located messages per region."""
    return parsed.where("valid and cell_id <> -1").groupBy("region").agg(F.count("*").alias("n"))


def stream_region_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per region of located messages, counted on as they arrive."""
    return running_result(region_counts(_message_stream(spark, base_dir)), ["region"], run_dir(spark, "stream_region_counts"))


STREAM_REGION_COUNTS_SQL = f"""WITH {MSG_CTES}
SELECT region, count(*) AS n FROM m_parsed WHERE cell_id <> -1 GROUP BY region"""


def stream_unlocated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages in no cell, written by an exactly-once file sink."""
    out = run_dir(spark, "stream_unlocated")
    parsed = _message_stream(spark, base_dir)
    unlocated = parsed.where(F.col("valid") & (F.col("region") == F.lit(UNLOCATED_REGION))).select(
        "msg_id", "t", "taxi_id", "lo", "la", "s")
    run(unlocated.writeStream.format("parquet").option("path", f"{out}/unlocated")
        .option("checkpointLocation", f"{out}/checkpoint"))
    return spark.read.schema("msg_id bigint, t bigint, taxi_id bigint, lo float, la float, s int").parquet(
        f"{out}/unlocated")


STREAM_UNLOCATED_SQL = f"""WITH {MSG_CTES}
SELECT msg_id, t, taxi_id, lo, la, s FROM m_parsed WHERE region = 9223372036854775807"""

# Per-batch statements over the batch registered as view TaxiMessages.
SLOW_MESSAGES_BATCH_SQL = (
    "SELECT msg_id, region, t, taxi_id, s FROM TaxiMessages WHERE cell_id <> -1 AND s < 50")
ID_COUNTS_BATCH_SQL = (
    "SELECT taxi_id, count(taxi_id) AS total FROM TaxiMessages "
    "WHERE cell_id <> -1 AND taxi_id < 100 GROUP BY taxi_id")


def _batch_sql(statement: str):
    def per_batch(batch: DataFrame) -> DataFrame:
        batch.createOrReplaceTempView("TaxiMessages")
        return batch.sparkSession.sql(statement)
    return per_batch


def stream_slow_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    _, batches = _foreach_batch_job(spark, base_dir, "stream_slow_messages", _batch_sql(SLOW_MESSAGES_BATCH_SQL))
    return batches.drop("batch_id")


STREAM_SLOW_MESSAGES_SQL = f"""WITH {MSG_CTES}
SELECT msg_id, region, t, taxi_id, s FROM m_parsed WHERE cell_id <> -1 AND s < 50"""


def stream_id_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    _, batches = _foreach_batch_job(spark, base_dir, "stream_id_counts", _batch_sql(ID_COUNTS_BATCH_SQL))
    return batches.groupBy("taxi_id").agg(F.sum("total").cast("bigint").alias("total"))


STREAM_ID_COUNTS_SQL = f"""WITH {MSG_CTES}
SELECT taxi_id, count(*) AS total FROM m_parsed WHERE cell_id <> -1 AND taxi_id < 100 GROUP BY taxi_id"""


def stream_last_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest message of each taxi, by its time and then its id, however late others arrive."""
    message = F.struct("t", "msg_id", "lo", "la", "s", "cell_id")
    newest = _message_stream(spark, base_dir).where("valid").groupBy("taxi_id").agg(F.max(message).alias("m"))
    result = running_result(newest, ["taxi_id"], run_dir(spark, "stream_last_positions"))
    return result.select("taxi_id", "m.msg_id", "m.t", "m.lo", "m.la", "m.s", "m.cell_id")


STREAM_LAST_POSITIONS_SQL = f"""WITH {MSG_CTES}
SELECT taxi_id, msg_id, t, lo, la, s, cell_id FROM m_parsed
QUALIFY row_number() OVER (PARTITION BY taxi_id ORDER BY t DESC, msg_id DESC) = 1"""


def zone_event_stream(spark: SparkSession, base_dir: str, out: str, messages: str | None = None, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Start or resume the watch on all valid query windows, with its state and events under ``out``."""
    valid = _message_stream(spark, base_dir, messages, batch_bytes).where("valid")
    return zone_events(valid, valid_windows(read_table(spark, base_dir, "query_windows")), out)


def stream_zone_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each time a taxi enters or leaves a watched window, by the messages that are newer than all its earlier ones."""
    return zone_event_stream(spark, base_dir, run_dir(spark, "stream_zone_events"))


STREAM_ZONE_EVENTS_SQL = f"""WITH {MSG_CTES},
counted AS (SELECT * FROM m_parsed QUALIFY coalesce(t > max(t) OVER (PARTITION BY taxi_id ORDER BY msg_id, t
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)),
inside AS (SELECT w.window_id, m.taxi_id, m.msg_id, m.t, coalesce(m.lo >= w.x1 AND m.lo < w.x2 AND m.la >= w.y1 AND m.la < w.y2
    AND m.t BETWEEN w.t1 AND w.t2, false) AS here
  FROM counted m, query_windows w
  WHERE NOT (isnan(w.x1) OR isnan(w.y1) OR isnan(w.x2) OR isnan(w.y2)) AND w.x1 < w.x2 AND w.y1 < w.y2 AND w.t1 <= w.t2)
SELECT window_id, taxi_id, msg_id, t, CASE WHEN here THEN 'enter' ELSE 'leave' END AS kind FROM inside
QUALIFY here <> coalesce(lag(here) OVER (PARTITION BY window_id, taxi_id ORDER BY t), false)"""


def stream_replay(spark: SparkSession, base_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Clean samples read as a stream and grouped by second, the seconds numbered in order.

    Each micro-batch leaves its own groups; a second that several batches hold parts of is put together from them, so
    nothing depends on the order in which files arrive.
    """
    out = run_dir(spark, "stream_replay")
    ingest.clean(spark, base_dir).select("t", record_text().alias("rec")).write.parquet(f"{out}/input")
    stream = read_stream(spark, f"{out}/input", "t bigint, rec string", batch_bytes)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("t").agg(F.collect_list("rec").alias("recs")).write.mode("overwrite").parquet(f"{out}/groups/batch_id={batch_id}")

    run(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{out}/checkpoint"))
    groups = spark.read.schema("t bigint, recs array<string>").parquet(f"{out}/groups")
    seconds = groups.groupBy("t").agg(F.sort_array(F.flatten(F.collect_list("recs"))).alias("recs"))
    ranked = add_ordinal(seconds, ["t"], name="seq")
    return ranked.select("t", "seq", F.size("recs").cast("bigint").alias("n"), "recs")


STREAM_REPLAY_SQL = f"""WITH {GPS_CTES}
SELECT t, row_number() OVER (ORDER BY t) - 1 AS seq, count(*) AS n, list_sort(list({REC_SQL})) AS recs
FROM gl_clean GROUP BY t"""


def region_flush_stream(spark: SparkSession, base_dir: str, out: str, threshold: int) -> None:
    """Move the rows of full regions from the keyed table at ``out`` into block files.

    The table is kept as batches of writes, the stored positions being batch -1, and as a line per region: ``size``,
    its rows since its last flush, and ``since``, the first batch they can be in.  A region whose size reaches
    ``threshold`` has exactly those rows written to ``blocks`` and begins anew with the next batch.
    """
    stored = as_writes(read_table(spark, base_dir, "position_store"), 0)
    if not exists(spark, f"{out}/regions/batch_id=-1/_SUCCESS"):
        stored.write.mode("overwrite").parquet(f"{out}/writes/batch_id=-1")
        stored.groupBy("region").agg(F.count("*").alias("size"), F.lit(-1).alias("since")).write.mode(
            "overwrite").parquet(f"{out}/regions/batch_id=-1")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        writes_path, sizes_path = f"{out}/writes/batch_id={batch_id}", f"{out}/sizes/batch_id={batch_id}"
        messages_as_writes(valid_messages(batch.where("valid"))).write.mode("overwrite").parquet(writes_path)
        added = s.read.parquet(writes_path).groupBy("region").agg(F.count("*").alias("added"))
        before = s.read.parquet(f"{out}/regions/batch_id={batch_id - 1}")
        before.join(added, "region", "full_outer").select(
            "region", (F.coalesce("size", F.lit(0)) + F.coalesce("added", F.lit(0))).alias("size"),
            F.coalesce("since", F.lit(batch_id)).alias("since"),
        ).write.mode("overwrite").parquet(sizes_path)
        sizes = s.read.parquet(sizes_path)
        full = F.col("size") >= threshold
        oldest = sizes.where(full).agg(F.min("since")).first()[0]
        if oldest is not None:
            rows = s.read.parquet(f"{out}/writes").where(F.col("batch_id").between(oldest, batch_id))
            moved = rows.join(sizes.where(full), "region").where("batch_id >= since")
            latest_writes(moved).write.mode("overwrite").parquet(f"{out}/blocks/flush_batch={batch_id}")
        sizes.select(
            "region", F.when(full, 0).otherwise(F.col("size")).alias("size"),
            F.when(full, batch_id + 1).otherwise(F.col("since")).alias("since"),
        ).write.mode("overwrite").parquet(f"{out}/regions/batch_id={batch_id}")

    run(_message_stream(spark, base_dir).writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", f"{out}/checkpoint"))


def flushed_rows(spark: SparkSession, out: str) -> DataFrame:
    """The rows in block files, with the batch after which they were moved."""
    schema = f"{TABLE_SCHEMA}, flush_batch int"
    return spark.read.schema(schema).parquet(f"{out}/blocks") if exists(spark, f"{out}/blocks") else spark.createDataFrame([], schema)


def unflushed_rows(spark: SparkSession, out: str) -> DataFrame:
    """The rows that are still in the keyed table."""
    regions = spark.read.parquet(f"{out}/regions")
    last = regions.agg(F.max("batch_id")).first()[0]
    since = regions.where(F.col("batch_id") == last).select("region", "since")
    return latest_writes(spark.read.parquet(f"{out}/writes").join(since, "region").where("batch_id >= since"))


def stream_region_flush(spark: SparkSession, base_dir: str, threshold: int = 20) -> DataFrame:
    """Keep streamed positions in the keyed table until their region holds ``threshold`` rows, then move the region's
    rows into a block file.  Returns the flush log: region, batch of the flush, rows moved, time span."""
    out = run_dir(spark, "stream_region_flush")
    region_flush_stream(spark, base_dir, out, threshold)
    return flushed_rows(spark, out).groupBy("region", "flush_batch").agg(
        F.count("*").alias("n_rows"), F.min("t").alias("begin_t"), F.max("t").alias("end_t"))

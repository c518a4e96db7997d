"""Mixing sources to target weights by weighted fair queueing.

Each source queues its shuffled documents, up to three times over. A document's virtual finish time is the number
of its source's words queued up to its end, divided by the source's target. Taking the queues in order of finish
time up to the total budget gives every source its target, to within one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trajspark.llm.tables import running_total, settle, source_key

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)
# Parts that a source's queue, and the common virtual time, are cut into for sorting.
BLOCKS = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Words to take from each source, from rows (source_key, source_size): one row per source.

    The weights repeat along the sources in order. A source gives at most ``max_repeats`` times its size, and what
    it cannot give is shared by the others in proportion to weight. That is a common level: a source takes
    ``min(cap, level * weight)``. Going through the sources by cap per weight, the level that follows if all earlier
    ones are full rises as long as the next is full too, so the highest one holds.
    """
    everything = Window.orderBy("source_key")
    weight = F.element_at(
        F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(everything) - 1, F.lit(len(weights))) + 1).cast("int")
    )
    caps = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(max_repeats))
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), "source_key")
    all_rows = Window.partitionBy()
    earlier = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(all_rows) - F.coalesce(F.sum("cap").over(earlier), F.lit(0))
    level = left / F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    levelled = caps.withColumn("level", level).withColumn("level", F.max("level").over(all_rows))
    full = F.col("cap").cast("double")
    return levelled.select(
        "source_key", "source_size", F.least(full, F.col("level") * F.col("weight")).alias("target")
    )


def mix_sources(
    docs: DataFrame,
    carry: list[str],
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """One row per document: ``doc`` (the columns in ``carry``), ``size``, ``source_size``, ``target``, ``copies``.

    ``size`` counts words; a null text has none. ``copies`` (0 to ``max_repeats``) says how often the mix takes the
    document. Documents without words are not taken. A null source is a source of its own, the last one. The order
    of the queues comes from a hash of the id, so the same table always gives the same mix. An empty table gives an
    empty result.
    """
    queue = F.xxhash64(F.lit("queue"), F.col(id_col))
    sized = settle(
        docs.select(
            F.struct(*carry).alias("doc"),
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).alias("id"),
            source_key(F.col(source_col)).alias("source_key"),
            F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            queue.alias("place"),
            F.shiftright(queue, 52).alias("block"),
        ),
        "mixing-sizes",
    )
    targets = source_targets(
        sized.groupBy("source_key").agg(F.sum("size").alias("source_size")), weights, max_repeats
    )
    light = sized.select("row", "id", "source_key", "size", "place", "block")
    queued = running_total(light, "queued", "size", "block", ["place", "id", "row"], ["source_key"]).join(targets, "source_key")
    finish = (F.col("queued") + F.col("repeat") * F.col("source_size")) / F.col("target")
    copies = (
        queued.where("size > 0")
        .withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
        .select("row", "id", "source_key", "size", "repeat", finish.alias("finish"))
        # rises with the finish time and stays below BLOCKS, however late a small share makes a document finish
        .withColumn("slot", F.floor(F.col("finish") / (F.col("finish") + 1) * BLOCKS))
    )
    copies = settle(copies, "mixing-queue")
    budget = light.agg(F.sum("size").alias("budget"))
    taken = (
        running_total(copies, "total", "size", "slot", ["finish", "source_key", "id", "row", "repeat"])
        .join(F.broadcast(budget), F.col("total") <= F.col("budget"))
        .groupBy("row")
        .agg(F.count("*").alias("copies"))
    )
    return (
        sized.join(targets, "source_key")
        .join(taken, "row", "left")
        .select("doc", "size", "source_size", "target", F.coalesce("copies", F.lit(0)).alias("copies"))
    )

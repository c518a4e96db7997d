"""Exact duplicates by content sort.

Sampled splitters deal the normalised texts out by range, an external sort inside each range puts equal texts next
to each other, and comparing neighbours in full finds the runs. The smallest identifier of a run stays.

A text with very many copies would fill a range on its own. A sample finds the texts that may hold over a
thousandth of all rows (there can't be more than a thousand); their copies are dealt over all ranges, and the runs
that this makes of one text are joined by its digest. Every other text is settled by its neighbours alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trajspark.llm.tables import settle

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SAMPLE_ONE_IN = 64
CROWDS = 1000
# Characters that choose a text's range, with a hash for texts that begin alike; comparisons use the whole text.
LEAD = 64


def normalised(text) -> F.Column:
    """The text with each run of ASCII white space as one space; null becomes empty."""
    return F.coalesce(F.regexp_replace(text, WHITE_SPACE, " "), F.lit(""))


def crowded_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Hashes of at most CROWDS texts: all that hold over a thousandth of a one-in-64 sample of the rows."""
    sample = docs.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(id_col)), F.lit(SAMPLE_ONE_IN)) == 0)
    counts = sample.groupBy(F.xxhash64(normalised(F.col(text_col))).alias("crowd")).agg(F.count("*").alias("copies"))
    rows = counts.agg(F.sum("copies").alias("rows"))
    return (
        counts.join(F.broadcast(rows), F.col("copies") >= F.greatest(F.lit(8), F.col("rows") / CROWDS))
        .orderBy(F.desc("copies"), "crowd")
        .limit(CROWDS)
        .select("crowd")
    )


def mark_exact_copies(docs: DataFrame, carry: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the struct ``doc`` (the columns in ``carry``) and what is known of its text.

    Adds ``keep_id`` (the smallest id with the same normalised text), ``group_size``, ``kept`` and
    ``text_sha256`` (hex digest of the normalised text in UTF-8). Null and empty texts are equal texts; a null id
    counts as larger than any other. Of rows that repeat the id that stays, one is kept. An empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    crowds = F.broadcast(crowded_texts(docs, id_col, text_col))
    rows = docs.select(F.struct(*carry).alias("doc"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if text_col in carry:
        rows, text = rows.drop("text"), normalised(F.col("doc")[text_col])
    else:
        text = normalised(F.col("text"))
    rows = rows.withColumn("lead", F.substring(text, 1, LEAD)).withColumn("mark", F.xxhash64(text))
    dealt = (
        rows.join(crowds, F.col("mark") == F.col("crowd"), "left")
        .withColumn("crowded", F.col("crowd").isNotNull())
        .withColumn("part", F.when(F.col("crowded"), F.pmod(F.xxhash64("id"), F.lit(ranges))).otherwise(0))
        .drop("crowd")
        .repartitionByRange(ranges, "lead", "mark", "part")
        .withColumn("content", text)
    )
    equal = Window.partitionBy("lead", "mark", "part", "content")
    runs = dealt.select(
        "doc",
        "id",
        "crowded",
        F.sha2("content", 256).alias("text_sha256"),
        F.min("id").over(equal).alias("keep_id"),
        F.count("*").over(equal).alias("group_size"),
        (F.row_number().over(equal.orderBy(F.col("id").asc_nulls_last())) == 1).alias("kept"),
    )
    runs = settle(runs, "exact-copies")
    joined = (
        runs.where("crowded and kept")
        .groupBy("text_sha256")
        .agg(F.min("keep_id").alias("first_id"), F.sum("group_size").alias("all_rows"))
    )
    return runs.join(F.broadcast(joined), "text_sha256", "left").select(
        "doc",
        F.coalesce("first_id", "keep_id").alias("keep_id"),
        F.coalesce("all_rows", "group_size").alias("group_size"),
        (F.col("kept") & (F.col("first_id").isNull() | F.col("id").eqNullSafe(F.col("first_id")))).alias("kept"),
        "text_sha256",
    )

"""Jobs over a dataset folder: each applies one text operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trajspark.llm import (
    exact_dedup, labelled, language_model, mixing, near_dedup, neighbours, packing, phrases, quality, rules, runs, sharding,
    toxicity, warc,
)
from trajspark.session import run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


# Punctuation that the tokenizer below splits from the word before it.
CLOSING = b".,;:!?|&%$#*"


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its token ids."""
    pieces = packing.pack_documents(table(spark, folder, "documents"), ["doc_id"], tokenizer_file(), CLOSING)
    return pieces.select(
        "doc.doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of all with the same text up to white space."""
    marked = exact_dedup.mark_exact_copies(table(spark, folder, "documents"), ["doc_id"])
    return marked.select("doc.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, with each source's target."""
    mixed = mixing.mix_sources(table(spark, folder, "documents"), ["doc_id"])
    return mixed.select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The storage shard of every document, over 64 shards."""
    docs = table(spark, folder, "documents").select("doc_id")
    return sharding.place_on_shards(docs, [f"shard-{n:02d}" for n in range(64)])


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives, read them back, and report each capture's payload and record type."""
    path = run_dir(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), path)
    captures = warc.assemble_captures(warc.read_archives(spark, path))
    page_id = lambda metadata: F.regexp_extract(f"{metadata}.text", r"page-id: (-?\d+)", 1).try_cast("long")
    return captures.select(
        page_id("metadata").alias("page_id"),
        "payload_bytes",
        F.col("digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        page_id("origin").alias("refers_to"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, by a model that has seen the labels of two thirds of them."""
    docs = table(spark, folder, "documents")
    model = toxicity.train(docs, table(spark, folder, "labels").where(labelled.fold(F.col("doc_id"), 3) != 1))
    scores = toxicity.score_toxicity(docs, model, ["doc_id"])
    held_out = labelled.fold(F.col("doc.doc_id"), 3) == 1
    return scores.select("doc.doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, by a model that has seen the labels of four fifths of them."""
    docs = table(spark, folder, "documents")
    model = quality.train(docs, table(spark, folder, "labels").where(labelled.fold(F.col("doc_id"), 5) != 0))
    scores = quality.score_quality(docs, model, ["doc_id"])
    held_out = labelled.fold(F.col("doc.doc_id"), 5) == 0
    return scores.select("doc.doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of every twentieth vector among all others."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.search(neighbours.build_index(vectors), vectors.where("vec_id % 20 = 0"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to."""
    found = near_dedup.near_duplicates(table(spark, folder, "documents"))
    return found.withColumnRenamed("id", "doc_id")


def text_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document under a model that has read six sevenths of them."""
    docs = table(spark, folder, "documents")
    held_out = lambda id_col: labelled.fold(F.col(id_col), 7) == 2
    model = language_model.train(docs.where(~held_out("doc_id")))
    return language_model.score(docs, model, ["doc_id"]).select(
        "doc.doc_id", held_out("doc.doc_id").alias("held_out"), "n_tokens", "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score",
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.mine_phrases(table(spark, folder, "documents"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's periodic runs of words: how many, the one with the most periods, and checksums of their list and of
    the text without the repeats."""
    found = runs.repeated_words(docs, ["doc_id"])
    more = lambda x, y: x["length"] * y["period"] > y["length"] * x["period"]
    none = F.lit(None).cast(found.schema["runs"].dataType.elementType)
    best = F.aggregate("runs", none, lambda best, run: F.when(best.isNull() | more(run, best), run).otherwise(best))
    listed = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc.doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def rule_verdicts(spark: SparkSession, folder: str, trusted_rows: int = 20_000) -> DataFrame:
    """Which documents the quality rules keep; at most ``trusted_rows`` of those labelled as good are the trusted texts."""
    docs = table(spark, folder, "documents")
    good = table(spark, folder, "labels").where("quality = 1")
    trusted = labelled.labelled_sample(docs, good, "quality", trusted_rows, "doc_id", "text")
    return rules.apply_rules(docs, rules.learn_ratios(docs, trusted), ["doc_id"]).select("doc.doc_id", *rules.COUNTS, "base_failed", "score", "kept")

"""Phrases of two and three words that occur together more often than their parts suggest.

Phrases are counted in quotient filters. Words get numbers, a phrase is its words' numbers side by side, and an
invertible permutation turns them into a quotient, which spreads evenly, and a remainder that keeps the rest in full. A
filter holds sorted quotients (as differences), remainders and counters, so it is compact and loses nothing. Every
portion of the corpus makes filters; those of one range of quotients are merged in one task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trajspark.llm.tables import portions, settle

# A-Z become a-z, a tab becomes a space, and what ends a piece becomes a line feed.
ENDS = b".,;:!?\n\x0b\x0c\r"
FOLD = bytes.maketrans(bytes(range(65, 91)) + b"\t" + ENDS, bytes(range(97, 123)) + b" " + b"\n" * len(ENDS))
BREAK, NOTHING, FIRST = 0, 1, 2
PORTION_BYTES = 8_000_000
# Entries that one merging task expects at most.
MERGED = 4_000_000
FILTER = pa.schema({"block": pa.int64(), "steps": pa.binary(), "remainders": pa.binary(), "counters": pa.binary()})


def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn rows (lang, text) into one row for each language of a portion: its distinct words, how often each occurs,
    and the text as places in that list (from FIRST; BREAK between pieces)."""
    for batch in batches:
        for part in portions(batch, "text", PORTION_BYTES):
            texts = defaultdict(list)
            for lang, text in zip(part["lang"].to_pylist(), part["text"].to_pylist(), strict=True):
                texts[lang].append(text or b"")
            rows = []
            for lang, own in texts.items():
                places = defaultdict(count(FIRST).__next__, {b"\n": BREAK, b"": NOTHING})
                split = b"\n".join(own).translate(FOLD).replace(b"\n", b" \n ").split(b" ")
                codes = np.fromiter(map(places.__getitem__, split), np.int32, len(split))
                codes = codes[codes != NOTHING]
                tally = np.bincount(codes, minlength=len(places))[FIRST:]
                rows.append((lang, list(places)[FIRST:], tally, int(tally.sum()), codes.tobytes()))
            kinds = (pa.string(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.int64(), pa.binary())
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
            columns[1] = columns[1].cast(pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays(columns, ["lang", "words", "counts", "size", "codes"])


def scatter(remainders: np.ndarray) -> np.ndarray:
    """A well mixed 64-bit number for each remainder."""
    x = remainders * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def permute(words: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Quotients and remainders of phrases: rows of three word numbers of ``bits`` bits, the third 0 in word pairs."""
    remainders = (words[1] << np.uint64(bits)) | words[2]
    return (words[0] + scatter(remainders)) & np.uint64(2**bits - 1), remainders


def restore(quotients: np.ndarray, remainders: np.ndarray, bits: int) -> np.ndarray:
    """The phrases that ``permute`` was given."""
    mask = np.uint64(2**bits - 1)
    return np.stack([(quotients - scatter(remainders)) & mask, remainders >> np.uint64(bits), remainders & mask])


def tally(quotients: np.ndarray, remainders: np.ndarray, counters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort entries by quotient and remainder and add up the counters of equal ones."""
    order = np.lexsort((remainders, quotients))
    quotients, remainders = quotients[order], remainders[order]
    new = np.ones(len(order), bool)
    new[1:] = (quotients[1:] != quotients[:-1]) | (remainders[1:] != remainders[:-1])
    starts = np.flatnonzero(new)
    return quotients[starts], remainders[starts], np.add.reduceat(counters[order], starts) if len(starts) else counters[:0]


def pack(numbers: np.ndarray) -> bytes:
    """Unsigned numbers in as few bytes each as the largest needs; the first byte says how many."""
    width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    planes = np.ascontiguousarray(numbers, "<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + planes.tobytes()


def unpack(data: bytes) -> np.ndarray:
    out = np.zeros(((len(data) - 1) // data[0], 8), np.uint8)
    out[:, : data[0]] = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1).T
    return out.view("<u8").ravel()


def build_filters(numbers: np.ndarray, bits: int, spread: int) -> pa.Table:
    """Filters of the phrases in a series of word numbers, where 0 is never part of a phrase; one row for each of
    ``2**spread`` ranges of quotients."""
    pairs = np.stack([numbers[:-1], numbers[1:], np.zeros(max(len(numbers) - 1, 0), np.uint64)])
    triples = np.stack([numbers[:-2], numbers[1:-1], numbers[2:]]) if len(numbers) > 2 else pairs[:, :0]
    phrases = np.concatenate([pairs[:, pairs[:2].all(0)], triples[:, triples.all(0)]], 1)
    quotients, remainders, counters = tally(*permute(phrases, bits), np.ones(phrases.shape[1], np.uint64))
    blocks = (quotients >> np.uint64(bits - spread)).astype(np.int64)
    edges = [0, *(np.flatnonzero(np.diff(blocks)) + 1), len(blocks)] if len(blocks) else [0]
    rows = []
    for start, end in zip(edges, edges[1:]):
        steps = np.diff(quotients[start:end], prepend=np.uint64(0))
        parts = (steps, remainders[start:end], counters[start:end])
        rows.append(dict(zip(FILTER.names, (int(blocks[start]), *map(pack, parts)), strict=True)))
    return pa.Table.from_pylist(rows, FILTER)


def merge_filters(filters: pa.Table, bits: int, least: int) -> pa.Table:
    """Phrases that the filters of one range of quotients hold ``least`` times or more, as word numbers."""
    quotients = np.concatenate([np.cumsum(unpack(x.as_py()), dtype=np.uint64) for x in filters["steps"]])
    remainders, counters = (np.concatenate([unpack(x.as_py()) for x in filters[c]]) for c in ("remainders", "counters"))
    quotients, remainders, counters = tally(quotients, remainders, counters)
    often = counters >= least
    phrases = restore(quotients[often], remainders[often], bits)
    return pa.table([pa.array(x.astype(np.int64)) for x in (*phrases, counters[often])], ["w1", "w2", "w3", "a"])


def count_phrases(docs: DataFrame, least: int, lang_col: str, text_col: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Words per language (lang, n), words (lang, word, number, f) and phrases (w1, w2, w3, a) found ``least`` times."""
    rows = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text"))
    encoded = rows.mapInArrow(encode, "lang string, words array<string>, counts array<long>, size long, codes binary")
    encoded = settle(encoded.withColumn("part", F.monotonically_increasing_id()), "encoded-words")
    sizes = encoded.groupBy("lang").agg(F.sum("size").alias("n"))

    listed = encoded.select("part", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "entry"))
    listed = listed.select("part", "lang", F.col("entry.words").alias("word"), "place", F.col("entry.counts").alias("n"))
    often = listed.groupBy("lang", "word").agg(F.sum("n").alias("f")).where(F.col("f") >= least)
    often = settle(often.withColumn("at", F.monotonically_increasing_id()), "frequent-words")
    # Spark numbers rows from 0 within each partition, in the lower 33 bits
    block, row = F.shiftright("at", 33), F.col("at").bitwiseAND(2**33 - 1)
    widest, last = often.agg(F.coalesce(F.max(row), F.lit(0)) + 1, F.coalesce(F.max(block), F.lit(0))).first()
    words = often.select("lang", "word", (block * widest + row + 1).alias("number"), "f")
    bits = int(widest * (last + 1)).bit_length()
    if bits > 32:
        raise ValueError("more than 2^32 frequent words: raise `least`")
    total = encoded.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    spread = min(bits, (2 * total // MERGED).bit_length())

    def build(own: pa.Table, known: pa.Table) -> pa.Table:
        codes = np.frombuffer(own["codes"][0].as_py() if len(own) else b"", np.int32)
        numbers = np.zeros(int(codes.max(initial=0)) + 1, np.uint64)
        numbers[np.asarray(known["place"]) + FIRST] = np.asarray(known["number"])
        return build_filters(numbers[codes], bits, spread)

    known = listed.join(words, ["lang", "word"]).select(F.col("part").alias("of"), "place", "number")
    filters = encoded.select("part", "codes").groupBy("part").cogroup(known.groupBy("of")).applyInArrow(build, from_arrow_schema(FILTER))
    merged = filters.groupBy("block").applyInArrow(lambda x: merge_filters(x, bits, least), "w1 long, w2 long, w3 long, a long")
    return sizes, words, settle(merged, "frequent-phrases")


def exact_score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 a a / (left right)) with decimals, as the products may pass 64 bits."""
    whole = lambda x: x.cast("decimal(15,0)")
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * whole(a) * whole(a), whole(left) * whole(right))


def mine_phrases(
    docs: DataFrame, least: int = 10, covered: int = 50, top: int = 2_000, lang_col: str = "lang", text_col: str = "text"
) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts a phrase, ``l`` and ``r`` its two parts at the cut that scores lowest, ``n`` all words of the language.
    A pair goes when a longer frequent phrase holds it in ``covered`` percent of its occurrences or more. A null
    language is ``und``, a null text is empty, repeated rows count each time, and an empty table gives no rows.
    """
    sizes, words, phrases = count_phrases(docs, least, lang_col, text_col)
    word = lambda n, *more: words.select(F.col("number").alias(f"w{n}"), F.col("word").alias(f"word{n}"), F.col("f").alias(f"f{n}"), *more)
    pair = lambda x, y, name: phrases.where("w3 = 0").select(F.col("w1").alias(x), F.col("w2").alias(y), F.col("a").alias(name))
    cut = lambda k, left, right: F.struct(exact_score(F.col("a"), F.col(left), F.col(right)).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))

    triples = phrases.where("w3 > 0").join(pair("w1", "w2", "f12"), ["w1", "w2"]).join(pair("w2", "w3", "f23"), ["w2", "w3"])
    inside = F.explode(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2"))))
    longest = triples.select(inside.alias("pair"), "a").groupBy("pair.w1", "pair.w2").agg(F.max("a").alias("longer"))
    pairs = phrases.where("w3 = 0").join(longest, ["w1", "w2"], "left")
    pairs = pairs.where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))

    first = word(1, "lang")
    scored = (
        pairs.join(first, "w1").join(word(2), "w2")
        .select("lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), "a", cut(1, "f1", "f2").alias("cut"))
        .unionByName(
            triples.join(first, "w1").join(word(2), "w2").join(word(3), "w3").select(
                "lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a",
                F.least(cut(1, "f1", "f23"), cut(2, "f12", "f3")).alias("cut"),
            )
        )
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

"""Near-duplicate documents by consistent weighted sampling over TF-IDF shingles.

A document is the weighted set of its five-word shingles: repeats add little, and a shingle that many documents share
weighs less. Each sample draws one shingle with a chance in proportion to weight, in such a way that two documents draw
the same one as often as their weighted Jaccard similarity says. Documents that agree on a whole band of samples are
compared, first by all their samples, then by the weighted Jaccard similarity itself, in which term frequency alone
counts, so that the verdict on two texts doesn't depend on the others. Comparisons run in blocks of bounded size that
return only the links that hold a group together, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trajspark.llm.components import connected_components
from trajspark.llm.tables import portions, settle

SHINGLE = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 12, 3
SAMPLES = BANDS * BAND_ROWS
# Documents with a shared band go on if they agree on this many samples; at similarity 0.8 all but 2 in a million do.
LEAST_AGREEMENT = SAMPLES // 2
# Shingle frequencies are counted in this many slots, by the upper bits of the shingle's hash.
SLOT_BITS = 18
BLOCK_ROWS = 1_024
# A shingle weighs this plus its scaled inverse frequency (0 to 1). Without it, one changed word would outweigh the
# whole text that thousands of near copies share, and large families would fall apart.
EVEN_WEIGHT = 2

DRAW = np.random.default_rng(20)
KEYS = DRAW.integers(1 << 62, 1 << 63, (SAMPLES + SHINGLE + 2, 2), dtype=np.uint64) | np.uint64(1)
# Equally likely values of the two gamma variables that a weighted sample needs.
GAMMA = np.sort(-np.log(DRAW.random((1 << 16, 2))).sum(1)).astype(np.float32)
LOG_GAMMA = np.log(GAMMA)


def mixed(values: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of integers."""
    values = values.astype(np.uint64) * key[0]
    values ^= values >> np.uint64(31)
    values *= key[1]
    return values ^ (values >> np.uint64(29))


def shingle_sets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """The shingles of many texts: 32-bit hashes sorted by text, how often each came before in its text, how many
    shingles each text has, and each text's word hashes.

    Words are what ASCII white space separates, in lower case. A text of one to four words is one shingle.
    """
    words = [np.fromiter(map(crc32, split), np.uint32, len(split)) for split in ((text or "").lower().encode().split() for text in texts)]
    padded = [np.pad(x, (0, max(0, SHINGLE - len(x)))) if len(x) else x for x in words]
    flat = np.concatenate([*padded, np.zeros(SHINGLE, np.uint32)])
    counts = np.array([max(0, len(x) - SHINGLE + 1) for x in padded])
    starts = np.cumsum([0, *map(len, padded)])[:-1]
    owner = np.repeat(np.arange(len(texts)), counts)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[owner]
    hashes = np.zeros(len(at), np.uint64)
    for n in range(SHINGLE):
        hashes += mixed(flat[at + n], KEYS[n])
    order = np.sort((owner.astype(np.uint64) << np.uint64(32)) | (mixed(hashes, KEYS[SHINGLE]) >> np.uint64(32)))
    new = np.ones(len(order), bool)
    new[1:] = order[1:] != order[:-1]
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return order.astype(np.uint32), np.arange(len(order)) - first, counts, [x.tobytes() for x in words]


def items(shingles: np.ndarray, repeat: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Items of equal term weight, and how many each text has.

    A shingle is one item, and one more when it occurs 8, 64, 512... times: its weight is 1 plus the logarithm of its
    frequency. The added items stay in the shingle's frequency slot.
    """
    counted = repeat == 0
    for power in range(1, 12):
        counted |= repeat == 8**power - 1
    counts = np.bincount(np.repeat(np.arange(len(counts)), counts)[counted], minlength=len(counts))
    shingles, repeat = shingles[counted], repeat[counted]
    low = np.uint32((1 << (32 - SLOT_BITS)) - 1)
    other = mixed(shingles + (repeat.astype(np.uint64) << np.uint64(32)), KEYS[SHINGLE + 1]).astype(np.uint32)
    return np.where(repeat > 0, (shingles & ~low) | (other & low), shingles), counts


def samples(found: np.ndarray, counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each text with items, the item drawn by each consistent weighted sample."""
    starts = (np.cumsum(counts) - counts)[counts > 0]
    log_weight = np.log(weights)[found >> np.uint32(32 - SLOT_BITS)].astype(np.float32)
    wide, out = found.astype(np.uint64), np.empty((len(starts), SAMPLES), np.uint32)
    for n in range(SAMPLES if len(starts) else 0):
        bits = mixed(wide, KEYS[SHINGLE + 2 + n])
        parts = bits.view(np.uint16).reshape(-1, 4)
        rate, shift = GAMMA[parts[:, 0]], parts[:, 2] * np.float32(2**-16)
        level = np.floor(log_weight / rate + shift)
        height = LOG_GAMMA[parts[:, 1]] - rate * (level - shift + 1)
        # the bits of a float, turned so that they sort as it does
        bits32 = height.view(np.int32)
        rank = (bits32 ^ ((bits32 >> 31) & np.int32(0x7FFFFFFF))).astype(np.int64) + (1 << 31)
        out[:, n] = np.minimum.reduceat((rank.astype(np.uint64) << np.uint64(32)) | wide, starts).astype(np.uint32)
    return out


def slot_weights(texts: DataFrame) -> np.ndarray:
    """Weight of each slot by inverse document frequency over all rows; the driver gets one number per slot."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for part in portions(batch, "text"):
                shingles, repeat, _, _ = shingle_sets(part["text"].to_pylist())
                total += np.bincount(shingles[repeat == 0] >> np.uint32(32 - SLOT_BITS), minlength=len(total))
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(total[slots])], ["slot", "seen"])

    seen = texts.select("text").mapInArrow(count, "slot int, seen long").groupBy("slot").agg(F.sum("seen").alias("seen")).toArrow()
    total = np.ones(1 << SLOT_BITS)
    total[np.asarray(seen["slot"])] += np.asarray(seen["seen"])
    inverse = np.log1p(max(texts.count(), 1) / total)
    return EVEN_WEIGHT + inverse / inverse.max()


def forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Edges that connect whatever the symmetric matrix connects, one fewer than the nodes of each part."""
    edges, free = [], np.ones(len(linked), bool)
    for root in range(len(linked)):
        if free[root]:
            free[root] = False
            queue = [root]
            while queue:
                node = queue.pop()
                new = np.flatnonzero(linked[node] & free)
                free[new] = False
                queue += new.tolist()
                edges += [(node, x) for x in new.tolist()]
    return edges


def link_groups(members: DataFrame, group: list[str], payload: str, linked: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """Edges (a, b) that join what ``linked`` links among the rows (group..., id, payload) of each group.

    A group of more than BLOCK_ROWS is cut into blocks, and every pair of blocks is compared by a task of its own.
    """
    sizes = members.groupBy(*group).agg(F.count("*").alias("rows")).where("rows > 1")
    blocks = F.ceil(F.col("rows") / BLOCK_ROWS).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.greatest(F.col("blocks") - 2, F.lit(0))))
    spread = (
        members.join(sizes, group)
        .withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64(F.lit("block"), "id"), F.col("blocks")).cast("int"))
        .withColumn("other", other)
        .withColumn("other", F.when(F.col("blocks") > 1, F.col("other") + (F.col("other") >= F.col("block")).cast("int")).otherwise(0))
    )
    key = F.concat_ws("/", *group, F.least("block", "other"), F.greatest("block", "other"))
    work = spread.select(key.alias("work"), "id", F.col(payload).alias("payload"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, ids, data, edges = None, [], [], []
        for batch in batches:
            for work, doc, own in zip(*(batch[x].to_pylist() for x in ("work", "id", "payload")), strict=True):
                if work != now:
                    edges += [(ids[a], ids[b]) for a, b in forest(linked(data))] if len(ids) > 1 else []
                    now, ids, data = work, [], []
                ids.append(doc)
                data.append(own)
        edges += [(ids[a], ids[b]) for a, b in forest(linked(data))] if len(ids) > 1 else []
        yield pa.RecordBatch.from_arrays([pa.array([e[n] for e in edges], pa.int64()) for n in (0, 1)], ["a", "b"])

    return work.repartition("work").sortWithinPartitions("work").mapInArrow(compare, "a long, b long")


def agreeing(sketches: list[bytes]) -> np.ndarray:
    """Which documents agree on at least LEAST_AGREEMENT samples."""
    rows = np.frombuffer(b"".join(sketches), np.uint32).reshape(len(sketches), -1)
    same = np.zeros((len(rows), len(rows)), np.uint8)
    for column in rows.T:
        same += column[:, None] == column
    return same >= LEAST_AGREEMENT


def similar(profiles: list[bytes], least: float) -> np.ndarray:
    """Which documents have a weighted Jaccard similarity of at least ``least``, from their items."""
    sets = [np.frombuffer(x, np.uint32) for x in profiles]
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, place, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[place] > 1
    columns, place = np.unique(place[shared], return_inverse=True)
    owner, order = owner[shared], np.argsort(place, kind="stable")
    common, step = np.zeros((len(sets), len(sets))), max(1, 4_000_000 // len(sets))
    for start in range(0, len(columns), step):
        rows = order[slice(*np.searchsorted(place, [start, start + step], sorter=order))]
        part = np.zeros((len(sets), min(step, len(columns) - start)), np.float32)
        part[owner[rows], place[rows] - start] = 1
        common += part @ part.T
    return common >= least * (sizes[:, None] + sizes - common) - 1e-6


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """(id, class_id, class_size, copy_of) for each distinct id that isn't null; ``class_id`` is the class's smallest id.

    Two documents are in one class if a chain of documents leads from one to the other in which neighbours are at
    least ``similarity`` alike. Documents with the same words are copies of the one with the smallest id (``copy_of``)
    and are compared once. Texts without words are copies of each other. If rows repeat an id with other texts, one
    of the texts counts. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    weights = slot_weights(texts)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, "text", 500_000):
                shingles, repeat, counts, words = shingle_sets(part["text"].to_pylist())
                found, counts = items(shingles, repeat, counts)
                drawn = iter(samples(found, counts, weights))
                sketches = [next(drawn).tobytes() if n else None for n in counts]
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(words, pa.binary()), pa.array(sketches, pa.binary())], ["id", "words", "sketch"])

    drawn = texts.mapInArrow(sketch, "id long, words binary, sketch binary")
    sketches = settle(drawn.select("id", F.md5("words").alias("words"), "sketch"), "near-sketches")
    first = sketches.groupBy("words").agg(F.min("id").alias("copy_of"))
    copies = settle(sketches.join(first, "words").groupBy("id").agg(F.min("copy_of").alias("copy_of")), "near-copies")
    distinct = sketches.join(copies.where("id = copy_of"), "id").dropDuplicates(["id"]).where("sketch is not null")

    band_bytes = 4 * BAND_ROWS
    bands = F.array(*(F.xxhash64(F.lit(n), F.substring("sketch", 1 + n * band_bytes, band_bytes)) for n in range(BANDS)))
    likely = link_groups(distinct.select("id", "sketch", F.explode(bands).alias("band")), ["band"], "sketch", agreeing)
    families = connected_components(likely)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, "text", 500_000):
                shingles, repeat, counts, _ = shingle_sets(part["text"].to_pylist())
                found, counts = items(shingles, repeat, counts)
                parts = np.split(found, np.cumsum(counts)[:-1])
                yield pa.RecordBatch.from_arrays([part["family"], part["id"], pa.array([x.tobytes() for x in parts], pa.binary())], ["family", "id", "items"])

    members = texts.join(families.select(F.col("node").alias("id"), F.col("component").alias("family")), "id")
    profiles = settle(members.select("family", "id", "text").mapInArrow(profile, "family long, id long, items binary"), "near-profiles")
    links = link_groups(profiles.dropDuplicates(["id"]), ["family"], "items", lambda x: similar(x, similarity))
    classes = connected_components(links).select(F.col("node").alias("copy_of"), "component")
    return with_sizes(copies.join(classes, "copy_of", "left").select("id", F.coalesce("component", "copy_of").alias("class_id"), "copy_of"))


def with_sizes(classes: DataFrame) -> DataFrame:
    sizes = classes.groupBy("class_id").agg(F.count("*").alias("class_size"))
    return classes.join(sizes, "class_id").select("id", "class_id", "class_size", "copy_of")

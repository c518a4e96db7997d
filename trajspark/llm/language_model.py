"""Log probabilities of texts under a hierarchical Pitman-Yor language model.

Every word has a Chinese restaurant in which the words that come right after it are seated; new tables send a customer to
the restaurant of all words, the parent that all share, and its new tables draw from a uniform base. The end of a text is
also what comes before its first word, so each word is as often a context as it is a word.

Gibbs sampling reseats all pairs of words in parallel, given the tables of each context and the parent's probabilities;
those totals are exchanged between rounds. A pair seen once has one table and needs no draw.

Words are known by 64-bit hashes and pairs by a mix of two. Among a billion pairs, the chance that any two share a
number is about 3%.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajspark.llm.tables import Steps, portions

# The most frequent words and pairs are scored where the text is read; all others are joined with their values.
NEAR_WORDS = 1_000_000
# Bytes of text that a task counts at a time, and tokens whose pairs share a part.
PORTION, PART_TOKENS = 16_000_000, 2_000_000
END = b""
ROUNDS, SWEEPS = 3, 4
STRENGTH = 1.0


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of many texts as places in a vocabulary, the vocabulary, and how many tokens each text has.

    ASCII letters are lower-cased, ASCII white space separates words, and END closes every text.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    found = split.flatten()
    full = np.asarray(pc.binary_length(found)) > 0
    row = np.repeat(np.arange(len(texts)), np.asarray(pc.list_value_length(split)))
    counts = np.bincount(row[full], minlength=len(texts))
    coded = found.filter(pa.array(full)).dictionary_encode()
    words = np.insert(np.asarray(coded.indices, np.int64), np.cumsum(counts), len(coded.dictionary))
    return words, np.append(coded.dictionary.to_numpy(zero_copy_only=False), END.decode()), counts + 1


def numbered(vocabulary: Sequence[str | bytes]) -> np.ndarray:
    """The 64-bit hash of each word."""
    return hash_array(np.array(vocabulary, object), categorize=False).view(np.int64)


def pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The number of each pair of hashed words."""
    bits = before.view(np.uint64)
    return (bits << np.uint64(1) | bits >> np.uint64(63)).view(np.int64) ^ word


def words_before(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The word right before each token; before the first of a text, its END."""
    before = np.roll(words, 1)
    ends = np.cumsum(counts) - 1
    before[ends - counts + 1] = words[ends]
    return before


def pack(values: np.ndarray) -> bytes:
    """Compressed numbers: first the lowest byte of each, then the next. High bytes are mostly equal and take no room."""
    return pa.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), codec="zstd", asbytes=True)


def unpack(rows: pa.Table | pa.RecordBatch, name: str, kind: type = np.int64) -> np.ndarray:
    """The numbers that a packed column holds in all ``rows``."""
    width = np.dtype(kind).itemsize
    found = [np.empty(0, kind)]
    for data, size in zip(rows[name].to_pylist(), rows["size"].to_pylist(), strict=True):
        flat = np.frombuffer(pa.decompress(data, size * width, "zstd", asbytes=True), np.uint8)
        found.append(np.ascontiguousarray(flat.reshape(width, size).T).view(kind).ravel())
    return np.concatenate(found)


def packed(part: np.ndarray, **columns: np.ndarray) -> dict[str, list]:
    """A row for each stretch of equal ``part``, with its ``size`` and packed columns."""
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)] if len(part) else [0]
    spans = list(itertools.pairwise(edges))
    return {"part": [int(part[a]) for a, _ in spans], "size": [b - a for a, b in spans]} | {
        name: [pack(np.ascontiguousarray(values[a:b])) for a, b in spans] for name, values in columns.items()}


def key_steps(key: np.ndarray, parts: int) -> np.ndarray:
    """Keys that are sorted within each part as small steps. What the part tells about a key isn't repeated."""
    whole, part = np.floor_divide(key, parts), key % parts
    steps = np.diff(whole, prepend=0)
    first = np.flatnonzero(np.diff(part, prepend=-1))
    steps[first] = whole[first]
    return steps


def unpack_keys(rows: pa.Table | pa.RecordBatch, parts: int) -> np.ndarray:
    """The keys that were packed as steps."""
    each = [np.cumsum(unpack(rows.slice(at, 1), "key")) * parts + rows["part"][at].as_py() for at in range(rows.num_rows)]
    return np.concatenate([np.empty(0, np.int64), *each])


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, "text", PORTION):
                words, vocabulary, _ = tokens(part["text"])
                yield pa.RecordBatch.from_arrays([pa.array(numbered(vocabulary)), pa.array(np.bincount(words))], ["word", "total"])

    return texts.mapInArrow(count, "word long, total long").groupBy("word").agg(F.sum("total").alias("total"))


def least_count(rows: DataFrame, count: str, most: int) -> int:
    """The smallest ``count`` above 1 that no more than ``most`` rows reach."""
    steps = rows.where(F.col(count) > 1).groupBy(count).agg(F.count("*").alias("rows")).toArrow().sort_by([(count, "descending")])
    fitting = int((np.cumsum(np.asarray(steps["rows"])) <= most).sum())
    return steps[count][fitting - 1].as_py() if fitting else 2**62


class NearWords:
    """The most frequent words, most frequent first. A word's code is its place here, for all others their hash."""

    def __init__(self, words: np.ndarray):
        self.words, self.order = np.append(words, 0), np.argsort(words).astype(np.int32)

    def code(self, words: np.ndarray) -> np.ndarray:
        at = np.append(self.order, len(self.order))[np.searchsorted(self.words[:-1], words, sorter=self.order)]
        return np.where((self.words[at] == words) & (at < len(self.order)), at, words)

    def has(self, codes: np.ndarray) -> np.ndarray:
        return (codes >= 0) & (codes < len(self.order))

    def hashes(self, codes: np.ndarray) -> np.ndarray:
        return np.where(self.has(codes), self.words[np.where(self.has(codes), codes, 0)], codes)


def count_pairs(texts: DataFrame, near: Broadcast[NearWords], parts: int) -> DataFrame:
    """How often each word comes right after each other word, as packed codes.

    Pairs are dealt evenly over ``parts``; each part has a row for pairs seen once and one for those seen ``again``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for portion in portions(batch, "text", PORTION):
                words, vocabulary, counts = tokens(portion["text"])
                number = numbered(vocabulary)
                code = near.value.code(number)
                order = np.argsort(code)
                place = np.empty_like(order)
                place[order] = np.arange(len(order))
                words = place[words]
                pair, seen = np.unique(words_before(words, counts) * len(order) + words, return_counts=True)
                before, word = order[pair // len(order)], order[pair % len(order)]
                part = (pair_keys(number[before], number[word]) % parts).astype(np.min_scalar_type(parts))
                at = np.argsort(part, kind="stable")
                yield pa.RecordBatch.from_pydict(packed(part[at], before=code[before[at]], word=code[word[at]], seen=seen[at]), counted)

    def merge(rows: pa.Table) -> pa.Table:
        before, word, seen = (unpack(rows, name) for name in ("before", "word", "seen"))
        order = np.lexsort((word, before))
        before, word = before[order], word[order]
        first = np.flatnonzero(np.append(True, (np.diff(before) != 0) | (np.diff(word) != 0)))
        before, word, seen = before[first], word[first], np.add.reduceat(seen[order], first)
        again = seen > 1
        order = np.argsort(again, kind="stable")
        out = packed(again[order].astype(np.int64), before=before[order], word=word[order], seen=seen[order])
        flags = [bool(x) for x in out["part"]]
        out |= {"part": [rows["part"][0].as_py()] * len(flags), "again": flags, "twice": [int((seen == 2).sum()) * x for x in flags]}
        return pa.table(out)

    counted = pa.schema([("part", pa.int64()), ("size", pa.int64()), *((x, pa.binary()) for x in ("before", "word", "seen"))])
    portions_counted = texts.mapInArrow(count, "part long, size long, before binary, word binary, seen binary")
    return portions_counted.groupBy("part").applyInArrow(
        merge, "part long, size long, before binary, word binary, seen binary, again boolean, twice long")


def count_tables(pairs: DataFrame, near: Broadcast[NearWords]) -> DataFrame:
    """Rows to add up for each word: its occurrences, its tables in its own restaurant (after) and in all others (sent)."""
    seated = "tables" in pairs.columns

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                part = batch.slice(row, 1)
                seen = unpack(part, "seen")
                tables = unpack(part, "tables", np.float64) if seated else np.ones(len(seen))
                for name in ("before", "word"):
                    code, at = np.unique(unpack(part, name), return_inverse=True)
                    sums, none = np.bincount(at, tables, len(code)), np.zeros(len(code))
                    total = none if name == "before" else np.bincount(at, seen, len(code))
                    columns = [near.value.hashes(code), total.astype(np.int64), *((sums, none) if name == "before" else (none, sums))]
                    yield pa.RecordBatch.from_arrays(
                        [*map(pa.array, columns), pa.array(np.full(len(code), part["again"][0].as_py()))], ["word", "total", "after", "sent", "again"])

    return pairs.mapInArrow(count, "word long, total long, after double, sent double, again boolean")


def far_pairs(pairs: DataFrame, near: Broadcast[NearWords]) -> DataFrame:
    """A row for each pair with a word that isn't near."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                before, word, seen = (unpack(batch.slice(row, 1), name) for name in ("before", "word", "seen"))
                far = ~(near.value.has(before) & near.value.has(word))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (near.value.hashes(before[far]), near.value.hashes(word[far]), seen[far])], ["before", "word", "seen"])

    return pairs.mapInArrow(choose, "before long, word long, seen long")


@dataclass
class Parent:
    """Totals of the restaurant of all words."""

    customers: float
    tables: float
    words: int
    discount: float

    def new_table(self) -> float:
        """Weight of a new table for one word; the base has one unseen word."""
        return (STRENGTH + self.discount * self.tables) / (self.words + 1)

    def probability(self, customers, tables):
        """The probability of words with these customers and tables, as numbers or columns."""
        return (customers - self.discount * tables + self.new_table()) / (self.customers + STRENGTH)


def seat(customers: np.ndarray, new: np.ndarray, discount: float, draw: np.random.Generator) -> np.ndarray:
    """Tables after seating customers one by one, where opening a table weighs ``new``.

    The chance changes slowly, so customers 2, 3-4, 5-8, ... are seated together.
    """
    tables = (customers > 0).astype(float)
    done = 1
    while len(active := np.flatnonzero(customers > done)):
        group = np.minimum(customers[active] - done, done)
        seated = done + (group - 1) / 2 - discount * tables[active]
        chance = new[active] / (new[active] + np.maximum(seated, 1e-9))
        tables[active] += draw.binomial(group.astype(np.int64), np.clip(chance, 0, 1))
        done *= 2
    return tables


def reseat(rows: DataFrame, discount: float, sweeps: int) -> DataFrame:
    """Replace ``new``, the weight of a new table, by ``tables``: the mean of ``sweeps`` seatings of ``seen`` customers."""
    kept = [x for x in rows.columns if x != "new"]

    def draw_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                draw = np.random.default_rng(abs(batch["word"][0].as_py()))
                customers, new = np.asarray(batch["seen"], float), np.asarray(batch["new"], float)
                tables = sum(seat(customers, new, discount, draw) for _ in range(sweeps)) / sweeps
                yield pa.RecordBatch.from_arrays([*(batch[x] for x in kept), pa.array(tables)], [*kept, "tables"])

    schema = ", ".join(f"{name} {kind}" for name, kind in rows.select(*kept).dtypes)
    return rows.mapInArrow(draw_tables, f"{schema}, tables double")


@dataclass
class LanguageModel:
    """``shares`` has for each training word its probability in the ``parent`` and the part that its own restaurant has
    ``left`` to the parent. ``values`` has a row for each training word (``alone``) and each pair of neighbours.

    A word's ``value`` is the log10 of the product of its two shares, a pair's what having been seen together adds. As
    each word of a text is a context once, the text's log10 probability is the sum over its words and pairs.

    ``packed`` holds the values in ``parts`` of bounded size; a key lies in the part that its remainder names.
    """

    total: int
    words: int
    unseen: float
    shares: DataFrame
    packed: DataFrame
    parts: int

    @property
    def values(self) -> DataFrame:
        parts = self.parts

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    part = batch.slice(row, 1)
                    key = unpack_keys(part, parts)
                    columns = [key, np.full(len(key), part["alone"][0].as_py()), unpack(part, "seen"), unpack(part, "value", np.float32)]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["key", "alone", "seen", "value"])

        return self.packed.mapInArrow(rows, "key long, alone boolean, seen long, value float")


PACKED_VALUES = "part long, size long, key binary, seen binary, value binary, alone boolean"


def pack_values(rows: DataFrame, parts: int) -> DataFrame:
    """Rows of key, alone, seen and value as a packed row for each part."""
    def together(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("key")
        key, seen, value = (np.asarray(rows[name]) for name in ("key", "seen", "value"))
        out = packed(np.asarray(rows["part"]), key=key_steps(key, parts), seen=seen, value=value)
        return pa.table(out | {"alone": [rows["alone"][0].as_py()]})

    return rows.withColumn("part", F.pmod("key", F.lit(parts).cast("long"))).groupBy("part", "alone").applyInArrow(together, PACKED_VALUES)


def train(
    docs: DataFrame, text_col: str = "text", rounds: int = ROUNDS, sweeps: int = SWEEPS, near_words: int = NEAR_WORDS // 2
) -> LanguageModel:
    """Learn from the whole texts of all rows. Null texts count as empty; without rows only the base is left.

    Pairs of the ``near_words`` most frequent words stay packed and are seated where they lie. All others are joined with the
    totals of their words.
    """
    steps = Steps(docs.sparkSession)
    texts = docs.select(F.col(text_col).alias("text"))
    discount_of = lambda one, two: min(0.95, max(0.05, (one + 0.5) / (one + 2 * two + 1)))
    often = lambda n: F.coalesce(F.sum((F.col("total") == n).cast("long")), F.lit(0))
    words = steps.save(count_words(texts), "words")
    number, total, one, two = words.agg(F.count("*"), F.coalesce(F.sum("total"), F.lit(0)), often(1), often(2)).first()
    least = least_count(words, "total", near_words)
    frequent = words.where(F.col("total") >= least).toArrow().sort_by([("total", "descending"), ("word", "ascending")])
    near = docs.sparkSession.sparkContext.broadcast(NearWords(np.asarray(frequent["word"], np.int64)))
    parts = max(1, -(-total // PART_TOKENS))
    pairs = steps.save(count_pairs(texts, near, parts), "pairs")
    steps.remove("words")
    once, again = pairs.where("not again"), pairs.where("again")
    discount = discount_of(*(x or 0 for x in pairs.agg(F.sum(F.when(~F.col("again"), F.col("size"))), F.sum("twice")).first()))

    add_up = lambda rows, *more: rows.groupBy("word").agg(*(F.sum(x).alias(x) for x in ("total", "after", "sent")), *more)
    alone_once = lambda x: F.sum(F.when(~F.col("again"), F.col(x)).otherwise(0.0)).alias(f"{x}_once")
    counted = steps.save(add_up(count_tables(pairs, near), alone_once("after"), alone_once("sent")), "counted")
    parent = Parent(float(counted.agg(F.sum("sent")).first()[0] or 0), float(number), number, discount_of(one, two))
    state = counted.select("word", "total", "after", "sent", F.lit(1.0).alias("tables"))
    # A word seen once has one customer and one table everywhere, so it stays out of the seating.
    single = state.where("total = 1")
    own_weight = STRENGTH + discount * F.col("after")
    share = lambda: parent.probability(F.col("sent"), F.col("tables"))
    weighed = lambda rows: rows.join(state.select(F.col("word").alias("before"), own_weight.alias("weight")), "before").join(
        state.select("word", share().alias("parent")), "word")

    def near_shares() -> tuple[np.ndarray, np.ndarray]:
        """The weight and the parent's probability of each near word."""
        rows = state.where(F.col("total") >= least).select("word", own_weight.cast("float").alias("weight"), share().cast("float").alias("parent")).toArrow()
        order = np.argsort(near.value.code(np.asarray(rows["word"], np.int64)))
        return np.asarray(rows["weight"])[order], np.asarray(rows["parent"])[order]

    def near_pairs(part: pa.RecordBatch, weight: np.ndarray, above: np.ndarray) -> tuple[np.ndarray, ...]:
        """The pairs of near words in a packed row, and the weight of a new table for each."""
        before, word, seen = (unpack(part, name) for name in ("before", "word", "seen"))
        both = near.value.has(before) & near.value.has(word)
        before, word, seen = before[both], word[both], seen[both]
        return both, before, word, seen, weight[before].astype(float) * above[word]

    def seat_near(weight: np.ndarray, above: np.ndarray, turn: int):
        def seat_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    part = batch.slice(row, 1)
                    _, before, word, seen, new = near_pairs(part, weight, above)
                    draw = np.random.default_rng([turn, part["part"][0].as_py()])
                    tables = sum(seat(seen.astype(float), new, discount, draw) for _ in range(sweeps)) / sweeps
                    out = packed(np.full(len(seen), part["part"][0].as_py()), before=before, word=word, seen=seen, tables=tables)
                    if out["part"]:
                        yield pa.RecordBatch.from_pydict(out | {"again": [True]})

        return seat_all

    seated = far_seated = None
    for turn in range(rounds if number else 0):
        seated = steps.save(again.mapInArrow(
            seat_near(*near_shares(), turn), "part long, size long, before binary, word binary, seen binary, tables binary, again boolean"), f"near-{turn}")
        new = weighed(far_pairs(again, near)).select("before", "word", "seen", (F.col("weight") * F.col("parent")).alias("new"))
        far_seated = steps.save(reseat(new, discount, sweeps), f"far-{turn}")
        none = F.lit(0.0)
        rows = counted.where("total > 1").select("word", "total", F.col("after_once").alias("after"), F.col("sent_once").alias("sent"))
        for more in (
            count_tables(seated, near).select("word", F.lit(0).cast("long"), "after", "sent"),
            far_seated.select("before", F.lit(0).cast("long"), "tables", none), far_seated.select("word", F.lit(0).cast("long"), none, "tables"),
        ):
            rows = rows.union(more)
        customers = add_up(rows).withColumns({"seen": F.round("sent"), "new": F.lit(parent.new_table())})
        state = steps.save(reseat(customers, parent.discount, sweeps), f"state-{turn}")
        steps.remove(*(f"{name}-{turn - 1}" for name in ("near", "far", "state")))
        parent.customers, parent.tables = (one + (x or 0) for x in state.agg(F.sum("sent"), F.sum("tables")).first())

    weight, above = near_shares()
    if seated is not None:
        state = state.select(single.columns).union(single)

    def near_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                part = batch.slice(row, 1)
                both, before, word, seen, new = near_pairs(part, weight, above)
                tables = unpack(part, "tables", np.float64)[both] if part["tables"][0].is_valid else 1.0
                key, value = pair_keys(near.value.words[before], near.value.words[word]), np.log10(1 + (seen - discount * tables) / new).astype(np.float32)
                order = np.argsort(key)
                out = packed(np.full(len(key), part["part"][0].as_py()), key=key_steps(key[order], parts), seen=seen[order], value=value[order])
                if out["part"]:
                    yield pa.RecordBatch.from_pydict(out | {"alone": [False]})

    columns = ["part", "size", "before", "word", "seen", "tables"]
    near_rows, far_rows = once.withColumn("tables", F.lit(None).cast("binary")).select(columns), far_pairs(once, near).withColumn("tables", F.lit(1.0))
    if seated is not None:
        near_rows, far_rows = near_rows.union(seated.select(columns)), far_rows.unionByName(far_seated)
    gain = F.log10(1 + (F.col("seen") - discount * F.col("tables")) / (F.col("weight") * F.col("parent")))
    turned = F.shiftleft("before", 1).bitwiseOR(F.shiftrightunsigned("before", 63))
    together = weighed(far_rows).select(turned.bitwiseXOR(F.col("word")).alias("key"), F.lit(False).alias("alone"), "seen", gain.cast("float").alias("value"))
    shares = state.select("word", "total", (own_weight / (F.col("total") + STRENGTH)).alias("left"), share().alias("parent"))
    alone = shares.select(F.col("word").alias("key"), F.lit(True).alias("alone"), F.col("total").alias("seen"), F.log10(F.col("left") * F.col("parent")).cast("float").alias("value"))
    values = steps.save(near_rows.mapInArrow(near_values, PACKED_VALUES).union(pack_values(alone.unionByName(together), parts)), "values")
    steps.remove("pairs", f"near-{rounds - 1}", f"far-{rounds - 1}")
    near.unpersist()
    return LanguageModel(int(total), number, float(np.log10(parent.probability(0.0, 0.0))), shares, values, parts)


def score(docs: DataFrame, model: LanguageModel, carry: list[str], text_col: str = "text", near_words: int = NEAR_WORDS) -> DataFrame:
    """One row per document: ``doc`` (the columns in ``carry``), ``n_tokens``, ``n_known``, ``base_score``, ``score``.

    ``score`` is the log10 probability of the text, its end included; ``-score / n_tokens`` is the log10 perplexity.
    ``base_score`` is that of add-one word frequencies. ``n_known`` counts tokens seen in training. A null text
    counts as empty and consists of its end.

    Other than near words and pairs are looked up in the model's parts; a portion of texts asks each part once.
    """
    smoothing, unseen, parts = float(np.log10(model.total + model.words + 1)), model.unseen, model.parts
    near = model.values.where(F.col("seen") >= least_count(model.values, "seen", near_words)).toArrow().sort_by("key")
    # The last row is for keys that aren't near.
    near_keys = np.append(np.asarray(near["key"], np.int64), 0)
    near_alone, near_seen, near_value = (np.append(np.asarray(near[x]), 0) for x in ("alone", "seen", "value"))
    rows = docs.select(F.monotonically_increasing_id().alias("doc_row"), F.struct(*carry).alias("doc"), F.col(text_col).alias("text"))
    numbers = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}
    # A row is a document at its ``place`` in a portion, or holds packed numbers for ``size`` documents of it.
    empty = lambda kinds: [F.lit(None).cast(kind).alias(name) for name, kind in kinds.items()]
    kept = ["portion", "place", "doc", *numbers]
    out = rows.select(*empty({"portion": "long", "place": "long"}), "doc", *empty(numbers | {"part": "long", "alone": "boolean", "size": "long", "rows": "binary", "key": "binary"}))
    answered = rows.select(*empty({"portion": "long", "place": "long"}), "doc", *empty(numbers | {"size": "long", "rows": "binary", "known": "binary", "base": "binary", "value": "binary"}))
    result = rows.select("doc", *empty(numbers))
    schemas = [x.schema for x in (out, answered, result)]
    for schema in schemas:
        for column in schema:
            column.nullable = True

    def find(keys: np.ndarray, alone: bool) -> np.ndarray:
        """Places of keys among the near ones, or -1."""
        at = np.searchsorted(near_keys[:-1], keys)
        return np.where((near_keys[at] == keys) & (near_alone[at] == alone) & (at < len(near_keys) - 1), at, -1)

    def filled(columns: dict, names: list[str], size: int, doc: pa.DataType) -> pa.RecordBatch:
        kinds = {"doc": doc, "alone": pa.bool_(), "base_score": pa.float64(), "score": pa.float64()} | dict.fromkeys(("rows", "key", "known", "base", "value"), pa.binary())
        arrays = [columns[x] if isinstance(columns.get(x), pa.Array) else pa.array(columns.get(x, [None] * size), kinds.get(x, pa.int64())) for x in names]
        return pa.RecordBatch.from_arrays(arrays, names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per document with what its near words and pairs add, and packed rows of its other words and pairs."""
        for batch in batches:
            for part in portions(batch, "text", PORTION):
                words, vocabulary, counts = tokens(part["text"])
                number = numbered(vocabulary)
                row = np.repeat(np.arange(len(part)), counts)
                word_at, pairs = find(number, True)[words], pair_keys(number[words_before(words, counts)], number[words])
                pair_at = find(pairs, False)
                here, both_here = word_at >= 0, pair_at >= 0
                added = lambda values, which: np.bincount(row[which], values, len(part)).astype(float)
                base = added(np.log10(near_seen[word_at[here]] + 1) - smoothing, here)
                value = added(near_value[word_at[here]], here) + added(near_value[pair_at[both_here]], both_here)
                portion, doc = part["doc_row"][0].as_py(), part["doc"].type
                yield filled({
                    "portion": np.full(len(part), portion), "place": np.arange(len(part)), "doc": part["doc"], "n_tokens": counts,
                    "n_known": np.bincount(row[here], minlength=len(part)), "base_score": base, "score": value,
                    "part": np.asarray(part["doc_row"]) % parts, "alone": np.ones(len(part), bool),
                }, schemas[0].names, len(part), doc)
                for alone, key, far in ((True, number[words[~here]], row[~here]), (False, pairs[~both_here], row[~both_here])):
                    order = np.argsort(key)
                    order = order[np.argsort((key[order] % parts).astype(np.min_scalar_type(parts)), kind="stable")]
                    asked = packed(key[order] % parts, rows=far[order].astype(np.int32), key=key_steps(key[order], parts))
                    size = len(asked["part"])
                    yield filled(asked | {"portion": [portion] * size, "alone": [alone] * size}, schemas[0].names, size, doc)

    def answer(asked: pa.Table, values: pa.Table) -> pa.Table:
        """Documents as they are, and for each packed row what its words or pairs add to each document."""
        is_doc = pc.is_valid(asked["place"])
        doc = asked.schema.field("doc").type
        found = [filled({x: asked.filter(is_doc)[x].combine_chunks() for x in kept}, schemas[1].names, pc.sum(is_doc).as_py() or 0, doc)]
        keys = unpack_keys(values, parts)
        order = np.argsort(keys)
        keys, seen, value = np.append(keys[order], 0), np.append(unpack(values, "seen")[order], 0), np.append(unpack(values, "value", np.float32)[order], 0)
        asked = asked.filter(pc.invert(is_doc))
        for at in range(len(asked)):
            one = asked.slice(at, 1)
            key, alone = unpack_keys(one, parts), one["alone"][0].as_py()
            place = np.searchsorted(keys[:-1], key)
            known = (keys[place] == key) & (place < len(keys) - 1)
            docs_asking, row = np.unique(unpack(one, "rows", np.int32), return_inverse=True)
            add = lambda numbers: np.bincount(row, numbers, len(docs_asking))
            sums = {
                "rows": docs_asking, "known": add(known & alone).astype(np.int32),
                "base": add((np.log10(np.where(known, seen[place], 0) + 1) - smoothing) * alone),
                "value": add(np.where(known, value[place], unseen * alone)).astype(np.float32),
            }
            columns = packed(np.zeros(len(docs_asking), np.int8), **sums)
            found.append(filled(columns | {"portion": one["portion"].to_pylist()}, schemas[1].names, 1, doc))
        return pa.Table.from_batches(found)

    def add_up(rows: pa.Table) -> pa.Table:
        """The documents of a portion with all that was found for them."""
        is_doc = pc.is_valid(rows["place"])
        own, more = rows.filter(is_doc).sort_by("place"), rows.filter(pc.invert(is_doc))
        at = unpack(more, "rows", np.int32)
        add = lambda name, packed_name, kind: np.asarray(own[name]) + np.bincount(at, unpack(more, packed_name, kind), len(own))
        return pa.table({
            "doc": own["doc"], "n_tokens": own["n_tokens"], "n_known": add("n_known", "known", np.int32).astype(np.int64),
            "base_score": add("base_score", "base", np.float64), "score": add("score", "value", np.float32),
        })

    asked = rows.mapInArrow(read, schemas[0]).groupBy("part", "alone")
    return asked.cogroup(model.packed.groupBy("part", "alone")).applyInArrow(answer, schemas[1]).groupBy("portion").applyInArrow(add_up, schemas[2])

"""Packing documents into training sequences with a controlled mixture.

Deficit round-robin over one queue per source: in every round a source earns its share of one sequence and sends
whole documents as far as its credit reaches; what it could not spend stays with it. Because a source's credit after
round ``r`` is ``r`` times its share less what it has sent, the round in which a document leaves is the tokens
queued up to its end divided by the share, rounded up. So rounds need no sequential pass, and credit carries over
every sequence and partition. The documents in that order form one stream that is cut every ``length`` tokens.
"""

from __future__ import annotations

import itertools
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajspark.llm.tables import portions, running_total, settle, source_key

SEQUENCE = 4096
BLOCKS = 4096
# Words whose tokens a worker remembers; later new words are encoded each time they come.
REMEMBERED = 1_000_000


class WordTokenizer:
    """Encodes texts word by word with a tokenizer whose tokens never span ASCII white space.

    ``closing`` is punctuation that the tokenizer always splits from a letter or digit before it, so that a word and
    the same word at the end of a sentence are encoded once; leave it empty for tokenizers that keep them together.
    """

    def __init__(self, path: str, closing: bytes = b""):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u4" if self.tokenizer.get_vocab_size() > 1 << 16 else "<u2")
        # with a tokenizer that lower-cases, words that differ in case are encoded once
        settings = json.loads(self.tokenizer.to_str())
        self.fold = "Lowercase" in str(settings["normalizer"])
        # whether a token stands only at the end of a word; none does where the model has no suffix for that
        suffix, vocabulary = settings["model"].get("end_of_word_suffix"), self.tokenizer.get_vocab()
        self.closes_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self.closes_word[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True
        self.closing = closing
        self.known: dict[bytes, bytes] = {}

    def ids(self, words: list[str]) -> list[bytes]:
        """The token ids of each word. Encoding many as one text is faster, if its tokens tell where each word ends."""
        # only words of letters are sure to have a last token; then with as many of those as words, none has two
        if all(map(str.isalpha, words)):
            coded = self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)
            found = np.array(coded[0].ids, self.dtype)
            ends = (np.flatnonzero(self.closes_word[found]) + 1) * self.dtype.itemsize
            if len(ends) == len(words):
                packed, places = found.tobytes(), [0, *ends.tolist()]
                return [packed[start:end] for start, end in itertools.pairwise(places)]
        coded = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(x.ids, self.dtype).tobytes() for x in coded]

    def learn(self, words: list[bytes]) -> list[bytes]:
        """Add words and their parts to the known ones; returns what is new."""
        known, parts = self.known, {}
        for word in words:
            core = word.rstrip(self.closing) if self.closing else word
            # only after an ASCII letter or digit is it certain that the tokenizer splits there
            core = core if core[-1:].isalnum() else word
            # special tokens are found before letters are lowered
            parts[word] = core.lower() if self.fold and b"<|" not in core else core
        new = [x for x in {*parts.values(), *(word[len(core) :] for word, core in parts.items())} if x not in known]
        texts = [x.decode() for x in new]
        for some in ([x for x in texts if x.isalpha()], [x for x in texts if not x.isalpha()]):
            for start in range(0, len(some), 1000):
                part = some[start : start + 1000]
                known.update(zip(map(str.encode, part), self.ids(part), strict=True))
        known.update((word, known[core] + known[word[len(core) :]]) for word, core in parts.items())
        return [*parts, *(x for x in new if x not in parts)]

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The token ids of each text, as packed integers of ``dtype``."""
        split = pc.ascii_split_whitespace(pa.array([text or "" for text in texts], pa.string()))
        words = split.values.cast(pa.binary()).dictionary_encode()
        # cut from their common buffer, which is faster than to_pylist
        letters, edges = (words.dictionary.buffers()[n] or b"" for n in (2, 1))
        letters, edges = bytes(letters), np.frombuffer(edges, np.int32)[: len(words.dictionary) + 1].tolist()
        vocabulary = [letters[start:end] for start, end in itertools.pairwise(edges)]
        new = self.learn([word for word in vocabulary if word not in self.known])
        # the ids of all words in a row are the data of one column
        ids = pa.array([self.known[word] for word in vocabulary], pa.binary()).take(words.indices)
        places = np.frombuffer(ids.buffers()[1], np.int32)[np.asarray(split.offsets)].tolist()
        data = memoryview(ids.buffers()[2] or b"")
        for start, end in itertools.pairwise(places):
            yield bytes(data[start:end])
        if len(self.known) > REMEMBERED:
            for word in new:
                del self.known[word]


@lru_cache(maxsize=1)
def word_tokenizer(path: str, closing: bytes) -> WordTokenizer:
    return WordTokenizer(path, closing)


def tokenize(
    docs: DataFrame, carry: list[str], tokenizer_file: str, closing: bytes, end_id: int, text_col: str, source_col: str
) -> DataFrame:
    """Rows (doc, source_key, tokens, ids): each document's ids with ``end_id`` behind them."""
    rows = docs.select(
        F.struct(*carry).alias("doc"), source_key(F.col(source_col)).alias("source_key"), F.col(text_col).alias("text")
    )
    out = rows.select("doc", "source_key", F.lit(0).cast("long").alias("tokens"), F.lit(b"").alias("ids"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_file, closing)
        end = np.array([end_id], tokenizer.dtype).tobytes()
        for batch in batches:
            for part in portions(batch, "text"):
                ids = [found + end for found in tokenizer.encode(part["text"].to_pylist())]
                counts = [len(x) // tokenizer.dtype.itemsize for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [part["doc"], part["source_key"], pa.array(counts, pa.int64()), pa.array(ids, pa.binary())],
                    ["doc", "source_key", "tokens", "ids"],
                )

    return rows.mapInArrow(encode, out.schema)


def pack_documents(
    docs: DataFrame,
    carry: list[str],
    tokenizer_file: str,
    closing: bytes = b"",
    end_id: int = 2,
    text_col: str = "text",
    source_col: str = "source",
    shares: dict[str | None, float] | None = None,
    length: int = SEQUENCE,
) -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens; one row per piece of a document.

    Returns ``doc`` (the columns in ``carry``), ``start`` (the document's ids before the piece), ``length``,
    ``ids`` (32-bit little-endian token ids), ``doc_tokens``, ``sequence_id`` and ``offset`` (place in the sequence,
    without gaps). Only the last sequence can be short. After every round each source has sent its share of the
    tokens, to within its largest document. ``shares`` weighs the sources; by default a source's share is its part
    of all tokens, so every queue lasts to the end. A source that ``shares`` leaves out has weight 1. When a queue is
    empty, the others go on in proportion.

    ``tokenizer_file`` must be readable on every executor; ``closing`` is described at WordTokenizer. Null and empty texts consist of ``end_id`` alone; a null
    source has a queue of its own; repeated rows are packed each time; an empty table gives an empty result.
    """
    coded = tokenize(docs, carry, tokenizer_file, closing, end_id, text_col, source_col)
    coded = settle(coded.withColumn("row", F.monotonically_increasing_id()), "packing-tokens")
    place = F.xxhash64(F.lit("pack"), "row")
    light = coded.select("row", "source_key", "tokens", place.alias("place"), F.shiftright(place, 52).alias("block"))
    everything = light.agg(F.sum("tokens").alias("all_tokens"), F.countDistinct("source_key").alias("sources"))
    sent = running_total(light, "queued", "tokens", "block", ["place", "row"], ["source_key"]).join(F.broadcast(everything))
    if shares is None:
        share = F.col("whole") / F.col("all_tokens") * length
    else:
        weights = [F.lit(x) for source, weight in shares.items() for x in ("1" if source is None else f"0{source}", float(weight))]
        share = F.coalesce(F.element_at(F.create_map(*weights), F.col("source_key")), F.lit(1.0))
        share = share / (sum(shares.values()) + F.greatest(F.col("sources") - len(shares), F.lit(0))) * length
    per_block = F.ceil(F.col("all_tokens") / length / BLOCKS)
    rounds = sent.select("row", "source_key", "tokens", "queued", F.ceil(F.col("queued") / share).alias("round"), per_block.alias("per_block"))
    rounds = rounds.withColumn("rounds", F.floor(F.col("round") / F.col("per_block")))
    stream = running_total(rounds, "end", "tokens", "rounds", ["round", "source_key", "queued", "row"])
    placed = coded.select("row", "doc", "tokens", "ids").join(
        stream.select("row", (F.col("end") - F.col("tokens")).alias("begin")), "row"
    )
    return cut_pieces(placed, length)


def cut_pieces(placed: DataFrame, length: int) -> DataFrame:
    """Cut documents that begin at ``begin`` in the common stream where sequences end."""
    numbers = ("start", "length", "doc_tokens", "sequence_id", "offset")
    out = placed.select("doc", *(F.lit(0).cast("long").alias(x) for x in numbers), "ids")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, "ids"):
                begin, tokens = (np.asarray(part[x], dtype=np.int64) for x in ("begin", "tokens"))
                first = begin // length
                pieces = (begin + tokens - 1) // length - first + 1
                row = np.repeat(np.arange(len(part)), pieces)
                sequence = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces) + first[row]
                start = np.maximum(sequence * length - begin[row], 0)
                stop = np.minimum((sequence + 1) * length - begin[row], tokens[row])
                raw = [np.frombuffer(x.as_buffer(), f"<u{len(x.as_buffer()) // n}").astype("<u4") for x, n in zip(part["ids"], tokens.tolist(), strict=True)]
                ids = [raw[r][a:b].tobytes() for r, a, b in zip(row.tolist(), start.tolist(), stop.tolist(), strict=True)]
                columns = [start, stop - start, tokens[row], sequence, begin[row] + start - sequence * length]
                yield pa.RecordBatch.from_arrays(
                    [part["doc"].take(pa.array(row)), *(pa.array(x, pa.int64()) for x in columns), pa.array(ids, pa.binary())],
                    ["doc", *numbers, "ids"],
                )

    return placed.select("doc", "begin", "tokens", "ids").mapInArrow(cut, out.schema)

"""Placing documents on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized table. The shards take turns: each claims
the first free slot in its order, until the table is full. A document's hash picks a slot, so placement is one
lookup, shards hold equal parts of the table to within one slot, and adding or removing a shard moves few documents.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537


def fill_slots(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """The index in ``shards`` that owns each slot. ``slots`` must be prime and at least the number of shards."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct, at least one, and no more than the slots")
    if slots < 2 or any(slots % n == 0 for n in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    keys = [int.from_bytes(hashlib.sha256(name.encode()).digest()[:16]) for name in shards]
    place = [key % slots for key in keys]
    skip = [(key >> 64) % (slots - 1) + 1 for key in keys]
    owner = np.full(slots, -1, np.int32)
    for turn in range(slots):
        shard = turn % len(shards)
        while owner[place[shard]] >= 0:
            place[shard] = (place[shard] + skip[shard]) % slots
        owner[place[shard]] = shard
    return owner


def place_on_shards(docs: DataFrame, shards: list[str], id_col: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """``docs`` with ``slot`` and ``shard``, columns of those names replaced.

    The table that is broadcast has ``slots`` rows, whatever the input. Rows with the same id get the same shard; a
    null id has a fixed slot as well. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    owner = fill_slots(shards, slots)
    table = spark.createDataFrame([(slot, shards[x]) for slot, x in enumerate(owner.tolist())], "slot int, shard string")
    slot = F.pmod(F.xxhash64(F.col(id_col)), F.lit(slots)).cast("int")
    return docs.drop("shard").withColumn("slot", slot).join(F.broadcast(table), "slot")

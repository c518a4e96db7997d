"""Shard lookup table: even, stable when shards change, and one place per id."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from trajspark.llm import sharding


def test_table_is_even_and_stable():
    names = [f"s{n}" for n in range(20)]
    owner = sharding.fill_slots(names, 10_007)
    counts = Counter(owner.tolist())
    assert len(counts) == 20 and max(counts.values()) - min(counts.values()) <= 1
    fewer = sharding.fill_slots(names[:-1], 10_007)
    stayed = (owner == fewer)[owner != 19]
    assert np.mean(stayed) > 0.8


@pytest.mark.parametrize("names,slots", [([], 7), (["a", "a"], 7), (["a"], 8), (["a", "b", "c"], 2)])
def test_bad_tables(names, slots):
    with pytest.raises(ValueError):
        sharding.fill_slots(names, slots)


def test_placement(odd_docs, no_docs):
    names = ["left", "middle", "right"]
    placed = sharding.place_on_shards(odd_docs, names).collect()
    assert len(placed) == odd_docs.count()
    shards = {}
    for r in placed:
        assert shards.setdefault(r.doc_id, r.shard) == r.shard
        assert r.row in ("r", None)
    assert set(shards.values()) == set(names)
    assert sharding.place_on_shards(no_docs, names).collect() == []

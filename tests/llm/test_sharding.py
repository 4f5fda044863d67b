"""Resharding: least moves against all ways to place bytes, and what is read back from the shards."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import sharding


def test_flow_moves_the_fewest_bytes():
    rng = random.Random(1)
    for _ in range(200):
        sizes = {i: rng.randrange(0, 50) for i in range(rng.randrange(1, 5))}
        capacities = sharding.even(sum(sizes.values()) + rng.randrange(3), rng.randrange(1, 6))
        flow = sharding.cheapest_flow(sizes, capacities)
        assert all(sum(n for (i, _), n in flow.items() if i == k) == sizes[k] for k in sizes)
        assert all(sum(n for (_, j), n in flow.items() if j == k) <= capacities[k] for k in capacities)
        # With equal prices, a shard can keep at most what it has and what it may hold.
        assert sum(n for (i, j), n in flow.items() if i == j) == sum(min(n, capacities.get(i, 0)) for i, n in sizes.items())
    with pytest.raises(ValueError):
        sharding.cheapest_flow({0: 5}, {0: 4})


def test_shards_hold_every_row_once(spark):
    rng = random.Random(2)
    rows = [(i if i % 50 else None, "ä" * rng.randrange(900) if i % 9 else None, i % 3, "x") for i in range(600)] + [(7, "same", 0, "x")] * 30
    df = spark.createDataFrame(rows, "doc_id long, text string, old int, shard string")
    got = sharding.with_slots(sharding.reshard(df, F.col("old"), 5)).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in got) == sorted((i or 0, t or "") for i, t, _, _ in rows)
    slots, held = defaultdict(list), defaultdict(int)
    for r in got:
        slots[r.shard].append(r.slot)
        held[r.shard] += r.size
        assert r["size"] == len((r.text or "").encode()) + 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(held) == 5 and max(held.values()) - min(held.values()) < 2_000
    same = sharding.reshard(df, F.lit(0), 1)  # nothing moves, nothing is written
    assert same.count() == len(rows)
    assert sharding.reshard(df.limit(0), F.col("old"), 5).count() == 0

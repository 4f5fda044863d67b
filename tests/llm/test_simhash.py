"""Near-duplicate groups against an all-pairs comparison written independently."""

import random

import numpy as np
import pytest
import xxhash

from ledgerlens.llm import simhash
from ledgerlens.llm.components import components

SCHEMA = "doc_id long, text string, fingerprint string, component_id int"


def slow_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    votes = [0] * 64
    for s in shingles:
        h = xxhash.xxh64(s.encode(), seed=42).intdigest()
        for b in range(64):
            votes[b] += h >> b & 1
    return sum(1 << b for b in range(64) if 2 * votes[b] > len(shingles))


def slow_groups(prints, radius):
    low = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius and low[b] < low[a]:
                    low[a], changed = low[b], True
    return low


def texts():
    rng = random.Random(5)
    words = [f"wört{i}" if i % 3 else f"Word{i}" for i in range(300)]
    out = {}
    for i in range(40):
        base = rng.choices(words, k=rng.choice([3, 40, 400]))
        out[i * 3] = " ".join(base)
        out[i * 3 + 1] = "\n".join(base).upper() if i % 4 == 0 else " ".join(base)
        base[rng.randrange(len(base))] = "changed"
        out[i * 3 + 2] = "\t".join(base)
    return out | {900: None, 901: "", 902: " \n\t ", 903: "one", 904: "word " * 30_000, 905: "a b c d", 906: "\x1f \x1c x"}


def test_groups_equal_brute_force(spark):
    rows = texts()
    df = spark.createDataFrame([(i, t, "taken", 1) for i, t in rows.items()], SCHEMA)
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(df).collect()}
    want = {i: slow_fingerprint(t) for i, t in rows.items()}
    assert {i: r.fingerprint & (2**64 - 1) for i, r in got.items()} == want
    assert {i: r.component_id for i, r in got.items()} == slow_groups(want, 4)


@pytest.mark.parametrize("radius", [0, 3, 4, 7])
def test_bit_sliced_links_equal_all_pairs(radius):
    rng = np.random.default_rng(radius)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    fps = centres[rng.integers(0, 40, 700)]
    for _ in range(5):
        fps = fps ^ (np.uint64(1) << rng.integers(0, 64, len(fps)).astype(np.uint64))
    bucket = rng.integers(0, 3, len(fps))
    a, b = simhash.near_links(bucket, fps, radius)
    ours = slow_components(len(fps), zip(a, b))
    pairs = [(i, j) for i in range(len(fps)) for j in range(i) if bucket[i] == bucket[j] and int(fps[i] ^ fps[j]).bit_count() <= radius]
    assert ours == slow_components(len(fps), pairs)


def slow_components(n, pairs):
    root = list(range(n))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return [find(x) for x in range(n)]


@pytest.mark.parametrize("n", [10, 10**8, 10**11])
def test_bands_lose_no_near_pair(n):
    masks, rng = simhash._bands(n, 4), random.Random(n)
    for _ in range(300):
        flips = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(m & flips == 0 for m in masks)


def test_large_buckets_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART_ROWS", 7)
    rows = texts()
    df = spark.createDataFrame([(i, t, "taken", 1) for i, t in rows.items()], SCHEMA)
    got = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(df, radius=12).collect()}
    assert got == slow_groups({i: slow_fingerprint(t) for i, t in rows.items()}, 12)


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, "a b c d", None, None), (1, "a b c d", None, None), (None, "a b c d", None, None), (5, "x", None, None)], SCHEMA)
    got = simhash.near_duplicate_groups(df)
    assert sorted((r.doc_id or 0, r.component_id) for r in got.collect()) == [(0, 1), (1, 1), (1, 1), (5, 5)]
    assert simhash.one_of_each_group(df, got).count() == 4
    assert simhash.near_duplicate_groups(df.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, "k l m n o"), (None, "k l m n o"), (5, "x"), (7, "p q r s t"), (7, "x")]
    df = spark.createDataFrame([(i, t, None, None) for i, t in rows], SCHEMA)
    got = simhash.without_near_copies(df)
    assert got.columns == df.columns
    assert sorted((r.doc_id or 0, r.text) for r in got.collect()) == [(0, "k l m n o"), (1, "a b c d"), (5, "x"), (7, "p q r s t")]


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).selectExpr("id as a", "id + 1 as b").union(spark.sql("select 500L, 500L union all select null, 7L"))
    got = components(links).collect()
    assert {r.node for r in got} == set(range(2, 201)) and {r.component for r in got} == {1}

"""Hard negatives against a comparison of all pairs."""

import math

import numpy as np
import pytest

from ledgerlens.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, anchor string"


def plain(rows, is_anchor, positives=5, negatives=3):
    known = [(i, [math.floor(256 * float(np.float32(x))) for x in v], l) for i, v, l, *_ in rows if None not in (i, v, l) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v, label in known:
        if not is_anchor(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, l == label) for j, w, l in known if j != i)
        for minus, p, _ in [s for s in scored if s[2]][:positives]:
            fits = [s for s in scored if not s[2] and 50 * -minus <= 100 * -s[0] <= 95 * -minus]
            out += [(i, p, k, s[1], -minus, -s[0]) for k, s in enumerate(fits[:negatives], 1)]
    return sorted(out)


def mined(spark, rows, every=5, **more):
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return sorted(map(tuple, hard_negatives.mine(frame, frame.where(f"vec_id % {every} = 0"), **more).collect()))


@pytest.mark.parametrize("spread", [0.1, 20.0, 20_000.0, 5e5])  # each needs another number type
def test_equals_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "ROWS_AT_ONCE", 37)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 16)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((4, 19))
    rows = [(i, (spread * (centres[i % 4] * (i % 3) + rng.standard_normal(19) * np.r_[3, 2, np.ones(17)] / 2)).tolist(), int(i % 4), i, "x") for i in range(400)]
    got = mined(spark, rows)
    assert got == plain(rows, lambda i: i % 5 == 0) and len(got) > 300


def test_ties_repeats_and_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 0.0, 0.5], i % 2, 0, "x") for i in range(30)]  # all alike: no negative scores lower
    rows += [(100 + i, [0.75, 0.0, 0.0], 1, 0, "x") for i in range(9)] + [(200 + i, [0.0, 1.0], i % 2, 0, None) for i in range(6)]
    rows += [(5, None, 1, 0, "x"), (None, [1.0], 1, 0, "x"), (10, [1.0, nan, 0.0], 1, 0, "x"), (15, [inf], 0, 0, "x"), (20, [None, 1.0], 0, 0, "x"), (25, [1.0], None, 0, "x"), (300, [], 0, 0, "x"), (305, [0.0], 1, 0, "x")]
    rows += [(40, [0.9, 0.1, 0.3], 0, 0, "x"), (41, [0.8, 0.1, 0.3], 1, 0, "x"), (41, [0.8, 0.1, 0.3], 1, 0, "x")]
    assert mined(spark, rows) == plain(rows, lambda i: i % 5 == 0)


def test_several_passes(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS_A_PASS", 7)
    rng = np.random.default_rng(9)
    rows = [(i, (rng.standard_normal(8) + 1).tolist(), int(rng.integers(3)), 0, "x") for i in range(120)]
    assert mined(spark, rows) == plain(rows, lambda i: i % 5 == 0)


def test_empty_tables(spark):
    rows = [(5, [1.0], 1, 0, "x"), (6, [], 2, 0, "x")]
    assert mined(spark, []) == [] and mined(spark, rows, every=50) == [] and mined(spark, rows) == []


def test_join_finds_what_reaches_the_threshold():
    rng = np.random.default_rng(1)
    rows, asked = (np.sort(rng.integers(-90, 90, (n, 30)), axis=1)[:, ::-1].astype(np.float32) for n in (200, 20))
    scores = (asked @ rows.T).astype(np.int64)
    for share in (0, 50, 99):
        least = np.percentile(scores, share, axis=1).astype(np.int64)
        a, r, s = hard_negatives.join(hard_negatives.Anchors(asked), np.arange(20), least, rows, hard_negatives.norms_left(rows))
        assert sorted(zip(a, r, s)) == sorted((i, j, scores[i, j]) for i, j in np.argwhere(scores >= least[:, None]))


def test_percentages_and_number_types():
    scores = [0, 1, 99, 100, 101, 2**62 + 1, -1, -101, -(2**62)]
    assert hard_negatives.percentage(np.array(scores), 95).tolist() == [s * 95 // 100 for s in scores]
    assert [hard_negatives.number_type(n) for n in (4095, 4097, 1e8)] == [np.float32, np.float64, np.int64]
    with pytest.raises(ValueError):
        hard_negatives.number_type(4e9)

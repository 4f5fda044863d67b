"""Importance resampling against plain code over the whole list of documents."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from ledgerlens.llm import resampling


def features(text, longest):
    small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)
    return words, [crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain(docs, target, percent, least, longest):
    own, wanted = (Counter(b for _, text in rows for b in features(text, longest)[1]) for rows in (docs, target))
    big, small = sum(own.values()) + 10_000, sum(wanted.values()) + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * big / ((own[b] + 1) * small)))
    out = []
    for doc_id, text in docs:
        words, found = features(text, longest)
        weight = sum(map(gain, found))
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, len(words) >= least])
    order = sorted((r for r in out if r[5]), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, r in enumerate(order[: percent * len(order) // 100], 1):
        r[4] = rank
    return [tuple(r[:5]) for r in out]


@pytest.mark.parametrize(("percent", "longest"), [(10, 1), (55, 2), (100, 1), (0, 1)])
def test_equals_plain_code(spark, percent, longest):
    rng = random.Random(percent)
    words = ["the", "Of", "Öl", "x9", "naïve", "a-b", "[odd]", "東京", "und\tdie", "end."]
    texts = [" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(400)]
    docs = [(i, t) for i, t in enumerate(texts)] + [(900, None), (901, ""), (902, "long " * 50_000), (903, texts[0] + " the" * 20), (None, "the of " * 12)] + [(904, "the of " * 12)] * 40
    target = [(1, "The naïve Öl of x9 x9"), (1, None)]
    frame = spark.createDataFrame([(i, t, 7, 0.5) for i, t in docs], "doc_id long, text string, rank int, score double").repartition(5)
    got = resampling.resample(frame, spark.createDataFrame(target, "item_id long, text string"), percent, 20, longest)
    rows = [(r.doc_id, r.n_features, r.weight, r.score, r.rank) for r in got.collect()]
    assert sorted(rows, key=repr) == sorted(plain(docs, target, percent, 20, longest), key=repr)


def test_small_segments_and_ties(spark, monkeypatch):
    monkeypatch.setattr(resampling, "SEGMENT_ROWS", 40)
    keys = [random.Random(1).randrange(-3, 3) for _ in range(1_000)]
    scored = spark.createDataFrame([(i % 700, k) for i, k in enumerate(keys)], "doc_id long, k long").repartition(7)
    got = sorted((r.rank, -r.k, r.doc_id) for r in resampling.ranked(scored, resampling.F.col("k"), 90).collect() if r.rank)
    assert [r[0] for r in got] == list(range(1, 901))
    assert [r[1:] for r in got] == sorted((-k, i % 700) for i, k in enumerate(keys))[:900]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a " * 30)], "doc_id long, text string")
    none = docs.limit(0)
    assert resampling.resample(none, docs).count() == 0
    assert [r.rank for r in resampling.resample(docs, none, percent=100).collect()] == [1]

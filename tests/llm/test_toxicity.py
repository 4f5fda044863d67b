"""Toxicity scores on made-up texts that were not learned from, and the learner against plain code."""

import math
import random

import numpy as np
import pytest

from ledgerlens.llm import toxicity

PLAIN = [f"word{i}" for i in range(300)]
RUDE = ["blorp", "zark", "mump"]  # invented insults


def made(rng: random.Random, rude: bool) -> str:
    n = rng.choice([12, 60, 400])
    words = rng.choices(PLAIN, k=n)
    for _ in range(3 * rude):
        words[rng.randrange(n)] = rng.choice(RUDE)
    return " ".join(words)


@pytest.fixture(scope="module")
def weights(spark):
    rng = random.Random(4)
    rows = [(i, made(rng, i % 4 == 0)) for i in range(2_500)]
    labels = [(i, int(i % 4 == 0), "x") for i in range(2_500)] + [(None, 1, "x"), (3, None, "x"), (5_000, 1, "x")]
    docs = spark.createDataFrame(rows + [(None, "blorp"), (2_600, None)], "doc_id long, text string")
    return toxicity.learn(docs, spark.createDataFrame(labels, "doc_id long, toxic int, text string"))


def test_held_out_accuracy_and_odd_texts(spark, weights):
    rng = random.Random(5)
    asked = [(i, made(rng, i % 3 == 0)) for i in range(300)]
    odd = [(900, None), (901, ""), (902, "?! ..."), (903, "word1 " * 200_000 + "Zark, blorp"), (None, "word1"), (904, "zark blorp"), (904, "zark blorp")]
    docs = spark.createDataFrame([(i, t, "a", 0.5) for i, t in asked + odd], "doc_id long, text string, id string, score double")
    got = [(r.doc_id, r.score) for r in toxicity.score(docs, weights).collect()]
    assert len(got) == len(asked) + len(odd) and all(0 <= s <= 1 for _, s in got)
    by_id = dict(got)
    right = [(by_id[i] >= 0.5) == (i % 3 == 0) for i, _ in asked]
    assert sum(right) >= 0.98 * len(right)
    assert by_id[900] == by_id[901] == by_id[902] < 0.5 <= by_id[903] and by_id[904] >= 0.5


def test_few_weights_remain(weights):
    assert 3 <= len(weights) < 400


def test_nothing_learned(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = toxicity.learn(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert none == {} and [r.score for r in toxicity.score(docs, none).collect()] == [0.0]
    assert toxicity.score(docs.limit(0), none).count() == 0


def test_features_are_words_pairs_and_pairs_with_a_gap():
    hashes, text = np.array([11, 12, 13, 14, 11, 12], np.uint64), np.array([0, 0, 0, 0, 1, 1])
    found, of = toxicity.distinct(*toxicity.features(hashes, text))
    assert [int((of == i).sum()) for i in (0, 1)] == [4 + 3 + 2, 2 + 1]
    assert set(found[of == 1]) < set(found[of == 0])


def test_learner_equals_plain_code():
    rng = np.random.default_rng(8)
    rows = [np.unique(np.r_[rng.integers(0, 12, 5), toxicity.COORDINATES - 1]) for _ in range(120)]
    labels = np.array([int(3 in r) for r in rows])
    z, n = {}, {}

    def weight(i):
        pull = z.get(i, 0.0)
        if abs(pull) <= toxicity.L1:
            return 0.0
        return -(pull - math.copysign(toxicity.L1, pull)) / ((toxicity.BETA + math.sqrt(n.get(i, 0.0))) / toxicity.ALPHA)

    order = np.random.default_rng(7)
    for _ in range(toxicity.EPOCHS):
        for k in order.permutation(len(rows)):
            own = {i: weight(i) for i in rows[k].tolist()}
            g = 1 / (1 + math.exp(-sum(own.values()))) - labels[k]
            for i, w in own.items():
                sigma = (math.sqrt(n.get(i, 0.0) + g * g) - math.sqrt(n.get(i, 0.0))) / toxicity.ALPHA
                z[i], n[i] = z.get(i, 0.0) + g - sigma * w, n.get(i, 0.0) + g * g
    got = toxicity.fit(rows, labels)
    assert got[3] > 0 and all(math.isclose(got[i], weight(i), rel_tol=1e-9, abs_tol=1e-12) for i in range(12))

"""The language model: counts against plain code, and better than word frequencies on held-out text."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm import language_model


def test_scores(spark):
    rng = random.Random(6)
    after = {w: rng.sample("abcdefghijklmnop", 3) for w in "abcdefghijklmnop"}

    def text():
        words = [rng.choice("abcdefghijklmnop")]
        for _ in range(rng.randrange(5, 80)):
            words.append(rng.choice(after[words[-1]]) if rng.random() < 0.9 else f"rare{rng.randrange(4_000)}"[-1:].replace("0", "a").translate(str.maketrans("123456789", "abcdefghi")))
        return " ".join(words)

    docs = {i: text() for i in range(400)} | {900: None, 901: "", 902: "NEVER seen " * 3}
    df = spark.createDataFrame([(i, t, 1.0) for i, t in docs.items()], "doc_id long, text string, score double")
    unseen = F.col("doc_id") % 4 == 2
    got = {r.doc_id: r for r in language_model.score_texts(df, unseen).collect()}
    cut = {i: (t or "").lower().split() + ["\n"] for i, t in docs.items()}
    counts = Counter(w for i, words in cut.items() if i % 4 != 2 for w in words)
    total = sum(counts.values())
    for i, words in cut.items():
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens, r.held_out) == (len(words), sum(w in counts for w in words), total, i % 4 == 2)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words), rel_tol=1e-9)
        assert r.score < 0
    held = [r for i, r in got.items() if r.held_out and i < 900]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)
    assert language_model.score_texts(df.limit(0), unseen).count() == 0
    assert language_model.score_texts(df.limit(5), F.lit(True)).count() == 5


def test_predictive_probabilities_sum_to_one():
    counts = np.random.default_rng(1).integers(0, 3, (30, 29)) ** 8
    assert np.allclose(language_model.sample(counts).sum(axis=1), 1)


def test_every_word_has_a_restaurant(spark):
    """Words far too rare to be frequent predict what follows them, as they do when all counts are in one table."""
    rng = random.Random(3)
    pairs = [(f"first{i}", f"second{i}") for i in range(1_500)]
    # Texts made up for the test: each pair stands in two of them, always in the same order.
    texts = [" ".join(" ".join(p) for p in rng.sample(pairs, len(pairs))) for _ in range(2)]
    asked = [" ".join(pairs[7]), " ".join([pairs[7][0], pairs[8][1]])]
    df = spark.createDataFrame(list(enumerate(texts + asked)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in language_model.score_texts(df, F.col("doc_id") >= 2).collect()}
    assert got[2] > got[3] + 2

    words = {w: i for i, w in enumerate(["\n", *(w for p in pairs for w in p)])}
    counts = np.zeros((len(words), len(words) + 1), np.int64)  # the last dish stands for unknown words
    for text in texts:
        cut = ["\n", *text.split(), "\n"]
        for a, b in zip(cut, cut[1:]):
            counts[words[a], words[b]] += 1
    discount, parent_discount = (language_model.discount_of((c == 1).sum(), (c == 2).sum()) for c in (counts, counts.sum(axis=0)))
    chances = np.log10(language_model.sample(counts, discount=discount, parent_discount=parent_discount))
    for i, text in enumerate(texts + asked):
        cut = ["\n", *text.split(), "\n"]
        assert math.isclose(got[i], sum(chances[words[a], words[b]] for a, b in zip(cut, cut[1:])), rel_tol=0.01)

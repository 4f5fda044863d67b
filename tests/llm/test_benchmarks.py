"""Benchmark search: planted passages, word for word and reworded, and its parts against plain code."""

import random

import numpy as np
import pytest

from ledgerlens.llm import benchmarks
from ledgerlens.llm.tokens import Hasher

RNG = random.Random(8)
WORDS = [f"{a}{b}{c}" for a in "bdfgklm" for b in ("an", "or", "ely", "ist") for c in ("", "ing", "ous", "tion", "er")]
MANY = [w + x for w in WORDS for x in WORDS[:40]]


def prose(n):
    return " ".join(RNG.choice(WORDS if RNG.random() < 0.5 else MANY) for _ in range(n))


@pytest.fixture(scope="module")
def planted():
    items = {i: prose(RNG.randrange(20, 70)) + "? " + prose(6) for i in range(30)}
    docs = {i: prose(RNG.randrange(5, 900)) for i in range(300)}
    want = set()
    for i in range(0, 300, 3):
        item = RNG.randrange(30)
        words = items[item].split()
        if i % 2:
            for at in RNG.sample(range(len(words)), len(words) // 6):
                words[at] = RNG.choice(MANY)
        docs[i] = f"{prose(RNG.randrange(200))}\n{' '.join(words)}\n{prose(RNG.randrange(200))}"
        want.add((i, item))
    return items, docs | {900: None, 901: "", 902: "?!", 903: "x " * 40_000}, want


def test_planted_passages_are_found(spark, planted):
    items, docs, want = planted
    left = spark.createDataFrame([(i, t, 1) for i, t in docs.items()], "doc_id long, text string, item_id int")
    right = spark.createDataFrame([*items.items(), (77, None), (78, "too short")], "item_id long, text string")
    found = benchmarks.leaks(left, right)
    got = {(r.doc_id, r.item_id) for r in found.collect()}
    assert len(got & want) >= 0.97 * len(want)
    assert not got - want
    clean = benchmarks.without_leaks(left, found)
    assert clean.columns == left.columns
    assert {r.doc_id for r in clean.collect()} == set(docs) - {i for i, _ in got}


def test_thousands_of_passages_are_found_word_for_word(spark):
    rng = random.Random(4)
    invented = ["".join(rng.choices("abcdefghiklmnoprstu", k=rng.randrange(3, 9))) for _ in range(20_000)]
    text = lambda n: " ".join(invented[int(len(invented) * rng.random() ** 3)] for _ in range(n))
    items = {i: text(rng.randrange(20, 60)) for i in range(4_000)}
    docs = [(i, f"{text(rng.randrange(90))} {items[i]} {text(rng.randrange(90))}") for i in range(0, 4_000, 5)]
    found = benchmarks.leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i, _ in docs}


def test_a_part_of_a_long_item_needs_the_answer_too(spark):
    question, answer = prose(200), prose(6)
    docs = [(1, f"{prose(30)} {question}? {answer} {prose(30)}"), (2, f"{prose(30)} {' '.join(question.split()[:64])} {prose(300)}")]
    found = benchmarks.leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(5, f"{question}? {answer}")], "item_id long, text string"))
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(1, 5)]


def test_empty_tables(spark, planted):
    items, docs, _ = planted
    left = spark.createDataFrame(list(docs.items())[:3], "doc_id long, text string")
    right = spark.createDataFrame(list(items.items()), "item_id long, text string")
    assert benchmarks.leaks(left, right.limit(0)).count() == 0
    assert benchmarks.leaks(left.limit(0), right).count() == 0


def test_common_share_equals_the_table_method():
    for _ in range(200):
        a, b = ([RNG.randrange(6) for _ in range(RNG.randrange(1, 30))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            row = _next(row, x, b)
        assert benchmarks.common_share(np.array(a), np.array(b)) == pytest.approx(row[-1] / len(a))


def _next(row, x, b):
    new = [0]
    for j, y in enumerate(b):
        new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
    return new


def test_word_hashes_depend_on_the_word_alone(monkeypatch):
    from ledgerlens.llm import tokens

    monkeypatch.setattr(tokens, "PIECE", 64)
    texts = ["One two, three", "", "three", "öl two-ONE " * 30, " "]
    data = [t.encode() for t in texts]
    starts = np.cumsum([0, *map(len, data)])[:-1]
    hashes, of = Hasher().words(np.frombuffer(b"".join(data), np.uint8), starts)
    words = [(i, w) for i, t in enumerate(texts) for w in t.lower().replace(",", " ").replace("-", " ").split()]
    assert of.tolist() == [i for i, _ in words]
    by_word = {}
    for (_, w), h in zip(words, hashes.tolist()):
        assert by_word.setdefault(w, h) == h
    assert len(set(by_word.values())) == len(by_word)


def test_rows_without_an_id_are_judged_one_by_one(spark):
    item = "Which of the seven northern lighthouses was built first by the monks who kept goats there? The tall white one at Skarvik."
    docs = spark.createDataFrame([(None, f"so {item}"), (None, "nothing of the kind"), (1, "short"), (1, item)], "doc_id long, text string")
    left = benchmarks.clean_rows(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted(r.text for r in left.collect()) == ["nothing of the kind", "short"]

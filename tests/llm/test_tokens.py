"""Word hashes don't depend on where a word stands."""

import numpy as np

from ledgerlens.llm import tokens


def hashes_of(texts: list[str]) -> list[list[int]]:
    data = [t.encode() for t in texts]
    starts = np.cumsum([0, *map(len, data[:-1])])
    found, of = tokens.Hasher().words(np.frombuffer(b"".join(data), np.uint8), starts)
    return [found[of == i].tolist() for i in range(len(texts))]


def test_equal_words_have_equal_hashes_in_any_place():
    long = "abcdefg" * 30_000  # over three pieces
    texts = [long, "x " * 20_001 + long + " Y", f"{long} y", "", long[:-1], "ab", "c abc"]
    got = hashes_of(texts)
    assert [len(g) for g in got] == [1, 20_003, 2, 0, 1, 1, 2]
    assert got[0][0] == got[1][-2] == got[2][0] != got[4][0]
    assert got[1][-1] == got[2][1] and len({*got[5], *got[6]}) == 3


def test_pieces_of_any_size_give_the_same(monkeypatch):
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(list("abé .\n9"), n)) for n in rng.integers(0, 40, 60)]
    want = hashes_of(texts)
    for size in (1, 2, 3, 7, 64):
        monkeypatch.setattr(tokens, "PIECE", size)
        assert hashes_of(texts) == want

"""Encoding against the tokenizer library itself, and the round trip back to bytes."""

import os
import random

import pytest
import tiktoken

from ledgerlens.llm import bpe


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))


def texts():
    rng = random.Random(1)
    pieces = ["it's", " the", "\n\n", "  ", "naïve", "中文字", "1234", "…", "<|endoftext|>", "\t", "🙂", "'", "x" * 50, " ", "ſ", "'s"]
    return [None, "", " ", "\n", "a" * 3_000, "word " * 20_000, *("".join(rng.choices(pieces, k=rng.randrange(1, 80))) for _ in range(150))]


def test_ids_equal_the_library_and_decode_back(spark, ranks, monkeypatch):
    monkeypatch.setattr(bpe, "CHUNK_BYTES", 5_000)
    rows = [(i % 120, t, "taken") for i, t in enumerate(texts())]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoder = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = sorted((r.doc_id, list(r.ids), bytes(r.decoded)) for r in bpe.decode(bpe.encode(df, ranks), ranks).collect())
    again = bpe.encode(df, ranks, decoded=True)
    assert got == sorted((r.doc_id, list(r.ids), bytes(r.decoded)) for r in again.collect())
    assert got == sorted((i, encoder.encode_ordinary(t or ""), (t or "").encode()) for i, t, _ in rows)


def test_empty_table(spark, ranks):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode(bpe.encode(df, ranks), ranks).count() == 0

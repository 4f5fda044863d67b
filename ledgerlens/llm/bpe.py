"""Byte-level BPE encoding and decoding of whole texts, each distinct word encoded once.

Documents are cut into words in chunks. A chunk keeps its documents as places
in its own list of distinct words. One shuffle sends the documents to where
they are put together again and the words to where they are encoded, dealt by
word: a word comes once from each chunk, however often it stands there, so no
word is hot. The ids go back to the chunks and take the words' places.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.store import table
from ledgerlens.llm.words import CHUNK_BYTES, bucket_count, pack, unpack

# Splits a text into the words that are encoded on their own; published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DECODE_ROWS = 256  # texts that are decoded at a time
KNOWN = 1 << 20  # encoded words that a task remembers
VOCABULARY = "byte_bpe_50k.tiktoken"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def packed(items: list[bytes]) -> bytes:
    """Byte strings as their compressed lengths and bytes."""
    raw = np.fromiter(map(len, items), "<i4", len(items)).tobytes() + b"".join(items)
    return np.array([len(raw), len(items)], "<i8").tobytes() + pa.compress(raw, "zstd", asbytes=True)


def unpacked(blob: bytes) -> tuple[np.ndarray, bytes]:
    """Lengths and joined bytes of what was packed."""
    size, n = np.frombuffer(blob, "<i8", 2).tolist()
    raw = pa.decompress(memoryview(blob)[16:], size, "zstd", asbytes=True)
    return np.frombuffer(raw, "<i4", n), raw[4 * n :]


class Places(dict):
    """Numbers words in the order in which they are first seen."""

    def __missing__(self, word: str) -> int:
        self[word] = place = len(self)
        return place


def _chunk_rows(number: int, docs: list[tuple], places: list[np.ndarray], known: Places, buckets: int) -> pa.RecordBatch:
    """The documents of a chunk under its number, and its distinct words under their buckets' numbers, counted down from -1."""
    names = [w.encode() for w in known]
    bucket = np.fromiter((crc32(w) % buckets for w in names), np.int64, len(names))
    order = np.argsort(bucket, kind="stable")
    moved = np.empty(len(names), np.int32)
    moved[order] = np.arange(len(names))
    at = moved[np.concatenate(places)]
    ids, n = zip(*docs)
    head = pack(doc_id=pa.array(ids, pa.int64()), n=pa.array(n, pa.int64()))
    # Halves of 16 bits: the high ones are mostly zero and pack well.
    body = pack(low=pa.array((at & 0xFFFF).astype(np.uint16)), high=pa.array((at >> 16).astype(np.uint16)))
    found, starts = np.unique(bucket[order], return_index=True)
    lists = [packed([names[i] for i in part]) for part in np.split(order, starts[1:])] if names else []
    keys = [number, *(-1 - found).tolist()]
    return pa.record_batch([pa.array(keys, pa.int64()), pa.array([number] * len(keys), pa.int64()), pa.array([head, *lists], pa.binary()), pa.array([body] + [None] * len(lists), pa.binary())], ["key", "chunk", "data", "places"])


def texts_of(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """The bytes of every list of tokens, looked up in the vocabulary and joined in order."""
    placed = tokens.take(ids.flatten())
    _, offsets, data = placed.buffers()
    # The tokens lie one after the other, so a text is a span of their bytes.
    ends = np.r_[0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy())]
    starts = np.frombuffer(offsets, np.int32)[ends] if len(placed) else np.zeros(len(ends), np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(starts), data])


def vocabulary(ranks: dict[bytes, int]) -> pa.Array:
    return pa.array(sorted(ranks, key=ranks.get), pa.binary())


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
    """`doc_id` and `ids`, the token ids of the whole text in order; `decoded`, if asked for, has their bytes again.

    Special tokens are ordinary text. A null, empty or missing text has no
    ids; repeated rows are encoded each time. Only id and text are read, so
    other columns can't clash.
    """
    pattern, buckets = regex.compile(PATTERN), bucket_count(docs)
    tokens = vocabulary(ranks) if decoded else None

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size, rows, places, known = TaskContext.get().partitionId() << 32, 0, [], [], Places()
        for b in batches:
            for doc_id, text in zip(*b.columns):
                data = text.as_py() or b""
                if rows and size + len(data) > CHUNK_BYTES:
                    yield _chunk_rows(number, rows, places, known, buckets)
                    number, size, rows, places, known = number + 1, 0, [], [], Places()
                words = pattern.findall(data.decode("utf-8", "replace"))
                places.append(np.fromiter(map(known.__getitem__, words), np.int32, len(words)))
                rows.append((doc_id.as_py(), len(words)))
                size += len(data)
        if rows:
            yield _chunk_rows(number, rows, places, known, buckets)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        known: dict[bytes, bytes] = {}
        for b in batches:
            for key, chunk, data in zip(b["key"].to_pylist(), b["chunk"].to_pylist(), b["data"]):
                if key >= 0:
                    continue
                lengths, joined = unpacked(data.as_py())
                ends, out = np.cumsum(lengths).tolist(), []
                for word in (joined[e - n : e] for e, n in zip(ends, lengths.tolist())):
                    ids = known.get(word)
                    if ids is None:
                        known[word] = ids = np.array(encoder.encode_ordinary(word.decode()), "<i4").tobytes()
                    out.append(ids)
                if len(known) > KNOWN:
                    known.clear()
                yield pa.record_batch([pa.array([chunk]), pa.array([-1 - key]), pa.array([packed(out)], pa.binary())], ["key", "bucket", "ids"])

    def reassemble(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()  # what the last chunk left; workers outlive their tasks
        rows = [r for r in chunk.to_pylist() if r["places"] is not None]
        if not rows:
            return schema.empty_table()
        docs, halves = unpack(rows[0]["data"]), unpack(rows[0]["places"])
        at = (halves["high"].to_numpy().astype(np.int32) << 16) | halves["low"].to_numpy()
        lists = [unpacked(r["ids"]) for r in sorted(answers.to_pylist(), key=lambda r: r["bucket"])]
        lengths = np.concatenate([np.empty(0, np.int32), *(n for n, _ in lists)]) // 4
        if len(lengths) != at.max(initial=-1) + 1:
            raise RuntimeError("a chunk was computed anew with other documents; its input has no fixed order")
        values = np.frombuffer(b"".join(data for _, data in lists), "<i4")
        words = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), pa.array(values))
        placed = words.take(pa.array(at))
        ends = np.r_[0, np.cumsum(docs["n"].to_numpy())]
        ids = pa.ListArray.from_arrays(pa.array(placed.offsets.to_numpy()[ends], pa.int32()), placed.values)
        return pa.table([docs["doc_id"], ids] + ([texts_of(ids, tokens)] if decoded else []), schema=schema)

    fields = [("doc_id", pa.int64()), ("ids", pa.list_(pa.int32()))] + ([("decoded", pa.binary())] if decoded else [])
    schema = pa.schema(fields)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    # Both uses read the same shuffled files.
    dealt = rows.mapInArrow(cut, "key long, chunk long, data binary, places binary").repartition(buckets, "key")
    answers = dealt.mapInArrow(answer, "key long, bucket long, ids binary")
    waiting = dealt.select("key", "chunk", F.when(F.col("key") >= 0, F.col("data")).alias("data"), "places")
    return waiting.groupBy("key").cogroup(answers.groupBy("key")).applyInArrow(reassemble, "doc_id long, ids array<int>" + ", decoded binary" * decoded)


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """`doc_id`, `ids` and `decoded`: the bytes of all tokens of each row."""
    tokens = vocabulary(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (b.slice(at, DECODE_ROWS) for b in batches for at in range(0, len(b), DECODE_ROWS)):
            yield pa.record_batch([*b.columns, texts_of(b.column("ids"), tokens)], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def encode_and_decode(spark, data_dir: str) -> DataFrame:
    """Digests of the ids and of the decoded bytes of every document of `documents`."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    both = encode(table(spark, data_dir, "documents"), ranks, decoded=True)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

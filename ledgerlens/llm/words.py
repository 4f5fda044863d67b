"""Looks up every distinct word of a corpus once, and hands the results back by position.

Documents are cut into words in chunks. A chunk keeps its documents as
positions in its own list of distinct words, and only these lists are shuffled,
dealt into buckets by word: a word comes once from each chunk, however often it
stands there, so no word is hot. A bucket resolves each distinct word once and
answers every chunk in the order in which it asked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 6 << 20  # text of a chunk; a longer document has one for itself
PACKING = 6  # zstd level; smaller chunks repeat more words, closer packing makes up for that
SCHEMA = "chunk long, counted long, docs binary, places binary, lists array<binary>"


def pack(**columns: pa.Array) -> bytes:
    """Columns of equal length as one compressed buffer."""
    batch, sink = pa.record_batch(list(columns.values()), list(columns)), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=PACKING))) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


@dataclass
class Chunk:
    """Documents as word places: `docs` has `doc_id`, `flag` and `n`, the number of words of each."""

    docs: pa.Table
    places: np.ndarray
    bucket: np.ndarray
    number: int

    @classmethod
    def of(cls, row: dict) -> Chunk:
        places = unpack(row["places"])
        low, high = (places.column(c).to_numpy() for c in ("low", "high"))
        docs = unpack(row["docs"])
        n = int(pc.sum(docs["n"]).as_py() or 0)
        return cls(docs, (high[:n].astype(np.int32) << 16) | low[:n], low[n:], row["chunk"])

    def in_order(self, answers: list[tuple[int, pa.Array]]) -> pa.Array:
        """One value for each distinct word of the chunk, from the answers of the buckets."""
        values = pa.concat_arrays([a for _, a in sorted(answers, key=lambda x: x[0])])
        if len(values) != len(self.bucket):
            raise RuntimeError("a chunk was computed anew with other documents; its input has no fixed order")
        order = np.empty(len(values), np.int64)
        order[np.argsort(self.bucket, kind="stable")] = np.arange(len(values))
        return values.take(pa.array(order))


def chunks(docs: DataFrame, split: Callable[[bytes], list], buckets: int, flag: Column | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents in chunks (`SCHEMA`), with their distinct words in `buckets` lists.

    `split` cuts a UTF-8 text into words, given as text or bytes. A null text
    counts as empty. `flag` is a boolean that stays with each document; words
    of flagged documents are looked up but not counted.
    """

    class Places(dict):
        def __missing__(self, word: str | bytes) -> int:
            self[word] = place = len(self)
            return place

    def close(number: int, rows: list, places: list[np.ndarray], known: Places) -> pa.RecordBatch:
        names = [w.encode() if isinstance(w, str) else w for w in known]
        bucket = np.fromiter((crc32(w) % buckets for w in names), np.uint16, len(names))
        words = pa.array(names, pa.binary())
        all_places = np.concatenate(places)
        ids, flags, n = zip(*rows)
        counts = np.bincount(all_places[~np.repeat(np.array(flags, bool), n)], minlength=len(names))
        lists = [pack(word=words.take(pa.array(at)), n=pa.array(counts[at])) for b in range(buckets) for at in [np.flatnonzero(bucket == b)]]
        head = pack(doc_id=pa.array(ids, pa.int64()), flag=pa.array(flags, pa.bool_()), n=pa.array(n, pa.int64()))
        # Halves of 16 bits: the high ones are mostly zero and pack well.
        low, high = np.r_[(all_places & 0xFFFF).astype(np.uint16), bucket], np.r_[(all_places >> 16).astype(np.uint16), np.zeros(len(bucket), np.uint16)]
        chunk = (TaskContext.get().partitionId() << 32) + number
        return pa.record_batch([pa.array([chunk]), pa.array([int(counts.sum())]), pa.array([head], pa.binary()), pa.array([pack(low=pa.array(low), high=pa.array(high))], pa.binary()), pa.array([lists], pa.list_(pa.binary()))], ["chunk", "counted", "docs", "places", "lists"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size, rows, places, known = 0, 0, [], [], Places()
        for b in batches:
            for doc_id, text, flagged in zip(*b.columns):
                data = text.as_py() or b""
                if rows and size + len(data) > CHUNK_BYTES:
                    yield close(number, rows, places, known)
                    number, size, rows, places, known = number + 1, 0, [], [], Places()
                words = split(data)
                places.append(np.fromiter(map(known.__getitem__, words), np.int32, len(words)))
                rows.append((doc_id.as_py(), flagged.as_py(), len(words)))
                size += len(data)
        if rows:
            yield close(number, rows, places, known)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"), (F.lit(False) if flag is None else flag).alias("flag"))
    return rows.mapInArrow(run, SCHEMA)


def resolve(chunked: DataFrame, buckets: int, values: Callable[[pa.Array, np.ndarray], tuple[pa.Array, bytes | None]]) -> DataFrame:
    """`chunk`, `bucket`, `answer` and `summary`.

    `values` is called once per bucket, with its distinct words and how often
    each was counted in all chunks. It returns a value for each word, which
    goes back to the chunks, and what it has to say of the bucket as a whole,
    which stands in one of the bucket's rows.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for chunk, lists in zip(b.column("chunk").to_pylist(), b.column("lists")):
                yield pa.record_batch([pa.array([chunk] * len(lists)), pa.array(range(len(lists)), pa.int32()), lists.values], ["chunk", "bucket", "words"])

    def answer(rows: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()  # what the last bucket left; workers outlive their tasks
        lists = [unpack(w) for w in rows["words"].to_pylist()]
        asked = [w["word"].combine_chunks() for w in lists]
        coded = pa.chunked_array(asked, pa.binary()).combine_chunks().dictionary_encode()
        counts = np.bincount(coded.indices.to_numpy(), np.concatenate([w["n"].to_numpy() for w in lists]), len(coded.dictionary))
        (found, summary), at, out = values(coded.dictionary, counts.astype(np.int64)), 0, []
        for words in asked:
            out.append(pack(value=found.take(coded.indices.slice(at, len(words)))))
            at += len(words)
        return pa.table({"chunk": rows["chunk"], "bucket": rows["bucket"], "answer": pa.array(out, pa.binary()), "summary": pa.array([summary] + [None] * (len(out) - 1), pa.binary())})

    dealt = chunked.mapInArrow(deal, "chunk long, bucket int, words binary")
    return dealt.repartition(buckets, "bucket").groupBy("bucket").applyInArrow(answer, "chunk long, bucket int, answer binary, summary binary")


def answered(chunked: DataFrame, answers: DataFrame, finish: Callable[[Chunk, pa.Array], pa.Table], schema: str) -> DataFrame:
    """`finish` applied to every chunk and the values of its distinct words."""

    def run(chunk: pa.Table, found: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        own = Chunk.of(chunk.to_pylist()[0])
        values = [(b, unpack(a)["value"].combine_chunks()) for b, a in zip(found["bucket"].to_pylist(), found["answer"].to_pylist())]
        return finish(own, own.in_order(values))

    return chunked.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(run, schema)


def bucket_count(docs: DataFrame) -> int:
    """Buckets so that each gets the distinct words of about 4,000 documents."""
    return min(1 << 14, max(12, docs.count() // 4_000))

"""Benchmark passages in documents, also reworded ones.

Documents are read in overlapping windows. A window that holds most words of a
passage holds one of its rarest, so those lead to every passage that could be
there, however many are looked for. What they lead to is checked word by word:
the longest common subsequence must hold most of the passage, and the answer
must be present too. How alike passage and window are is given as their cosine
in a latent space of few dimensions, from a randomised singular value
decomposition whose products Spark computes over the benchmark's passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.store import saved, small_side, table
from ledgerlens.llm.tokens import hashed_words

FEATURES = 1 << 16  # hashed words of a vector
RANK = 128  # dimensions of the latent space
EXTRA = 16  # random directions beyond the rank, for accuracy
BLOCK, SPAN = 16, 4  # a window is SPAN blocks of BLOCK words; one starts at every block
MATCHED, ANSWERED = 0.7, 0.5  # least share of the passage's and of the answer's words, in order
LEAST_WORDS = 8  # a shorter passage says too little to be recognised
BLOCKS_AT_ONCE = 512
PASSAGES_AT_ONCE = 10_000  # benchmark passages that one pass over the documents looks for


def feature(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(8)).astype(np.int64) % FEATURES


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))


def inverse_frequencies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """IDF of every hashed word, counted over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(FEATURES + 1, np.int64)
        for ids, hashes, text in hashed_words(batches):
            pairs = np.sort((text * FEATURES + feature(hashes)).astype(np.int32))  # DOCS_AT_ONCE keeps them small
            found[:FEATURES] += np.bincount(pairs[np.r_[True, pairs[1:] != pairs[:-1]][: len(pairs)]] % FEATURES, minlength=FEATURES)
            found[FEATURES] += len(ids)
        at = np.flatnonzero(found)
        yield pa.record_batch([pa.array(at), pa.array(found[at])], ["feature", "n"])

    counts = _rows(docs, id_col, text_col).mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    n = np.zeros(FEATURES + 1)
    for r in counts.collect():  # a row for each feature at most
        n[r["feature"]] = r["n"]
    return np.log((2 + n[FEATURES]) / (1 + n[:FEATURES])).astype(np.float32)


def passages(benchmark: DataFrame, idf: np.ndarray, id_col: str = "item_id", text_col: str = "text", answer_col: str | None = None) -> DataFrame:
    """Benchmark items in passages of a window's length, with their word hashes and those of the answer.

    Without an answer column, the text after the last question mark counts as
    the answer, or else the last sentence. `rest` is how many words of the item
    follow the passage: as far as that, a document may have the answer.
    """
    answer = F.col(answer_col) if answer_col else F.regexp_extract(text_col, r"(?s)(?:.*[?]|.*[.!]\s|^)(\s*[^\s].*)$", 1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts, answers = (list(hashed_words([pa.record_batch([b.column(0), b.column(c)], ["id", "text"])])) for c in (1, 2))
            out = []
            for (ids, hashes, text), (_, known, of) in zip(texts, answers):
                for i, item in enumerate(ids.to_pylist()):
                    words, wanted = hashes[text == i], known[of == i]
                    for at in range(0, max(1, len(words) - BLOCK), BLOCK * SPAN):
                        last = at + 2 * BLOCK * SPAN > len(words)
                        part = words[at:] if last and len(words) - at <= BLOCK * (SPAN + 1) else words[at : at + BLOCK * SPAN]
                        out.append((item, part.view(np.int64).tolist(), wanted.view(np.int64).tolist(), len(words) - at - len(part)))
            ids, words, wanted, rest = zip(*out) if out else ((), (), (), ())
            longs = pa.list_(pa.int64())
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(words, longs), pa.array(wanted, longs), pa.array(rest, pa.int64())], ["item_id", "words", "answer", "rest"])

    rows = benchmark.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"), answer.cast("binary").alias("answer"))
    return rows.mapInArrow(cut, "item_id long, words array<long>, answer array<long>, rest long").where(F.size("words") >= LEAST_WORDS)


def _vectors(words: list, idf: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features and weights of each passage's TF-IDF vector, of length one."""
    for w in words:
        found, n = np.unique(feature(np.array(w, np.int64).view(np.uint64)), return_counts=True)
        weight = n * idf[found]
        yield found, weight / max(float(np.sqrt((weight**2).sum())), 1e-9)


def latent_space(parts: DataFrame, idf: np.ndarray) -> np.ndarray:
    """The leading right singular vectors (FEATURES x RANK) of the passages' TF-IDF matrix A.

    Randomised subspace iteration: Spark sums A'(A Q) over the passages, and
    only the thin matrix Q, with a row for each word in use, is made orthogonal here.
    """
    hashed = parts.select(F.explode("words").alias("word")).select((F.shiftrightunsigned("word", 8) % FEATURES).alias("feature"))
    used = np.unique([0, *(r["feature"] for r in hashed.distinct().collect())])  # FEATURES at most
    row = np.zeros(FEATURES, np.int32)
    row[used] = np.arange(len(used))
    basis = np.random.default_rng(3).standard_normal((len(used), RANK + EXTRA)).astype(np.float32)
    for _ in range(3):
        width = basis.shape[1]

        def product(batches: Iterator[pa.RecordBatch], basis: np.ndarray = basis) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(basis)
            for b in batches:
                for found, weight in _vectors(b.column(0).to_pylist(), idf):
                    total[row[found]] += weight[:, None] * (weight @ basis[row[found]])
            at = np.flatnonzero(total.any(axis=1))
            yield pa.record_batch([pa.array(at), pa.FixedSizeListArray.from_arrays(total[at].ravel(), width).cast(pa.list_(pa.float32()))], ["at", "row"])

        def add(rows: pa.Table) -> pa.Table:
            at, where = np.unique(rows["at"].to_numpy(), return_inverse=True)
            total = np.zeros((len(at), width), np.float32)
            np.add.at(total, where, rows["row"].combine_chunks().flatten().to_numpy().reshape(-1, width))
            return pa.table({"at": [at.tobytes()], "rows": [total.tobytes()]})

        sums = parts.select("words").mapInArrow(product, "at long, row array<float>")
        basis = np.zeros_like(basis)
        for r in sums.groupBy(F.pmod("at", F.lit(16)).alias("part")).applyInArrow(add, "at binary, rows binary").collect():
            basis[np.frombuffer(r["at"], np.int64)] = np.frombuffer(r["rows"], np.float32).reshape(-1, width)
        basis, sizes, _ = np.linalg.svd(basis, full_matrices=False)
    space = np.zeros((FEATURES, RANK), np.float32)
    space[used, : min(RANK, basis.shape[1])] = basis[:, :RANK] * (sizes[:RANK] > 1e-6 * max(sizes[0], 1e-9))
    return space


def common_share(words: np.ndarray, within: np.ndarray) -> float:
    """Length of the longest common subsequence as a share of `words`; no words count as found."""
    if not len(words):
        return 1.0
    at: dict[int, int] = {}
    for i, w in enumerate(words.tolist()):
        at[w] = at.get(w, 0) | 1 << i
    full = row = (1 << len(words)) - 1
    for w in within.tolist():  # bit i is cleared once the first i + 1 words give one more match
        match = row & at.get(w, 0)
        row = ((row + match) | (row - match)) & full
    return 1 - row.bit_count() / len(words)


def rarest(words: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """The passage's rarest words, one more than may be absent where MATCHED of it is found."""
    absent = len(words) - ceil(MATCHED * len(words) - 1e-6)
    return np.unique(words[np.argsort(-idf[feature(words)], kind="stable")[: absent + 1]])


def find(docs: DataFrame, parts: DataFrame, idf: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id`, `item_id`, `cosine`, `matched` and `answered` for each benchmark item found in a document."""
    space = latent_space(parts, idf)
    items = parts.collect()  # PASSAGES_AT_ONCE at most
    words = [np.array(r["words"], np.int64).view(np.uint64) for r in items]
    listed = [w.tolist() for w in words]
    answers = [np.array(r["answer"], np.int64).view(np.uint64) for r in items]
    asked = np.array([w @ space[f] for f, w in _vectors([r["words"] for r in items], idf)], np.float32).reshape(-1, RANK)
    ids, rest = [r["item_id"] for r in items], [r["rest"] for r in items]
    # Only words of the passages have a place in the latent space; row 0 is for all others.
    placed = np.flatnonzero(space.any(axis=1))
    scaled = np.r_[np.zeros((1, RANK), np.float32), space[placed] * idf[placed, None]]
    row = np.zeros(FEATURES, np.int32)
    row[placed] = np.arange(1, len(placed) + 1)
    # Rare words in order, and the passage of each.
    rare = [rarest(w, idf) for w in words]
    keys, owner = np.concatenate([np.empty(0, np.uint64), *rare]), np.repeat(np.arange(len(rare)), [len(r) for r in rare])
    order = np.argsort(keys, kind="stable")
    keys, owner = keys[order], owner[order]
    marked = np.zeros(FEATURES, bool)
    marked[feature(keys)] = True

    def likeness(window: np.ndarray, j: int) -> float:
        latent = scaled[row[feature(window)]].sum(axis=0)
        return float(latent @ asked[j] / max(1e-9, np.linalg.norm(latent) * np.linalg.norm(asked[j])))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, hashes, text in hashed_words(batches):
            best: dict[tuple[int, int], tuple[float, float, float]] = {}
            start = np.searchsorted(text, text)  # first word of the word's text
            block = np.flatnonzero((np.arange(len(text)) - start) % BLOCK == 0)
            ends, of = np.r_[block, len(text)], text[block]
            for at in range(0, len(block), BLOCKS_AT_ONCE):
                own = hashes[ends[at] : ends[min(len(block), at + BLOCKS_AT_ONCE)]]
                hit = np.flatnonzero(marked[feature(own)])
                low, high = (np.searchsorted(keys, own[hit], side) for side in ("left", "right"))
                n = high - low
                passage = owner[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
                within = np.repeat(np.searchsorted(ends, ends[at] + hit, "right") - 1, n)
                # Each window is read with a block before it and two after it.
                firsts = within[:, None] + 1 - np.arange(SPAN + 3)
                same = (firsts >= 0) & (of[np.clip(firsts, 0, len(of) - 1)] == of[within][:, None]) & (firsts < len(of))
                window_of = -1
                for pair in np.unique((firsts * len(ids) + passage[:, None])[same]).tolist():
                    first, j = divmod(pair, len(ids))
                    if first != window_of:
                        window_of, doc = first, of[first]
                        low, high = np.searchsorted(of, [doc, doc + 1])
                        begin, end = ends[max(low, first - 1)], ends[min(high, first + SPAN + 2)]
                        seen = hashes[begin:end]
                        present = set(seen.tolist())
                    # No order of words can give more matches than there are words present.
                    if sum(map(present.__contains__, listed[j])) < MATCHED * len(listed[j]) - 1e-6:
                        continue
                    matched = common_share(words[j], seen)
                    answered = common_share(answers[j], hashes[begin : min(ends[high], end + rest[j])]) if matched >= MATCHED else 0
                    if answered >= ANSWERED:
                        found = (matched, answered, likeness(hashes[ends[first] : ends[min(high, first + SPAN)]], j))
                        best[doc, j] = max(found, best.get((doc, j), found))
            rows = [(doc_ids[int(d)].as_py(), ids[j], c, m, a) for (d, j), (m, a, c) in best.items()]
            yield pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate([pa.int64()] * 2 + [pa.float64()] * 3)], ["doc_id", "item_id", "cosine", "matched", "answered"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(search, "doc_id long, item_id long, cosine double, matched double, answered double")


def leaks(docs: DataFrame, benchmark: DataFrame, answer_col: str | None = None, id_col: str = "doc_id") -> DataFrame:
    """Every benchmark item that a document holds, word for word or reworded.

    Null, empty and wordless texts hold nothing, and items of fewer than
    LEAST_WORDS words are not looked for. An item given twice is found twice;
    so is one in a repeated document. Empty tables give an empty result. Only
    ids and texts are read, so other columns can't clash.
    """
    idf = inverse_frequencies(docs)
    parts = saved(passages(benchmark, idf, answer_col=answer_col), "passages")
    rounds = max(1, -(-parts.count() // PASSAGES_AT_ONCE))
    found = None
    for k in range(rounds):
        some = parts if rounds == 1 else parts.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(rounds)) == k)
        part = find(docs, some, idf, id_col)
        found = part if found is None else found.unionByName(part)
    return found.groupBy("doc_id", "item_id").agg(*[F.max(c).alias(c) for c in ("cosine", "matched", "answered")])


def without_leaks(docs: DataFrame, found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents in which no benchmark item was found."""
    gone = saved(found.select(F.col("doc_id").alias(id_col)).distinct(), "leaking")
    return docs.join(small_side(gone), id_col, "left_anti")


def clean_rows(docs: DataFrame, benchmark: DataFrame, answer_col: str | None = None) -> DataFrame:
    """The rows of `docs` that hold no benchmark item; they have numbers of their own here, so ids may repeat or be null."""
    rows = saved(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    return without_leaks(rows, leaks(rows, benchmark, answer_col, "__row"), "__row").drop("__row")


def decontaminate(spark, data_dir: str) -> DataFrame:
    """Benchmark items found in `documents`."""
    return leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))

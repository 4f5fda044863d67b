"""Toxicity scores by FTRL-proximal logistic regression over hashed word n-grams.

A text is the set of its words, pairs of neighbours and pairs with one word
left out between them, each hashed to a coordinate. Every coordinate has a
learning rate of its own that falls with the gradients it has seen, and the L1
term keeps a weight at zero until its feature has pointed one way often enough.
What remains is small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.store import saved, small_side, table
from ledgerlens.llm.tokens import hashed_words

COORDINATES = 1 << 20  # the last one is the bias
ALPHA, BETA, L1 = 1.0, 1.0, 8.0
EPOCHS = 4
MOST_ROWS = 20_000  # labelled rows that the model is fitted on, about; of more, an even share by id


def features(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coordinate and text of every word, pair of neighbours and pair with a gap of one."""
    out, of = [hashes], [text]
    for gap, odd in ((1, 0xD6E8FEB86659FD93), (2, 0xA0761D6478BD642F)):
        same = text[gap:] == text[:-gap]
        out.append((hashes[:-gap] * np.uint64(odd) + hashes[gap:])[same] * np.uint64(0x9E3779B97F4A7C15))
        of.append(text[gap:][same])
    found = np.concatenate(out)
    return ((found ^ (found >> np.uint64(29))) % np.uint64(COORDINATES - 1)).astype(np.int64), np.concatenate(of)


def distinct(found: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each coordinate of a text once, in order of the texts."""
    pairs = np.sort(text * COORDINATES + found)
    pairs = pairs[np.r_[True, pairs[1:] != pairs[:-1]][: len(pairs)]]
    return pairs % COORDINATES, pairs // COORDINATES


def chance(logit: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(logit, -50, 50)))


def fit(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Weights from rows of distinct coordinates, taken in another order in every epoch."""
    z, n = np.zeros(COORDINATES), np.zeros(COORDINATES)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = z[at]
        return np.where(np.abs(pull) > L1, (np.sign(pull) * L1 - pull) * ALPHA / (BETA + np.sqrt(n[at])), 0)

    order = np.random.default_rng(7)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            at = rows[i]
            own = weights(at)
            error = chance(own.sum()) - labels[i]
            squares = n[at]
            z[at] += error - (np.sqrt(squares + error * error) - np.sqrt(squares)) / ALPHA * own
            n[at] = squares + error * error
    return weights(slice(None))


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", most_rows: int = MOST_ROWS) -> dict[int, float]:
    """The weights that are not zero, by coordinate, learned from labels of 0 and 1.

    `labels` has the ids of `docs`. Of more than `most_rows` labelled rows, an
    even share by id is used: one task fits them, so their number has to have
    a bound. Null ids and labels, and labels without a document, teach
    nothing; a label given twice counts twice.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    share = int(min(1, most_rows / max(1, known.count())) * 1_000_000)
    picked = saved(known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share), "labelled")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).join(small_side(picked), "id")

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, found = [], [], []
        for b in batches:
            ids += b.column("id").to_pylist()
            labels += b.column("label").to_pylist()
            for part, hashes, text in hashed_words(iter([b.select(["id", "text"])])):
                at, of = distinct(*features(hashes, text))
                found += [np.r_[x, COORDINATES - 1].astype(np.int32) for x in np.split(at, np.searchsorted(of, np.arange(1, len(part))))]
        if not ids:
            return
        order = np.argsort(np.array(ids), kind="stable")  # the same model however rows arrive
        weights = fit([found[i] for i in order], np.array(labels)[order])
        at = np.union1d(np.flatnonzero(weights), [COORDINATES - 1])
        yield pa.record_batch([pa.array(at), pa.array(weights[at])], ["coordinate", "weight"])

    weights = rows.select("id", "text", "label").repartition(1).mapInArrow(train, "coordinate long, weight double")
    return {r["coordinate"]: r["weight"] for r in weights.collect()}  # COORDINATES rows at most


def score(docs: DataFrame, weights: dict[int, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id` and `score` (0 to 1, higher: more likely toxic) of every row.

    Null, empty and wordless texts get the score of a text about which nothing
    is known. If nothing was learned, every score is 0. Only id and text are
    read, so other columns can't clash; repeated rows are scored each time.
    """
    at, values = np.array(list(weights), np.int64), np.array(list(weights.values()), np.float64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = np.zeros(COORDINATES)
        dense[at] = values
        for ids, hashes, text in hashed_words(batches):
            found, of = features(hashes, text)
            weighs = dense[found] != 0
            found, of = distinct(found[weighs], of[weighs])
            total = np.bincount(of, dense[found], len(ids)) + dense[-1]
            yield pa.record_batch([ids, pa.array(chance(total) if len(at) else np.zeros(len(ids)))], ["doc_id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double")


def held_out(id_col: Column) -> Column:
    """Whether a document belongs to the fifth from which no labels are learned."""
    return F.coalesce(F.crc32(id_col.cast("string")) % 5 == 0, F.lit(False))


def score_toxicity(spark, data_dir: str) -> DataFrame:
    """Toxicity of every document of `documents`, learned from the labels of four of five folds."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    scored = score(docs, learn(docs, labels.where(~held_out(F.col("doc_id")))))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

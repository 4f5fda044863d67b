"""Hard negatives for contrastive training, by threshold joins over vectors.

An anchor's positives are the rows of its label that score highest with it. For
each positive, the hard negatives are the best rows of other labels within a
window below the positive's score.

Rows are read in blocks. Dimensions are in order of their weight in the data,
and a row is indexed only up to where the norm of what is left can't reach the
threshold any more. Scores add up over the indexed dimensions; pairs that can't
reach the threshold with the norms that remain are dropped, the others are
finished exactly. Thresholds start high and are lowered until the windows are
full; from then on they follow the scores that must be beaten.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.store import saved
from ledgerlens.session import new_run_dir

ROWS_AT_ONCE, ANCHORS_AT_ONCE = 4_096, 1_024  # a block of scores
DIMENSIONS_AT_ONCE = 8  # lists of the index that are added up together
ANCHORS_A_PASS = 16_384  # anchors that one pass over the rows serves
LOWEST = np.iinfo(np.int64).min


def number_type(largest_norm: float) -> type:
    """The fastest type in which sums of products up to the squared norm are exact."""
    square = largest_norm**2
    if square >= 2**63:
        raise ValueError("scores of these vectors don't fit 64 bits")
    return np.float32 if square < 2**24 else np.float64 if square < 2**53 else np.int64


class Anchors:
    """Query vectors with the norms of what is left of them after each group of dimensions."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.left = norms_left(vectors)


def norms_left(vectors: np.ndarray) -> np.ndarray:
    """For each vector the norm from every DIMENSIONS_AT_ONCE-th dimension on, a trace too large rather than too small."""
    squares = np.add.reduceat(vectors.astype(np.float64) ** 2, np.arange(0, vectors.shape[1], DIMENSIONS_AT_ONCE), axis=1)
    left = np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]) * (1 + 1e-9)
    return np.c_[left, np.zeros(len(vectors))]


def join(anchors: Anchors, asked: np.ndarray, least: np.ndarray, rows: np.ndarray, rows_left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor (of `asked`), row and score of all pairs with a score of `least` or more, one threshold for each asked anchor."""
    vectors, left = anchors.vectors[asked], anchors.left[asked]
    # No row can reach a threshold with dimensions after which its norm times the anchor's is below it.
    needed = np.min(np.where(left[:, 0] > 0, least / np.maximum(left[:, 0], 1e-300), np.where(least > 0, np.inf, -np.inf)), initial=np.inf)
    groups = rows_left.shape[1] - 1
    indexed = groups - (rows_left[:, :groups] < needed).sum(axis=1)
    order = np.argsort(-indexed, kind="stable")
    of_group = np.searchsorted(-indexed[order], -np.arange(groups), "left")  # rows that index each group stand first
    partial = np.zeros((len(asked), len(rows)), vectors.dtype)
    for g in range(groups):
        span, n = slice(g * DIMENSIONS_AT_ONCE, (g + 1) * DIMENSIONS_AT_ONCE), of_group[g]
        if n:
            partial[:, :n] += vectors[:, span] @ rows[order[:n], span].T
    who, which = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for depth in np.unique(indexed[indexed > 0]):
        a, b = np.searchsorted(-indexed[order], [-depth, -depth + 1])
        reach = partial[:, a:b] + np.outer(left[:, depth], rows_left[order[a:b], depth])
        x, y = np.nonzero(reach >= least[:, None])
        who.append(x)
        which.append(y + a)
    x, y = np.concatenate(who), np.concatenate(which)
    score = partial[x, y].astype(np.int64)
    rest = indexed[order[y]] * DIMENSIONS_AT_ONCE
    for start in np.unique(rest[rest < rows.shape[1]]):
        at = np.flatnonzero(rest == start)
        for some in np.array_split(at, len(at) // 65_536 + 1):
            score[some] += np.einsum("ij,ij->i", vectors[x[some], start:], rows[order[y[some]], start:]).astype(np.int64)
    keep = score >= least[x]
    return asked[x[keep]], order[y[keep]], score[keep]


@dataclass
class Windows:
    """For every anchor, windows of scores (`low` to `high`, both included) that take the best `size` rows each."""

    low: np.ndarray
    high: np.ndarray
    size: int

    def __post_init__(self) -> None:
        self.score = np.full((*self.low.shape, self.size), LOWEST, np.int64)
        self.row = np.full_like(self.score, np.iinfo(np.int64).max)

    def full(self) -> np.ndarray:
        """Windows with `size` rows, and such that can't have any."""
        return (self.score[..., -1] > LOWEST) | (self.low > self.high)

    def wanted(self) -> np.ndarray:
        """For each anchor the least score that could still enter a window."""
        at = np.where(self.low > self.high, np.iinfo(np.int64).max, np.where(self.score[..., -1] > LOWEST, self.score[..., -1], self.low))
        return at.min(axis=1)

    def add(self, anchor: np.ndarray, row: np.ndarray, score: np.ndarray) -> None:
        for w in range(self.low.shape[1]):
            fits = (score >= np.maximum(self.low[anchor, w], self.score[anchor, w, -1])) & (score <= self.high[anchor, w])
            if not fits.any():
                continue
            touched = np.unique(anchor[fits])
            known = self.score[touched, w] > LOWEST
            a = np.r_[anchor[fits], np.repeat(touched, known.sum(axis=1))]
            s, r = np.r_[score[fits], self.score[touched, w][known]], np.r_[row[fits], self.row[touched, w][known]]
            order = np.lexsort((r, -s, a))
            a, s, r = a[order], s[order], r[order]
            place = np.arange(len(a)) - np.searchsorted(a, a)
            best = place < self.size
            self.score[a[best], w, place[best]], self.row[a[best], w, place[best]] = s[best], r[best]


def fill(windows: Windows, anchors: Anchors, labels: np.ndarray, ids: np.ndarray, same_label: bool, batches: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
    """Puts the best of all rows (ids, labels, vectors) into the windows."""
    started = False
    for row_ids, row_labels, rows in batches:
        left = norms_left(rows)
        for at in range(0, len(ids), ANCHORS_AT_ONCE):
            asked = np.arange(at, min(len(ids), at + ANCHORS_AT_ONCE))
            wanted = windows.wanted()[asked]
            # Before anything is known of the scores, half of the highest possible one is asked for.
            top = np.minimum(anchors.left[asked, 0] * left[:, 0].max(initial=0), windows.high[asked].max(axis=1).astype(np.float64))
            least = wanted if started else np.maximum(wanted, (top / 2).astype(np.int64))
            above = np.full(len(asked), np.iinfo(np.int64).max)  # scores from here on are in the windows already
            while len(asked):
                a, r, s = join(anchors, asked, least, rows, left)
                new = (s < above[np.searchsorted(asked, a)]) & ((row_labels[r] == labels[a]) == same_label) & (row_ids[r] != ids[a])
                windows.add(a[new], row_ids[r[new]], s[new])
                open_ = (least > wanted) & ~windows.full()[asked].all(axis=1)
                asked, wanted, above = asked[open_], wanted[open_], least[open_]
                least = wanted + (above - wanted) // 2
        started = True


def _blocks(batches: Iterator[pa.RecordBatch], order: np.ndarray, kind: type) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of ROWS_AT_ONCE rows at most; shorter vectors end in zeros."""
    for b in (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, len(b), ROWS_AT_ONCE)):
        yield b.column("id").to_numpy(), b.column("label").to_numpy(), dense(b.column("vector"), len(order))[:, order].astype(kind)


def dense(lists: pa.ListArray, width: int) -> np.ndarray:
    n = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < n[:, None]] = lists.flatten().to_numpy()
    return out


def percentage(score: np.ndarray, percent: int) -> np.ndarray:
    """Rounded down, without products that could leave 64 bits."""
    return score // 100 * percent + score % 100 * percent // 100


def prepared(rows: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """`id`, `label` and whole-numbered `vector` of the rows that take part."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    known = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    vector = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    return known.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), vector.alias("vector"))


def search(rows: DataFrame, tasks: int, anchors: tuple[np.ndarray, np.ndarray, np.ndarray], order: np.ndarray, kind: type, windows: tuple[np.ndarray, np.ndarray, int], same_label: bool) -> DataFrame:
    """`anchor` (its position), `window`, `row`, `score` and `rank` of the best rows of each window.

    Each task keeps the best of its rows; the number of tasks, and so of rows
    to merge for an anchor, doesn't grow with the data.
    """
    ids, labels, vectors = anchors

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Windows(*windows)
        fill(own, Anchors(vectors), labels, ids, same_label, _blocks(batches, order, kind))
        a, w, k = np.nonzero(own.score > LOWEST)
        yield pa.record_batch([pa.array(x) for x in (a, w, own.row[a, w, k], own.score[a, w, k])], ["anchor", "window", "row", "score"])

    found = rows.coalesce(tasks).mapInArrow(run, "anchor long, window long, row long, score long")
    best = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "row")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= windows[2])


def mine(
    rows: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Hard negatives: `anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score`, `negative_score`.

    Components are multiplied by `scale` and rounded down; scores are inner
    products of the results. For each of the `positives` best rows of an
    anchor's label come the best `negatives` rows of other labels that score
    between the two percentages `window` of the positive's score. Of equal
    scores the smaller id goes first. A positive with a negative score has no
    such window.

    Rows with a null id, label or vector, or with a null or non-finite
    component, take no part. Shorter vectors end in zeros. A row that is given
    twice counts twice, but none is compared with a row of its own id. Only
    the three named columns are read.
    """
    spark = rows.sparkSession
    low, high = window
    whole = saved(prepared(rows, id_col, vector_col, label_col, scale), "vectors")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    weights = whole.select(F.posexplode("vector").alias("d", "x")).groupBy("d").agg(F.sum(F.col("x").cast("double") ** 2).alias("w")).collect()  # a row for each dimension
    order = np.array([r["d"] for r in sorted(weights, key=lambda r: (-r["w"], r["d"]))] or [0])
    longest = whole.select(F.max(F.aggregate("vector", F.lit(0.0), lambda t, x: t + x.cast("double") * x)).alias("n")).first()["n"] or 0
    kind = number_type(longest**0.5)
    asked = saved(prepared(anchors, id_col, vector_col, label_col, scale), "anchors")
    tasks, passes = spark.sparkContext.defaultParallelism, -(-asked.count() // ANCHORS_A_PASS)
    out = new_run_dir(spark, "hard-negatives")
    for k in range(passes):
        part = asked.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == k).orderBy("id").toArrow().combine_chunks()  # ANCHORS_A_PASS, about
        own = part["id"].to_numpy(), part["label"].to_numpy(), dense(part["vector"].combine_chunks(), len(order))[:, order].astype(kind)
        n = len(own[0])
        found = search(whole, tasks, own, order, kind, (np.zeros((n, 1), np.int64), np.full((n, 1), 2**62), positives), True).toArrow()
        a, rank = found["anchor"].to_numpy(), found["rank"].to_numpy() - 1
        score, row = np.full((n, positives), -1, np.int64), np.zeros((n, positives), np.int64)
        score[a, rank], row[a, rank] = found["score"].to_numpy(), found["row"].to_numpy()
        # Smallest and largest whole scores within the percentages; no positive, no window.
        bounds = np.where(score < 0, 1, -percentage(-score, low)), np.where(score < 0, 0, percentage(score, high))
        best = search(whole, tasks, own, order, kind, (*bounds, negatives), False)
        names = spark.createDataFrame(pa.table({"anchor": a, "window": rank, "anchor_id": own[0][a], "positive_id": row[a, rank], "positive_score": score[a, rank]}))
        result = best.join(F.broadcast(names), ["anchor", "window"]).withColumnsRenamed({"row": "negative_id", "score": "negative_score"})
        result.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").write.parquet(f"{out}/pass={k}")
    return spark.read.schema(schema).parquet(*[f"{out}/pass={k}" for k in range(passes)]) if passes else spark.createDataFrame([], schema)

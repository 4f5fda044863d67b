"""Draws the documents that look most like a target, by importance resampling.

Word n-grams are hashed into buckets and counted in the corpus and in the
target. An array of the buckets' log ratios scores every document, and Gumbel
noise turns "the highest scores" into a draw without replacement. The scores
are put in order by regular sampling: every task sorts its own run, samples at
regular distances in all runs give the splitters, the segments between these
are exchanged and merged, and the counts of earlier segments make places
within a segment exact ranks.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.store import saved, table

BUCKETS = 10_000
SCALE = 1_000  # scores are whole thousandths
SEED = 2024
KNOWN = 1 << 20  # features whose buckets a task remembers
SEGMENT_ROWS = 1_000_000  # most rows of a segment, about
SAMPLES = 16  # for each segment
RUN = 1 << 33  # rows of a task have row numbers from a multiple of this on
# Small letters, digits and bytes beyond ASCII are words; capitals become small, all else separates.
LETTERS = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


class Buckets(dict):
    """The bucket of each feature, from the CRC-32 of its UTF-8 bytes."""

    def __missing__(self, feature: bytes) -> int:
        self[feature] = bucket = crc32(feature) % BUCKETS
        return bucket

    def of(self, text: bytes | None, longest: int) -> tuple[np.ndarray, int]:
        """Buckets of all runs of one to `longest` words, and the number of words."""
        words = (text or b"").translate(LETTERS).split()
        if len(self) > KNOWN:
            self.clear()
        runs = words + [b" ".join(words[i : i + n]) for n in range(2, longest + 1) for i in range(len(words) - n + 1)]
        return np.fromiter(map(self.__getitem__, runs), np.int64, len(runs)), len(words)


def bucket_counts(texts: DataFrame, text_col: str = "text", longest: int = 1) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, buckets = np.zeros(BUCKETS, np.int64), Buckets()
        for b in batches:
            for text in b.column(0):
                total += np.bincount(buckets.of(text.as_py(), longest)[0], minlength=BUCKETS)
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    rows = texts.select(F.col(text_col).cast("binary").alias("text")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for r in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # BUCKETS rows at most
        counts[r["bucket"]] = r["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a score: log of how much likelier the target has it."""
    s, t = corpus.astype(np.float64), target.astype(np.float64)
    return np.floor(SCALE * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text", longest: int = 1) -> DataFrame:
    """`doc_id`, `n_words`, `n_features` and `weight`, the sum of a text's gains."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = Buckets()
        for b in batches:
            found = [buckets.of(t.as_py(), longest) for t in b.column(1)]
            out = [[n for _, n in found], [len(x) for x, _ in found], [int(gains[x].sum()) for x, _ in found]]
            yield pa.record_batch([b.column(0), *(pa.array(c, pa.int64()) for c in out)], ["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def noise(id_col: Column, seed: int = SEED) -> Column:
    """Gumbel noise of each id, in the scores' unit."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-SCALE * F.log(-F.log((drawn + 0.5) / 2**32)))


def _sort_keys(key: np.ndarray, doc_id: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Keys whose byte order is: higher `key` first, then smaller ids and rows."""
    parts = np.stack([~key, doc_id, row], axis=1).view(np.uint64) ^ np.uint64(1 << 63)
    return np.ascontiguousarray(parts.astype(">u8")).view("S24").ravel()


def ranked(scored: DataFrame, key: Column, percent: int) -> DataFrame:
    """`scored` with `rank`: 1, 2, 3... for the highest `percent` % of the keys, else null.

    Rows with a null key are not ranked and don't count. Of equal keys the
    smaller `doc_id` goes first, a null id last. `scored` may not have columns
    called `key`, `row`, `segment` or `rank`.
    """
    spark = scored.sparkSession
    tie = F.coalesce("doc_id", F.lit(2**63 - 1))
    order = [F.desc_nulls_last("key"), tie, F.col("row")]
    runs = saved(scored.withColumn("key", key).sortWithinPartitions(*order[:2]).withColumn("row", F.monotonically_increasing_id()), "runs")
    keyed = runs.where("key is not null")
    n = keyed.count()
    drawn = n * percent // 100
    if not drawn:
        return runs.withColumn("rank", F.lit(None).cast("long")).drop("key", "row")
    # As many segments as tasks for the part that is drawn; what lies beyond it need not be exchanged.
    size = max(1, min(SEGMENT_ROWS, drawn // int(spark.conf.get("spark.sql.shuffle.partitions"))))
    step = max(1, size // SAMPLES)
    # Each run starts to sample at another row, so that runs shorter than a step have their share too.
    regular = F.pmod(F.col("row") % RUN + F.xxhash64(F.floor(F.col("row") / RUN)) % step, F.lit(step)) == 0
    samples = keyed.where(regular).select("key", tie.alias("doc_id"), "row").toArrow()  # SAMPLES for each segment
    splitters = np.sort(_sort_keys(*(samples[c].to_numpy() for c in samples.column_names)))[:: max(1, size // step)][1:]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = _sort_keys(*(b.column(c).to_numpy(zero_copy_only=False) for c in ("key", "tie", "row")))
            yield pa.record_batch([*b.columns, pa.array(np.searchsorted(splitters, at, "right"))], [*b.schema.names, "segment"])

    tied = keyed.withColumn("tie", tie)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tied.schema)
    segments = tied.mapInArrow(deal, f"{schema}, segment long").drop("tie")
    before, first = 0, []
    for r in segments.groupBy("segment").count().orderBy("segment").collect():  # a row for each segment
        first.append((r["segment"], before))
        before += r["count"]
    starts = spark.createDataFrame([s for s in first if s[1] < drawn], "segment long, before long")
    last = max(s for s, earlier in first if earlier < drawn)
    place = F.row_number().over(Window.partitionBy("segment").orderBy(*order)) + F.col("before")
    merged = segments.where(F.col("segment") <= last).join(F.broadcast(starts), "segment").withColumn("rank", place)
    rest = segments.where(F.col("segment") > last).unionByName(runs.where("key is null"), allowMissingColumns=True)
    out = merged.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")).cast("long")).unionByName(rest, allowMissingColumns=True)
    return out.select(*scored.columns, "rank")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1, seed: int = SEED, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id`, `n_words`, `n_features`, `weight`, `score` and `rank` of every row of `docs`.

    Of the documents with `least_words` words or more, `percent` % are drawn;
    the others have a null rank. A null text has no words. Repeated rows are
    ranked one after the other, null ids after others of the same score. An
    empty target or corpus gives a draw by length and noise alone. Only ids
    and texts are read, so other columns can't clash.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, longest), bucket_counts(target, text_col, longest))
    scored = weigh(docs, gains, id_col, text_col, longest).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
    return ranked(scored, F.when(F.col("n_words") >= least_words, F.col("score")), percent)


def resample_like_benchmark(spark, data_dir: str) -> DataFrame:
    """The tenth of `documents` that is drawn for its likeness to `benchmark`, and the scores of all."""
    return resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")).select("doc_id", "n_features", "weight", "score", "rank")

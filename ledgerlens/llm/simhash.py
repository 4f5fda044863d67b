"""Near-duplicate documents: 64-bit SimHash fingerprints, compared bit-sliced.

Fingerprints that differ in at most `radius` bits are linked. The bits are cut
into `radius + k` bands; two such fingerprints agree in at least `k` whole
bands, so it is enough to compare those that share the bits of some `k` bands.
Inside such a bucket the fingerprints lie as vertical bit planes, 64 of them in
a machine word. One fingerprint is compared with 64 others at a time: the
differing bits are added up in bitwise carry-save counters, and a word is
abandoned once all of its 64 distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import components
from ledgerlens.llm.store import saved, small_side, table

SEED = 42
BITS = 64
# Fingerprints that one bucket should hold on average; more get finer buckets.
BUCKET_TARGET = 1_000
# Larger buckets are cut into parts of this size, which are compared pair by pair.
PART_ROWS = 8_192
# Rows that one task call compares (many small buckets together).
GROUP_ROWS = 60_000
# (fingerprint, word) pairs whose counters are held at a time.
TILES = 1 << 18
SHINGLES_AT_ONCE = 1 << 18


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of one UTF-8 text as a signed 64-bit number; no words give zero."""
    words = (text or b"").lower().split()  # for bytes: ASCII letters and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    spans = list(zip(starts, ends[shingle_words - 1 :] or ends[-1:]))
    digest, set_bits = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, len(spans), SHINGLES_AT_ONCE):
        part = spans[at : at + SHINGLES_AT_ONCE]
        hashes = np.fromiter((digest(joined[s:e], SEED) for s, e in part), "<u8", len(part))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(spans), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id` and signed 64-bit `fingerprint` of every row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            values = [fingerprint(t.as_py(), shingle_words) for t in b.column(1)]
            yield pa.record_batch([b.column(0), pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def _within(planes: np.ndarray, query: np.ndarray, tile_query: np.ndarray, tile_word: np.ndarray, valid: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Tiles with a distance within `radius`, and the mask of their near lanes.

    A tile is one query fingerprint against one word of 64 lanes. `sums[i]`
    holds bit i of the 64 running distances; what is carried out of the last
    one marks a lane as too far for good.
    """
    live = np.arange(len(tile_query))
    near = valid[tile_word].copy()
    sums = [np.zeros(len(live), np.uint64) for _ in range((radius + 1).bit_length())]
    for bit in range(0, BITS, 2):
        words, asked = tile_word[live], query[tile_query[live]]
        x, y = (planes[b][words] ^ (np.uint64(0) - ((asked >> np.uint64(b)) & np.uint64(1))) for b in (bit, bit + 1))
        half = sums[0] ^ x
        carry = (sums[0] & x) | (half & y)
        sums[0] = half ^ y
        for i in range(1, len(sums)):
            sums[i], carry = sums[i] ^ carry, sums[i] & carry
        near &= ~carry
        if bit % 8 == 6:
            over, same = np.zeros_like(near), ~np.zeros_like(near)
            for i in reversed(range(len(sums))):
                if radius >> i & 1:
                    same &= sums[i]
                else:
                    over |= same & sums[i]
                    same &= ~sums[i]
            keep = (near & ~over) != 0
            if bit == BITS - 2:
                near &= ~over
            live, near, sums = live[keep], near[keep], [s[keep] for s in sums]
    return live, near


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Unites the groups of a[i] and b[i]; root[x] is the smallest member of x's group."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(ra, rb)[apart], np.minimum(ra, rb)[apart])
        while (up := root[root]).tobytes() != root.tobytes():
            root[:] = up


def near_links(bucket: np.ndarray, fps: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of a bucket that lie within `radius`.

    Returns index pairs (member, smallest member of its group), a spanning
    forest, so that a dense group of n gives n - 1 links and not all pairs.
    """
    order = np.argsort(bucket, kind="stable")
    first = np.flatnonzero(np.r_[True, np.diff(bucket[order]) != 0]) if len(order) else order
    size = np.diff(np.r_[first, len(order)])
    of = np.repeat(np.arange(len(first)), size)
    place = np.arange(len(order)) - first[of]
    words = -(-size // BITS)
    word0 = np.cumsum(words) - words
    lane = (word0[of] + place // BITS) * BITS + place % BITS
    member = np.full(int(words.sum()) * BITS, -1)
    member[lane] = order
    held = np.where(member >= 0, fps[member], np.uint64(0)) if len(order) else fps
    pack = lambda bits: np.packbits(bits.astype(np.uint8), bitorder="little").view("<u8")
    planes, valid = [pack((held >> np.uint64(b)) & np.uint64(1)) for b in range(BITS)], pack(member >= 0)
    own = lane // BITS
    todo = (word0 + words)[of] - own  # a fingerprint meets its own word and those after it
    root = np.arange(len(order))
    ends = np.cumsum(todo)
    at = 0
    while at < len(order):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + TILES, "right")))
        n = todo[at:to]
        query = np.repeat(np.arange(at, to), n)
        word = own[query] + np.arange(len(query)) - np.repeat(np.cumsum(n) - n, n)
        live, near = _within(planes, fps[order], query, word, valid, radius)
        for part in range(0, len(live), 1 << 15):
            bits = np.unpackbits(near[part : part + (1 << 15)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            tile, lane_of = np.nonzero(bits)
            tile = live[part + tile]
            _join(root, order[query[tile]], member[word[tile] * BITS + lane_of])
        at = to
    child = np.flatnonzero(root != np.arange(len(root)))
    return child, root[child]


def _bands(n: int, radius: int) -> list[int]:
    """Bit masks so that any two fingerprints within `radius` agree under one of them."""
    k = 1
    while n > BUCKET_TARGET << (BITS * k // (radius + k)) and comb(radius + k + 1, k + 1) <= 500:
        k += 1
    cut = [BITS * i // (radius + k) for i in range(radius + k + 1)]
    masks = [(1 << hi) - (1 << lo) for lo, hi in zip(cut, cut[1:])]
    return [sum(chosen) for chosen in combinations(masks, k)]


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, radius: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id`, `fingerprint` and `component_id` (the smallest id reachable) of every document.

    Texts without words (null, empty or blank) have fingerprint zero and link
    like any other. Rows that repeat an id are one document each time and
    give a row each; a row with a null id gets its group's smallest id. An
    empty table gives an empty result. Other columns are not read.
    """
    prints = saved(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("rep")), "distinct-fingerprints")
    masks = _bands(distinct.count(), radius)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = distinct.where("rep is not null").select(
        "rep", "fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("mask", "bits")
    ).select("rep", "fingerprint", F.xxhash64("mask", "bits").alias("bucket"))
    sizes = keyed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    parted = keyed.join(sizes, "bucket").withColumn("parts", F.ceil(F.col("n") / PART_ROWS)).withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts"))
    pairs = parted.select(
        "rep", "fingerprint", "bucket", "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other")
    ).select("rep", "fingerprint", F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("bucket"))
    groups = max(1, ceil(distinct.count() * len(masks) / GROUP_ROWS))

    def compare(rows: pa.Table) -> pa.Table:
        rep, fp, bucket = (rows.column(c).to_numpy() for c in ("rep", "fingerprint", "bucket"))
        a, b = near_links(bucket, fp.view(np.uint64), radius)
        return pa.table({"a": rep[a], "b": rep[b]})

    links = pairs.groupBy(F.pmod("bucket", F.lit(groups)).alias("group")).applyInArrow(compare, "a long, b long")
    found = components(links)
    classes = distinct.join(found, distinct.rep == found.node, "left").select("fingerprint", F.coalesce("component", "rep").alias("component_id"))
    return prints.join(classes, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents without those whose group has a smaller id; a null id stays."""
    gone = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(gone, id_col, "left_anti")


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Exactly one row, that with the smallest id, of every group of near copies.

    Rows are told apart by a number of their own, so ids may repeat or be null.
    """
    rows = saved(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    ids = rows.select(F.col("__row").alias("doc_id"), F.col(id_col).alias("id"))
    groups = saved(near_duplicate_groups(rows, id_col="__row", text_col=text_col).join(ids, "doc_id"), "groups")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "doc_id"))["doc_id"]
    kept = saved(groups.groupBy("component_id").agg(first.alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n"), "kept")
    copies = groups.join(small_side(kept), "component_id").select("doc_id", F.col("kept").alias("component_id"))
    return one_of_each_group(rows, copies, "__row").drop("__row")


def near_duplicates(spark, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document of `documents`, the fingerprint in hexadecimal."""
    groups = near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")

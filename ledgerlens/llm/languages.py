"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of one to three letters, in order. A
document's own list is compared with the profile of each language: the sum of
how far each n-gram is out of place decides, the least distance wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.store import table

PROFILE = 400  # n-grams of a language's profile
OWN = 300  # most frequent n-grams of a document that are compared
GAP = 1  # code that stands between words
CODES = 1 << 21
PIECE = 1 << 22  # characters that are counted at a time


def letter_codes() -> np.ndarray:
    """For every code point, the code of its lower-case letter, else GAP. Made once and sent to the tasks."""
    return np.fromiter((ord(chr(c).lower()[0]) if chr(c).isalpha() else GAP for c in range(0x110000)), np.int32, 0x110000)


def count_grams(text: str | None, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes (sorted) and counts of all n-grams within words, word edges included."""
    found: list[tuple[np.ndarray, np.ndarray]] = []
    text, tail = text or "", np.array([GAP])
    for at in range(0, len(text), PIECE):
        # The last two codes go on to the next piece, so that a word may lie in both.
        points = np.frombuffer(text[at : at + PIECE].encode("utf-32-le", "replace"), "<u4")
        codes = np.r_[tail, letters[points], [GAP] * (at + PIECE >= len(text))].astype(np.int64)
        codes = codes[np.r_[True, (codes[1:] != GAP) | (codes[:-1] != GAP)]]
        two = codes[:-1] * CODES + codes[1:]
        three = two[:-1] * CODES + codes[2:]
        fresh = codes[len(tail) :]
        grams = np.concatenate([fresh[fresh != GAP], two[len(tail) - 1 :], three[codes[1:-1] != GAP]])
        found.append(np.unique(grams, return_counts=True))
        tail = codes[-2:]
    if len(found) == 1:
        return found[0]
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    grams, where = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
    return grams, np.bincount(where, np.concatenate([n for _, n in found])).astype(np.int64)


def _ranked(grams: np.ndarray, counts: np.ndarray, most: int) -> np.ndarray:
    """The most frequent n-grams in order; of equal ones, the smaller code goes first."""
    if len(counts) > most:
        least = np.partition(counts, -most)[-most]
        at = counts >= least
        grams, counts = grams[at], counts[at]
    return grams[np.lexsort((grams, -counts))][:most]


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """The profile of every language from all labelled texts; null texts and labels teach nothing."""

    letters = letter_codes()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for b in batches:
            langs, texts = b.column(0).to_pylist(), b.column(1).to_pylist()
            for lang in set(langs):
                parts = [count_grams(t, letters) for l, t in zip(langs, texts) if l == lang]
                parts += [total[lang]] if lang in total else []
                grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
                total[lang] = grams, np.bincount(where, np.concatenate([n for _, n in parts]), len(grams)).astype(np.int64)
        for lang, (grams, counts) in total.items():
            yield pa.record_batch([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])

    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    counts = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PROFILE)
    profiles: dict[str, list] = {}
    for r in top.orderBy("lang", "rank").collect():  # PROFILE rows for each language
        profiles.setdefault(r["lang"], []).append(r["gram"])
    return {lang: np.array(grams, np.int64) for lang, grams in profiles.items()}


class Judge:
    """Compares texts with profiles; each known n-gram has its rank in every language."""

    def __init__(self, profiles: dict[str, np.ndarray]):
        self.letters = letter_codes()
        self.langs = sorted(profiles)
        self.grams = np.unique(np.concatenate([*profiles.values(), np.empty(0, np.int64)]))
        self.ranks = np.full((len(self.grams) + 1, len(self.langs)), PROFILE, np.int64)
        for i, lang in enumerate(self.langs):
            self.ranks[np.searchsorted(self.grams, profiles[lang]), i] = np.arange(len(profiles[lang]))

    def predict(self, text: str | None) -> tuple[str, float]:
        grams, counts = count_grams(text, self.letters)
        own = _ranked(grams, counts, OWN)
        if not self.langs or not (grams < CODES).any():  # single letters
            return "und", 0.0
        at = np.searchsorted(self.grams, own)
        known = at < len(self.grams)
        known[known] = self.grams[at[known]] == own[known]
        ranks = self.ranks[np.where(known, at, len(self.grams))]
        place = np.arange(len(own))[:, None]
        gaps = np.where(ranks < PROFILE, np.abs(ranks - place), PROFILE).sum(axis=0)
        best = int(np.argmin(gaps))
        return self.langs[best], 1 - float(gaps[best]) / (PROFILE * len(own))


def predict(docs: DataFrame, profiles: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id`, `lang_pred` and `score` (1: all n-grams in place, 0: none known) of every row.

    A null text or one without a letter is `und` with score 0, and so is any
    text if nothing was learned. Equal distances go to the first language by
    name. Only id and text are read, so other columns can't clash.
    """

    judge = Judge(profiles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [judge.predict(t.as_py()) for t in b.column(1)]
            yield pa.record_batch([b.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out(id_col: Column, folds: int) -> Column:
    """Whether a document belongs to the fold that nothing is learned from."""
    return F.coalesce(F.crc32(id_col.cast("string")) % folds == 2, F.lit(False))


def identify_languages(spark, data_dir: str) -> DataFrame:
    """Predicted language of every document of `documents`, learned from three of four folds."""
    docs = table(spark, data_dir, "documents")
    profiles = learn(docs.where(~held_out(F.col("doc_id"), 4)))
    return predict(docs, profiles).select("doc_id", held_out(F.col("doc_id"), 4).alias("held_out"), "lang_pred", "score")

"""Prepares a corpus for training: filters documents, cleans them and encodes what is left.

Each stage takes all documents that the one before it kept and is written as a
table before the next begins, so a lost executor costs part of one stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import benchmarks, bpe, quality, secrets, simhash
from ledgerlens.llm.store import saved, table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the current quality policy.

    The verdict goes through `explode_outer`, one row for one: a filter right on
    the ledger would be pushed below the measurements and repeat them for every rule.
    """
    measured = quality.ledger(docs, into="__quality")
    judged = measured.withColumn("__failed", F.explode_outer(F.array("__quality.failed")))
    return judged.where(quality.passes("v2", F.col("__failed"))).drop("__quality", "__failed")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of every group of near copies."""
    return simhash.without_near_copies(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return benchmarks.clean_rows(docs, table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked; `n_chars` follows the new text."""
    clean = secrets.redact(docs, secrets.scan(docs, secrets.train(secrets.made_findings(spark))))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, checked by decoding them again."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    both = bpe.encode(docs, ranks, decoded=True)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("text_sha256"))


STAGES = [
    ("quality rules", quality_rules),
    ("SimHash near-dedup", near_dedup),
    ("benchmark decontamination", decontaminate),
    ("secret scans", remove_secrets),
    ("byte-level BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the `documents` of a data folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

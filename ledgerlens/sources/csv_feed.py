"""Raw CSV export files to feed rows.

A file is read with every column as text (no inference, so a postal code
like 01234 keeps its zero). Its header line is normalised and mapped to the
canonical names, explicitly or through the alias dictionary; canonical
columns the file lacks are added as nulls, and the mapping report lists
unknown headers and missing required names. The result has the shape of the
`txn_feed` table, so every job can run on it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dictionaries import FEED_COLUMNS, HEADER_ALIASES


def normalize_header_text(header: str) -> str:
    """Trim, lower-case and turn each space, '-' and '.' into '_' (as the header mapping job does)."""
    return re.sub(r"[ .\-]", "_", header.strip().lower())


@dataclass
class HeaderReport:
    mapping: dict[str, str]
    unknown: list[str]
    missing_required: list[str]

    @property
    def ok(self) -> bool:
        return not self.missing_required


def map_file_headers(headers: list[str], use_aliases: bool = False) -> HeaderReport:
    """Map one file's headers to canonical names; the first matching header wins."""
    mapping: dict[str, str] = {}
    for h in headers:
        norm = normalize_header_text(h)
        if use_aliases:
            canon = next((c for c, aliases in HEADER_ALIASES.items() if norm in aliases), None)
        else:
            canon = norm if norm in FEED_COLUMNS else None
        if canon is not None and canon not in mapping.values():
            mapping[h] = canon
    unknown = [h for h in headers if h not in mapping]
    missing = sorted(set(FEED_COLUMNS) - set(mapping.values()))
    return HeaderReport(mapping, unknown, missing)


def read_csv_feed(spark: SparkSession, path: str, upload_id: int, tenant_id: int,
                  use_aliases: bool = False, multi_line: bool = False) -> tuple[DataFrame, HeaderReport]:
    """Feed rows of one CSV export (a file, or a folder of its parts) and the report of its header mapping.

    `line_no` numbers the data rows from 2 (the first line after the header)
    by file name and position: rows are counted per piece of a file, and each
    piece's offset is added, so no task numbers more than its own. Values keep
    their text; quotes inside quotes are doubled. Set `multi_line` if quoted
    text may hold line breaks: each file is then read by one task.
    """
    raw = spark.read.options(header=True, inferSchema=False, mode="PERMISSIVE", escape='"', multiLine=multi_line).csv(path)
    report = map_file_headers(raw.columns, use_aliases)
    by_canon = {canon: header for header, canon in report.mapping.items()}
    cols = [
        (F.col(f"`{by_canon[c]}`") if c in by_canon else F.lit(None)).cast("string").alias(c) for c in FEED_COLUMNS
    ]
    tagged = raw.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block")) \
        .withColumn("_id", F.monotonically_increasing_id())
    pieces = tagged.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first")).orderBy("_file", "_block").collect()
    offsets, start = [], 0
    for r in pieces:
        offsets.append((r["_file"], r["_block"], r["_first"], start))
        start += r["_n"]
    starts = spark.createDataFrame(offsets, "_file string, _block long, _first long, _start long")
    out = tagged.join(F.broadcast(starts), ["_file", "_block"]).select(
        F.lit(upload_id).cast("bigint").alias("upload_id"),
        (F.col("_start") + F.col("_id") - F.col("_first") + 2).cast("bigint").alias("line_no"),
        F.lit(tenant_id).cast("bigint").alias("tenant_id"), *cols,
    )
    return out, report

"""Header mapping: raw file headers to the canonical column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dictionaries import FEED_COLUMNS, HEADER_ALIASES
from ledgerlens.functions.text import trim_ws


def normalize_header(c: Column) -> Column:
    """Trim, lower-case and turn each space, '-' and '.' into '_'."""
    return F.regexp_replace(F.lower(trim_ws(c)), "[ .\\-]", "_")


def _with_missing(mapped: DataFrame) -> DataFrame:
    """Add per-upload `missing_required` and `upload_ok` to mapped header rows."""
    required = F.array(*[F.lit(c) for c in sorted(FEED_COLUMNS)])
    per_upload = mapped.groupBy("upload_id").agg(
        F.array_sort(F.array_except(required, F.collect_set("mapped_to"))).alias("missing_required")
    )
    return (
        mapped.join(per_upload, "upload_id")
        .withColumn("upload_ok", F.size("missing_required") == 0)
        .select("upload_id", "position", "header", "mapped_to", "missing_required", "upload_ok")
    )


def map_headers(headers: DataFrame) -> DataFrame:
    """Explicit mapping: a normalised header maps to itself if it is a canonical name.

    One row per header with `mapped_to` (null for unknown headers), the
    sorted required names no header maps to, and whether the upload passes.
    """
    norm = normalize_header(F.col("header"))
    mapped = headers.withColumn(
        "mapped_to", F.when(norm.isin(*FEED_COLUMNS), norm).cast("string")
    )
    return _with_missing(mapped)


def map_headers_alias(headers: DataFrame) -> DataFrame:
    """Alias mapping: each canonical name is taken by its first matching header.

    A normalised header matches a canonical name when it is one of its
    aliases; canonical names are tried in dictionary order, and within an
    upload the lowest position wins. Later matches get null.
    """
    alias_to_canon = {}
    for canon, aliases in HEADER_ALIASES.items():
        for a in aliases:
            alias_to_canon.setdefault(a, canon)
    lookup = F.create_map(*[F.lit(x) for kv in alias_to_canon.items() for x in kv])
    cand = headers.withColumn("_canon", F.try_element_at(lookup, normalize_header(F.col("header"))))
    first = Window.partitionBy("upload_id", "_canon").orderBy("position")
    mapped = cand.withColumn(
        "mapped_to",
        F.when(F.col("_canon").isNotNull() & (F.row_number().over(first) == 1), F.col("_canon")),
    ).drop("_canon")
    return _with_missing(mapped)


def upload_header_status(headers: DataFrame) -> DataFrame:
    """One row per upload: whether its headers carry every required name."""
    return map_headers(headers).groupBy("upload_id").agg(F.bool_and("upload_ok").alias("upload_ok"))


def missing_names(headers: DataFrame) -> DataFrame:
    """One row per upload: the required names that its headers lack, in the feed's column order."""
    lacking = map_headers(headers).groupBy("upload_id").agg(F.first("missing_required").alias("_lacking"))
    ordered = F.filter(F.array(*[F.lit(c) for c in FEED_COLUMNS]), lambda c: F.array_contains("_lacking", c))
    return lacking.select("upload_id", ordered.alias("missing"))

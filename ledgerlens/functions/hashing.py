"""Deterministic hashes used for row ownership and stand-in ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sha256_bucket(c: Column) -> Column:
    """First 8 hex digits of the lower-case SHA-256 of the UTF-8 text, as an unsigned number."""
    return F.conv(F.substring(F.sha2(c, 256), 1, 8), 16, 10).cast("bigint")


def _escape(c: Column) -> Column:
    # Escape the separator so that joined texts are unambiguous; null gets its own token.
    escaped = F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|"))
    return F.coalesce(escaped, F.lit("\\N"))


def row_fingerprint(cols: list[Column]) -> Column:
    """Text form of a 64-bit hash (the first 16 hex digits of SHA-256) of the values joined with '|'.

    Equal values give equal texts; the joined form escapes '|' and marks
    nulls, so different rows give different inputs to the hash.
    """
    joined = F.concat_ws("|", *[_escape(c) for c in cols])
    return F.concat(F.lit("H"), F.substring(F.sha2(joined, 256), 1, 16))

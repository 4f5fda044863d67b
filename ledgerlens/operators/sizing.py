"""Join helpers that decide broadcast versus shuffle from a measured size."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have to be broadcast (about 25 MB of
# narrow rows, which every executor of a large cluster can hold).
BROADCAST_MAX_ROWS = 500_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast `df` only when a count proves it has at most `max_rows` rows.

    The frame is persisted first so the count and the join share one
    computation. Beyond the bound the frame is returned as is and the join
    stays a shuffle join, which AQE may still re-plan.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def broadcast_if_bounded(df: DataFrame, bound_rows: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast `df` when a known bound on its row count is within `max_rows`.

    Used for frames with at most one row per row of a dimension table, whose
    count comes from file metadata without reading the data.
    """
    return F.broadcast(df) if bound_rows <= max_rows else df


def salted_key(key: Column, salt: Column) -> Column:
    """A join key that never matches for blank keys and spreads them evenly.

    Rows whose key is null or '' would otherwise hash to one shuffle
    partition; they get a unique, non-matching key built from `salt`.
    """
    return F.when(F.coalesce(key, F.lit("")) != "", key).otherwise(
        F.concat(F.lit("\u0000"), salt.cast("string"))
    )

"""Intermediate tables in the shared folder, and broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import new_run_dir

# Most rows (of a few narrow columns) that a lookup side may have to be broadcast.
BROADCAST_MAX_ROWS = 200_000


def saved(df: DataFrame, label: str) -> DataFrame:
    """`df` written as Parquet to the shared folder and read again.

    Cuts the lineage: later jobs read the files, which outlive any executor.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """A saved table, marked for broadcast only if its row count allows that."""
    return F.broadcast(df) if df.count() <= max_rows else df


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")

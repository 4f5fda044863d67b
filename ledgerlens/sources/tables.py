"""Readers for the input tables of a transaction-quality deployment.

Every table is one Parquet dataset under a data folder. Readers are lazy:
column pruning and filters reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens.functions.dictionaries import FEED_COLUMNS
from ledgerlens.session import SCAN_BYTES, scan_in_small_tasks

TABLES = [
    "tenants",
    "tenant_users",
    "uploads",
    "upload_headers",
    "txn_feed",
    "stored_txn_ids",
    "issue_log",
    "findings_log",
    "csv_files",
]

# The feed keeps every source value as text; types are decided by the job.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("tenant_id", T.LongType(), False),
    ]
    + [T.StructField(c, T.StringType(), True) for c in FEED_COLUMNS]
)


def table_path(data_dir: str, name: str) -> str:
    direct = os.path.join(data_dir, f"{name}.parquet")
    return direct


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed with the fixed all-text schema (no inference)."""
    scan_in_small_tasks(spark)
    return spread(spark.read.schema(FEED_SCHEMA).parquet(table_path(data_dir, "txn_feed")))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it comes in fewer files than cores.

    Typing and rule checks cost far more per row than reading, and a scan
    cannot split a file's single row group. A large input arrives in many
    files and is left as it is; a small one is redistributed round-robin, in
    more parts than cores if its few files are large.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) < target:
        size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        return df.repartition(max(target, -(-size // SCAN_BYTES)))
    return df


class Tables:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name == "txn_feed":
            return read_feed(self.spark, self.data_dir)
        if name in TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)

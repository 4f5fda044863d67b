"""Output tables of the load jobs: Parquet files under one root, named by a manifest.

A write puts its rows into a folder of its own (`version=...`) and then adds an
entry to the manifest, which makes them visible. Nothing that was written is
changed or deleted:

* appended rows stay visible for good (raw audit, run log);
* replacing names the keys it replaces, such as tenants or load runs. A key's
  rows are those of the latest version that names it, so a key whose new
  version has no rows, or fewer months, has none of its old ones left.

A write that fails before its entry leaves files that no reader sees, and
running it again is safe. The entry also keeps the columns and their types.
Later writes may bring new columns; rows written before read as null in them.
"""

from __future__ import annotations

import json
import os
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from ledgerlens.operators.sizing import checked_broadcast

MANIFEST_SCHEMA = "table_name string, key_column string, key bigint, version bigint, columns string"


class Warehouse:
    """Tables under `root`. One job at a time may write to a root; any number may read."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _entries(self, name: str) -> DataFrame:
        p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path("manifest"))
        if not p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.path("manifest")).filter(F.col("table_name") == name)

    def exists(self, name: str) -> bool:
        return not self._entries(name).isEmpty()

    # ------------------------------------------------------------ writers

    def _write(self, name: str, rows: DataFrame, partition_by: tuple[str, ...], key: str | None, keys: DataFrame) -> None:
        version = time.time_ns() // 1_000
        rows.withColumn("version", F.lit(version)).write.mode("append").partitionBy("version", *partition_by).parquet(self.path(name))
        entry = keys.select(
            F.lit(name).alias("table_name"), F.lit(key).cast("string").alias("key_column"), F.col("key").cast("bigint").alias("key"),
            F.lit(version).alias("version"), F.lit(rows.schema.json()).alias("columns"),
        )
        entry.coalesce(1).write.mode("append").parquet(self.path("manifest"))

    def append(self, name: str, rows: DataFrame, *partition_by: str) -> None:
        """Add rows for good."""
        self._write(name, rows, partition_by, None, self.spark.range(1).select(F.lit(None).alias("key")))

    def replace(self, name: str, rows: DataFrame, key: str, keys: DataFrame, *partition_by: str) -> None:
        """Replace all rows of `keys` (a frame with the column `key`) by `rows`, which hold no other keys."""
        self._write(name, rows, partition_by, key, keys.select(F.col(key).alias("key")).distinct())

    # ------------------------------------------------------------ readers

    def schema(self, name: str) -> StructType:
        """Columns of all versions, the earliest first."""
        seen = self._entries(name).groupBy("columns").agg(F.min("version").alias("v")).orderBy("v").collect()  # a row for each set of columns
        if not seen:
            raise ValueError(f"table {name!r} was never written")
        out = StructType()
        for field in (f for r in seen for f in StructType.fromJson(json.loads(r["columns"]))):
            if field.name not in out.names:
                out.add(field.name, field.dataType)
            elif out[field.name].dataType.simpleString() != field.dataType.simpleString():  # whether arrays may hold nulls doesn't matter
                raise ValueError(f"column {field.name!r} of {name!r} was written with different types")
        return out

    def read(self, name: str) -> DataFrame:
        """The current rows of a table."""
        schema = self.schema(name)
        rows = self.spark.read.schema(StructType([*schema]).add("version", LongType())).parquet(self.path(name))
        entries = self._entries(name)
        key = entries.select("key_column").first()["key_column"]
        if key is None:
            live, on = entries.select("version").distinct(), ["version"]
        else:
            live, on = entries.groupBy(F.col("key").alias(key)).agg(F.max("version").alias("version")), [key, "version"]
        return rows.join(checked_broadcast(live), on, "left_semi").select(*schema.names)

    # ------------------------------------------------------------ facts

    def write_facts(self, name: str, facts: DataFrame, tenants: DataFrame) -> None:
        """Replace the tenants' rows of one fact table.

        Files are laid out by tenant and month, and sorted so that date
        filters can skip row groups.
        """
        month = F.date_format(F.coalesce("event_ts", "ingestion_ts"), "yyyy-MM")
        layout = ["tenant_id", "event_month"]
        # REBALANCE groups rows by output folder but lets AQE split a hot tenant's month across several writers.
        laid = facts.withColumn("event_month", month).hint("rebalance", *layout)
        self.replace(name, laid.sortWithinPartitions(*layout, "order_date", "transaction_id"), "tenant_id", tenants, *layout)

    def replace_facts(self, facts: DataFrame, tenants: DataFrame) -> None:
        """Replace the tenants' all, clean and issue facts; `facts` have `issues`, `severity` and `is_issue`."""
        self.write_facts("facts_all", facts, tenants)
        stored = self.read("facts_all").join(checked_broadcast(tenants.select("tenant_id").distinct()), "tenant_id", "left_semi")
        self.write_facts("facts_clean", stored.filter("not is_issue").drop("issues", "severity", "is_issue"), tenants)
        self.write_facts("facts_issue", stored.filter("is_issue").drop("is_issue"), tenants)

    # ------------------------------------------------------------ run log

    def log_runs(self, runs: DataFrame, entry: int) -> None:
        """Append an entry for each run: 1 when it starts (status 'running'), 2 when it ends.

        `runs` has run_id, tenant_id, received_at, status, rows and error.
        """
        self.append("run_log", runs.select(
            F.col("run_id").cast("bigint"), F.lit(entry).alias("entry"), F.col("tenant_id").cast("bigint"),
            F.col("received_at").cast("timestamp_ntz"), F.col("status").cast("string"), F.col("rows").cast("bigint"),
            F.current_timestamp().cast("timestamp_ntz").alias("logged_at"), F.col("error").cast("string"),
        ))

    def run_status(self) -> DataFrame:
        """The latest run-log entry of every run."""
        latest = Window.partitionBy("run_id").orderBy(F.desc("logged_at"), F.desc("entry"))
        return self.read("run_log").withColumn("_r", F.row_number().over(latest)).filter("_r = 1").drop("_r")

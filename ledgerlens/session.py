"""Spark session settings and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerlens", **conf: str) -> SparkSession:
    """A session with the settings the jobs rely on (AQE, UTC, dynamic overwrite)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def compile_large_rows(spark: SparkSession) -> None:
    """Have Spark cut the generated code of wide projections into methods that the JVM compiles.

    The JVM only interprets methods of more than 8,000 bytes, which typing and
    rules reach when they are generated as one. Spark's own limit is higher.
    """
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")


SCAN_BYTES = 32 << 20


def scan_in_small_tasks(spark: SparkSession) -> None:
    """Have a task read at most SCAN_BYTES of files, unless the session asks for less.

    Feed rows take about ten times their stored size in memory. What a task
    sorts or counts then stays small, however large the feed is.
    """
    setting = "spark.sql.files.maxPartitionBytes"
    if spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(setting)) > SCAN_BYTES:
        spark.conf.set(setting, str(SCAN_BYTES))


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from `spark.checkpoint.dir` (or the context's checkpoint folder).
    Only when neither is set and Spark runs in local mode does the job make
    its own folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        d = tempfile.mkdtemp(prefix="ledgerlens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared working folder for one job run."""
    return os.path.join(work_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")

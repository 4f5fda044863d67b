"""Typed and judged facts, stored once and read by every dashboard and explorer job."""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans.context import LoadContext
from ledgerlens.session import work_dir
from ledgerlens.sources.tables import table_path
from ledgerlens.sources.warehouse import Warehouse

SOURCES = ["txn_feed", "uploads", "upload_headers", "tenant_users", "stored_txn_ids"]


def fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Changes whenever a file of the input tables is added, removed or written anew."""
    files = [
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(data_dir, name)).select("path", "length", "modificationTime")
        for name in SOURCES
    ]
    every = reduce(DataFrame.unionByName, files)  # only names, sizes and times are read
    seen = every.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("h"), F.count(F.lit(1)).alias("n")).first()
    return f"{(seen['h'] or 0) & 0xFFFFFFFFFFFFFFFF:016x}-{seen['n']}"


class StoredContext(LoadContext):
    """A `LoadContext` whose facts come from storage.

    The first job over a data folder types and judges the feed and stores the
    result in the session's shared folder. Each file is sorted by tenant and
    date, so that filters on them skip most of its pages; rows aren't shuffled
    for it. Later jobs read only the columns they need. Changed input files
    lead to a new copy.
    """

    @cached_property
    def facts(self) -> DataFrame:
        wh = Warehouse(self.spark, f"{work_dir(self.spark)}/facts-{fingerprint(self.spark, self.data_dir)}-{self.run_ts:%Y%m%d%H%M%S}")
        if not wh.exists("facts"):
            wh.append("facts", super().facts.sortWithinPartitions("tenant_id", "is_issue", "order_date"))
        return wh.read("facts")

    @property
    def typed(self) -> DataFrame:
        return self.facts.drop("issues", "severity", "is_issue")

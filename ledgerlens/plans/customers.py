"""Jobs about customers, over the stored clean facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import customers as C
from ledgerlens.operators.sizing import checked_broadcast
from ledgerlens.plans.stored import StoredContext


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's latest known contact data, first and last order, orders and revenue."""
    ctx = StoredContext(spark, data_dir)
    return C.profiles(ctx.clean.join(checked_broadcast(ctx.tables.uploads.select("upload_id", "received_at")), "upload_id", "left"))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-order month order again in later months, with their revenue."""
    return C.retention(StoredContext(spark, data_dir).clean)

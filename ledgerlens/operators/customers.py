"""What is known of each customer, and how many come back, from clean facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CUSTOMER = ["tenant_id", "customer_id"]
CONTACT_COLUMNS = ["customer_name", "email", "phone", "country", "city", "postal_code", "tier"]


def identified(facts: DataFrame) -> DataFrame:
    """Rows that name their customer."""
    return facts.filter("customer_id != ''")


def profiles(facts: DataFrame) -> DataFrame:
    """One row per customer: each contact column's latest known value, and totals.

    `facts` have `received_at`, the time their upload arrived. One aggregation
    keeps a single candidate per column and task, so a customer with very many
    orders is as cheap as any other.
    """
    age = F.struct("order_date", "received_at", "upload_id", "line_no")  # a null date counts as oldest
    latest = [F.max_by(c, F.when(F.col(c) != "", age)).alias(c) for c in CONTACT_COLUMNS]
    return identified(facts).groupBy(*CUSTOMER).agg(
        *latest, F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"),
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"),
    )


def retention(facts: DataFrame) -> DataFrame:
    """Per tenant and month of first order: who orders again how many months later.

    Orders are reduced to one row per customer and month before anything is
    compared, so the window over a customer holds its months, not its orders.
    """
    month = F.trunc("order_date", "month").alias("month")
    active = identified(facts).filter("order_date is not null").groupBy(*CUSTOMER, month).agg(F.sum("amount").alias("revenue"))
    dated = active.withColumn("cohort", F.min("month").over(Window.partitionBy(*CUSTOMER)))
    later = F.months_between("month", "cohort").cast("int").alias("months_later")
    cells = dated.groupBy("tenant_id", "cohort", later).agg(
        F.count(F.lit(1)).alias("active"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")
    )
    size = F.max(F.when(F.col("months_later") == 0, F.col("active"))).over(Window.partitionBy("tenant_id", "cohort"))
    return cells.withColumn("cohort_size", size).select(
        "tenant_id", "cohort", "months_later", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention"), "revenue"
    )

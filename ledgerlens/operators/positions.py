"""Positional cuts ("the first n rows of each file") without a per-file sort.

A file may hold a large share of all rows, so sorting each file in one
task is not an option. Instead rows are counted per (file, line bucket);
a running count over the few buckets of a file finds the bucket that holds
position n, and only that bucket's distinct lines are ordered. The result
is one cut per file, broadcast and applied as a filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.sizing import checked_broadcast

LINE_BUCKET = 65_536


def first_n_cut(rows: DataFrame, n: int, group: str = "upload_id", order: str = "line_no") -> DataFrame:
    """Per group: rows with `order` < cut_line are kept, `cut_keep` copies of cut_line.

    Groups with at most n rows get a null cut (keep everything).
    """
    lines = rows.groupBy(group, order).agg(F.count(F.lit(1)).alias("_c"))
    buckets = lines.groupBy(group, F.floor(F.col(order) / LINE_BUCKET).alias("_b")).agg(F.sum("_c").alias("_bc"))
    wb = Window.partitionBy(group).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = buckets.withColumn("_hi", F.sum("_bc").over(wb)).withColumn("_lo", F.col("_hi") - F.col("_bc"))
    crossing = cum.filter((F.col("_lo") < n) & (F.col("_hi") >= n)).select(group, "_b", "_lo")
    in_bucket = lines.withColumn("_b", F.floor(F.col(order) / LINE_BUCKET)).join(crossing, [group, "_b"])
    wl = Window.partitionBy(group).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = in_bucket.withColumn("_upto", F.col("_lo") + F.sum("_c").over(wl))
    at_cut = run.filter((F.col("_upto") >= n) & (F.col("_upto") - F.col("_c") < n))
    return at_cut.select(
        group, F.col(order).alias("cut_line"), (F.lit(n) - (F.col("_upto") - F.col("_c"))).alias("cut_keep")
    )


def first_n(rows: DataFrame, n: int, group: str = "upload_id", order: str = "line_no") -> DataFrame:
    """The first n rows of each group in `order`; copies of one line count one by one."""
    cut = checked_broadcast(first_n_cut(rows, n, group, order))
    tagged = rows.join(cut, group, "left")
    before = tagged.filter(F.col("cut_line").isNull() | (F.col(order) < F.col("cut_line")))
    at = tagged.filter(F.col(order) == F.col("cut_line"))
    copies = Window.partitionBy(group, order).orderBy(F.lit(1))
    at_kept = at.withColumn("_k", F.row_number().over(copies)).filter(F.col("_k") <= F.col("cut_keep")).drop("_k")
    return before.unionByName(at_kept).drop("cut_line", "cut_keep")

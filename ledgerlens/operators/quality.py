"""Dataset-level quality checks of a load run and the report built from them.

Per-column counters are computed in one aggregation per run and then
unpivoted, so adding a column never adds a pass over the data. Exact
quartiles come from a value histogram (one row per distinct value) rather
than a sort of all rows, and the approximate variant uses
`percentile_approx`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.sizing import checked_broadcast
from pyspark.sql import types as T

from ledgerlens.functions import dictionaries as D
from ledgerlens.functions.parsing import parse_decimal
from ledgerlens.functions.text import trim_ws
from ledgerlens.operators.analytics import top_k

OUTLIER_COLUMNS = ["quantity", "price", "amount"]
STRICT_COLUMNS = ["tenant_id", "owner_user_id", "transaction_id"]
CRITICAL_COLUMNS = ["order_date", "total_amount", "amount", "event_ts"]


def _stack(names: Sequence[str], values: dict[str, list[Column]], labels: list[str]) -> Column:
    """An array of structs, one per name, for exploding wide counters into rows."""
    return F.explode(
        F.array(*[F.struct(F.lit(n).alias("column_name"), *[v.alias(l) for v, l in zip(values[n], labels)])
                  for n in names])
    )


def missing_counts(facts: DataFrame, keys: Sequence[str] = ("upload_id",), exclude=("upload_id", "line_no")) -> DataFrame:
    """Per key and column: rows, missing (null or ''), blank ('' for text) and the ratio."""
    keys = list(keys)
    cols = [f for f in facts.schema.fields if f.name not in exclude]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in cols:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n__{f.name}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(F.col(f.name) == "").alias(f"b__{f.name}"))
    wide = facts.groupBy(*keys).agg(*aggs)
    vals = {
        f.name: [
            F.col(f"n__{f.name}") + (F.col(f"b__{f.name}") if isinstance(f.dataType, T.StringType) else F.lit(0)),
            F.col(f"b__{f.name}") if isinstance(f.dataType, T.StringType) else F.lit(0).cast("bigint"),
        ]
        for f in cols
    }
    long = wide.select(*keys, "rows", _stack([f.name for f in cols], vals, ["missing", "blank"]).alias("_c"))
    return long.select(
        *keys, "_c.column_name", "rows", F.col("_c.missing").cast("bigint").alias("missing"),
        F.col("_c.blank").cast("bigint").alias("blank"),
        F.round(F.col("_c.missing") / F.col("rows"), 6).alias("ratio"),
    )


def parse_failures(rows_with_facts: DataFrame, keys: Sequence[str] = ("upload_id",)) -> DataFrame:
    """Per key and parsed column: raw text non-blank but typed value (after fills) null.

    Expects raw columns as `raw_<name>` next to the typed columns.
    """
    keys = list(keys)
    aggs = [F.count(F.lit(1)).alias("rows")]
    parsed = ["quantity", "unit_price", "discount_percent", "tax_rate", "loyalty_points", "rating",
              "total_amount", "order_date", "is_returning_customer"]
    for c in parsed:
        raw_present = F.coalesce(trim_ws(F.col(f"raw_{c}")), F.lit("")) != ""
        aggs.append(F.count_if(raw_present & F.col(c).isNull()).alias(f"f__{c}"))
    wide = rows_with_facts.groupBy(*keys).agg(*aggs)
    long = wide.select(*keys, "rows", _stack(parsed, {c: [F.col(f"f__{c}")] for c in parsed}, ["failures"]).alias("_c"))
    return long.select(
        *keys, "_c.column_name", F.col("_c.failures").cast("bigint").alias("failures"),
        F.round(F.col("_c.failures") / F.col("rows"), 6).alias("ratio"),
    )


def duplicate_summary(raw_rows: DataFrame, keys: Sequence[str] = ("upload_id",), examples: int = 5) -> DataFrame:
    """rows - distinct raw ids (all nulls one value) and the smallest repeated ids."""
    keys = list(keys)
    totals = raw_rows.groupBy(*keys).agg(
        (F.count(F.lit(1)) - F.count_distinct("transaction_id")
         - F.max(F.col("transaction_id").isNull().cast("int"))).alias("duplicates")
    )
    repeated = (
        raw_rows.filter(F.col("transaction_id").isNotNull())
        .groupBy(*keys, "transaction_id").agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
    )
    ex = (
        top_k(repeated, keys, [F.asc("transaction_id")], examples, "_r")
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_list("transaction_id")).alias("examples"))
    )
    return totals.join(ex, keys, "left").select(
        *keys, F.col("duplicates").cast("bigint"),
        F.coalesce("examples", F.array().cast("array<string>")).alias("examples"),
    )


def category_inconsistency(raw_rows: DataFrame, keys: Sequence[str] = ("upload_id",), examples: int = 5) -> DataFrame:
    keys = list(keys)
    t = trim_ws(F.col("category"))
    tagged = raw_rows.select(*keys, t.alias("_v")).filter(F.col("_v") != F.lower("_v"))
    counts = raw_rows.select(*keys).distinct().join(
        tagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("count")), keys, "left"
    )
    ex = (
        top_k(tagged.distinct(), keys, [F.asc("_v")], examples, "_r")
        .groupBy(*keys).agg(F.array_sort(F.collect_list("_v")).alias("examples"))
    )
    return counts.join(ex, keys, "left").select(
        *keys, F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("examples", F.array().cast("array<string>")).alias("examples"),
    )


def _long_values(facts: DataFrame, keys: list[str], columns: Sequence[str]) -> DataFrame:
    vals = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
                               for c in columns]))
    return facts.select(*keys, vals.alias("_c")).select(*keys, "_c.column_name", "_c.v").filter(F.col("v").isNotNull())


def _bounds(q1: Column, q3: Column) -> list[Column]:
    iqr = q3 - q1
    return [q1.alias("q1"), q3.alias("q3"), (q1 - 1.5 * iqr).alias("lower"), (q3 + 1.5 * iqr).alias("upper")]


def _exact_quartiles(vals: DataFrame, grp: list[str]) -> tuple[DataFrame, DataFrame]:
    """Histogram (grp, v, c) and exact quartiles v[floor(p*n)] per group from long values.

    A group can hold about as many distinct values as rows (amounts), so its
    values are never ordered in one task: the histogram is range-partitioned
    by (group, value), each range is ordered on its own, and a range's offset
    within its group comes from the small table of per-range counts.
    """
    hist = vals.groupBy(*grp, "v").agg(F.count(F.lit(1)).alias("c"))
    ranged = (
        hist.repartitionByRange(*grp, "v").withColumn("_part", F.spark_partition_id())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    sums = ranged.groupBy(*grp, "_part").agg(F.sum("c").alias("_pc"))
    before = Window.partitionBy(*grp).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        *grp, "_part", F.coalesce(F.sum("_pc").over(before), F.lit(0)).alias("_off"),
        F.sum("_pc").over(Window.partitionBy(*grp)).alias("n"),
    )
    within = Window.partitionBy(*grp, "_part").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = (
        ranged.join(offsets, [*grp, "_part"])
        .withColumn("_hi", F.col("_off") + F.sum("c").over(within))
        .withColumn("_lo", F.col("_hi") - F.col("c"))
    )
    pos1, pos3 = F.floor(F.col("n") * 0.25), F.floor(F.col("n") * 0.75)
    q = cum.groupBy(*grp, "n").agg(
        F.max(F.when((F.col("_lo") <= pos1) & (pos1 < F.col("_hi")), F.col("v"))).alias("q1"),
        F.max(F.when((F.col("_lo") <= pos3) & (pos3 < F.col("_hi")), F.col("v"))).alias("q3"),
    )
    return ranged.drop("_part"), q


def iqr_outliers(facts: DataFrame, keys: Sequence[str] = ("tenant_id",), columns: Sequence[str] = OUTLIER_COLUMNS) -> DataFrame:
    """Exact quartiles v[floor(p*n)] of the non-null values and the values outside 1.5 IQR.

    Works on a histogram (key, column, value, count): the running count over
    distinct values locates the quartile positions, so only distinct values
    are ever ordered.
    """
    keys = list(keys)
    grp = keys + ["column_name"]
    hist, q = _exact_quartiles(_long_values(facts, keys, columns), grp)
    b = q.select(*grp, "n", *_bounds(F.col("q1"), F.col("q3")))
    out = hist.join(b, grp).groupBy(*grp, "n", "q1", "q3", "lower", "upper").agg(
        F.sum(F.when((F.col("v") < F.col("lower")) | (F.col("v") > F.col("upper")), F.col("c")).otherwise(0)).alias("outliers")
    )
    return out.select(*grp, "n", "q1", "q3", "lower", "upper", F.col("outliers").cast("bigint"))


def iqr_outliers_approx(facts: DataFrame, keys: Sequence[str] = ("tenant_id",), columns: Sequence[str] = OUTLIER_COLUMNS,
                        accuracy: int = 10_000) -> DataFrame:
    """Quartiles from `percentile_approx` (rank error about n/accuracy); outliers counted exactly.

    The shares lie a trace above the quartiles, so that the sketch returns the
    value at position floor(p*n), as the exact form does.
    """
    keys = list(keys)
    grp = keys + ["column_name"]
    vals = _long_values(facts, keys, columns).persist(StorageLevel.MEMORY_AND_DISK)
    q = vals.groupBy(*grp).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [0.25 + 1e-9, 0.75 + 1e-9], accuracy).alias("_q"),
    )
    b = checked_broadcast(q.select(*grp, "n", *_bounds(F.col("_q")[0], F.col("_q")[1])))
    counted = vals.join(b.select(*grp, "lower", "upper"), grp).groupBy(*grp).agg(
        F.count_if((F.col("v") < F.col("lower")) | (F.col("v") > F.col("upper"))).alias("outliers")
    )
    return b.join(counted, grp, "left").select(
        *grp, "n", "q1", "q3", "lower", "upper", F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers")
    )


def temporal_uniformity(facts: DataFrame, keys: Sequence[str] = ("upload_id",)) -> DataFrame:
    """Share of the most frequent order_date (ties to the earliest) and the all-midnight flag."""
    keys = list(keys)
    counts = facts.filter(F.col("order_date").isNotNull()).groupBy(*keys, "order_date").agg(
        F.count(F.lit(1)).alias("c")
    )
    per = counts.groupBy(*keys).agg(
        F.sum("c").alias("total"),
        F.min_by("order_date", F.struct(-F.col("c"), F.col("order_date"))).alias("top_value"),
        F.max("c").alias("_top"),
        F.bool_and(F.to_date("order_date").cast("timestamp_ntz") == F.col("order_date")).alias("all_midnight"),
    )
    share = F.col("_top") / F.col("total")
    return per.select(
        *keys, F.col("total").cast("bigint"), "top_value", F.round(share, 6).alias("top_share"), "all_midnight",
        ((share >= D.TEMPORAL_UNIFORMITY_THRESHOLD) | F.col("all_midnight")).alias("flagged"),
    )


def customer_name_check(facts: DataFrame, keys: Sequence[str] = ("tenant_id",)) -> DataFrame:
    keys = list(keys)
    g = facts.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.count("customer_name").alias("named"))
    ratio = F.col("named") / F.col("rows")
    return g.select(
        *keys, "rows", "named", ratio.alias("ratio"),
        F.when(ratio <= D.CUSTOMER_NAME_MIN_RATIO, F.lit("warning")).otherwise(F.lit("ok")).alias("status"),
    )


def integrity_ratios(facts: DataFrame, exclude=("upload_id", "line_no")) -> DataFrame:
    """Missing ratio of every column with its limit: 0 strict, 0.05 critical, < 0.95 general."""
    m = missing_counts(facts.withColumn("_all", F.lit(1)), ["_all"], exclude=tuple(exclude) + ("_all",))
    limit = (
        F.when(F.col("column_name").isin(*STRICT_COLUMNS), F.lit(0.0))
        .when(F.col("column_name").isin(*CRITICAL_COLUMNS), F.lit(0.05))
        .otherwise(F.lit(D.NULL_HEAVY_THRESHOLD))
    )
    ratio = F.col("missing") / F.col("rows")
    passed = F.when(F.col("column_name").isin(*(STRICT_COLUMNS + CRITICAL_COLUMNS)), ratio <= limit).otherwise(ratio < limit)
    return m.select("column_name", ratio.alias("ratio"), limit.alias("limit"), passed.alias("passed"))


def profile_columns(feed: DataFrame, columns: Sequence[str] = D.FEED_COLUMNS) -> DataFrame:
    """Profile of raw text columns: missing sentinels, distinct values, numeric range.

    The wide rows are unpivoted to (column, value) and counted. Each distinct
    value is then parsed once and weighs as much as it has rows.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in columns]))
    values = feed.select(pairs.alias("_c")).groupBy("_c.column_name", "_c.v").agg(F.count(F.lit(1)).alias("n"))
    low = F.lower(trim_ws(F.col("v")))
    parsed = values.select("column_name", "v", "n", parse_decimal(F.col("v")).alias("num"),
                           (F.col("v").isNull() | low.isin(*D.PROFILE_MISSING_SENTINELS)).alias("miss"))
    rows_if = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    numeric = rows_if(F.col("num").isNotNull())
    return parsed.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        rows_if(F.col("miss")).alias("missing"),
        F.count("v").alias("distinct_values"),
        numeric.alias("numeric_count"),
        F.min("num").alias("numeric_min"),
        F.max("num").alias("numeric_max"),
        (F.sum(F.col("num") * F.col("n")) / F.nullif(numeric, F.lit(0))).alias("numeric_avg"),
    )


def severity_for_missing(ratio: Column) -> Column:
    return F.when(ratio >= 0.2, F.lit("error")).when(ratio >= 0.05, F.lit("warn")).otherwise(F.lit("info"))

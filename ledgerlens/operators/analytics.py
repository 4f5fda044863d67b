"""Dashboard analytics over fact rows.

Aggregations first collapse rows to (group, customer) before counting
distinct customers, so a distinct count never needs an `Expand` of the raw
rows and a customer that owns a large share of rows is reduced map-side.
Top-k lists use `row_number() <= k`, which Spark plans with a partial
per-partition group limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import month_start, week_start
from ledgerlens.session import work_dir

BREAKDOWN_DIMENSIONS = ["country", "category", "department", "payment_method", "tier"]
GRAINS = ["day", "week", "month"]


def grain_bucket(grain: str, ts: Column) -> Column:
    if grain == "day":
        return F.to_date(ts)
    if grain == "week":
        return week_start(ts)
    if grain == "month":
        return month_start(ts)
    raise ValueError(f"unknown grain {grain!r}")


def customer_rollup(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Partial KPIs per (keys, user_id): amount sum, rows, non-null amounts."""
    return df.groupBy(*keys, "user_id").agg(
        F.sum("amount").alias("_s"), F.count(F.lit(1)).alias("_n"), F.count("amount").alias("_na")
    )


def kpis_from_rollup(rolled: DataFrame, keys: Sequence[str]) -> DataFrame:
    """revenue, orders, avg_order_value, unique_customers from a customer rollup."""
    return rolled.groupBy(*keys).agg(
        F.coalesce(F.sum("_s"), F.lit(0.0)).alias("revenue"),
        F.sum("_n").cast("bigint").alias("orders"),
        F.coalesce(F.try_divide(F.sum("_s"), F.sum("_na")), F.lit(0.0)).alias("avg_order_value"),
        F.count("user_id").alias("unique_customers"),
    )


def zero_kpis(df: DataFrame) -> DataFrame:
    return df.fillna({"revenue": 0.0, "orders": 0, "avg_order_value": 0.0, "unique_customers": 0})


def _scoped_kpis(rolled: DataFrame, scopes: dict[str, Column], keys: Sequence[str]) -> DataFrame:
    """KPIs of several row scopes from one customer rollup, one output row per scope.

    `rolled` has one row per (keys, user_id, flag columns); each scope is a
    predicate on the flags. Two linear aggregations and an explode: no
    self-join, so the input is computed once.
    """
    keys = list(keys)
    per_user = rolled.groupBy(*keys, "user_id").agg(*[
        agg.alias(f"{name}__{part}")
        for name, cond in scopes.items()
        for part, agg in (
            ("s", F.sum(F.when(cond, F.col("_s")))),
            ("n", F.sum(F.when(cond, F.col("_n")))),
            ("na", F.sum(F.when(cond, F.col("_na")))),
        )
    ])
    per_key = per_user.groupBy(*keys).agg(*[
        agg.alias(f"{name}__{part}")
        for name in scopes
        for part, agg in (
            ("s", F.sum(f"{name}__s")),
            ("n", F.sum(f"{name}__n")),
            ("na", F.sum(f"{name}__na")),
            ("u", F.count(F.when(F.col(f"{name}__n") > 0, F.col("user_id")))),
        )
    ])
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(name).alias("scope"),
            F.coalesce(F.col(f"{name}__s"), F.lit(0.0)).alias("revenue"),
            F.coalesce(F.col(f"{name}__n"), F.lit(0)).cast("bigint").alias("orders"),
            F.coalesce(F.try_divide(F.col(f"{name}__s"), F.col(f"{name}__na")), F.lit(0.0)).alias("avg_order_value"),
            F.col(f"{name}__u").alias("unique_customers"),
        )
        for name in scopes
    ]))
    return per_key.select(*keys, rows.alias("_k")).select(*keys, "_k.*")


def kpis_by_scope(facts: DataFrame) -> DataFrame:
    """Per tenant and scope (all, clean, issues): headline KPIs from one scan.

    `facts` carries `is_issue`. Rows are rolled up per (tenant, customer,
    is_issue) first, so a customer that owns many rows is reduced map-side.
    Every tenant gets all three scopes; empty ones are zero.
    """
    rolled = customer_rollup(facts, ["tenant_id", "is_issue"])
    scopes = {"all": F.lit(True), "clean": ~F.col("is_issue"), "issues": F.col("is_issue")}
    return _scoped_kpis(rolled, scopes, ["tenant_id"])


def kpis(facts: DataFrame, keys: Sequence[str] = ("tenant_id",)) -> DataFrame:
    keys = list(keys)
    return kpis_from_rollup(customer_rollup(facts, keys), keys)


def kpis_approx(facts: DataFrame, log_entries: int = 14) -> DataFrame:
    """Per tenant KPIs with an approximate distinct customer count, in one pass.

    A theta sketch of 2**log_entries entries is exact until it is full and
    within about 1 % beyond that.
    """
    return facts.groupBy("tenant_id").agg(
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.avg("amount"), F.lit(0.0)).alias("avg_order_value"),
        F.expr(f"theta_sketch_estimate(theta_sketch_agg(user_id, {log_entries}))").cast("bigint").alias("unique_customers_approx"),
    )


def timeseries(facts: DataFrame, grains: Sequence[str] = GRAINS, ts_col: str = "event_ts") -> DataFrame:
    """Revenue, orders and distinct customers per tenant, grain and bucket.

    Rows are first rolled up per (tenant, day, customer); coarser grains are
    derived from the day, so the raw rows are read once. These daily rows are
    dealt by customer before each becomes one row per grain.
    """
    daily = facts.groupBy("tenant_id", F.to_date(ts_col).alias("_day"), "user_id").agg(
        F.sum("amount").alias("_s"), F.count(F.lit(1)).alias("_n")
    )
    grain_rows = F.explode(
        F.array(*[F.struct(F.lit(g).alias("grain"), grain_bucket(g, F.col("_day")).alias("bucket")) for g in grains])
    )
    per_customer = (
        daily.repartition("tenant_id", "user_id").select("tenant_id", "user_id", "_s", "_n", grain_rows.alias("_g"))
        .groupBy("tenant_id", F.col("_g.grain").alias("grain"), F.col("_g.bucket").alias("bucket"), "user_id")
        .agg(F.sum("_s").alias("_s"), F.sum("_n").alias("_n"))
    )
    return per_customer.groupBy("tenant_id", "grain", "bucket").agg(
        F.coalesce(F.sum("_s"), F.lit(0.0)).alias("revenue"),
        F.sum("_n").cast("bigint").alias("orders"),
        F.count("user_id").alias("customers"),
    )


def top_k(df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first k rows per partition in the given order, numbered 1..k."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def breakdown(facts: DataFrame, dimensions: Sequence[str] = BREAKDOWN_DIMENSIONS, limit: int = 12) -> DataFrame:
    """Top groups per tenant and dimension by revenue (null label 'Unknown')."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(d).alias("dimension"), F.coalesce(F.col(d), F.lit("Unknown")).alias("value"))
                  for d in dimensions])
    )
    grouped = (
        facts.select("tenant_id", "amount", "quantity", pairs.alias("_p"))
        .groupBy("tenant_id", F.col("_p.dimension").alias("dimension"), F.col("_p.value").alias("value"))
        .agg(
            F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"),
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.avg("amount"), F.lit(0.0)).alias("aov"),
            F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("quantity"),
        )
    )
    ranked = top_k(grouped, ["tenant_id", "dimension"], [F.desc("revenue"), F.asc("value")], limit)
    return ranked.select("tenant_id", "dimension", F.col("rank").cast("int"), "value", "revenue", "orders", "aov", "quantity")


def share_of_max(breakdown_rows: DataFrame) -> DataFrame:
    """Each row's revenue as a share of the largest in its (tenant, dimension) list."""
    top = F.max("revenue").over(Window.partitionBy("tenant_id", "dimension"))
    return breakdown_rows.select(
        "tenant_id", "dimension", "value", "revenue",
        F.when(top > 0, F.col("revenue") / top).otherwise(F.lit(0.0)).alias("share"),
    )


def product_label() -> Column:
    return F.coalesce("product_name", "product_code", "product_id", F.lit("Unknown"))


def top_products(facts: DataFrame, limit: int = 10) -> DataFrame:
    """Top products per tenant by revenue and by quantity."""
    sums = facts.groupBy("tenant_id", product_label().alias("label")).agg(
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("quantity"),
        F.count(F.lit(1)).alias("orders"),
    )
    both = sums.select("*", F.explode(F.array(F.lit("revenue"), F.lit("quantity"))).alias("metric"))
    value = F.when(F.col("metric") == "revenue", F.col("revenue")).otherwise(F.col("quantity"))
    ranked = top_k(both.withColumn("_v", value), ["tenant_id", "metric"], [F.desc("_v"), F.asc("label")], limit)
    return ranked.select("tenant_id", "metric", F.col("rank").cast("int"), "label", "revenue", "quantity", "orders")


def customer_segments(facts: DataFrame) -> DataFrame:
    """New (flag 0) and returning (flag 1) customers per tenant; both rows always present."""
    rolled = customer_rollup(facts, ["tenant_id", "is_returning_customer"])
    flag = F.col("is_returning_customer")
    out = _scoped_kpis(rolled, {"new": flag == 0, "returning": flag == 1}, ["tenant_id"])
    return out.select(
        "tenant_id", F.col("scope").alias("segment"), "orders", "revenue", "avg_order_value",
        F.col("unique_customers").alias("customers"),
    )


def filtered_kpis(facts: DataFrame, predicate: Column) -> DataFrame:
    """Per tenant KPIs of the rows passing `predicate`; tenants with none get zeros."""
    rolled = facts.groupBy("tenant_id", "user_id", predicate.alias("_pass")).agg(
        F.sum("amount").alias("_s"), F.count(F.lit(1)).alias("_n"), F.count("amount").alias("_na")
    )
    out = _scoped_kpis(rolled, {"passed": F.coalesce(F.col("_pass"), F.lit(False))}, ["tenant_id"])
    return out.drop("scope")


def recent_scaled(series: DataFrame, points: int = 6) -> DataFrame:
    """Last `points` monthly buckets per tenant and their min-max scaled revenue."""
    monthly = series.filter((F.col("grain") == "month") & F.col("bucket").isNotNull())
    kept = top_k(monthly, ["tenant_id"], [F.desc("bucket")], points, "_r")
    w = Window.partitionBy("tenant_id")
    lo, hi = F.min("revenue").over(w), F.max("revenue").over(w)
    return kept.select(
        "tenant_id", "bucket", "revenue",
        F.when(hi == lo, F.lit(0.0)).otherwise((F.col("revenue") - lo) / (hi - lo)).alias("scaled"),
    )


def owner_totals(facts: DataFrame) -> DataFrame:
    """Rows and revenue per tenant and owner, plus a tenant total row (owner null)."""
    g = facts.rollup("tenant_id", "owner_user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"),
        F.grouping_id().alias("_gid"),
    )
    return g.filter(F.col("_gid") < 3).select("tenant_id", "owner_user_id", "rows", "revenue")


def page_order(date_col: str = "order_date") -> list[Column]:
    """Explorer order: newest first (nulls last), then id and position as tie-breakers."""
    return [F.col(date_col).desc_nulls_last(), F.asc("transaction_id"), F.asc("upload_id"), F.asc("line_no")]


def foreign_rows(shown: DataFrame, facts: DataFrame) -> DataFrame:
    """Rows shown to a tenant (`tenant_id`) whose transaction is not among that tenant's facts.

    A null transaction id is the tenant's own if the tenant has facts without an id.
    """
    own = facts.select(F.col("tenant_id").alias("_t"), F.col("transaction_id").alias("_id"))
    same = (F.col("tenant_id") == F.col("_t")) & F.col("transaction_id").eqNullSafe(F.col("_id"))
    return shown.join(own, same, "left_anti").select("tenant_id", "transaction_id")


SHALLOW_PAGE_ROWS = 100_000


def page(df: DataFrame, order: Sequence[Column], offset: int, limit: int) -> DataFrame:
    """Rows offset+1 .. offset+limit of `df` in `order`, with their position `pos`.

    A shallow page is a top-k (Spark keeps offset+limit rows per task). A
    deep page range-partitions the rows by the sort key, counts rows per
    range and reads only the ranges that hold the page, so no single task
    ever holds offset+limit rows.
    """
    order = list(order)
    if offset + limit <= SHALLOW_PAGE_ROWS:
        top = df.orderBy(*order).limit(offset + limit)
        w = Window.orderBy(*order)
        return top.withColumn("pos", F.row_number().over(w).cast("bigint")).filter(F.col("pos") > offset)
    return _deep_page(df, order, offset, limit)


def _deep_page(df: DataFrame, order: list[Column], offset: int, limit: int) -> DataFrame:
    spark = df.sparkSession
    work_dir(spark)
    # The ranges are counted, then read again: a checkpoint in the shared
    # folder keeps both reads on the same rows and cuts the lineage.
    ranged = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    ranged = ranged.checkpoint()
    counts = ranged.groupBy("_part").count().orderBy("_part").collect()
    start, wanted = 0, []
    for row in counts:
        end = start + row["count"]
        if end > offset and start < offset + limit:
            wanted.append((row["_part"], start))
        start = end
    starts = spark.createDataFrame(wanted, "_part int, _start long")
    w = Window.partitionBy("_part").orderBy(*order)
    numbered = ranged.join(F.broadcast(starts), "_part").withColumn(
        "pos", (F.col("_start") + F.row_number().over(w)).cast("bigint")
    )
    return numbered.filter((F.col("pos") > offset) & (F.col("pos") <= offset + limit)).drop("_part", "_start")

"""Dashboard, explorer, ad-hoc and benchmark jobs over the fact tables.

Each job takes a Spark session and the folder of input tables and returns
a lazy DataFrame; the parameters a dashboard would send are module
constants so the jobs are reproducible.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators import adhoc as A
from ledgerlens.operators import analytics as AN
from ledgerlens.operators.scope import DashboardFilters
from ledgerlens.plans.context import LoadContext
from ledgerlens.plans.stored import StoredContext
from ledgerlens.session import new_run_dir

EXPLORER_TENANT = 1
EXPLORER_PAGE = 3
EXPLORER_PAGE_SIZE = 50
DASHBOARD_FILTERS = DashboardFilters(
    text={"country": "Germany"},
    flags={"is_returning_customer": "true"},
    minimum={"total_amount": 10},
    maximum={"total_amount": 500},
    date_from="2024-01-01",
    date_to="2024-06-30",
)
OPTION_FIELD = "city"
OPTION_SEARCH = "an"
OPTION_FILTERS = DashboardFilters(text={"city": "Berlin", "category": "electronics"})
OPTION_LIMIT = 20
SEARCH_EXACT = "TX00-000000042"
SEARCH_FRAGMENT = "x00-0000001"
SLICE_TENANT = 1
SLICE = A.AdHocQuery(
    metrics=["revenue", "orders", "avg_order", "avg_discount", "avg_rating", "returning_rate"],
    dimensions=["country", "category", "order_date"],
    grain="month",
    filters={"payment_method": ["Credit Card", "PayPal"], "rating": {"gte": 3, "lte": 5}},
    limit=500,
    offset=0,
)
SLICE_PAGE = A.AdHocQuery(
    metrics=SLICE.metrics, dimensions=["country", "order_date"], grain="month",
    filters=SLICE.filters, limit=25, offset=20,
)
PIVOT_CATEGORIES = ["electronics", "furniture", "clothing", "hardware", "software"]


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline KPIs per tenant and scope (all, clean, issues)."""
    return AN.kpis_by_scope(StoredContext(spark, data_dir).facts)


def kpis_owner_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs of each normal user's own clean rows (zeros when none)."""
    ctx = StoredContext(spark, data_dir)
    stats = AN.kpis(ctx.clean, ["tenant_id", "owner_user_id"])
    users = ctx.tables.tenant_users.filter(F.col("role") == "normal").select("tenant_id", "user_id")
    out = users.join(stats.withColumnRenamed("owner_user_id", "user_id"), ["tenant_id", "user_id"], "left")
    return AN.zero_kpis(out).select("tenant_id", "user_id", "revenue", "orders", "avg_order_value", "unique_customers")


def kpis_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tenant KPIs with an approximate unique-customer count."""
    return AN.kpis_approx(StoredContext(spark, data_dir).typed)


def kpis_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tenant KPIs under a dashboard filter set; zeros when nothing passes."""
    typed = StoredContext(spark, data_dir).typed
    return AN.filtered_kpis(typed, DASHBOARD_FILTERS.predicate()).select(
        "tenant_id", "revenue", "orders", "avg_order_value", "unique_customers"
    )


def timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders and customers per tenant at day, week and month grain."""
    return AN.timeseries(StoredContext(spark, data_dir).typed)


def breakdown_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 12 values per tenant of five dimensions by revenue."""
    return AN.breakdown(StoredContext(spark, data_dir).typed)


def breakdown_share_of_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breakdown rows with their share of the list's largest revenue."""
    return AN.share_of_max(breakdown_top(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 products per tenant by revenue and by quantity."""
    return AN.top_products(StoredContext(spark, data_dir).typed)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """New versus returning customers per tenant."""
    return AN.customer_segments(StoredContext(spark, data_dir).typed)


def timeseries_recent_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last six monthly revenue points per tenant, min-max scaled."""
    return AN.recent_scaled(AN.timeseries(StoredContext(spark, data_dir).typed, ["month"]))


def _explorer_rows(ctx: StoredContext) -> DataFrame:
    return ctx.clean.select(
        "tenant_id", "upload_id", "line_no", "transaction_id", "order_date", "customer_name",
        "country", "quantity", "total_amount",
    )


def transactions_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """One page of a tenant's clean rows, newest first."""
    rows = _explorer_rows(StoredContext(spark, data_dir)).filter(F.col("tenant_id") == EXPLORER_TENANT)
    offset = (EXPLORER_PAGE - 1) * EXPLORER_PAGE_SIZE
    return AN.page(rows, AN.page_order(), offset, EXPLORER_PAGE_SIZE).select(
        "pos", "tenant_id", "upload_id", "line_no", "transaction_id", "order_date", "customer_name",
        "country", "quantity", "total_amount",
    )


def transactions_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean row total and page state per tenant."""
    ctx = StoredContext(spark, data_dir)
    f = ctx.facts
    totals = f.groupBy("tenant_id").agg(F.count_if(~F.col("is_issue")).alias("total"))
    pages = F.ceil(F.col("total") / EXPLORER_PAGE_SIZE).cast("bigint")
    return totals.select(
        "tenant_id", "total", pages.alias("total_pages"),
        F.lit(EXPLORER_PAGE > 1).alias("has_previous"),
        (F.lit(EXPLORER_PAGE) < pages).alias("has_next"),
    )


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocomplete values of a field under the other filters, per tenant."""
    typed = StoredContext(spark, data_dir).typed
    vals = (
        OPTION_FILTERS.apply(typed, drop_field=OPTION_FIELD)
        .select("tenant_id", F.col(OPTION_FIELD).alias("value"))
        .filter(F.col("value").isNotNull() & (F.col("value") != ""))
        .filter(F.lower("value").contains(OPTION_SEARCH.lower()))
        .distinct()
    )
    return AN.top_k(vals, ["tenant_id"], [F.asc("value")], OPTION_LIMIT).select(
        "tenant_id", F.col("rank").cast("int"), "value"
    )


def transactions_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows matching an exact id or a case-insensitive id fragment."""
    rows = StoredContext(spark, data_dir).clean.select("tenant_id", "upload_id", "line_no", "transaction_id")
    exact = F.col("transaction_id") == SEARCH_EXACT
    frag = F.lower("transaction_id").contains(SEARCH_FRAGMENT.lower())
    modes = F.explode(F.array_compact(F.array(F.when(exact, F.lit("exact")), F.when(frag, F.lit("contains")))))
    return rows.filter(exact | frag).select("tenant_id", modes.alias("mode"), "upload_id", "line_no", "transaction_id")


def _slice_rows(ctx: StoredContext) -> DataFrame:
    return ctx.typed.filter(F.col("tenant_id") == SLICE_TENANT)


def adhoc_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six metrics by country, category and order month for one tenant."""
    return A.run(_slice_rows(StoredContext(spark, data_dir)), SLICE)


def adhoc_page_has_more(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether an ad-hoc query has rows beyond the requested page."""
    return A.page_state(_slice_rows(StoredContext(spark, data_dir)), SLICE_PAGE)


def adhoc_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by country (rows) and category (columns), long form, missing cells 0."""
    return A.pivot(StoredContext(spark, data_dir).typed, "country", "category", PIVOT_CATEGORIES)


def adhoc_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ad-hoc slice as labelled, quoted CSV and return its rows."""
    result = adhoc_slice(spark, data_dir)
    A.export_csv(result, SLICE, new_run_dir(spark, "adhoc-export"))
    return result


def bench_aggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean revenue by department, top 50."""
    clean = StoredContext(spark, data_dir).clean
    g = clean.groupBy("department").agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("rows"))
    return g.orderBy(F.col("revenue").desc_nulls_last(), F.col("department").asc_nulls_last()).limit(50)


def bench_filtered_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows and revenue within seven days of the midpoint of the date range.

    The range needs one pass over the stored dates and the window a second.
    """
    clean = StoredContext(spark, data_dir).clean.filter(F.col("order_date").isNotNull())
    bounds = clean.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi")).withColumn(
        "mid", F.timestamp_add("MICROSECOND", F.floor(F.timestamp_diff("MICROSECOND", "lo", "hi") / 2), "lo")
    )
    window = clean.select("order_date", "amount").crossJoin(F.broadcast(bounds)).filter(
        (F.col("order_date") >= F.timestamp_add("DAY", F.lit(-7), "mid"))
        & (F.col("order_date") < F.timestamp_add("DAY", F.lit(7), "mid"))
    )
    stats = window.agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("revenue"))
    return bounds.crossJoin(stats).select("lo", "hi", "mid", "rows", "revenue")


def _primary_tenant(clean: DataFrame) -> DataFrame:
    """The tenant with most rows (ties to the smaller id) and the total, from one aggregation."""
    per = clean.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("rows"))
    everyone = Window.partitionBy()
    ranked = per.select(
        "tenant_id", "rows", F.sum("rows").over(everyone).alias("total"),
        F.row_number().over(Window.orderBy(F.desc("rows"), F.asc("tenant_id"))).alias("_r"),
    )
    return ranked.filter(F.col("_r") == 1).drop("_r")


def bench_primary_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenant with the most clean rows, its rows and the clean total."""
    return _primary_tenant(StoredContext(spark, data_dir).clean).select(
        "tenant_id", "rows", F.col("total").cast("bigint")
    )


def bench_pagination(spark: SparkSession, data_dir: str) -> DataFrame:
    """A deep page (100 rows) of the largest tenant's clean rows."""
    clean = StoredContext(spark, data_dir).clean
    head = _primary_tenant(clean).first()
    if head is None:
        return spark.createDataFrame(
            [], "pos bigint, upload_id bigint, line_no bigint, transaction_id string, order_date timestamp_ntz, total_amount double"
        )
    n = head["rows"]
    offset = max(0, min(n - 100, max(100, math.floor(n / 2))))
    rows = clean.filter(F.col("tenant_id") == head["tenant_id"]).select(
        "upload_id", "line_no", "transaction_id", "order_date", "total_amount"
    )
    return AN.page(rows, AN.page_order(), offset, 100).select(
        "pos", "upload_id", "line_no", "transaction_id", "order_date", "total_amount"
    )


def isolation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and revenue per tenant and owner, with tenant totals (owner null)."""
    return AN.owner_totals(StoredContext(spark, data_dir).typed)


def isolation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explorer page rows of every tenant that are not that tenant's clean rows (expected empty).

    Pages come from the stored facts and are held against the feed itself,
    typed and judged anew, so a row stored under a wrong tenant shows.
    """
    offset = (EXPLORER_PAGE - 1) * EXPLORER_PAGE_SIZE
    stored = StoredContext(spark, data_dir).clean.select("tenant_id", "transaction_id", "order_date", "upload_id", "line_no")
    pages = AN.top_k(stored, ["tenant_id"], AN.page_order(), offset + EXPLORER_PAGE_SIZE, "pos").filter(F.col("pos") > offset)
    return AN.foreign_rows(pages, LoadContext(spark, data_dir).clean)

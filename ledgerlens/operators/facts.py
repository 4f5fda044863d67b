"""From raw feed rows to typed fact rows.

The pipeline is narrow apart from two small per-upload aggregates (header
status and the all-ids-null test) and the owner candidate lists, which are
joined back by size-checked broadcast.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dictionaries import FEED_COLUMNS
from ledgerlens.functions.hashing import row_fingerprint, sha256_bucket
from ledgerlens.functions.parsing import parse_decimal, parse_flag, parse_order_date
from ledgerlens.functions.text import trim_ws
from ledgerlens.operators.headers import upload_header_status
from ledgerlens.operators.sizing import broadcast_if_bounded, checked_broadcast

DEFAULT_RUN_TS = dt.datetime(2025, 1, 31, 0, 0, 0)

TEXT_COLUMNS = [
    "customer_id", "customer_name", "email", "phone", "country", "city", "postal_code",
    "department", "category", "product_name", "product_code", "payment_method", "status",
    "tier", "region_code", "sales_rep_id",
]
NUMERIC_COLUMNS = [
    "quantity", "unit_price", "discount_percent", "tax_rate", "loyalty_points", "rating", "total_amount",
]
# Columns whose raw text is typed; a non-blank value that ends up null failed to parse.
PARSED_COLUMNS = NUMERIC_COLUMNS + ["order_date", "is_returning_customer"]

FACT_COLUMNS = [
    "upload_id", "line_no", "tenant_id", "owner_user_id", "transaction_id", "customer_id",
    "customer_name", "email", "phone", "country", "city", "postal_code", "department",
    "category", "product_name", "product_code", "product_id", "quantity", "unit_price",
    "price", "discount_percent", "tax_rate", "payment_method", "status", "tier", "order_date",
    "is_returning_customer", "loyalty_points", "rating", "region_code", "sales_rep_id",
    "user_id", "total_amount", "amount", "event_ts", "ingestion_ts",
]


def ts_literal(ts: dt.datetime) -> Column:
    """A timestamp_ntz literal, independent of the session time zone."""
    return F.lit(ts.isoformat(" ")).cast("timestamp_ntz")


def owner_candidates(tenant_users: DataFrame) -> DataFrame:
    """Per tenant, the ascending user ids of its 'normal' users (active or not).

    At most one row per user, so the user count (from file metadata) bounds
    it for the broadcast.
    """
    lists = (
        tenant_users.filter(F.col("role") == "normal")
        .groupBy("tenant_id")
        .agg(F.array_sort(F.collect_list("user_id")).alias("owner_candidates"))
    )
    return broadcast_if_bounded(lists, tenant_users.count())


def upload_dimension(uploads: DataFrame, upload_headers: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per upload with everything the row-level pipeline needs.

    `loaded` marks uploads whose rows become facts (not a dry run, headers
    complete); `all_ids_null` marks uploads in which no row has an id;
    `owner_candidates` is the tenant's owner list. The frame has one row per
    upload, so it is broadcast after a size check.
    """
    status = upload_header_status(upload_headers)
    ids = feed.groupBy("upload_id").agg((F.count("transaction_id") == 0).alias("all_ids_null"))
    dim = (
        uploads.select("upload_id", "received_at", "initiated_by", "dry_run")
        .join(status, "upload_id", "left")
        .join(ids, "upload_id", "left")
        .select(
            "upload_id", "received_at", "initiated_by", "dry_run",
            F.coalesce("upload_ok", F.lit(False)).alias("upload_ok"),
            (~F.col("dry_run") & F.coalesce("upload_ok", F.lit(False))).alias("loaded"),
            F.coalesce("all_ids_null", F.lit(False)).alias("all_ids_null"),
        )
    )
    return checked_broadcast(dim)


def owner_expr(customer_id: Column, candidates: Column, initiated_by: Column) -> Column:
    """Deterministic owner: hash of the trimmed customer id over the tenant's candidates."""
    c = trim_ws(customer_id)
    n = F.coalesce(F.size(candidates), F.lit(0))
    idx = F.pmod(sha256_bucket(c), F.greatest(n, F.lit(1)).cast("bigint"))
    return (
        F.when(n <= 0, F.coalesce(initiated_by, F.lit(0)))
        .when(c.isNull(), F.get(candidates, 0))
        .otherwise(F.get(candidates, idx.cast("int")))
        .cast("bigint")
    )


def attach_uploads(feed: DataFrame, dim: DataFrame, owners: DataFrame) -> DataFrame:
    """Feed rows with their upload's attributes and their tenant's owner candidates.

    Both sides are small, size-checked broadcasts; unknown uploads keep nulls.
    """
    return feed.join(dim, "upload_id", "left").join(owners, "tenant_id", "left")


# Typing runs in two projections: parsed numbers, date and flag first, one
# column each, then the fills that combine them; parsing inside the fills
# would repeat it in every branch that uses the value.
PARSED = {c: "_n_" + c for c in NUMERIC_COLUMNS}


@functools.cache
def typed_inputs() -> tuple[Column, ...]:
    return (
        *[parse_decimal(F.col(c)).alias(a) for c, a in PARSED.items()],
        parse_order_date(F.col("order_date")).alias("_od"),
        parse_flag(F.col("is_returning_customer")).alias("_flag"),
        *[trim_ws(F.col(c)).alias("_t_" + c) for c in TEXT_COLUMNS],
        trim_ws(F.col("transaction_id")).alias("_t_transaction_id"),
    )


def typed_columns(rows: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> list[Column]:
    """Typed fact columns; `rows` must carry the columns of `typed_inputs`."""
    return list(_typed_columns(run_ts))


def select_typed(rows: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS, *extra) -> DataFrame:
    """Typed facts of raw rows (joined with uploads), plus `extra` columns of the rows."""
    return rows.select("*", *typed_inputs()).select(*typed_columns(rows, run_ts), *extra)


@functools.cache
def _typed_columns(run_ts: dt.datetime) -> tuple[Column, ...]:
    # Built once per run timestamp: expressions are immutable and name-based.
    txt = {c: F.col("_t_" + c) for c in TEXT_COLUMNS}
    txt["category"] = F.lower(txt["category"])
    num = {c: F.col(a) for c, a in PARSED.items()}
    q, p = num["quantity"], num["unit_price"]
    amount_calc = q * p
    total = F.coalesce(num["total_amount"], amount_calc)
    amount = F.coalesce(amount_calc, num["total_amount"])
    order_date = F.col("_od")
    txn_id = (
        F.when(F.col("all_ids_null"), row_fingerprint([F.col(c) for c in FEED_COLUMNS]))
        .otherwise(F.coalesce(F.col("_t_transaction_id"), F.lit("")))
    )
    return (
        F.col("upload_id"),
        F.col("line_no"),
        F.col("tenant_id"),
        owner_expr(F.col("customer_id"), F.col("owner_candidates"), F.col("initiated_by")).alias("owner_user_id"),
        txn_id.alias("transaction_id"),
        *[txt[c].alias(c) for c in TEXT_COLUMNS[:11]],
        txt["product_code"].alias("product_id"),
        q.alias("quantity"),
        p.alias("unit_price"),
        p.alias("price"),
        num["discount_percent"].alias("discount_percent"),
        num["tax_rate"].alias("tax_rate"),
        txt["payment_method"].alias("payment_method"),
        txt["status"].alias("status"),
        txt["tier"].alias("tier"),
        order_date.alias("order_date"),
        F.col("_flag").alias("is_returning_customer"),
        num["loyalty_points"].alias("loyalty_points"),
        num["rating"].alias("rating"),
        txt["region_code"].alias("region_code"),
        txt["sales_rep_id"].alias("sales_rep_id"),
        txt["customer_id"].alias("user_id"),
        total.alias("total_amount"),
        amount.alias("amount"),
        order_date.alias("event_ts"),
        ts_literal(run_ts).alias("ingestion_ts"),
    )


def loaded_rows(feed: DataFrame, dim: DataFrame, owners: DataFrame) -> DataFrame:
    """Feed rows of loaded uploads, with upload attributes attached."""
    return attach_uploads(feed, dim, owners).filter(F.col("loaded"))


def typed_facts(rows: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Typed, filled 34-column facts (plus upload_id and line_no) from loaded feed rows."""
    return select_typed(rows, run_ts)

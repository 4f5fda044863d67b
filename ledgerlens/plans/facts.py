"""Jobs that produce the fact tables and the per-row rule results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dictionaries import FEED_COLUMNS
from ledgerlens.functions.hashing import row_fingerprint
from ledgerlens.operators import facts as FX
from ledgerlens.operators.headers import map_headers, map_headers_alias
from ledgerlens.operators.rules import flag_column
from ledgerlens.operators.sizing import checked_broadcast
from ledgerlens.plans.context import LoadContext
from ledgerlens.session import new_run_dir
from ledgerlens.sources.tables import Tables
from ledgerlens.sources.warehouse import Warehouse

RULE_OUTPUT = ["upload_id", "line_no", "tenant_id", "transaction_id"]


def typed_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, filled fact rows of every loaded upload."""
    return LoadContext(spark, data_dir).typed


def header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explicit header mapping of every upload's header line."""
    return map_headers(Tables(spark, data_dir).upload_headers)


def header_mapping_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alias-based header mapping of every upload's header line."""
    return map_headers_alias(Tables(spark, data_dir).upload_headers)


def owner_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner user of every feed row."""
    ctx = LoadContext(spark, data_dir)
    return ctx.rows.select(
        "upload_id", "line_no", "tenant_id", "customer_id",
        FX.owner_expr(F.col("customer_id"), F.col("owner_candidates"), F.col("initiated_by")).alias("owner_user_id"),
    )


def fallback_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in ids for the rows of uploads in which every id is null."""
    ctx = LoadContext(spark, data_dir)
    ids = ctx.feed.groupBy("upload_id").agg((F.count("transaction_id") == 0).alias("all_null"))
    without = checked_broadcast(ids.filter("all_null").select("upload_id"))  # so that the feed itself isn't shuffled
    return (
        ctx.feed.join(without, "upload_id", "left_semi")
        .select("upload_id", "line_no", row_fingerprint([F.col(c) for c in FEED_COLUMNS]).alias("transaction_id"))
    )


def issue_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loaded feed row, the rules it breaks and their severities."""
    return LoadContext(spark, data_dir).flagged.select(*RULE_OUTPUT, "issues", "severity", "is_issue")


def _written(ctx: LoadContext, name: str, rows: DataFrame) -> DataFrame:
    wh = Warehouse(ctx.spark, new_run_dir(ctx.spark, name))
    wh.write_facts(name, rows, ctx.tables.uploads.select("tenant_id"))
    return wh.read(name).drop("event_month")


def fact_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows that break no rule, written by tenant and month."""
    ctx = LoadContext(spark, data_dir)
    return _written(ctx, "facts_clean", ctx.clean.drop("issues", "severity", "is_issue"))


def fact_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows that break at least one rule, with their issue lists, written by tenant and month."""
    ctx = LoadContext(spark, data_dir)
    return _written(ctx, "facts_issue", ctx.issue.drop("is_issue"))


def _rule(code: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        f = LoadContext(spark, data_dir).flagged
        return f.filter(F.col(flag_column(code))).select(*RULE_OUTPUT)

    job.__name__ = "rule_" + code.lower()
    job.__doc__ = f"Feed rows of loaded uploads flagged by {code}."
    return job


rule_missing_required = _rule("MISSING_REQUIRED")
rule_price_mismatch = _rule("PRICE_MISMATCH")
rule_duplicate_id = _rule("DUPLICATE_TRANSACTION_ID")
rule_suspected_typo = _rule("SUSPECTED_TYPO")
rule_country_city = _rule("COUNTRY_CITY_MISMATCH")
rule_region_country = _rule("REGION_COUNTRY_MISMATCH")
rule_postal_code = _rule("POSTAL_CODE_INVALID")
rule_phone_country = _rule("PHONE_COUNTRY_MISMATCH")
rule_financial_total = _rule("FINANCIAL_TOTAL_MISMATCH")
rule_status = _rule("STATUS_INVALID")
rule_payment_method = _rule("PAYMENT_METHOD_INVALID")
rule_status_payment = _rule("STATUS_PAYMENT_INCONSISTENT")
rule_category = _rule("CATEGORY_INVALID")
rule_department = _rule("DEPARTMENT_INVALID")

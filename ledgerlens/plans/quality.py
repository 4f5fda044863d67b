"""Quality report jobs: per-run counters, findings, run status and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import dictionaries as D
from ledgerlens.functions.parsing import (
    is_international,
    numeric_state,
    parse_clean_decimal,
    phone_digits,
    prefix_countries,
)
from ledgerlens.functions.parsing import (
    phone_prefix as dialling_prefix,
)
from ledgerlens.functions.text import city_key, country_key, normalize_value, postal_key, region_key, trim_ws
from ledgerlens.operators import quality as Q
from ledgerlens.operators.facts import PARSED_COLUMNS, select_typed
from ledgerlens.operators.rules import id_key, learned_city_country as learn_map
from ledgerlens.plans.context import LoadContext
from ledgerlens.sources.tables import Tables

NUMERIC_STATE_FIELDS = ["quantity", "unit_price", "discount_percent", "tax_rate", "total_amount"]


def _typed_with_raw(ctx: LoadContext) -> DataFrame:
    rows = ctx.loaded
    return select_typed(rows, ctx.run_ts, *[F.col(c).alias(f"raw_{c}") for c in PARSED_COLUMNS])


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load run, missing and blank counts of every typed column."""
    return Q.missing_counts(LoadContext(spark, data_dir).typed)


def parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load run, present raw values that did not survive typing."""
    return Q.parse_failures(_typed_with_raw(LoadContext(spark, data_dir)))


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load run, rows repeating an id and the five smallest repeated ids."""
    return Q.duplicate_summary(LoadContext(spark, data_dir).loaded)


def category_inconsistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load run, category values whose case needs normalising."""
    return Q.category_inconsistency(LoadContext(spark, data_dir).loaded)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interquartile-range outliers of quantity, price and amount per tenant."""
    return Q.iqr_outliers(LoadContext(spark, data_dir).typed)


def iqr_outliers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interquartile-range outliers from approximate quartiles."""
    return Q.iqr_outliers_approx(LoadContext(spark, data_dir).typed)


def null_heavy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load run, typed columns at least 95 % missing."""
    m = Q.missing_counts(LoadContext(spark, data_dir).typed)
    return m.filter(F.col("ratio") >= D.NULL_HEAVY_THRESHOLD).select("upload_id", "column_name", "ratio")


def temporal_uniformity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load run, whether order dates are suspiciously uniform."""
    return Q.temporal_uniformity(LoadContext(spark, data_dir).typed)


def post_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tenant share of fact rows with a customer name."""
    return Q.customer_name_check(LoadContext(spark, data_dir).typed)


def integrity_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing ratios of the fact columns against strict, critical and general limits."""
    return Q.integrity_ratios(LoadContext(spark, data_dir).typed)


def findings_frame(ctx: LoadContext, typed: DataFrame | None = None) -> DataFrame:
    """Findings of every loaded upload's quality report (message texts are informative)."""
    typed = ctx.typed if typed is None else typed
    missing = Q.missing_counts(typed)
    failures = Q.parse_failures(_typed_with_raw(ctx))
    dups = Q.duplicate_summary(ctx.loaded)
    cats = Q.category_inconsistency(ctx.loaded)
    temporal = Q.temporal_uniformity(typed)
    outliers = Q.iqr_outliers(typed)
    upload_tenant = typed.select("upload_id", "tenant_id").distinct()

    def row(df, check, column, severity, metric, message):
        return df.select(
            "upload_id", F.lit(check).alias("check_name"), column.cast("string").alias("column_name"),
            severity.alias("severity"), metric.cast("double").alias("metric"), message.alias("message"),
        )

    parts = [
        row(missing, "missing_ratio", F.col("column_name"), Q.severity_for_missing(F.col("ratio")), F.col("ratio"),
            F.format_string("%s: share of missing values", F.col("column_name"))),
        row(failures.filter(F.col("failures") > 0), "parse_failure", F.col("column_name"), F.lit("warn"),
            F.col("failures"), F.format_string("%s: %d values could not be parsed", F.col("column_name"), F.col("failures"))),
        row(dups.filter(F.col("duplicates") > 0), "duplicates", F.lit("transaction_id"), F.lit("warn"),
            F.col("duplicates"), F.format_string("%d rows repeat a transaction id", F.col("duplicates"))),
        row(cats.filter(F.col("count") > 0), "category_normalization", F.lit("category"), F.lit("info"),
            F.col("count"), F.format_string("%d category values needed lower-casing", F.col("count"))),
        row(missing.filter(F.col("ratio") >= D.NULL_HEAVY_THRESHOLD), "null_heavy", F.col("column_name"),
            F.lit("warn"), F.col("ratio"), F.format_string("%s is almost always empty", F.col("column_name"))),
        row(temporal.filter("flagged"), "temporal_uniformity", F.lit(None), F.lit("info"), F.col("top_share"),
            F.lit("order dates are uniform or all at midnight")),
        row(upload_tenant.join(outliers, "tenant_id"), "outliers", F.col("column_name"), F.lit("info"),
            F.col("outliers"), F.format_string("%d outliers in %s", F.col("outliers"), F.col("column_name"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary record per load run."""
    return summary_frame(LoadContext(spark, data_dir))


def summary_frame(ctx: LoadContext, typed: DataFrame | None = None) -> DataFrame:
    """The counters of every loaded upload's quality report, one row per upload."""
    typed = ctx.typed if typed is None else typed
    missing = Q.missing_counts(typed)
    per_missing = missing.groupBy("upload_id").agg(
        F.count_if(F.col("ratio") > 0).alias("missing_columns"),
        F.array_sort(F.collect_list(F.when(F.col("ratio") >= D.NULL_HEAVY_THRESHOLD, F.col("column_name"))))
        .alias("null_heavy_columns"),
        F.first("rows").alias("total_rows"),
    )
    fails = Q.parse_failures(_typed_with_raw(ctx)).groupBy("upload_id").agg(F.sum("failures").alias("parse_failures"))
    dups = Q.duplicate_summary(ctx.loaded).withColumnRenamed("examples", "duplicate_examples")
    cats = Q.category_inconsistency(ctx.loaded).select("upload_id", F.col("count").alias("category_inconsistencies"))
    temporal = Q.temporal_uniformity(typed).select("upload_id", F.col("flagged").alias("temporal_flagged"))
    out = per_missing.join(fails, "upload_id").join(dups, "upload_id").join(cats, "upload_id").join(
        temporal, "upload_id", "left"
    )
    return out.select(
        "upload_id", F.col("total_rows").cast("bigint"), "duplicates", "duplicate_examples",
        "category_inconsistencies", "null_heavy_columns", F.col("parse_failures").cast("bigint"),
        F.col("missing_columns").cast("bigint"), F.coalesce("temporal_flagged", F.lit(False)).alias("temporal_flagged"),
    )


def finished_runs(runs: DataFrame, typed: DataFrame) -> DataFrame:
    """`runs` with their final status: dry_run, failed, warning or success.

    `runs` has run_id, dry_run and error; `typed` holds the facts of the
    loaded ones.
    """
    heavy = Q.missing_counts(typed).filter(F.col("ratio") >= D.NULL_HEAVY_THRESHOLD).select("upload_id")
    names = Q.customer_name_check(typed, ["upload_id"]).filter(F.col("status") == "warning").select("upload_id")
    warned = heavy.union(names).distinct().select(F.col("upload_id").alias("run_id"), F.lit(True).alias("_warned"))
    status = (
        F.when(F.col("dry_run"), F.lit("dry_run"))
        .when(F.col("error").isNotNull(), F.lit("failed"))
        .when(F.col("_warned"), F.lit("warning"))
        .otherwise(F.lit("success"))
    )
    return runs.join(warned, "run_id", "left").withColumn("status", status).drop("_warned")


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every raw feed column."""
    return Q.profile_columns(Tables(spark, data_dir).txn_feed)


def numeric_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse state and cleaned value of each numeric text field of every feed row."""
    feed = Tables(spark, data_dir).txn_feed
    fields = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("raw")) for c in NUMERIC_STATE_FIELDS]))
    long = feed.select("upload_id", "line_no", fields.alias("_f")).select("upload_id", "line_no", "_f.field", "_f.raw")
    state = numeric_state(F.col("raw"))
    return long.select(
        "upload_id", "line_no", "field", "raw", state.alias("state"),
        F.when(state == "ok", parse_clean_decimal(F.col("raw"))).alias("value"),
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised location keys per distinct raw (country, city, region, postal code)."""
    feed = Tables(spark, data_dir).txn_feed
    combos = feed.select("country", "city", "region_code", "postal_code").distinct()
    return combos.select(
        "country", "city", "region_code", "postal_code",
        country_key(F.col("country")).alias("country_key"),
        city_key(F.col("city")).alias("city_key"),
        region_key(F.col("region_code")).alias("region_key"),
        postal_key(F.col("postal_code")).alias("postal_key"),
    )


def phone_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dialling prefix and its countries for each distinct phone number."""
    phones = Tables(spark, data_dir).txn_feed.select("phone").filter(F.col("phone").isNotNull()).distinct()
    digits = phone_digits(F.col("phone"))
    prefix = dialling_prefix(digits)
    return phones.select(
        "phone", is_international(F.col("phone")).alias("international"), digits.alias("digits"),
        prefix.alias("prefix"), prefix_countries(prefix).alias("prefix_countries"),
    )


def typo_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct country and city values that are near misses of reference names."""
    feed = Tables(spark, data_dir).txn_feed
    refs = {"country": D.COUNTRY_REFERENCE, "city": D.CITY_REFERENCE}
    vals = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), normalize_value(F.col(f)).alias("value")) for f in refs]))
    counts = feed.select(vals.alias("_v")).groupBy("_v.field", "_v.value").agg(F.count(F.lit(1)).alias("rows"))

    def nearest(field: str):
        cands = [F.struct(F.levenshtein(F.col("value"), F.lit(r), 2).alias("d"), F.lit(r).alias("ref")) for r in refs[field]]
        within = F.filter(F.array(*cands), lambda s: s["d"] >= 0)
        return F.when(
            (F.col("field") == field) & (F.col("value") != "") & ~F.col("value").isin(*refs[field]),
            F.array_min(within),
        )

    best = F.coalesce(nearest("country"), nearest("city"))
    out = counts.withColumn("_b", best).filter(F.col("_b").isNotNull())
    return out.select("field", "value", "rows", F.col("_b.ref").alias("nearest"), F.col("_b.d").cast("int").alias("distance"))


def learned_city_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """City to country map learned from every feed row."""
    return learn_map(Tables(spark, data_dir).txn_feed).select("city_key", "country_key", "rows", "share")


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids that occur more than once within a tenant's loaded rows."""
    rows = LoadContext(spark, data_dir).loaded.select("tenant_id", "upload_id", id_key().alias("transaction_id"))
    g = rows.filter(F.col("transaction_id") != "").groupBy("tenant_id", "transaction_id").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("upload_id").alias("uploads")
    )
    return g.filter(F.col("occurrences") >= 2)


def existing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming ids already stored for the same tenant."""
    t = Tables(spark, data_dir)
    incoming = (
        t.txn_feed.select("tenant_id", trim_ws(F.col("transaction_id")).alias("transaction_id"))
        .filter(F.col("transaction_id") != "")
        .groupBy("tenant_id", "transaction_id").agg(F.count(F.lit(1)).alias("incoming_rows"))
    )
    stored = (
        t.stored_txn_ids.select("tenant_id", trim_ws(F.col("transaction_id")).alias("transaction_id"), "stored_at")
        .groupBy("tenant_id", "transaction_id").agg(F.min("stored_at").alias("first_stored_at"))
    )
    return incoming.join(stored, ["tenant_id", "transaction_id"])


def tenant_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids held by two or more tenants in the feed or among stored ids."""
    t = Tables(spark, data_dir)
    pairs = (
        t.txn_feed.select("tenant_id", trim_ws(F.col("transaction_id")).alias("transaction_id"))
        .unionByName(t.stored_txn_ids.select("tenant_id", trim_ws(F.col("transaction_id")).alias("transaction_id")))
        .filter(F.col("transaction_id") != "")
        .distinct()
    )
    g = pairs.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("_n"), F.array_sort(F.collect_list("tenant_id")).alias("tenants")
    )
    return g.filter(F.col("_n") >= 2).select("transaction_id", "tenants")


"""Quality analytics over the issue-detail table and the findings of quality reports.

Issue rows carry parallel lists of rule codes and severities. Most views
explode them once into (tenant, transaction, rule, severity) pairs and
aggregate; distinct-transaction counts use Spark's two-phase distinct
aggregation, so the many rows without an id ('') collapse map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dictionaries import RULE_COLUMNS, SEVERITY_ORDER
from ledgerlens.functions.parsing import week_start
from ledgerlens.operators.analytics import page as take_page
from ledgerlens.operators.analytics import top_k

TOP_RULES = 8
# Finding check whose message explains a rule, where one exists.
RULE_FINDING_CHECK = {"MISSING_REQUIRED": "missing_ratio", "DUPLICATE_TRANSACTION_ID": "duplicates"}


def txn_key() -> Column:
    return F.coalesce(F.col("transaction_id"), F.lit(""))


def pct(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, F.lit(100.0) * part / whole).otherwise(F.lit(0.0))


def severity_frame(spark) -> DataFrame:
    return spark.createDataFrame([(s,) for s in SEVERITY_ORDER], "severity string")


# ---------------------------------------------------------------- reports


def latest_reports(findings: DataFrame) -> DataFrame:
    """Per tenant the latest report (etl_run_id): latest created_at, ties to the larger run id."""
    reports = findings.groupBy("tenant_id", "etl_run_id").agg(
        F.max("created_at").alias("created_at"),
        F.count(F.lit(1)).alias("findings"),
        F.count_if(F.col("severity") == "error").alias("errors"),
        F.count_if(F.col("severity") == "warn").alias("warnings"),
    )
    return top_k(reports, ["tenant_id"], [F.desc("created_at"), F.desc("etl_run_id")], 1, "_r").drop("_r")


def findings_of_latest(findings: DataFrame) -> DataFrame:
    latest = latest_reports(findings).select("tenant_id", "etl_run_id")
    return findings.join(F.broadcast(latest), ["tenant_id", "etl_run_id"], "left_semi")


# ---------------------------------------------------------------- overview


def raw_id_counts(feed: DataFrame) -> DataFrame:
    """Distinct raw transaction ids per tenant (null as '', untrimmed)."""
    return feed.groupBy("tenant_id").agg(F.count_distinct(txn_key()).alias("raw_ids"))


def overview(feed: DataFrame, issues: DataFrame) -> DataFrame:
    raw = raw_id_counts(feed)
    iss = issues.groupBy("tenant_id").agg(F.count_distinct(txn_key()).alias("issue_ids"))
    both = raw.join(iss, "tenant_id", "full").fillna(0, subset=["raw_ids", "issue_ids"])
    return both.select(
        "tenant_id", "raw_ids", "issue_ids",
        F.greatest(F.col("raw_ids") - F.col("issue_ids"), F.lit(0)).alias("clean_ids"),
        pct(F.col("issue_ids"), F.col("raw_ids")).alias("issue_pct"),
    )


def by_severity(feed: DataFrame, issues: DataFrame) -> DataFrame:
    """Distinct transactions per severity (error, warn, info rows always present)."""
    ov = overview(feed, issues).select("tenant_id", "raw_ids")
    per = (
        issues.select("tenant_id", txn_key().alias("_id"), F.explode(F.array_distinct("severity")).alias("severity"))
        .filter(F.col("severity").isin(*SEVERITY_ORDER))
        .groupBy("tenant_id", "severity")
        .agg(F.count_distinct("_id").alias("transactions"))
    )
    grid = ov.crossJoin(F.broadcast(severity_frame(issues.sparkSession)))
    out = grid.join(per, ["tenant_id", "severity"], "left").fillna(0, subset=["transactions"])
    return out.select("tenant_id", "severity", "transactions", pct(F.col("transactions"), F.col("raw_ids")).alias("pct"))


def occurrences_by_rule(issues: DataFrame) -> DataFrame:
    return (
        issues.select("tenant_id", F.explode("issues").alias("rule"))
        .groupBy("tenant_id", "rule")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def rule_impact(feed: DataFrame, issues: DataFrame) -> DataFrame:
    raw = raw_id_counts(feed)
    per = (
        issues.select("tenant_id", txn_key().alias("_id"), F.explode(F.array_distinct("issues")).alias("rule"))
        .groupBy("tenant_id", "rule")
        .agg(F.count_distinct("_id").alias("transactions"))
    )
    out = per.join(raw, "tenant_id", "left").fillna(0, subset=["raw_ids"])
    return out.select("tenant_id", "rule", "transactions", pct(F.col("transactions"), F.col("raw_ids")).alias("pct"))


def issue_kpis(issues: DataFrame) -> DataFrame:
    return issues.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("issue_rows"), F.count_distinct(txn_key()).alias("transactions")
    )


# ---------------------------------------------------------------- pairs and roll-ups


def severity_pairs(issues: DataFrame) -> DataFrame:
    """(tenant, rule, severity) counts from the zipped lists; the shorter list pads with null."""
    z = issues.select("tenant_id", F.inline(F.arrays_zip(F.col("issues").alias("rule"), F.col("severity").alias("sev"))))
    return z.groupBy("tenant_id", "rule", F.col("sev").alias("severity")).agg(F.count(F.lit(1)).alias("count"))


def occurrences_by_severity(pairs: DataFrame) -> DataFrame:
    totals = pairs.groupBy("tenant_id").agg(F.sum("count").alias("_all"))
    per = pairs.filter(F.col("severity").isin(*SEVERITY_ORDER)).groupBy("tenant_id", "severity").agg(
        F.sum("count").alias("count")
    )
    grid = totals.crossJoin(F.broadcast(severity_frame(pairs.sparkSession)))
    out = grid.join(per, ["tenant_id", "severity"], "left").fillna(0, subset=["count"])
    return out.select("tenant_id", "severity", F.col("count").cast("bigint"), pct(F.col("count"), F.col("_all")).alias("pct"))


def top_rules(by_rule: DataFrame, k: int = TOP_RULES) -> DataFrame:
    w = Window.partitionBy("tenant_id")
    with_pct = by_rule.withColumn("pct", pct(F.col("occurrences"), F.sum("occurrences").over(w)))
    ranked = top_k(with_pct, ["tenant_id"], [F.desc("occurrences"), F.asc("rule")], k)
    return ranked.select("tenant_id", F.col("rank").cast("int"), "rule", "occurrences", "pct")


def rule_column_map(spark) -> DataFrame:
    rows = [(r, c) for r, cols in RULE_COLUMNS.items() for c in cols]
    return spark.createDataFrame(rows, "rule string, column_name string")


def by_column(by_rule: DataFrame, k: int = TOP_RULES) -> DataFrame:
    m = F.broadcast(rule_column_map(by_rule.sparkSession))
    counts = by_rule.join(m, "rule").groupBy("tenant_id", "column_name").agg(F.sum("occurrences").alias("count"))
    w = Window.partitionBy("tenant_id")
    with_pct = counts.withColumn("pct", pct(F.col("count"), F.sum("count").over(w)))
    ranked = top_k(with_pct, ["tenant_id"], [F.desc("count"), F.asc("column_name")], k)
    return ranked.select("tenant_id", F.col("rank").cast("int"), "column_name", F.col("count").cast("bigint"), "pct")


def severity_priority(sev: Column) -> Column:
    return (
        F.when(sev == "error", F.lit(0)).when(sev == "warn", F.lit(1)).when(sev == "info", F.lit(2)).otherwise(F.lit(3))
    )


def dominant_severity(pairs: DataFrame) -> DataFrame:
    """Per tenant, overall (rule null) and per rule, the most frequent severity.

    Ties resolve error, warn, info, then other texts alphabetically.
    """
    p = pairs.filter(F.col("severity").isNotNull())
    overall = p.groupBy("tenant_id", "severity").agg(F.sum("count").alias("count")).withColumn(
        "rule", F.lit(None).cast("string")
    )
    per_rule = p.filter(F.col("rule").isNotNull()).groupBy("tenant_id", "rule", "severity").agg(
        F.sum("count").alias("count")
    )
    both = overall.unionByName(per_rule)
    ranked = top_k(
        both, ["tenant_id", "rule"],
        [F.desc("count"), F.asc(severity_priority(F.col("severity"))), F.asc("severity")], 1, "_r",
    )
    return ranked.select("tenant_id", "rule", "severity", F.col("count").cast("bigint"))


def top_issues(feed: DataFrame, issues: DataFrame, findings: DataFrame, k: int = TOP_RULES) -> DataFrame:
    impact = rule_impact(feed, issues)
    ranked = top_k(impact, ["tenant_id"], [F.desc("transactions"), F.asc("rule")], k)
    pairs = severity_pairs(issues)
    sev = dominant_severity(pairs).filter(F.col("rule").isNotNull()).select("tenant_id", "rule", "severity")
    occ = occurrences_by_rule(issues)
    checks = F.create_map(*[F.lit(x) for kv in RULE_FINDING_CHECK.items() for x in kv])
    msgs = (
        findings_of_latest(findings)
        .groupBy("tenant_id", "check_name")
        .agg(F.min("message").alias("message"))
    )
    out = (
        ranked.join(sev, ["tenant_id", "rule"], "left")
        .join(occ, ["tenant_id", "rule"], "left")
        .withColumn("check_name", F.try_element_at(checks, F.col("rule")))
        .join(msgs, ["tenant_id", "check_name"], "left")
    )
    return out.select(
        "tenant_id", F.col("rank").cast("int"), "rule", "transactions", "pct", "severity",
        F.coalesce("occurrences", F.lit(0)).cast("bigint").alias("occurrences"), "message",
    )


# ---------------------------------------------------------------- lists and details


def rules_for_column(column: str) -> list[str]:
    return [r for r, cols in RULE_COLUMNS.items() if column in cols]


def issue_filter(severity: str | None = None, rule: str | None = None, column: str | None = None,
                 transaction_id: str | None = None) -> Column:
    cond = F.lit(True)
    if severity:
        cond = cond & F.array_contains("severity", severity)
    if rule:
        cond = cond & F.array_contains("issues", rule)
    if column:
        rules = rules_for_column(column)
        if rules:
            cond = cond & F.arrays_overlap("issues", F.array(*[F.lit(r) for r in rules]))
    if transaction_id is not None:
        cond = cond & (F.col("transaction_id") == transaction_id)
    return cond


def issues_page(issues: DataFrame, tenant_id: int, page: int, size: int, **filters) -> DataFrame:
    """A page of matching issue rows, newest first, with the matching total on each row."""
    rows = issues.filter((F.col("tenant_id") == tenant_id) & issue_filter(**filters))
    order = [F.col("detected_at").desc_nulls_last(), F.asc("transaction_id"), F.asc("etl_run_id")]
    total = rows.agg(F.count(F.lit(1)).alias("total"))
    got = take_page(rows, order, (page - 1) * size, size)
    return got.crossJoin(total).select("pos", "transaction_id", "issues", "severity", "detected_at", "etl_run_id", "total")


def latest_detail(issues: DataFrame) -> DataFrame:
    """The latest record per (tenant, transaction): by detected_at, then run id.

    A max_by aggregation, so the large group of rows without an id is reduced
    in partial aggregation on every task instead of in one window partition.
    """
    cols = [c for c in issues.columns if c not in ("tenant_id", "transaction_id")]
    picked = issues.groupBy("tenant_id", "transaction_id").agg(
        F.max_by(F.struct(*cols), F.struct("detected_at", "etl_run_id")).alias("_r")
    )
    return picked.select("tenant_id", "transaction_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def weekly_trend(issues: DataFrame) -> DataFrame:
    return issues.groupBy("tenant_id", week_start(F.col("detected_at")).alias("week")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def column_filter_counts(issues: DataFrame, column: str) -> DataFrame:
    rows = issues.filter(issue_filter(column=column))
    return rows.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(txn_key()).alias("transactions")
    )


def report_changes(findings: DataFrame) -> DataFrame:
    """Each quality report against the tenant's report before it, finding by finding.

    A pair of check and column counts for its own report and, as what was
    known before, for the tenant's next one; one aggregation then lines both
    up. Of several findings for a pair, the worst severity and highest metric
    count. A tenant's first report has nothing to be compared with.
    """
    report, pair = ["tenant_id", "etl_run_id"], ["check_name", "column_name"]
    in_time = Window.partitionBy("tenant_id").orderBy("at", "etl_run_id")
    runs = findings.groupBy(*report).agg(F.max("created_at").alias("at")).select(
        *report, F.lag("etl_run_id").over(in_time).alias("before"), F.lead("etl_run_id").over(in_time).alias("after")
    )
    levels = F.array(*map(F.lit, ("info", "warn", "error")))
    rank = F.array_position(levels, F.col("severity"))
    pairs = findings.groupBy(*report, *pair).agg(F.max(rank).alias("rank"), F.max("metric").alias("metric")).join(runs, report)
    own = pairs.filter("before is not null").select(*report, F.col("before").alias("previous_run_id"), *pair, F.struct("rank", "metric").alias("now"), F.lit(None).alias("old"))
    known = pairs.filter("after is not null").select(
        "tenant_id", F.col("after").alias("etl_run_id"), F.col("etl_run_id").alias("previous_run_id"), *pair, F.lit(None).alias("now"), F.struct("rank", "metric").alias("old")
    )
    both = own.unionByName(known).groupBy(*report, "previous_run_id", *pair).agg(F.max("now").alias("now"), F.max("old").alias("old"))
    change = (
        F.when(F.col("old").isNull(), "new").when(F.col("now").isNull(), "resolved")
        .when(F.col("now.rank") > F.col("old.rank"), "worse").when(F.col("now.rank") < F.col("old.rank"), "better").otherwise("same")
    )
    name = lambda side: F.get(levels, (F.col(f"{side}.rank") - 1).cast("int"))
    return both.select(
        *report, "previous_run_id", *pair, change.alias("change"), name("now").alias("severity"), name("old").alias("previous_severity"),
        F.col("now.metric").alias("metric"), F.col("old.metric").alias("previous_metric"),
    )

"""Quality analytics jobs over the issue-detail table and report findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import issues as I
from ledgerlens.plans.context import LoadContext
from ledgerlens.sources.tables import Tables

PAGE_TENANT = 1
PAGE_SEVERITY = "error"
PAGE_RULE = "PRICE_MISMATCH"
PAGE_NUMBER = 2
PAGE_SIZE = 25
FILTER_COLUMN = "country"
FINDING_SEVERITY = "warn"
FINDING_CHECK = "parse_failure"


def latest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest quality report of each tenant with its finding counts."""
    return I.latest_reports(Tables(spark, data_dir).findings_log).select(
        "tenant_id", "etl_run_id", "created_at", "findings", "errors", "warnings"
    )


def quality_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw and issue transactions per tenant, clean remainder and issue share."""
    t = Tables(spark, data_dir)
    return I.overview(LoadContext(spark, data_dir).audited, t.issue_log)


def issues_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct transactions per severity with share of raw transactions."""
    t = Tables(spark, data_dir)
    return I.by_severity(LoadContext(spark, data_dir).audited, t.issue_log)


def issues_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each rule code per tenant."""
    return I.occurrences_by_rule(Tables(spark, data_dir).issue_log)


def rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct transactions affected by each rule per tenant."""
    t = Tables(spark, data_dir)
    return I.rule_impact(LoadContext(spark, data_dir).audited, t.issue_log)


def issues_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """One page of a tenant's issue list filtered by severity and rule."""
    return I.issues_page(
        Tables(spark, data_dir).issue_log, PAGE_TENANT, PAGE_NUMBER, PAGE_SIZE,
        severity=PAGE_SEVERITY, rule=PAGE_RULE,
    )


def issue_detail_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest issue record of every transaction."""
    return I.latest_detail(Tables(spark, data_dir).issue_log).select(
        "tenant_id", "transaction_id", "issues", "severity", "raw_columns", "detected_at", "etl_run_id"
    )


def issues_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue rows and distinct affected transactions per tenant."""
    return I.issue_kpis(Tables(spark, data_dir).issue_log)


def rule_severity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of (rule, severity) pairs of the parallel lists."""
    return I.severity_pairs(Tables(spark, data_dir).issue_log)


def occurrences_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences per severity with share of all occurrences."""
    return I.occurrences_by_severity(I.severity_pairs(Tables(spark, data_dir).issue_log))


def top_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top eight rules by occurrences per tenant."""
    return I.top_rules(I.occurrences_by_rule(Tables(spark, data_dir).issue_log))


def issues_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences attributed to source columns, top eight per tenant."""
    return I.by_column(I.occurrences_by_rule(Tables(spark, data_dir).issue_log))


def issues_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly issue rows per tenant (weeks start on Sunday)."""
    return I.weekly_trend(Tables(spark, data_dir).issue_log)


def top_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dominant severity per tenant overall and per rule."""
    return I.dominant_severity(I.severity_pairs(Tables(spark, data_dir).issue_log))


def top_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top eight rules by affected transactions with severity, occurrences and message."""
    t = Tables(spark, data_dir)
    return I.top_issues(LoadContext(spark, data_dir).audited, t.issue_log, t.findings_log)


def issues_by_column_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue rows and transactions touching one source column."""
    return I.column_filter_counts(Tables(spark, data_dir).issue_log, FILTER_COLUMN)


def findings_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings of each tenant's latest report filtered by severity and check."""
    f = I.findings_of_latest(Tables(spark, data_dir).findings_log)
    return f.filter((F.col("severity") == FINDING_SEVERITY) & (F.col("check_name") == FINDING_CHECK)).select(
        "tenant_id", "etl_run_id", "finding_id", "column_name", "severity", "message", "metric"
    )


def quality_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which findings of every quality report are new, resolved, worse or better than in the report before."""
    return I.report_changes(Tables(spark, data_dir).findings_log)

"""The batch load: raw feed to raw audit, fact tables, issue detail and reports.

Every upload of a batch is processed in one set of Spark jobs instead of a
loop over files. An upload is evaluated on its own (duplicates and the
learned city map see only that upload), as a load of that single file
would. A load replaces its tenant's facts, so only those of the tenant's last
upload in arrival order (received_at, then id) are written.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dictionaries import DRY_RUN_ROWS, FEED_COLUMNS
from ledgerlens.functions.parsing import parse_decimal, parse_flag, parse_order_date
from ledgerlens.functions.text import trim_ws
from ledgerlens.operators import facts as FX
from ledgerlens.operators.headers import missing_names
from ledgerlens.operators.positions import first_n
from ledgerlens.operators.routing import audited_feed, issue_detail_rows, raw_audit_rows
from ledgerlens.operators.rules import evaluate_rules, learned_city_country
from ledgerlens.operators.sizing import checked_broadcast
from ledgerlens.plans.context import LoadContext
from ledgerlens.plans.quality import findings_frame, finished_runs, summary_frame
from ledgerlens.session import new_run_dir
from ledgerlens.sources.warehouse import Warehouse

PER_UPLOAD = ["tenant_id", "upload_id"]


def _runs(ctx: LoadContext) -> DataFrame:
    """One row per upload, with the error that makes it fail: required columns that its header lacks."""
    rows = ctx.feed.groupBy("upload_id").agg(F.count(F.lit(1)).alias("rows"))
    missing = F.coalesce("missing", F.array(*map(F.lit, FEED_COLUMNS)))
    error = F.when(~F.col("dry_run") & (F.size(missing) > 0), missing_error(missing))
    return (
        ctx.tables.uploads.join(rows, "upload_id", "left").join(missing_names(ctx.tables.upload_headers), "upload_id", "left")
        .select(F.col("upload_id").alias("run_id"), "tenant_id", "received_at", "dry_run", F.coalesce("rows", F.lit(0)).alias("rows"), error.alias("error"))
    )


def missing_error(names: Column) -> Column:
    return F.concat(F.lit("CSV is missing required columns: "), F.array_join(names, ", "))


def last_runs(runs: DataFrame) -> DataFrame:
    """The last run of every tenant, by arrival; a tenant's runs are pre-aggregated, not sorted."""
    return runs.groupBy("tenant_id").agg(F.max_by("run_id", F.struct("received_at", "run_id")).alias("run_id"))


def evaluate_per_upload(rows: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Loaded rows with rule flags, each upload evaluated on its own."""
    return evaluate_rules(rows, stored_ids, learned_city_country(rows, ["upload_id"]), PER_UPLOAD, ["upload_id"])


def run_batch_load(ctx: LoadContext, wh: Warehouse) -> None:
    """Load every upload into the warehouse; facts are written for each tenant's last upload only."""
    runs = _runs(ctx).persist(StorageLevel.MEMORY_AND_DISK)
    wh.log_runs(runs.withColumn("status", F.lit("running")).withColumn("error", F.lit(None)), entry=1)
    wh.append("raw_audit", raw_audit_rows(ctx.audited, ctx.run_ts), "tenant_id")

    flagged = evaluate_per_upload(ctx.loaded, ctx.tables.stored_txn_ids).persist(StorageLevel.MEMORY_AND_DISK)
    loads = runs.filter("not dry_run")
    wh.replace("issue_detail", issue_detail_rows(flagged, ctx.run_ts), "etl_run_id", loads.select(F.col("run_id").alias("etl_run_id")))
    last = checked_broadcast(last_runs(loads).select(F.col("run_id").alias("upload_id")))
    wh.replace_facts(FX.select_typed(flagged.join(last, "upload_id", "left_semi"), ctx.run_ts, "issues", "severity", "is_issue"), loads)

    typed = FX.select_typed(flagged, ctx.run_ts).persist(StorageLevel.MEMORY_AND_DISK)
    ended = finished_runs(runs, typed).persist(StorageLevel.MEMORY_AND_DISK)
    write_reports(ctx, typed, ended, wh)
    wh.log_runs(ended, entry=2)
    for frame in (typed, flagged, ended, runs):
        frame.unpersist()


def write_reports(ctx: LoadContext, typed: DataFrame, ended: DataFrame, wh: Warehouse) -> None:
    """Quality report (one row per run) and findings, both with the run's status, replaced per run."""
    status = checked_broadcast(ended.select(F.col("run_id").alias("upload_id"), "status"))
    keys = ended.select(F.col("run_id").alias("upload_id"))
    wh.replace("quality_report", summary_frame(ctx, typed).join(status, "upload_id"), "upload_id", keys)
    wh.replace("findings", findings_frame(ctx, typed).join(status, "upload_id"), "upload_id", keys)


def loaded_warehouse(spark: SparkSession, data_dir: str, run_ts: dt.datetime = FX.DEFAULT_RUN_TS) -> Warehouse:
    """A new warehouse into which every upload was loaded."""
    ctx = LoadContext(spark, data_dir, run_ts)
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    run_batch_load(ctx, wh)
    return wh


LOAD_COLUMNS = [
    "upload_id", "line_no", "tenant_id", "owner_user_id", "transaction_id", "customer_id", "country", "city",
    "category", "quantity", "unit_price", "total_amount", "amount", "order_date", "issues", "severity",
]


def transaction_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every upload; return each tenant's current all-facts rows with their issue lists."""
    return loaded_warehouse(spark, data_dir).read("facts_all").select(*LOAD_COLUMNS)


def tenant_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tenant: the upload its facts come from and how that upload's rows split."""
    wh = loaded_warehouse(spark, data_dir)
    counts = wh.read("facts_all").groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("all_rows"),
        F.count_if(~F.col("is_issue")).alias("clean_rows"),
        F.count_if(F.col("is_issue")).alias("issue_rows"),
    )
    last = last_runs(wh.run_status().filter("status != 'dry_run'"))
    out = last.join(counts, "tenant_id", "left").fillna(0, subset=["all_rows", "clean_rows", "issue_rows"])
    return out.select("tenant_id", F.col("run_id").alias("last_upload_id"), "all_rows", "clean_rows", "issue_rows")


def run_log_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both run-log entries of every upload of a batch load: at its start and at its end."""
    log = loaded_warehouse(spark, data_dir).read("run_log")
    return log.select(F.col("run_id").alias("upload_id"), "entry", "tenant_id", "status", "logged_at", "error")


def _reported(spark: SparkSession, data_dir: str, reports: bool) -> Warehouse:
    """A warehouse with the run log, and if asked for the reports, of all uploads, but without their facts."""
    ctx = LoadContext(spark, data_dir)
    wh = Warehouse(spark, new_run_dir(spark, "reports"))
    runs = _runs(ctx)
    wh.log_runs(runs.withColumn("status", F.lit("running")).withColumn("error", F.lit(None)), entry=1)
    ended = finished_runs(runs, ctx.typed).persist(StorageLevel.MEMORY_AND_DISK)
    if reports:
        write_reports(ctx, ctx.typed, ended, wh)
    wh.log_runs(ended, entry=2)
    ended.unpersist()
    return wh


def run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final status of every load run: dry_run, failed, warning or success."""
    return _reported(spark, data_dir, reports=False).run_status().select(F.col("run_id").alias("upload_id"), "tenant_id", "status", "rows")


def quality_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load run, the findings list of its quality report."""
    return _reported(spark, data_dir, reports=True).read("findings")


def raw_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw audit rows written by a load of the feed."""
    ctx = LoadContext(spark, data_dir)
    wh = Warehouse(spark, new_run_dir(spark, "raw-audit"))
    wh.append("raw_audit", raw_audit_rows(ctx.audited, ctx.run_ts), "tenant_id")
    return wh.read("raw_audit").select(
        "tenant_id", "etl_run_id", "ingested_at", "transaction_id", "customer_id", "country", "quantity",
        "unit_price", "order_date", "total_amount",
    )


def rebuild_facts(ctx: LoadContext, wh: Warehouse) -> None:
    """Restore every tenant's facts from the stored raw audit rows of its last upload that can be loaded.

    Neither the feed nor the source files are read, and the raw audit stays as
    it is. A tenant without such an upload ends up without facts.
    """
    loads = ctx.tables.uploads.filter("not dry_run").withColumnRenamed("upload_id", "run_id")
    complete = missing_names(ctx.tables.upload_headers).filter(F.size("missing") == 0).select(F.col("upload_id").alias("run_id"))
    last = checked_broadcast(last_runs(loads.join(complete, "run_id", "left_semi")).select(F.col("run_id").alias("etl_run_id")))
    rows = audited_feed(wh.read("raw_audit").join(last, "etl_run_id", "left_semi"))
    dim = rows.groupBy("upload_id").agg((F.count("transaction_id") == 0).alias("all_ids_null"))
    dim = checked_broadcast(dim.join(ctx.tables.uploads.select("upload_id", "initiated_by"), "upload_id"))
    flagged = evaluate_per_upload(FX.attach_uploads(rows, dim, ctx.owners), ctx.tables.stored_txn_ids)
    wh.replace_facts(FX.select_typed(flagged, ctx.run_ts, "issues", "severity", "is_issue"), loads)


def rebuild_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts of every tenant, restored from the raw audit alone."""
    ctx = LoadContext(spark, data_dir)
    wh = Warehouse(spark, new_run_dir(spark, "rebuild"))
    wh.append("raw_audit", raw_audit_rows(ctx.audited, ctx.run_ts), "tenant_id")
    rebuild_facts(ctx, wh)
    return wh.read("facts_all").select(*[c for c in LOAD_COLUMNS if c != "line_no"])


def issue_detail_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue-detail records of every flagged row, written so that a re-run replaces its run."""
    ctx = LoadContext(spark, data_dir)
    wh = Warehouse(spark, new_run_dir(spark, "issue-detail"))
    runs = ctx.tables.uploads.select(F.col("upload_id").alias("etl_run_id"))
    wh.replace("issue_detail", issue_detail_rows(ctx.flagged, ctx.run_ts), "etl_run_id", runs)
    return wh.read("issue_detail").select(
        "tenant_id", "transaction_id", "issues", "severity", "raw_columns", "detected_at", "etl_run_id"
    )


def dry_run_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the first 50,000 rows of each dry-run upload; only a run-log entry is written."""
    ctx = LoadContext(spark, data_dir)
    rows = first_n(ctx.rows.filter(F.col("dry_run")), DRY_RUN_ROWS)
    parsers = {c: parse_decimal for c in FX.NUMERIC_COLUMNS}
    parsers["order_date"] = parse_order_date
    parsers["is_returning_customer"] = parse_flag
    aggs = [F.count(F.lit(1)).alias("rows_read")]
    for c in FEED_COLUMNS:
        blank = F.coalesce(trim_ws(F.col(c)), F.lit("")) == ""
        aggs.append(F.count_if(blank).alias(f"m__{c}"))
        if c in parsers:
            aggs.append(F.count_if(~blank & parsers[c](F.col(c)).isNull()).alias(f"p__{c}"))
    wide = rows.groupBy("upload_id").agg(*aggs)
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"m__{c}").alias("missing"),
                 (F.col(f"p__{c}") if c in parsers else F.lit(None).cast("bigint")).alias("parse_failures"))
        for c in FEED_COLUMNS
    ]))
    profile = wide.select("upload_id", "rows_read", cells.alias("_c")).select(
        "upload_id", "_c.column_name", "rows_read", "_c.missing", "_c.parse_failures"
    )
    wh = Warehouse(spark, new_run_dir(spark, "dry-run"))
    dry = _runs(ctx).filter(F.col("dry_run"))
    for entry, status in ((1, "running"), (2, "dry_run")):
        wh.log_runs(dry.withColumn("status", F.lit(status)), entry)
    return profile

"""Stored facts, what is kept of past loads, and jobs about customers."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.operators import analytics as AN
from ledgerlens.operators import customers as C
from ledgerlens.operators.issues import report_changes
from ledgerlens.plans.context import LoadContext
from ledgerlens.plans.stored import SOURCES, StoredContext


def test_changed_input_is_loaded_anew(spark, small_dir, tmp_path):
    for name in SOURCES:
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    facts = StoredContext(spark, str(tmp_path)).facts
    assert facts.count() == LoadContext(spark, small_dir).facts.count()
    assert StoredContext(spark, str(tmp_path)).facts.inputFiles() == facts.inputFiles()
    spark.read.parquet(f"{small_dir}/txn_feed.parquet").limit(0).write.mode("append").parquet(f"{tmp_path}/txn_feed.parquet")
    assert not set(StoredContext(spark, str(tmp_path)).facts.inputFiles()) & set(facts.inputFiles())


def test_a_row_of_another_tenant_is_reported(spark):
    facts = spark.createDataFrame([(1, "a"), (1, None), (2, "b")], "tenant_id long, transaction_id string")
    shown = spark.createDataFrame([(1, "a"), (1, "b"), (1, None), (2, None)], "tenant_id long, transaction_id string")
    assert {tuple(r) for r in AN.foreign_rows(shown, facts).collect()} == {(1, "b"), (2, None)}


def test_profile_combines_the_latest_known_values(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    rows = [
        (1, "c", day(3), day(9), 7, 1, None, "new@x", 5.0),
        (1, "c", day(2), day(9), 7, 2, "Ann", "old@x", None),
        (1, "c", None, day(9), 7, 3, "Undated", "", 1.0),
        (2, "c", None, day(9), 8, 1, None, None, None),
        (2, "", day(1), day(9), 8, 2, "nobody", None, 9.0),
    ]
    df = spark.createDataFrame(rows, "tenant_id long, customer_id string, order_date timestamp_ntz, received_at timestamp_ntz, upload_id long, line_no long, customer_name string, email string, amount double")
    for c in ("phone", "country", "city", "postal_code", "tier"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    got = {r.tenant_id: r for r in C.profiles(df).collect()}
    assert (got[1].customer_name, got[1].email, got[1].orders, got[1].revenue, got[1].first_order) == ("Ann", "new@x", 3, 6.0, day(2))
    assert (got[2].customer_name, got[2].orders, got[2].revenue, got[2].last_order) == (None, 1, 0.0, None)


def test_retention_counts_a_customer_once_a_month(spark):
    rows = [(1, "a", dt.datetime(2023, 12, 31), 1.0), (1, "a", dt.datetime(2024, 2, 1), 2.0), (1, "a", dt.datetime(2024, 2, 9), None), (1, "b", dt.datetime(2023, 12, 1), 4.0), (1, "b", None, 8.0)]
    got = C.retention(spark.createDataFrame(rows, "tenant_id long, customer_id string, order_date timestamp_ntz, amount double"))
    assert sorted((r.months_later, r.cohort_size, r.active, r.retention, r.revenue) for r in got.collect()) == [(0, 2, 2, 1.0, 5.0), (2, 2, 1, 0.5, 2.0)]


def test_findings_are_compared_with_the_report_before(spark):
    at = lambda n: dt.datetime(2024, 1, n)
    rows = [
        (1, 5, at(1), "nulls", None, "warn", 0.2), (1, 5, at(1), "types", "price", "info", None), (1, 5, at(1), "gone", "x", "error", 1.0),
        (1, 3, at(2), "nulls", None, "info", 0.1), (1, 3, at(2), "nulls", None, "error", None), (1, 3, at(2), "types", "price", "info", 0.3), (1, 3, at(2), "fresh", "y", "warn", 0.5),
    ]
    got = report_changes(spark.createDataFrame(rows, "tenant_id long, etl_run_id long, created_at timestamp_ntz, check_name string, column_name string, severity string, metric double"))
    assert {r.check_name: (r.etl_run_id, r.previous_run_id, r.change, r.severity, r.previous_severity, r.metric, r.previous_metric) for r in got.collect()} == {
        "nulls": (3, 5, "worse", "error", "warn", 0.1, 0.2),
        "types": (3, 5, "same", "info", "info", 0.3, None),
        "gone": (3, 5, "resolved", None, "error", None, 1.0),
        "fresh": (3, 5, "new", "warn", None, 0.5, None),
    }

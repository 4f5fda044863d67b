"""Batch load invariants and the streaming ingest, on data the tests build or the small scale."""

import datetime as dt
import tempfile

import pytest

from ledgerlens.functions.dictionaries import FEED_COLUMNS
from ledgerlens.plans import load as ld
from ledgerlens.plans.context import LoadContext
from ledgerlens.sources.warehouse import Warehouse


def test_batch_load_invariants(spark, small_dir):
    ctx = LoadContext(spark, small_dir)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    ld.run_batch_load(ctx, wh)
    all_rows, clean, issue = (wh.read(f"facts_{name}") for name in ("all", "clean", "issue"))
    assert all_rows.count() == clean.count() + issue.count() > 0
    key = ["upload_id", "line_no"]
    assert clean.select(*key).intersect(issue.select(*key)).count() == 0
    # every run has an entry at its start and one at its end, which is its status
    log, status = wh.read("run_log"), wh.run_status()
    n = ctx.tables.uploads.count()
    assert log.filter("entry = 1 and status = 'running' and error is null").count() == log.filter("entry = 2").count() == status.count() == n
    assert status.filter("status = 'running' or (status = 'failed') != (error is not null)").count() == 0
    reports = wh.read("quality_report").select("upload_id", "status").collect()
    assert reports and {r.status for r in reports} <= {"success", "warning"}
    # a second load of the same uploads replaces facts and issue detail, and only adds to the raw audit
    before = {name: wh.read(name).count() for name in ("facts_all", "issue_detail", "raw_audit")}
    ld.run_batch_load(ctx, wh)
    assert {name: wh.read(name).count() for name in before} == before | {"raw_audit": 2 * before["raw_audit"]}


def _feed_rows(upload_id, ids):
    base = {c: "" for c in FEED_COLUMNS}
    base.update(country="Germany", city="Berlin", postal_code="10115", quantity="1", unit_price="5",
                total_amount="5", order_date="2024-01-01", status="Pending", payment_method="Cash",
                category="software", department="it", region_code="EU")
    out = []
    for i, tid in enumerate(ids):
        row = {**base, "transaction_id": tid, "customer_id": f"C{i}"}
        out.append((upload_id, i + 2, 1, *[row[c] for c in FEED_COLUMNS]))
    return out


@pytest.fixture
def dims(spark, tmp_path):
    """Made-up dimension tables: uploads 1 to 3 of one tenant."""
    path = tmp_path / "dims"
    spark.createDataFrame(
        [(i, 1, f"{i}.csv", dt.datetime(2024, 1, i), None, False) for i in (1, 2, 3)],
        "upload_id long, tenant_id long, file_name string, received_at timestamp_ntz, initiated_by long, dry_run boolean",
    ).write.parquet(str(path / "uploads.parquet"))
    spark.createDataFrame(
        [(u, i + 1, c) for u in (1, 2, 3) for i, c in enumerate(FEED_COLUMNS)], "upload_id long, position int, header string"
    ).write.parquet(str(path / "upload_headers.parquet"))
    spark.createDataFrame(
        [(11, 1, "normal", "x@example.test", None, True, dt.datetime(2023, 1, 1))],
        "user_id long, tenant_id long, role string, email string, full_name string, is_active boolean, created_at timestamp_ntz",
    ).write.parquet(str(path / "tenant_users.parquet"))
    spark.createDataFrame([], "transaction_id string, tenant_id long, stored_at timestamp_ntz").write.parquet(
        str(path / "stored_txn_ids.parquet"))
    return str(path)

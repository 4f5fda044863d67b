"""Operators without a SQL statement, checked against brute force or exact results."""

import math
import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import adhoc as A
from ledgerlens.operators import analytics as AN
from ledgerlens.operators import positions
from ledgerlens.operators import quality as Q
from ledgerlens.plans import analytics as plans_an
from ledgerlens.plans import load as plans_load
from ledgerlens.plans.context import LoadContext


def test_first_n_counts_copies_by_position(spark, monkeypatch):
    monkeypatch.setattr(positions, "LINE_BUCKET", 4)
    rng = random.Random(7)
    rows = []
    for upload in (1, 2, 3):
        for line in range(2, 2 + rng.randint(0, 40)):
            for _ in range(rng.choice([1, 1, 1, 2, 3])):
                rows.append((upload, line + rng.choice([0, 0, 5]), f"v{line}"))
    df = spark.createDataFrame(rows, "upload_id long, line_no long, v string")
    for n in (1, 5, 17, 30, 1000):
        got = sorted((r[0], r[1]) for r in positions.first_n(df, n).select("upload_id", "line_no").collect())
        want = []
        for upload in (1, 2, 3):
            ordered = sorted((u, ln) for u, ln, _ in rows if u == upload)
            want += ordered[:n]
        assert got == sorted(want), n


def test_deep_page_equals_shallow_page(spark, monkeypatch):
    df = spark.range(0, 5000).select(
        (F.col("id") % 97).cast("long").alias("k"), F.col("id").cast("string").alias("transaction_id"),
        F.lit(1).cast("long").alias("upload_id"), F.col("id").alias("line_no"),
        F.when(F.col("id") % 11 == 0, F.lit(None)).otherwise(F.timestamp_seconds(F.col("id") * 3600))
        .cast("timestamp_ntz").alias("order_date"),
    )
    order = AN.page_order()
    shallow = [tuple(r) for r in AN.page(df, order, 2400, 100).orderBy("pos").collect()]
    monkeypatch.setattr(AN, "SHALLOW_PAGE_ROWS", 10)
    deep = [tuple(r) for r in AN.page(df.repartition(7), order, 2400, 100).orderBy("pos").collect()]
    assert len(shallow) == 100 and [r[-1] for r in shallow] == list(range(2401, 2501))
    assert sorted(shallow, key=lambda r: r[-1]) == sorted(deep, key=lambda r: r[-1])


@pytest.mark.parametrize(
    "query",
    [
        A.AdHocQuery(metrics=[], dimensions=["country"]),
        A.AdHocQuery(metrics=["revenue"], dimensions=[]),
        A.AdHocQuery(metrics=["revenue"], dimensions=["country", "city", "tier", "category"]),
        A.AdHocQuery(metrics=["profit"], dimensions=["country"]),
        A.AdHocQuery(metrics=["revenue"], dimensions=["planet"]),
        A.AdHocQuery(metrics=["revenue"], dimensions=["order_date"], grain="year"),
    ],
)
def test_adhoc_rejects_bad_requests_before_planning(spark, query):
    with pytest.raises(ValueError):
        A.grouped(spark.range(1), query)


def test_adhoc_sort_key_falls_back_to_first_metric():
    q = A.AdHocQuery(metrics=["orders", "revenue"], dimensions=["country"], sort_by="nope", limit=500, offset=-3)
    assert q.sort_key() == "orders" and q.page_limit == 500 and q.page_offset == 0
    q.limit = 501  # refused, not cut
    with pytest.raises(ValueError):
        q.validate()


def test_pivot_fills_missing_cells(spark):
    df = spark.createDataFrame(
        [("DE", "a", 1.0), ("DE", "a", 2.0), (None, "b", 5.0), ("FR", "c", None), ("FR", "z", 9.0)],
        "country string, category string, total_amount double",
    )
    got = {(r[0], r[1]): r[2] for r in A.pivot(df, "country", "category", ["a", "b", "c"]).collect()}
    assert got == {
        ("DE", "a"): 3.0, ("DE", "b"): 0.0, ("DE", "c"): 0.0,
        ("Unknown", "a"): 0.0, ("Unknown", "b"): 5.0, ("Unknown", "c"): 0.0,
        ("FR", "a"): 0.0, ("FR", "b"): 0.0, ("FR", "c"): 0.0,
    }


def test_approximate_kpis_close_to_exact(spark, small_dir):
    approx = {r["tenant_id"]: r for r in plans_an.kpis_approx(spark, small_dir).collect()}
    exact = {r["tenant_id"]: r for r in plans_an.kpis(spark, small_dir).filter("scope = 'all'").collect()}
    assert approx.keys() == exact.keys()
    for t, e in exact.items():
        a = approx[t]
        assert a["orders"] == e["orders"] and math.isclose(a["revenue"], e["revenue"], rel_tol=1e-9)
        if e["unique_customers"] < 100:
            assert a["unique_customers_approx"] == e["unique_customers"]
        else:
            assert abs(a["unique_customers_approx"] - e["unique_customers"]) <= 0.05 * e["unique_customers"]


def test_approximate_quartiles_within_one_percent_rank(spark, small_dir):
    typed = LoadContext(spark, small_dir).typed
    approx = {(r["tenant_id"], r["column_name"]): r for r in Q.iqr_outliers_approx(typed).collect()}
    exact = {(r["tenant_id"], r["column_name"]): r for r in Q.iqr_outliers(typed).collect()}
    assert approx.keys() == exact.keys()
    for key, e in exact.items():
        a = approx[key]
        assert a["n"] == e["n"]
        vals = sorted(
            r[0] for r in typed.filter(F.col("tenant_id") == key[0]).select(key[1]).dropna().collect()
        )
        n = len(vals)
        for q, p in ((a["q1"], 0.25), (a["q3"], 0.75)):
            lo, hi = vals.index(q), n - 1 - vals[::-1].index(q)
            target = math.floor(p * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
        iqr = a["q3"] - a["q1"]
        lower, upper = a["q1"] - 1.5 * iqr, a["q3"] + 1.5 * iqr
        assert a["outliers"] == sum(1 for v in vals if v < lower or v > upper)


def test_exact_quartiles_match_positions(spark):
    # n divisible by four: positions floor(0.25 n) = 1 and floor(0.75 n) = 3 of [1, 2, 3, 4]
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 3.0), (1, 4.0), (2, 5.0)], "tenant_id long, quantity double")
    df = df.withColumn("price", F.col("quantity")).withColumn("amount", F.col("quantity"))
    got = {(r["tenant_id"], r["column_name"]): (r["q1"], r["q3"], r["n"]) for r in Q.iqr_outliers(df).collect()}
    assert got[(1, "quantity")] == (2.0, 4.0, 4)
    assert got[(2, "amount")] == (5.0, 5.0, 1)


def test_kpis_owner_rows_add_up(spark, small_dir):
    totals = plans_an.isolation_totals(spark, small_dir).collect()
    per_tenant = {r["tenant_id"]: r["rows"] for r in totals if r["owner_user_id"] is None}
    summed = {}
    for r in totals:
        if r["owner_user_id"] is not None:
            summed[r["tenant_id"]] = summed.get(r["tenant_id"], 0) + r["rows"]
    assert per_tenant == summed
    assert plans_an.isolation_audit(spark, small_dir).count() == 0


def test_run_status_covers_every_upload(spark, small_dir):
    status = plans_load.run_status(spark, small_dir)
    uploads = LoadContext(spark, small_dir).tables.uploads
    assert status.count() == uploads.count()
    assert {r[0] for r in status.select("status").distinct().collect()} <= {"success", "warning", "dry_run", "failed"}

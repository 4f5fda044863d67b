"""Replaced rows are gone for readers, whatever the new version holds."""

import pytest

from ledgerlens.sources.warehouse import Warehouse


def rows_of(wh, name, *columns):
    return sorted(tuple(r) for r in wh.read(name).select(*columns).collect())


def test_replacing_leaves_no_old_rows(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    make = lambda rows: spark.createDataFrame(rows, "tenant_id long, month string, n int")
    keys = lambda *ids: spark.createDataFrame([(i,) for i in ids], "tenant_id long")
    wh.replace("t", make([(1, "a", 1), (1, "b", 2), (2, "a", 3)]), "tenant_id", keys(1, 2), "tenant_id", "month")
    wh.replace("t", make([(1, "a", 4)]), "tenant_id", keys(1), "tenant_id", "month")  # a month less
    assert rows_of(wh, "t", "tenant_id", "month", "n") == [(1, "a", 4), (2, "a", 3)]
    wh.replace("t", make([]), "tenant_id", keys(2), "tenant_id", "month")  # nothing at all
    again = Warehouse(spark, str(tmp_path))
    assert rows_of(again, "t", "n") == [(4,)] and dict(again.read("t").dtypes)["tenant_id"] == "bigint"


def test_rows_without_an_entry_stay_unseen(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.append("t", spark.range(2))
    spark.range(5).write.parquet(wh.path("t") + "/version=7")  # a write that never got as far as its entry
    wh.append("t", spark.range(3).selectExpr("id", "id * 2 AS twice"))
    assert sorted((r.id, r.twice or 0) for r in wh.read("t").collect()) == [(0, 0), (0, 0), (1, 0), (1, 2), (2, 4)]
    assert not wh.exists("other")
    with pytest.raises(ValueError):
        wh.read("other")

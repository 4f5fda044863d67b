"""Wide feed rows are moved between tasks no more than needed."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.dictionaries import FEED_COLUMNS
from ledgerlens.operators.analytics import timeseries
from ledgerlens.operators.quality import profile_columns
from ledgerlens.operators.rules import duplicate_keys, evaluate_rules, id_key, learned_city_country, with_duplicate_flag
from ledgerlens.plans.facts import fallback_ids
from ledgerlens.session import SCAN_BYTES
from ledgerlens.sources import tables
from ledgerlens.sources.tables import FEED_SCHEMA


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_small_tables(spark):
    """Every table counts as large, as it would be in a large deployment."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def feed(spark, ids):
    return spark.createDataFrame([(u, n, 1, i, *[None] * (len(FEED_COLUMNS) - 1)) for n, (u, i) in enumerate(ids)], FEED_SCHEMA)


def test_rules_shuffle_raw_columns_only(spark, no_small_tables):
    assert FEED_COLUMNS[0] == "transaction_id"
    rows = feed(spark, [(1, "a"), (1, "a"), (1, "b"), (2, None)])
    stored = spark.createDataFrame([("b", 1)], "transaction_id string, tenant_id long")
    flagged = evaluate_rules(rows, stored, learned_city_country(rows))
    lines = plan(flagged).splitlines()
    join = next(i for i, line in enumerate(lines) if "ShuffledHashJoin" in line)
    assert not any("_country_key" in line for line in lines[join:])  # computed after the join
    assert sorted((r.line_no, r.f_duplicate_transaction_id) for r in flagged.collect()) == [(0, True), (1, True), (2, True), (3, False)]


def test_rows_with_unique_ids_are_not_shuffled(spark, no_small_tables):
    rows = feed(spark, [(1, "a"), (1, " a"), (2, None), (2, ""), *[(1, f"unique {i}") for i in range(500)]]).repartition(1)
    keyed = rows.withColumn("_id", id_key())
    stored = spark.createDataFrame([("unique 7", 1), ("unique 8", 2)], "transaction_id string, tenant_id long")
    found = with_duplicate_flag(keyed, duplicate_keys(rows, stored), ["tenant_id"])
    # A row that stays where it is has its neighbours with it in the first partition.
    got = found.select("line_no", "_dup", F.spark_partition_id().alias("p")).collect()
    assert sorted(r.line_no for r in got) == list(range(504))
    assert sorted(r.line_no for r in got if r["_dup"]) == [0, 1, 11]
    assert sum(r.p == 0 for r in got) >= 490


def test_stand_in_ids_leave_the_feed_in_place(spark, no_small_tables, tmp_path):
    feed(spark, [(1, "a"), (1, None), (2, None), (2, None)]).write.parquet(str(tmp_path / "txn_feed.parquet"))
    for name, columns in {
        "uploads": "upload_id long, received_at timestamp_ntz, initiated_by long, dry_run boolean",
        "upload_headers": "upload_id long, position int, header string",
        "tenant_users": "tenant_id long, user_id long, role string",
    }.items():
        spark.createDataFrame([], columns).write.parquet(str(tmp_path / f"{name}.parquet"))
    ids = fallback_ids(spark, str(tmp_path))
    assert "SortMergeJoin" not in plan(ids)
    assert [r.upload_id for r in ids.collect()] == [2, 2]


def test_a_task_reads_a_bounded_part_of_the_feed(spark, tmp_path, monkeypatch):
    feed(spark, [(1, f"id {i}") for i in range(2_000)]).coalesce(1).write.parquet(str(tmp_path / "txn_feed.parquet"))
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "128m")
    tables.read_feed(spark, str(tmp_path))
    assert int(spark.conf.get(setting)) == SCAN_BYTES
    spark.conf.set(setting, "1m")
    monkeypatch.setattr(tables, "SCAN_BYTES", 100)
    parts = tables.read_feed(spark, str(tmp_path)).rdd.getNumPartitions()
    assert spark.conf.get(setting) == "1m"
    spark.conf.set(setting, before)
    assert parts > spark.sparkContext.defaultParallelism


def test_profiles_parse_each_distinct_value_once(spark):
    rows = spark.createDataFrame([("1",), ("1",), (" 2 ",), (None,), ("NA",)], "quantity string")
    profile = profile_columns(rows, ["quantity"])
    assert [tuple(r) for r in profile.collect()] == [("quantity", 5, 2, 3, 3, 1.0, 2.0, 4 / 3)]
    lines = profile._jdf.queryExecution().optimizedPlan().toString().splitlines()
    counted = max(i for i, line in enumerate(lines) if "Aggregate" in line)
    assert not any("RLIKE" in line for line in lines[counted + 1 :])


def test_series_shuffle_a_day_once_for_all_grains(spark, no_small_tables):
    facts = spark.sql("select 1L tenant_id, timestamp_ntz'2024-03-05 10:00:00' event_ts, u user_id, 2.0D amount from values ('a'), ('a'), ('b'), (null) t(u)")
    series = timeseries(facts)
    assert sorted((r.grain, r.revenue, r.orders, r.customers) for r in series.collect()) == [(g, 8.0, 4, 2) for g in ("day", "month", "week")]
    above = plan(timeseries(facts)).split("Generate explode")[0]
    assert above.count("Exchange") == 1

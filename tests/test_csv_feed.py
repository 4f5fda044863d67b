"""CSV export files to feed rows: an exact round trip through a file the test writes."""

from pyspark.sql import functions as F

from ledgerlens.functions.dictionaries import FEED_COLUMNS
from ledgerlens.sources.csv_feed import map_file_headers, read_csv_feed


def test_header_mapping_of_a_file():
    explicit = map_file_headers([" Transaction-ID", "QTY", "notes"] + FEED_COLUMNS[1:])
    assert explicit.mapping[" Transaction-ID"] == "transaction_id"
    assert explicit.unknown == ["QTY", "notes"] and explicit.ok
    alias = map_file_headers(["order_id", "Qty", "qty ", "zip"])
    assert not alias.ok
    alias = map_file_headers(["order_id", "Qty", "qty ", "zip"], use_aliases=True)
    assert alias.mapping == {"order_id": "transaction_id", "Qty": "quantity", "zip": "postal_code"}
    assert alias.unknown == ["qty "]


def test_round_trip_keeps_text_and_order(spark, tmp_path):
    # Made-up rows for the test, with a leading zero, padding, an empty value and a comma.
    rows = [
        {c: f"{c}-{i}" for c in FEED_COLUMNS} | {"postal_code": "01234", "city": " Paris ", "tax_rate": "",
                                                  "product_name": "Desk, oak", "transaction_id": f"T{i:03d}"}
        for i in range(25)
    ]
    headers = [c.replace("_", " ").title() for c in FEED_COLUMNS]
    headers[0] = " Transaction-Id "
    df = spark.createDataFrame([[r[c] for c in FEED_COLUMNS] for r in rows], ",".join(f"`{h}` string" for h in headers))
    path = str(tmp_path / "export")
    df.repartition(3).orderBy(F.col("` Transaction-Id `")).write.option("header", True) \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    feed, report = read_csv_feed(spark, path, upload_id=9, tenant_id=4)
    assert report.ok and report.unknown == []
    got = sorted((r["line_no"], r["transaction_id"], r["postal_code"], r["city"], r["tax_rate"], r["product_name"])
                 for r in feed.collect())
    assert [g[0] for g in got] == list(range(2, 27))
    assert [g[1] for g in got] == [f"T{i:03d}" for i in range(25)]
    assert {(g[2], g[3], g[5]) for g in got} == {("01234", " Paris ", "Desk, oak")}
    assert {g[4] for g in got} <= {None, ""}


def test_quotes_line_breaks_and_several_files(spark, tmp_path):
    # Made-up file parts of different sizes; the optional column `tier` is missing.
    columns = [c for c in FEED_COLUMNS if c != "tier"]
    quoted = 'Desk ""Oak"", big\nand wide'
    for part, n in (("a.csv", 3), ("b.csv", 400)):
        lines = [",".join(f'"{quoted}"' if c == "product_name" else f"{part}{i}" for c in columns) for i in range(n)]
        (tmp_path / part).write_text("\n".join([",".join(columns), *lines]) + "\n")
    feed, report = read_csv_feed(spark, str(tmp_path), 1, 2, multi_line=True)
    assert report.missing_required == ["tier"]
    rows = sorted(feed.collect(), key=lambda r: r["line_no"])
    assert [r["transaction_id"] for r in rows] == [f"a.csv{i}" for i in range(3)] + [f"b.csv{i}" for i in range(400)]
    assert {r["product_name"] for r in rows} == {quoted.replace('""', '"')} and {r["tier"] for r in rows} == {None}


def test_approximate_forms_need_no_small_case(spark):
    from ledgerlens.operators.analytics import kpis_approx

    sizes = {1: 1, 2: 99, 3: 5_000}
    facts = spark.createDataFrame([(t, f"u{i}", 1.0) for t, n in sizes.items() for i in range(n)], "tenant_id long, user_id string, amount double")
    assert {r.tenant_id: r.unique_customers_approx for r in kpis_approx(facts).collect()} == sizes

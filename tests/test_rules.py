"""Quality rules on small literal rows, one positive and one negative case each, plus edges."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.dictionaries import FEED_COLUMNS
from ledgerlens.operators.rules import RULE_CODES, evaluate_rules, flag_column, learned_city_country
from ledgerlens.sources.tables import FEED_SCHEMA

BASE = {
    "transaction_id": "T-1", "customer_id": "C-1", "customer_name": "Ann", "email": "a@example.test",
    "phone": "", "country": "Germany", "city": "Berlin", "postal_code": "10115", "department": "Sales",
    "category": "Electronics", "product_name": "Lamp", "product_code": "SKU-1", "quantity": "2",
    "unit_price": "10.00", "discount_percent": "0", "tax_rate": "0", "payment_method": "Cash",
    "status": "Completed", "tier": "Gold", "order_date": "2024-01-05", "is_returning_customer": "true",
    "loyalty_points": "10", "rating": "5", "region_code": "EU", "sales_rep_id": "SR-1", "total_amount": "20.00",
}


def _rows(spark, overrides):
    data = []
    for i, o in enumerate(overrides):
        row = {**BASE, **o}
        row.setdefault("transaction_id", f"T-{i}")
        if "transaction_id" not in o:
            row["transaction_id"] = f"T-{i}"
        data.append((1, i + 2, 1, *[row[c] for c in FEED_COLUMNS]))
    return spark.createDataFrame(data, FEED_SCHEMA)


def _flags(spark, overrides, learned=None):
    rows = _rows(spark, overrides)
    stored = spark.createDataFrame([], "transaction_id string, tenant_id bigint, stored_at timestamp_ntz")
    learned = learned if learned is not None else learned_city_country(rows)
    out = evaluate_rules(rows, stored, learned).orderBy("line_no").collect()
    return [[c for c in RULE_CODES if r[flag_column(c)]] for r in out]


def fires(spark, rule, override):
    return rule in _flags(spark, [override])[0]


@pytest.mark.parametrize(
    "rule,bad,good",
    [
        ("COUNTRY_CITY_MISMATCH", {"country": "Italy", "city": "London", "region_code": "EU", "postal_code": "00100"},
         {"country": "Italy", "city": "Unknownville", "region_code": "EU", "postal_code": "00100"}),
        ("REGION_COUNTRY_MISMATCH", {"country": "USA", "city": "Chicago", "region_code": "EU", "postal_code": "12345"},
         {"country": "USA", "city": "Chicago", "region_code": "NA", "postal_code": "12345"}),
        ("POSTAL_CODE_INVALID", {"country": "USA", "city": "Chicago", "region_code": "NA", "postal_code": "ABCDE"},
         {"country": "USA", "city": "Chicago", "region_code": "NA", "postal_code": "12345"}),
        ("PHONE_COUNTRY_MISMATCH", {"country": "USA", "city": "Chicago", "region_code": "NA", "postal_code": "12345",
                                    "phone": "+44 20 1234 5678"},
         {"country": "UK", "city": "London", "region_code": "EU", "postal_code": "SW1A 1AA", "phone": "+44 20 1234 5678"}),
        ("FINANCIAL_TOTAL_MISMATCH", {"quantity": "2", "unit_price": "10", "total_amount": "15"},
         {"quantity": "2", "unit_price": "$10.00", "total_amount": "20.00"}),
        ("STATUS_INVALID", {"status": "Completted"}, {"status": " completed "}),
        ("PAYMENT_METHOD_INVALID", {"payment_method": "Credt Card"}, {"payment_method": "Credit Card"}),
        ("STATUS_PAYMENT_INCONSISTENT", {"status": "Completed", "payment_method": ""},
         {"status": "Pending", "payment_method": ""}),
        ("CATEGORY_INVALID", {"category": "Electronnics"}, {"category": "ELECTRONICS"}),
        ("DEPARTMENT_INVALID", {"department": "Operatons"}, {"department": "operations"}),
        ("MISSING_REQUIRED", {"order_date": "  "}, {"order_date": "2024-01-05"}),
        ("PRICE_MISMATCH", {"quantity": "3", "unit_price": "10", "total_amount": "30.02"},
         {"quantity": "3", "unit_price": "10", "total_amount": "30.01"}),
        ("SUSPECTED_TYPO", {"country": "Germny", "city": "Berlin"}, {"country": "Germany", "city": "Berlin"}),
    ],
)
def test_rule_cases(spark, rule, bad, good):
    assert fires(spark, rule, bad)
    assert not fires(spark, rule, good)


def test_price_mismatch_uses_strict_parse_and_zero_for_blank_tax(spark):
    # '$' does not parse strictly, so the rule cannot fire; the cleaned rule sees 10.
    assert not fires(spark, "PRICE_MISMATCH", {"unit_price": "$10.00", "total_amount": "99"})
    assert fires(spark, "FINANCIAL_TOTAL_MISMATCH", {"unit_price": "$10.00", "total_amount": "99"})
    # blank tax counts as 0 in both rules, so a total that includes tax is flagged
    assert fires(spark, "PRICE_MISMATCH", {"tax_rate": "", "total_amount": "21.40"})


def test_financial_tolerance_edges(spark):
    # expected 2000.00; tolerance 0.1 % = 2.00
    base = {"quantity": "200", "unit_price": "10"}
    assert not fires(spark, "FINANCIAL_TOTAL_MISMATCH", {**base, "total_amount": "2001.99"})
    assert fires(spark, "FINANCIAL_TOTAL_MISMATCH", {**base, "total_amount": "2002.01"})
    # a discount that does not clean to a number blocks the rule
    assert not fires(spark, "FINANCIAL_TOTAL_MISMATCH", {**base, "discount_percent": "n/a", "total_amount": "5"})


def test_accents_aliases_and_dotted_capital_i(spark):
    # 'México' folds to 'mexico' for the location rules
    assert not fires(spark, "REGION_COUNTRY_MISMATCH", {"country": "México", "city": "", "region_code": "LATAM",
                                                         "postal_code": "01234"})
    # 'Türkiye' is an alias of turkey: its region and postal format apply
    assert fires(spark, "REGION_COUNTRY_MISMATCH", {"country": "Türkiye", "city": "", "region_code": "EU",
                                                     "postal_code": "34000"})
    # the typo test sees the text as written: 'türkey' is one edit from 'turkey'
    # (with accents removed it would equal it), while 'türkiye' is three away
    assert fires(spark, "SUSPECTED_TYPO", {"country": "Türkey", "city": ""})
    assert not fires(spark, "SUSPECTED_TYPO", {"country": "Türkiye", "city": ""})
    # 'İzmir' lower-cases to i + combining dot, which the accent strip removes
    keys = spark.createDataFrame([("İzmir",), ("ıstanbul",), ("Øslo",)], "c string")
    from ledgerlens.functions.text import city_key

    assert [r[0] for r in keys.select(city_key(F.col("c"))).collect()] == ["izmir", "ıstanbul", "øslo"]
    # a blank row never fires the location rules
    assert _flags(spark, [{"country": "", "city": "", "region_code": "", "postal_code": "", "phone": ""}])[0] == []


def test_duplicates_within_tenant_and_blank_ids(spark):
    flags = _flags(spark, [{"transaction_id": "D-1"}, {"transaction_id": "D-1 "}, {"transaction_id": ""},
                           {"transaction_id": ""}, {"transaction_id": None}, {"transaction_id": "d-1"}])
    dup = ["DUPLICATE_TRANSACTION_ID" in f for f in flags]
    # trailing space does not make an id different; case does; blank ids never repeat
    assert dup == [True, True, False, False, False, False]


def test_learned_city_map_thresholds(spark):
    # 24 rows of 'Lyon' in France: below the 25-row minimum, no mapping
    few = [{"country": "France", "city": "Lyon", "postal_code": "69001"}] * 24
    assert learned_city_country(_rows(spark, few)).count() == 0
    # 25 rows at 24/25 = 0.96 share: learned; a Spain row with Lyon is then a mismatch
    rows = [{"country": "France", "city": "Lyon", "postal_code": "69001"}] * 24 + [
        {"country": "Spain", "city": "Lyon", "postal_code": "28001"}]
    learned = learned_city_country(_rows(spark, rows))
    assert [(r["city_key"], r["country_key"]) for r in learned.collect()] == [("lyon", "france")]
    flags = _flags(spark, rows, learned)
    assert "COUNTRY_CITY_MISMATCH" in flags[-1] and "COUNTRY_CITY_MISMATCH" not in flags[0]
    # 10 of 11 = 0.909 passes the 0.9 share; 9 of 11 = 0.818 does not
    mixed = [{"country": "France", "city": "Nice"}] * 27 + [{"country": "Italy", "city": "Nice"}] * 3
    assert learned_city_country(_rows(spark, mixed)).count() == 1
    mixed = [{"country": "France", "city": "Nice"}] * 22 + [{"country": "Italy", "city": "Nice"}] * 4
    assert learned_city_country(_rows(spark, mixed)).count() == 0


def test_issue_lists_follow_rule_order(spark):
    rows = _rows(spark, [{"status": "Completted", "category": "Toys", "order_date": ""}])
    stored = spark.createDataFrame([], "transaction_id string, tenant_id bigint, stored_at timestamp_ntz")
    r = evaluate_rules(rows, stored, learned_city_country(rows)).first()
    assert r["issues"] == ["MISSING_REQUIRED", "STATUS_INVALID", "CATEGORY_INVALID"]
    assert r["severity"] == ["error", "warn", "warn"]
    assert r["is_issue"]


def test_week_starts_on_sunday(spark):
    from ledgerlens.functions.parsing import week_start

    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 7, 10),), (dt.datetime(2024, 1, 8, 0),), (dt.datetime(2024, 1, 13, 23, 59),)],
        "ts timestamp_ntz",
    )
    got = [r[0] for r in df.select(week_start(F.col("ts"))).collect()]
    assert got == [dt.date(2024, 1, 7), dt.date(2024, 1, 7), dt.date(2024, 1, 7)]

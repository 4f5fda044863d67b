"""Reference SQL (DuckDB dialect) for the quality report jobs."""

from __future__ import annotations

from ledgerlens.functions import dictionaries as D
from ledgerlens.plans.facts_sql import FACTS_CTE, _clean_num, char_units, _country_key, _lit, _list, _norm, _num, trim_ws

_TYPED_TEXT = [
    "transaction_id", "customer_id", "customer_name", "email", "phone", "country", "city", "postal_code",
    "department", "category", "product_name", "product_code", "product_id", "payment_method", "status", "tier",
    "region_code", "sales_rep_id", "user_id",
]
_TYPED_OTHER = [
    "tenant_id", "owner_user_id", "quantity", "unit_price", "price", "discount_percent", "tax_rate", "order_date",
    "is_returning_customer", "loyalty_points", "rating", "total_amount", "amount", "event_ts", "ingestion_ts",
]
_PARSED = ["quantity", "unit_price", "discount_percent", "tax_rate", "loyalty_points", "rating", "total_amount",
           "order_date", "is_returning_customer"]


def _missing_union(keys: str, source: str) -> str:
    parts = []
    for c in _TYPED_TEXT:
        parts.append(
            f"SELECT {keys}, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL OR {c} = '') AS missing,"
            f" count(*) FILTER (WHERE {c} = '') AS blank FROM {source} GROUP BY ALL"
        )
    for c in _TYPED_OTHER:
        parts.append(
            f"SELECT {keys}, '{c}', count(*), count(*) FILTER (WHERE {c} IS NULL), 0 FROM {source} GROUP BY ALL"
        )
    return "\nUNION ALL ".join(parts)


_MISSING = f"""
, mc AS ({_missing_union('upload_id', 'typed')}),
missing AS (SELECT upload_id, column_name, rows, missing, blank, round(missing / rows, 6) AS ratio FROM mc)"""

MISSING_COUNTS_SQL = FACTS_CTE + _MISSING + "\nSELECT * FROM missing"

NULL_HEAVY_SQL = FACTS_CTE + _MISSING + f"\nSELECT upload_id, column_name, ratio FROM missing WHERE ratio >= {D.NULL_HEAVY_THRESHOLD}"

_FAIL = ",\nfails AS (" + "\nUNION ALL ".join(
    f"SELECT upload_id, '{c}' AS column_name, count(*) FILTER (WHERE coalesce({trim_ws('raw_' + c)}, '') <> '' AND {c} IS NULL)"
    f" AS failures, count(*) AS rows FROM typed_raw GROUP BY ALL" for c in _PARSED) + ")"

PARSE_FAILURES_SQL = FACTS_CTE + _FAIL + "\nSELECT upload_id, column_name, failures, round(failures / rows, 6) AS ratio FROM fails"

_DUPS = """
, dup_tot AS (
  SELECT upload_id, count(*) - count(DISTINCT transaction_id) - max(CASE WHEN transaction_id IS NULL THEN 1 ELSE 0 END) AS duplicates
  FROM loaded GROUP BY upload_id
),
dup_ex AS (
  SELECT upload_id, list(transaction_id ORDER BY transaction_id)[1:5] AS examples FROM (
    SELECT upload_id, transaction_id FROM loaded WHERE transaction_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
  ) GROUP BY upload_id
),
dups AS (
  SELECT t.upload_id, t.duplicates, coalesce(e.examples, []) AS examples FROM dup_tot t LEFT JOIN dup_ex e USING (upload_id)
)"""

DUPLICATE_SUMMARY_SQL = FACTS_CTE + _DUPS + "\nSELECT * FROM dups"

_CATS = f"""
, cat_v AS (SELECT upload_id, {trim_ws('category')} AS v FROM loaded),
cats AS (
  SELECT u.upload_id, count(c.v) AS count, coalesce(list(DISTINCT c.v ORDER BY c.v) FILTER (WHERE c.v IS NOT NULL)[1:5], []) AS examples
  FROM (SELECT DISTINCT upload_id FROM loaded) u
  LEFT JOIN (SELECT * FROM cat_v WHERE v <> lower(v)) c USING (upload_id)
  GROUP BY u.upload_id
)"""

CATEGORY_INCONSISTENCY_SQL = FACTS_CTE + _CATS + "\nSELECT * FROM cats"

_IQR = """
, vals AS (
  SELECT tenant_id, 'quantity' AS column_name, quantity AS v FROM typed WHERE quantity IS NOT NULL
  UNION ALL SELECT tenant_id, 'price', price FROM typed WHERE price IS NOT NULL
  UNION ALL SELECT tenant_id, 'amount', amount FROM typed WHERE amount IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tenant_id, column_name ORDER BY v) - 1 AS i,
    count(*) OVER (PARTITION BY tenant_id, column_name) AS n
  FROM vals
),
q AS (
  SELECT tenant_id, column_name, any_value(n) AS n,
    max(v) FILTER (WHERE i = floor(n * 0.25)) AS q1, max(v) FILTER (WHERE i = floor(n * 0.75)) AS q3
  FROM ranked GROUP BY ALL
),
b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q),
iqr AS (
  SELECT b.tenant_id, b.column_name, b.n, b.q1, b.q3, b.lower, b.upper,
    count(*) FILTER (WHERE v.v < b.lower OR v.v > b.upper) AS outliers
  FROM b JOIN vals v ON v.tenant_id = b.tenant_id AND v.column_name = b.column_name
  GROUP BY ALL
)"""

IQR_OUTLIERS_SQL = FACTS_CTE + _IQR + "\nSELECT * FROM iqr"

_TEMPORAL = """
, tc AS (SELECT upload_id, order_date, count(*) AS c FROM typed WHERE order_date IS NOT NULL GROUP BY ALL),
tu AS (
  SELECT upload_id, sum(c) AS total, arg_min(order_date, (-c, order_date)) AS top_value, max(c) / sum(c) AS share,
    bool_and(CAST(CAST(order_date AS DATE) AS TIMESTAMP) = order_date) AS all_midnight
  FROM tc GROUP BY upload_id
),
temporal AS (
  SELECT upload_id, CAST(total AS BIGINT) AS total, top_value, round(share, 6) AS top_share, all_midnight,
    share >= 0.9 OR all_midnight AS flagged
  FROM tu
)"""

TEMPORAL_UNIFORMITY_SQL = FACTS_CTE + _TEMPORAL + "\nSELECT * FROM temporal"

POST_LOAD_CHECK_SQL = FACTS_CTE + """
SELECT tenant_id, count(*) AS rows, count(customer_name) AS named, count(customer_name) / count(*) AS ratio,
  CASE WHEN count(customer_name) / count(*) <= 0.05 THEN 'warning' ELSE 'ok' END AS status
FROM typed GROUP BY tenant_id"""

INTEGRITY_RATIOS_SQL = FACTS_CTE + f"""
, mc AS ({_missing_union("'all' AS k", 'typed')}),
r AS (SELECT column_name, missing / rows AS ratio,
  CAST(CASE WHEN column_name IN ('tenant_id', 'owner_user_id', 'transaction_id') THEN 0.0
       WHEN column_name IN ('order_date', 'total_amount', 'amount', 'event_ts') THEN 0.05 ELSE 0.95 END AS DOUBLE) AS "limit"
  FROM mc)
SELECT column_name, ratio, "limit",
  CASE WHEN "limit" < 0.95 THEN ratio <= "limit" ELSE ratio < "limit" END AS passed
FROM r"""

QUALITY_FINDINGS_SQL = FACTS_CTE + _MISSING + _FAIL.replace(",\nfails", "\n, fails") + _DUPS + _CATS + _TEMPORAL + _IQR + """
SELECT upload_id, 'missing_ratio' AS check_name, column_name,
  CASE WHEN ratio >= 0.2 THEN 'error' WHEN ratio >= 0.05 THEN 'warn' ELSE 'info' END AS severity, ratio AS metric,
  column_name || ': share of missing values' AS message
FROM missing
UNION ALL SELECT upload_id, 'parse_failure', column_name, 'warn', failures,
  column_name || ': ' || failures || ' values could not be parsed' FROM fails WHERE failures > 0
UNION ALL SELECT upload_id, 'duplicates', 'transaction_id', 'warn', duplicates,
  duplicates || ' rows repeat a transaction id' FROM dups WHERE duplicates > 0
UNION ALL SELECT upload_id, 'category_normalization', 'category', 'info', count,
  count || ' category values needed lower-casing' FROM cats WHERE count > 0
UNION ALL SELECT upload_id, 'null_heavy', column_name, 'warn', ratio, column_name || ' is almost always empty'
  FROM missing WHERE ratio >= 0.95
UNION ALL SELECT upload_id, 'temporal_uniformity', NULL, 'info', top_share, 'order dates are uniform or all at midnight'
  FROM temporal WHERE flagged
UNION ALL SELECT u.upload_id, 'outliers', i.column_name, 'info', i.outliers, i.outliers || ' outliers in ' || i.column_name
  FROM (SELECT DISTINCT upload_id, tenant_id FROM typed) u JOIN iqr i USING (tenant_id)"""

QUALITY_SUMMARY_SQL = FACTS_CTE + _MISSING + _FAIL.replace(",\nfails", "\n, fails") + _DUPS + _CATS + _TEMPORAL + """
, m AS (
  SELECT upload_id, any_value(rows) AS total_rows, count(*) FILTER (WHERE ratio > 0) AS missing_columns,
    coalesce(list(column_name ORDER BY column_name) FILTER (WHERE ratio >= 0.95), []) AS null_heavy_columns
  FROM missing GROUP BY upload_id
),
f AS (SELECT upload_id, sum(failures) AS parse_failures FROM fails GROUP BY upload_id)
SELECT m.upload_id, CAST(m.total_rows AS BIGINT) AS total_rows, d.duplicates, d.examples AS duplicate_examples,
  c.count AS category_inconsistencies, m.null_heavy_columns, CAST(f.parse_failures AS BIGINT) AS parse_failures,
  CAST(m.missing_columns AS BIGINT) AS missing_columns, coalesce(t.flagged, false) AS temporal_flagged
FROM m JOIN f USING (upload_id) JOIN dups d USING (upload_id) JOIN cats c USING (upload_id)
LEFT JOIN temporal t USING (upload_id)"""

RUN_STATUS_SQL = FACTS_CTE + _MISSING + """
, warned AS (
  SELECT upload_id FROM missing WHERE ratio >= 0.95
  UNION SELECT upload_id FROM typed GROUP BY upload_id HAVING count(customer_name) / count(*) <= 0.05
),
n AS (SELECT upload_id, count(*) AS rows FROM txn_feed GROUP BY upload_id)
SELECT up.upload_id, up.upload_tenant AS tenant_id,
  CASE WHEN up.dry_run THEN 'dry_run' WHEN NOT up.upload_ok THEN 'failed'
       WHEN up.upload_id IN (SELECT upload_id FROM warned) THEN 'warning' ELSE 'success' END AS status,
  coalesce(n.rows, 0) AS rows
FROM up LEFT JOIN n USING (upload_id)"""

_SENT = _list(D.PROFILE_MISSING_SENTINELS)

PROFILE_COLUMNS_SQL = "\nUNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE {c} IS NULL OR lower({trim_ws(c)}) IN {_SENT}) AS missing,
  count(DISTINCT {c}) AS distinct_values, count({_num(c)}) AS numeric_count,
  min({_num(c)}) AS numeric_min, max({_num(c)}) AS numeric_max, avg({_num(c)}) AS numeric_avg
FROM txn_feed""" for c in D.FEED_COLUMNS)

NUMERIC_STATES_SQL = "\nUNION ALL ".join(
    f"""SELECT upload_id, line_no, '{c}' AS field, {c} AS raw,
  CASE WHEN coalesce({trim_ws(c)}, '') = '' THEN 'missing' WHEN {_clean_num(c)} IS NOT NULL THEN 'ok' ELSE 'invalid' END AS state,
  CASE WHEN coalesce({trim_ws(c)}, '') = '' THEN NULL ELSE {_clean_num(c)} END AS value
FROM txn_feed""" for c in ["quantity", "unit_price", "discount_percent", "tax_rate", "total_amount"])

NORMALIZE_TEXT_SQL = f"""SELECT country, city, region_code, postal_code,
  {_country_key('country')} AS country_key, strip_accents({_norm('city')}) AS city_key,
  upper({trim_ws("coalesce(region_code, '')")}) AS region_key,
  upper(regexp_replace(coalesce(postal_code, ''), '[^0-9A-Za-z]', '', 'g')) AS postal_key
FROM (SELECT DISTINCT country, city, region_code, postal_code FROM txn_feed)"""

_PREFIXES = sorted(D.PHONE_PREFIX_COUNTRIES, key=lambda p: (-len(p), p))

PHONE_PREFIX_SQL = f"""WITH p AS (
  SELECT phone, starts_with({trim_ws('phone')}, '+') OR starts_with({trim_ws('phone')}, '00') AS international
  FROM (SELECT DISTINCT phone FROM txn_feed WHERE phone IS NOT NULL)
),
d AS (
  SELECT *, CASE WHEN NOT international THEN NULL
    WHEN starts_with({trim_ws('phone')}, '00') THEN regexp_replace(regexp_replace({trim_ws('phone')}, '[^0-9]', '', 'g'), '^00', '')
    ELSE regexp_replace({trim_ws('phone')}, '[^0-9]', '', 'g') END AS digits
  FROM p
),
x AS (
  SELECT *, CASE {' '.join(f"WHEN starts_with(digits, '{q}') THEN '{q}'" for q in _PREFIXES)} END AS prefix FROM d
)
SELECT phone, international, digits, prefix,
  coalesce(CASE prefix {' '.join("WHEN '" + q + "' THEN [" + ", ".join(_lit(c) for c in sorted(cs)) + "]" for q, cs in D.PHONE_PREFIX_COUNTRIES.items())} END, []) AS prefix_countries
FROM x"""


def _typo_sql(field: str, refs: list[str]) -> str:
    cands = " UNION ALL ".join(f"SELECT {_lit(r)} AS ref" for r in refs)
    return f"""SELECT '{field}' AS field, v AS value, rows, arg_min(ref, (d, ref)) AS nearest, CAST(min(d) AS INTEGER) AS distance
FROM (SELECT {_norm(field)} AS v, count(*) AS rows FROM txn_feed GROUP BY ALL) t
CROSS JOIN ({cands}) r, LATERAL (SELECT levenshtein({char_units('v')}, ref) AS d)
WHERE v <> '' AND v NOT IN {_list(refs)} AND d <= 2
GROUP BY ALL"""


TYPO_CANDIDATES_SQL = _typo_sql("country", D.COUNTRY_REFERENCE) + "\nUNION ALL\n" + _typo_sql("city", D.CITY_REFERENCE)

LEARNED_CITY_COUNTRY_SQL = FACTS_CTE + "\nSELECT city_key, country_key, rows, share FROM learned"

DUPLICATE_IDS_SQL = FACTS_CTE + f"""
SELECT tenant_id, {trim_ws('transaction_id')} AS transaction_id, count(*) AS occurrences, count(DISTINCT upload_id) AS uploads
FROM loaded WHERE coalesce({trim_ws('transaction_id')}, '') <> '' GROUP BY ALL HAVING count(*) >= 2"""

EXISTING_IDS_SQL = f"""WITH i AS (
  SELECT tenant_id, {trim_ws('transaction_id')} AS transaction_id, count(*) AS incoming_rows FROM txn_feed
  WHERE coalesce({trim_ws('transaction_id')}, '') <> '' GROUP BY ALL
),
s AS (SELECT tenant_id, {trim_ws('transaction_id')} AS transaction_id, min(stored_at) AS first_stored_at FROM stored_txn_ids GROUP BY ALL)
SELECT * FROM i JOIN s USING (tenant_id, transaction_id)"""

TENANT_OVERLAP_SQL = f"""WITH p AS (
  SELECT DISTINCT tenant_id, id FROM (
    SELECT tenant_id, {trim_ws('transaction_id')} AS id FROM txn_feed
    UNION ALL SELECT tenant_id, {trim_ws('transaction_id')} FROM stored_txn_ids
  ) WHERE coalesce(id, '') <> ''
)
SELECT id AS transaction_id, list(tenant_id ORDER BY tenant_id) AS tenants FROM p GROUP BY id HAVING count(*) >= 2"""

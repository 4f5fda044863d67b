"""Reference SQL (DuckDB dialect) for the outputs of the batch load."""

from __future__ import annotations

from ledgerlens.functions.dictionaries import FEED_COLUMNS
from ledgerlens.plans.facts_sql import FACTS_CTE, _date, _num, facts_cte, trim_ws
from ledgerlens.plans.quality_sql import QUALITY_FINDINGS_SQL, RUN_STATUS_SQL  # both are jobs of `load`

PER_UPLOAD_CTE = facts_cte(per_upload=True)

_LAST = """
, last_up AS (
  SELECT * FROM (
    SELECT upload_id, upload_tenant AS tenant_id, upload_ok,
      row_number() OVER (PARTITION BY upload_tenant ORDER BY received_at DESC, upload_id DESC) AS r
    FROM up WHERE NOT dry_run
  ) WHERE r = 1
)"""

TRANSACTION_LOAD_SQL = PER_UPLOAD_CTE + _LAST + """
SELECT upload_id, line_no, tenant_id, owner_user_id, transaction_id, customer_id, country, city, category,
  quantity, unit_price, total_amount, amount, order_date, issues, severity
FROM facts WHERE upload_id IN (SELECT upload_id FROM last_up WHERE upload_ok)"""

# The raw audit holds '' for null, so both are null in rebuilt facts.
_NULLED = ", ".join(f"nullif({c}, '') AS {c}" for c in FEED_COLUMNS)
_FEED = f"WITH txn_feed AS (SELECT upload_id, line_no, tenant_id, {_NULLED} FROM main.txn_feed),"

REBUILD_FROM_RAW_SQL = PER_UPLOAD_CTE.replace("WITH", _FEED, 1) + """
SELECT upload_id, tenant_id, owner_user_id, transaction_id, customer_id, country, city, category,
  quantity, unit_price, total_amount, amount, order_date, issues, severity
FROM facts WHERE upload_id IN (
  SELECT arg_max(upload_id, (received_at, upload_id)) FROM up WHERE loaded GROUP BY upload_tenant
)"""

_MISSING = "[c for c in [" + ", ".join(f"'{c}'" for c in FEED_COLUMNS) + "] if NOT list_contains(coalesce(h.names, []), c)]"

RUN_LOG_HISTORY_SQL = f"""
WITH ended AS ({RUN_STATUS_SQL}),
h AS (SELECT upload_id, list(regexp_replace(lower({trim_ws('header')}), '[ .\\-]', '_', 'g')) AS names FROM upload_headers GROUP BY 1)
SELECT upload_id, 1 AS entry, tenant_id, 'running' AS status, CAST(NULL AS VARCHAR) AS error FROM ended
UNION ALL
SELECT upload_id, 2, tenant_id, status,
  CASE WHEN status = 'failed' THEN 'CSV is missing required columns: ' || array_to_string({_MISSING}, ', ') END
FROM ended LEFT JOIN h USING (upload_id)"""

INCREMENTAL_INGEST_SQL = FACTS_CTE + """
SELECT upload_id, line_no, tenant_id, owner_user_id, transaction_id, amount, total_amount, order_date, issues, severity
FROM facts"""

TENANT_RELOAD_SQL = PER_UPLOAD_CTE + _LAST + """
, c AS (SELECT upload_id, count(*) AS all_rows, count(*) FILTER (WHERE NOT is_issue) AS clean_rows,
          count(*) FILTER (WHERE is_issue) AS issue_rows FROM facts GROUP BY upload_id)
SELECT l.tenant_id, l.upload_id AS last_upload_id, coalesce(c.all_rows, 0) AS all_rows,
  coalesce(c.clean_rows, 0) AS clean_rows, coalesce(c.issue_rows, 0) AS issue_rows
FROM last_up l LEFT JOIN c ON c.upload_id = l.upload_id AND l.upload_ok"""

_RAW_INPUT = FACTS_CTE + """
, raw_in AS (
  SELECT f.* FROM txn_feed f JOIN up USING (upload_id) WHERE NOT up.dry_run AND up.upload_ok
  UNION ALL
  SELECT * EXCLUDE (r) FROM (
    SELECT f.*, row_number() OVER (PARTITION BY f.upload_id ORDER BY f.line_no) AS r
    FROM txn_feed f JOIN up USING (upload_id) WHERE NOT up.dry_run AND NOT up.upload_ok
  ) WHERE r <= 50000
)"""

RAW_AUDIT_SQL = _RAW_INPUT + """
SELECT tenant_id, upload_id AS etl_run_id, TIMESTAMP '2025-01-31 00:00:00' AS ingested_at,
  coalesce(transaction_id, '') AS transaction_id, coalesce(customer_id, '') AS customer_id,
  coalesce(country, '') AS country, coalesce(quantity, '') AS quantity, coalesce(unit_price, '') AS unit_price,
  coalesce(order_date, '') AS order_date, coalesce(total_amount, '') AS total_amount
FROM raw_in"""

_MAP = "MAP([" + ", ".join(f"'{c}'" for c in FEED_COLUMNS) + "], [" + ", ".join(
    f"coalesce({c}, '')" for c in FEED_COLUMNS) + "])"

ISSUE_DETAIL_WRITE_SQL = FACTS_CTE + f"""
SELECT tenant_id, coalesce({trim_ws('transaction_id')}, '') AS transaction_id, issues, severity,
  {_MAP} AS raw_columns, TIMESTAMP '2025-01-31 00:00:00' AS detected_at, upload_id AS etl_run_id
FROM listed WHERE len(issues) > 0"""

_PARSERS = {c: _num for c in ["quantity", "unit_price", "discount_percent", "tax_rate", "loyalty_points", "rating",
                               "total_amount"]}
_PARSERS["order_date"] = _date


def _flag(x: str) -> str:
    return (f"(CASE WHEN lower({trim_ws(x)}) IN ('true', '1', 'yes') THEN 1 "
            f"WHEN lower({trim_ws(x)}) IN ('false', '0', 'no') THEN 0 END)")


_PARSERS["is_returning_customer"] = _flag


def _profile_part(c: str) -> str:
    blank = f"coalesce({trim_ws(c)}, '') = ''"
    pf = (f"count(*) FILTER (WHERE NOT ({blank}) AND {_PARSERS[c](c)} IS NULL)" if c in _PARSERS
          else "CAST(NULL AS BIGINT)")
    return (f"SELECT upload_id, '{c}' AS column_name, count(*) AS rows_read, count(*) FILTER (WHERE {blank}) AS missing,"
            f" {pf} AS parse_failures FROM dry GROUP BY upload_id")


DRY_RUN_PROFILE_SQL = FACTS_CTE + """
, dry AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT f.*, row_number() OVER (PARTITION BY f.upload_id ORDER BY f.line_no) AS r
    FROM txn_feed f JOIN up USING (upload_id) WHERE up.dry_run
  ) WHERE r <= 50000
)
""" + "\nUNION ALL ".join(_profile_part(c) for c in FEED_COLUMNS)

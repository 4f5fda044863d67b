"""Reference SQL (DuckDB dialect) for the jobs of `customers`."""

from __future__ import annotations

from ledgerlens.operators.customers import CONTACT_COLUMNS
from ledgerlens.plans.facts_sql import FACTS_CTE

_AGE = "ORDER BY order_date DESC NULLS LAST, received_at DESC, upload_id DESC, line_no DESC"
_LATEST = ", ".join(f"first({c} {_AGE}) FILTER (WHERE {c} <> '') AS {c}" for c in CONTACT_COLUMNS)

CUSTOMER_PROFILES_SQL = FACTS_CTE + f"""
, c AS (SELECT f.*, u.received_at FROM (SELECT * FROM facts WHERE NOT is_issue AND customer_id <> '') f LEFT JOIN uploads u ON u.upload_id = f.upload_id)
SELECT tenant_id, customer_id, {_LATEST}, min(order_date) AS first_order, max(order_date) AS last_order,
  count(*) AS orders, coalesce(sum(amount), 0) AS revenue
FROM c GROUP BY tenant_id, customer_id"""

CUSTOMER_RETENTION_SQL = FACTS_CTE + """
, c AS (SELECT tenant_id, customer_id, order_date, amount FROM facts WHERE NOT is_issue AND customer_id <> '' AND order_date IS NOT NULL),
f AS (SELECT tenant_id, customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort FROM c GROUP BY ALL),
s AS (SELECT tenant_id, cohort, count(*) AS cohort_size FROM f GROUP BY ALL),
a AS (
  SELECT tenant_id, cohort, CAST(date_diff('month', cohort, CAST(order_date AS DATE)) AS INTEGER) AS months_later,
    count(DISTINCT customer_id) AS active, coalesce(sum(amount), 0) AS revenue
  FROM c JOIN f USING (tenant_id, customer_id) GROUP BY ALL
)
SELECT tenant_id, cohort, months_later, cohort_size, active, active / cohort_size AS retention, revenue FROM a JOIN s USING (tenant_id, cohort)"""

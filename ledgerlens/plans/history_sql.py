"""Reference SQL (DuckDB dialect) for the jobs of `history`."""

from __future__ import annotations

from ledgerlens.plans.load_sql import PER_UPLOAD_CTE

FACTS_AS_OF_SQL = PER_UPLOAD_CTE + """
, l AS (SELECT tenant_id, upload_id, received_at FROM uploads WHERE NOT dry_run),
m AS (
  SELECT t.tenant_id, CAST(unnest(generate_series(date_trunc('month', min(received_at)) + INTERVAL 1 MONTH,
    (SELECT date_trunc('month', max(received_at)) + INTERVAL 1 MONTH FROM l), INTERVAL 1 MONTH)) AS DATE) AS as_of
  FROM l t GROUP BY t.tenant_id
),
c AS (SELECT m.tenant_id, as_of, arg_max(upload_id, (received_at, upload_id)) AS upload_id FROM m JOIN l ON l.tenant_id = m.tenant_id AND received_at < as_of GROUP BY ALL)
SELECT c.tenant_id, as_of, c.upload_id, count(f.upload_id) AS all_rows, count(*) FILTER (WHERE NOT is_issue) AS clean_rows,
  count(*) FILTER (WHERE is_issue) AS issue_rows, coalesce(sum(amount) FILTER (WHERE NOT is_issue), 0) AS revenue,
  count(DISTINCT user_id) FILTER (WHERE NOT is_issue) AS customers
FROM c LEFT JOIN facts f ON f.upload_id = c.upload_id GROUP BY c.tenant_id, as_of, c.upload_id"""

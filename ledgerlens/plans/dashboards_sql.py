"""Reference SQL (DuckDB dialect) for the jobs of `dashboards`."""

from __future__ import annotations

from ledgerlens.plans.facts_sql import FACTS_CTE
from ledgerlens.plans.load_sql import _LAST, PER_UPLOAD_CTE

_LABELS = ", ".join(f"('{d}', coalesce({d}, 'Unknown'))" for d in ("country", "category", "department", "payment_method", "tier"))

DASHBOARD_BUNDLE_SQL = PER_UPLOAD_CTE + _LAST + f"""
, seen AS (
  SELECT u.user_id AS viewer, f.*
  FROM tenant_users u JOIN facts f ON f.tenant_id = u.tenant_id AND (u.role <> 'normal' OR f.owner_user_id = u.user_id)
  WHERE f.upload_id IN (SELECT upload_id FROM last_up WHERE upload_ok) AND NOT f.is_issue AND f.status = 'Completed' AND f.total_amount >= 20
),
cells AS (
  SELECT viewer, p.panel, p.label, amount, quantity, user_id FROM seen, LATERAL (
    SELECT * FROM (VALUES ('kpi', 'all'), ('day', coalesce(strftime(event_ts, '%Y-%m-%d'), 'Unknown')), {_LABELS},
      ('segment', CASE is_returning_customer WHEN 0 THEN 'new' WHEN 1 THEN 'returning' END),
      ('product_revenue', coalesce(product_name, product_code, product_id, 'Unknown')),
      ('product_quantity', coalesce(product_name, product_code, product_id, 'Unknown'))) v(panel, label)
  ) p WHERE p.label IS NOT NULL
),
g AS (
  SELECT viewer, panel, label, coalesce(sum(amount), 0) AS revenue, count(*) AS orders, coalesce(avg(amount), 0) AS avg_order_value,
    count(DISTINCT user_id) AS customers, coalesce(sum(quantity), 0) AS quantity
  FROM cells GROUP BY ALL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY viewer, panel ORDER BY CASE panel WHEN 'product_quantity' THEN quantity ELSE revenue END DESC, label) AS n FROM g
),
always AS (SELECT user_id AS viewer, a.* FROM tenant_users, (VALUES ('kpi', 'all'), ('segment', 'new'), ('segment', 'returning')) a(panel, label))
SELECT viewer AS user_id, panel, label, revenue, orders, avg_order_value, customers, quantity FROM r
WHERE panel IN ('kpi', 'day', 'segment') OR n <= CASE WHEN panel LIKE 'product_%' THEN 8 ELSE 12 END
UNION ALL
SELECT viewer, panel, label, 0, 0, 0, 0, 0 FROM always a WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.viewer = a.viewer AND r.panel = a.panel AND r.label = a.label)"""


def _page(name: str, rows: str, column: str, direction: str) -> str:
    return f"""SELECT tenant_id, '{name}' AS list, '{column}' AS sort_by, '{direction}' AS direction,
  row_number() OVER (PARTITION BY tenant_id ORDER BY {column} {direction} NULLS LAST, transaction_id) AS pos, transaction_id FROM {rows}"""


EXPLORER_SORT_CHOICES_SQL = FACTS_CTE + ", clean AS (SELECT * FROM facts WHERE NOT is_issue)\nSELECT * FROM (" + "\nUNION ALL ".join(
    [_page("transactions", "clean", c, d) for c in ("order_date", "total_amount", "quantity") for d in ("asc", "desc")]
    + [_page("issues", "issue_log", c, d) for c in ("detected_at", "transaction_id") for d in ("asc", "desc")]
) + ") WHERE pos <= 50"

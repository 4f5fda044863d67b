"""Reference SQL (DuckDB dialect) for the analytics jobs, built on the facts WITH-list."""

from __future__ import annotations

from ledgerlens.plans.facts_sql import FACTS_CTE

_KPI = """coalesce(sum(amount), 0) AS revenue, count(*) AS orders,
  coalesce(avg(amount), 0) AS avg_order_value, count(DISTINCT user_id) AS unique_customers"""

KPIS_SQL = FACTS_CTE + f"""
, sc AS (SELECT * FROM (VALUES ('all'), ('clean'), ('issues')) v(scope)),
tn AS (SELECT DISTINCT tenant_id FROM facts),
scoped AS (
  SELECT tenant_id, 'all' AS scope, * EXCLUDE (tenant_id) FROM facts
  UNION ALL SELECT tenant_id, 'clean', * EXCLUDE (tenant_id) FROM facts WHERE NOT is_issue
  UNION ALL SELECT tenant_id, 'issues', * EXCLUDE (tenant_id) FROM facts WHERE is_issue
),
k AS (SELECT tenant_id, scope, {_KPI} FROM scoped GROUP BY tenant_id, scope)
SELECT tn.tenant_id, sc.scope, coalesce(k.revenue, 0) AS revenue, coalesce(k.orders, 0) AS orders,
  coalesce(k.avg_order_value, 0) AS avg_order_value, coalesce(k.unique_customers, 0) AS unique_customers
FROM tn CROSS JOIN sc LEFT JOIN k ON k.tenant_id = tn.tenant_id AND k.scope = sc.scope"""

KPIS_OWNER_SCOPE_SQL = FACTS_CTE + f"""
, k AS (SELECT tenant_id, owner_user_id, {_KPI} FROM facts WHERE NOT is_issue GROUP BY ALL)
SELECT u.tenant_id, u.user_id, coalesce(k.revenue, 0) AS revenue, coalesce(k.orders, 0) AS orders,
  coalesce(k.avg_order_value, 0) AS avg_order_value, coalesce(k.unique_customers, 0) AS unique_customers
FROM tenant_users u LEFT JOIN k ON k.tenant_id = u.tenant_id AND k.owner_user_id = u.user_id
WHERE u.role = 'normal'"""

KPIS_FILTERED_SQL = FACTS_CTE + f"""
, k AS (
  SELECT tenant_id, {_KPI} FROM typed
  WHERE country = 'Germany' AND is_returning_customer = 1 AND total_amount BETWEEN 10 AND 500
    AND order_date BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-06-30 00:00:00'
  GROUP BY tenant_id
)
SELECT t.tenant_id, coalesce(k.revenue, 0) AS revenue, coalesce(k.orders, 0) AS orders,
  coalesce(k.avg_order_value, 0) AS avg_order_value, coalesce(k.unique_customers, 0) AS unique_customers
FROM (SELECT DISTINCT tenant_id FROM typed) t LEFT JOIN k USING (tenant_id)"""

_WEEK = "CAST(event_ts AS DATE) - CAST(dayofweek(event_ts) AS INTEGER)"

TIMESERIES_SQL = FACTS_CTE + f"""
, b AS (
  SELECT tenant_id, 'day' AS grain, CAST(event_ts AS DATE) AS bucket, amount, user_id FROM typed
  UNION ALL SELECT tenant_id, 'week', {_WEEK}, amount, user_id FROM typed
  UNION ALL SELECT tenant_id, 'month', CAST(date_trunc('month', event_ts) AS DATE), amount, user_id FROM typed
)
SELECT tenant_id, grain, bucket, coalesce(sum(amount), 0) AS revenue, count(*) AS orders,
  count(DISTINCT user_id) AS customers
FROM b GROUP BY tenant_id, grain, bucket"""

_BREAKDOWN = """
, d AS (
  SELECT tenant_id, 'country' AS dimension, coalesce(country, 'Unknown') AS value, amount, quantity FROM typed
  UNION ALL SELECT tenant_id, 'category', coalesce(category, 'Unknown'), amount, quantity FROM typed
  UNION ALL SELECT tenant_id, 'department', coalesce(department, 'Unknown'), amount, quantity FROM typed
  UNION ALL SELECT tenant_id, 'payment_method', coalesce(payment_method, 'Unknown'), amount, quantity FROM typed
  UNION ALL SELECT tenant_id, 'tier', coalesce(tier, 'Unknown'), amount, quantity FROM typed
),
g AS (
  SELECT tenant_id, dimension, value, coalesce(sum(amount), 0) AS revenue, count(*) AS orders,
    coalesce(avg(amount), 0) AS aov, coalesce(sum(quantity), 0) AS quantity
  FROM d GROUP BY ALL
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY tenant_id, dimension ORDER BY revenue DESC, value) AS INTEGER) AS rank
  FROM g
)"""

BREAKDOWN_TOP_SQL = FACTS_CTE + _BREAKDOWN + """
SELECT tenant_id, dimension, rank, value, revenue, orders, aov, quantity FROM r WHERE rank <= 12"""

BREAKDOWN_SHARE_OF_MAX_SQL = FACTS_CTE + _BREAKDOWN + """
, t AS (SELECT * FROM r WHERE rank <= 12)
SELECT tenant_id, dimension, value, revenue,
  CASE WHEN max(revenue) OVER (PARTITION BY tenant_id, dimension) > 0
       THEN revenue / max(revenue) OVER (PARTITION BY tenant_id, dimension) ELSE 0 END AS share
FROM t"""

TOP_PRODUCTS_SQL = FACTS_CTE + """
, g AS (
  SELECT tenant_id, coalesce(product_name, product_code, product_id, 'Unknown') AS label,
    coalesce(sum(amount), 0) AS revenue, coalesce(sum(quantity), 0) AS quantity, count(*) AS orders
  FROM typed GROUP BY ALL
),
m AS (
  SELECT 'revenue' AS metric, *, row_number() OVER (PARTITION BY tenant_id ORDER BY revenue DESC, label) AS rank FROM g
  UNION ALL
  SELECT 'quantity', *, row_number() OVER (PARTITION BY tenant_id ORDER BY quantity DESC, label) FROM g
)
SELECT tenant_id, metric, CAST(rank AS INTEGER) AS rank, label, revenue, quantity, orders FROM m WHERE rank <= 10"""

CUSTOMER_SEGMENTS_SQL = FACTS_CTE + f"""
, s AS (SELECT * FROM (VALUES ('new', 0), ('returning', 1)) v(segment, flag)),
k AS (SELECT tenant_id, is_returning_customer AS flag, {_KPI} FROM typed GROUP BY ALL)
SELECT t.tenant_id, s.segment, coalesce(k.orders, 0) AS orders, coalesce(k.revenue, 0) AS revenue,
  coalesce(k.avg_order_value, 0) AS avg_order_value, coalesce(k.unique_customers, 0) AS customers
FROM (SELECT DISTINCT tenant_id FROM typed) t CROSS JOIN s
LEFT JOIN k ON k.tenant_id = t.tenant_id AND k.flag = s.flag"""

TIMESERIES_RECENT_SCALED_SQL = FACTS_CTE + """
, m AS (
  SELECT tenant_id, CAST(date_trunc('month', event_ts) AS DATE) AS bucket, coalesce(sum(amount), 0) AS revenue
  FROM typed WHERE event_ts IS NOT NULL GROUP BY ALL
),
k AS (SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY bucket DESC) AS r FROM m),
s AS (SELECT *, min(revenue) OVER (PARTITION BY tenant_id) AS lo, max(revenue) OVER (PARTITION BY tenant_id) AS hi
      FROM k WHERE r <= 6)
SELECT tenant_id, bucket, revenue, CASE WHEN hi = lo THEN 0 ELSE (revenue - lo) / (hi - lo) END AS scaled FROM s"""

_PAGE_ORDER = "order_date DESC NULLS LAST, transaction_id, upload_id, line_no"

TRANSACTIONS_PAGE_SQL = FACTS_CTE + f"""
, p AS (
  SELECT row_number() OVER (ORDER BY {_PAGE_ORDER}) AS pos, tenant_id, upload_id, line_no, transaction_id,
    order_date, customer_name, country, quantity, total_amount
  FROM facts WHERE NOT is_issue AND tenant_id = 1
)
SELECT * FROM p WHERE pos BETWEEN 101 AND 150"""

TRANSACTIONS_TOTAL_SQL = FACTS_CTE + """
, t AS (SELECT tenant_id, count(*) FILTER (WHERE NOT is_issue) AS total FROM facts GROUP BY tenant_id)
SELECT tenant_id, total, CAST(ceil(total / 50) AS BIGINT) AS total_pages, true AS has_previous,
  3 < CAST(ceil(total / 50) AS BIGINT) AS has_next
FROM t"""

FILTER_OPTIONS_SQL = FACTS_CTE + """
, v AS (
  SELECT DISTINCT tenant_id, city AS value FROM typed
  WHERE category = 'electronics' AND city IS NOT NULL AND city <> '' AND contains(lower(city), 'an')
),
r AS (SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY value) AS rank FROM v)
SELECT tenant_id, CAST(rank AS INTEGER) AS rank, value FROM r WHERE rank <= 20"""

TRANSACTIONS_SEARCH_SQL = FACTS_CTE + """
SELECT tenant_id, 'exact' AS mode, upload_id, line_no, transaction_id FROM facts
WHERE NOT is_issue AND transaction_id = 'TX00-000000042'
UNION ALL
SELECT tenant_id, 'contains', upload_id, line_no, transaction_id FROM facts
WHERE NOT is_issue AND contains(lower(transaction_id), lower('x00-0000001'))"""

_SLICE_GROUPS = """
, g AS (
  SELECT country, category, CAST(date_trunc('month', order_date) AS DATE) AS order_date,
    sum(total_amount) AS revenue, count(*) AS orders, avg(total_amount) AS avg_order,
    avg(discount_percent) AS avg_discount, avg(rating) AS avg_rating, avg(is_returning_customer) AS returning_rate
  FROM typed
  WHERE tenant_id = 1 AND payment_method IN ('Credit Card', 'PayPal') AND rating BETWEEN 3 AND 5
  GROUP BY ALL
)"""

ADHOC_SLICE_SQL = FACTS_CTE + _SLICE_GROUPS + """
SELECT * FROM g
ORDER BY revenue DESC NULLS LAST, country NULLS LAST, category NULLS LAST, order_date NULLS LAST
LIMIT 500"""

ADHOC_EXPORT_SQL = ADHOC_SLICE_SQL

ADHOC_PAGE_HAS_MORE_SQL = FACTS_CTE + """
, g AS (
  SELECT country, CAST(date_trunc('month', order_date) AS DATE) AS order_date, sum(total_amount) AS revenue
  FROM typed
  WHERE tenant_id = 1 AND payment_method IN ('Credit Card', 'PayPal') AND rating BETWEEN 3 AND 5
  GROUP BY ALL
),
n AS (SELECT count(*) AS total_groups FROM g)
SELECT CAST(greatest(0, least(45, total_groups) - 20) AS BIGINT) AS returned, total_groups > 45 AS has_more,
  total_groups
FROM n"""

ADHOC_PIVOT_SQL = FACTS_CTE + """
, c AS (SELECT * FROM (VALUES ('electronics'), ('furniture'), ('clothing'), ('hardware'), ('software')) v(category)),
r AS (SELECT DISTINCT coalesce(country, 'Unknown') AS country FROM typed),
s AS (SELECT coalesce(country, 'Unknown') AS country, category, sum(total_amount) AS revenue FROM typed GROUP BY ALL)
SELECT r.country, c.category, coalesce(s.revenue, 0) AS revenue
FROM r CROSS JOIN c LEFT JOIN s ON s.country = r.country AND s.category = c.category"""

BENCH_AGGREGATION_SQL = FACTS_CTE + """
SELECT department, sum(amount) AS revenue, count(*) AS rows FROM facts WHERE NOT is_issue
GROUP BY department ORDER BY revenue DESC NULLS LAST, department NULLS LAST LIMIT 50"""

BENCH_FILTERED_DATE_SQL = FACTS_CTE + """
, c AS (SELECT * FROM facts WHERE NOT is_issue AND order_date IS NOT NULL),
b AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM c),
m AS (SELECT lo, hi, lo + to_microseconds(CAST(floor(epoch_us(hi - lo + TIMESTAMP '1970-01-01') / 2) AS BIGINT)) AS mid FROM b)
SELECT m.lo, m.hi, m.mid, count(c.order_date) AS rows, sum(c.amount) AS revenue
FROM m LEFT JOIN c ON c.order_date >= m.mid - INTERVAL 7 DAY AND c.order_date < m.mid + INTERVAL 7 DAY
GROUP BY m.lo, m.hi, m.mid"""

BENCH_PRIMARY_TENANT_SQL = FACTS_CTE + """
, p AS (SELECT tenant_id, count(*) AS rows FROM facts WHERE NOT is_issue GROUP BY tenant_id)
SELECT tenant_id, rows, (SELECT sum(rows) FROM p)::BIGINT AS total FROM p ORDER BY rows DESC, tenant_id LIMIT 1"""

BENCH_PAGINATION_SQL = FACTS_CTE + f"""
, p AS (SELECT tenant_id, count(*) AS rows FROM facts WHERE NOT is_issue GROUP BY tenant_id),
t AS (SELECT tenant_id, rows AS n FROM p ORDER BY rows DESC, tenant_id LIMIT 1),
o AS (SELECT tenant_id, greatest(0, least(n - 100, greatest(100, CAST(floor(n / 2) AS BIGINT)))) AS off FROM t),
r AS (
  SELECT row_number() OVER (ORDER BY {_PAGE_ORDER}) AS pos, upload_id, line_no, transaction_id, order_date, total_amount
  FROM facts WHERE NOT is_issue AND tenant_id = (SELECT tenant_id FROM o)
)
SELECT r.* FROM r, o WHERE r.pos > o.off AND r.pos <= o.off + 100"""

ISOLATION_TOTALS_SQL = FACTS_CTE + """
SELECT tenant_id, owner_user_id, count(*) AS rows, coalesce(sum(amount), 0) AS revenue FROM typed GROUP BY ALL
UNION ALL
SELECT tenant_id, NULL, count(*), coalesce(sum(amount), 0) FROM typed GROUP BY tenant_id"""

ISOLATION_AUDIT_SQL = FACTS_CTE + f"""
, c AS (SELECT * FROM facts WHERE NOT is_issue),
p AS (SELECT tenant_id, transaction_id, row_number() OVER (PARTITION BY tenant_id ORDER BY {_PAGE_ORDER}) AS pos FROM c)
SELECT p.tenant_id, p.transaction_id FROM p
WHERE pos BETWEEN 101 AND 150
  AND NOT EXISTS (SELECT 1 FROM c WHERE c.tenant_id = p.tenant_id AND c.transaction_id = p.transaction_id)"""

KPIS_APPROX_EXACT_SQL = FACTS_CTE + f"""
SELECT tenant_id, {_KPI} FROM typed GROUP BY tenant_id"""

"""Reference SQL (DuckDB dialect) for the issue-table and findings jobs."""

from __future__ import annotations

from ledgerlens.functions.dictionaries import FEED_COLUMNS, RULE_COLUMNS
from ledgerlens.plans.facts_sql import trim_ws

_NAME = f"regexp_replace(lower({trim_ws('header')}), '[ .\\-]', '_', 'g')"
_RAW = f"""complete AS (
  SELECT upload_id FROM upload_headers WHERE {_NAME} IN ({", ".join(f"'{c}'" for c in FEED_COLUMNS)})
  GROUP BY upload_id HAVING count(DISTINCT {_NAME}) = {len(FEED_COLUMNS)}
),
numbered AS (
  SELECT f.tenant_id, f.transaction_id, f.upload_id IN (SELECT upload_id FROM complete) AS whole,
    row_number() OVER (PARTITION BY f.upload_id ORDER BY f.line_no) AS r
  FROM txn_feed f JOIN uploads u USING (upload_id) WHERE NOT u.dry_run
),
raw AS (
  SELECT tenant_id, count(DISTINCT coalesce(transaction_id, '')) AS raw_ids FROM numbered WHERE whole OR r <= 50000 GROUP BY tenant_id
)"""
_OV = f"""WITH {_RAW},
iss AS (SELECT tenant_id, count(DISTINCT coalesce(transaction_id, '')) AS issue_ids FROM issue_log GROUP BY tenant_id),
ov AS (
  SELECT coalesce(raw.tenant_id, iss.tenant_id) AS tenant_id, coalesce(raw_ids, 0) AS raw_ids,
    coalesce(issue_ids, 0) AS issue_ids
  FROM raw FULL JOIN iss ON raw.tenant_id = iss.tenant_id
)"""
_SEV = "sev AS (SELECT * FROM (VALUES ('error'), ('warn'), ('info')) v(severity))"
_PAIRS = """pairs AS (
  SELECT tenant_id, p.rule, p.severity, count(*) AS count FROM (
    SELECT tenant_id, unnest(list_zip(issues, severity)) AS z FROM issue_log
  ) , LATERAL (SELECT z[1] AS rule, z[2] AS severity) p
  GROUP BY ALL
)"""
_BY_RULE = """by_rule AS (
  SELECT tenant_id, rule, count(*) AS occurrences FROM (SELECT tenant_id, unnest(issues) AS rule FROM issue_log)
  GROUP BY ALL
)"""
_LATEST = """reports AS (
  SELECT tenant_id, etl_run_id, max(created_at) AS created_at, count(*) AS findings,
    count(*) FILTER (WHERE severity = 'error') AS errors, count(*) FILTER (WHERE severity = 'warn') AS warnings
  FROM findings_log GROUP BY ALL
),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY created_at DESC, etl_run_id DESC) AS r FROM reports)
  WHERE r = 1
)"""
_PRIO = "CASE severity WHEN 'error' THEN 0 WHEN 'warn' THEN 1 WHEN 'info' THEN 2 ELSE 3 END"
_MAP = "rcm AS (SELECT * FROM (VALUES " + ", ".join(
    f"('{r}', '{c}')" for r, cols in RULE_COLUMNS.items() for c in cols) + ") v(rule, column_name))"

LATEST_REPORT_SQL = f"""WITH {_LATEST}
SELECT tenant_id, etl_run_id, created_at, findings, errors, warnings FROM latest"""

QUALITY_OVERVIEW_SQL = _OV + """
SELECT tenant_id, raw_ids, issue_ids, greatest(raw_ids - issue_ids, 0) AS clean_ids,
  CASE WHEN raw_ids > 0 THEN 100.0 * issue_ids / raw_ids ELSE 0 END AS issue_pct
FROM ov"""

ISSUES_BY_SEVERITY_SQL = _OV + f""", {_SEV},
per AS (
  SELECT tenant_id, s AS severity, count(DISTINCT id) AS transactions FROM (
    SELECT tenant_id, coalesce(transaction_id, '') AS id, unnest(list_distinct(severity)) AS s FROM issue_log
  ) GROUP BY ALL
)
SELECT ov.tenant_id, sev.severity, coalesce(per.transactions, 0) AS transactions,
  CASE WHEN raw_ids > 0 THEN 100.0 * coalesce(per.transactions, 0) / raw_ids ELSE 0 END AS pct
FROM ov CROSS JOIN sev LEFT JOIN per ON per.tenant_id = ov.tenant_id AND per.severity = sev.severity"""

ISSUES_BY_RULE_SQL = f"WITH {_BY_RULE} SELECT * FROM by_rule"

_IMPACT = f"""{_RAW},
impact AS (
  SELECT i.tenant_id, i.rule, i.transactions,
    CASE WHEN coalesce(raw.raw_ids, 0) > 0 THEN 100.0 * i.transactions / raw.raw_ids ELSE 0 END AS pct
  FROM (
    SELECT tenant_id, rule, count(DISTINCT id) AS transactions FROM (
      SELECT tenant_id, coalesce(transaction_id, '') AS id, unnest(list_distinct(issues)) AS rule FROM issue_log
    ) GROUP BY ALL
  ) i LEFT JOIN raw USING (tenant_id)
)"""

RULE_IMPACT_SQL = f"WITH {_IMPACT} SELECT * FROM impact"

ISSUES_PAGE_SQL = """WITH m AS (
  SELECT * FROM issue_log WHERE tenant_id = 1 AND list_contains(severity, 'error') AND list_contains(issues, 'PRICE_MISMATCH')
),
p AS (
  SELECT row_number() OVER (ORDER BY detected_at DESC NULLS LAST, transaction_id, etl_run_id) AS pos,
    transaction_id, issues, severity, detected_at, etl_run_id, (SELECT count(*) FROM m) AS total
  FROM m
)
SELECT * FROM p WHERE pos BETWEEN 26 AND 50"""

ISSUE_DETAIL_LATEST_SQL = """SELECT tenant_id, transaction_id, issues, severity, raw_columns, detected_at, etl_run_id FROM (
  SELECT *, row_number() OVER (PARTITION BY tenant_id, transaction_id ORDER BY detected_at DESC, etl_run_id DESC) AS r
  FROM issue_log
) WHERE r = 1"""

ISSUES_KPIS_SQL = """SELECT tenant_id, count(*) AS issue_rows, count(DISTINCT coalesce(transaction_id, '')) AS transactions
FROM issue_log GROUP BY tenant_id"""

RULE_SEVERITY_PAIRS_SQL = f"WITH {_PAIRS} SELECT * FROM pairs"

OCCURRENCES_BY_SEVERITY_SQL = f"""WITH {_PAIRS}, {_SEV},
tot AS (SELECT tenant_id, sum(count) AS total FROM pairs GROUP BY tenant_id),
per AS (SELECT tenant_id, severity, sum(count) AS count FROM pairs GROUP BY ALL)
SELECT tot.tenant_id, sev.severity, CAST(coalesce(per.count, 0) AS BIGINT) AS count,
  CASE WHEN total > 0 THEN 100.0 * coalesce(per.count, 0) / total ELSE 0 END AS pct
FROM tot CROSS JOIN sev LEFT JOIN per ON per.tenant_id = tot.tenant_id AND per.severity = sev.severity"""

TOP_RULES_SQL = f"""WITH {_BY_RULE},
r AS (
  SELECT tenant_id, rule, occurrences, 100.0 * occurrences / sum(occurrences) OVER (PARTITION BY tenant_id) AS pct,
    row_number() OVER (PARTITION BY tenant_id ORDER BY occurrences DESC, rule) AS rank
  FROM by_rule
)
SELECT tenant_id, CAST(rank AS INTEGER) AS rank, rule, occurrences, pct FROM r WHERE rank <= 8"""

ISSUES_BY_COLUMN_SQL = f"""WITH {_BY_RULE}, {_MAP},
c AS (SELECT tenant_id, column_name, sum(occurrences) AS count FROM by_rule JOIN rcm USING (rule) GROUP BY ALL),
r AS (
  SELECT *, 100.0 * count / sum(count) OVER (PARTITION BY tenant_id) AS pct,
    row_number() OVER (PARTITION BY tenant_id ORDER BY count DESC, column_name) AS rank
  FROM c
)
SELECT tenant_id, CAST(rank AS INTEGER) AS rank, column_name, CAST(count AS BIGINT) AS count, pct FROM r WHERE rank <= 8"""

ISSUES_TREND_SQL = """SELECT tenant_id, CAST(detected_at AS DATE) - CAST(dayofweek(detected_at) AS INTEGER) AS week, count(*) AS rows
FROM issue_log GROUP BY ALL"""

_TOP_SEV = f"""{_PAIRS},
s AS (
  SELECT tenant_id, NULL AS rule, severity, sum(count) AS count FROM pairs WHERE severity IS NOT NULL GROUP BY tenant_id, severity
  UNION ALL
  SELECT tenant_id, rule, severity, sum(count) FROM pairs WHERE severity IS NOT NULL AND rule IS NOT NULL GROUP BY ALL
),
top_sev AS (
  SELECT tenant_id, rule, severity, CAST(count AS BIGINT) AS count FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant_id, rule ORDER BY count DESC, {_PRIO}, severity) AS r FROM s
  ) WHERE r = 1
)"""

TOP_SEVERITY_SQL = f"WITH {_TOP_SEV} SELECT * FROM top_sev"

TOP_ISSUES_SQL = f"""WITH {_IMPACT}, {_TOP_SEV}, {_BY_RULE}, {_LATEST},
msg AS (
  SELECT f.tenant_id, f.check_name, min(f.message) AS message FROM findings_log f
  JOIN latest l ON l.tenant_id = f.tenant_id AND l.etl_run_id = f.etl_run_id GROUP BY ALL
),
r AS (SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY transactions DESC, rule) AS rank FROM impact)
SELECT r.tenant_id, CAST(r.rank AS INTEGER) AS rank, r.rule, r.transactions, r.pct, t.severity,
  CAST(coalesce(b.occurrences, 0) AS BIGINT) AS occurrences, m.message
FROM r
LEFT JOIN top_sev t ON t.tenant_id = r.tenant_id AND t.rule = r.rule
LEFT JOIN by_rule b ON b.tenant_id = r.tenant_id AND b.rule = r.rule
LEFT JOIN msg m ON m.tenant_id = r.tenant_id AND m.check_name =
  CASE r.rule WHEN 'MISSING_REQUIRED' THEN 'missing_ratio' WHEN 'DUPLICATE_TRANSACTION_ID' THEN 'duplicates' END
WHERE r.rank <= 8"""

ISSUES_BY_COLUMN_FILTER_SQL = """SELECT tenant_id, count(*) AS rows, count(DISTINCT coalesce(transaction_id, '')) AS transactions
FROM issue_log WHERE list_has_any(issues, ['COUNTRY_CITY_MISMATCH', 'SUSPECTED_TYPO']) GROUP BY tenant_id"""

FINDINGS_FILTERED_SQL = f"""WITH {_LATEST}
SELECT f.tenant_id, f.etl_run_id, f.finding_id, f.column_name, f.severity, f.message, f.metric
FROM findings_log f JOIN latest l ON l.tenant_id = f.tenant_id AND l.etl_run_id = f.etl_run_id
WHERE f.severity = 'warn' AND f.check_name = 'parse_failure'"""

QUALITY_REGRESSION_SQL = """
WITH r AS (
  SELECT tenant_id, etl_run_id, lag(etl_run_id) OVER (PARTITION BY tenant_id ORDER BY max(created_at), etl_run_id) AS previous_run_id
  FROM findings_log GROUP BY tenant_id, etl_run_id
),
p AS (
  SELECT tenant_id, etl_run_id, check_name, column_name, max(CASE severity WHEN 'error' THEN 3 WHEN 'warn' THEN 2 ELSE 1 END) AS s, max(metric) AS metric
  FROM findings_log GROUP BY ALL
),
k AS (
  SELECT r.*, p.check_name, p.column_name FROM r JOIN p ON p.tenant_id = r.tenant_id AND p.etl_run_id IN (r.etl_run_id, r.previous_run_id)
  WHERE r.previous_run_id IS NOT NULL GROUP BY ALL
)
SELECT k.tenant_id, k.etl_run_id, k.previous_run_id, k.check_name, k.column_name,
  CASE WHEN b.s IS NULL THEN 'new' WHEN a.s IS NULL THEN 'resolved' WHEN a.s > b.s THEN 'worse' WHEN a.s < b.s THEN 'better' ELSE 'same' END AS change,
  ['info', 'warn', 'error'][a.s] AS severity, ['info', 'warn', 'error'][b.s] AS previous_severity, a.metric, b.metric AS previous_metric
FROM k
LEFT JOIN p a ON a.tenant_id = k.tenant_id AND a.etl_run_id = k.etl_run_id AND a.check_name = k.check_name AND a.column_name IS NOT DISTINCT FROM k.column_name
LEFT JOIN p b ON b.tenant_id = k.tenant_id AND b.etl_run_id = k.previous_run_id AND b.check_name = k.check_name AND b.column_name IS NOT DISTINCT FROM k.column_name"""

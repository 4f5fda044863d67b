"""Reference SQL (DuckDB dialect) for the fact tables and the rule results.

The statements restate, in plain SQL over the input tables, what the Spark
jobs compute; tests run both and compare. `FACTS_CTE` is a WITH-list that
defines `loaded` (raw rows of loaded uploads with upload attributes),
`typed` (typed facts), `flagged` (raw rows with one flag per rule) and
`facts` (typed facts with issue lists). Other statements build on it.
"""

from __future__ import annotations

from ledgerlens.functions import dictionaries as D
from ledgerlens.functions.text import WHITESPACE


def _lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _list(values) -> str:
    return "(" + ", ".join(_lit(v) for v in values) + ")"


WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)


def trim_ws(x: str) -> str:
    return f"trim({x}, {WS})"


def _norm(x: str) -> str:
    return f"lower({trim_ws(f'coalesce({x}, {chr(39)}{chr(39)})')})"


def _country_key(x: str) -> str:
    k = f"strip_accents({_norm(x)})"
    cases = " ".join(f"WHEN {_lit(a)} THEN {_lit(c)}" for a, c in D.COUNTRY_ALIASES.items())
    return f"(CASE {k} {cases} ELSE {k} END)"


def _case_map(key: str, mapping: dict[str, str]) -> str:
    cases = " ".join(f"WHEN {_lit(a)} THEN {_lit(c)}" for a, c in mapping.items())
    return f"(CASE {key} {cases} END)"


DECIMAL_RE = r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"
DATETIME_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?"


def _num(x: str) -> str:
    t = trim_ws(x)
    return f"(CASE WHEN regexp_full_match({t}, {_lit(DECIMAL_RE)}) THEN TRY_CAST({t} AS DOUBLE) END)"


def _clean_num(x: str) -> str:
    t = f"regexp_replace({trim_ws(x)}, '[^0-9.\\-]', '', 'g')"
    return f"(CASE WHEN regexp_full_match({t}, {_lit(DECIMAL_RE)}) THEN TRY_CAST({t} AS DOUBLE) END)"


def _blank(x: str) -> str:
    return f"(coalesce({trim_ws(x)}, '') = '')"


def _date(x: str) -> str:
    t = trim_ws(x)
    return (f"(CASE WHEN regexp_full_match({t}, {_lit(DATETIME_RE)}) "
            f"THEN TRY_CAST(replace({t}, 'T', ' ') AS TIMESTAMP) END)")


def _esc(c: str) -> str:
    return f"coalesce(replace(replace({c}, '\\', '\\\\'), '|', '\\|'), '\\N')"


FINGERPRINT = "('H' || substr(sha256(concat_ws('|', " + ", ".join(_esc(c) for c in D.FEED_COLUMNS) + ")), 1, 16))"

_FEED_LIST = ", ".join(_lit(c) for c in D.FEED_COLUMNS)
_TYPO = {
    "country": D.COUNTRY_REFERENCE,
    "city": D.CITY_REFERENCE,
}


def char_units(v: str) -> str:
    """DuckDB's levenshtein counts bytes; with ASCII-only reference names,
    replacing each non-ASCII character by one placeholder byte gives the
    character distance."""
    return f"regexp_replace({v}, '[^\\x00-\\x7F]', chr(1), 'g')"


def _typo(x: str, refs: list[str]) -> str:
    v = _norm(x)
    near = " OR ".join(f"levenshtein({char_units(v)}, {_lit(r)}) <= 2" for r in refs)
    return f"({v} <> '' AND {v} NOT IN {_list(refs)} AND ({near}))"


def _postal_ok() -> str:
    cases = " ".join(
        f"WHEN {_lit(c)} THEN regexp_full_match(pk, {_lit(p.strip('^$'))})" for c, p in D.POSTAL_CODE_PATTERNS.items()
    )
    return f"(CASE ck {cases} END)"


def _prefix(d: str) -> str:
    ps = sorted(D.PHONE_PREFIX_COUNTRIES, key=lambda p: (-len(p), p))
    return "(CASE " + " ".join(f"WHEN starts_with({d}, {_lit(p)}) THEN {_lit(p)}" for p in ps) + " END)"


_SINGLE_PREFIX = {p: cs[0] for p, cs in D.PHONE_PREFIX_COUNTRIES.items() if len(cs) == 1}

_PARSED = ["quantity", "unit_price", "discount_percent", "tax_rate", "loyalty_points", "rating", "total_amount",
           "order_date", "is_returning_customer"]
_NUMS = ["quantity", "unit_price", "discount_percent", "tax_rate", "loyalty_points", "rating", "total_amount"]
_TEXTS = [
    "customer_id", "customer_name", "email", "phone", "country", "city", "postal_code", "department",
    "category", "product_name", "product_code", "payment_method", "status", "tier", "region_code",
    "sales_rep_id",
]


def facts_cte(run_ts: str = "2025-01-31 00:00:00", per_upload: bool = False) -> str:
    """WITH-list defining loaded, typed, flagged and facts.

    With `per_upload`, duplicates and the learned city map are evaluated
    within each upload, as a load of that file alone sees them.
    """
    dup_part = "tenant_id, upload_id, idk" if per_upload else "tenant_id, idk"
    learn_src = "loaded" if per_upload else "txn_feed"
    learn_key = "upload_id, " if per_upload else ""
    learn_join = "lc.city_key = c.cik AND lc.upload_id = c.upload_id" if per_upload else "lc.city_key = c.cik"
    t = {c: trim_ws(c) for c in _TEXTS}
    t["category"] = f"lower({t['category']})"
    n = {c: _num(c) for c in _NUMS}
    flags = {
        "MISSING_REQUIRED": "(" + " OR ".join(_blank(c) for c in D.REQUIRED_FIELDS) + ")",
        "PRICE_MISMATCH": (
            f"coalesce(abs(round(sq * sp * (1 - coalesce(sd, 0) / 100) * (1 + coalesce(sx, 0) / 100) * 100)"
            f" - round(st * 100)) > 1, false)"
        ),
        "DUPLICATE_TRANSACTION_ID": "(idk <> '' AND (idn > 1 OR stored))",
        "SUSPECTED_TYPO": f"({_typo('country', D.COUNTRY_REFERENCE)} OR {_typo('city', D.CITY_REFERENCE)})",
        "COUNTRY_CITY_MISMATCH": (
            f"coalesce(ck IN {_list(D.KNOWN_COUNTRIES)} AND coalesce({_case_map('cik', D.CITY_TO_COUNTRY)}, lc.country_key)"
            f" <> ck, false)"
        ),
        "REGION_COUNTRY_MISMATCH": (
            f"coalesce(rk <> '' AND {_case_map('ck', D.COUNTRY_TO_REGION)} <> rk, false)"
        ),
        "POSTAL_CODE_INVALID": f"coalesce(pk <> '' AND NOT {_postal_ok()}, false)",
        "PHONE_COUNTRY_MISMATCH": (
            f"coalesce(ck IN {_list(D.KNOWN_COUNTRIES)} AND intl AND {_case_map(_prefix('digits'), _SINGLE_PREFIX)} <> ck, false)"
        ),
        "FINANCIAL_TOTAL_MISMATCH": (
            "coalesce(cq IS NOT NULL AND cp IS NOT NULL AND ct IS NOT NULL"
            " AND NOT (NOT bd AND cd IS NULL) AND NOT (NOT bx AND cx IS NULL)"
            " AND abs(cq * cp * (1 - (CASE WHEN bd THEN 0 ELSE cd END) / 100) * (1 + (CASE WHEN bx THEN 0 ELSE cx END) / 100) - ct)"
            " > greatest(0.01, 0.001 * abs(cq * cp * (1 - (CASE WHEN bd THEN 0 ELSE cd END) / 100) * (1 + (CASE WHEN bx THEN 0 ELSE cx END) / 100))), false)"
        ),
        "STATUS_INVALID": f"(sv <> '' AND sv NOT IN {_list(D.ALLOWED_STATUSES)})",
        "PAYMENT_METHOD_INVALID": f"(mv <> '' AND mv NOT IN {_list(D.ALLOWED_PAYMENT_METHODS)})",
        "STATUS_PAYMENT_INCONSISTENT": (
            f"(sv IN {_list(D.STATUS_REQUIRES_PAYMENT)} AND (mv = '' OR mv NOT IN {_list(D.ALLOWED_PAYMENT_METHODS)}))"
        ),
        "CATEGORY_INVALID": f"({_norm('category')} <> '' AND {_norm('category')} NOT IN {_list(D.ALLOWED_CATEGORIES)})",
        "DEPARTMENT_INVALID": f"({_norm('department')} <> '' AND {_norm('department')} NOT IN {_list(D.ALLOWED_DEPARTMENTS)})",
    }
    flag_cols = ",\n    ".join(f"{v} AS f_{k.lower()}" for k, v in flags.items())
    issues = "list_filter([" + ", ".join(
        f"CASE WHEN f_{k.lower()} THEN {_lit(k)} END" for k, _ in D.RULES) + "], lambda x: x IS NOT NULL)"
    sev = "list_filter([" + ", ".join(
        f"CASE WHEN f_{k.lower()} THEN {_lit(s)} END" for k, s in D.RULES) + "], lambda x: x IS NOT NULL)"
    typed_cols = f"""
    upload_id, line_no, tenant_id,
    CAST(CASE WHEN coalesce(len(cands), 0) = 0 THEN coalesce(initiated_by, 0)
         WHEN {trim_ws('customer_id')} IS NULL THEN cands[1]
         ELSE cands[CAST(('0x' || substr(sha256({trim_ws('customer_id')}), 1, 8)) AS BIGINT) % len(cands) + 1] END AS BIGINT) AS owner_user_id,
    CASE WHEN all_ids_null THEN {FINGERPRINT} ELSE coalesce({trim_ws('transaction_id')}, '') END AS transaction_id,
    {', '.join(f"{t[c]} AS {c}" for c in _TEXTS[:11])},
    {t['product_code']} AS product_id,
    {n['quantity']} AS quantity, {n['unit_price']} AS unit_price, {n['unit_price']} AS price,
    {n['discount_percent']} AS discount_percent, {n['tax_rate']} AS tax_rate,
    {t['payment_method']} AS payment_method, {t['status']} AS status, {t['tier']} AS tier,
    {_date('order_date')} AS order_date,
    CAST(CASE WHEN lower({trim_ws('is_returning_customer')}) IN ('true', '1', 'yes') THEN 1
              WHEN lower({trim_ws('is_returning_customer')}) IN ('false', '0', 'no') THEN 0 END AS TINYINT) AS is_returning_customer,
    {n['loyalty_points']} AS loyalty_points, {n['rating']} AS rating,
    {t['region_code']} AS region_code, {t['sales_rep_id']} AS sales_rep_id, {t['customer_id']} AS user_id,
    coalesce({n['total_amount']}, {n['quantity']} * {n['unit_price']}) AS total_amount,
    coalesce({n['quantity']} * {n['unit_price']}, {n['total_amount']}) AS amount,
    {_date('order_date')} AS event_ts,
    TIMESTAMP '{run_ts}' AS ingestion_ts"""
    return f"""WITH
hdr AS (
  SELECT upload_id, position, header,
    CASE WHEN regexp_replace(lower({trim_ws('header')}), '[ .\\-]', '_', 'g') IN ({_FEED_LIST})
         THEN regexp_replace(lower({trim_ws('header')}), '[ .\\-]', '_', 'g') END AS mapped_to
  FROM upload_headers
),
hstat AS (SELECT upload_id, count(DISTINCT mapped_to) = {len(D.FEED_COLUMNS)} AS upload_ok FROM hdr GROUP BY upload_id),
idstat AS (SELECT upload_id, count(transaction_id) = 0 AS all_ids_null FROM txn_feed GROUP BY upload_id),
up AS (
  SELECT u.upload_id, u.tenant_id AS upload_tenant, u.received_at, u.initiated_by, u.dry_run,
    coalesce(h.upload_ok, false) AS upload_ok,
    NOT u.dry_run AND coalesce(h.upload_ok, false) AS loaded,
    coalesce(i.all_ids_null, false) AS all_ids_null
  FROM uploads u LEFT JOIN hstat h USING (upload_id) LEFT JOIN idstat i USING (upload_id)
),
own AS (SELECT tenant_id, list(user_id ORDER BY user_id) AS cands FROM tenant_users WHERE role = 'normal' GROUP BY tenant_id),
loaded AS (
  SELECT f.*, up.received_at, up.initiated_by, up.all_ids_null, own.cands
  FROM txn_feed f JOIN up USING (upload_id) LEFT JOIN own USING (tenant_id)
  WHERE up.loaded
),
typed AS (SELECT {typed_cols} FROM loaded),
typed_raw AS (SELECT {typed_cols}, {', '.join(f"loaded.{c} AS raw_{c}" for c in _PARSED)} FROM loaded),
lcpairs AS (
  SELECT {learn_key}cik, ck, count(*) AS cnt FROM (
    SELECT {learn_key}{_country_key('country')} AS ck, strip_accents({_norm('city')}) AS cik FROM {learn_src}
  ) WHERE ck <> '' AND cik <> '' GROUP BY ALL
),
learned AS (
  SELECT {learn_key}cik AS city_key, arg_max(ck, cnt) AS country_key, sum(cnt) AS rows, max(cnt) / sum(cnt) AS share
  FROM lcpairs GROUP BY {learn_key}cik
  HAVING sum(cnt) >= {D.LEARNED_CITY_MIN_ROWS} AND max(cnt) * 10 >= sum(cnt) * 9
     AND cik NOT IN {_list(D.CITY_TO_COUNTRY)}
),
stored AS (
  SELECT DISTINCT tenant_id, {trim_ws('transaction_id')} AS idk FROM stored_txn_ids
  WHERE {trim_ws('transaction_id')} <> ''
),
keyed AS (
  SELECT l.*,
    coalesce({trim_ws('transaction_id')}, '') AS idk,
    {_country_key('country')} AS ck,
    strip_accents({_norm('city')}) AS cik,
    upper({trim_ws("coalesce(region_code, '')")}) AS rk,
    upper(regexp_replace(coalesce(postal_code, ''), '[^0-9A-Za-z]', '', 'g')) AS pk,
    (starts_with({trim_ws('phone')}, '+') OR starts_with({trim_ws('phone')}, '00')) AS intl,
    CASE WHEN starts_with({trim_ws('phone')}, '00')
         THEN regexp_replace(regexp_replace({trim_ws('phone')}, '[^0-9]', '', 'g'), '^00', '')
         ELSE regexp_replace({trim_ws('phone')}, '[^0-9]', '', 'g') END AS digits,
    {_norm('status')} AS sv, {_norm('payment_method')} AS mv,
    {_num('quantity')} AS sq, {_num('unit_price')} AS sp, {_num('total_amount')} AS st,
    {_num('discount_percent')} AS sd, {_num('tax_rate')} AS sx,
    {_clean_num('quantity')} AS cq, {_clean_num('unit_price')} AS cp, {_clean_num('total_amount')} AS ct,
    {_clean_num('discount_percent')} AS cd, {_clean_num('tax_rate')} AS cx,
    {_blank('discount_percent')} AS bd, {_blank('tax_rate')} AS bx
  FROM loaded l
),
counted AS (
  SELECT k.*, count(*) OVER (PARTITION BY {dup_part}) AS idn,
    EXISTS (SELECT 1 FROM stored s WHERE s.tenant_id = k.tenant_id AND s.idk = k.idk) AS stored
  FROM keyed k
),
flagged AS (
  SELECT c.*,
    {flag_cols}
  FROM counted c LEFT JOIN learned lc ON {learn_join}
),
listed AS (
  SELECT *, {issues} AS issues, {sev} AS severity FROM flagged
),
facts AS (
  SELECT {typed_cols}, issues, severity, len(issues) > 0 AS is_issue FROM listed
)"""


FACTS_CTE = facts_cte()

TYPED_FACTS_SQL = FACTS_CTE + "\nSELECT * FROM typed"
ISSUE_ARRAYS_SQL = FACTS_CTE + (
    "\nSELECT upload_id, line_no, tenant_id, transaction_id, issues, severity, len(issues) > 0 AS is_issue FROM listed"
)
FACT_CLEAN_SQL = FACTS_CTE + "\nSELECT * EXCLUDE (issues, severity, is_issue) FROM facts WHERE NOT is_issue"
FACT_ISSUE_SQL = FACTS_CTE + "\nSELECT * EXCLUDE (is_issue) FROM facts WHERE is_issue"


def rule_sql(code: str) -> str:
    """Feed rows flagged by one rule."""
    return FACTS_CTE + f"\nSELECT upload_id, line_no, tenant_id, transaction_id FROM flagged WHERE f_{code.lower()}"


HEADER_MAPPING_SQL = FACTS_CTE + f"""
, miss AS (
  SELECT upload_id, list_sort(list_filter([{_FEED_LIST}], lambda c: NOT list_contains(list(mapped_to), c))) AS missing_required
  FROM hdr GROUP BY upload_id
)
SELECT h.upload_id, h.position, h.header, h.mapped_to, m.missing_required, len(m.missing_required) = 0 AS upload_ok
FROM hdr h JOIN miss m USING (upload_id)"""

OWNER_ASSIGNMENT_SQL = FACTS_CTE + f"""
SELECT f.upload_id, f.line_no, f.tenant_id, f.customer_id,
  CAST(CASE WHEN coalesce(len(own.cands), 0) = 0 THEN coalesce(up.initiated_by, 0)
       WHEN {trim_ws('f.customer_id')} IS NULL THEN own.cands[1]
       ELSE own.cands[CAST(('0x' || substr(sha256({trim_ws('f.customer_id')}), 1, 8)) AS BIGINT) % len(own.cands) + 1] END AS BIGINT)
    AS owner_user_id
FROM txn_feed f LEFT JOIN up USING (upload_id) LEFT JOIN own ON own.tenant_id = f.tenant_id"""

FALLBACK_IDS_SQL = FACTS_CTE + f"""
SELECT upload_id, line_no, {FINGERPRINT} AS transaction_id FROM txn_feed
WHERE upload_id IN (SELECT upload_id FROM idstat WHERE all_ids_null)"""

_ALIAS_CASES = " ".join(
    f"WHEN {_lit(a)} THEN {_lit(c)}" for c, aliases in D.HEADER_ALIASES.items() for a in aliases
)

HEADER_MAPPING_ALIAS_SQL = f"""WITH n AS (
  SELECT upload_id, position, header,
    CASE regexp_replace(lower({trim_ws('header')}), '[ .\\-]', '_', 'g') {_ALIAS_CASES} END AS canon
  FROM upload_headers
),
m AS (
  SELECT upload_id, position, header,
    CASE WHEN canon IS NOT NULL AND row_number() OVER (PARTITION BY upload_id, canon ORDER BY position) = 1
         THEN canon END AS mapped_to
  FROM n
),
miss AS (
  SELECT upload_id, list_sort(list_filter([{_FEED_LIST}], lambda c: NOT list_contains(list(mapped_to), c))) AS missing_required
  FROM m GROUP BY upload_id
)
SELECT m.upload_id, m.position, m.header, m.mapped_to, x.missing_required, len(x.missing_required) = 0 AS upload_ok
FROM m JOIN miss x USING (upload_id)"""

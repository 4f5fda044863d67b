"""The fourteen row-level quality rules.

Rules read the raw text of a feed row. Twelve of them are plain column
expressions evaluated where the row is; two need context from other rows:

* DUPLICATE_TRANSACTION_ID counts ids per tenant (or per upload) with a
  map-side-combined aggregation and joins the repeated ids back. A bitmap of
  their hashes shows which rows can't match; these aren't shuffled. Blank ids
  get salted keys so they never pile up in one shuffle partition.
* COUNTRY_CITY_MISMATCH falls back on a city -> country map learned from
  the data: an aggregation to one row per city, broadcast after a size check.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import dictionaries as D
from ledgerlens.functions.parsing import (
    is_international,
    parse_clean_decimal,
    parse_decimal,
    phone_digits,
    phone_prefix,
)
from ledgerlens.functions.text import (
    city_key,
    country_key,
    is_blank,
    lookup,
    normalize_value,
    postal_key,
    region_key,
    trim_ws,
)
from ledgerlens.operators.sizing import checked_broadcast, salted_key

# Column expressions are immutable and refer to columns by name, so each
# bundle below is built once per process: building costs one JVM call per node.

BITMAP_WORDS = 1 << 18  # of 64 bits, for the hashes of repeated ids; a power of two that may be broadcast

RULE_CODES = [code for code, _ in D.RULES]
RULE_SEVERITY = dict(D.RULES)


def flag_column(code: str) -> str:
    return "f_" + code.lower()


# ---------------------------------------------------------------- row-local rules
#
# Rules are evaluated in two projections. `rule_inputs` computes every
# normalised key and parsed number once, as a named column; the rule
# expressions below only combine those columns. Building the rules directly
# on raw columns would repeat the same parsing inside conditional branches,
# where Spark cannot share it, and the generated code would grow past the
# size the JVM compiles.

STRICT = {"quantity": "_sq", "unit_price": "_sp", "total_amount": "_st", "discount_percent": "_sd", "tax_rate": "_sx"}
CLEAN = {"quantity": "_cq", "unit_price": "_cp", "total_amount": "_ct", "discount_percent": "_cd", "tax_rate": "_cx"}
INPUT_COLUMNS = (
    ["_country_key", "_city_key", "_pk", "_rk", "_digits", "_intl", "_sv", "_mv", "_catv", "_depv", "_cv", "_cityv",
     "_bd", "_bx", "_blank_required"]
    + list(STRICT.values()) + list(CLEAN.values())
)


@functools.cache
def rule_inputs() -> tuple[Column, ...]:
    """Normalised keys and parsed numbers the rules share, one column each."""
    missing = F.lit(False)
    for c in D.REQUIRED_FIELDS:
        missing = missing | is_blank(F.col(c))
    return (
        country_key(F.col("country")).alias("_country_key"),
        city_key(F.col("city")).alias("_city_key"),
        postal_key(F.col("postal_code")).alias("_pk"),
        region_key(F.col("region_code")).alias("_rk"),
        phone_digits(F.col("phone")).alias("_digits"),
        is_international(F.col("phone")).alias("_intl"),
        normalize_value(F.col("status")).alias("_sv"),
        normalize_value(F.col("payment_method")).alias("_mv"),
        normalize_value(F.col("category")).alias("_catv"),
        normalize_value(F.col("department")).alias("_depv"),
        normalize_value(F.col("country")).alias("_cv"),
        normalize_value(F.col("city")).alias("_cityv"),
        is_blank(F.col("discount_percent")).alias("_bd"),
        is_blank(F.col("tax_rate")).alias("_bx"),
        missing.alias("_blank_required"),
        *[parse_decimal(F.col(c)).alias(a) for c, a in STRICT.items()],
        *[parse_clean_decimal(F.col(c)).alias(a) for c, a in CLEAN.items()],
    )


def with_rule_inputs(rows: DataFrame) -> DataFrame:
    """Add the shared rule inputs as columns."""
    return rows.select("*", *rule_inputs())


@functools.cache
def missing_required() -> Column:
    return F.col("_blank_required")


@functools.cache
def price_mismatch() -> Column:
    """Strict parse; |R(expected * 100) - R(total * 100)| > 1 cent, R half away from zero."""
    q, p, t = F.col("_sq"), F.col("_sp"), F.col("_st")
    d = F.coalesce(F.col("_sd"), F.lit(0.0))
    x = F.coalesce(F.col("_sx"), F.lit(0.0))
    expected = q * p * (F.lit(1.0) - d / 100) * (F.lit(1.0) + x / 100)
    diff = F.abs(F.round(expected * 100, 0) - F.round(t * 100, 0))
    return F.coalesce(diff > 1, F.lit(False))


@functools.cache
def financial_total_mismatch() -> Column:
    """Cleaned parse; |expected - total| > max(0.01, 0.001 * |expected|)."""
    q, p, t = F.col("_cq"), F.col("_cp"), F.col("_ct")
    d = F.when(F.col("_bd"), F.lit(0.0)).otherwise(F.col("_cd"))
    x = F.when(F.col("_bx"), F.lit(0.0)).otherwise(F.col("_cx"))
    d_bad = ~F.col("_bd") & F.col("_cd").isNull()
    x_bad = ~F.col("_bx") & F.col("_cx").isNull()
    expected = q * p * (F.lit(1.0) - d / 100) * (F.lit(1.0) + x / 100)
    tol = F.greatest(F.lit(0.01), F.lit(0.001) * F.abs(expected))
    ok_inputs = q.isNotNull() & p.isNotNull() & t.isNotNull() & ~d_bad & ~x_bad
    return F.coalesce(ok_inputs & (F.abs(expected - t) > tol), F.lit(False))


def _is_typo(v: Column, reference: list[str]) -> Column:
    near = F.lit(False)
    for ref in reference:
        near = near | (F.levenshtein(v, F.lit(ref), 2) >= 0)
    return (v != "") & ~v.isin(*reference) & near


@functools.cache
def suspected_typo() -> Column:
    """Country or city within two edits of a reference name without being one."""
    return _is_typo(F.col("_cv"), D.COUNTRY_REFERENCE) | _is_typo(F.col("_cityv"), D.CITY_REFERENCE)


@functools.cache
def region_country_mismatch() -> Column:
    expected = lookup(D.COUNTRY_TO_REGION, F.col("_country_key"))
    region = F.col("_rk")
    return F.coalesce(expected.isNotNull() & (region != "") & (region != expected), F.lit(False))


@functools.cache
def postal_code_invalid() -> Column:
    code = F.col("_pk")
    ck = F.col("_country_key")
    match = None
    for country, pattern in D.POSTAL_CODE_PATTERNS.items():
        cond = ck == country
        match = F.when(cond, code.rlike(pattern)) if match is None else match.when(cond, code.rlike(pattern))
    return F.coalesce((code != "") & ~match, F.lit(False))


@functools.cache
def phone_country_mismatch() -> Column:
    single = {p: cs[0] for p, cs in D.PHONE_PREFIX_COUNTRIES.items() if len(cs) == 1}
    ck = F.col("_country_key")
    prefix_country = lookup(single, phone_prefix(F.col("_digits")))
    return F.coalesce(
        ck.isin(*D.KNOWN_COUNTRIES) & F.col("_intl") & prefix_country.isNotNull() & (prefix_country != ck),
        F.lit(False),
    )


def _invalid(v: Column, allowed: list[str]) -> Column:
    return (v != "") & ~v.isin(*allowed)


@functools.cache
def status_invalid() -> Column:
    return _invalid(F.col("_sv"), D.ALLOWED_STATUSES)


@functools.cache
def payment_method_invalid() -> Column:
    return _invalid(F.col("_mv"), D.ALLOWED_PAYMENT_METHODS)


@functools.cache
def status_payment_inconsistent() -> Column:
    s, m = F.col("_sv"), F.col("_mv")
    return s.isin(*D.STATUS_REQUIRES_PAYMENT) & ((m == "") | ~m.isin(*D.ALLOWED_PAYMENT_METHODS))


@functools.cache
def category_invalid() -> Column:
    return _invalid(F.col("_catv"), D.ALLOWED_CATEGORIES)


@functools.cache
def department_invalid() -> Column:
    return _invalid(F.col("_depv"), D.ALLOWED_DEPARTMENTS)


ROW_RULES = {
    "MISSING_REQUIRED": missing_required,
    "PRICE_MISMATCH": price_mismatch,
    "SUSPECTED_TYPO": suspected_typo,
    "REGION_COUNTRY_MISMATCH": region_country_mismatch,
    "POSTAL_CODE_INVALID": postal_code_invalid,
    "PHONE_COUNTRY_MISMATCH": phone_country_mismatch,
    "FINANCIAL_TOTAL_MISMATCH": financial_total_mismatch,
    "STATUS_INVALID": status_invalid,
    "PAYMENT_METHOD_INVALID": payment_method_invalid,
    "STATUS_PAYMENT_INCONSISTENT": status_payment_inconsistent,
    "CATEGORY_INVALID": category_invalid,
    "DEPARTMENT_INVALID": department_invalid,
}


# ---------------------------------------------------------------- context rules


def id_key() -> Column:
    """Trimmed transaction id, null as ''."""
    return F.coalesce(trim_ws(F.col("transaction_id")), F.lit(""))


def duplicate_keys(rows: DataFrame, stored_ids: DataFrame, scope: Sequence[str] = ("tenant_id",)) -> DataFrame:
    """Ids that repeat within `scope` or are already stored for the tenant.

    Counting is one aggregation on (scope, id) with partial aggregation
    before the shuffle; stored ids are reduced to distinct (tenant, id) keys
    and joined to the counts, never to the raw rows.
    """
    scope = list(scope)
    counts = (
        rows.select(*scope, id_key().alias("_id"))
        .filter(F.col("_id") != "")
        .groupBy(*scope, "_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    stored = (
        stored_ids.select("tenant_id", trim_ws(F.col("transaction_id")).alias("_id"))
        .filter(F.col("_id") != "")
        .distinct()
        .withColumn("_stored", F.lit(True))
    )
    return (
        counts.join(stored, ["tenant_id", "_id"], "left")
        .filter((F.col("_n") > 1) | F.col("_stored").isNotNull())
        .select(*scope, "_id", F.lit(True).alias("_dup"))
    )


def learned_city_country(rows: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """City -> country map learned from the rows, per `scope`.

    Per city key with both keys non-empty: n rows; the country with the most
    rows is taken when it has at least 90 % of them and n >= 25 (such a
    share is necessarily a unique maximum). Cities of the static map are
    left out, as the static map wins.
    """
    scope = list(scope)
    spellings = rows.groupBy(*scope, "country", "city").agg(F.count(F.lit(1)).alias("_n"))  # each is normalised once
    keyed = (
        spellings.select(*scope, "_n", country_key(F.col("country")).alias("country_key"),
                         city_key(F.col("city")).alias("city_key"))
        .filter((F.col("country_key") != "") & (F.col("city_key") != ""))
    )
    pairs = keyed.groupBy(*scope, "city_key", "country_key").agg(F.sum("_n").alias("cnt"))
    per_city = pairs.groupBy(*scope, "city_key").agg(
        F.sum("cnt").alias("rows"),
        F.max_by("country_key", "cnt").alias("country_key"),
        F.max("cnt").alias("top"),
    )
    return (
        per_city.filter(
            (F.col("rows") >= D.LEARNED_CITY_MIN_ROWS)
            & (F.col("top") * 10 >= F.col("rows") * 9)
            & ~F.col("city_key").isin(*D.CITY_TO_COUNTRY)
        )
        .select(*scope, "city_key", "country_key", "rows",
                (F.col("top") / F.col("rows")).alias("share"))
    )


def with_duplicate_flag(keyed: DataFrame, dup: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Rows joined with `_dup` of the repeated ids `dup`, which is null where there is none.

    Repeated ids grow with the data and join by shuffle, but only with rows
    whose id may be among them. A bitmap of fixed size holds one bit per hash
    of a repeated id, so a row without its bit has no match and stays where it
    is. The more ids repeat, the more rows are shuffled.
    """
    keys = [*scope, "_id"]
    dup = dup.persist(StorageLevel.MEMORY_AND_DISK)
    h = F.xxhash64(*keys)
    word, bit = h.bitwiseAND(F.lit(BITMAP_WORDS - 1)).alias("_word"), F.shiftrightunsigned(h, 58).cast("int")
    bitmap = dup.groupBy(word).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("_bits"))
    marked = keyed.withColumn("_word", word).join(checked_broadcast(bitmap), "_word", "left")
    maybe = F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))
    alone = marked.filter(~maybe).withColumn("_dup", F.lit(None).cast("boolean"))
    # Hashing the repeated ids spares a sort of the rows.
    shared = marked.filter(maybe).join(dup.hint("shuffle_hash"), keys, "left")
    return alone.unionByName(shared).drop("_word", "_bits")


def evaluate_rules(
    rows: DataFrame,
    stored_ids: DataFrame,
    learned: DataFrame,
    dup_scope: Sequence[str] = ("tenant_id",),
    learn_scope: Sequence[str] = (),
) -> DataFrame:
    """Add one boolean flag column per rule plus `issues`, `severity` and `is_issue`.

    `learned` is a learned city map (see `learned_city_country`) with the
    columns of `learn_scope`, `city_key` and `country_key`.
    """
    dup_scope, learn_scope = list(dup_scope), list(learn_scope)
    salt = F.concat_ws(":", F.col("upload_id"), F.col("line_no"))
    keyed = rows.withColumn("_id", salted_key(id_key(), salt))
    # Only raw columns are shuffled, so this join comes first. The learned map
    # is one row per city and is broadcast after a size check.
    judged = with_rule_inputs(with_duplicate_flag(keyed, duplicate_keys(rows, stored_ids, dup_scope), dup_scope))
    lmap = checked_broadcast(
        learned.select(*learn_scope, F.col("city_key").alias("_city_key"),
                       F.col("country_key").alias("_learned_country"))
    )
    joined = judged.join(lmap, [*learn_scope, "_city_key"], "left")

    flagged = joined.select("*", *_flag_columns())
    return flagged.select("*", *_issue_columns()).drop("_id", "_dup", "_learned_country", *INPUT_COLUMNS)


@functools.cache
def _flag_columns() -> tuple[Column, ...]:
    expected = F.coalesce(lookup(D.CITY_TO_COUNTRY, F.col("_city_key")), F.col("_learned_country"))
    flags = {code: fn() for code, fn in ROW_RULES.items()}
    flags["DUPLICATE_TRANSACTION_ID"] = F.coalesce(F.col("_dup"), F.lit(False))
    flags["COUNTRY_CITY_MISMATCH"] = F.coalesce(
        F.col("_country_key").isin(*D.KNOWN_COUNTRIES)
        & expected.isNotNull()
        & (expected != F.col("_country_key")),
        F.lit(False),
    )
    return tuple(flags[c].alias(flag_column(c)) for c in RULE_CODES)


@functools.cache
def _issue_columns() -> tuple[Column, ...]:
    issues = F.array_compact(F.array(*[F.when(F.col(flag_column(c)), F.lit(c)) for c in RULE_CODES]))
    severity = F.array_compact(
        F.array(*[F.when(F.col(flag_column(c)), F.lit(RULE_SEVERITY[c])) for c in RULE_CODES])
    )
    return issues.alias("issues"), severity.alias("severity"), (F.size(issues) > 0).alias("is_issue")


"""Lenient parsing of raw text fields into numbers, dates and flags.

Every parser returns null instead of failing, so a dirty value never stops
a job (ANSI mode stays on; regular expressions gate the casts).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.dictionaries import FALSE_TOKENS, PHONE_PREFIX_COUNTRIES, TRUE_TOKENS
from ledgerlens.functions.text import trim_ws

# A plain decimal number, optionally signed, with an optional exponent.
DECIMAL_RE = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Dates accepted in order_date: date, date and time with a space or a 'T'.
DATETIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def parse_decimal(c: Column) -> Column:
    """Trimmed text read strictly as a decimal number, else null ('$5', '1,5' fail)."""
    t = trim_ws(c)
    return F.when(t.rlike(DECIMAL_RE), t.try_cast("double"))


def clean_numeric_text(c: Column) -> Column:
    """Trimmed text with every character but digits, '.' and '-' removed."""
    return F.regexp_replace(trim_ws(c), "[^0-9.\\-]", "")


def parse_clean_decimal(c: Column) -> Column:
    """Cleaned text read as a decimal number, else null ('$1,299.00' -> 1299.0)."""
    t = clean_numeric_text(c)
    return F.when(t.rlike(DECIMAL_RE), t.try_cast("double"))


def numeric_state(c: Column) -> Column:
    """'missing' when blank, 'ok' when the cleaned text parses, else 'invalid'."""
    blank = F.coalesce(trim_ws(c), F.lit("")) == ""
    return (
        F.when(blank, F.lit("missing"))
        .when(parse_clean_decimal(c).isNotNull(), F.lit("ok"))
        .otherwise(F.lit("invalid"))
    )


def parse_order_date(c: Column) -> Column:
    """'yyyy-MM-dd', 'yyyy-MM-dd HH:mm:ss' or the 'T' form as timestamp_ntz, else null."""
    t = trim_ws(c)
    return F.when(t.rlike(DATETIME_RE), F.regexp_replace(t, "T", " ").try_cast("timestamp_ntz"))


def parse_flag(c: Column) -> Column:
    """1 for true/1/yes, 0 for false/0/no (any case), else null; tinyint."""
    t = F.lower(trim_ws(c))
    return (
        F.when(t.isin(*TRUE_TOKENS), F.lit(1))
        .when(t.isin(*FALSE_TOKENS), F.lit(0))
        .cast("tinyint")
    )


def week_start(ts: Column) -> Column:
    """The Sunday on or before the date of a timestamp."""
    d = F.to_date(ts)
    return F.date_sub(d, F.dayofweek(d) - 1)


def month_start(ts: Column) -> Column:
    return F.trunc(F.to_date(ts), "month")


def is_international(phone: Column) -> Column:
    t = trim_ws(phone)
    return t.startswith("+") | t.startswith("00")


def phone_digits(phone: Column) -> Column:
    """Digits of an international number with a leading '00' removed; null otherwise."""
    t = trim_ws(phone)
    digits = F.regexp_replace(t, "[^0-9]", "")
    return F.when(
        is_international(phone),
        F.when(t.startswith("00"), F.regexp_replace(digits, "^00", "")).otherwise(digits),
    )


def phone_prefix(digits: Column) -> Column:
    """Longest known dialling prefix that starts the digits, else null."""
    prefixes = sorted(PHONE_PREFIX_COUNTRIES, key=lambda p: (-len(p), p))
    expr = None
    for p in prefixes:
        cond = digits.startswith(p)
        expr = F.when(cond, F.lit(p)) if expr is None else expr.when(cond, F.lit(p))
    return expr


def prefix_countries(prefix: Column) -> Column:
    """Sorted countries of a dialling prefix; empty when unknown."""
    m = F.create_map(
        *[
            x
            for p, cs in PHONE_PREFIX_COUNTRIES.items()
            for x in (F.lit(p), F.array(*[F.lit(c) for c in sorted(cs)]))
        ]
    )
    return F.coalesce(F.try_element_at(m, prefix), F.array().cast("array<string>"))

"""Text normalisation as Spark column expressions.

All helpers return `Column`s built from built-in functions, so they run
inside whole-stage code generation with no Python per row.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.dictionaries import COUNTRY_ALIASES


def _whitespace_chars() -> str:
    # Every code point that str.isspace() treats as white space.
    return "".join(chr(i) for i in range(0x3001) if chr(i).isspace())


WHITESPACE = _whitespace_chars()


def _accent_tables() -> tuple[str, str]:
    """Build `translate` arguments that strip accents by canonical decomposition.

    A character whose NFD form is one base character followed by combining
    marks maps to that base character; combining marks themselves are
    deleted. Letters without a decomposition (such as the dotless i, o with
    stroke or sharp s) are left alone, as NFD leaves them.
    """
    src, dst, marks = [], [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if 0xD800 <= cp <= 0xDFFF:
            continue
        if unicodedata.category(ch) == "Mn":
            marks.append(ch)
            continue
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        base = "".join(c for c in decomposed if unicodedata.category(c) != "Mn")
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src) + "".join(marks), "".join(dst)


_ACCENT_FROM, _ACCENT_TO = _accent_tables()


def trim_ws(c: Column) -> Column:
    """Trim surrounding white space of any kind; null stays null."""
    return F.btrim(c, F.lit(WHITESPACE))


def strip_accents(c: Column) -> Column:
    """Remove accents: decompose canonically and drop combining marks."""
    return F.translate(c, _ACCENT_FROM, _ACCENT_TO)


def normalize_value(c: Column) -> Column:
    """Null as '', trimmed, lower-cased."""
    return F.lower(trim_ws(F.coalesce(c, F.lit(""))))


def normalize_key(c: Column) -> Column:
    """normalize_value with accents removed."""
    return strip_accents(normalize_value(c))


def country_key(c: Column) -> Column:
    """Country key: normalised, accents removed, aliases folded."""
    k = normalize_key(c)
    alias = F.create_map(*[F.lit(x) for kv in COUNTRY_ALIASES.items() for x in kv])
    return F.coalesce(F.try_element_at(alias, k), k)


def city_key(c: Column) -> Column:
    return normalize_key(c)


def region_key(c: Column) -> Column:
    return F.upper(trim_ws(F.coalesce(c, F.lit(""))))


def postal_key(c: Column) -> Column:
    """Postal code with everything but ASCII letters and digits removed, upper-cased."""
    return F.upper(F.regexp_replace(F.coalesce(c, F.lit("")), "[^0-9A-Za-z]", ""))


def is_blank(c: Column) -> Column:
    """True when null, empty or only white space."""
    return F.coalesce(trim_ws(c), F.lit("")) == F.lit("")


def lookup(mapping: dict[str, str], key: Column) -> Column:
    """Look a key up in a literal map; null when absent."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.try_element_at(m, key)

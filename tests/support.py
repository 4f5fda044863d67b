"""Helpers shared by the tests: DuckDB views over a data folder and frame comparison."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

from ledgerlens.sources.tables import TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if hasattr(v, "asDict"):
        return _norm_value(v.asDict(), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted(((k, _norm_value(x, digits)) for k, x in v.items()), key=repr))
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm_value(v.item(), digits)
    return v


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql: str, columns):
    rel = con.sql(sql)
    cols = rel.columns
    idx = [cols.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=2e-6)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
    return x == y


def diff_multisets(a, b, digits: int = 6, limit: int = 5):
    """Rows of a missing from b and rows of b missing from a (as multisets).

    Floats are compared after rounding; rows left over are then paired when
    their floats agree within a small tolerance (sums depend on row order).
    """
    ca = Counter(tuple(_norm_value(v, digits) for v in r) for r in a)
    cb = Counter(tuple(_norm_value(v, digits) for v in r) for r in b)
    only_a = list((ca - cb).elements())
    only_b = list((cb - ca).elements())
    unmatched = []
    for row in only_a:
        for i, other in enumerate(only_b):
            if _close(row, other):
                del only_b[i]
                break
        else:
            unmatched.append(row)
    return unmatched[:limit], only_b[:limit], len(unmatched), len(only_b)


def assert_same(df, con, sql: str, columns=None, digits: int = 6):
    columns = columns or df.columns
    a = spark_rows(df, columns)
    b = duck_rows(con, sql, columns)
    only_a, only_b, na, nb = diff_multisets(a, b, digits)
    assert na == 0 and nb == 0, (
        f"{na} rows only in Spark, {nb} only in SQL (of {len(a)} / {len(b)})\n"
        f"spark-only: {only_a}\nsql-only: {only_b}"
    )

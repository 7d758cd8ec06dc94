"""Row-set comparison of Spark results with DuckDB results, floats within tolerance."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["add_to_cart_data", "user_product_rankings", "user_features",
          "product_features", "product_matrices"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted(((norm(k), norm(x)) for k, x in v.items()),
                            key=lambda kv: (kv[0] is None, kv[0])))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{round(v, 6):.6f}")
        if isinstance(v, tuple):
            return (2, tuple(k(x) for x in v))
        return (3, str(v))
    return tuple(k(v) for v in row)


def close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not (
            isinstance(a, bool) or isinstance(b, bool)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return [tuple(norm(v) for v in r) for r in df.collect()], df.columns


def duck_rows(con, sql: str, columns: list[str]):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    rows = res.fetchall()
    missing = set(columns) - set(names)
    assert not missing, f"oracle lacks columns {missing}"
    idx = [names.index(c) for c in columns]
    return [tuple(norm(r[i]) for i in idx) for r in rows]


def assert_same_rows(got: list[tuple], want: list[tuple], tol: float = 1e-9) -> None:
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    g = sorted(got, key=sort_key)
    w = sorted(want, key=sort_key)
    for a, b in zip(g, w):
        assert close(a, b, tol), f"row {a} != expected {b}"

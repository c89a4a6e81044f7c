"""Row comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("cell_count", "panel_counts", "population_panel", "lineitem", "orders")


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each table as a view named after it."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__int__") and type(v).__name__ == "Decimal":
        return float(v)
    return v


def _sort_key(row):
    return tuple((v is None, round(v, 3) if isinstance(v, float) else str(v)) for v in row)


def _same(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    return a == b


def diff_rows(spark_rows, duck: list[tuple], ordered: bool = False, tol: float = 2e-6, limit: int = 5) -> list[str]:
    """Differences between the Spark rows and the DuckDB rows (empty when they agree)."""
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck]
    if len(left) != len(right):
        return [f"row counts differ: spark {len(left)} duckdb {len(right)}"]
    if not ordered:
        left, right = sorted(left, key=_sort_key), sorted(right, key=_sort_key)
    out = []
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(_same(x, y, tol) for x, y in zip(a, b)):
            out.append(f"row {i}: spark {a} duckdb {b}")
            if len(out) >= limit:
                break
    return out

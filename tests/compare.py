"""Result comparison helpers shared by the tests."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime, timezone

import duckdb
from pathlib import Path

EXTRACTS = ["erp_customers", "erp_materials", "erp_orders", "erp_fulfillment", "erp_customer_exports", "erp_material_exports"]


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in EXTRACTS:
        path = Path(source_dir) / f"{name}.parquet"
        files = f"{path}/*.parquet" if path.is_dir() else str(path)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return value
        return float(f"{value:.{digits}g}")
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, date):
        return value
    if hasattr(value, "is_integer") and not isinstance(value, (int, bool)):
        return float(f"{float(value):.{digits}g}")
    return value


def normalised(rows, digits: int = 10) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def spark_rows(df) -> list[tuple]:
    out = []
    for row in df.collect():
        vals = []
        for v in row:
            if isinstance(v, datetime) and v.tzinfo is None:
                # Spark returns session-local naive datetimes; sessions here run in UTC.
                v = v.replace(tzinfo=None)
            vals.append(v)
        out.append(tuple(vals))
    return out


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__), v if not isinstance(v, float) else round(v, 6)) for v in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def same_rows(expected, actual, rel: float = 1e-9) -> bool:
    """Multiset equality with floats equal to a relative tolerance."""
    if len(expected) != len(actual):
        return False
    e = sorted((tuple(_norm(v, 17) for v in r) for r in expected), key=_sort_key)
    a = sorted((tuple(_norm(v, 17) for v in r) for r in actual), key=_sort_key)
    return all(len(x) == len(y) and all(_close(p, q, rel) for p, q in zip(x, y)) for x, y in zip(e, a))


def diff(expected: Counter, actual: Counter, limit: int = 5) -> str:
    missing = list((expected - actual).elements())[:limit]
    extra = list((actual - expected).elements())[:limit]
    return f"missing={missing}\nextra={extra}"

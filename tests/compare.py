"""Order-insensitive comparison of query results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, int):
        return v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duckdb_rows(con, sql: str):
    return [tuple(r) for r in con.sql(sql).fetchall()]


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in spark: {only_a}\nonly in reference: {only_b}"


def duck_connection(folder: str, tables: list[str]):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _close(a, b, rel: float = 1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _sort_key(row) -> str:
    def k(v):
        if isinstance(v, float) and not math.isnan(v):
            return int(v) if v.is_integer() else float(f"{v:.4g}")
        if isinstance(v, tuple):
            return tuple(k(x) for x in v)
        return v

    return repr(tuple(k(v) for v in row))


def same_rows(ours, theirs, rel: float = 1e-9) -> tuple[bool, str]:
    """Multiset equality of two row lists, floats compared with a relative tolerance."""
    a = sorted(normalise(ours, 17).elements(), key=_sort_key)
    b = sorted(normalise(theirs, 17).elements(), key=_sort_key)
    if len(a) != len(b):
        return False, f"{len(a)} rows against {len(b)}\n" + diff(normalise(ours), normalise(theirs))
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)]
    if bad:
        return False, f"{len(bad)} differing rows, first: {bad[:3]}"
    return True, ""

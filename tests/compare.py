"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["bars", "listings", "downloads", "index_bars_wide", "single_bars"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float)):
        return float(v)
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, float)):
        return (2, float(f"{float(v):.11e}"))
    if isinstance(v, tuple):
        return (3, tuple(_key(x) for x in v))
    return (4, str(v))


def same_value(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_rows, spark_cols, duck_cols, duck_rows, keys=None, rel=1e-9, abs_=1e-9) -> str | None:
    """None when equal (up to row order and float tolerance), else a description of the first difference."""
    if [c.lower() for c in spark_cols] != [c.lower() for c in duck_cols]:
        return f"columns differ: {spark_cols} vs {duck_cols}"
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs sql {len(b)}"
    idx = [spark_cols.index(k) for k in keys] if keys else list(range(len(spark_cols)))
    a.sort(key=lambda r: tuple(_key(r[i]) for i in idx))
    b.sort(key=lambda r: tuple(_key(r[i]) for i in idx))
    for ra, rb in zip(a, b):
        if not all(same_value(x, y, rel, abs_) for x, y in zip(ra, rb)):
            return f"rows differ: spark {ra} vs sql {rb}"
    return None

"""Compare Spark results with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

TABLES = (
    "user_visit_action",
    "user_info",
    "product_info",
    "city_info",
    "task",
    "ad_click_log",
    "ad_blacklist",
    "text_lines",
)


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _value(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, (str, bytes))):
        items = v.tolist() if hasattr(v, "tolist") else v
        if isinstance(items, list):
            return tuple(_value(x) for x in items)
        v = items
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float) and v.is_integer() and abs(v) < 2**53:
        return int(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(_value(x) for x in r) for r in df.itertuples(index=False)), key=repr)


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_matches_sql(result, sql: str, tables_dir: str, rel: float = 1e-9) -> None:
    """The Spark DataFrame holds the same rows (any order) as the SQL."""
    got = result.toPandas()
    expected = duck(tables_dir).execute(sql).df()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = rows(got), rows(expected)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    bad = [i for i, (x, y) in enumerate(zip(g, e)) if not _same(x, y, rel)]
    assert not bad, f"first differing rows: got {g[bad[0]]} expected {e[bad[0]]}"

"""Compare a job's rows with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["raw_bars_5m", "raw_live_bars_5m", "raw_bars_1h", "raw_daily_prices", "instruments",
          "option_strategies", "option_legs"]


def duck(source_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return [_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v)]
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if type(v).__name__ == "Decimal":
        return float(v)
    return v


def _rows(df: pd.DataFrame, cols) -> list[tuple]:
    return [tuple(_norm(x) for x in row) for row in df[list(cols)].itertuples(index=False, name=None)]


def _same(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and \
            all(_same(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, key, tol: float = 1e-9) -> int:
    """Assert equal row sets, matched on ``key``; returns the row count."""
    cols = list(spark_df.columns)
    got = spark_df.toPandas()
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    g = sorted(_rows(got, cols), key=lambda r: tuple(str(r[cols.index(k)]) for k in key))
    e = sorted(_rows(expected, cols), key=lambda r: tuple(str(r[cols.index(k)]) for k in key))
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    bad = []
    for rg, re_ in zip(g, e):
        for c, a, b in zip(cols, rg, re_):
            if not _same(a, b, tol):
                bad.append((c, a, b, rg[:4]))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
    return len(g)

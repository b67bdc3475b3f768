"""Comparison of a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["accounts", "signups", "closures", "bars", "quotes", "quote_payloads", "trades", "order_requests"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v) if v == v else None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        ts = pd.Timestamp(v)
        return ts.tz_localize(None) if ts.tzinfo else ts
    if isinstance(v, (list, tuple)):
        return tuple(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, columns):
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same(spark_df, con, sql: str, key, rel=1e-9, require_rows=True):
    """Spark result equals the SQL result: same columns, same keys, equal values (doubles to ``rel``)."""
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    if require_rows:
        assert len(want) > 0, "reference result is empty"
    cols = list(got.columns)
    key = list(key) if key else cols
    g = sorted(rows_of(got, cols), key=lambda r: tuple((x is None, str(x)) for x in (r[cols.index(k)] for k in key)))
    w = sorted(rows_of(want, cols), key=lambda r: tuple((x is None, str(x)) for x in (r[cols.index(k)] for k in key)))
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for gr, wr in zip(g, w):
        for c, a, b in zip(cols, gr, wr):
            assert _close(a, b, rel), f"column {c}: {a!r} != {b!r} in row {gr} vs {wr}"

"""Comparison of a Spark result with a DuckDB result, order-insensitive and tolerant on floats."""

from __future__ import annotations

import datetime as dt
import json
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("txn_log", "txn_feed_text", "analyst_reviews")


class Result:
    """Rows of a DuckDB result as Python objects (dates stay dates, nested values stay nested)."""

    def __init__(self, table):
        self.columns = list(table.column_names)
        self.records = table.to_pylist()


def duck(tables_dir: str, sql: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return Result(con.execute(sql).to_arrow_table())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (np.bool_, bool)):
        return bool(v)
    if isinstance(v, (np.integer, int)):
        return float(v)
    if isinstance(v, (np.floating, float)):
        return float(v)
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_norm(x) for x in v]
    return v


def _rows(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, json.dumps(v, sort_keys=True, default=str)))
    return out


def _close(a, b, rel=1e-6, abs_=1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rel, abs_) for k in a)
    return a == b


def assert_same(spark_df, expected, rel: float = 1e-6, skip=()) -> None:
    columns = [c for c in spark_df.columns if c not in skip]
    assert [c for c in expected.columns if c not in skip] == columns, (list(expected.columns), columns)
    got = sorted(_rows([r.asDict(recursive=False) for r in spark_df.collect()], columns), key=_key)
    records = expected.records if isinstance(expected, Result) else expected.to_dict("records")
    exp = sorted(_rows(records, columns), key=_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for i, (g, e) in enumerate(zip(got, exp)):
        for c, a, b in zip(columns, g, e):
            assert _close(a, b, rel), f"row {i} column {c}: {a!r} != {b!r}\n got {g}\n exp {e}"

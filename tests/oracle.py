"""Compare a Spark result with the same question answered by DuckDB SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("punch_log", "student_roster", "export_rows", "study_rules", "roster_versions", "proposed_rules")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(df, sql: str, base: str, float_tol: float = 1e-6) -> None:
    """Assert that the Spark DataFrame and the SQL return the same rows and columns."""
    con = duck(base)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    expected = rows_of(res.fetchall())
    assert list(df.columns) == cols, f"columns {df.columns} != {cols}"
    got = rows_of(tuple(r) for r in df.collect())
    assert len(got) == len(expected), f"{len(got)} rows != {len(expected)} expected"
    for g, e in zip(got, expected):
        for a, b in zip(g, e):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None and abs(a - b) <= float_tol * max(1.0, abs(b)), (g, e)
            else:
                assert a == b, (g, e)

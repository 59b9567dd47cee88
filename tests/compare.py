"""Compare a Spark result with a DuckDB result of the same query."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd


def duckdb_frame(sql: str, tables: dict[str, str]) -> pd.DataFrame:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name, path in tables.items():
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime.combine(v, dt.time())
    return v


def _equal(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str], rel: float = 1e-9):
    """Equal row sets keyed by ``key``; doubles within ``rel``."""
    got = spark_df.toPandas()
    assert sorted(got.columns) == sorted(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    cols = list(expected.columns)

    def rows(df):
        out = {}
        for rec in df[cols].itertuples(index=False):
            r = [_norm(v) for v in rec]
            k = tuple(r[cols.index(c)] for c in key)
            assert k not in out, f"duplicate key {k}"
            out[k] = r
        return out

    g, e = rows(got), rows(expected)
    assert g.keys() == e.keys(), (set(g) - set(e), set(e) - set(g))
    bad = []
    for k, er in e.items():
        gr = g[k]
        for c, a, b in zip(cols, gr, er):
            if not _equal(a, b, rel):
                bad.append((k, c, a, b))
    assert not bad, bad[:10]

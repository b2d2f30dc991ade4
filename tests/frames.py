"""Helpers to compare a Spark result with a DuckDB result or with hand-made rows."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

from draftlens.sources.tables import SCHEMAS, table_path


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return None
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in df[columns].astype(object).itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(round(x, 4)) if isinstance(x, float) else str(x))
                                           for x in r))


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-7) -> None:
    cols = list(actual.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = rows(actual, cols)
    b = rows(expected, cols)
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert (x is None) == (y is None), (c, ra, rb)
                if x is not None:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (c, ra, rb)
            else:
                assert x == y, (c, ra, rb)

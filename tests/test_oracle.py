"""Each query with reference SQL gives the same rows as DuckDB running that SQL."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pandas as pd
import pytest

from meterlens.plans import queries
from meterlens.plans.oracle import ORACLE_SQL


def _value(v):
    if v is None or v is pd.NaT or (not isinstance(v, (list, tuple, dict)) and pd.isna(v)):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (float, np.floating)):
        return float(v)
    if isinstance(v, (int, np.integer)):
        return str(int(v))
    return str(v)


def _normalise(rows: list[tuple]) -> list[tuple]:
    cleaned = [tuple(_value(v) for v in r) for r in rows]
    key = lambda r: tuple(("" if v is None else f"{v:.6g}" if isinstance(v, float) else v) for v in r)
    return sorted(cleaned, key=key)


def _duck(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("meter_feed", "meters", "sites"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{tables_dir}/{table}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, mid_dir, name):
    df = getattr(queries, name)(spark, mid_dir)
    columns, rows = _duck(mid_dir, ORACLE_SQL[name])
    assert sorted(df.columns) == sorted(columns)
    order = [columns.index(c) for c in df.columns]
    a = _normalise([tuple(r) for r in df.collect()])
    b = _normalise([tuple(r[i] for i in order) for r in rows])
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert u == pytest.approx(v, rel=1e-7, abs=1e-9)
            else:
                assert u == v

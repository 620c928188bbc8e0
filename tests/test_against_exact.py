"""Approximate and iterative analyses checked against exact answers computed with DuckDB."""

from __future__ import annotations

import math

import duckdb

from meterlens.plans import queries
from meterlens.plans.oracle import READINGS_SQL


def _exact(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("meter_feed", "meters", "sites"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{tables_dir}/{table}.parquet')")
    return con.sql(sql).fetchall()


def test_quantile_ranks_within_one_percent(spark, mid_dir):
    values = {}
    for hour, v in _exact(mid_dir, READINGS_SQL + "SELECT hour, active_power_kw FROM readings WHERE hour IS NOT NULL"):
        values.setdefault(hour, []).append(v)
    rows = queries.active_power_quantiles(spark, mid_dir).collect()
    assert {r["hour"] for r in rows} == set(values)
    for r in rows:
        xs = sorted(values[r["hour"]])
        n = len(xs)
        assert r["n"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            lo = sum(1 for x in xs if x < r[col]) + 1
            hi = sum(1 for x in xs if x <= r[col])
            assert r[col] in xs
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_distinct_meter_counts_within_bounds(spark, mid_dir):
    exact = {
        (s, y, m): c
        for s, y, m, c in _exact(
            mid_dir,
            READINGS_SQL
            + "SELECT site_id, year(date), month(date), count(DISTINCT meter_id) FROM readings "
            "WHERE date IS NOT NULL GROUP BY ALL",
        )
    }
    rows = queries.approx_meter_counts(spark, mid_dir).collect()
    assert {(r["site_id"], r["year"], r["month"]) for r in rows} == set(exact)
    errors = [abs(r["meters"] - exact[(r["site_id"], r["year"], r["month"])]) / exact[(r["site_id"], r["year"], r["month"])] for r in rows]
    assert all(r["meters"] > 0 for r in rows)
    assert max(errors) <= 0.20
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_reading_clusters_are_a_fixed_point(spark, mid_dir):
    import numpy as np

    from meterlens.functions.measures import MEASURES

    cols = ", ".join(MEASURES)
    x = np.array(_exact(mid_dir, READINGS_SQL + f"SELECT {cols} FROM readings"), dtype=float)
    table = sorted(queries.reading_clusters(spark, mid_dir).collect(), key=lambda r: r["group_id"])
    centres = np.array([[r[m] for m in MEASURES] for r in table])
    assert [r["group_id"] for r in table] == list(range(1, len(table) + 1))
    assert [tuple(c) for c in centres] == sorted(tuple(c) for c in centres)
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    nearest = d.argmin(axis=1)
    assert sum(r["n"] for r in table) == len(x)
    for g, r in enumerate(table):
        members = x[nearest == g]
        assert len(members) == r["n"]
        np.testing.assert_allclose(members.mean(axis=0), centres[g], rtol=1e-9, atol=1e-9)


def _stable(points, labels) -> bool:
    import numpy as np

    groups = sorted(set(labels))
    means = np.stack([points[np.array(labels) == g].mean(axis=0) for g in groups])
    d = ((points[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(points)), [groups.index(g) for g in labels]]
    return bool(np.all(own <= d.min(axis=1) + 1e-9 * (1 + np.abs(own))))


def test_week_kind_model(spark, mid_dir):
    import numpy as np

    from meterlens.functions.measures import MEASURES
    from meterlens.operators import usage

    profiles = {(r["year"], r["week"]): [r[m] for m in MEASURES] for r in usage.weekly_profiles(queries._readings(spark, mid_dir)).collect()}
    out = {(r["year"], r["week"]): r for r in queries.week_kind_model_apply(spark, mid_dir).collect()}
    assert set(out) == {k for k in profiles if k[0] in (2021, 2022, 2023)}
    train = sorted(k for k in out if out[k]["split"] == "train")
    test = sorted(k for k in out if out[k]["split"] == "test")
    assert {k[0] for k in train} <= {2021, 2022} and {k[0] for k in test} == {2023}
    x = np.array([profiles[k] for k in train])
    labels = [out[k]["group_id"] for k in train]
    assert _stable(x, labels)
    firsts = []
    for k, g in zip(train, labels):
        if g not in firsts:
            firsts.append(g)
    assert firsts == sorted(firsts)
    ids = sorted(set(labels))
    centres = np.stack([x[np.array(labels) == g].mean(axis=0) for g in ids])
    for k in test:
        d = ((centres - np.array(profiles[k])) ** 2).sum(axis=1)
        assert ids[int(np.argmin(d))] == out[k]["group_id"]

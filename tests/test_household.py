"""Household and site analyses on small invented readings with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from meterlens.functions.measures import MEASURES
from meterlens.operators import household

DAY = dt.datetime(2022, 3, 1, 10, 0)


@pytest.fixture(scope="module")
def current(spark):
    def row(meter, site, minutes, kw):
        return (meter, DAY + dt.timedelta(minutes=minutes), site, kw, 0.1, 240.0, 4.0, 6.0, 0.0, 12.0)

    rows = [row(1, 10, 0, 1.0), row(1, 10, 1, 3.0), row(2, 10, 1, 5.0), row(1, 10, 4, 6.0), row(1, 10, 24 * 60, 2.0), row(3, 11, 0, 0.0)]
    schema = "meter_id long, ts timestamp_ntz, site_id long, " + ", ".join(f"{m} double" for m in MEASURES)
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def sites(spark):
    return spark.createDataFrame([(10, "flat", "Europe/Paris"), (12, "farm", None)], "site_id long, kind string, tz string")


def test_load_factor(current):
    rows = {(r["site_id"], r["date"].day): tuple(r)[2:] for r in household.site_daily_load_factor(current).collect()}
    assert rows == {(10, 1): (3, 5.0, 8.0, 0.625), (10, 2): (1, 2.0, 2.0, 1.0), (11, 1): (1, 0.0, 0.0, None)}


def test_usage_against_habit(current):
    rows = {(r["meter_id"], r["date"].day): r for r in household.daily_usage_vs_habit(current).collect()}
    # Meter 1 draws 3 kW on average at ten o'clock: 10 kW minutes in three, then 2 in one.
    assert rows[1, 1]["actual_kwh"] == pytest.approx(10 / 60) and rows[1, 1]["expected_kwh"] == pytest.approx(9 / 60)
    assert rows[1, 2]["ratio"] == pytest.approx(2 / 3) and rows[3, 1]["ratio"] is None


def test_home_report(current, sites):
    rows = {r["meter_id"]: r for r in household.home_energy_report(current, sites).collect()}
    assert (rows[1]["minutes"], rows[1]["kind"], rows[1]["peers"], rows[1]["peers_mean_kw"]) == (4, "flat", 1, 5.0)
    assert rows[1]["total_kwh"] == pytest.approx(0.2) and rows[1]["rest_kwh"] == pytest.approx(0.2 - 0.072)
    assert (rows[3]["kind"], rows[3]["peers"], rows[3]["peers_mean_kw"]) == (None, 0, None)


def test_home_report_totals_readings_once(current, sites, tmp_path):
    plain = household.home_energy_report(current, sites)
    kept = household.home_energy_report(current, sites, str(tmp_path / "months"))
    assert sorted(map(str, kept.collect())) == sorted(map(str, plain.collect()))
    # Only readings have a voltage: what is left to run no longer reads them.
    assert "voltage_v" not in kept._jdf.queryExecution().analyzed().toString()
    nobody = household.home_energy_report(current.limit(0), sites, str(tmp_path / "none"))
    assert nobody.collect() == []


def test_fleet_load(current, sites):
    rows = {r["hour_utc"]: tuple(r)[1:3] for r in household.fleet_hourly_load_utc(current, sites).collect()}
    assert rows == {dt.datetime(2022, 3, 1, 9): (4, 2), dt.datetime(2022, 3, 2, 9): (1, 1), None: (1, 1)}


def test_outage_fill(current):
    rows = household.short_outage_fill(current, 60).filter("meter_id = 1 and filled").orderBy("ts").collect()
    assert [(r["ts"].minute, r["active_power_kw"]) for r in rows] == [(2, 4.0), (3, 5.0)]
    assert household.short_outage_fill(current, 2).filter("filled").count() == 0


def test_elbow(spark):
    curves = {1: [10.0, 2.0, 1.0, 0.0], 2: [4.0, 4.0, 4.0], 3: [9.0, 0.0], 4: [12.0, 8.0, 4.0, 0.0]}
    rows = [(m, k + 1, c) for m, costs in curves.items() for k, c in reversed(list(enumerate(costs)))]
    chosen = household.elbow_choice(spark.createDataFrame(rows, "meter_id long, k int, cost double"), ["meter_id"]).collect()
    assert {r["meter_id"]: r["k"] for r in chosen} == {1: 2, 2: 1, 3: 1, 4: 1}
    assert {r["meter_id"]: r["costs"] for r in chosen} == curves

"""Voltage, yearly change, tariffs, appliance runs and estimated areas on small made-up readings."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from meterlens.functions.measures import MEASURES
from meterlens.operators import appliances, household, sub_meters

SCHEMA = "meter_id long, ts timestamp_ntz, " + ", ".join(f"{m} double" for m in MEASURES)
NOON = dt.datetime(2022, 12, 31, 12, 0)


def reading(meter, ts, kw=1.0, volts=230.0, kitchen=0.0, laundry=0.0, heater=0.0, kvar=0.1):
    return (meter, ts, kw, kvar, volts, 4.0, kitchen, laundry, heater)


def minutes(n):
    return dt.timedelta(minutes=n)


def test_voltage_by_week(spark):
    rows = [reading(1, NOON + minutes(10 * i)) for i in range(19)]
    # Saturday noon plus one low span; the next day starts a week, on New Year's Day.
    rows += [reading(1, NOON + minutes(200), volts=200.0), reading(1, NOON + minutes(209), volts=206.0)]
    rows += [reading(1, NOON + minutes(1440), volts=253.0), reading(1, NOON + minutes(1450), volts=253.1)]
    found = [tuple(r) for r in household.voltage_quality(spark.createDataFrame(rows, SCHEMA)).orderBy("week_start").collect()]
    assert found == [
        (1, dt.date(2022, 12, 25), 20, 1, 0, 203.0, 230.0, True),
        (1, dt.date(2023, 1, 1), 2, 0, 1, 253.0, 253.1, False),
    ]


def test_like_for_like(spark):
    at = lambda year, month, hour: dt.datetime(year, month, 5, hour)
    rows = [reading(1, at(2021, 1, 8), 2.0), reading(1, at(2021, 1, 8) + minutes(1), 4.0), reading(1, at(2021, 2, 8), 9.0)]
    rows += [reading(1, at(2022, 1, 8), 6.0), reading(1, at(2022, 7, 8), 100.0), reading(1, at(2024, 1, 8), 6.0)]
    rows += [reading(2, at(2021, 1, 1), 0.0), reading(2, at(2022, 1, 1), 1.0)]
    found = [tuple(r) for r in household.like_for_like_change(spark.createDataFrame(rows, SCHEMA)).orderBy("meter_id").collect()]
    assert found == [(1, 2022, 1, 3.0, 6.0, 2.0), (2, 2022, 1, 0.0, 1.0, None)]


def test_tariffs(spark):
    at = lambda hour: dt.datetime(2022, 3, 1, hour)
    rows = [reading(1, at(6), 60.0, heater=500.0), reading(1, at(21), 60.0), reading(1, at(22), 60.0), reading(1, at(5), 120.0, heater=70.0)]
    rows += [reading(2, at(12), 60.0), reading(3, at(12), 0.0)]
    found = {r["meter_id"]: r for r in household.tariff_comparison(spark.createDataFrame(rows, SCHEMA)).collect()}
    first = found[1]
    assert (first["day_kwh"], first["night_kwh"]) == (2.0, 3.0)
    assert first["flat_cost"] == pytest.approx(1.25) and first["day_night_cost"] == pytest.approx(1.14)
    assert first["shift_saving"] == pytest.approx(0.06)
    assert [found[m]["cheaper"] for m in (1, 2, 3)] == ["day_night", "flat", "equal"]


def plain_runs(rows, threshold, pause):
    """Runs of the kitchen, one meter at a time."""
    found = []
    for meter in sorted({r[0] for r in rows}):
        series = sorted((r[1], r[6]) for r in rows if r[0] == meter)
        runs = []
        for ts, wh in series:
            if wh > threshold:
                if runs and ts - runs[-1][1] <= minutes(pause):
                    runs[-1][1:] = [ts, runs[-1][2] + 1]
                else:
                    runs.append([ts, ts, 1])
        found += [(meter, a, b, n, sum(wh for ts, wh in series if a <= ts <= b)) for a, b, n in runs]
    return found


@pytest.mark.parametrize("pause", [10, 3000])
def test_runs_equal_a_plain_pass(spark, pause):
    draw = random.Random(6)
    rows = []
    for meter in range(4):
        at = NOON
        for _ in range(300):
            at += minutes(draw.choice([1, 1, 2, 5, 9, 10, 11, 40, 700]))
            rows.append(reading(meter, at, kitchen=draw.choice([0.0, 0.0, 1.0, 2.0, 2.5, 30.0])))
    found = appliances.appliance_runs(spark.createDataFrame(rows, SCHEMA), 2.0, pause).orderBy("meter_id", "start_ts").collect()
    assert {r["area"] for r in found} == {"kitchen"}
    assert [(r["meter_id"], *tuple(r)[2:]) for r in found] == plain_runs(rows, 2.0, pause)


def test_a_run_goes_on_over_midnight(spark):
    late = dt.datetime(2022, 12, 31, 23, 55)
    rows = [reading(1, late + minutes(m), laundry=wh) for m, wh in ((0, 5.0), (2, 1.0), (6, 1.5), (9, 7.0), (10, 2.0))]
    found = appliances.appliance_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r) for r in found] == [(1, "laundry", late, late + minutes(9), 2, 14.5)]


def test_small_tasks_of_runs_are_not_merged(spark):
    """Each task holds its readings in several orders at once, so merged tasks would need much memory."""
    rows = [reading(meter, NOON + minutes(i), kitchen=5.0) for meter in range(20) for i in range(5)]
    found = appliances.appliance_runs(spark.createDataFrame(rows, SCHEMA))
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions")) > 1
    assert found.count() == 20


def homes(n, readings, seed=1):
    """Made-up homes whose boiler adds 3 kW at night and whose kitchen draws what is above 1 kW by day."""
    draw = random.Random(seed)
    for meter in range(n):
        for i in range(readings):
            at = NOON + minutes(97 * i)
            heats, cooks = at.hour < 6 and draw.random() < 0.5, at.hour > 16 and draw.random() < 0.3
            yield reading(meter, at, 0.5 + 3 * heats + 2 * cooks, kitchen=33.0 * cooks, heater=50.0 * heats)


def estimates(spark, rows, folder):
    current = spark.createDataFrame(rows, SCHEMA)
    groups = sub_meters.home_groups(current)
    return sub_meters.estimate_areas(current, sub_meters.fit_area_model(current, groups, str(folder)), groups).collect()


def test_estimates_beat_the_plain_mean(spark, tmp_path):
    found = estimates(spark, list(homes(5, 300)), tmp_path / "model")
    assert len(found) == 1500
    for area in ("kitchen", "water_heater_and_ac"):
        actual = [r[f"{area}_wh"] for r in found]
        mean = sum(actual) / len(actual)
        error = math.sqrt(sum((r[f"{area}_estimate_wh"] - r[f"{area}_wh"]) ** 2 for r in found))
        assert error < 0.3 * math.sqrt(sum((a - mean) ** 2 for a in actual))
    model = spark.read.parquet(str(tmp_path / "model"))
    new_home = spark.createDataFrame([reading(99, dt.datetime(2023, 5, 1, 2), 3.5)], SCHEMA)
    assert sub_meters.estimate_areas(new_home, model).first()["water_heater_and_ac_estimate_wh"] > 25


def test_a_home_never_sees_its_own_sub_meters(spark, tmp_path):
    rows = list(homes(3, 40))
    changed = [(*r[:6], 1e300, -5.0, 7.0) if r[0] == 1 else r for r in rows]
    key = lambda found: sorted((r["ts"], *tuple(r)[5:]) for r in found if r["meter_id"] == 1)
    before, after = (key(estimates(spark, r, tmp_path / str(i))) for i, r in enumerate((rows, changed)))
    assert len(before) == 40
    for a, b in zip(before, after):
        assert a[1:] == pytest.approx(b[1:], rel=1e-12)


def test_one_home_has_nothing_to_learn_from(spark, tmp_path):
    assert estimates(spark, list(homes(1, 5)), tmp_path / "one") == []
    assert len(estimates(spark, list(homes(2, 5)), tmp_path / "two")) == 10


def test_hour_long_outage_is_filled(spark):
    rows = [reading(1, NOON, kw=0.0), reading(1, NOON + minutes(60), kw=60.0), reading(1, NOON + minutes(121), kw=1.0)]
    filled = household.short_outage_fill(spark.createDataFrame(rows, SCHEMA), 60).filter("filled").orderBy("ts").collect()
    assert [r["ts"] for r in filled] == [NOON + minutes(i) for i in range(1, 60)]
    assert [r["active_power_kw"] for r in filled] == pytest.approx(range(1, 60))

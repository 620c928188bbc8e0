from __future__ import annotations

import pytest

from meterlens.functions.measures import MEASURES
from meterlens.operators import forecast, usage
from meterlens.operators.ingest import parse_readings
from tests.fixtures import GOLDEN_LINES, feed_frame

# Expected sums of the golden file: (grain, bucket) -> kitchen, laundry, water heater.
GOLDEN_TOTALS = {
    ("month", 1): (66, 6, 34),
    ("month", 2): (20, 30, 17),
    ("month", 7): (0, 1, 1),
    ("month", 12): (3, 1, 24),
    ("hour", 0): (0, 0, 2),
    ("hour", 7): (3, 1, 22),
    ("hour", 12): (20, 30, 17),
    ("hour", 19): (66, 6, 34),
    ("hour", 23): (0, 1, 1),
}

# Expected weekly profiles of the golden file: key -> (n, means in measure order).
GOLDEN_WEEKS = {
    "2006_1": (1, (2, 0.2, 238, 8, 2, 1, 12)),
    "2006_52": (1, (1, 0.1, 240, 4, 1, 0, 10)),
    "2007_1": (3, (3, 0.2, 238, 12, 22, 2, 12)),
    "2007_2": (1, (0.5, 0, 242, 2, 0, 0, 0)),
    "2008_9": (1, (4, 0.4, 235, 16, 20, 30, 17)),
    "2008_29": (1, (0.25, 0.05, 243, 1, 0, 1, 1)),
}


@pytest.fixture(scope="module")
def golden(spark):
    return parse_readings(feed_frame(spark, GOLDEN_LINES)).cache()


@pytest.mark.parametrize("grain", ["month", "hour"])
def test_golden_totals(golden, grain):
    rows = usage.usage_totals(golden, grain).collect()
    got = {}
    for r in rows:
        got.setdefault((grain, r["bucket"]), {})[r["area"]] = r["usage_wh"]
        assert r["usage_kwh"] == pytest.approx(r["usage_wh"] / 1000)
    expected = {k: v for k, v in GOLDEN_TOTALS.items() if k[0] == grain}
    assert set(got) == set(expected)
    for key, (kitchen, laundry, heater) in expected.items():
        assert got[key] == {"kitchen": kitchen, "laundry": laundry, "water_heater_and_ac": heater}


def test_golden_weekly_profiles(golden):
    rows = {r["week_key"]: r for r in usage.weekly_profiles(golden).collect()}
    assert set(rows) == set(GOLDEN_WEEKS)
    for key, (n, means) in GOLDEN_WEEKS.items():
        assert rows[key]["n"] == n
        assert [rows[key][m] for m in MEASURES] == pytest.approx(list(means))


def test_weekly_features_long_form(golden):
    feats = usage.weekly_features(usage.weekly_profiles(golden)).collect()
    assert len(feats) == 7 * len(GOLDEN_WEEKS)
    by_key = {(r["week_key"], r["position"]): r["value"] for r in feats}
    assert by_key[("2007_1", 4)] == pytest.approx(22)


def test_unknown_area_is_an_error(golden):
    with pytest.raises(ValueError):
        usage.area_usage_totals(golden, "month", "garage")


def test_forecast_follows_a_line(spark):
    import datetime as dt

    rows = [("kitchen", dt.date(2024, 1, 1) + dt.timedelta(days=i), 10.0 + 2 * i, 1) for i in range(5)]
    daily = spark.createDataFrame(rows, "area string, date date, usage_wh double, rows bigint")
    out = forecast.usage_forecast(daily, "kitchen", 3).orderBy("date").collect()
    assert [r["date"] for r in out] == [dt.date(2024, 1, 6), dt.date(2024, 1, 7), dt.date(2024, 1, 8)]
    assert [r["predicted_wh"] for r in out] == pytest.approx([20.0, 22.0, 24.0])
    single = daily.limit(1)
    assert forecast.usage_forecast(single, "kitchen", 3).count() == 0
    back = forecast.forecast_backtest(daily, "kitchen", 2).first()
    assert (back["train_days"], back["test_days"]) == (3, 2)
    assert back["mae"] == pytest.approx(0.0, abs=1e-9)


def test_peak_hour_ties_to_lowest(spark):
    rows = [(1, "kitchen", 3, 5.0, 0.005), (1, "kitchen", 1, 5.0, 0.005), (1, "kitchen", 2, 1.0, 0.001)]
    hourly = spark.createDataFrame(rows, "meter_id bigint, area string, bucket int, usage_wh double, usage_kwh double")
    peak = usage.meter_peak_hour(hourly).first()
    assert (peak["peak_hour"], peak["peak_wh"]) == (1, 5.0)
    assert peak["share"] == pytest.approx(5 / 11)

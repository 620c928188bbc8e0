"""Load predictions: better than the plain mean, from the past only, for meters old and new."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from meterlens.operators.load_model import apply_load_model, fit_load_model
from meterlens.plans import queries

SCHEMA = "meter_id long, hour_start timestamp_ntz, mean_active_power_kw double"


def year_of(meter, year, size):
    """A made-up household: evenings and winters use more."""
    for hour in range(0, 365 * 24, 5):
        at = dt.datetime(year, 1, 1) + dt.timedelta(hours=hour)
        shape = 1 + 0.5 * (17 <= at.hour <= 21) + 0.4 * math.cos(2 * math.pi * at.timetuple().tm_yday / 365.25)
        yield meter, at, size * shape


def rmse(rows, predicted):
    return math.sqrt(sum((r["actual_kw"] - predicted(r)) ** 2 for r in rows) / len(rows))


def test_learns_hours_seasons_and_sizes(spark, tmp_path):
    train = [*year_of(1, 2022, 1.0), *year_of(2, 2022, 3.0), (2, dt.datetime(2022, 5, 1), None), (None, dt.datetime(2022, 5, 1), 2.0)]
    assert fit_load_model(spark.createDataFrame(train, SCHEMA), str(tmp_path / "model"))
    later = [*year_of(1, 2023, 1.0), *year_of(2, 2023, 3.0)]
    rows = apply_load_model(spark.createDataFrame(later, SCHEMA), str(tmp_path / "model")).collect()
    assert len(rows) == len(later)
    assert rmse(rows, lambda r: r["predicted_kw"]) < 0.1 * rmse(rows, lambda r: 2.0)


def test_unseen_meters_and_only_the_past(spark, tmp_path):
    assert fit_load_model(spark.createDataFrame(list(year_of(1, 2022, 2.0)), SCHEMA), str(tmp_path / "model"))
    at = dt.datetime(2023, 1, 9, 18)
    later = [(9, at, 1e300), (None, at, None), (1, at, -5.0), (1, at, -5.0)]
    rows = apply_load_model(spark.createDataFrame(later, SCHEMA), str(tmp_path / "model")).collect()
    assert len(rows) == 4
    assert all(r["predicted_kw"] == pytest.approx(2 * 1.9, rel=0.1) for r in rows)


@pytest.mark.parametrize("loads", [[1.0], [0.0, 0.0], [1e308, 1.0], [-1e30]])
def test_few_or_damaged_points(spark, tmp_path, loads):
    points = spark.createDataFrame([(i, dt.datetime(2022, 1, 1), load) for i, load in enumerate(loads)], SCHEMA)
    assert fit_load_model(points, str(tmp_path / "model"))
    assert all(math.isfinite(r["predicted_kw"]) for r in apply_load_model(points, str(tmp_path / "model")).collect())


def test_nothing_to_learn(spark, tmp_path):
    assert not fit_load_model(spark.createDataFrame([], SCHEMA), str(tmp_path / "model"))


def test_beats_the_plain_mean(spark, mid_dir):
    rows = queries.seasonal_load_model(spark, mid_dir).collect()
    series = queries.meter_hourly_series(spark, mid_dir)
    past = series.filter("hour_start < timestamp_ntz'2023-01-01'").agg({"mean_active_power_kw": "avg"}).first()[0]
    assert len(rows) == series.filter("hour_start >= timestamp_ntz'2023-01-01'").count() > 0
    assert rmse(rows, lambda r: r["predicted_kw"]) < rmse(rows, lambda r: past)

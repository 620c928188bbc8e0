"""Results must not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterlens.functions.clock import hours_between, utc_date
from meterlens.operators.dedup import hourly_series, latest_readings
from meterlens.operators.ingest import parse_readings
from tests.fixtures import feed_frame

# A made-up reading inside the spring-forward gap of New York time.
GAP_LINE = "14/3/2021;02:30:00;1;0;240;4;1;2;3"
LANDED = dt.datetime(2021, 3, 15, 1, 0, tzinfo=dt.timezone.utc)


@pytest.fixture
def new_york(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", previous)


def test_wall_clock_survives_other_zones(new_york):
    readings = parse_readings(feed_frame(new_york, [GAP_LINE], landed_at=LANDED))
    row = readings.first()
    assert row["ts"] == dt.datetime(2021, 3, 14, 2, 30)
    assert row["hour"] == 2
    series = hourly_series(latest_readings(readings)).first()
    assert series["hour_start"] == dt.datetime(2021, 3, 14, 2, 0)
    lag = readings.select(
        hours_between(F.col("landed_at"), F.col("ts")).alias("h"), utc_date(F.col("landed_at")).alias("d")
    ).first()
    assert lag["h"] == pytest.approx(22.5)
    assert lag["d"] == dt.date(2021, 3, 15)

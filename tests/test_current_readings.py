"""Choosing the current reading of a meter and minute, on small made-up readings."""

from __future__ import annotations

import datetime as dt

from meterlens.functions.measures import MEASURES
from meterlens.operators import dedup
from meterlens.plans import queries
from tests.fixtures import GOLDEN_LINES, feed_frame

MINUTE = dt.datetime(2022, 3, 1, 10, 0)
LANDED = dt.datetime(2022, 3, 2, tzinfo=dt.timezone.utc)
SCHEMA = "meter_id long, ts timestamp_ntz, landed_at timestamp, line_no long, site_id long, file_name string, " + ", ".join(
    f"{m} double" for m in MEASURES
)


def reading(meter=1, ts=MINUTE, landed=LANDED, line=1, site=10, file="a.txt", kw=1.0, wh=0.0):
    return (meter, ts, landed, line, site, file, kw, 0.1, 240.0, 4.0, wh, 0.0, 0.0)


def chosen(spark, rows):
    found = dedup.latest_readings(spark.createDataFrame(rows, SCHEMA)).select("meter_id", "kitchen_wh").collect()
    return sorted(map(tuple, found), key=str)


def shuffled_columns(frame):
    """The columns of the first shuffle that a plan asks for by key, seen from its end."""
    plan = frame._jdf.queryExecution().optimizedPlan()
    while "Repartition" not in plan.nodeName():
        plan = plan.children().apply(0)
    return plan.output().toString()


def test_the_copy_landed_last_wins_then_the_largest_line(spark):
    later = LANDED + dt.timedelta(days=1)
    rows = [reading(line=9, wh=1.0), reading(landed=later, line=2, wh=2.0), reading(landed=later, line=3, wh=3.0)]
    for order in (rows, rows[::-1], rows * 2):
        assert chosen(spark, order) == [(1, 3.0)]


def test_rows_without_meter_time_or_place(spark):
    rows = [
        reading(meter=None, wh=1.0),
        reading(meter=None, wh=1.0),
        reading(ts=None, wh=2.0),
        # Nothing tells these two apart but their values: the larger power wins.
        reading(meter=2, landed=None, line=None, file=None, kw=5.0, wh=3.0),
        reading(meter=2, landed=None, line=None, file=None, kw=4.0, wh=9.0),
        # A known place goes before an unknown one.
        reading(meter=3, line=None, kw=9.0, wh=9.0),
        reading(meter=3, line=1, wh=4.0),
    ]
    for order in (rows, rows[::-1]):
        assert chosen(spark, order) == [(2, 3.0), (3, 4.0), (None, 1.0)]
    assert chosen(spark, []) == []


def test_measures_that_a_job_does_not_use_are_not_shuffled(spark):
    current = dedup.latest_readings(spark.createDataFrame([reading()], SCHEMA))
    moved = shuffled_columns(current.groupBy("meter_id").sum("kitchen_wh"))
    assert "kitchen_wh" in moved and "voltage_v" not in moved


def test_hourly_usage_shuffles_the_areas_and_no_other_measure(spark, tmp_path):
    # Every line comes twice, as in an upload that was stored again.
    feed = feed_frame(spark, GOLDEN_LINES)
    feed.union(feed).write.parquet(str(tmp_path / "meter_feed.parquet"))
    hourly = queries.clean_hourly_usage(spark, str(tmp_path))
    moved = shuffled_columns(hourly)
    assert [m for m in MEASURES if m in moved] == list(queries.AREA_MEASURES)
    feed.dropDuplicates().write.parquet(str(tmp_path / "once" / "meter_feed.parquet"))
    assert sorted(map(tuple, hourly.collect())) == sorted(map(tuple, queries.clean_hourly_usage(spark, str(tmp_path / "once")).collect()))

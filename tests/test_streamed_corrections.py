"""Streams that withdraw replaced readings, and weeks published once. All feeds are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from meterlens.functions.measures import MEASURES
from meterlens.operators import dedup, usage
from meterlens.operators.ingest import parse_readings
from meterlens.plans.stored_tables import stored_readings
from meterlens.sources.feed import FEED_SCHEMA
from meterlens.streaming import closed_weeks, current_usage
from meterlens.streaming.feed_stream import read_feed_stream


def row(day, landed, kitchen, line=1, meter=1, minute=0, name="a"):
    value = f"{day};07:{minute:02d}:00;1;0;230;4;{kitchen};1;2" if day else "junk"
    return (1, meter, name, line, value, dt.datetime(*landed, tzinfo=dt.timezone.utc))


def run(spark, tmp_path, slices, build, write):
    landing, out, state = (str(tmp_path / name) for name in ("landing", "out", "state"))
    for rows in slices:
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        write(build(read_feed_stream(spark, landing)), out, state).awaitTermination()
    return out


ROWS = [
    row("1/3/2022", (2022, 3, 2), 5),
    row("1/3/2022", (2022, 3, 2), 6, line=2),
    row("1/3/2022", (2022, 3, 2), 7, minute=1),
    row("1/4/2022", (2022, 4, 2), "1e30", meter=2),
    row("1/3/2022", (2022, 5, 1), 50),
    row("1/3/2022", (2022, 5, 1), 40, name="b"),
    row("1/4/2022", (2022, 5, 2), 3, meter=2),
    row("1/3/2022", (2022, 3, 1), 999),
    row("31/2/2022", (2022, 5, 2), 8),
]


@pytest.mark.parametrize("cuts", [(9,), (1, 2, 5, 9), (4, 6, 9)])
def test_corrections_replace_readings(spark, tmp_path, cuts):
    slices = [ROWS[i:j] for i, j in zip((0, *cuts), cuts)]
    out = run(spark, tmp_path, slices, current_usage.usage_changes_stream, current_usage.write_current_usage)
    streamed = {(r["grain"], r["area"], r["bucket"]): r["usage_wh"] for r in current_usage.current_usage_table(spark, out).collect()}
    latest = dedup.with_clock_columns(dedup.latest_readings(parse_readings(spark.createDataFrame(ROWS, FEED_SCHEMA))))
    batch = {(g, r["area"], r["bucket"]): r["usage_wh"] for g in ("month", "hour") for r in usage.usage_totals(latest, g).collect()}
    assert streamed == batch
    assert streamed["month", "kitchen", 3] == 47 and streamed["month", "kitchen", 4] == 3


def test_weeks_close_once(spark, tmp_path):
    # The week of 2 to 8 January 2022 closes on the 11th at midnight; week 1 of 2023 holds 31 December.
    slices = [
        [row("3/1/2022", (2022, 1, 4), 10), row("1/1/2023", (2022, 1, 4), 70)],
        [row("4/1/2022", (2022, 1, 11), 20), row("31/2/2022", (2022, 1, 11), 5)],
        [row(None, (2022, 1, 11, 0, 0, 1), 0)],
        [row("5/1/2022", (2022, 2, 1), 60)],
        [row("5/1/2022", (2022, 2, 2), 30, line=2), row("1/2/2022", (2022, 2, 2), 1)],
    ]
    out = run(spark, tmp_path, slices, closed_weeks.week_sums_stream, closed_weeks.write_closed_weeks)
    rows = {(r["output"], r["week_key"]): (r["n"], r["kitchen_wh"]) for r in closed_weeks.closed_weeks_table(spark, out).collect()}
    assert rows == {("closed", "2022_2"): (2, 15.0), ("corrected", "2022_2"): (4, 30.0), ("corrected", "1900_0"): (1, 5.0)}
    assert spark.read.parquet(f"{out}/closed").count() == 1
    assert spark.read.parquet(f"{out}/corrected").filter("week = 2").count() == 2
    profiles = usage.weekly_profiles(parse_readings(spark.createDataFrame(sum(slices, []), FEED_SCHEMA)))
    assert {r["kitchen_wh"] for r in profiles.filter("week = 2").collect()} == {30.0} and len(MEASURES) == 7


def test_current_readings_are_kept_by_minute(spark, tmp_path):
    out = run(spark, tmp_path, [ROWS[:4], ROWS[4:]], current_usage.usage_changes_stream, current_usage.write_current_usage)
    kept = stored_readings(spark, f"{out}/readings").orderBy("ts").collect()
    assert [(r["meter_id"], r["ts"].month, r["ts"].minute, r["kitchen_wh"]) for r in kept] == [(1, 3, 0, 40.0), (1, 3, 1, 7.0), (2, 4, 0, 3.0)]


def test_each_reading_is_summed_once_for_its_week(spark):
    rows = [row("3/1/2022", (2022, 1, 4), 10), row("4/1/2022", (2022, 1, 11), 20), row("4/1/2022", (2022, 3, 1), 60)]
    sums = closed_weeks.week_sums_stream(spark.createDataFrame(rows, FEED_SCHEMA)).orderBy("late").collect()
    assert [(r["late"], r["n"], float(r["sums"]["kitchen_wh"]["usual"])) for r in sums] == [(False, 2, 30.0), (True, 1, 60.0)]

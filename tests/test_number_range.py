"""Readings of any size a number can have: statuses, totals and streams. All lines are made up."""

from __future__ import annotations

import itertools

import pytest

from meterlens.operators import usage
from meterlens.operators.ingest import line_quality, parse_readings
from meterlens.streaming import feed_stream as fs
from tests.fixtures import feed_frame


def line(kitchen, day=1):
    return f"{day}/3/2022;00:00:00;1;0;230;4;{kitchen};0;0"


@pytest.mark.parametrize(
    "number, status",
    [("1e308", "ok"), ("1e-308", "ok"), ("1e-400", "ok"), ("1e309", "bad_number"), ("9" * 400, "bad_number"), ("0" * 400 + "7", "ok"),
     ("1e", "bad_number"), ("1e+0005", "ok"), ("NaN", "bad_number"), ("-Infinity", "bad_number")],
)
def test_finite_numbers_are_readings(spark, number, status):
    assert [r["status"] for r in line_quality(feed_frame(spark, [line(number)])).collect()] == [status]


MIXED = ["1e30", "-1e30", "4e-10", "12.345", "1e12", "-1e12", "1e25", "-1e25", "0.001"]


@pytest.mark.parametrize("parts", [1, 3, 5])
def test_sums_hold_small_beside_huge(spark, parts):
    readings = parse_readings(feed_frame(spark, [line(n) for n in MIXED])).repartition(parts)
    kitchen = {r["usage_wh"] for r in usage.usage_totals(readings, "month").collect() if r["area"] == "kitchen"}
    assert kitchen == {12.345 + 0.001 + 4e-10}


def test_order_does_not_matter(spark):
    numbers = ["1e30", "0.1", "0.2", "0.3", "7e18", "-3e20", "1e9"]
    totals = set()
    for order in itertools.islice(itertools.permutations(numbers), 0, 5000, 1250):
        readings = parse_readings(feed_frame(spark, [line(n) for n in order])).repartition(2)
        totals |= {r["usage_wh"] for r in usage.daily_usage(readings).collect() if r["area"] == "kitchen"}
    assert len(totals) == 1 and totals.pop() == pytest.approx(1e30 - 3e20 + 7e18, rel=1e-15)


def test_largest_doubles_do_not_fail(spark):
    readings = parse_readings(feed_frame(spark, [line("1e308"), line("1e307"), line("5", day=2)]))
    profile = usage.weekly_profiles(readings).collect()
    assert [r["kitchen_wh"] for r in profile] == [pytest.approx(1.1e308 / 3)]


def test_streamed_totals_equal_batch(spark, tmp_path):
    landing, out, state = (str(tmp_path / name) for name in ("landing", "out", "state"))
    for at in range(0, len(MIXED), 4):
        feed_frame(spark, [line(n) for n in MIXED[at : at + 4]]).write.mode("append").parquet(landing)
        fs.write_complete_table(fs.usage_totals_stream(fs.read_feed_stream(spark, landing)), out, state).awaitTermination()
    streamed = {r["usage_wh"] for r in fs.usage_totals_table(spark, out).collect() if r["area"] == "kitchen"}
    assert streamed == {12.345 + 0.001 + 4e-10}

"""Generated feeds: invariants that must hold for any input."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meterlens.operators import usage
from meterlens.operators.ingest import line_quality, parse_readings, reject_lines
from tests.fixtures import feed_frame

# Lines are made up for the test: well-formed readings mixed with damaged ones.
numbers = st.sampled_from(["0.000", "1.000", "2.500", "17.000", "240.123", "?", "NaN", "abc", "", " 3.000", "-1e2"])
dates = st.sampled_from(["1/1/2021", "31/1/2022", "29/2/2024", "31/2/2022", "2/1/21", "02/03/2023", "junk"])
times = st.sampled_from(["00:00:00", "07:30:15", "23:59:59", "24:00:00", "7:5", " 12:00:00 "])


@st.composite
def lines(draw):
    shape = draw(st.integers(min_value=0, max_value=5))
    if shape == 0:
        return draw(st.sampled_from([None, "", "Date;Time", "   "]))
    fields = [draw(dates), draw(times)] + [draw(numbers) for _ in range(7)]
    if shape == 1:
        fields = fields[: draw(st.integers(min_value=1, max_value=8))]
    if shape == 2:
        fields.append("1")
    return ";".join(fields) + draw(st.sampled_from(["", ";", ";;"]))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(lines(), min_size=1, max_size=40))
def test_generated_feeds(spark, values):
    feed = feed_frame(spark, values)
    readings = parse_readings(feed).cache()
    n = feed.count()
    assert readings.count() + reject_lines(feed).count() == n
    assert sum(r["n"] for r in line_quality(feed).collect()) == n
    monthly = usage.usage_totals(readings, "month").collect()
    hourly = usage.usage_totals(readings, "hour").collect()
    both = readings.filter("date is not null and hour is not null")
    if both.count() == readings.count():
        for area in ("kitchen", "laundry", "water_heater_and_ac"):
            m = sum(r["usage_wh"] for r in monthly if r["area"] == area)
            h = sum(r["usage_wh"] for r in hourly if r["area"] == area)
            assert abs(m - h) < 1e-6
    again = usage.usage_totals(readings.repartition(3), "month").collect()
    key = lambda r: (r["area"], r["bucket"])
    assert sorted((key(r), r["usage_wh"]) for r in monthly) == sorted((key(r), r["usage_wh"]) for r in again)
    readings.unpersist()

"""Jobs on feeds that are clean, fully rejected or empty; all lines are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from meterlens.operators import quality, usage
from meterlens.operators.ingest import line_quality, parse_readings
from meterlens.plans import incremental
from meterlens.sources.feed import FEED_SCHEMA
from meterlens.streaming import feed_stream
from tests.fixtures import GOLDEN_LINES, LANDED, feed_frame, feed_rows

GOOD = GOLDEN_LINES[1:4]


def test_increments_of_rejects_only(spark, tmp_path):
    rows = feed_rows(["", "?"]) + feed_rows(GOOD, file_name="next", landed_at=LANDED + dt.timedelta(hours=1))
    feed, state = spark.createDataFrame(rows, FEED_SCHEMA), str(tmp_path)
    assert incremental.merge_month_totals(feed, f"{state}/m", until=LANDED) == 1
    assert incremental.current_month_totals(spark, f"{state}/m").count() == 0
    assert incremental.merge_month_totals(feed, f"{state}/m") == 2
    assert incremental.current_month_totals(spark, f"{state}/m").count() > 0
    assert incremental.ingest_increment(feed, f"{state}/i", until=LANDED) == 1
    assert incremental.committed_readings(spark, f"{state}/i").count() == 0
    assert incremental.ingest_increment(feed, f"{state}/i") == 2
    assert incremental.ingest_increment(feed, f"{state}/i") is None
    assert incremental.committed_readings(spark, f"{state}/i").count() == 3


def test_field_that_ends_in_a_line_separator(spark):
    lines = [GOOD[0] + "\x85", GOOD[0] + " ", GOOD[0].replace("10.000", "1e999"), GOOD[0]]
    assert {r["status"]: r["n"] for r in line_quality(feed_frame(spark, lines)).collect()} == {"bad_number": 3, "ok": 1}


def test_only_wanted_columns_are_parsed(spark):
    plan = parse_readings(feed_frame(spark, GOOD), columns=("date", "kitchen_wh"))
    assert plan.columns == ["date", "kitchen_wh"]
    assert "voltage" not in plan._jdf.queryExecution().optimizedPlan().toString()


def test_streamed_weeks_equal_the_batch(spark, tmp_path):
    landing, out, state = (str(tmp_path / name) for name in ("landing", "out", "state"))
    columns = ["year", "week", "week_key", "n", "active_power_kw", "kitchen_wh"]
    # The newest lines land first; a restart then brings the oldest.
    for part in (GOLDEN_LINES[7:], GOLDEN_LINES[:7]):
        feed_frame(spark, part).write.mode("append").parquet(landing)
        stream = feed_stream.weekly_profiles_stream(feed_stream.read_feed_stream(spark, landing))
        feed_stream.write_complete_table(stream, out, state).awaitTermination()
    streamed = feed_stream.weekly_profiles_table(spark, out)
    batch = usage.weekly_profiles(parse_readings(feed_frame(spark, GOLDEN_LINES)))
    assert sorted(streamed.select(columns).collect()) == sorted(batch.select(columns).collect())
    weeks = {(r["year"], r["week"]): r["closed"] for r in streamed.collect()}
    assert [week for week, closed in weeks.items() if not closed] == [max(weeks)]


def test_duplicates_and_outages(spark):
    lines = [GOOD[0], GOOD[0], GOOD[0].replace("240", "241"), "1/1/2007;?", "1/1/2007;?", GOOD[1], "?"]
    feed = feed_frame(spark, lines)
    found = quality.duplicate_minutes(parse_readings(feed)).collect()
    assert [(r["copies"], r["variants"], r["files"]) for r in found] == [(3, 2, 1)]
    runs = quality.outage_runs(feed.unionByName(feed)).orderBy("first_line").collect()
    assert [(r["first_line"], r["last_line"], r["lines"]) for r in runs] == [(4, 5, 2), (7, 7, 1)]


def test_changed_lines_of_a_file_sent_again(spark):
    rows = feed_rows(["a", "b", None]) + feed_rows(["a", "c", None, "d"], landed_at=LANDED + dt.timedelta(days=1)) + feed_rows(["x"], file_name="once")
    changes = quality.resent_file_changes(spark.createDataFrame(rows, FEED_SCHEMA)).orderBy("line_no").collect()
    assert [(r["line_no"], r["previous_value"], r["value"]) for r in changes] == [(2, "b", "c"), (4, None, "d")]

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from meterlens.operators import dedup, usage
from meterlens.operators.ingest import READING_COLUMNS, parse_readings
from meterlens.plans import incremental
from meterlens.streaming import feed_stream
from tests.fixtures import GOLDEN_LINES, feed_frame, feed_rows
from meterlens.sources.feed import FEED_SCHEMA

T0 = dt.datetime(2008, 8, 1, tzinfo=dt.timezone.utc)


def sliced_feed(spark):
    """The golden lines landed as three files a day apart, plus a re-sent copy of one line."""
    rows = []
    for i, start in enumerate((0, 5, 10)):
        rows += feed_rows(GOLDEN_LINES[start : start + 5], file_name=f"f{i}", landed_at=T0 + dt.timedelta(days=i), first_line=start + 1)
    # The second file is sent again later with one value corrected.
    rows += feed_rows(
        ["1/1/2007;19:00:00;3.000;0.300;236.000;12.000;31.000;2.000;18.000"],
        file_name="f0",
        landed_at=T0 + dt.timedelta(days=5),
        first_line=4,
    )
    return spark.createDataFrame(rows, FEED_SCHEMA)


def rows_of(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_incremental_ingest_survives_a_stop(spark, tmp_path):
    feed = sliced_feed(spark)
    state = str(tmp_path / "state")
    assert incremental.ingest_increment(feed, state, until=T0) == 1
    assert incremental.ingest_increment(feed, state, until=T0 + dt.timedelta(days=1), stop_before_commit=True) == 2
    assert incremental.ingest_increment(feed, state, until=T0 + dt.timedelta(days=1)) == 2
    assert incremental.ingest_increment(feed, state) == 3
    assert incremental.ingest_increment(feed, state) is None
    cols = list(READING_COLUMNS)
    assert rows_of(incremental.committed_readings(spark, state), cols) == rows_of(parse_readings(feed), cols)
    total = incremental.committed_readings(spark, state).count() + incremental.committed_quarantine(spark, state).count()
    assert total == feed.count()


def test_month_totals_merge_replaces_resent_values(spark, tmp_path):
    feed = sliced_feed(spark)
    state = str(tmp_path / "merge")
    incremental.merge_month_totals(feed, state, until=T0)
    incremental.merge_month_totals(feed, state, until=T0 + dt.timedelta(days=1), stop_before_commit=True)
    incremental.merge_month_totals(feed, state, until=T0 + dt.timedelta(days=1))
    incremental.merge_month_totals(feed, state)
    got = {(r["year"], r["month"], r["area"]): (r["usage_wh"], r["minutes"]) for r in incremental.current_month_totals(spark, state).collect()}
    current = dedup.with_clock_columns(dedup.latest_readings(parse_readings(feed)))
    expected = {}
    for r in current.collect():
        for area, m in (("kitchen", "kitchen_wh"), ("laundry", "laundry_wh"), ("water_heater_and_ac", "water_heater_and_ac_wh")):
            key = (r["ts"].year, r["ts"].month, area)
            wh, n = expected.get(key, (0.0, 0))
            expected[key] = (wh + r[m], n + 1)
    assert got == expected
    assert got[(2007, 1, "kitchen")][0] == 31 + 36 + 0


def test_stream_totals_equal_batch_after_restart(spark, tmp_path):
    feed = sliced_feed(spark)
    landing, out, chk = (str(tmp_path / p) for p in ("landing", "out", "chk"))
    days = [T0 + dt.timedelta(days=d) for d in range(6)]
    feed.filter(F.col("landed_at") <= days[0]).write.mode("append").parquet(landing)
    feed.filter((F.col("landed_at") > days[0]) & (F.col("landed_at") <= days[1])).write.mode("append").parquet(landing)
    stream = feed_stream.usage_totals_stream(feed_stream.read_feed_stream(spark, landing))
    feed_stream.write_complete_table(stream, out, chk).awaitTermination()
    feed.filter(F.col("landed_at") > days[1]).write.mode("append").parquet(landing)
    stream = feed_stream.usage_totals_stream(feed_stream.read_feed_stream(spark, landing))
    feed_stream.write_complete_table(stream, out, chk).awaitTermination()
    streamed = feed_stream.usage_totals_table(spark, out)
    readings = parse_readings(feed)
    batch = usage.usage_totals(readings, "month").withColumn("grain", F.lit("month")).unionByName(
        usage.usage_totals(readings, "hour").withColumn("grain", F.lit("hour"))
    )
    cols = ["grain", "area", "bucket", "usage_wh"]
    assert rows_of(streamed, cols) == rows_of(batch, cols)


def test_landing_bound_reaches_the_scan(spark, tmp_path):
    feed_frame(spark, GOLDEN_LINES).write.parquet(str(tmp_path / "feed"))
    pending = incremental._pending(spark.read.parquet(str(tmp_path / "feed")), 1_600_000_000_000_000, None)
    plan = pending._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(landed_at" in plan


def test_month_totals_come_from_whole_months(spark):
    readings = parse_readings(sliced_feed(spark)).filter("ts is not null")
    log = readings.withColumn("year", F.year("ts")).withColumn("month", F.month("ts"))
    totals = incremental._totals_of(log, [(2007, 1)])
    # The log's rows are grouped only, never matched with the meters of a run.
    assert "Join" not in totals._jdf.queryExecution().executedPlan().toString()
    assert {(r["year"], r["month"]) for r in totals.collect()} == {(2007, 1)}

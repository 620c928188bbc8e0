"""Feed health: what landed, how late, how complete and how often it repeats.

These summaries size the cleaning work: repeated minutes, re-sent files with
changed lines, outages and late uploads.  Per-file work is partitioned by file
copy, whose size is bounded by an upload, and per-meter work is reduced on the
map side before it is shuffled, so a very large meter or site does not produce
a very large task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterlens.functions.clock import hours_between, utc_date
from meterlens.functions.measures import MEASURES
from meterlens.operators.ingest import classify_and_parse, classify_lines

_COPY = ("file_name", "landed_at")


def _count() -> Column:
    return F.count(F.lit(1))


def file_summary(feed: DataFrame) -> DataFrame:
    """One row per landed file copy: meter, line counts, reading span and number of copies."""
    rows = classify_and_parse(feed)
    ok = F.col("status") == "ok"
    per_copy = rows.groupBy(*_COPY).agg(
        F.min("meter_id").alias("meter_id"),
        F.min("site_id").alias("site_id"),
        _count().alias("lines"),
        F.count_if(ok).alias("ok_lines"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    copies = F.count(F.lit(1)).over(Window.partitionBy("file_name"))
    return per_copy.select(
        *_COPY,
        "meter_id",
        "site_id",
        "lines",
        "ok_lines",
        (F.col("lines") - F.col("ok_lines")).alias("rejected_lines"),
        "first_ts",
        "last_ts",
        copies.alias("copies"),
    )


def late_uploads(files: DataFrame, days: int) -> DataFrame:
    """File copies that landed more than ``days`` days after their last reading."""
    delay = hours_between(F.col("landed_at"), F.col("last_ts"))
    return (
        files.filter(F.col("last_ts").isNotNull())
        .withColumn("delay_hours", delay)
        .filter(F.col("delay_hours") > F.lit(float(days * 24)))
        .select("file_name", "landed_at", "meter_id", "last_ts", "delay_hours")
    )


def landing_lag_daily(files: DataFrame) -> DataFrame:
    """Per UTC landing day: file copies, exact lower-median delay and maximum delay in hours."""
    timed = files.filter(F.col("last_ts").isNotNull()).select(
        utc_date(F.col("landed_at")).alias("landed_date"),
        hours_between(F.col("landed_at"), F.col("last_ts")).alias("delay"),
    )
    # Equal delays are counted first; running totals then find the median and can spill.
    counted = timed.groupBy("landed_date", "delay").agg(_count().alias("n"))
    day = Window.partitionBy("landed_date")
    up_to = day.orderBy("delay").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counted.select("*", F.sum("n").over(up_to).alias("up_to"), F.sum("n").over(day).alias("files"))
    return placed.groupBy("landed_date", "files").agg(
        F.min(F.when(2 * F.col("up_to") >= F.col("files"), F.col("delay"))).alias("median_delay_hours"),
        F.max("delay").alias("max_delay_hours"),
    )


def duplicate_minutes(readings: DataFrame) -> DataFrame:
    """Meter minutes present in more than one row, with distinct measure tuples and files."""
    timed = readings.filter(F.col("ts").isNotNull()).repartition("meter_id", "ts")
    # A minute has few copies, so its sets stay small and each reading is shuffled once.
    grouped = timed.groupBy("meter_id", "ts").agg(
        _count().alias("copies"),
        F.size(F.collect_set(F.struct(*MEASURES))).cast("long").alias("variants"),
        F.size(F.collect_set("file_name")).cast("long").alias("files"),
    )
    return grouped.filter(F.col("copies") > 1)


def resent_file_changes(feed: DataFrame) -> DataFrame:
    """Lines of a re-sent file that differ from, or are missing in, the previous copy."""
    copies = feed.select(*_COPY).distinct()
    numbered = copies.withColumn(
        "copy_no", F.row_number().over(Window.partitionBy("file_name").orderBy("landed_at"))
    ).withColumn("n_copies", F.count(F.lit(1)).over(Window.partitionBy("file_name")))
    resent = numbered.filter(F.col("n_copies") > 1).select(*_COPY, "copy_no")
    lines = feed.select(*_COPY, "line_no", "value").join(resent, list(_COPY))
    current = lines.dropDuplicates([*_COPY, "line_no"])
    previous = current.select(
        "file_name",
        "line_no",
        (F.col("copy_no") + 1).alias("copy_no"),
        F.col("value").alias("previous_value"),
        F.lit(True).alias("_present"),
    )
    paired = current.filter(F.col("copy_no") > 1).join(
        previous, ["file_name", "line_no", "copy_no"], "left"
    )
    changed = F.col("_present").isNull() | ~F.col("value").eqNullSafe(F.col("previous_value"))
    return paired.filter(changed).select(
        "file_name", "line_no", "landed_at", "previous_value", "value"
    )


def outage_runs(feed: DataFrame) -> DataFrame:
    """Maximal runs of consecutive ``missing`` lines within each file copy.

    Among the missing lines of one copy, consecutive line numbers keep
    ``line_no - row_number`` constant, so each run is one group; any other line
    or a gap in numbering changes it.
    """
    missing = (
        classify_lines(feed)
        .filter(F.col("status") == "missing")
        .select("meter_id", *_COPY, "line_no")
        .dropDuplicates([*_COPY, "line_no"])
    )
    order = Window.partitionBy(*_COPY).orderBy("line_no")
    islands = missing.withColumn("_run", F.col("line_no") - F.row_number().over(order))
    return islands.groupBy(*_COPY, "_run").agg(
        F.min("meter_id").alias("meter_id"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
    ).select(
        "meter_id",
        *_COPY,
        "first_line",
        "last_line",
        (F.col("last_line") - F.col("first_line") + 1).alias("lines"),
    )


def meter_daily_coverage(readings: DataFrame) -> DataFrame:
    """Distinct minutes with a usable reading per meter and day, and the share of 1440."""
    timed = readings.filter(F.col("ts").isNotNull())
    per_minute = timed.groupBy("meter_id", "date", "ts").agg(_count().alias("_rows"))
    per_day = per_minute.groupBy("meter_id", "date").agg(
        _count().alias("minutes"), F.sum("_rows").alias("rows")
    )
    return per_day.withColumn("coverage", F.col("minutes").cast("double") / F.lit(1440.0))


def meter_activity_span(feed: DataFrame) -> DataFrame:
    """Per meter: lines, ok lines, first and last reading, active days and files."""
    rows = classify_and_parse(feed)
    ok = F.col("status") == "ok"
    per_file_day = rows.groupBy("meter_id", "file_name", "date").agg(
        _count().alias("lines"),
        F.count_if(ok).alias("ok_lines"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return per_file_day.groupBy("meter_id").agg(
        F.sum("lines").alias("lines"),
        F.sum("ok_lines").alias("ok_lines"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.count_distinct("date").alias("days"),
        F.count_distinct("file_name").alias("files"),
    )

"""Incremental batch jobs that keep tables current as feed files land.

Each run takes the feed rows landed after the last committed run (optionally
up to a bound), writes its output under a folder named after the run number,
and only then appends a progress record.  A run that stops part way leaves no
progress record, so the next run reuses its number and overwrites its folder:
nothing is lost and nothing is counted twice.  Readers see committed runs only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlens.functions.measures import AREAS, exact_sum
from meterlens.operators import dedup
from meterlens.operators.ingest import READING_COLUMNS, REJECT_COLUMNS, parse_readings
from meterlens.plans.jobs import routed_lines
from meterlens.sources.feed import FEED_SCHEMA
from meterlens.sources.sinks import path_exists, write_table

PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("run", T.LongType()),
        T.StructField("landed_to", T.LongType()),
        T.StructField("rows", T.LongType()),
    ]
)


_RUN = T.StructField("run", T.LongType())


@dataclass
class Progress:
    run: int
    landed_to: int | None


def last_progress(spark: SparkSession, state_dir: str) -> Progress:
    """The last committed run and the landing instant it covered, in microseconds (0 and None at start)."""
    path = f"{state_dir}/_progress"
    if not path_exists(spark, path):
        return Progress(0, None)
    log = spark.read.schema(PROGRESS_SCHEMA).parquet(path)
    rows = log.agg(F.max_by(F.struct("run", "landed_to"), "run").alias("last")).select("last.*").collect()
    if not rows or rows[0]["run"] is None:
        return Progress(0, None)
    return Progress(rows[0]["run"], rows[0]["landed_to"])


def commit_run(spark: SparkSession, state_dir: str, run: int, landed_to: int | None, rows: int | None) -> None:
    """Record a finished run; readers follow it from then on."""
    record = spark.createDataFrame([(run, landed_to, rows)], PROGRESS_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(f"{state_dir}/_progress")


def _pending(feed: DataFrame, after, until) -> DataFrame:
    pending = feed
    if after is not None:
        # Compared as a timestamp, the bound reaches the scan and skips what landed before.
        pending = pending.filter(F.col("landed_at") > F.timestamp_micros(F.lit(after)))
    if until is not None:
        pending = pending.filter(F.col("landed_at") <= F.lit(until))
    return pending


def ingest_increment(feed: DataFrame, state_dir: str, until=None, stop_before_commit: bool = False) -> int | None:
    """Ingest the rows landed since the last committed run; return the run number, None if idle.

    One pass over the new rows classifies, parses and writes them under
    ``state_dir/lines/run=<n>``, readings and rejected lines apart, and notes their number
    and newest landing time on the way. ``stop_before_commit`` ends the run after writing
    but before committing, as an interrupted run would.
    """
    spark = feed.sparkSession
    done = last_progress(spark, state_dir)
    run = done.run + 1
    seen = Observation()
    newest = F.max(F.unix_micros("landed_at")).alias("to")
    lines = routed_lines(_pending(feed, done.landed_to, until)).observe(seen, newest, F.count(F.lit(1)).alias("n"))
    write_table(lines, f"{state_dir}/lines/run={run}", partition_by=["table"])
    if seen.get["n"] == 0:
        return None
    if not stop_before_commit:
        commit_run(spark, state_dir, run, seen.get["to"], seen.get["n"])
    return run


def _committed(spark: SparkSession, state_dir: str, table: str) -> DataFrame:
    done = last_progress(spark, state_dir)
    schema = routed_lines(spark.createDataFrame([], FEED_SCHEMA)).schema
    if not done.run:
        return spark.createDataFrame([], schema)
    data = spark.read.schema(T.StructType([*schema, _RUN])).parquet(f"{state_dir}/lines")
    return data.filter((F.col("run") <= F.lit(done.run)) & (F.col("table") == table))


def committed_readings(spark: SparkSession, state_dir: str) -> DataFrame:
    """The readings of all committed runs."""
    return _committed(spark, state_dir, "readings").select(*READING_COLUMNS)


def committed_quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    """The rejected lines of all committed runs."""
    return _committed(spark, state_dir, "quarantine").select(*REJECT_COLUMNS)


TOTAL_COLUMNS = ("meter_id", "year", "month", "area", "usage_wh", "minutes")


def _month_totals(current: DataFrame) -> DataFrame:
    wide = current.groupBy("meter_id", F.year("ts").alias("year"), F.month("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("minutes"),
        *(exact_sum(m).alias(a) for a, m in AREAS.items()),
    )
    long = wide.unpivot(["meter_id", "year", "month", "minutes"], list(AREAS), "area", "usage_wh")
    return long.select(*TOTAL_COLUMNS)


def _in_months(months: list[tuple[int, int]]) -> Column:
    """Whether a row's year and month are among the given ones."""
    found = F.lit(False)
    for year, month in months:
        found = found | ((F.col("year") == year) & (F.col("month") == month))
    return found


def _totals_of(log: DataFrame, months: list[tuple[int, int]]) -> DataFrame:
    """The totals of all meters in the given months, from the winning readings of the log.

    Whole months are read, so the log's rows move once, evenly by meter and minute, and never
    to be matched with the meters of a run.
    """
    return _month_totals(dedup.latest_readings(log.filter(_in_months(months))))


def merge_month_totals(feed: DataFrame, state_dir: str, until=None, stop_before_commit: bool = False) -> int | None:
    """Bring the per-meter monthly totals up to date with the rows landed since the last run.

    The run appends its timed ok readings to a log partitioned by year and
    month of reading time.  Only months touched by the run are recomputed:
    their winning readings (latest landed copy per minute) are found in the
    log, pruned to these months, and their totals replace the old ones; other
    totals are carried over.  A re-sent file therefore
    replaces, not adds to, the values it corrects.  Totals are written as a new
    version per run; the progress record names the version readers use.
    """
    spark = feed.sparkSession
    done = last_progress(spark, state_dir)
    pending = _pending(feed, done.landed_to, until)
    bounds = pending.agg(F.max(F.unix_micros("landed_at")).alias("to"), F.count(F.lit(1)).alias("n")).first()
    if bounds["n"] == 0:
        return None
    run = done.run + 1
    batch = parse_readings(pending).filter(F.col("ts").isNotNull())
    keyed = batch.withColumn("year", F.year("ts")).withColumn("month", F.month("ts"))
    keyed.write.mode("overwrite").partitionBy("year", "month").parquet(f"{state_dir}/log/run={run}")

    log = spark.read.schema(T.StructType([*keyed.schema, _RUN])).parquet(f"{state_dir}/log")
    log = log.filter(F.col("run") <= F.lit(run))
    months = [tuple(r) for r in log.filter(F.col("run") == run).select("year", "month").distinct().collect()]
    totals = _totals_of(log, months)
    if done.run > 0:
        old = spark.read.parquet(f"{state_dir}/totals/v={done.run}")
        totals = old.filter(~_in_months(months)).unionByName(totals)
    totals.write.mode("overwrite").parquet(f"{state_dir}/totals/v={run}")
    if stop_before_commit:
        return run
    commit_run(spark, state_dir, run, bounds["to"], bounds["n"])
    return run


def current_month_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """The totals table as of the last committed run."""
    done = last_progress(spark, state_dir)
    if done.run == 0:
        return spark.createDataFrame(
            [], "meter_id bigint, year int, month int, area string, usage_wh double, minutes bigint"
        )
    return spark.read.parquet(f"{state_dir}/totals/v={done.run}").select(*TOTAL_COLUMNS)

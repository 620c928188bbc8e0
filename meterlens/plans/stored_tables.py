"""Tables that stay and are merged into, batch after batch.

A merge writes new files beside the old ones and commits last, so readers see the
table before or after it, never in between, and an interrupted merge is simply run
again. The readings table is kept by month of reading time: a merge rewrites the
months that its batch touches and keeps pointing at the files of all others. One
merge at a time may run on a table. Files of earlier versions are left in place, as
readers may still use them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlens.operators import dedup, registry
from meterlens.operators.ingest import parse_readings
from meterlens.plans.incremental import commit_run, last_progress
from meterlens.sources.feed import FEED_SCHEMA, METERS_SCHEMA
from meterlens.sources.sinks import write_table

#: Which run holds the current files of each month.
_MONTHS = "month string, run bigint"


def merge_readings(batch: DataFrame, table_dir: str) -> int:
    """Merge typed readings into the table at ``table_dir``; return the number of the merge.

    The table has one row per meter and minute, the copy landed last. Merging a batch
    again, or batches in another order, gives the same table. Rows without a time are
    left out; a folder that does not exist yet is an empty table.
    """
    spark = batch.sparkSession
    done = last_progress(spark, table_dir).run
    run = done + 1
    winners = _by_month(dedup.latest_readings(batch))
    held = _months(spark, table_dir, done)
    if held:
        incoming_dir = f"{table_dir}/incoming/run={run}"
        write_table(winners, incoming_dir, partition_by=["month"])
        incoming = spark.read.schema(winners.schema).parquet(incoming_dir)
        touched = _names(incoming)
        current = _files(spark, table_dir, {month: at for month, at in held.items() if month in touched})
        winners = _by_month(dedup.merge_latest(current, incoming))
    data_dir = f"{table_dir}/data/run={run}"
    write_table(winners, data_dir, partition_by=["month"])
    written = _names(spark.read.schema(winners.schema).parquet(data_dir))
    months = spark.createDataFrame(list((held | dict.fromkeys(written, run)).items()), _MONTHS)
    write_table(months.coalesce(1), f"{table_dir}/months/run={run}")
    commit_run(spark, table_dir, run, None, None)
    return run


def stored_readings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The readings table as of its last complete merge."""
    return _files(spark, table_dir, _months(spark, table_dir, last_progress(spark, table_dir).run))


def rewritten_months(spark: SparkSession, table_dir: str, run: int) -> DataFrame:
    """The readings of the months that merge ``run`` wrote, each with its ``month``."""
    schema = _by_month(_files(spark, table_dir, {})).schema
    return spark.read.schema(schema).parquet(f"{table_dir}/data/run={run}")


def merge_meters(log: DataFrame, table_dir: str) -> int:
    """Merge registry versions into the table of current meters at ``table_dir``.

    The latest version of a meter stays, whatever the order or repetition of merges.
    """
    spark = log.sparkSession
    run = last_progress(spark, table_dir).run + 1
    merged = registry.merge_current_meters(stored_meters(spark, table_dir), log)
    write_table(merged, f"{table_dir}/data/run={run}")
    commit_run(spark, table_dir, run, None, None)
    return run


def stored_meters(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table of current meters as of its last complete merge."""
    done = last_progress(spark, table_dir).run
    if not done:
        return spark.createDataFrame([], METERS_SCHEMA)
    return spark.read.schema(METERS_SCHEMA).parquet(f"{table_dir}/data/run={done}")


def _by_month(readings: DataFrame) -> DataFrame:
    """Readings with their month, gathered so that each month is written to few files."""
    return readings.withColumn("month", F.date_format(F.to_date("ts"), "yyyy-MM")).hint("rebalance", "month")


def _names(table: DataFrame) -> set[str]:
    """The months that a table has, one value per calendar month."""
    return {row["month"] for row in table.select("month").distinct().collect()}


def _months(spark: SparkSession, table_dir: str, run: int) -> dict[str, int]:
    """The run that holds each month's files after merge ``run``."""
    if not run:
        return {}
    rows = spark.read.schema(_MONTHS).parquet(f"{table_dir}/months/run={run}").collect()
    return {row["month"]: row["run"] for row in rows}


def _files(spark: SparkSession, table_dir: str, months: dict[str, int]) -> DataFrame:
    """The readings of the given months from the runs that hold them."""
    schema = dedup.merge_target_schema(parse_readings(spark.createDataFrame([], FEED_SCHEMA)))
    if not months:
        return spark.createDataFrame([], schema)
    paths = [f"{table_dir}/data/run={run}/month={month}" for month, run in sorted(months.items())]
    return spark.read.schema(T.StructType(schema.fields)).parquet(*paths)

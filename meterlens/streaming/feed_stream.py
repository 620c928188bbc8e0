"""Structured Streaming over a landing folder of feed batches.

Uploads land as Parquet files with the ``meter_feed`` columns.  A file source
reads them oldest first; each query keeps its running state in a checkpoint, so
a stopped query restarts where it left off without counting a file twice.

All totals have state bounded by their keys (months, hours, weeks, statuses, or
those times the number of meters), so they run in complete mode with no
watermark and take every row however late it lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlens.functions.calendar import week_columns, week_key
from meterlens.functions.measures import AREAS, MEASURES, banded_sum, banded_total
from meterlens.operators.ingest import line_quality, parse_readings
from meterlens.operators.usage import area_long, grain_totals
from meterlens.sources.feed import FEED_SCHEMA


def read_feed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed rows from Parquet files landing in ``landing_dir``, oldest file first.

    Each trigger takes all new files unless ``max_files_per_trigger`` bounds them.
    """
    stream = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    return stream.parquet(landing_dir)


def usage_totals_stream(feed: DataFrame) -> DataFrame:
    """Running month-of-year and hour-of-day area totals of a feed stream.

    Each reading contributes one row per grain it has a bucket for, so both
    grains share one aggregation and one state store.
    """
    return grain_totals(parse_readings(feed))


def meter_usage_stream(feed: DataFrame) -> DataFrame:
    """Running per-meter month-of-year area totals of a feed stream."""
    readings = parse_readings(feed).filter(F.col("date").isNotNull())
    return readings.groupBy("meter_id", F.month("date").alias("bucket")).agg(
        *(banded_sum(measure).alias(area) for area, measure in AREAS.items())
    )


def line_quality_stream(feed: DataFrame) -> DataFrame:
    """Running count of feed lines per status."""
    return line_quality(feed)


def weekly_profiles_stream(feed: DataFrame) -> DataFrame:
    """Running sums and counts per US week of a feed stream, late rows included.

    State is bounded by the number of weeks. ``weekly_profiles_table`` turns the sums
    into profiles.
    """
    readings = parse_readings(feed)
    year, week = week_columns(F.col("date"), "us")
    return readings.groupBy(year.alias("year"), week.alias("week")).agg(
        F.count(F.lit(1)).alias("n"), F.max("date").alias("last_date"), *(banded_sum(m).alias(m) for m in MEASURES)
    )


def weekly_profiles_table(spark: SparkSession, output_dir: str, lateness_days: int = 2) -> DataFrame:
    """The published weekly profiles, as in the batch job, and whether each week is closed.

    A week is closed once the newest reading lies more than ``lateness_days`` after its
    Saturday. A row that lands later still corrects it. The week of rows without a date
    never closes.
    """
    sums = read_published(spark, output_dir)
    newest = sums.agg(F.max("last_date").alias("newest"))
    ends = F.date_add(F.next_day(F.date_sub("last_date", 1), "Sat"), lateness_days)
    return sums.join(newest).select(
        "year",
        "week",
        week_key(F.col("year"), F.col("week")).alias("week_key"),
        "n",
        *((banded_total(F.col(m)) / F.col("n").cast("double")).alias(m) for m in MEASURES),
        F.coalesce(F.col("newest") > ends, F.lit(False)).alias("closed"),
    )


def write_complete_table(result: DataFrame, output_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Start a complete-mode query that publishes the totals under ``output_dir`` after each trigger.

    Every batch writes a folder of its own and then announces it, so readers always
    find the newest complete totals (``read_published``).

    The trigger processes what has landed and stops (``availableNow``); run it
    again later to pick up new files from the checkpoint.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir}/batch={batch_id}")
        announced = batch.sparkSession.createDataFrame([(batch_id,)], "batch long")
        announced.coalesce(1).write.mode("append").parquet(f"{output_dir}/_published")

    return (
        result.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )


def read_published(spark: SparkSession, output_dir: str) -> DataFrame:
    """The newest complete totals that ``write_complete_table`` published."""
    newest = spark.read.schema("batch long").parquet(f"{output_dir}/_published").agg(F.max("batch")).first()[0]
    return spark.read.parquet(f"{output_dir}/batch={newest}")


def usage_totals_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """The published month and hour totals in long form: grain, area, bucket, Wh and kWh."""
    wide = read_published(spark, output_dir)
    return area_long(wide, ["grain", "bucket"]).select("grain", "area", "bucket", "usage_wh", "usage_kwh")


def meter_usage_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """The published per-meter month totals in long form."""
    wide = read_published(spark, output_dir)
    return area_long(wide, ["meter_id", "bucket"]).select("meter_id", "area", "bucket", "usage_wh", "usage_kwh")

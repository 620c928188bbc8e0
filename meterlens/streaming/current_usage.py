"""Totals that stay right while files are sent again with corrected readings.

Every batch of the stream is merged into a stored table with the winning reading of every
meter and minute. The totals of the months that it touches are then computed anew, so each
minute counts once however many copies arrive, and in whatever batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlens.functions.measures import AREAS, banded_sum, merged_sums
from meterlens.operators.ingest import parse_readings
from meterlens.operators.usage import area_long
from meterlens.plans.stored_tables import merge_readings, rewritten_months
from meterlens.sources.sinks import path_exists


def usage_changes_stream(feed: DataFrame) -> DataFrame:
    """The readings of a feed stream that can change the usage by month and hour: those with a time."""
    return parse_readings(feed).filter(F.col("ts").isNotNull())


def write_current_usage(changes: DataFrame, output_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Start a query that brings the totals under ``output_dir`` up to date after each trigger.

    Current readings are kept in ``readings``, by month. Every batch writes new totals beside
    the old ones and then announces them. Merging readings again changes nothing, so a batch
    that is run again after a stop counts once.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        table = f"{output_dir}/readings"
        readings = rewritten_months(spark, table, merge_readings(batch, table))
        sums = (banded_sum(measure).alias(area) for area, measure in AREAS.items())
        totals = readings.groupBy("month", F.hour("ts").alias("hour")).agg(*sums)
        last = _last_batch(spark, output_dir, before=batch_id)
        if last is not None:
            kept = spark.read.parquet(f"{output_dir}/batch={last}")
            totals = totals.unionByName(kept.join(readings.select("month").distinct(), "month", "left_anti"))
        # A row for each month and hour: few enough for one file.
        totals.coalesce(1).write.mode("overwrite").parquet(f"{output_dir}/batch={batch_id}")
        announced = spark.createDataFrame([(batch_id,)], "batch long")
        announced.coalesce(1).write.mode("append").parquet(f"{output_dir}/_published")

    return (
        changes.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )


def current_usage_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """The newest totals: grain, area, bucket, Wh and kWh."""
    last = _last_batch(spark, output_dir)
    if last is None:
        return spark.createDataFrame([], "grain string, area string, bucket int, usage_wh double, usage_kwh double")
    grains = F.array(
        F.struct(F.lit("month").alias("grain"), F.substring_index("month", "-", -1).cast("int").alias("bucket")),
        F.struct(F.lit("hour").alias("grain"), F.col("hour").alias("bucket")),
    )
    keyed = spark.read.parquet(f"{output_dir}/batch={last}").select(F.inline(grains), *AREAS)
    wide = keyed.groupBy("grain", "bucket").agg(*(merged_sums(area).alias(area) for area in AREAS))
    return area_long(wide, ["grain", "bucket"]).select("grain", "area", "bucket", "usage_wh", "usage_kwh")


def _last_batch(spark: SparkSession, output_dir: str, before: int | None = None) -> int | None:
    if not path_exists(spark, f"{output_dir}/_published"):
        return None
    announced = spark.read.schema("batch long").parquet(f"{output_dir}/_published")
    if before is not None:
        announced = announced.filter(F.col("batch") < before)
    return announced.agg(F.max("batch")).first()[0]

"""One current reading per meter and minute.

Files are re-sent with corrections and lines repeat, so a meter minute can
appear many times.  The winner is the copy landed last, then the largest line
number; rows still tied are identical.  It ranks first among the rows of its meter and
minute, which gives the same table whatever the order or repetition of the input batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterlens.functions.measures import MEASURES, exact_mean, exact_sum

CURRENT_COLUMNS = (
    "meter_id",
    "ts",
    "site_id",
    "file_name",
    "landed_at",
    *MEASURES,
)

#: Where a reading comes from, in the order in which copies are compared.
_PLACE = ("landed_at", "line_no", "site_id", "file_name")

_PAYLOAD = (*_PLACE, *MEASURES)


def latest_readings(readings: DataFrame) -> DataFrame:
    """The winning reading per ``(meter_id, ts)`` among rows with a known time."""
    timed = readings.filter(F.col("ts").isNotNull())
    return _reduce(timed.select("meter_id", "ts", *_PAYLOAD))


def _reduce(rows: DataFrame) -> DataFrame:
    """The first of the ranked rows of each meter and minute.

    Rows are ranked by their place, so that measures which a job does not use are never shuffled.
    Copies of one line are identical; only rows without a full place are compared by measures too.
    """
    placed = F.col("landed_at").isNotNull() & F.col("line_no").isNotNull() & F.col("file_name").isNotNull()
    ranked = rows.withColumn("_unplaced", F.when(~placed, F.struct(*MEASURES)))
    # Given its number, Spark does not merge tasks by their compressed size into ones that need more memory.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    minute = Window.partitionBy("meter_id", "ts").orderBy(*(F.desc(c) for c in (*_PLACE, "_unplaced")))
    best = ranked.repartition(tasks, "meter_id", "ts").withColumn("_rank", F.row_number().over(minute))
    return best.filter(F.col("_rank") == 1).select("meter_id", "ts", *_PAYLOAD)


def merge_target_schema(readings: DataFrame):
    """Schema of a table of winners for ``readings`` (it keeps ``line_no`` for later merges)."""
    from pyspark.sql import types as T

    fields = {f.name: f for f in readings.schema.fields}
    return T.StructType([fields[c] for c in ("meter_id", "ts", *_PAYLOAD)])


def merge_latest(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge new readings into a table of winners (which keeps ``line_no``)."""
    incoming = batch.filter(F.col("ts").isNotNull()).select("meter_id", "ts", *_PAYLOAD)
    return _reduce(current.select("meter_id", "ts", *_PAYLOAD).unionByName(incoming))


def with_clock_columns(current: DataFrame) -> DataFrame:
    """Add ``date`` and ``hour`` of the reading time, for the usage aggregates."""
    return current.withColumn("date", F.to_date("ts")).withColumn("hour", F.hour("ts"))


def hourly_series(current: DataFrame) -> DataFrame:
    """Per meter and clock hour: readings, area sums and active power and voltage statistics."""
    ts = F.col("ts")
    # Built from the wall-clock fields: date_trunc would pass through the session zone.
    hour_start = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
    return current.groupBy("meter_id", hour_start.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("minutes"),
        exact_sum("kitchen_wh").alias("kitchen_wh"),
        exact_sum("laundry_wh").alias("laundry_wh"),
        exact_sum("water_heater_and_ac_wh").alias("water_heater_and_ac_wh"),
        exact_mean("active_power_kw").alias("mean_active_power_kw"),
        F.max("active_power_kw").alias("max_active_power_kw"),
        exact_mean("voltage_v").alias("mean_voltage_v"),
    )

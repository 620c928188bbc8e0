"""Runs of the appliances behind each sub-meter, such as a wash or a heating of the boiler.

A meter may have years of readings, so runs are first found within each day. Only these runs
are then put in order over all days and joined where the pause between them is short enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterlens.functions.clock import wall_clock_micros
from meterlens.functions.measures import AREAS, banded_sum, banded_total, merged_sums

_MICROS_PER_MINUTE = 60_000_000


def appliance_runs(current: DataFrame, threshold_wh: float = 2.0, pause_minutes: int = 10) -> DataFrame:
    """One row per run: meter, area, first and last active reading, their number, and the energy.

    A reading is active above ``threshold_wh``. Active readings at most ``pause_minutes`` apart
    belong to one run, whatever lies between them; its energy includes the readings in pauses.
    """
    areas = F.array(*(F.struct(F.lit(area).alias("area"), F.col(measure).alias("wh")) for area, measure in AREAS.items()))
    active = F.col("wh") > threshold_wh
    # A reading of zero neither starts a run nor adds energy to one.
    used = current.select("meter_id", "ts", F.inline(areas)).filter(active | (F.col("wh") != 0))
    marked = used.select("meter_id", "area", "wh", F.to_date("ts").alias("date"), "ts", F.when(active, F.col("ts")).alias("on"))
    return _joined(_daily_runs(marked, pause_minutes), pause_minutes)


def _dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows in as many tasks as the session's shuffles have.

    The steps that follow hold a task's rows in several orders at once. Given its number, Spark
    does not merge small tasks into ones that need many times the memory.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def _within(earlier: str, later: str, pause_minutes: int):
    return wall_clock_micros(F.col(later)) - wall_clock_micros(F.col(earlier)) <= pause_minutes * _MICROS_PER_MINUTE


def _daily_runs(marked: DataFrame, pause_minutes: int) -> DataFrame:
    """The runs of each day in turn, with the energy inside them and after them.

    Row 0 of a day holds what comes before its first run and has no start.
    """
    day = Window.partitionBy("meter_id", "area", "date")
    so_far = day.orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = day.orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.col("on").isNotNull() & ~F.coalesce(_within("last_on", "on", pause_minutes), F.lit(False))
    turns = (
        _dealt(marked, "meter_id", "area", "date")
        .withColumn("last_on", F.last("on", ignorenulls=True).over(before))
        .withColumn("turn", F.count_if(begins).over(so_far))
        # The last active reading of a turn ends its run: read from the end, it is the first one met.
        .withColumn("next_on", F.last("on", ignorenulls=True).over(Window.partitionBy("meter_id", "area", "date", "turn").orderBy(F.desc("ts"))))
    )
    inside = F.col("next_on").isNotNull()
    return turns.groupBy("meter_id", "area", "date", "turn").agg(
        F.min("on").alias("start_ts"),
        F.max("on").alias("end_ts"),
        F.count("on").alias("active_readings"),
        banded_sum(F.when(inside, F.col("wh"))).alias("inside"),
        banded_sum(F.when(~inside, F.col("wh"))).alias("after"),
    )


def _joined(runs: DataFrame, pause_minutes: int) -> DataFrame:
    """Runs of neighbouring days joined where the pause allows it, with the energy in between."""
    meter = Window.partitionBy("meter_id", "area")
    forward = meter.orderBy("date", "turn")
    back = meter.orderBy(F.desc("date"), F.desc("turn"))
    until_before = lambda order: order.rowsBetween(Window.unboundedPreceding, -1)
    placed = _dealt(runs, "meter_id", "area").select(
        "*",
        F.last("end_ts", ignorenulls=True).over(until_before(forward)).alias("earlier_end"),
        F.last("end_ts", ignorenulls=True).over(forward.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("last_end"),
        F.last("start_ts", ignorenulls=True).over(until_before(back)).alias("next_start"),
    )
    begins = F.col("start_ts").isNotNull() & ~F.coalesce(_within("earlier_end", "start_ts", pause_minutes), F.lit(False))
    numbered = placed.select(
        "*",
        F.count_if(begins).over(forward.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("run"),
        F.when(_within("last_end", "next_start", pause_minutes), F.col("after")).alias("between"),
    )
    whole = numbered.filter("run > 0").groupBy("meter_id", "area", "run").agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("active_readings").alias("active_readings"),
        banded_total(merged_sums("inside")).alias("inside"),
        banded_total(merged_sums("between")).alias("between"),
    )
    energy = F.coalesce("inside", F.lit(0.0)) + F.coalesce("between", F.lit(0.0))
    return whole.select("meter_id", "area", "start_ts", "end_ts", "active_readings", energy.alias("energy_wh"))

"""What kitchen, laundry and water heating use in homes that have only a main meter.

Homes with sub-meters show what each area uses on average at a given power, reactive power
and hour of day. The model is a table of these means. Cells with few readings lean on the
mean at their power, and that one on the mean of all readings.

To judge the model on homes that have sub-meters, they are split into groups, and each home
is estimated from the other groups only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterlens.functions.measures import AREAS
from meterlens.sources.sinks import read_table, write_table

#: Groups of homes; each is estimated from the others.
GROUPS = 10
#: The model of all homes stands in the table as that of a group without homes.
ALL_HOMES = -1
#: Readings that weigh as much as the more general mean.
PRIOR_READINGS = 20
#: Energy of one reading beyond this, in Wh, is damaged; the means take it as if it were this large.
LARGEST_WH = 1e6

#: Bands of power: an eighth of a doubling each, counted from 1 kW above zero, up to about 1 MW.
_POWER_BANDS = 80
#: Bands of 0.1 kvar; the last one is open.
_REACTIVE_BANDS = 5
#: Hash buckets that homes are numbered in, so that no task sorts all of them.
_BUCKETS = 1024

_MEASURES = tuple(AREAS.values())


def fit_area_model(current: DataFrame, homes: DataFrame, model_dir: str) -> DataFrame:
    """Learn the means of every area and save them under ``model_dir``.

    ``homes`` holds the group of each meter, see ``home_groups``. The saved table has the
    estimates of every cell for all homes, and for each group without its own homes.
    """
    limited = [F.greatest(F.least(F.col(m), F.lit(LARGEST_WH)), F.lit(-LARGEST_WH)).alias(m) for m in _MEASURES]
    points = current.select("meter_id", *_cell(), *limited).join(homes, "meter_id")
    sums = [F.sum(m).alias(m) for m in _MEASURES]
    cells = points.groupBy("home_group", "power", "reactive", "hour").agg(F.count("*").alias("n"), *sums)
    left_out = F.filter(F.sequence(F.lit(ALL_HOMES), F.lit(GROUPS - 1)), lambda g: g != F.col("home_group"))
    others = cells.withColumn("home_group", F.explode(left_out))

    def totals(*by: str) -> DataFrame:
        return others.groupBy("home_group", *by).agg(F.struct(F.sum("n").alias("n"), *sums).alias(f"of_{len(by)}"))

    span = lambda size: F.explode(F.sequence(F.lit(0), F.lit(size - 1)))
    grid = totals().withColumn("power", span(_POWER_BANDS + 1)).withColumn("reactive", span(_REACTIVE_BANDS)).withColumn("hour", span(24))
    known = grid.join(totals("power"), ["home_group", "power"], "left").join(
        totals("power", "reactive", "hour"), ["home_group", "power", "reactive", "hour"], "left"
    )
    write_table(known.select("home_group", "power", "reactive", "hour", *map(_leaning_mean, _MEASURES)), model_dir)
    return read_table(current.sparkSession, model_dir)


def estimate_areas(current: DataFrame, model: DataFrame, homes: DataFrame | None = None) -> DataFrame:
    """Readings with the estimate of each area, from the whole-house measures and the time alone.

    With ``homes`` each meter is estimated from the other groups; without, from all homes.
    """
    points = current.select("*", *_cell())
    grouped = points.withColumn("home_group", F.lit(ALL_HOMES)) if homes is None else points.join(homes, "meter_id")
    estimates = model.withColumnsRenamed({m: _estimate(m) for m in _MEASURES})
    return grouped.join(estimates, ["home_group", "power", "reactive", "hour"]).select(
        "meter_id", "ts", *_MEASURES, *map(_estimate, _MEASURES)
    )


def home_groups(current: DataFrame) -> DataFrame:
    """meter_id and home_group: homes in turn, so that two homes are never in one group unless all groups have one."""
    bucket = F.pmod(F.xxhash64("meter_id"), F.lit(_BUCKETS)).alias("bucket")
    homes = current.select("meter_id").distinct().select("meter_id", bucket)
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = homes.groupBy("bucket").agg(F.count("*").alias("n"))
    begins = counts.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin"))
    turn = F.row_number().over(Window.partitionBy("bucket").orderBy("meter_id"))
    numbered = homes.withColumn("turn", turn).join(begins, "bucket")
    return numbered.select("meter_id", ((F.col("begin") + F.col("turn")) % GROUPS).cast("int").alias("home_group"))


def _estimate(measure: str) -> str:
    return measure.replace("_wh", "_estimate_wh")


def _cell() -> list[Column]:
    """Band of power, band of reactive power and hour of a reading."""
    kw = F.least(F.greatest("active_power_kw", F.lit(0.0)), F.lit(1e6))
    kvar = F.least(F.greatest("reactive_power_kw", F.lit(0.0)), F.lit(1e6))
    power = F.least(F.floor(F.log2(kw + 1) * 8), F.lit(_POWER_BANDS)).cast("int")
    reactive = F.least(F.floor(kvar * 10), F.lit(_REACTIVE_BANDS - 1)).cast("int")
    return [power.alias("power"), reactive.alias("reactive"), F.hour("ts").alias("hour")]


def _leaning_mean(measure: str) -> Column:
    """Mean of a cell, leaning on that of its power, which leans on that of all readings."""
    mean = F.col("of_0")[measure] / F.col("of_0")["n"]
    for level in ("of_1", "of_3"):
        total, n = (F.coalesce(F.col(level)[field], F.lit(0)) for field in (measure, "n"))
        mean = (total + mean * PRIOR_READINGS) / (n + PRIOR_READINGS)
    return mean.alias(measure)

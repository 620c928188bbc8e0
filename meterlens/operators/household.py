"""Analyses on current readings, where each meter and minute counts once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterlens.functions.clock import wall_clock_micros
from meterlens.functions.measures import AREAS, MEASURES, banded_sum, banded_total, exact_mean, exact_sum, merged_sums
from meterlens.sources.sinks import write_and_read

_POWER = "active_power_kw"
#: Differences up to this size come from rounding, not from the readings.
_ROUNDING = 1e-9


def site_daily_load_factor(current: DataFrame) -> DataFrame:
    """Mean over peak power of every site and day; null unless the peak is above 0.

    A site's power at a moment is the sum over its meters; moments without a reading
    are left out.
    """
    loads = current.groupBy("site_id", "ts").agg(exact_sum(_POWER).alias("kw"))
    days = loads.groupBy("site_id", F.to_date("ts").alias("date")).agg(
        F.count("*").alias("minutes"), exact_sum("kw").alias("sum_kw"), F.max("kw").alias("peak_kw")
    )
    mean = (F.col("sum_kw") / F.col("minutes")).alias("mean_kw")
    factor = F.when(F.col("peak_kw") > 0, F.least(F.col("mean_kw") / F.col("peak_kw"), F.lit(1.0)))
    return days.select("site_id", "date", "minutes", mean, "peak_kw").withColumn("load_factor", factor)


def daily_usage_vs_habit(current: DataFrame) -> DataFrame:
    """Each meter's day against its own mean power in the same hours of the day.

    Minutes without a reading count on neither side.
    """
    hours = current.groupBy("meter_id", F.to_date("ts").alias("date"), F.hour("ts").alias("hour")).agg(
        F.count("*").alias("n"), exact_sum(_POWER).alias("kw")
    )
    same_hour = Window.partitionBy("meter_id", "hour")
    habit = F.sum("kw").over(same_hour) / F.sum("n").over(same_hour)
    days = hours.withColumn("expected", habit * F.col("n")).groupBy("meter_id", "date").agg(
        F.sum("n").alias("minutes"), (F.sum("kw") / 60).alias("actual_kwh"), (F.sum("expected") / 60).alias("expected_kwh")
    )
    return days.withColumn("ratio", F.when(F.col("expected_kwh") > 0, F.col("actual_kwh") / F.col("expected_kwh")))


def home_energy_report(current: DataFrame, sites: DataFrame, months_dir: str | None = None) -> DataFrame:
    """Every household's month: total and metered energy, the rest, and the mean of similar homes.

    Similar homes are the other meters on the same kind of site in that month. Given a
    ``months_dir``, the households' months are kept there, as they are read again for the homes
    that they are compared with; without one the readings are totalled twice.
    """
    months = current.groupBy("meter_id", F.year("ts").alias("year"), F.month("ts").alias("month")).agg(
        F.count("*").alias("minutes"),
        exact_sum(_POWER).alias("kw"),
        *((exact_sum(measure) / 1000).alias(f"{area}_kwh") for area, measure in AREAS.items()),
        F.max_by("site_id", "ts").alias("site_id"),
    )
    if months_dir:
        months = write_and_read(months, months_dir)
    kinds = months.join(sites.select("site_id", "kind"), "site_id", "left").withColumn("mean_kw", F.col("kw") / F.col("minutes"))
    alike = ["kind", "year", "month"]
    groups = kinds.filter("kind is not null").groupBy(*alike).agg(F.count("*").alias("homes"), F.sum("mean_kw").alias("homes_kw"))
    total = F.col("kw") / 60
    peers = F.coalesce(F.col("homes") - 1, F.lit(0))
    return kinds.join(groups, alike, "left").select(
        "meter_id",
        "year",
        "month",
        "kind",
        "minutes",
        total.alias("total_kwh"),
        *(f"{area}_kwh" for area in AREAS),
        (total - sum((F.col(f"{area}_kwh") for area in AREAS), F.lit(0.0))).alias("rest_kwh"),
        "mean_kw",
        peers.alias("peers"),
        F.when(peers > 0, (F.col("homes_kw") - F.col("mean_kw")) / peers).alias("peers_mean_kw"),
    )


def fleet_hourly_load_utc(current: DataFrame, sites: DataFrame) -> DataFrame:
    """Readings, meters and energy of the fleet per UTC hour; readings without a zone form the null hour.

    A time that a clock change skips or repeats takes the offset in force before it.
    """
    zoned = current.join(sites.select("site_id", "tz"), "site_id", "left")
    utc = F.expr("convert_timezone(tz, 'UTC', ts)")
    hour = F.timestamp_micros(F.floor(wall_clock_micros(utc) / 3_600_000_000).cast("long") * 3_600_000_000)
    per_meter = zoned.groupBy(hour.alias("hour_utc"), "meter_id").agg(F.count("*").alias("n"), banded_sum(_POWER).alias("kw"))
    hours = per_meter.groupBy("hour_utc").agg(
        F.sum("n").alias("readings"), F.count("*").alias("meters"), banded_total(merged_sums("kw")).alias("kw")
    )
    return hours.select(
        "hour_utc", "readings", "meters", (F.col("kw") / 60).alias("energy_kwh"), (F.col("kw") / F.col("readings")).alias("mean_kw")
    )


def short_outage_fill(current: DataFrame, most_minutes: int = 60) -> DataFrame:
    """Current readings plus a straight line of minutes through every gap of at most ``most_minutes``."""
    series = Window.partitionBy("meter_id").orderBy("ts")
    later = F.lead(F.struct("ts", *MEASURES)).over(series)
    micros = wall_clock_micros
    gaps = current.select("meter_id", "ts", *MEASURES, later.alias("later")).withColumn(
        "gap", micros(F.col("later.ts")) - micros(F.col("ts"))
    )
    minute = 60_000_000
    steps = F.ceil(F.col("gap") / minute).cast("int") - 1
    short = gaps.filter((F.col("gap") > minute) & (F.col("gap") <= most_minutes * minute))
    filled = short.select("*", F.explode(F.sequence(F.lit(1), steps)).alias("step"))
    part = F.col("step").cast("long") * minute / F.col("gap")

    def between(measure: str) -> Column:
        return (F.col(measure) + (F.col(f"later.{measure}") - F.col(measure)) * part).alias(measure)

    added = filled.select(
        "meter_id", F.timestamp_add("MINUTE", F.col("step"), F.col("ts")).alias("ts"), F.lit(True).alias("filled"), *map(between, MEASURES)
    )
    return current.select("meter_id", "ts", F.lit(False).alias("filled"), *MEASURES).unionByName(added)


def elbow_choice(curves: DataFrame, by: Sequence[str]) -> DataFrame:
    """The costs of each key's curve in order of k, and the k at its elbow.

    The elbow lies where the curve is furthest below the line from its first to its last
    cost; the smallest such k within 1e-9. A flat curve or fewer than three costs give 1.
    """
    costs = F.transform(F.sort_array(F.collect_list(F.struct("k", "cost"))), lambda point: point["cost"])
    listed = curves.groupBy(*by).agg(costs.alias("costs"))
    first, last, steps = F.get("costs", F.lit(0)), F.element_at("costs", -1), F.size("costs") - 1
    drops = F.transform("costs", lambda cost, i: first + (last - first) * i / F.greatest(steps, F.lit(1)) - cost)
    nearest = F.filter(F.transform("drops", lambda drop, i: F.when(drop >= F.array_max("drops") - 1e-9, i + 1)), lambda k: k.isNotNull())
    k = F.when(F.size("costs") < 3, 1).otherwise(F.get(nearest, F.lit(0))).cast("int")
    return listed.withColumn("drops", drops).select(*by, k.alias("k"), "costs")


def voltage_quality(current: DataFrame, nominal_v: float = 230.0, deviation: float = 0.1, most_outside: float = 0.05) -> DataFrame:
    """Each meter's week of ten-minute mean voltages against the limits around ``nominal_v``.

    Weeks start on Sunday. A week passes if at most ``most_outside`` of its spans lie outside
    the limits; spans without a reading do not count.
    """
    span = [F.to_date("ts").alias("date"), F.hour("ts").alias("hour"), F.floor(F.minute("ts") / 10).alias("tenth")]
    spans = current.groupBy("meter_id", *span).agg(exact_mean("voltage_v").alias("volts"))
    low = F.col("volts") < nominal_v * (1 - deviation) - _ROUNDING
    high = F.col("volts") > nominal_v * (1 + deviation) + _ROUNDING
    week_start = F.date_sub("date", F.dayofweek("date") - 1).alias("week_start")
    weeks = spans.groupBy("meter_id", week_start).agg(
        F.count("*").alias("spans"),
        F.count_if(low).alias("low_spans"),
        F.count_if(high).alias("high_spans"),
        F.min("volts").alias("lowest_v"),
        F.max("volts").alias("highest_v"),
    )
    outside = F.col("low_spans") + F.col("high_spans")
    return weeks.withColumn("passed", outside <= F.col("spans") * most_outside + _ROUNDING)


def like_for_like_change(current: DataFrame) -> DataFrame:
    """Each meter's year against the year before, over the months and hours of day that both cover.

    Every shared month and hour weighs the same, so gaps and seasons don't pass for savings.
    """
    cell = ["meter_id", F.month("ts").alias("month"), F.hour("ts").alias("hour")]
    levels = current.groupBy(*cell, F.year("ts").alias("year")).agg(exact_mean(_POWER).alias("level"))
    earlier = F.lag(F.struct("year", "level")).over(Window.partitionBy("meter_id", "month", "hour").orderBy("year"))
    shared = levels.withColumn("earlier", earlier).filter("earlier.year = year - 1")
    years = shared.groupBy("meter_id", "year").agg(
        F.count("*").alias("cells"), exact_mean("earlier.level").alias("before_kw"), exact_mean("level").alias("after_kw")
    )
    return years.withColumn("ratio", F.when(F.col("before_kw") > 0, F.col("after_kw") / F.col("before_kw")))


def tariff_comparison(
    current: DataFrame,
    flat_price: float = 0.25,
    day_price: float = 0.30,
    night_price: float = 0.18,
    night_hours: tuple[int, int] = (22, 6),
) -> DataFrame:
    """Each meter's monthly cost under one flat price and under a day and a night price.

    ``night_hours`` are the first hour of the night and the first one after it. ``shift_saving``
    is what heating water at night instead of by day would save under the second tariff.
    """
    begin, end = night_hours
    hour = F.hour("ts")
    night = (hour >= begin) & (hour < end) if begin <= end else (hour >= begin) | (hour < end)
    used = lambda when, measure: F.coalesce(exact_sum(F.when(when, F.col(measure))), F.lit(0.0))
    months = current.groupBy("meter_id", F.year("ts").alias("year"), F.month("ts").alias("month")).agg(
        (used(~night, _POWER) / 60).alias("day_kwh"),
        (used(night, _POWER) / 60).alias("night_kwh"),
        (used(~night, AREAS["water_heater_and_ac"]) / 1000 * (day_price - night_price)).alias("shift_saving"),
    )
    flat, split = F.col("flat_cost"), F.col("day_night_cost")
    alike = F.abs(flat - split) <= _ROUNDING * F.greatest(F.abs(flat), F.abs(split))
    return months.select(
        "*",
        ((F.col("day_kwh") + F.col("night_kwh")) * flat_price).alias("flat_cost"),
        (F.col("day_kwh") * day_price + F.col("night_kwh") * night_price).alias("day_night_cost"),
    ).select(
        "meter_id",
        "year",
        "month",
        "day_kwh",
        "night_kwh",
        "flat_cost",
        "day_night_cost",
        F.when(alike, "equal").when(flat < split, "flat").otherwise("day_night").alias("cheaper"),
        "shift_saving",
    )

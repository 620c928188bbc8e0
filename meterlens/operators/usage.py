"""Energy totals and mean profiles over typed readings.

Every function takes the readings DataFrame produced by
``meterlens.operators.ingest.parse_readings`` and returns a grouped result.  The
three area sums are aggregated side by side (one shuffle, partial aggregation
on the map side) and only then unpivoted to one row per area, so the shuffle
carries one row per key rather than three.  Joins to ``sites`` happen after the
readings are reduced, so the join input is proportional to sites and buckets,
not to readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterlens.functions.calendar import week_columns, week_key
from meterlens.functions.lines import strip_controls
from meterlens.functions.measures import (
    AREAS,
    MEASURES,
    area_measure,
    banded_sum,
    banded_total,
    exact_sum,
    merged_sums,
)

GRAINS = ("month", "hour")

AREA_NAMES = tuple(AREAS)


def _area_sums() -> list[Column]:
    """Banded sums of the three areas, named after the areas."""
    return [banded_sum(measure).alias(area) for area, measure in AREAS.items()]


def _to_long(wide: DataFrame, ids: Sequence[str], value_name: str = "usage_wh") -> DataFrame:
    """One row per id tuple and area from the banded area sums, values as doubles."""
    long = wide.unpivot(list(ids), list(AREA_NAMES), "area", value_name)
    return long.withColumn(value_name, banded_total(F.col(value_name)))


def _with_kwh(df: DataFrame) -> DataFrame:
    return df.withColumn("usage_kwh", F.col("usage_wh") / F.lit(1000.0))


def bucket_column(grain: str) -> Column:
    """The bucket of a reading for a grain: month of date (1-12) or hour of day (0-23)."""
    if grain == "month":
        return F.month("date")
    if grain == "hour":
        return F.col("hour")
    raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")


def usage_totals(readings: DataFrame, grain: str, by: Sequence[str] = ()) -> DataFrame:
    """Energy per area and month of year or hour of day, years and days pooled.

    Rows without a bucket (null date for months, null hour for hours) are left
    out.  ``by`` adds grouping keys such as ``meter_id`` or ``site_id``.
    """
    keyed = readings.withColumn("bucket", bucket_column(grain).cast("int")).filter(
        F.col("bucket").isNotNull()
    )
    wide = keyed.groupBy(*by, "bucket").agg(*_area_sums())
    long = _to_long(wide, [*by, "bucket"])
    return _with_kwh(long).select(*by, "area", "bucket", "usage_wh", "usage_kwh")


def area_usage_totals(readings: DataFrame, grain: str, area: str, by: Sequence[str] = ()) -> DataFrame:
    """``usage_totals`` for one named area only."""
    area_measure(area)
    return usage_totals(readings, grain, by).filter(F.col("area") == area)


def year_month_usage(readings: DataFrame) -> DataFrame:
    """Energy per area and calendar month of each year, all meters together."""
    dated = readings.filter(F.col("date").isNotNull())
    wide = dated.groupBy(
        F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(*_area_sums())
    return _with_kwh(_to_long(wide, ["year", "month"])).select(
        "area", "year", "month", "usage_wh", "usage_kwh"
    )


def daily_usage(readings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Energy per area and date with the number of rows that day: the forecast's series."""
    dated = readings.filter(F.col("date").isNotNull())
    wide = dated.groupBy(*by, "date").agg(*_area_sums(), F.count(F.lit(1)).alias("rows"))
    return _to_long(wide, [*by, "date", "rows"]).select(*by, "area", "date", "usage_wh", "rows")


def weekly_profiles(readings: DataFrame, rule: str = "us", by: Sequence[str] = ()) -> DataFrame:
    """Mean of the seven measures per week (and per ``by`` key), from exact sums.

    Rows without a date form week 1900_0.  Partial weeks are kept.
    """
    year, week = week_columns(F.col("date"), rule)
    grouped = readings.groupBy(*by, year.alias("year"), week.alias("week")).agg(
        F.count(F.lit(1)).alias("n"), *(exact_sum(m).alias(m) for m in MEASURES)
    )
    return grouped.select(
        *by,
        "year",
        "week",
        week_key(F.col("year"), F.col("week")).alias("week_key"),
        "n",
        *((F.col(m) / F.col("n").cast("double")).alias(m) for m in MEASURES),
    )


def week_calendar(readings: DataFrame, rule: str = "us") -> DataFrame:
    """Year, week and key of every distinct non-null date in the readings."""
    dates = readings.select("date").filter(F.col("date").isNotNull()).distinct()
    year, week = week_columns(F.col("date"), rule)
    return dates.select(
        "date", year.alias("year"), week.alias("week")
    ).withColumn("week_key", week_key(F.col("year"), F.col("week")))


def weekly_features(profiles: DataFrame) -> DataFrame:
    """Weekly profiles in long form: one row per week and measure position 0-6."""
    pairs = ", ".join(f"{i}, `{m}`" for i, m in enumerate(MEASURES))
    return profiles.select(
        "week_key", F.expr(f"stack({len(MEASURES)}, {pairs}) as (position, value)")
    ).select("week_key", F.col("position").cast("int"), F.col("value").cast("double"))


def site_monthly_usage(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Energy per site, calendar month and area, with the number of contributing meters.

    Readings are first reduced per meter, so the distinct-meter count is a plain
    count over a small table and the site join sees one row per site-month.
    """
    dated = readings.filter(F.col("date").isNotNull())
    per_meter = dated.groupBy(
        "site_id", "meter_id", F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(*_area_sums())
    per_site = per_meter.groupBy("site_id", "year", "month").agg(
        *(merged_sums(a).alias(a) for a in AREA_NAMES), F.count(F.lit(1)).alias("meters")
    )
    long = _to_long(per_site, ["site_id", "year", "month", "meters"])
    codes = sites.select("site_id", "site_code")
    return long.join(codes, "site_id", "left").select(
        "site_id", "site_code", "year", "month", "area", "usage_wh", "meters"
    )


def kind_hourly_usage(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Hourly energy per kind of site, also divided by the number of meters of that kind."""
    timed = readings.filter(F.col("hour").isNotNull())
    per_meter = timed.groupBy("site_id", "meter_id", "hour").agg(*_area_sums())
    kinds = sites.select("site_id", "kind")
    per_kind_meter = (
        per_meter.join(kinds, "site_id", "inner")
        .groupBy("kind", "meter_id", "hour")
        .agg(*(merged_sums(a).alias(a) for a in AREA_NAMES))
    )
    per_kind = per_kind_meter.groupBy("kind", F.col("hour").alias("bucket")).agg(
        *(merged_sums(a).alias(a) for a in AREA_NAMES), F.count(F.lit(1)).alias("meters")
    )
    return (
        _to_long(per_kind, ["kind", "bucket", "meters"])
        .withColumn("wh_per_meter", F.col("usage_wh") / F.col("meters").cast("double"))
        .select("kind", "area", "bucket", "usage_wh", "meters", "wh_per_meter")
    )


def normalise_country(country: Column) -> Column:
    """Country code trimmed of U+0000-U+0020 and upper-cased; null stays null."""
    return F.upper(strip_controls(country))


def country_monthly_usage(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Energy per country, area and month of year, with messy country codes normalised."""
    dated = readings.filter(F.col("date").isNotNull())
    per_site = dated.groupBy("site_id", F.month("date").alias("bucket")).agg(*_area_sums())
    countries = sites.select("site_id", normalise_country(F.col("country")).alias("country"))
    per_country = (
        per_site.join(countries, "site_id", "inner")
        .groupBy("country", "bucket")
        .agg(*(merged_sums(a).alias(a) for a in AREA_NAMES))
    )
    return _to_long(per_country, ["country", "bucket"]).select("country", "area", "bucket", "usage_wh")


def weekday_hour_usage(readings: DataFrame) -> DataFrame:
    """Energy by day of week (1 = Sunday) and hour, with the number of distinct dates."""
    timed = readings.filter(F.col("date").isNotNull() & F.col("hour").isNotNull())
    per_day = timed.groupBy("date", "hour").agg(*_area_sums())
    per_slot = per_day.groupBy(F.dayofweek("date").alias("weekday"), "hour").agg(
        *(merged_sums(a).alias(a) for a in AREA_NAMES), F.count(F.lit(1)).alias("days")
    )
    return (
        _to_long(per_slot, ["weekday", "hour", "days"])
        .withColumn("wh_per_day", F.col("usage_wh") / F.col("days").cast("double"))
        .select("area", "weekday", "hour", "usage_wh", "days", "wh_per_day")
    )


def site_area_share(readings: DataFrame) -> DataFrame:
    """Each site's energy per area and that area's share of the site's three-area total."""
    per_site = readings.groupBy("site_id").agg(*_area_sums())
    total = sum((banded_total(F.col(a)) for a in AREA_NAMES), F.lit(0.0))
    long = _to_long(per_site.withColumn("_total", total), ["site_id", "_total"])
    return long.select(
        "site_id",
        "area",
        "usage_wh",
        F.when(F.col("_total") != 0, F.col("usage_wh") / F.col("_total")).alias("share"),
    )


def meter_peak_hour(meter_hourly: DataFrame) -> DataFrame:
    """Hour of greatest use per meter and area (ties to the lowest hour) and its share."""
    best = F.max(F.struct(F.col("usage_wh"), (-F.col("bucket")).alias("neg_hour")))
    grouped = meter_hourly.groupBy("meter_id", "area").agg(
        best.alias("_best"), F.sum("usage_wh").alias("_total")
    )
    return grouped.select(
        "meter_id",
        "area",
        (-F.col("_best.neg_hour")).cast("int").alias("peak_hour"),
        F.col("_best.usage_wh").alias("peak_wh"),
        F.when(F.col("_total") != 0, F.col("_best.usage_wh") / F.col("_total")).alias("share"),
    )


def top_meters_monthly(readings: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` meters by sub-metered energy in each calendar month.

    The rank filter lets Spark keep only ``top`` rows per month in each task
    before the shuffle (a partial window group limit), so a month's partition
    never holds more than ``top`` rows per upstream task.
    """
    dated = readings.filter(F.col("date").isNotNull())
    per_meter = dated.groupBy(
        F.year("date").alias("year"), F.month("date").alias("month"), "meter_id"
    ).agg(sum((exact_sum(m) for m in AREAS.values()), F.lit(0.0)).alias("energy_wh"))
    order = F.row_number().over(
        Window.partitionBy("year", "month").orderBy(F.col("energy_wh").desc(), F.col("meter_id").asc())
    )
    return (
        per_meter.withColumn("rank", order)
        .filter(F.col("rank") <= top)
        .select("year", "month", F.col("rank").cast("int"), "meter_id", "energy_wh")
    )


def active_power_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and upper percentiles of active power per hour of day.

    ``percentile_approx`` keeps a bounded sketch per hour, so memory does not grow
    with the number of readings; its rank error is at most n / accuracy.
    """
    timed = readings.filter(F.col("hour").isNotNull())
    quantiles = F.percentile_approx(
        "active_power_kw", [0.25, 0.5, 0.9, 0.99], accuracy
    ).alias("_q")
    grouped = timed.groupBy("hour").agg(F.count(F.lit(1)).alias("n"), quantiles)
    return grouped.select(
        "hour",
        "n",
        *(F.col("_q")[i].alias(name) for i, name in enumerate(("p25", "p50", "p90", "p99"))),
    )


def approx_meter_counts(readings: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimate of distinct meters per site and calendar month."""
    dated = readings.filter(F.col("date").isNotNull())
    return dated.groupBy(
        "site_id", F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(F.approx_count_distinct("meter_id", rsd).alias("meters"))


def area_long(wide: DataFrame, ids: list[str]) -> DataFrame:
    """Totals with a column per area in long form, in Wh and kWh."""
    return _with_kwh(_to_long(wide, ids))


def grain_totals(readings: DataFrame) -> DataFrame:
    """Month-of-year and hour-of-day totals together, a column per area, from one aggregation."""
    grains = F.array(
        F.struct(F.lit("month").alias("grain"), F.month("date").alias("bucket")),
        F.struct(F.lit("hour").alias("grain"), F.col("hour").alias("bucket")),
    )
    keyed = readings.select(F.inline(grains), *AREAS.values()).filter(F.col("bucket").isNotNull())
    return keyed.groupBy("grain", "bucket").agg(
        *_area_sums()
    )

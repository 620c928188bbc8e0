"""Ready-made analyses over a folder of tables.

Each function takes a Spark session and the folder holding ``meter_feed``,
``meters`` and ``sites`` (one Parquet table each) and returns a DataFrame.
Parameters default to the values the analyses are usually run with and can be
overridden.  Jobs that must leave a table behind write under the session's
shared working folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.functions.measures import AREAS, MEASURES
from meterlens.operators import appliances, clustering, dedup, forecast, household, load_model, quality, registry, sub_meters, usage
from meterlens.operators.ingest import line_quality as count_statuses
from meterlens.operators.ingest import parse_readings, reject_lines
from meterlens.plans import stored_tables
from meterlens.sources.feed import read_feed, read_meters, read_sites, read_text_lines, table_path
from meterlens.sources.sinks import new_output_dir, read_table, write_and_read, write_table


#: The measures behind the three areas.
AREA_MEASURES = tuple(AREAS.values())


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed(spark, table_path(tables_dir, "meter_feed"))


def _readings(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Typed readings with the named columns only, so that nothing else is parsed; all by default."""
    return parse_readings(_feed(spark, tables_dir), columns=columns or None)


def _meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_meters(spark, table_path(tables_dir, "meters"))


def _sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_sites(spark, table_path(tables_dir, "sites"))


# --- cleaning and ingest -----------------------------------------------------


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows per quality status."""
    return count_statuses(_feed(spark, tables_dir))


def feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-ok feed row with its status, written to a quarantine table."""
    out = new_output_dir(spark, "feed_rejects")
    return write_and_read(reject_lines(_feed(spark, tables_dir)), f"{out}/quarantine")


# --- feed health ---------------------------------------------------------------


def file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per landed file copy."""
    return quality.file_summary(_feed(spark, tables_dir))


def late_uploads(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """File copies landing more than ``days`` days after their last reading."""
    return quality.late_uploads(quality.file_summary(_feed(spark, tables_dir)), days)


def landing_lag_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing delay per UTC landing day."""
    return quality.landing_lag_daily(quality.file_summary(_feed(spark, tables_dir)))


def duplicate_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meter minutes reported more than once."""
    return quality.duplicate_minutes(_readings(spark, tables_dir, "meter_id", "ts", "file_name", *MEASURES))


def resent_file_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changed or new lines of re-sent files."""
    return quality.resent_file_changes(_feed(spark, tables_dir))


def outage_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing lines within each file copy."""
    return quality.outage_runs(_feed(spark, tables_dir))


def meter_daily_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct usable minutes per meter and day."""
    return quality.meter_daily_coverage(_readings(spark, tables_dir, "meter_id", "date", "ts"))


def meter_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last reading, days, lines and files per meter."""
    return quality.meter_activity_span(_feed(spark, tables_dir))


# --- pooled usage ----------------------------------------------------------------


def year_month_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area energy per calendar month of each year."""
    return usage.year_month_usage(_readings(spark, tables_dir, "date", *AREA_MEASURES))


def daily_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area energy per date."""
    return usage.daily_usage(_readings(spark, tables_dir, "date", *AREA_MEASURES))


def weekday_hour_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area energy per day of week and hour."""
    return usage.weekday_hour_usage(_readings(spark, tables_dir, "date", "hour", *AREA_MEASURES))


def active_power_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate active power percentiles per hour of day."""
    return usage.active_power_quantiles(_readings(spark, tables_dir, "hour", "active_power_kw"))


# --- per meter and per site ----------------------------------------------------


def meter_monthly_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area energy per meter and month of year."""
    return usage.usage_totals(_readings(spark, tables_dir, "meter_id", "date", *AREA_MEASURES), "month", by=["meter_id"])


def meter_hourly_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area energy per meter and hour of day."""
    return usage.usage_totals(_readings(spark, tables_dir, "meter_id", "hour", *AREA_MEASURES), "hour", by=["meter_id"])


def meter_daily_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area energy per meter and date."""
    return usage.daily_usage(_readings(spark, tables_dir, "meter_id", "date", *AREA_MEASURES), by=["meter_id"])


def meter_peak_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour of greatest use per meter and area."""
    hourly = usage.usage_totals(_readings(spark, tables_dir, "meter_id", "hour", *AREA_MEASURES), "hour", by=["meter_id"])
    return usage.meter_peak_hour(hourly)


def top_meters_monthly(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The top meters by sub-metered energy per calendar month."""
    return usage.top_meters_monthly(_readings(spark, tables_dir, "meter_id", "date", *AREA_MEASURES), top)


def site_monthly_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area energy and meters per site and calendar month."""
    return usage.site_monthly_usage(_readings(spark, tables_dir, "site_id", "meter_id", "date", *AREA_MEASURES), _sites(spark, tables_dir))


def site_hourly_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area energy per site and hour of day."""
    return usage.usage_totals(_readings(spark, tables_dir, "site_id", "hour", *AREA_MEASURES), "hour", by=["site_id"])


def site_area_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's energy split across the three areas."""
    return usage.site_area_share(_readings(spark, tables_dir, "site_id", *AREA_MEASURES))


def kind_hourly_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly area energy per kind of site, also per meter."""
    return usage.kind_hourly_usage(_readings(spark, tables_dir, "site_id", "meter_id", "hour", *AREA_MEASURES), _sites(spark, tables_dir))


def country_monthly_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area energy per normalised country and month of year."""
    return usage.country_monthly_usage(_readings(spark, tables_dir, "site_id", "date", *AREA_MEASURES), _sites(spark, tables_dir))


def approx_meter_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct meters per site and calendar month."""
    return usage.approx_meter_counts(_readings(spark, tables_dir, "site_id", "meter_id", "date"))


# --- weeks ---------------------------------------------------------------------------


def week_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """US-rule week of every date present."""
    return usage.week_calendar(_readings(spark, tables_dir, "date"), "us")


def week_keys_iso(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISO week of every date present."""
    return usage.week_calendar(_readings(spark, tables_dir, "date"), "iso")


def weekly_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the seven measures per US week, all meters pooled."""
    return usage.weekly_profiles(_readings(spark, tables_dir, "date", *MEASURES), "us")


def weekly_profiles_iso(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the seven measures per ISO week."""
    return usage.weekly_profiles(_readings(spark, tables_dir, "date", *MEASURES), "iso")


def meter_weekly_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly mean profile of each meter."""
    return usage.weekly_profiles(_readings(spark, tables_dir, "meter_id", "date", *MEASURES), "us", by=["meter_id"])


def weekly_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly profiles in long form, one row per measure position."""
    return usage.weekly_features(usage.weekly_profiles(_readings(spark, tables_dir, "date", *MEASURES), "us"))


# --- clustering ----------------------------------------------------------------------


def meter_month_groups(spark: SparkSession, tables_dir: str, area: str = "laundry", k: int = 3) -> DataFrame:
    """Each meter's months grouped by that meter's energy in one area."""
    totals = usage.area_usage_totals(_readings(spark, tables_dir, "meter_id", "date", *AREA_MEASURES), "month", area, by=["meter_id"])
    return clustering.bucket_groups(totals, k, by=["meter_id"])


def meter_hour_groups(spark: SparkSession, tables_dir: str, area: str = "kitchen", k: int = 3) -> DataFrame:
    """Each meter's hours grouped by that meter's energy in one area."""
    totals = usage.area_usage_totals(_readings(spark, tables_dir, "meter_id", "hour", *AREA_MEASURES), "hour", area, by=["meter_id"])
    return clustering.bucket_groups(totals, k, by=["meter_id"])


def meter_cost_curves(spark: SparkSession, tables_dir: str, max_k: int = 4) -> DataFrame:
    """Each meter's k-means cost curve over its own weekly profiles."""
    profiles = usage.weekly_profiles(_readings(spark, tables_dir, "meter_id", "date", *MEASURES), "us", by=["meter_id"])
    return clustering.per_key_cost_curves(profiles, MEASURES, max_k, by=["meter_id"])


def _weekly_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.weekly_profiles(_readings(spark, tables_dir, "date", *MEASURES), "us")


def weekly_centers(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Centres, sizes and cost of one k-means fit of the weekly profiles."""
    fit = clustering.fit_kmeans(_weekly_points(spark, tables_dir), MEASURES, k)
    if fit is None:
        return _empty_centres(spark, with_cost=True)
    return clustering.centre_table(fit, MEASURES, with_cost=True)


def week_clusters(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The group of every week in one k-means fit of the weekly profiles."""
    points = _weekly_points(spark, tables_dir)
    fit = clustering.fit_kmeans(points, MEASURES, k)
    if fit is None:
        return points.select("year", "week", "week_key", F.lit(None).cast("int").alias("group_id"))
    return clustering.relabel_by_min_key(fit, ["year", "week"]).select("year", "week", "week_key", "group_id")


def reading_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """k-means of every ok reading's seven measures: centres and sizes."""
    # Equal readings count as one point with their number, so that rounds pass over fewer rows.
    points = _readings(spark, tables_dir, *MEASURES).groupBy(*MEASURES).agg(F.count("*").alias("readings"))
    fit = clustering.fit_kmeans(points, MEASURES, k, weight="readings")
    if fit is None:
        return _empty_centres(spark, with_cost=False)
    return clustering.centre_table(fit, MEASURES)


def meter_week_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Kinds of week across the fleet: k-means of every meter-week profile."""
    points = usage.weekly_profiles(_readings(spark, tables_dir, "meter_id", "date", *MEASURES), "us", by=["meter_id"])
    fit = clustering.fit_kmeans(points, MEASURES, k)
    if fit is None:
        return points.select("meter_id", "year", "week", F.lit(None).cast("int").alias("group_id"))
    labelled = clustering.relabel_by_min_key(fit, ["meter_id", "year", "week"])
    return labelled.select("meter_id", "year", "week", "group_id")


HOURS = list(range(24))


def load_shapes(readings: DataFrame) -> DataFrame:
    """Each meter's mean active power in every hour of the day, as 24 columns h0..h23.

    Means are taken per meter and hour first; the second aggregate spreads each
    meter's (at most 24) hourly means into columns.  Meters missing any hour are
    left out.
    """
    from meterlens.functions.measures import exact_mean

    timed = readings.filter(F.col("hour").isNotNull())
    hourly = timed.groupBy("meter_id", "hour").agg(exact_mean("active_power_kw").alias("_mean"))
    wide = hourly.groupBy("meter_id").agg(
        *(F.max(F.when(F.col("hour") == h, F.col("_mean"))).alias(f"h{h}") for h in HOURS)
    )
    return wide.dropna(subset=[f"h{h}" for h in HOURS])


def load_shape_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Meters grouped by the shape of their mean active power over the day."""
    shapes = load_shapes(_readings(spark, tables_dir, "meter_id", "hour", "active_power_kw"))
    features = [f"h{h}" for h in HOURS]
    fit = clustering.fit_kmeans(shapes, features, k)
    if fit is None:
        return shapes.select("meter_id", F.lit(None).cast("int").alias("group_id"))
    return clustering.relabel_by_min_key(fit, ["meter_id"]).select("meter_id", "group_id")


def week_kind_model_apply(
    spark: SparkSession, tables_dir: str, k: int = 3, train_years=(2021, 2022), test_years=(2023,)
) -> DataFrame:
    """Learn kinds of week on training years, save the model, assign test-year weeks with it."""
    profiles = _weekly_points(spark, tables_dir)
    train = profiles.filter(F.col("year").isin(*train_years))
    test = profiles.filter(F.col("year").isin(*test_years))
    out = new_output_dir(spark, "week_kind_model")
    fit = clustering.fit_kmeans(train, MEASURES, k)
    if fit is None:
        return spark.createDataFrame([], "year int, week int, split string, group_id int")
    labelled = clustering.relabel_by_min_key(fit, ["year", "week"])
    centres = labelled.groupBy("group_id").agg(*(F.avg(m).alias(m) for m in MEASURES))
    write_table(centres, f"{out}/model")
    model = read_table(spark, f"{out}/model")
    applied = clustering.assign_saved_centres(test, MEASURES, model)
    return labelled.select("year", "week", F.lit("train").alias("split"), "group_id").unionByName(
        applied.select("year", "week", F.lit("test").alias("split"), "group_id")
    )


def _empty_centres(spark: SparkSession, with_cost: bool) -> DataFrame:
    cols = "group_id int, n bigint, " + ", ".join(f"{m} double" for m in MEASURES)
    if with_cost:
        cols += ", cost double"
    return spark.createDataFrame([], cols)


# --- registry --------------------------------------------------------------------------


def meter_registry_current(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Current version of every meter, upserted into the table at ``table_dir``, by default a new one."""
    table_dir = table_dir or new_output_dir(spark, "meters_current")
    stored_tables.merge_meters(_meters(spark, tables_dir), table_dir)
    return stored_tables.stored_meters(spark, table_dir)


def meter_registry_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity interval of every registry version."""
    return registry.registry_history(_meters(spark, tables_dir))


def site_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meters whose readings landed under a site other than the registry's."""
    return registry.site_mismatch(_readings(spark, tables_dir, "meter_id", "site_id", "ts"), _meters(spark, tables_dir))


def readings_after_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meters still reading after their removal date."""
    return registry.readings_after_removal(_readings(spark, tables_dir, "meter_id", "date", "ts"), _meters(spark, tables_dir))


def silent_meters(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Active meters silent in the last ``days`` days of the data."""
    return registry.silent_meters(_readings(spark, tables_dir, "meter_id", "ts"), _meters(spark, tables_dir), days)


# --- current readings --------------------------------------------------------------


def readings_upsert(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """One current reading per meter and minute, merged into the table at ``table_dir``, by default a new one."""
    table_dir = table_dir or new_output_dir(spark, "readings_current")
    stored_tables.merge_readings(_readings(spark, tables_dir), table_dir)
    return stored_tables.stored_readings(spark, table_dir).select(*dedup.CURRENT_COLUMNS)


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup.with_clock_columns(dedup.latest_readings(_readings(spark, tables_dir)))


def clean_monthly_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly area energy counting each meter-minute once."""
    return usage.usage_totals(_current(spark, tables_dir), "month")


def clean_hourly_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly area energy counting each meter-minute once."""
    return usage.usage_totals(_current(spark, tables_dir), "hour")


def meter_hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each meter's readings downsampled to clock hours, written partitioned by month."""
    out = new_output_dir(spark, "meter_hourly_series")
    series = dedup.hourly_series(dedup.latest_readings(_readings(spark, tables_dir)))
    month = F.trunc(F.to_date("hour_start"), "month")
    # Rebalanced by month, so that a month has few files however many tasks there are.
    write_table(series.withColumn("month", month).hint("rebalance", "month"), f"{out}/series", partition_by=["month"])
    return read_table(spark, f"{out}/series").drop("month")


# --- forecasts ----------------------------------------------------------------------------


def usage_forecast(spark: SparkSession, tables_dir: str, area: str = "kitchen", horizon: int = 30) -> DataFrame:
    """Straight-line forecast of an area's daily energy for ``horizon`` days."""
    daily = usage.daily_usage(_readings(spark, tables_dir, "date", *AREA_MEASURES))
    return forecast.usage_forecast(daily, area, horizon)


def meter_usage_forecast(
    spark: SparkSession, tables_dir: str, area: str = "water_heater_and_ac", horizon: int = 7
) -> DataFrame:
    """Straight-line forecast per meter."""
    daily = usage.daily_usage(_readings(spark, tables_dir, "meter_id", "date", *AREA_MEASURES), by=["meter_id"])
    return forecast.usage_forecast(daily, area, horizon, by=["meter_id"])


def forecast_backtest(spark: SparkSession, tables_dir: str, area: str = "kitchen", horizon: int = 28) -> DataFrame:
    """Error of the straight-line forecast on the last ``horizon`` days."""
    # Fit, split and score all read the daily series, so it is computed once.
    daily = write_and_read(
        usage.daily_usage(_readings(spark, tables_dir, "date", *AREA_MEASURES)), new_output_dir(spark, "daily_usage")
    )
    return forecast.forecast_backtest(daily, area, horizon)


def seasonal_load_model(spark: SparkSession, tables_dir: str, first_day: str = "2023-01-01") -> DataFrame:
    """Each household's hourly load from ``first_day`` on, predicted by a model of the time before."""
    model_dir = f"{new_output_dir(spark, 'load_model')}/model"
    series = meter_hourly_series(spark, tables_dir).select("meter_id", "hour_start", "mean_active_power_kw")
    split = F.lit(first_day).cast("timestamp_ntz")
    if not load_model.fit_load_model(series.filter(F.col("hour_start") < split), model_dir):
        return spark.createDataFrame([], "meter_id long, hour_start timestamp_ntz, actual_kw double, predicted_kw double")
    return load_model.apply_load_model(series.filter(F.col("hour_start") >= split), model_dir)


# --- households and sites -------------------------------------------------------------


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup.latest_readings(_readings(spark, tables_dir))


def site_daily_load_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How evenly each site draws its power over a day."""
    return household.site_daily_load_factor(_latest(spark, tables_dir))


def daily_usage_vs_habit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each household's day against its own habit."""
    return household.daily_usage_vs_habit(_latest(spark, tables_dir))


def home_energy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly energy report of every household, written as a result table."""
    out = new_output_dir(spark, "home_energy_report")
    report = household.home_energy_report(_latest(spark, tables_dir), _sites(spark, tables_dir), f"{out}/months")
    return write_and_read(report, f"{out}/report")


def fleet_hourly_load_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load of the whole fleet on one UTC time line."""
    return household.fleet_hourly_load_utc(_latest(spark, tables_dir), _sites(spark, tables_dir))


def short_outage_fill(spark: SparkSession, tables_dir: str, most_minutes: int = 60) -> DataFrame:
    """Each meter's minute series with short outages filled."""
    return household.short_outage_fill(_latest(spark, tables_dir), most_minutes)


def meter_weekly_cost_choice(spark: SparkSession, tables_dir: str, max_k: int = 6) -> DataFrame:
    """How many kinds of week every household has, from the elbow of its own cost curve."""
    if max_k < 1:
        raise ValueError(f"max_k must be at least 1, got {max_k}")
    profiles = write_and_read(
        usage.weekly_profiles(_readings(spark, tables_dir, "meter_id", "date", *MEASURES), "us", by=["meter_id"]), new_output_dir(spark, "meter_weeks")
    )
    curves = clustering.per_key_cost_curves(profiles, MEASURES, max_k, by=["meter_id"])
    chosen = household.elbow_choice(curves, ["meter_id"])
    weeks = profiles.groupBy("meter_id").agg(F.count("*").alias("weeks"))
    return weeks.join(chosen, "meter_id").select("meter_id", "weeks", "k", "costs")


def voltage_quality(spark: SparkSession, tables_dir: str, nominal_v: float = 230.0, deviation: float = 0.1) -> DataFrame:
    """Supply voltage of every household, week by week, against the usual limits."""
    return household.voltage_quality(_latest(spark, tables_dir), nominal_v, deviation)


def like_for_like_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each household uses more or less than the year before."""
    return household.like_for_like_change(_latest(spark, tables_dir))


def tariff_comparison(
    spark: SparkSession, tables_dir: str, flat_price: float = 0.25, day_price: float = 0.30, night_price: float = 0.18
) -> DataFrame:
    """Whether a flat price or a day and night price is cheaper for each household and month."""
    return household.tariff_comparison(_latest(spark, tables_dir), flat_price, day_price, night_price)


def appliance_runs(spark: SparkSession, tables_dir: str, threshold_wh: float = 2.0, pause_minutes: int = 10) -> DataFrame:
    """Every run of the appliances behind each sub-meter."""
    return appliances.appliance_runs(_latest(spark, tables_dir), threshold_wh, pause_minutes)


def sub_meter_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's areas as a model of other homes estimates them; the model of all homes is saved."""
    out = new_output_dir(spark, "sub_meter_estimates")
    current = write_and_read(_latest(spark, tables_dir).select("meter_id", "ts", *MEASURES), f"{out}/readings")
    homes = write_and_read(sub_meters.home_groups(current), f"{out}/homes")
    return sub_meters.estimate_areas(current, sub_meters.fit_area_model(current, homes, f"{out}/model"), homes)

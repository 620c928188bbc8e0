"""Trend forecasts: a least-squares line through daily totals, extended forward.

The line is fitted with Spark's ``regr_slope`` / ``regr_intercept`` aggregates
per group (all meters pooled, or per meter), which merge partial results across
tasks; the forecast dates are generated with ``sequence`` on the group's row, so
no points ever leave the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.functions.measures import area_measure


def _points(daily: DataFrame, area: str) -> DataFrame:
    area_measure(area)
    return daily.filter(F.col("area") == area).select(
        "*", F.unix_date("date").cast("double").alias("_x"), F.col("usage_wh").alias("_y")
    )


def _fit(points: DataFrame, by: Sequence[str]) -> DataFrame:
    return (
        points.groupBy(*by)
        .agg(
            F.regr_slope("_y", "_x").alias("slope"),
            F.regr_intercept("_y", "_x").alias("intercept"),
            F.count_distinct("date").alias("days"),
            F.max("date").alias("last_date"),
        )
        .filter(F.col("days") >= 2)
    )


def usage_forecast(daily: DataFrame, area: str, horizon: int, by: Sequence[str] = ()) -> DataFrame:
    """Predicted daily energy for ``horizon`` days after each group's last date.

    ``daily`` has one row per (``by``..., area, date) with ``usage_wh``, as made by
    ``meterlens.operators.usage.daily_usage``.  Groups with fewer than two dates
    get no forecast.
    """
    if horizon < 1:
        raise ValueError("horizon must be at least one day")
    fits = _fit(_points(daily, area), by)
    ahead = fits.select(
        *by, "slope", "intercept", "last_date", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_d")
    )
    date = F.date_add(F.col("last_date"), F.col("_d"))
    return ahead.select(
        *by,
        date.alias("date"),
        (F.col("intercept") + F.col("slope") * F.unix_date(date).cast("double")).alias("predicted_wh"),
    )


def forecast_backtest(daily: DataFrame, area: str, horizon: int) -> DataFrame:
    """Fit on all but the last ``horizon`` days, then score the held-out days.

    Returns one row with the number of training and test dates and the mean
    absolute and root mean squared errors; no row when there is nothing to test
    or fewer than two training dates.
    """
    points = _points(daily, area)
    last = points.select(F.max("date")).scalar()
    split = F.date_sub(last, horizon)
    fit = _fit(points.filter(F.col("date") <= split), ["area"])
    test = points.filter(F.col("date") > split)
    scored = test.join(fit.select("area", "slope", "intercept", "days"), "area", "inner")
    error = F.col("_y") - (F.col("intercept") + F.col("slope") * F.col("_x"))
    return scored.groupBy("area").agg(
        F.first("days").alias("train_days"),
        F.count(F.lit(1)).alias("test_days"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
    ).select("area", F.col("train_days").cast("long"), "test_days", "mae", "rmse")

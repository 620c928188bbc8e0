"""Hourly load of each household, learned from earlier years.

One linear regression serves all meters: every hour of a working day or a weekend has its
own coefficient, and smooth waves over the year follow the seasons. All of them scale with
the meter's own level, its mean load in the training time, so that large and small
households share what they have in common. A meter with little or no history is drawn
towards the mean of all.
"""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.functions.measures import exact_mean, exact_sum
from meterlens.sources.sinks import read_table, write_table

_LOAD = "mean_active_power_kw"

#: Hours of history that weigh as much as the mean of all meters.
PRIOR_HOURS = 6
#: How strongly few points are kept from shaping the hours and seasons; it fades with their number.
SMOOTHING = 10.0
#: Loads beyond this, in kW, are damaged readings; the fit takes them as if they were this large.
_LARGEST_LOAD = 1e6


def fit_load_model(series: DataFrame, model_dir: str) -> bool:
    """Learn from hourly points and save the model under ``model_dir``; False without points.

    ``series`` has meter_id, hour_start and mean_active_power_kw, as an hourly series does.
    The saved model is the regression and a table of the meters' levels.
    """
    load = F.greatest(F.least(F.col(_LOAD), F.lit(_LARGEST_LOAD)), F.lit(-_LARGEST_LOAD))
    points = series.filter(F.col(_LOAD).isNotNull()).select("meter_id", "hour_start", load.alias(_LOAD))
    hours, overall = points.agg(F.count("*"), exact_mean(_LOAD)).first()
    if not hours:
        return False
    # A null id holds the level of meters without history.
    level = (exact_sum(_LOAD) + overall * PRIOR_HOURS) / (F.count("*") + PRIOR_HOURS)
    levels = points.filter("meter_id is not null").groupBy("meter_id").agg(level.alias("level"))
    unknown = points.sparkSession.createDataFrame([(None, float(overall))], levels.schema)
    write_table(levels.unionByName(unknown), f"{model_dir}/levels")
    known = _with_level(points, read_table(points.sparkSession, f"{model_dir}/levels"))
    regression = LinearRegression(featuresCol="features", labelCol=_LOAD, regParam=SMOOTHING / hours, elasticNetParam=0.0)
    regression.fit(known.select(_features().alias("features"), _LOAD)).write().overwrite().save(f"{model_dir}/regression")
    return True


def apply_load_model(series: DataFrame, model_dir: str) -> DataFrame:
    """meter_id, hour_start, actual_kw and predicted_kw of each point, by the saved model.

    Only the meter and the hour of a point count. Predictions are finite and never null.
    """
    spark: SparkSession = series.sparkSession
    model = LinearRegressionModel.load(f"{model_dir}/regression")
    points = _with_level(series, read_table(spark, f"{model_dir}/levels"))
    predicted = model.transform(points.withColumn("features", _features()))
    sound = F.abs("prediction") < 10 * _LARGEST_LOAD
    return predicted.select(
        "meter_id",
        "hour_start",
        F.col(_LOAD).alias("actual_kw"),
        F.when(sound, F.col("prediction")).otherwise(F.col("level")).alias("predicted_kw"),
    )


def _with_level(points: DataFrame, levels: DataFrame) -> DataFrame:
    """Points with the level of their meter, or of all meters together."""
    typical = levels.filter("meter_id is null").first()["level"]
    joined = points.join(levels.filter("meter_id is not null"), "meter_id", "left")
    return joined.withColumn("level", F.coalesce("level", F.lit(typical)))


def _features() -> Column:
    """The meter's level at the place of the hour and kind of day, and its waves over the year."""
    hour = F.col("hour_start")
    slot = F.hour(hour) + F.when(F.dayofweek(hour).isin(1, 7), 24).otherwise(0)
    slots = F.transform(F.sequence(F.lit(0), F.lit(47)), lambda i: F.when(i == slot, F.col("level")).otherwise(0.0))
    turn = F.dayofyear(hour) * (2 * math.pi / 365.25)
    waves = [F.col("level") * wave(turn * times) for times in (1, 2) for wave in (F.sin, F.cos)]
    return array_to_vector(F.concat(slots, F.array(*waves)))

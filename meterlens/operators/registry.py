"""The meter registry: current state, version history and checks against readings.

The registry is a change log, one row per meter version, possibly repeated and
out of order.  Reductions to the current version are associative and
idempotent (the greatest ``updated_at`` wins, and rows tied on it are
identical), so merging a log into the current table in any order, or twice,
gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterlens.functions.clock import instant_micros, wall_clock_micros
from meterlens.sources.feed import METERS_SCHEMA

REGISTRY_COLUMNS = tuple(f.name for f in METERS_SCHEMA.fields)


def current_meters(log: DataFrame) -> DataFrame:
    """One row per meter: the version with the greatest ``updated_at``."""
    rest = [c for c in REGISTRY_COLUMNS if c not in ("meter_id", "updated_at")]
    latest = F.max(F.struct("updated_at", *rest)).alias("_v")
    return log.groupBy("meter_id").agg(latest).select(
        "meter_id", *(F.col(f"_v.{c}").alias(c) for c in REGISTRY_COLUMNS if c != "meter_id")
    ).select(*REGISTRY_COLUMNS)


def merge_current_meters(current: DataFrame, log: DataFrame) -> DataFrame:
    """Upsert a registry log into a current-meters table keyed by ``meter_id``."""
    return current_meters(current.select(*REGISTRY_COLUMNS).unionByName(log.select(*REGISTRY_COLUMNS)))


def registry_history(log: DataFrame) -> DataFrame:
    """Validity interval ``[valid_from, valid_to)`` of each distinct registry version."""
    versions = log.dropDuplicates(["meter_id", "updated_at"])
    following = F.lead("updated_at").over(Window.partitionBy("meter_id").orderBy("updated_at"))
    return versions.select(
        "meter_id",
        F.col("updated_at").alias("valid_from"),
        following.alias("valid_to"),
        "site_id",
        "status",
        "model",
    )


def site_mismatch(readings: DataFrame, log: DataFrame) -> DataFrame:
    """Meters with readings whose landing site differs from the registry site at that time.

    Each reading is matched to the meter's version in force at its wall-clock
    time: an equi-join on ``meter_id`` with a range condition on the version's
    validity interval.  Versions per meter are few and at most one is in force, so
    readings are joined as they come and reduced per meter right after.
    """
    timed = readings.filter(F.col("ts").isNotNull()).select(
        "meter_id", "site_id", wall_clock_micros(F.col("ts")).alias("_t")
    )
    history = registry_history(log).select(
        "meter_id",
        instant_micros(F.col("valid_from")).alias("_from"),
        instant_micros(F.col("valid_to")).alias("_to"),
        F.col("site_id").alias("_registry_site"),
    )
    in_force = (F.col("_from") <= F.col("_t")) & (F.col("_to").isNull() | (F.col("_t") < F.col("_to")))
    matched = timed.alias("r").join(
        history.alias("h"), (F.col("r.meter_id") == F.col("h.meter_id")) & in_force, "left"
    )
    bad = F.col("_registry_site").isNull() | (F.col("_registry_site") != F.col("r.site_id"))
    per_meter = matched.groupBy(F.col("r.meter_id").alias("meter_id")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(bad).alias("mismatched")
    )
    return per_meter.filter(F.col("mismatched") > 0)


def readings_after_removal(readings: DataFrame, log: DataFrame) -> DataFrame:
    """Meters with readings dated after the registry's latest removal date."""
    removals = log.groupBy("meter_id").agg(F.max("removed_on").alias("removed_on")).filter(
        F.col("removed_on").isNotNull()
    )
    dated = readings.filter(F.col("date").isNotNull()).select("meter_id", "date", "ts")
    late = dated.join(removals, "meter_id", "inner").filter(F.col("date") > F.col("removed_on"))
    return late.groupBy("meter_id", "removed_on").agg(
        F.count(F.lit(1)).alias("rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    ).select("meter_id", "removed_on", "rows", "first_ts", "last_ts")


def silent_meters(readings: DataFrame, log: DataFrame, days: int) -> DataFrame:
    """Active meters with no usable reading in the last ``days`` days of the data.

    The end of the data is a scalar subquery, evaluated once; each meter's last
    reading time is a per-meter aggregate.
    """
    last = readings.filter(F.col("ts").isNotNull()).groupBy("meter_id").agg(
        F.max("ts").alias("last_ts")
    )
    end = last.select(F.max("last_ts")).scalar()
    cutoff = end - F.make_dt_interval(F.lit(days))
    active = current_meters(log).filter(F.col("status") == "active").select("meter_id", "serial_no")
    joined = active.join(last, "meter_id", "left")
    return joined.filter(F.col("last_ts").isNull() | (F.col("last_ts") <= cutoff)).select(
        "meter_id", "serial_no", "last_ts"
    )

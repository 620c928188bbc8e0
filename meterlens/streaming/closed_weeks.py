"""Weekly profiles that are published once, when their week is closed, and corrections.

Rows count as on time or late by their own landing time, so that the result does not depend
on how the stream is cut into batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from meterlens.functions.calendar import week_columns, week_key
from meterlens.functions.measures import MEASURES, banded_sum, banded_total, merged_sums
from meterlens.operators.ingest import classify_and_parse
from meterlens.sources.sinks import path_exists

_DAY = 86_400_000_000
_COLUMNS = "output string, year int, week int, week_key string, n long, " + ", ".join(f"{m} double" for m in MEASURES)


def week_sums_stream(feed: DataFrame, lateness_days: int = 2) -> DataFrame:
    """Running sums of each week's on-time rows and of its late ones.

    A week's deadline is ``lateness_days`` after its last day. Rows without a date form week
    1900_0, for which all are late. Lines that are no readings count for the newest landing
    time only, under a null week. State is bounded by twice the number of weeks.
    """
    lines = classify_and_parse(feed)
    ok = F.col("status") == "ok"
    year, week = week_columns(F.col("date"), "us")
    keyed = lines.select(
        F.when(ok, year).alias("year"),
        F.when(ok, week).alias("week"),
        F.unix_micros("landed_at").alias("landed"),
        F.when(F.col("date").isNotNull(), _deadline(F.col("date"), year, week, lateness_days)).otherwise(F.lit(-(1 << 63))).alias("deadline"),
        *MEASURES,
    )
    late = (F.col("landed") > F.col("deadline")).alias("late")
    return keyed.groupBy("year", "week", late).agg(
        F.max("landed").alias("newest"),
        F.max("deadline").alias("deadline"),
        F.count("*").alias("n"),
        F.struct(*(banded_sum(m).alias(m) for m in MEASURES)).alias("sums"),
    )


def _whole_weeks(sums: DataFrame) -> DataFrame:
    """One row for each week: number and sums of its on-time rows and of all its rows."""
    on_time = lambda name: F.when(~F.col("late"), F.col(name))
    parts = sums.select("*", on_time("n").alias("n_on_time"), on_time("sums").alias("on_time"), F.col("n").alias("n_all"), F.col("sums").alias("all"))
    return parts.groupBy("year", "week").agg(
        F.max("newest").alias("newest"),
        F.max("deadline").alias("deadline"),
        *(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in ("n_on_time", "n_all")),
        *(F.struct(*(merged_sums(f"{rows}.{m}").alias(m) for m in MEASURES)).alias(rows) for rows in ("on_time", "all")),
    )


def _deadline(date: Column, year: Column, week: Column, lateness_days: int) -> Column:
    """The instant, in microseconds, up to which rows of a date's week are on time."""
    new_year_eve = F.make_date(year, F.lit(12), F.lit(31))
    saturday = F.next_day(F.date_sub(date, 1), "Sat")
    # Week 1 holds the last days of December too, unless the year ends on a Saturday.
    last = F.when((week == 1) & (F.dayofweek(new_year_eve) != 7), new_year_eve).otherwise(saturday)
    return (F.unix_date(last).cast("long") + 1 + lateness_days) * _DAY


def write_closed_weeks(sums: DataFrame, output_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Start a query that adds newly closed weeks and corrections under ``output_dir``.

    ``closed`` gets each week once. ``corrected`` gets a week again whenever more late rows
    have come. A batch that is run again after a stop writes its own folders anew.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = F.max("newest").over(Window.partitionBy())
        # One row for each week: few enough for one task.
        weeks = _whole_weeks(batch).withColumn("newest", newest).filter("year is not null and newest > deadline").persist()
        try:
            for output, rows in (("closed", "on_time"), ("corrected", "all")):
                found = weeks.filter("n_on_time > 0" if output == "closed" else "n_all > n_on_time")
                profile = [(banded_total(F.col(f"{rows}.{m}")) / F.col(f"n_{rows}")).alias(m) for m in MEASURES]
                key = week_key(F.col("year"), F.col("week")).alias("week_key")
                ready = found.select(F.lit(output).alias("output"), "year", "week", key, F.col(f"n_{rows}").alias("n"), *profile)
                known = _published(spark, output_dir, output).filter(F.col("batch") < batch_id)
                new = ready.join(known.select("year", "week", "n"), ["year", "week", "n"], "left_anti").select(*ready.columns)
                new.write.mode("overwrite").parquet(f"{output_dir}/{output}/batch={batch_id}")
        finally:
            weeks.unpersist()

    return (
        sums.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )


def _published(spark: SparkSession, output_dir: str, output: str) -> DataFrame:
    schema = f"{_COLUMNS}, batch long"
    if not path_exists(spark, f"{output_dir}/{output}"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{output_dir}/{output}")


def closed_weeks_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """Each closed week's profile as published, and its newest correction if there is one."""
    both = _published(spark, output_dir, "closed").unionByName(_published(spark, output_dir, "corrected"))
    newest = both.groupBy("output", "year", "week").agg(F.max_by(F.struct("week_key", "n", *MEASURES), "batch").alias("row"))
    return newest.select("output", "year", "week", "row.*")

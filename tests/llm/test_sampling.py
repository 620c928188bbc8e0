"""Samples drawn by hash against sorting the whole table."""

from __future__ import annotations

from pyspark.sql import functions as F

from meterlens.llm.sampling import SLACK, sample_rows


def test_same_rows_as_a_full_sort(spark):
    rows = spark.range(20_000).select("id", F.xxhash64("id").alias("draw"), F.when(F.col("id") % 5 > 0, "x").alias("text"))
    wanted = rows.filter("text = 'x'").orderBy("draw").limit(100).collect()
    assert sample_rows(rows, F.col("draw"), 100, "text = 'x'").collect() == wanted


def test_small_and_empty_tables_come_whole(spark):
    rows = spark.range(10 * SLACK).select("id", F.xxhash64("id").alias("draw"))
    assert sample_rows(rows, F.col("draw"), 10, "id >= 0").count() == 10
    assert sample_rows(rows, F.col("draw"), 100, "id >= 0").count() == 10 * SLACK
    assert sample_rows(rows.filter("id < 0"), F.col("draw"), 10, "id >= 0").count() == 0

"""A local Spark session with the settings these jobs assume.

On a cluster the caller owns the session; nothing in the library requires this
helper.  It exists for command-line runs and tests on one machine.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(app_name: str = "meterlens", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A ``local[cores]`` session: UTC clock, adaptive execution, no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )

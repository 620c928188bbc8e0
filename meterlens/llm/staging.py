"""Intermediate tables in the cluster's shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterlens.sources.sinks import new_output_dir, write_and_read


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result once and read it back.

    Later steps neither repeat the work nor lose it with an executor. The table stays
    in the folder named by ``spark.checkpoint.dir`` for as long as results may read it.
    """
    return write_and_read(df, new_output_dir(df.sparkSession, name))


def quoted(name: str) -> str:
    """A column name as SQL text, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"

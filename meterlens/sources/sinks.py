"""Writing result tables and locating the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at storage that every executor can reach.
    A local session without it gets a private temporary folder, so that checkpoints
    and result tables still have a home.
    """
    folder = spark.conf.get(_CHECKPOINT_KEY, None)
    if folder:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(folder)
        return folder.rstrip("/")
    set_before = spark.sparkContext.getCheckpointDir()
    if set_before:
        return set_before.rsplit("/", 1)[0]
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that the driver and all executors share")
    folder = tempfile.mkdtemp(prefix="meterlens-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store the path names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's output under the shared working folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | tuple[str, ...] = (),
    mode: str = "overwrite",
    fmt: str = "parquet",
) -> None:
    """Write a result table; ``partition_by`` lays it out in key folders for pruning."""
    if fmt == "csv":
        df = _flat_for_text(df)
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def _flat_for_text(df: DataFrame) -> DataFrame:
    """Arrays become comma-joined text and structs or maps JSON, as delimited text needs flat columns."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    columns = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.ArrayType) and not isinstance(
            field.dataType.elementType, (T.ArrayType, T.StructType, T.MapType)
        ):
            c = F.array_join(c.cast("array<string>"), ",")
        elif isinstance(field.dataType, (T.ArrayType, T.StructType, T.MapType)):
            c = F.to_json(c)
        columns.append(c.alias(field.name))
    return df.select(*columns)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read back a table written by ``write_table``."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("inferSchema", True)
    return reader.load(path)


def write_and_read(df: DataFrame, path: str, partition_by=(), fmt: str = "parquet") -> DataFrame:
    """Write a result table, then return it as read from storage.

    Reading back cuts the lineage, so later steps neither recompute the job nor
    lose it when executors are lost.
    """
    write_table(df, path, partition_by=partition_by, fmt=fmt)
    return read_table(df.sparkSession, path, fmt=fmt)

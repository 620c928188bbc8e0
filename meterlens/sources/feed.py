"""Readers for the meter feed, the meter registry and the site list.

The feed is one row per raw line received from a meter upload.  It arrives either
as a Parquet landing table (``meter_feed``) or as the uploaded text files
themselves; both readers produce the same columns, so every job downstream is
indifferent to where the lines came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

FEED_SCHEMA = T.StructType(
    [
        T.StructField("site_id", T.LongType()),
        T.StructField("meter_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

METERS_SCHEMA = T.StructType(
    [
        T.StructField("meter_id", T.LongType()),
        T.StructField("serial_no", T.StringType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("phases", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("installed_on", T.DateType()),
        T.StructField("removed_on", T.DateType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

SITES_SCHEMA = T.StructType(
    [
        T.StructField("site_id", T.LongType()),
        T.StructField("site_code", T.StringType()),
        T.StructField("site_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("tz", T.StringType()),
        T.StructField("units", T.IntegerType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField(
            "location",
            T.StructType(
                [T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())]
            ),
        ),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The raw feed with its declared schema (no inference, so bad files fail fast)."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Feed rows of plain text, one reading per line, from a file or a folder.

    Lines end at LF, CR or CRLF, and large files are read in parallel parts. A byte-order
    mark before a line is dropped. Site, meter, file and landing time are unknown.
    """
    line = F.regexp_replace("value", "^\uFEFF", "").alias("value")
    unknown = [F.lit(None).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA if f.name != "value"]
    return spark.read.text(path).select(*unknown, line).select(*FEED_SCHEMA.names)


def read_upload_folder(spark: SparkSession, folder: str, work_dir: str) -> DataFrame:
    """Every line of a folder of text files with its number in its file: file_name, landed_at, line_no, value.

    Lines end at LF, CR or CRLF; a byte-order mark before a line is dropped. Folders named
    ``file_name=.../landed_at=...`` say so themselves; other files go by their path and
    modification time. Large files are read in parallel parts: each part counts its own
    lines, and the parts before it in the file give the number of its first. The lines are
    written under ``work_dir`` once, as a second scan could cut the files elsewhere.
    """
    # Spark lists each folder in a task of its own, which takes long where every upload has one.
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        text = spark.read.text(folder)
        named = {"file_name", "landed_at"} <= set(text.columns)
        if not named:
            text = spark.read.option("recursiveFileLookup", True).text(folder)
    finally:
        spark.conf.set(setting, before)
    if named:
        name, landed = F.col("file_name").cast("string"), F.col("landed_at").cast("timestamp")
    else:
        name, landed = F.col("_metadata.file_path"), F.col("_metadata.file_modification_time")
    scanned = text.select(
        name.alias("file_name"),
        landed.alias("landed_at"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("place"),
        F.regexp_replace("value", "^\uFEFF", "").alias("value"),
    )
    scanned.write.mode("overwrite").parquet(work_dir)
    lines = spark.read.schema(scanned.schema).parquet(work_dir)
    parts = lines.groupBy("path", "part").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    earlier = F.sum("lines").over(Window.partitionBy("path").orderBy("part")) - F.col("lines")
    numbered = lines.join(parts.select("path", "part", "first", earlier.alias("before")), ["path", "part"])
    line_no = F.col("place") - F.col("first") + F.col("before") + 1
    return numbered.select("file_name", "landed_at", line_no.alias("line_no"), "value")


def read_meters(spark: SparkSession, path: str) -> DataFrame:
    """The meter registry change log, one row per version."""
    return spark.read.schema(METERS_SCHEMA).parquet(path)


def read_sites(spark: SparkSession, path: str) -> DataFrame:
    """One row per site."""
    return spark.read.schema(SITES_SCHEMA).parquet(path)


def read_landing_files(spark: SparkSession, path: str, meters: DataFrame, sites: DataFrame) -> DataFrame:
    """Read uploaded text files into feed rows.

    Upload files are laid out as ``landing/<site_code>/<serial_no>/<name>.txt``.
    Each file is read whole (uploads are bounded, a few thousand lines), split into
    lines and numbered from 1, so line numbers survive any file splitting.  The
    site comes from the folder code and the meter from the serial number in the
    registry; the landing time is the file's modification time.
    """
    raw = (
        spark.read.option("recursiveFileLookup", True)
        .text(path, wholetext=True)
        .select(
            F.col("value").alias("text"),
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
        )
    )
    lines = raw.select(
        F.regexp_extract("file_path", r"(landing/[^/]+/[^/]+/[^/]+)$", 1).alias("file_name"),
        "landed_at",
        F.posexplode(F.split(F.regexp_replace("text", r"\r?\n$", ""), r"\r?\n", -1)).alias(
            "pos", "value"
        ),
    )
    serials = meters.select("serial_no", "meter_id").distinct()
    codes = sites.select("site_code", "site_id")
    return (
        lines.withColumn("site_code", F.split("file_name", "/").getItem(1))
        .withColumn("serial_no", F.split("file_name", "/").getItem(2))
        .join(codes, "site_code", "left")
        .join(serials, "serial_no", "left")
        .select(
            "site_id",
            "meter_id",
            "file_name",
            (F.col("pos") + 1).cast("long").alias("line_no"),
            "value",
            "landed_at",
        )
    )


def read_feed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ';'-delimited reading files with a header row and inferred column types.

    ``?`` marks a missing measure and becomes null.  Inference costs an extra pass
    over the files; jobs that run daily should prefer the typed ingest path.
    """
    return spark.read.csv(
        path,
        sep=";",
        header=True,
        inferSchema=True,
        nullValue="?",
        ignoreLeadingWhiteSpace=True,
        ignoreTrailingWhiteSpace=True,
    )

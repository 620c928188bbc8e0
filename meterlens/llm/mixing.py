"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected to appear equally often: the source's target over
its size. Documents stand in a row ordered by size; the expected copies before each are
summed, one offset is added, and a document appears once for every whole number that its
own share of the row crosses. Neighbours in the row are alike in size, so the words taken
come out near the target.

The row is never sorted in one place: counts per source and size give every document's
position up to documents of equal size, and those are numbered in hashed buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from meterlens.llm.staging import quoted

#: Weights of the sources in code-point order, over and over.
WEIGHTS = (5.0, 2.0, 1.0)
#: Times its own size that a source may reach.
MOST_REPEATS = 3.0
#: Buckets that documents of one source and size are numbered in.
BUCKETS = 4096


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.0, seed: int = 1) -> DataFrame:
    """``docs`` plus ``size``, ``source_size``, ``target`` and ``copies``, the times a row is taken.

    Size counts words; a null text has none. The sources share ``share`` of all words by
    weight, a null source standing last; a source stops at ``MOST_REPEATS`` times its size
    and the others share the rest by weight. Equal input gives equal copies; among rows
    alike in ``doc_id`` and text it does not matter which is taken. Existing columns with
    the new names are replaced.

    What a source takes differs from its target by the size of its largest document at most.
    """
    added = ("size", "source_size", "target", "copies")
    names = [c for c in docs.columns if c not in added]
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    bucket = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BUCKETS)).cast("int")
    # Never null, so that rows meet by plain equality, and in the order of the sources.
    key = F.coalesce(F.concat(F.lit("a"), F.col("source").cast("string")), F.lit("b"))
    sized = docs.select(
        F.struct(*map(quoted, names)).alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"),
        key.alias("key"), size.alias("size"), bucket.alias("bucket"),
    )
    counts = sized.groupBy("key", "size", "bucket").agg(F.count("*").alias("n"))
    # Whole rows move once: they are numbered and meet their place by the same columns.
    place = ["key", "size", "bucket"]
    numbered = sized.select("*", F.row_number().over(W.partitionBy(*place).orderBy("doc_id", "text_hash")).alias("number"))
    placed = numbered.join(_bucket_positions(counts).join(_source_plan(counts, weights, share, seed), "key"), place)
    position = F.col("begin") + F.col("number")
    return placed.select(
        *(f"row.{quoted(c)}" for c in names), "size", "source_size", "target", _crossed(position - 1, position).alias("copies")
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of all sources takes."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    taken = (F.col("copies") * F.col("size")).cast("long").alias("taken")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", taken)


def _crossed(begin: Column, end: Column) -> Column:
    """Whole numbers between two positions in the row of expected copies."""
    return (F.floor(end * F.col("rate") + F.col("offset")) - F.floor(begin * F.col("rate") + F.col("offset"))).cast("long")


def _bucket_positions(counts: DataFrame) -> DataFrame:
    """Per source, size and bucket: the number of documents before the bucket in the source's row."""
    before = lambda *keys: W.partitionBy(*keys).rowsBetween(W.unboundedPreceding, -1)
    sizes = counts.groupBy("key", "size").agg(F.sum("n").alias("n"))
    smaller = sizes.select("key", "size", F.coalesce(F.sum("n").over(before("key").orderBy("size")), F.lit(0)).alias("smaller"))
    inside = F.coalesce(F.sum("n").over(before("key", "size").orderBy("bucket")), F.lit(0)).alias("inside")
    return counts.select("key", "size", "bucket", inside).join(smaller, ["key", "size"]).select(
        "key", "size", "bucket", (F.col("smaller") + F.col("inside")).alias("begin")
    )


def _source_plan(counts: DataFrame, weights: tuple[float, ...], share: float, seed: int) -> DataFrame:
    """(key, source_size, target, rate, offset), one row per source."""
    sources = counts.groupBy("key").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    turn = F.row_number().over(W.orderBy("key")) - 1
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod(turn, F.lit(len(weights))).cast("int"))
    weighted = sources.select("key", "source_size", weight.alias("weight"))
    # Sources fill up in the order of most / weight. The level at which the first one that
    # is not full holds its weight's part of what is left is the level of all after it.
    most = F.col("source_size") * MOST_REPEATS
    filling = W.orderBy((most / F.col("weight")).asc(), "key")
    everything = W.partitionBy()
    level = (
        F.sum("source_size").over(everything) * share
        - F.coalesce(F.sum(most).over(filling.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    ) / F.sum("weight").over(filling.rowsBetween(0, W.unboundedFollowing))
    levels = weighted.select("*", F.row_number().over(filling).alias("turn"), level.alias("level"))
    open_level = F.min(F.when(F.col("level") * F.col("weight") <= most, F.struct("turn", "level"))).over(everything)["level"]
    targets = levels.select("key", "source_size", F.coalesce(F.least(most, open_level * F.col("weight")), most).alias("target"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    return targets.select("*", rate.alias("rate"), offset.alias("offset"))

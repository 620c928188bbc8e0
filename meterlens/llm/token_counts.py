"""Token totals of a corpus for every context limit, from one exact length histogram."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from meterlens.llm.tokens import encoder, tokenizer_file


def length_histogram(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(length, documents): how many texts of ``docs`` have each number of tokens.

    A null or empty text has length 0. An empty table has no rows. Only ``text`` is read.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        for batch in batches:
            lengths = [len(words.encode(t.as_buffer().to_pybytes())) // 4 if t.is_valid else 0 for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], names=["length"])

    return docs.select("text").mapInArrow(measure, "length long").groupBy("length").agg(F.count("*").alias("documents"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """What a context limit of ``length`` tokens means for the corpus, for every length that occurs.

    documents_over counts longer documents; tokens_within are all tokens if documents are
    cut at the limit, tokens_lost the rest; share is the part of documents that fit, so
    the quantile q is the smallest length whose share is at least q. Between two lengths
    that occur, tokens_within grows by documents_over for each token of the limit. The
    histogram has one row per length, so the running sums are small whatever the corpus.
    """
    up_to = W.orderBy("length").rowsBetween(W.unboundedPreceding, 0)
    over = W.orderBy("length").rowsBetween(1, W.unboundedFollowing)
    tokens = F.col("length") * F.col("documents")

    def total(column: Column, window) -> Column:
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    summed = histogram.select(
        "length",
        "documents",
        total(F.col("documents"), up_to).alias("documents_within"),
        total(F.col("documents"), over).alias("documents_over"),
        total(tokens, up_to).alias("tokens_short"),
        total(tokens, over).alias("tokens_long"),
    )
    cut = F.col("length") * F.col("documents_over")
    return summed.select(
        "length",
        "documents",
        "documents_over",
        (F.col("tokens_short") + cut).alias("tokens_within"),
        (F.col("tokens_long") - cut).alias("tokens_lost"),
        (F.col("documents_within") / (F.col("documents_within") + F.col("documents_over"))).alias("share"),
    )


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals of all documents under every context limit."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return context_totals(length_histogram(docs, tokenizer_file("byte_bpe_50k.json")))

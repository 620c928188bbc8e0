"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns the next stage's documents; the last
returns the packed pieces. ``run`` writes every stage as Parquet and reads it back, so a
lost executor costs no more than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.mixing import mix_sources
from meterlens.llm.near_dedup import mark_near_duplicates
from meterlens.llm.packing import pack_documents
from meterlens.llm.quality_rules import passes, rule_ledger
from meterlens.llm.staging import staged
from meterlens.llm.substring_dedup import remove_repeats
from meterlens.llm.tokens import tokenizer_file

#: Passages that repeat over at least so many words are cut.
REPEATED_WORDS = 50


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that break no quality rule."""
    return rule_ledger(docs).filter(passes("web-1")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return mark_near_duplicates(docs).filter("kept").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without passages that stand in an earlier document; emptied documents go."""
    cut = remove_repeats(docs, REPEATED_WORDS).filter("n_words = 0 or n_removed < n_words")
    length = {"n_chars": F.char_length("text").cast("long")} if "n_chars" in docs.columns else {}
    return cut.withColumns(length).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mixed = mix_sources(docs).filter("copies > 0")
    return mixed.withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens, one row per piece."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

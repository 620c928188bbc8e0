"""Language identification by prediction by partial matching.

For every language a context tree counts which byte follows the last three, two, one and
no bytes. A byte seen after the longest known context is coded with its share there; an
escape passes the rest of the probability down to the next shorter context, over the bytes
not seen in the longer one. After training the trees are frozen into one table of code
lengths, and the language whose tree codes a text in the fewest bits is predicted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from meterlens.llm.sampling import drawn_early
from meterlens.llm.staging import quoted

#: Texts a language learns from at most, and characters taken of each.
TRAINING_TEXTS, TRAINING_CHARS = 400, 8_192
#: Contexts of three bytes that are kept at most, the most frequent ones.
MOST_CONTEXTS = 6_000

_LETTER = re.compile(r"[^\W\d_]")
#: Bytes scored in one step.
_STEP = 1 << 16


@dataclass(frozen=True)
class LanguageModel:
    """Frozen code lengths. ``symbol`` maps bytes to symbols; ``context`` maps the last three
    symbols to the longest known context; ``bits[context, symbol]`` holds a code length per
    language."""

    languages: list[str]
    symbol: np.ndarray
    context: np.ndarray
    bits: np.ndarray

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Bits that each language's tree needs for the whole text."""
        count = int(self.symbol.max()) + 1
        symbols = self.symbol[np.frombuffer(b"   " + text, np.uint8)]
        total = np.zeros(len(self.languages))
        for at in range(3, len(symbols), _STEP):
            part = symbols[at - 3 : at + _STEP]
            before = (part[:-3] * count + part[1:-2]) * count + part[2:-1]
            total += self.bits[self.context[before] * count + part[3:]].sum(axis=0, dtype=np.float64)
        return total


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from a bounded sample of (doc_id, text, lang): at most ``TRAINING_TEXTS`` texts a language.

    Rows without text or lang are skipped.
    """
    # One row per language, as in the model itself.
    totals = labelled.groupBy(F.col("lang").alias("counted")).agg(F.count("*").alias("total"))
    sample = (
        labelled.filter("text is not null and lang is not null")
        .select("lang", F.substring("text", 1, TRAINING_CHARS).alias("text"), F.xxhash64("doc_id", "text").alias("draw"))
        .join(F.broadcast(totals), F.col("lang") == F.col("counted"))
        .filter(drawn_early(F.col("draw"), TRAINING_TEXTS, F.col("total")))
        .select("lang", "text", F.row_number().over(W.partitionBy("lang").orderBy("draw")).alias("turn"))
        .filter(F.col("turn") <= TRAINING_TEXTS)
    )
    counted = sample.groupBy("lang").applyInArrow(_count_grams, "lang string, gram array<long>, n array<long>")
    rows = sorted(counted.collect(), key=lambda row: row["lang"])
    return _frozen({row["lang"]: (np.array(row["gram"]), np.array(row["n"])) for row in rows})


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` plus ``lang_pred`` and ``score``, from ``text`` alone.

    ``score`` is the part of the best language among all, by code length per root of the
    text's length. A null text, one without a letter, or a model without languages gives
    ``und`` and 0. Existing columns with the new names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        frozen = shared.value
        names, scores = [], []
        for text in texts:
            if not frozen.languages or not text.is_valid or not _LETTER.search(text.as_py()):
                names.append("und")
                scores.append(0.0)
                continue
            raw = text.as_buffer().to_pybytes().lower()
            bits = frozen.code_lengths(raw)
            best = int(bits.argmin())
            names.append(frozen.languages[best])
            scores.append(float(1 / np.exp2(np.maximum((bits[best] - bits) / np.sqrt(len(raw)), -1000)).sum()))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang_pred", "score"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    rows = docs.select(F.struct(*map(quoted, kept)).alias("row"), predict("text").alias("predicted"))
    return rows.select(*(f"row.{quoted(c)}" for c in kept), "predicted.*")


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones; the rest is held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train(docs.filter(~held_out))
    return predict_language(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def _count_grams(texts: pa.Table) -> pa.Table:
    """How often each run of four bytes occurs in a language's sample, as one number per run."""
    joined = b"".join(b"   " + text.encode().lower() for text in texts.column("text").to_pylist())
    values = np.frombuffer(joined, np.uint8).astype(np.int64)
    grams, counts = np.unique(((values[:-3] << 8 | values[1:-2]) << 8 | values[2:-1]) << 8 | values[3:], return_counts=True)
    return pa.table({"lang": texts.column("lang")[:1], "gram": pa.array([grams.tolist()]), "n": pa.array([counts.tolist()])})


def _frozen(grams: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModel:
    """The table of code lengths for all languages."""
    if not grams:
        return LanguageModel([], *(np.zeros(0, dtype=np.int64) for _ in range(3)))
    seen = np.unique(np.concatenate([np.empty(0, np.int64), *(g & 0xFF for g, _ in grams.values())]))
    symbol = np.full(256, len(seen), dtype=np.int64)
    symbol[seen.astype(np.int64)] = np.arange(len(seen))
    size = len(seen) + 1
    coded = {}
    for lang, (gram, n) in grams.items():
        parts = [symbol[gram >> shift & 0xFF] for shift in (24, 16, 8, 0)]
        coded[lang] = (*parts, n)
    weight = np.zeros(size**3, dtype=np.int64)
    for a, b, c, _, n in coded.values():
        np.add.at(weight, (a * size + b) * size + c, n)
    long = np.sort(np.argsort(-weight, kind="stable")[: min(MOST_CONTEXTS, int((weight > 1).sum()))])
    # Contexts in the table: all of two symbols, then the kept ones of three.
    context = np.tile(np.arange(size * size), size)
    context[long] = size * size + np.arange(len(long))
    table = np.zeros((size * size + len(long), size, len(coded)), dtype=np.float32)
    for place, (a, b, c, d, n) in enumerate(coded.values()):
        shares = np.full((1, size), 1 / size)
        shares = _with_counts(np.zeros(len(d), np.int64), d, n, shares)
        shares = _with_counts(c, d, n, np.repeat(shares, size, axis=0))
        shares = _with_counts(b * size + c, d, n, np.tile(shares, (size, 1)))
        slot = np.full(size**3, -1)
        slot[long] = np.arange(len(long))
        at = slot[(a * size + b) * size + c]
        longer = _with_counts(at[at >= 0], d[at >= 0], n[at >= 0], shares[long % (size * size)])
        table[:, :, place] = -np.log2(np.concatenate([shares, longer]))
    return LanguageModel(list(coded), symbol, context.astype(np.int32), table.reshape(-1, len(coded)))


def _with_counts(context: np.ndarray, symbol: np.ndarray, n: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Symbol probabilities in each context: counted ones, and an escape to the shorter context for the others."""
    counts = np.zeros(shorter.shape)
    np.add.at(counts, (context, symbol), n)
    distinct = (counts > 0).sum(axis=1, keepdims=True)
    total = counts.sum(axis=1, keepdims=True) + distinct
    unseen = np.where(counts > 0, 0, shorter)
    left = unseen.sum(axis=1, keepdims=True)
    escape = np.where(left > 0, distinct / np.maximum(total, 1), 0)
    mixed = np.where(counts > 0, counts / np.maximum(total - np.where(left > 0, 0, distinct), 1), escape * unseen / np.where(left > 0, left, 1))
    return np.where(total > 0, mixed, shorter)

"""Quality rules as a ledger: every rule is judged once, policies are applied later.

``rule_ledger`` stores, per document, what was measured and one bit for each rule that
it fails. A policy is a named set of rules; applying another one, or counting what each
rule removes alone, is bit arithmetic on the ledger and never reads a text again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.staging import quoted

#: What a document fails by, over its measures; the place in the list is the bit. Append only.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 60 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "capitals": "100 * n_capitals > 50 * word_chars",
}

#: Policies by version; a stored ledger serves them all.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "web-1": tuple(RULES),
}

_BLANK = r"[\x20\x09-\x0D]"
_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
#: Bits of a window's key that hold its place in the text.
_PLACE_BITS = 24


def rule_ledger(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``measures`` and ``failed_rules``, the bits of ``RULES`` that it fails.

    A null or empty text has no words and fails ``few_words``. Existing columns with the
    two new names are replaced; others pass through.
    """
    names = [c for c in docs.columns if c not in ("measures", "failed_rules")]
    row = F.struct(*map(quoted, names)).alias("row")
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(row, text.alias("text")).select(
        "row",
        "text",
        F.array_remove(F.split("text", f"{_BLANK}+"), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD_CHARACTER)).alias("lines"),
    )
    windows = split.select("row", "text", "words", "lines", F.sort_array(_window_keys(F.col("words"))).alias("windows"))
    repeats = windows.select("row", "text", "words", "lines", _repeated_windows(F.col("windows"), F.col("words")).alias("again"))
    # The measures leave through a generator, so that a filter on them stays above it; pushed
    # below, it would copy their expressions over and over.
    measured = repeats.select(
        "row",
        _generated(
            F.size("words").cast("long").alias("n_words"),
            (F.char_length("text") - F.regexp_count("text", F.lit(_BLANK))).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            _covered_words(F.col("again")).cast("long").alias("n_repeat_words"),
            F.regexp_count("text", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        ).alias("measures"),
    )
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(RULES.values())]
    judged = measured.select("row", "measures", "measures.*").select(
        "row", "measures", reduce(Column.bitwiseOR, bits).cast("long").alias("failed_rules")
    )
    return judged.select(*(f"row.{quoted(c)}" for c in names), "measures", "failed_rules")


def policy_bits(policy: str) -> int:
    """The bits of a policy's rules."""
    places = {name: bit for bit, name in enumerate(RULES)}
    return sum(1 << places[rule] for rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a row of a ledger fails none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_bits(policy))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """(rule, failed, failed_alone): what each rule of a policy removes, in all and by itself."""
    found = F.col("failed_rules").bitwiseAND(F.lit(policy_bits(policy)))
    places = {name: bit for bit, name in enumerate(RULES)}
    sums = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.count_if(found.bitwiseAND(F.lit(1 << places[rule])) != 0).alias("failed"),
            F.count_if(found == F.lit(1 << places[rule])).alias("failed_alone"),
        )
        for rule in POLICIES[policy]
    ]
    return ledger.agg(F.array(*sums).alias("rules")).select(F.inline("rules"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return rule_ledger(docs).select(
        "doc_id",
        *(f"measures.{m}" for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        (~passes("base")).alias("base_failed"),
        passes("web-1").alias("kept"),
        "failed_rules",
    )


def _generated(*measures: Column) -> Column:
    """One row with a struct of the measures."""
    return F.explode(F.array(F.struct(*measures)))


def _window_keys(words: Column) -> Column:
    """A sortable key for each window of three words: its hash above, its place below."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    places = (1 << _PLACE_BITS) - 1

    def key(word: Column, place: Column) -> Column:
        window = F.xxhash64(word, F.get(words, place + 1), F.get(words, place + 2))
        return window.bitwiseAND(F.lit(~places)).bitwiseOR(place.cast("long"))

    return F.transform(starts, key)


def _repeated_windows(keys: Column, words: Column) -> Column:
    """Places of the windows whose words also stand elsewhere; equal ones are neighbours in ``keys``."""

    def place(key: Column) -> Column:
        return key.bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)).cast("int")

    def same(key: Column, other: Column) -> Column:
        close = F.shiftright(key, _PLACE_BITS) == F.shiftright(other, _PLACE_BITS)
        equal = [F.get(words, place(key) + i) == F.get(words, place(other) + i) for i in range(3)]
        return F.coalesce(close & equal[0] & equal[1] & equal[2], F.lit(False))

    repeated = F.filter(keys, lambda key, i: same(key, F.get(keys, i - 1)) | same(key, F.get(keys, i + 1)))
    return F.transform(repeated, place)


def _covered_words(starts: Column) -> Column:
    """Number of words in windows of three that begin at ``starts``."""
    return F.size(F.array_distinct(F.concat(starts, *(F.transform(starts, _shift(i)) for i in (1, 2)))))


def _shift(by: int):
    return lambda start: start + by

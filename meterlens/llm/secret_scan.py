"""Secrets in texts: known forms, and strings too random to be words.

Known forms are assignments such as ``password = ...``, access keys and long hexadecimal
strings. Beyond them, a window slides over every long string of one character class and the
Shannon entropy of the window is kept up to date with counts: one character enters, one
leaves. A string whose most random window passes its class's bound is reported, unless the
allow-list knows it as harmless. Everything is built-in column expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.staging import quoted

#: Known forms: pattern, and the fewest characters of the part that counts (a group of the pattern).
KNOWN_FORMS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}


@dataclass(frozen=True)
class CharacterClass:
    """Strings of one alphabet, and how random a window of them may be."""

    pattern: str
    alphabet: str
    window: int
    most_bits: float


_DIGITS = "0123456789"
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
CLASSES = (
    CharacterClass(r"(?<![A-Za-z0-9])[0-9A-F]{32,}(?![A-Za-z0-9])", _DIGITS + "ABCDEF", 32, 3.2),
    CharacterClass(r"[A-Za-z0-9+/_=-]{24,}", _DIGITS + _LETTERS + "+/_=-", 24, 4.0),
)

#: Random-looking strings that are no secrets: ids with dashes, stand-ins, alphabets, paths.
HARMLESS = (
    r"^[0-9a-fA-F]{8}-([0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}$",
    r"(?i)example|sample|placeholder|dummy|xxxx",
    r"(?i)abcdefgh|01234567",
    r"^[^0-9]*$",
    r"^/?([A-Za-z0-9_-]{0,15}/){2,}",
)

#: Lengths added up in one go; longer arrays are added up block by block.
_BLOCK = 512


def find_secrets(docs: DataFrame, harmless: tuple[str, ...] = HARMLESS) -> DataFrame:
    """``docs`` plus ``secrets``: an array of (kind, start, end), by start, then kind.

    Places count code points from 0; ``end`` is exclusive. Kinds are those of ``KNOWN_FORMS``
    and ``entropy``. ``harmless`` patterns silence ``entropy`` only. A null or empty text has
    an empty array. An existing column ``secrets`` is replaced; others pass through.
    """
    names = [c for c in docs.columns if c != "secrets"]
    rows = docs.select(F.struct(*map(quoted, names)).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    patterns = {kind: form[0] for kind, form in KNOWN_FORMS.items()}
    patterns |= {f"class_{i}": c.pattern for i, c in enumerate(CLASSES)}
    # One step at a time, so that no pattern is searched for more than once for each use.
    cut = rows.select(
        "row",
        *(_gaps(F.col("text"), p).alias(f"{name}_gaps") for name, p in patterns.items()),
        *(_found(F.col("text"), p).alias(f"{name}_found") for name, p in patterns.items()),
    )
    placed = cut.select("row", *(_placed(F.col(f"{n}_gaps"), F.col(f"{n}_found")).alias(n) for n in patterns))
    known = {kind: _long_enough(F.col(kind), *form) for kind, form in KNOWN_FORMS.items()}
    random = F.concat(*(_random(F.col(f"class_{i}"), c, harmless) for i, c in enumerate(CLASSES)))
    spans = placed.select("row", *(_spans(c).alias(kind) for kind, c in known.items()), _spans(random).alias("entropy"))
    new = F.array_except("entropy", "hex")
    kinds = [*((kind, F.col(kind)) for kind in KNOWN_FORMS), ("entropy", new)]
    secrets = F.array_sort(F.concat(*(_named(i, kind, spans) for i, (kind, spans) in enumerate(kinds))))
    plain = F.transform(secrets, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return spans.select(*(f"row.{quoted(c)}" for c in names), plain.alias("secrets"))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and places of the known forms, and all places."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs).select("doc_id", "secrets")
    counts = [F.size(F.filter("secrets", _is(kind))).cast("long").alias(f"n_{kind}") for kind in KNOWN_FORMS]
    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id", *counts, F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans")
    )


def _is(kind: str):
    return lambda secret: secret["kind"] == kind


def _listed(secrets: Column) -> Column:
    """kind:start:end, comma-joined."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _gaps(text: Column, pattern: str) -> Column:
    """Characters before, between and behind the matches; null where there is none."""
    return F.when(text.rlike(pattern), F.transform(F.split(text, pattern, -1), lambda gap: F.char_length(gap).cast("long")))


def _found(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))


def _placed(gaps: Column, found: Column) -> Column:
    """(start, end, text) of every match, from the lengths of gaps and matches."""
    steps = F.zip_with(gaps, found, lambda gap, match: gap + F.coalesce(F.char_length(match), F.lit(0)))
    span = lambda end, match: F.struct((end - F.char_length(match)).alias("start"), end.alias("end"), match.alias("text"))
    placed = F.zip_with(F.slice(_running_sums(steps), F.lit(1), F.size(found)), found, span)
    return F.coalesce(placed, F.array().cast("array<struct<start: long, end: long, text: string>>"))


def _running_sums(lengths: Column) -> Column:
    """Sum of each element and all before it.

    Appending copies an array, so that long ones are added up in blocks, each from the sum
    of the blocks before it.
    """
    starts = F.sequence(F.lit(1), F.size(lengths), F.lit(_BLOCK))
    blocks = F.transform(starts, lambda at: F.slice(lengths, at, F.lit(_BLOCK)))
    total = lambda block: F.aggregate(block, F.lit(0).cast("long"), lambda a, b: a + b)
    sums = _summed(F.transform(blocks, total), F.lit(0).cast("long"))
    before = lambda block, upto: _summed(block, upto - total(block))
    return F.flatten(F.zip_with(blocks, sums, before))


def _summed(lengths: Column, start: Column) -> Column:
    state = F.struct(start.alias("total"), F.array().cast("array<long>").alias("sums"))

    def step(state: Column, length: Column) -> Column:
        total = state["total"] + length
        return F.struct(total.alias("total"), F.concat(state["sums"], F.array(total)).alias("sums"))

    return F.aggregate(lengths, state, step, lambda state: state["sums"])


def _long_enough(matches: Column, pattern: str, group: int, least: int) -> Column:
    return F.filter(matches, lambda m: F.char_length(F.regexp_extract(m["text"], pattern, group)) >= least)


def _random(matches: Column, of: CharacterClass, harmless: tuple[str, ...]) -> Column:
    """Matches with a window of more entropy than their class allows, harmless ones left out."""

    def suspicious(match: Column) -> Column:
        known = F.lit(False)
        for pattern in harmless:
            known = known | match["text"].rlike(pattern)
        return ~known & (_most_bits(match["text"], of) > of.most_bits)

    return F.filter(matches, suspicious)


def _most_bits(text: Column, of: CharacterClass) -> Column:
    """Shannon entropy, in bits a character, of the most random window of a text.

    The entropy of a window of w characters is log2(w) - sum(n * log2(n)) / w over the counts
    n of its characters. Only the counts of the character that enters and of the one that
    leaves change.
    """
    terms = F.array(*(F.lit(n * math.log2(n) if n else 0.0) for n in range(of.window + 1)))
    places = F.transform(F.split(text, ""), lambda ch: F.instr(F.lit(of.alphabet), ch))
    steps = F.transform(places, lambda p, i: F.struct(p.alias("enters"), F.get(places, i - of.window).alias("leaves"), i.alias("at")))
    start = F.struct(
        F.array_repeat(F.lit(0), len(of.alphabet)).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("most")
    )

    def moved(state: Column, step: Column) -> Column:
        out = F.coalesce(F.get(state["counts"], step["leaves"] - 1), F.lit(0))
        stays = F.get(state["counts"], step["enters"] - 1) - F.when(step["leaves"] == step["enters"], 1).otherwise(0)
        less = F.when(step["leaves"].isNotNull(), F.get(terms, out) - F.get(terms, out - 1)).otherwise(0.0)
        total = state["sum"] - less + F.get(terms, stays + 1) - F.get(terms, stays)
        count = lambda n, i: (
            n + F.when(i + 1 == step["enters"], 1).otherwise(0) - F.when(i + 1 == step["leaves"], 1).otherwise(0)
        )
        full = step["at"] >= of.window - 1
        bits = F.when(full, F.lit(math.log2(of.window)) - total / of.window).otherwise(0.0)
        return F.struct(
            F.transform(state["counts"], count).alias("counts"),
            F.coalesce(total, F.lit(0.0)).alias("sum"),
            F.greatest(state["most"], bits).alias("most"),
        )

    return F.aggregate(steps, start, moved, lambda state: state["most"])


def _spans(matches: Column) -> Column:
    return F.transform(matches, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end")))


def _named(order: int, kind: str, spans: Column) -> Column:
    return F.transform(
        spans,
        lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind")),
    )

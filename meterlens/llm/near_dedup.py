"""Near-duplicate documents: MinHash bands, odd sketches, then full word-shingle sets.

A document is the set of its distinct word shingles. Documents with equal sets form
one class from the start, so copies never meet each other. Between classes:

1. MinHash values in bands of a few propose candidates: classes that agree on a whole
   band. With the default bands, a pair at the similarity limit is missed once in
   300,000 times, a closer pair far less often.
2. In every band the members are first compared with one of them, its hub. That joins
   most members of a group of near copies without looking at all pairs.
3. Members of a band that are still apart are compared pair by pair on odd sketches:
   a sample of the smallest shingle hashes folded into a parity bitmap, where the bits
   that differ between two bitmaps count the shingles that differ. Only pairs whose
   count allows the wanted similarity become rows.
4. Links are confirmed on full sets; connected components are the groups.

Members of one band are compared in blocks of bounded size, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.components import connected_components
from meterlens.llm.staging import quoted, staged
from meterlens.llm.words import run_hashes, word_hashes

#: Bands of MinHash values, and values in each band.
BANDS, ROWS = 24, 4
#: Smallest shingle hashes that go into a sketch, and bits of a sketch.
SAMPLE, SKETCH_BITS = 1024, 4096
#: Members of a band that are compared in one task at a time.
BLOCK = 2048
#: Standard deviations that an estimate may lie on the wrong side of the limit.
DEVIATIONS = 5

_LAST = (1 << 63) - 1
_draw = np.random.default_rng(20_240_601)
_FACTORS = _draw.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _draw.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)


def mark_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` plus ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if the intersection of their shingle sets is at least
    ``percent`` of the union; ``component_id`` is the smallest ``doc_id`` reachable over
    links, and ``kept`` marks the rows that bear it. Letters A-Z compare without case. A
    text shorter than a shingle is one shingle as a whole; an empty or null text has none
    and is linked with nothing. A null ``doc_id`` counts as the largest and stays null;
    rows without one are kept only if they stand alone. Existing columns with the new
    names are replaced.
    """
    added = ("n_shingles", "component_id", "kept")
    names = [c for c in docs.columns if c not in added]
    texts = docs.select(_order_key().alias("doc"), "text", _text_hash().alias("text_hash"))
    signed = staged(texts.mapInArrow(_signatures(shingle), _SIGNED), "signatures")
    groups = _groups(texts, signed, shingle, percent)
    marks = (
        signed.select("doc", "text_hash", "set_id", "size")
        .distinct()
        .join(groups, "set_id", "left")
        .select("doc", "text_hash", "size", F.coalesce("group", "doc").alias("group"))
    )
    rows = docs.select(
        _order_key().alias("doc"), _text_hash().alias("text_hash"), F.struct(*map(quoted, names)).alias("row")
    )
    component = F.when(F.col("group") < _LAST, F.col("group"))
    return rows.join(marks, ["doc", "text_hash"]).select(
        *(f"row.{quoted(c)}" for c in names),
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        (F.col("doc") == F.col("group")).alias("kept"),
    )


def near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents on two-word shingles, with the document that stays.

    Null ``doc_id``s are treated as in ``mark_near_duplicates``.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    texts = docs.select(_order_key().alias("doc"), "text", _text_hash().alias("text_hash"))
    signed = staged(texts.mapInArrow(_signatures(2), _SIGNED), "signatures")
    groups = _groups(texts, signed, 2, 80)
    found = F.coalesce("group", "doc")
    known = lambda key: F.when(key < _LAST, key)
    return signed.join(groups, "set_id", "left").select(
        known(F.col("doc")).alias("doc_id"),
        F.col("size").alias("n_shingles"),
        known(found).alias("component_id"),
        (F.col("doc") == found).alias("kept"),
    )


def _order_key():
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST))


def _text_hash():
    return F.xxhash64("text")


def _groups(texts: DataFrame, signed: DataFrame, shingle: int, percent: int) -> DataFrame:
    """(set_id, group) of the sets that are linked with others or shared; group is the smallest doc."""
    banded = signed.filter("size > 0").select("set_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("other")).filter("hub < other")
    members = staged(banded.join(shared.select("band", "hub"), "band").distinct(), "band-members")
    sources = signed.groupBy("set_id").agg(F.min(F.struct("doc", "text_hash")).alias("source"))
    wanted = members.select("set_id").distinct().join(sources, "set_id").select("set_id", "source.*")
    sets = staged(
        texts
        .join(wanted.withColumnRenamed("set_id", "wanted"), ["doc", "text_hash"])
        .select("wanted", "text")
        .mapInArrow(_sketches(shingle), _SKETCHED)
        .dropDuplicates(["set_id"]),
        "shingle-sets",
    )
    to_hubs = members.filter("set_id <> hub").select(F.col("hub").alias("a"), F.col("set_id").alias("b")).distinct()
    close = staged(_confirmed(_estimated(to_hubs, sets, percent), sets, percent), "hub-links")
    first = connected_components(close)
    apart = staged(_confirmed(_pairs_apart(members, first, sets, percent), sets, percent), "further-links")
    joined = connected_components(close.unionByName(apart)) if apart.head(1) else first
    smallest = signed.filter("size > 0").groupBy("set_id").agg(F.min("doc").alias("doc"), F.max("doc").alias("last"))
    labelled = smallest.join(joined.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id")
    )
    lowest = labelled.groupBy("component").agg(F.min("doc").alias("group"))
    return labelled.join(lowest, "component").filter("group < last").select("set_id", "group")


def _estimated(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sketches allow the wanted similarity."""
    side = lambda name: sets.select(F.col("set_id").alias(name), F.col("size").alias(f"size_{name}"), F.col("sketch").alias(f"sketch_{name}"))
    near = _near_by_sketch(percent)(*(F.col(c) for c in ("size_a", "size_b", "sketch_a", "sketch_b")))
    return pairs.join(side("a"), "a").join(side("b"), "b").filter(near).select("a", "b")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that are linked by their full sets."""
    side = lambda name: sets.select(F.col("set_id").alias(name), F.col("shingles").alias(f"set_{name}"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    compared = pairs.join(side("a"), "a").join(side("b"), "b").select(
        "a", "b", both.alias("both"), (F.size("set_a") + F.size("set_b")).alias("sizes")
    )
    return compared.filter(F.col("both") * 100 >= (F.col("sizes") - F.col("both")) * percent).select("a", "b")


def _pairs_apart(members: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a band but no component and whose sketches allow a link, each once."""
    labelled = members.join(components.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "band", "set_id", F.coalesce("component", "set_id").alias("component")
    )
    mixed_bands = (
        labelled.groupBy("band")
        .agg(F.count("*").alias("members"), F.min("component").alias("low"), F.max("component").alias("high"))
        .filter("low < high")
        .select("band", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks"))
    )
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    placed = labelled.join(mixed_bands, "band").select("*", own.alias("own")).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("met")
    )
    blocks = placed.select(
        "band", F.least("own", "met").alias("block"), F.greatest("own", "met").alias("against"), "own", "set_id", "component"
    ).join(sets.select("set_id", "size", "sketch", "bands"), "set_id")
    return blocks.groupBy("band", "block", "against").applyInArrow(_compare_block(percent), "a long, b long")


_SIGNED = "doc long, text_hash long, set_id long, size long, bands array<long>"
_SKETCHED = "set_id long, size long, sketch binary, bands array<long>, shingles array<long>"


def _shingles(text: pa.StringScalar, length: int) -> np.ndarray:
    """The distinct shingle hashes of a text, in order."""
    if not text.is_valid:
        return np.empty(0, np.uint64)
    hashes = word_hashes(text.as_buffer().to_pybytes().lower().split())
    return np.unique(run_hashes(hashes, min(length, len(hashes)))) if len(hashes) else np.empty(0, np.uint64)


def _band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band: its number and MinHash values, hashed together."""
    low = shingles.astype(np.uint32)
    least = np.full(len(_FACTORS), 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(low), 2048):
        least = np.minimum(least, (low[at : at + 2048] * _FACTORS[:, None] + _SHIFTS[:, None]).min(axis=1))
    keyed = least.reshape(BANDS, ROWS)
    return np.array([xxhash.xxh3_64_intdigest(row.tobytes(), band) for band, row in enumerate(keyed)], np.uint64).view(np.int64)


def _signatures(length: int):
    """Set identity, size and band keys of every row; bands only for rows with shingles."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, bands = [], [], []
            for text in batch.column(1):
                shingles = _shingles(text, length)
                ids.append(xxhash.xxh3_64_intdigest(shingles.tobytes()))
                sizes.append(len(shingles))
                bands.append(_band_keys(shingles) if len(shingles) else None)
            columns = [batch.column(0), batch.column(2), pa.array(np.array(ids, np.uint64).view(np.int64)), pa.array(sizes, pa.int64()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc", "text_hash", "set_id", "size", "bands"])

    return sign


def _sketches(length: int):
    """Odd sketch, band keys and full shingle set of each wanted text."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = [_shingles(text, length) for text in part.column(1)]
                columns = [
                    part.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_odd_sketch(s) for s in sets], pa.binary()),
                    pa.array([_band_keys(s) for s in sets], pa.list_(pa.int64())),
                    pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["set_id", "size", "sketch", "bands", "shingles"])

    return sketch


def _odd_sketch(shingles: np.ndarray) -> bytes:
    """Parity bitmap of the smallest ``SAMPLE`` hashes: a bit is set if an odd number fall on it."""
    counts = np.bincount((shingles[:SAMPLE] % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def _most_bits(size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """Differing bits that two sketches can show at the wanted similarity; below 0 if sizes forbid it."""
    large, small = np.maximum(size_a, size_b).astype(float), np.minimum(size_a, size_b).astype(float)
    similarity = percent / 100
    rate = np.minimum(1, SAMPLE / np.maximum(large, 1))
    common = similarity / (1 + similarity) * (large + small) * rate
    sampled = np.minimum(large, SAMPLE) + np.minimum(small, SAMPLE)
    differing = np.maximum(sampled - 2 * common, 0)
    noise = np.where(large > SAMPLE, 4 * common * (1 - similarity), 0) + 2 * differing**2 / SKETCH_BITS
    most = differing + DEVIATIONS * np.sqrt(noise) + 2
    bits = SKETCH_BITS / 2 * (1 - np.exp(-2 * most / SKETCH_BITS))
    return np.where(small >= similarity * large, bits + 1, -1)


def _near_by_sketch(percent: int):
    @F.arrow_udf("boolean")
    def near(size_a: pa.Array, size_b: pa.Array, sketch_a: pa.Array, sketch_b: pa.Array) -> pa.Array:
        differ = np.bitwise_count(_words(sketch_a) ^ _words(sketch_b)).sum(axis=1, dtype=np.int64)
        return pa.array(differ <= _most_bits(size_a.to_numpy(), size_b.to_numpy(), percent))

    return near


def _words(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), dtype=np.uint64).reshape(len(sketches), SKETCH_BITS // 64)


def _compare_block(percent: int):
    """Compares the members of one band block, row by row against all later ones."""

    def compare(block: pa.Table) -> pa.Table:
        block = block.combine_chunks().sort_by("set_id")
        ids, component, own, size = (block.column(c).to_numpy() for c in ("set_id", "component", "own", "size"))
        sketches = _words(block.column("sketch").combine_chunks())
        bands = np.stack(block.column("bands").to_numpy(zero_copy_only=False))
        band = block.column("band")[0].as_py()
        number = int(np.flatnonzero(bands[0] == band)[0])
        crossing = block.column("block")[0].as_py() != block.column("against")[0].as_py()
        found_a, found_b = [], []
        for row in range(len(ids) - 1):
            later = np.flatnonzero(component[row + 1 :] != component[row]) + row + 1
            if crossing:
                later = later[own[later] != own[row]]
            if not len(later):
                continue
            most = _most_bits(size[later], size[row], percent)
            later, most = later[most >= 0], most[most >= 0]
            differ = np.bitwise_count(sketches[later] ^ sketches[row]).sum(axis=1, dtype=np.int64)
            later = later[differ <= most]
            # A pair that shares an earlier band was compared there.
            later = later[~(bands[later, :number] == bands[row, :number]).any(axis=1)]
            found_a.append(np.full(len(later), ids[row]))
            found_b.append(ids[later])
        none = np.empty(0, np.int64)
        return pa.table({"a": np.concatenate([none, *found_a]), "b": np.concatenate([none, *found_b])})

    return compare

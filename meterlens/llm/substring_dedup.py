"""Removal of word passages that already stand earlier in the corpus.

Every window of ``window`` consecutive words is an edge of a De Bruijn graph over
the corpus. Most edges lie on long paths without branches, so they are handled as
whole paths rather than one by one:

1. Each document is cut into pieces: maximal runs of edges that share the same
   anchor, the short word run with the smallest hash inside the window. Equal
   windows have equal anchors, whatever surrounds them.
2. Anchors that occur in one document only are dropped. Among the rest, equal
   pieces compact into one path, and every copy after the first is a repeat as a
   whole.
3. Where an anchor has several different paths (a branch, as at the ends of a
   shared passage), one copy of each path is opened into its single edges, and
   those are compared.
4. The source coordinates of repeated edges go back to their documents, where they
   are merged with the repeats inside the document and cut out of the text.

Steps 2 and 3 are grouped sums and joins of narrow rows; texts are shuffled by
document only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.staging import quoted, staged
from meterlens.llm.words import mixed, run_hashes, word_hashes

#: Words of the repeated windows that are removed.
WINDOW = 20
#: Edges in one piece at most; longer runs (one word over and over) become several pieces.
LONGEST_PIECE = 200
#: Words hashed together, so that short documents share the cost of a numpy call.
WORDS_AT_ONCE = 200_000

_LAST = (1 << 63) - 1


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, plus ``n_words`` and ``n_removed``.

    A word goes if some window of ``window`` words covers it whose word sequence also
    starts earlier: in a document with a smaller ``doc_id``, or earlier in the same
    document. Windows are judged on the input. White space around kept words stays;
    a text without repeats is returned unchanged.

    A null text stays null and has no words. A null ``doc_id`` counts as the largest.
    Rows that share a ``doc_id`` keep their own passages and do not repeat each other.
    Columns other than ``doc_id`` and ``text`` pass through; existing columns named
    ``n_words`` or ``n_removed`` are replaced.
    """
    texts = docs.select(_order_key().alias("doc"), F.col("text"))
    places = _repeated_places(texts, window)
    kept = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    rows = docs.select(_order_key().alias("doc"), "text", F.struct(*(quoted(c) for c in kept if c != "text")).alias("row"))
    cut = _cutter(window)(F.col("text"), F.col("places"))
    done = rows.join(places, "doc", "left").select("row", cut.alias("cut"))
    columns = ["cut.text" if c == "text" else f"row.{quoted(c)}" for c in kept]
    return done.select(*columns, "cut.n_words", "cut.n_removed")


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many of them repeat earlier passages, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    words = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.trim(words), 256).alias("kept_sha256")
    )


def _order_key():
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST))


def _repeated_places(texts: DataFrame, window: int) -> DataFrame:
    """(doc, places) of the edges that also stand in an earlier document."""
    pieces = texts.mapInArrow(_piece_scan(window), "anchor long, path long, doc long, place long")
    shared = (
        pieces.groupBy("anchor")
        .agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
        .filter("first < last")
        .select("anchor")
    )
    met = staged(pieces.join(shared, "anchor"), "shared-pieces")
    paths = met.groupBy("anchor", "path").agg(F.min(F.struct("doc", "place")).alias("source"))
    copies = (
        met.join(paths, ["anchor", "path"]).filter("doc > source.doc").select("doc", "place")
    )
    branches = paths.groupBy("anchor").agg(F.count("*").alias("paths")).filter("paths > 1")
    opened = staged(
        paths.join(branches, "anchor")
        .groupBy(F.col("source.doc").alias("doc"))
        .agg(F.collect_list("source.place").alias("places"))
        .join(texts, "doc")
        .select("doc", "text", "places")
        .mapInArrow(_edge_scan(window), "edge long, doc long, place long"),
        "branch-edges",
    )
    earliest = (
        opened.groupBy("edge").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).filter("first < last")
    )
    single = opened.join(earliest, "edge").filter("doc > first").select("doc", "place")
    return copies.unionByName(single).groupBy("doc").agg(F.collect_list("place").alias("places"))


def _place(starts: np.ndarray, tag: np.ndarray | int, edges: np.ndarray | int) -> np.ndarray:
    """Source coordinate in one long: first word, 24 bits that tell texts of one doc_id apart, edges."""
    return (starts.astype(np.int64) << 32) | (np.asarray(tag, dtype=np.int64) << 8) | np.asarray(edges, dtype=np.int64)


def _tag(text: bytes) -> int:
    return xxhash.xxh32_intdigest(text) & 0xFFFFFF


def _opened_places(places: np.ndarray, text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First words and edge counts of the places that belong to this text."""
    mine = places[(places >> 8) & 0xFFFFFF == _tag(text)]
    return mine >> 32, mine & 0xFF


def _windows_min(values: np.ndarray, length: int) -> np.ndarray:
    """Smallest of every ``length`` consecutive values."""
    count, size, low = len(values) - length + 1, 1, values
    while size * 2 <= length:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    return np.minimum(low[:count], low[length - size : length - size + count])


def _pieces(hashes: np.ndarray, begins: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Pieces of several documents whose word hashes stand in a row.

    ``begins`` holds each document's first index and, last, the total. Returns anchor,
    path, document index, first word in the document, and edge count.
    """
    core = max(1, window * 2 // 5)
    anchors = _windows_min(run_hashes(hashes, core), window - core + 1)
    at = np.arange(len(anchors))
    owner = np.repeat(np.arange(len(begins) - 1), np.diff(begins))[: len(anchors)]
    inside = at + window <= begins[owner + 1]
    fresh = np.ones(len(anchors), dtype=bool)
    fresh[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])
    run_start = np.maximum.accumulate(np.where(fresh, at, 0))
    fresh |= (at - run_start) % LONGEST_PIECE == 0
    starts = np.flatnonzero(fresh & inside)
    # A piece ends where the next begins or its document has no further window.
    following = np.append(np.flatnonzero(fresh), len(anchors))
    ends = np.minimum(following[np.searchsorted(following, starts, side="right")], begins[owner[starts] + 1] - window + 1)
    edges = ends - starts
    totals = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_positioned(hashes), dtype=np.uint64)])
    last = starts + edges + window - 1
    whole = (totals[last] - totals[starts]) * _inverse_powers(starts)
    paths = mixed(whole + edges.astype(np.uint64))
    return anchors[starts], paths, owner[starts], starts - begins[owner[starts]], edges


_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    """base ** 0, 1, 2, ... modulo 2**64."""
    powers = np.full(count, base, dtype=np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers, dtype=np.uint64)


def _positioned(hashes: np.ndarray) -> np.ndarray:
    return mixed(hashes) * _powers(_BASE, len(hashes))


def _inverse_powers(starts: np.ndarray) -> np.ndarray:
    """Shifts a sum of positioned hashes back to position 0, so that equal runs get equal sums."""
    return _powers(_INVERSE, int(starts[-1]) + 1 if len(starts) else 1)[starts]


def _piece_scan(window: int):
    """The pieces of all documents, one row each."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            held, owners, tags, words = [], [], [], 0
            for row, text in enumerate(batch.column(1)):
                raw = text.as_buffer().to_pybytes() if text.is_valid else b""
                hashes = word_hashes(raw.split())
                if len(hashes) >= window:
                    held.append(hashes)
                    owners.append(row)
                    tags.append(_tag(raw))
                    words += len(hashes)
                if words >= WORDS_AT_ONCE:
                    yield _piece_batch(held, ids[owners], tags, window)
                    held, owners, tags, words = [], [], [], 0
            if held:
                yield _piece_batch(held, ids[owners], tags, window)

    return scan


def _piece_batch(held: list[np.ndarray], ids: np.ndarray, tags: list[int], window: int) -> pa.RecordBatch:
    begins = np.concatenate([[0], np.cumsum([len(h) for h in held])])
    anchors, paths, owner, starts, edges = _pieces(np.concatenate(held), begins, window)
    places = _place(starts, np.asarray(tags)[owner], edges)
    columns = [anchors.view(np.int64), paths.view(np.int64), ids[owner], places]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "path", "doc", "place"])


def _edge_scan(window: int):
    """The single edges of the given places, one row each."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[np.ndarray, ...]] = []
            rows = 0
            for doc, text, places in zip(batch.column(0), batch.column(1), batch.column(2)):
                raw = text.as_buffer().to_pybytes() if text.is_valid else b""
                starts, edges = _opened_places(places.values.to_numpy(), raw)
                if not len(starts):
                    continue
                hashes = run_hashes(word_hashes(raw.split()), window)
                at = np.repeat(starts - np.cumsum(edges) + edges, edges) + np.arange(edges.sum())
                found.append((hashes[at], np.full(len(at), doc.as_py()), _place(at, _tag(raw), 1)))
                rows += len(at)
                if rows >= WORDS_AT_ONCE:
                    yield _edge_batch(found)
                    found, rows = [], 0
            if found:
                yield _edge_batch(found)

    return scan


def _edge_batch(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    edge, doc, place = (np.concatenate(c) for c in zip(*found))
    return pa.RecordBatch.from_arrays([pa.array(edge.view(np.int64)), pa.array(doc), pa.array(place)], names=["edge", "doc", "place"])


def _cutter(window: int):
    """Text and repeated places to the text without repeats, its words and the words removed."""

    @F.arrow_udf("text string, n_words long, n_removed long")
    def cut(texts: pa.Array, places: pa.Array) -> pa.Array:
        kept, n_words, n_removed = [], [], []
        for text, where in zip(texts, places):
            if not text.is_valid:
                kept.append(None)
                n_words.append(0)
                n_removed.append(0)
                continue
            raw = text.as_buffer().to_pybytes()
            words = raw.split()
            gone = _covered(word_hashes(words), raw, where.values.to_numpy() if where.is_valid else None, window)
            removed = int(gone.sum())
            kept.append(_without(raw, words, gone) if removed else raw)
            n_words.append(len(words))
            n_removed.append(removed)
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
            names=["text", "n_words", "n_removed"],
        )

    # Spark copies deterministic functions into filters on their result, and would cut every text twice.
    return cut.asNondeterministic()


def _covered(hashes: np.ndarray, raw: bytes, places: np.ndarray | None, window: int) -> np.ndarray:
    """Which words are covered by a repeated window, here or in an earlier document."""
    count = len(hashes)
    if count < window:
        return np.zeros(count, dtype=bool)
    edges = run_hashes(hashes, window)
    order = np.argsort(edges, kind="stable")
    again = order[1:][edges[order[1:]] == edges[order[:-1]]]
    change = np.zeros(count + 1, dtype=np.int64)
    np.add.at(change, again, 1)
    np.add.at(change, again + window, -1)
    if places is not None:
        starts, lengths = _opened_places(places, raw)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + lengths + window - 1, -1)
    return np.cumsum(change[:-1]) > 0


def _without(raw: bytes, words: list[bytes], gone: np.ndarray) -> bytes:
    """The text without the marked words and the white space after each of them."""
    kept, at, begin = [], 0, 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    stops = set(edges.tolist())
    for index, word in enumerate(words):
        found = raw.index(word, at)
        if index in stops:
            if gone[index]:
                kept.append(raw[begin:found])
            else:
                begin = found
        at = found + len(word)
    if not gone[-1]:
        kept.append(raw[begin:])
    return b"".join(kept)

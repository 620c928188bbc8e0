"""Token ids on disk: each document compressed alone with a dictionary all share.

A store is a folder with two Parquet tables. ``dictionary`` holds one row: the zstandard
dictionary, trained on serialized id arrays, and its SHA-256. ``blocks`` holds about a
megabyte of documents per row, in ascending ``doc_id`` order: the compressed arrays back
to back, the byte offset and token count of each, and the hash of the dictionary they
need. One short document is read by decompressing only its own bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from meterlens.llm.sampling import sample_rows
from meterlens.llm.tokens import encoder, tokenizer_file
from meterlens.sources.sinks import new_output_dir, write_table

#: Documents the dictionary is trained on at most, and characters taken of each.
SAMPLE_DOCS, SAMPLE_CHARS = 1000, 16_384
#: Bytes of the dictionary, and of a block's compressed documents, at most (a longer document gets its own block).
DICTIONARY_BYTES, BLOCK_BYTES = 65_536, 1 << 20

_LAST = (1 << 63) - 1
_BLOCKS = (
    "shard int, before long, tokens long, dictionary_sha256 string, doc_ids array<long>, "
    "counts array<long>, offsets array<long>, payload binary"
)


def write_token_store(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of every ``text`` of ``docs``, each closed by ``end_id``, to a new store.

    A null text is empty and has only its end id. A null ``doc_id`` is stored last; rows
    that share one stand side by side. Columns other than these two are ignored.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc"), "text")
    dictionary = _trained_dictionary(texts, tokenizer)
    spark = docs.sparkSession
    digest = hashlib.sha256(dictionary).hexdigest()
    write_table(spark.createDataFrame([(digest, dictionary)], "sha256 string, content binary"), f"{folder}/dictionary")
    ordered = texts.repartitionByRange("doc").sortWithinPartitions("doc", "text")
    write_table(ordered.mapInArrow(_block_writer(tokenizer, end_id, dictionary), _BLOCKS), f"{folder}/blocks")


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every stored document; ids are unsigned 32-bit, little-endian.

    ``start`` counts the ids of all documents before it.
    """
    digest, dictionary = spark.read.parquet(f"{folder}/dictionary").select("sha256", "content").first()
    blocks = spark.read.schema(_BLOCKS).parquet(f"{folder}/blocks")
    totals = blocks.groupBy("shard").agg(F.sum("tokens").alias("tokens"))
    earlier = W.orderBy("shard").rowsBetween(W.unboundedPreceding, -1)
    begins = totals.select("shard", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("begin"))
    opened = blocks.join(begins, "shard").select(
        (F.col("begin") + F.col("before")).alias("start"), "dictionary_sha256", "doc_ids", "counts", "offsets", "payload"
    )
    rows = opened.mapInArrow(_block_reader(digest, bytes(dictionary)), "doc long, start long, n_tokens long, ids binary")
    return rows.select(F.when(F.col("doc") < _LAST, F.col("doc")).alias("doc_id"), "start", "n_tokens", "ids")


def read_document(spark: SparkSession, folder: str, doc_id: int) -> np.ndarray | None:
    """The ids of one document, from its own bytes alone; None if the store lacks it."""
    digest, dictionary = spark.read.parquet(f"{folder}/dictionary").select("sha256", "content").first()
    place = F.array_position("doc_ids", doc_id).cast("int")
    found = (
        spark.read.schema(_BLOCKS)
        .parquet(f"{folder}/blocks")
        .select("*", place.alias("place"))
        .filter("place > 0")
        .select(
            "dictionary_sha256",
            F.expr("counts[place - 1]").alias("count"),
            F.expr("substring(payload, cast(offsets[place - 1] as int) + 1, cast(offsets[place] - offsets[place - 1] as int))").alias("frame"),
        )
        .first()
    )
    if found is None:
        return None
    _check(found["dictionary_sha256"], digest)
    return _ids(_decompressor(bytes(dictionary)).decompress(found["frame"]), found["count"])


def token_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the ids of all documents, read the store back, and list each document's place and checksum."""
    folder = new_output_dir(spark, "token-store")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    write_token_store(docs, folder, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_token_store(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def _trained_dictionary(texts: DataFrame, tokenizer: str) -> bytes:
    """A dictionary from a bounded sample; empty if there is too little to learn from."""
    sample = texts.select(F.substring("text", 1, SAMPLE_CHARS).alias("text"), F.xxhash64("doc").alias("draw"))
    rows = sample_rows(sample, F.col("draw"), SAMPLE_DOCS, "text <> ''").select("text").collect()
    arrays = [_serialized(encoder(tokenizer).encode(row["text"].encode())) for row in rows]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _serialized(packed: bytes) -> bytes:
    """Two bytes an id if all fit, else four."""
    ids = np.frombuffer(packed, "<u4")
    return ids.astype("<u2").tobytes() if not len(ids) or ids.max() < 1 << 16 else packed


def _ids(serialized: bytes, count: int) -> np.ndarray:
    return np.frombuffer(serialized, "<u2" if len(serialized) == 2 * count else "<u4").astype("<u4")


def _check(needed: str, present: str) -> None:
    if needed != present:
        raise ValueError(f"block needs dictionary {needed}, the store has {present}")


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    shared = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
    return zstandard.ZstdCompressor(level=3, write_dict_id=False, **shared)


def _decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor(**({"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}))


def _block_writer(tokenizer: str, end_id: int, dictionary: bytes):
    digest = hashlib.sha256(dictionary).hexdigest()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        words, compressor = encoder(tokenizer), _compressor(dictionary)
        end = np.array([end_id], "<u4").tobytes()
        ids, counts, frames, size = [], [], [], 0

        def block() -> pa.RecordBatch:
            offsets = np.concatenate([[0], np.cumsum([len(f) for f in frames])]).tolist()
            row = {
                "shard": shard, "before": before, "tokens": sum(counts), "dictionary_sha256": digest,
                "doc_ids": ids, "counts": counts, "offsets": offsets, "payload": b"".join(frames),
            }
            return pa.RecordBatch.from_pylist([row], schema=_BLOCK_SCHEMA)

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packed = words.encode(text.as_buffer().to_pybytes() if text.is_valid else b"") + end
                frame = compressor.compress(_serialized(packed))
                if frames and size + len(frame) > BLOCK_BYTES:
                    yield block()
                    before += sum(counts)
                    ids, counts, frames, size = [], [], [], 0
                ids.append(doc)
                counts.append(len(packed) // 4)
                frames.append(frame)
                size += len(frame)
        if frames:
            yield block()

    return write


_BLOCK_SCHEMA = pa.schema(
    [
        ("shard", pa.int32()), ("before", pa.int64()), ("tokens", pa.int64()), ("dictionary_sha256", pa.string()),
        ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())), ("payload", pa.binary()),
    ]
)


def _block_reader(digest: str, dictionary: bytes):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = _decompressor(dictionary)
        for batch in batches:
            for start, needed, ids, counts, offsets, payload in zip(*batch.columns):
                _check(needed.as_py(), digest)
                counts, offsets = counts.values.to_numpy(), offsets.values.to_numpy()
                held = memoryview(payload.as_buffer())
                arrays = [
                    _ids(decompressor.decompress(held[a:b]), n).tobytes() for a, b, n in zip(offsets, offsets[1:], counts)
                ]
                starts = start.as_py() + np.cumsum(counts) - counts
                columns = [ids.values, pa.array(starts), pa.array(counts), pa.array(arrays, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc", "start", "n_tokens", "ids"])

    return read

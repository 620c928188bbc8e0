"""Packing tokenized documents into training sequences of fixed length.

Best fit with a bounded number of open sequences: a bitset has a bit for every amount of
free space that some open sequence has, so the tightest fit for a piece is the lowest set
bit at or above its length. When too many are open, the fullest closes. Each task packs
its own documents; what is still open at its end is packed again together with the open
rest of neighbouring tasks.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.staging import staged
from meterlens.llm.tokens import encoder, tokenizer_file

#: Tokens in a sequence.
SEQUENCE_TOKENS = 2048
#: Sequences that a task holds open.
OPEN_SEQUENCES = 1024
#: Documents whose pieces are sorted by length before they are placed.
DOCS_AT_ONCE = 2500
#: Tasks whose open rest is packed together.
TASKS_TOGETHER = 16

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, open boolean"


class BestFit:
    """Open sequences by free space. ``place`` returns (sequence, offset) for a piece."""

    def __init__(self, capacity: int, most_open: int):
        self.capacity, self.most_open = capacity, most_open
        self.opened = 0
        self._spaces = 0
        self._by_space: dict[int, list[int]] = defaultdict(list)
        self._held = 0

    def place(self, length: int) -> tuple[int, int]:
        fitting = self._spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.capacity, self.opened
            self.opened += 1
        if space > length:
            if self._held == self.most_open:
                self._take((self._spaces & -self._spaces).bit_length() - 1)
            self._by_space[space - length].append(sequence)
            self._spaces |= 1 << (space - length)
            self._held += 1
        return sequence, self.capacity - space

    def still_open(self) -> set[int]:
        return {sequence for held in self._by_space.values() for sequence in held}

    def _take(self, space: int) -> int:
        held = self._by_space[space]
        sequence = held.pop()
        if not held:
            self._spaces &= ~(1 << space)
        self._held -= 1
        return sequence


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, length: int = SEQUENCE_TOKENS, with_ids: bool = True
) -> DataFrame:
    """One row per piece of a document: where its tokens lie in which sequence.

    Every text is encoded and closed by ``end_id``; a null text is empty. Only documents
    longer than a sequence are cut, so that all pieces but the first are full. Columns:
    doc_id (may be null or repeat, as in ``docs``), piece, start (the document's ids before
    it), length, ids_crc32, sequence_id, offset and, if asked for, ids (unsigned 32-bit,
    little-endian). Other columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = _PIECES + (", ids binary" if with_ids else "")
    pieces = staged(texts.mapInArrow(_packer(tokenizer, end_id, length, with_ids), schema), "packed-pieces")
    rest = (
        pieces.filter("open")
        .select("sequence_id", "offset", "length", F.expr(f"(sequence_id >> 32) div {TASKS_TOGETHER}").alias("together"))
        .groupBy("together")
        .applyInArrow(_repack(length), "sequence_id long, offset long, new_sequence long, new_offset long")
    )
    moved = pieces.filter("open").join(rest, ["sequence_id", "offset"])
    columns = [c for c in pieces.columns if c != "open"]
    changed = {"sequence_id": F.col("new_sequence"), "offset": F.col("new_offset")}
    return pieces.filter("not open").select(columns).unionByName(
        moved.select(*(changed.get(c, F.col(c)).alias(c) for c in columns))
    )


def best_fit_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens and list where every piece lies."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, with_ids=False)


def _packer(tokenizer: str, end_id: int, length: int, with_ids: bool):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        first = TaskContext.get().partitionId() << 32
        bins = BestFit(length, OPEN_SEQUENCES)
        waiting: list[dict] = []
        for batch in (b.slice(at, DOCS_AT_ONCE) for b in batches for at in range(0, b.num_rows, DOCS_AT_ONCE)):
            pieces = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packed = words.encode(text.as_buffer().to_pybytes() if text.is_valid else b"") + end
                pieces += _cut(doc, packed, length)
            # Long pieces first: short ones then fill what is left.
            pieces.sort(key=lambda piece: -piece["length"])
            for piece in pieces:
                sequence, piece["offset"] = bins.place(piece["length"])
                piece["sequence_id"] = first + sequence
                if not with_ids:
                    del piece["ids"]
            open_now = {first + sequence for sequence in bins.still_open()}
            waiting += pieces
            done = [piece | {"open": False} for piece in waiting if piece["sequence_id"] not in open_now]
            waiting = [piece for piece in waiting if piece["sequence_id"] in open_now]
            yield _piece_batch(done, with_ids)
        yield _piece_batch([piece | {"open": True} for piece in waiting], with_ids)

    return pack


def _cut(doc: int | None, packed: bytes, length: int) -> list[dict]:
    """Pieces of a document's ids; the first takes what is over after full ones."""
    total = len(packed) // 4
    begins = [0, *range((total - 1) % length + 1, total, length)]
    pieces = []
    for number, (begin, end) in enumerate(zip(begins, [*begins[1:], total])):
        ids = packed[4 * begin : 4 * end]
        pieces.append(
            {"doc_id": doc, "piece": number, "start": begin, "length": end - begin, "ids_crc32": zlib.crc32(ids), "ids": ids}
        )
    return pieces


def _piece_batch(pieces: list[dict], with_ids: bool) -> pa.RecordBatch:
    fields = [
        ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
        ("ids_crc32", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("open", pa.bool_()),
    ]
    return pa.RecordBatch.from_pylist(pieces, schema=pa.schema(fields + [("ids", pa.binary())] * with_ids))


def _repack(length: int):
    """New places for the pieces of sequences that tasks left open; numbers continue below zero."""

    def repack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("sequence_id", "ascending"), ("offset", "ascending")])
        bins = BestFit(length, table.num_rows + 1)
        places = [bins.place(n) for n in table.column("length").to_pylist()]
        first = -((table.column("together")[0].as_py() + 1) << 32)
        return pa.table(
            {
                "sequence_id": table.column("sequence_id"),
                "offset": table.column("offset"),
                "new_sequence": pa.array([first + sequence for sequence, _ in places], pa.int64()),
                "new_offset": pa.array([offset for _, offset in places], pa.int64()),
            }
        )

    return repack

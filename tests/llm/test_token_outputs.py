"""Stores, packings and length totals of small invented texts, checked against plain encoding."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from meterlens.llm import token_store
from meterlens.llm.packing import BestFit, pack_documents
from meterlens.llm.token_counts import context_totals, length_histogram
from meterlens.llm.tokens import tokenizer_file

WORDS, BYTES = tokenizer_file("word_bpe_49k.json"), tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    texts = [" ".join(draw.choices(["meter", "reads", "the", "hour,", "énergie", "x9"], k=draw.choice([0, 1, 30, 300, 900]))) for _ in range(120)]
    return [(7 * i % 131, t) for i, t in enumerate(texts)] + [(200, None), (201, ""), (202, "word " * 5000), (None, "no id")]


def encoded(path, text, end):
    return [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, end]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(d, t, "x", 3) for d, t in rows], "doc_id long, text string, ids string, start int").repartition(3).cache()


def test_store_round_trip(spark, docs, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "BLOCK_BYTES", 2000)
    folder = str(tmp_path / "store")
    token_store.write_token_store(docs, folder, WORDS, 2)
    stored = sorted(token_store.read_token_store(spark, folder).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in stored] == [*sorted(d for d, _ in rows if d is not None), None]
    before, texts = 0, dict(rows)
    for r in stored:
        ids = encoded(WORDS, texts[r["doc_id"]], 2)
        assert (r["start"], r["n_tokens"], np.frombuffer(r["ids"], "<u4").tolist()) == (before, len(ids), ids)
        before += len(ids)
    assert token_store.read_document(spark, folder, 202).tolist() == encoded(WORDS, texts[202], 2)
    assert token_store.read_document(spark, folder, 9999) is None


def test_packing(spark, docs, rows):
    length = 256
    pieces = pack_documents(docs, BYTES, 0, length).collect()
    by_sequence, by_doc = {}, {}
    for p in pieces:
        by_sequence.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
        by_doc.setdefault(p["doc_id"], []).append(p)
        assert zlib.crc32(p["ids"]) == p["ids_crc32"]
    for places in by_sequence.values():
        end = 0
        for offset, n in sorted(places):
            assert offset == end
            end += n
        assert end <= length
    assert len(by_doc) == len(rows)
    for d, text in rows:
        parts, ids = sorted(by_doc[d], key=lambda p: p["piece"]), encoded(BYTES, text, 0)
        assert np.frombuffer(b"".join(p["ids"] for p in parts), "<u4").tolist() == ids
        assert len(parts) == -(-len(ids) // length)
        assert [p["start"] for p in parts] == [0, *np.cumsum([p["length"] for p in parts])[:-1]]
    total = sum(p["length"] for p in pieces)
    assert len(by_sequence) <= 1.05 * total / length + 1


def test_fullest_sequence_closes_first():
    bins = BestFit(10, most_open=2)
    assert [bins.place(n) for n in (6, 7, 8)] == [(0, 0), (1, 0), (2, 0)]
    assert bins.still_open() == {0, 2}
    assert bins.place(2) == (2, 8)


def test_length_totals(docs, rows):
    lengths = sorted(len(encoded(BYTES, t, 0)) - 1 for _, t in rows)
    totals = context_totals(length_histogram(docs, BYTES)).collect()
    assert sorted(r["length"] for r in totals) == sorted(set(lengths))
    for r in totals:
        limit = r["length"]
        assert r["documents"] == lengths.count(limit)
        assert r["documents_over"] == sum(n > limit for n in lengths)
        assert r["tokens_within"] == sum(min(n, limit) for n in lengths)
        assert r["tokens_lost"] == sum(lengths) - r["tokens_within"]
        assert r["share"] == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    token_store.write_token_store(none, str(tmp_path / "store"), WORDS, 2)
    assert token_store.read_token_store(spark, str(tmp_path / "store")).count() == 0
    assert pack_documents(none, BYTES, 0).count() == 0
    assert context_totals(length_histogram(none, BYTES)).count() == 0

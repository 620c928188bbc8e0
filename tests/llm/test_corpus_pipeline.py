"""The whole pipeline over a small invented corpus with planted junk, copies and passages."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from meterlens.llm.tokens import tokenizer_file


def test_stages(spark, tmp_path):
    draw = random.Random(6)
    words = lambda n: " ".join(f"word{draw.randint(0, 3000)}" for _ in range(n))
    passage = words(70)
    clean = {i: words(120) for i in range(40)}
    rows = [(i, t, "en", f"s{i % 2}", len(t)) for i, t in clean.items()]
    rows += [(100 + i, f"{words(80)} {passage} {words(80)}", "en", "s0", 5) for i in range(3)]
    rows += [(200, clean[3] + " more", "en", "s1", 5), (201, "junk " * 400, None, None, 5), (202, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    columns, after = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).cache()
        after[name] = docs.collect()
        assert name == "packing" or docs.columns == columns
    ids = {name: {r["doc_id"] for r in kept} for name, kept in after.items()}
    assert ids["quality rules"] == {*clean, 100, 101, 102, 200}
    assert ids["near duplicates"] == {*clean, 100, 101, 102}
    cut = {r["doc_id"]: r["text"] for r in after["repeated passages"]}
    assert passage in cut[100] and all(passage[:30] not in cut[i] for i in (101, 102))
    assert all(cut[i] == t for i, t in clean.items())
    packed = b"".join(r["ids"] for r in sorted(after["packing"], key=lambda r: (r["sequence_id"], r["offset"])))
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    texts = tokenizer.decode(np.frombuffer(packed, "<u4").tolist()).split("!")
    assert sorted(t for t in texts if t) == sorted(r["text"] for r in after["source mix"])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(after["packing"])

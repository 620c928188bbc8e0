"""Held-out accuracy of language prediction, and search results against all inner products."""

from __future__ import annotations

import random

import numpy as np
import pytest

from meterlens.llm import vector_search
from meterlens.llm.language_id import predict_language, train

SYLLABLES = {
    "aa": ["the", "ing", "wh", "er", "ou"], "bb": ["sch", "ein", "ü", "keit", "er"], "cc": ["é", "eau", "que", "oi", "er"],
}


def invented(seed, n):
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        lang = draw.choice(list(SYLLABLES))
        words = ["".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(draw.randint(5, 80))]
        rows.append((i, " ".join(words), lang, "old"))
    return rows


def test_held_out_accuracy(spark):
    schema = "doc_id long, text string, lang string, score string"
    model = train(spark.createDataFrame([*invented(1, 200), (900, None, "aa", ""), (901, "x", None, "")], schema))
    probabilities = np.exp2(-model.bits.reshape(-1, model.symbol.max() + 1, 3).astype(float)).sum(axis=1)
    assert probabilities == pytest.approx(np.ones_like(probabilities), abs=1e-4)
    odd = [(800, None, "aa", ""), (801, "", None, ""), (802, "12 _ ... 3", "bb", ""), (803, "漢字", None, ""), (804, "schein " * 40_000, None, "")]
    result = {r["doc_id"]: r for r in predict_language(spark.createDataFrame([*invented(2, 150), *odd], schema), model).collect()}
    assert all(result[i]["lang_pred"] == "und" and result[i]["score"] == 0 for i in (800, 801, 802))
    assert result[803]["lang_pred"] in SYLLABLES and result[804]["lang_pred"] == "bb"
    right = sum(result[i]["lang_pred"] == lang for i, _, lang, _ in invented(2, 150))
    assert right >= 147
    assert all(0 <= r["score"] <= 1 for r in result.values())


def test_nothing_learned(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    rows = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    assert predict_language(rows, train(none)).first()["lang_pred"] == "und"
    assert predict_language(none, train(none)).count() == 0


@pytest.mark.parametrize("scale", [100, 1 << 28])
def test_search_equals_all_products(spark, monkeypatch, scale):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 90)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 9)
    draw = np.random.default_rng(4)
    values = draw.integers(-scale, scale, (300, 7)).tolist()
    values[40:200] = [values[40]] * 160
    vectors = dict(enumerate(values)) | {500: None, 501: [1, 2], 502: [], 503: [3, 4], 504: [5]}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, values array<long>")
    result = vector_search.search(df.filter("vec_id % 10 = 0 or vec_id > 499"), df).collect()
    found = {}
    for r in sorted(result, key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    for q, v in vectors.items():
        if v and (q % 10 == 0 or q > 499):
            scores = [(i, sum(a * b for a, b in zip(v, w))) for i, w in vectors.items() if w and i != q and len(w) == len(v)]
            assert found.get(q, []) == sorted(scores, key=lambda s: (-s[1], s[0]))[:5]


def test_components_in_steps(spark, tmp_path):
    rows = [(0, [0.5, -0.001]), (1, [1.0, 1.0]), (2, [float("nan"), 1.0]), (3, [None, 1.0]), (4, None), (50, [float("inf"), 0.0]), (5, [-1.0, 0.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    result = [tuple(r) for r in vector_search.vector_search(spark, str(tmp_path)).orderBy("rank").collect()]
    assert result == [(0, 1, 1, 128 * 256 - 256), (0, 2, 5, -128 * 256)]

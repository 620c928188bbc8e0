"""Near-duplicate groups against a brute-force comparison of all pairs of small invented texts."""

from __future__ import annotations

import random
import re

import pytest

from meterlens.llm import near_dedup
from meterlens.llm.near_dedup import mark_near_duplicates


def brute_force(rows, length, percent=80):
    """doc_id -> (set size, smallest doc_id reachable)."""
    sets = {}
    for d, t in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        size = min(length, len(words))
        sets[d] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()
    group = {d: d for d in sets}
    ids = sorted(sets)
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if a < b and group[a] != group[b] and sets[a]:
                    both = len(sets[a] & sets[b])
                    if both and both * 100 >= percent * len(sets[a] | sets[b]):
                        group[a] = group[b] = min(group[a], group[b])
                        changed = True
    return {d: (len(sets[d]), group[d]) for d in ids}


def families(seed, copies):
    """Random texts with exact copies and copies that change some of their words."""
    draw = random.Random(seed)
    texts = []
    for _ in range(12):
        base = [f"W{draw.randint(0, 400)}" for _ in range(draw.choice([1, 2, 5, 60, 150]))]
        for _ in range(copies):
            rate = draw.choice([0, 0, 0.01, 0.03, 0.05, 0.06])
            texts.append(" ".join(f"n{draw.random()}" if draw.random() < rate else w for w in base))
    draw.shuffle(texts)
    return [(i * 2, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize(("seed", "length", "block"), [(1, 2, 2048), (2, 5, 2048), (3, 2, 4)])
def test_equals_brute_force(spark, monkeypatch, seed, length, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    rows = families(seed, 12) + [(1001, None), (1003, ""), (1005, " \n"), (1007, ""), (1009, "W1"), (1011, "w1")]
    expected = brute_force(rows, length)
    docs = spark.createDataFrame([(d, t, 1, "x") for d, t in rows], "doc_id long, text string, size int, kept string")
    result = mark_near_duplicates(docs, length).collect()
    assert len(result) == len(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in result} == expected
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) and r["size"] == 1 for r in result)


def test_repeated_and_null_ids(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (1, "other words here"), (None, "a b c d e f"), (None, "alone"), (4, "A B c d e f")]
    result = mark_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = sorted(((r["doc_id"] or -1, r["text"], r["component_id"], r["kept"]) for r in result), key=str)
    assert found == sorted(
        [
            (1, "a b c d e f", 1, True), (1, "a b c d e f", 1, True), (1, "other words here", 1, True),
            (-1, "a b c d e f", 1, False), (-1, "alone", None, True), (4, "A B c d e f", 1, False),
        ],
        key=str,
    )


def test_empty_table(spark):
    result = mark_near_duplicates(spark.createDataFrame([], "doc_id long, text string"))
    assert result.columns == ["doc_id", "text", "n_shingles", "component_id", "kept"]
    assert result.count() == 0


def test_groups_of_a_table_with_null_ids(spark, tmp_path):
    rows = [(3, "a b c d e f"), (None, "a b c d e f"), (None, "alone"), (5, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {tuple(r) for r in near_dedup.near_dedup(spark, str(tmp_path)).collect()}
    assert found == {(3, 5, 3, True), (None, 5, 3, False), (None, 1, None, True), (5, 0, 5, True)}

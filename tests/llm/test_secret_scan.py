"""Secrets against a plain search with Python's patterns. All credentials here are made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from meterlens.llm import secret_scan
from meterlens.llm.secret_scan import CLASSES, HARMLESS, KNOWN_FORMS, find_secrets

KEY = "Zk3vQ9xT7bLmP2sWc8RdY5hN"
TEXTS = [
    None,
    "",
    "nothing to see",
    "é漢😀 Password: 'abcdefghijkl' and token=short then API_KEY = " + KEY,
    "password: token: abcdefghijklmnop",
    "AKIAABCDEFGHIJKLMN AKIASHORT xAKIA0123456789ABCD " + "0af9" * 4 + " " + "a" * 15,
    "key " + KEY + " key " + KEY + "\n" + KEY,
    "id 123e4567-e89b-12d3-a456-426614174000 EXAMPLE" + KEY,
    "donaudampfschifffahrtsgesellschaft " + "A1" * 20,
    "9F86D081884C7D659A2FEAA0C55AD015 0A1B",
    ("é token=" + KEY + " ") * 3000,
]


def entropy(window: str) -> float:
    return -sum(n / len(window) * math.log2(n / len(window)) for n in Counter(window).values())


def expected(text: str | None) -> list[tuple]:
    text, found = text or "", []
    for order, (kind, (pattern, group, least)) in enumerate(KNOWN_FORMS.items()):
        found += [(m.start(), order, m.end(), kind) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    hexes = {(start, end) for start, _, end, kind in found if kind == "hex"}
    random = set()
    for c in CLASSES:
        for m in re.finditer(c.pattern, text):
            bits = max(entropy(m[0][i : i + c.window]) for i in range(len(m[0]) - c.window + 1))
            if bits > c.most_bits and not any(re.search(p, m[0]) for p in HARMLESS):
                random.add(m.span())
    found += [(start, len(KNOWN_FORMS), end, "entropy") for start, end in random - hexes]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


@pytest.mark.parametrize("block", [2, 512])
def test_equals_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(secret_scan, "_BLOCK", block)
    texts = TEXTS if block > 2 else TEXTS[:-1]
    docs = spark.createDataFrame([(i, t, "old", i) for i, t in enumerate(texts)], "doc_id int, text string, secrets string, `a.b` int")
    rows = find_secrets(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [tuple(s) for s in row["secrets"]] == expected(row["text"])
        assert row["a.b"] == row["doc_id"]
    kinds = Counter(s["kind"] for row in rows for s in row["secrets"])
    assert set(kinds) == {*KNOWN_FORMS, "entropy"}


def test_no_rows_and_repeated_rows(spark):
    schema = "doc_id int, text string"
    assert find_secrets(spark.createDataFrame([], schema)).count() == 0
    rows = find_secrets(spark.createDataFrame([(None, TEXTS[6])] * 3, schema)).collect()
    assert len(rows) == 3 and all(len(r["secrets"]) == 3 for r in rows)


def test_digest_columns(spark, tmp_path):
    import hashlib

    texts = [t for t in TEXTS[:-1]]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for row in secret_scan.secret_scan(spark, str(tmp_path)).collect():
        found = expected(texts[row["doc_id"]])
        listed = ",".join(f"{k}:{s}:{e}" for k, s, e in found if k != "entropy")
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert row["spans"] == ",".join(f"{k}:{s}:{e}" for k, s, e in found)
        assert (row["n_assign"], row["n_access"], row["n_hex"]) == tuple(sum(k == kind for k, *_ in found) for kind in KNOWN_FORMS)

"""Alignments equal those of whole texts, encoded and linked token by token."""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from meterlens.llm import token_alignment as ta
from meterlens.llm.tokens import tokenizer_file

A, B = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
TEXTS = [
    None,
    "",
    " ",
    "x",
    "The cat sat on the mat.\nThe cat's hat  was 42.5\t kg ",
    "  naïve café 漢字かな 😀😀 don't <|endoftext|> </s> <0x41>",
    "a ▁ sign that one of them writes as a space",
    "The cat sat on the mat.",
    "The cat sat on the mat.",
    "unbelievable internationalization==========-----------   ",
    "\n\nthe the the THE the the \x00 \x1f x",
    "漢" * 300,
    "word " * 20_000,
]


@cache
def tokenizers():
    byte_level = Tokenizer.from_file(A)
    byte_level.encode_special_tokens = True
    return byte_level, SentencePieceProcessor(model_file=B)


def whole(text):
    """Ends and ids of both tokenizers over a whole text, as (a ids, b ids) of each group."""
    if not text:
        return []
    byte_level, pieces = tokenizers()
    a, b = byte_level.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    symbols = ta._byte_symbols()
    bytes_a = [bytes(symbols[ch] for ch in byte_level.id_to_token(x)) for x in a]
    bytes_b = [bytes([int(p[3:5], 16)]) if pieces.is_byte(x) else p.replace("▁", " ").encode() for x in b for p in [pieces.id_to_piece(x)]]
    if b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
        return []
    groups, i, j, at_a, at_b = [([], [])], 0, 0, 0, 0
    while i < len(a) or j < len(b):
        if at_a <= at_b and i < len(a):
            at_a += len(bytes_a[i])
            groups[-1][0].append(a[i])
            i += 1
        else:
            at_b += len(bytes_b[j])
            groups[-1][1].append(b[j])
            j += 1
        if at_a == at_b:
            groups.append(([], []))
    return groups[:-1]


def written(groups):
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)


@pytest.mark.parametrize("size", [30, 4_000_000])
def test_equals_whole_texts(spark, monkeypatch, size):
    monkeypatch.setattr(ta, "CHUNK_CHARACTERS", size)
    texts = TEXTS if size > 30 else TEXTS[:-2]
    groups = [whole(t) for t in texts]
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    docs = Counter(pair for found in links for pair in found)
    best = defaultdict(int)
    for (a, _), n in docs.items():
        best[a] = max(best[a], n)
    rows = spark.createDataFrame([(i, t, "old", 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, groups string, chunk int, `odd name.` int")
    result = {r["doc_id"]: r for r in ta.align_tokens(rows, A, B).collect()}
    assert len(result) == len(texts)
    for i, g in enumerate(groups):
        row = result[i]
        assert row["groups"] == written(g) and row["chunk"] == 1
        assert (row["n_a"], row["n_b"], row["n_groups"]) == (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g))
        assert row["n_links"] == sum(links[i].values())
        assert row["count_sum"] == sum(n * docs[pair] for pair, n in links[i].items())
        assert row["n_best"] == sum(n for pair, n in links[i].items() if docs[pair] == best[pair[0]])


PIECES = ["the", "Don't", "é", "42", "...", " ", " ", "  ", "\n", "\t", "\x1f", "\x85", "　", "̈", "▁", "漢字", "ﬁ", "===="]


@given(text=st.one_of(st.lists(st.sampled_from(PIECES), max_size=14).map("".join), st.text(max_size=30)))
@settings(max_examples=300, deadline=None)
def test_words_in_a_row(text):
    words = ta._words(A, B)
    numbers, _ = words.of([text, "other words " + text + " end"])
    assert ("" if numbers is None else ";".join(words.groups[n] for n in numbers)) == written(whole(text))


def test_memory_is_emptied(monkeypatch):
    monkeypatch.setattr(ta, "REMEMBERED_WORDS", 3)
    words = ta.Words(A, B)
    for text in TEXTS[4:8] * 2:
        (numbers,) = words.of([text])
        assert ("" if numbers is None else ";".join(words.groups[n] for n in numbers)) == written(whole(text))


def test_texts_are_read_once(spark, small_dir):
    # What is left to do after the links are stored needs neither texts nor tokenizers.
    files = ta.token_alignment(spark, small_dir).inputFiles()
    assert files and not [f for f in files if "documents.parquet" in f]


def test_only_kept_columns(spark):
    rows = spark.createDataFrame([(1, "The cat sat."), (2, None)], "doc_id long, text string")
    found = ta.align_tokens(rows, A, B, "doc_id", "n_links").orderBy("doc_id")
    everything = ta.align_tokens(rows, A, B).orderBy("doc_id").select(*found.columns)
    assert found.columns == ["doc_id", "n_links", "n_best", "count_sum"]
    assert found.collect() == everything.collect()


def test_no_rows(spark):
    assert ta.align_tokens(spark.createDataFrame([], "doc_id long, text string"), A, B).count() == 0

"""Word-by-word encoding gives the ids that the tokenizer gives for whole texts."""

from __future__ import annotations

from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterlens.llm.tokens import encoder, tokenizer_file

PIECES = ["the", "The", "don't", "é", "é", "42", "...", " ", " ", "  ", "\n", "\t", " ", "\x1f", "\x85", "　", "̈", "<|endoftext|>", "<|EndOfText|>", "<|", "endoftext", "###", "$.", "'", "`{~", "漢字", "İ", "Σ"]


@cache
def _tokenizer(name):
    return Tokenizer.from_file(tokenizer_file(name))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@given(text=st.one_of(st.lists(st.sampled_from(PIECES), max_size=12).map("".join), st.text(max_size=30)))
@settings(max_examples=600, deadline=None)
def test_equals_whole_text(name, text):
    ids = np.frombuffer(encoder(tokenizer_file(name)).encode(text.encode()), "<u4").tolist()
    assert ids == _tokenizer(name).encode(text, add_special_tokens=False).ids

"""Token ids of whole texts, with the tokens of each word remembered.

Both supported kinds of tokenizer split a text at white space before they merge
anything, so a text's ids are the ids of its words in a row. Most words of a corpus
come again and again; looking them up costs a tenth of encoding them anew.
"""

from __future__ import annotations

import os
import re
from array import array

from tokenizers import Tokenizer

#: Words whose ids a worker remembers; the memory is emptied when full.
REMEMBERED_WORDS = 500_000


#: Words made of Latin letters and perhaps one run of ASCII marks, without the apostrophes that both
#: kinds of tokenizer treat apart; other words take the tokenizer's full path.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-Þß-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def _byte_symbols() -> dict[int, str]:
    """Byte-level vocabularies write a byte that is no visible character as one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(0x100 + place) for place, byte in enumerate(hidden)}


_BYTE_SYMBOLS = _byte_symbols()


class WordwiseEncoder:
    """Encodes UTF-8 texts to unsigned 32-bit ids in the machine's (little-endian) order, without special tokens.

    ``path`` names a tokenizer file that either drops white space or, as byte-level
    ones do, joins a space to the word behind it. Strings of special tokens inside a text
    become these tokens, as the tokenizer does by itself.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._special = [token.content.encode().lower() for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._keeps_spaces = self._ids("x") != self._ids(" x")
        self._merge = self._tokenizer.model.tokenize
        self._known = _Known(self, b" " if self._keeps_spaces else b"")

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def packed(self, text: bytes) -> bytes:
        """The ids of ``text``, 4 bytes each."""
        return array("I", self._ids(text.decode("utf-8", "replace"))).tobytes()

    def merged(self, piece: str) -> bytes:
        """The ids of one piece that needs no further splitting."""
        if not self._keeps_spaces:
            piece = piece.lower()
        if not piece.isascii():
            piece = piece.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
        elif self._keeps_spaces:
            piece = piece.replace(" ", _BYTE_SYMBOLS[0x20])
        return array("I", [token.id for token in self._merge(piece)]).tobytes()

    def encode(self, text: bytes) -> bytes:
        """The same as ``packed``, word by word where that is exact."""
        if not text:
            return b""
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        lowered = text.lower()
        if any(map(lowered.__contains__, self._special)):
            return self.packed(text)
        if not self._keeps_spaces:
            return b"".join(map(self._known.__getitem__, lowered.split()))
        first, *rest = text.split(b" ")
        try:
            return b"".join([self.packed(first), *map(self._known.__getitem__, rest)])
        except _SpacesMeet:
            return self.packed(text)


class _SpacesMeet(Exception):
    """White space next to a space: how it splits depends on its neighbours."""


class _Known(dict):
    def __init__(self, encoder: WordwiseEncoder, before: bytes):
        super().__init__()
        self._encoder, self._before = encoder, before.decode()
        self._marks: dict[str, bytes] = {}

    def clear(self) -> None:
        super().clear()
        self._marks.clear()

    def __missing__(self, word: bytes) -> bytes:
        if word.isalpha():
            ids = self[word] = self._encoder.merged(self._before + word.decode())
            return ids
        text = word.decode("utf-8", "replace")
        if self._before and not text[:1].strip():
            raise _SpacesMeet
        plain = _PLAIN.fullmatch(text)
        ids = self._plain(*plain.groups()) if plain else self._encoder.packed(self._before.encode() + word)
        self[word] = ids
        return ids

    def _plain(self, letters: str, mark: str) -> bytes:
        """Ids of Latin letters and a mark behind them: two pieces to either kind of tokenizer."""
        if mark:
            if mark not in self._marks:
                self._marks[mark] = self._encoder.packed(mark.encode())
            return self[letters.encode()] + self._marks[mark]
        return self._encoder.merged(self._before + letters)


_encoders: dict[str, WordwiseEncoder] = {}


def encoder(path: str) -> WordwiseEncoder:
    """The worker's encoder for a tokenizer file, loaded once."""
    if path not in _encoders:
        _encoders[path] = WordwiseEncoder(path)
    return _encoders[path]


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)

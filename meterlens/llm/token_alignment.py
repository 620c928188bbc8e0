"""Which tokens of one tokenizer stand for which tokens of another.

Both id lists of a text are laid over its bytes. Where a token of each ends at the same
byte, the text is cut; the ids between two cuts form a group, and all tokens of a group are
linked with each other. Over the whole corpus each linked pair of ids is counted by the
documents that hold it, and every document's links are judged by these counts.

Neither tokenizer merges across a space between two other characters, so the tokens of a
text are those of its words in a row. Documents are gathered in chunks of a few megabytes,
and only words that the worker doesn't know yet are encoded and aligned. Every text is
encoded once: its links are stored, and the corpus-wide counts are brought to them.
"""

from __future__ import annotations

import json
import os
import re
from functools import cache, lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from meterlens.llm.staging import quoted, staged
from meterlens.llm.tokens import tokenizer_file

#: Characters of text in one chunk, about; what a task holds at a time.
CHUNK_CHARACTERS = 4_000_000

#: Words that a worker remembers; the memory is emptied when full.
REMEMBERED_WORDS = 400_000

#: The lower half of a number that holds two ids.
_LOW = 0xFFFFFFFF
#: Words encoded in one call.
_AT_ONCE = 2000
#: A space that both tokenizers join to the word behind it, whatever stands around.
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_RESULTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
#: Results that need no other text.
_OWN_RESULTS = _RESULTS[:4]
#: A chunk numbers its pairs. Each text has its pairs' numbers and how often it holds them; the
#: chunk's first text also has the pairs and how many of the chunk's texts hold each.
_LINKS = "chunk long, pairs array<int>, times array<long>, held array<struct<a: int, b: int, docs: long>>"


def align_tokens(docs: DataFrame, path_a: str, path_b: str, *keep: str | Column) -> DataFrame:
    """``docs`` plus what its tokens under two tokenizers have in common.

    ``path_a`` names a byte-level tokenizer file, ``path_b`` a sentencepiece model; both see
    the text with a space before it. New columns: ``n_a``, ``n_b``, ``n_groups``,
    ``n_links``, ``n_best`` (links whose pair is in as many documents as any pair of the
    same first id), ``count_sum`` (documents of the pair, added up over the links) and
    ``groups``, such as ``12,7|9;5|6,6``. A text that is null, empty or not given back byte
    by byte by both tokenizers has no tokens: zeros and an empty string. Repeated rows are
    documents of their own. Columns with the new names are replaced; others pass through.

    All but ``n_best`` and ``count_sum`` is stored before the links are judged. ``keep`` says
    what of it the result needs, as column names or expressions; without it, everything.
    """
    names = [c for c in docs.columns if c not in (*_RESULTS, "groups")]
    whole = F.struct(*map(quoted, names))
    others = docs.drop("text").columns
    text_at = next(i for i, c in enumerate(names) if c not in others)
    characters = docs.agg(F.sum(F.char_length("text"))).first()[0] or 0
    chunks = -(-characters // CHUNK_CHARACTERS) or 1
    chunk = F.pmod(F.xxhash64(*(F.col(quoted(f.name)) for f in docs.schema if _hashable(f))), F.lit(chunks))
    placed = docs.select(chunk.alias("chunk"), whole.alias("row"))

    numbers = [T.StructField(c, T.LongType()) for c in _OWN_RESULTS]
    links = T.StructField("_token_links", T.StructType.fromDDL(_LINKS))
    found = T.StructType([placed.schema["row"], *numbers, T.StructField("groups", T.StringType()), links])
    linked = placed.groupBy("chunk").applyInArrow(_linked_texts(path_a, path_b, text_at), found)
    linked = linked.select(*(f"row.{quoted(c)}" for c in names), *_OWN_RESULTS, "groups", "_token_links")
    kept = F.struct(*(keep or map(quoted, linked.columns[:-1])))
    linked = staged(linked.select(kept.alias("row"), "_token_links.*"), "token-links")

    held = linked.select(F.col("chunk").alias("of"), F.posexplode("held").alias("pair", "held")).select("of", "pair", "held.*")
    counts = held.groupBy("a", "b").agg(F.sum("docs").alias("docs"))
    best = F.col("docs") == F.max("docs").over(Window.partitionBy("a"))
    wanted = held.select("of", "pair", "a", "b").join(counts.withColumn("best", best), ["a", "b"])

    judged = T.StructType([linked.schema["row"], *(T.StructField(c, T.LongType()) for c in ("n_best", "count_sum"))])
    texts = linked.select("chunk", "row", "pairs", "times").groupBy("chunk")
    rows = texts.cogroup(wanted.select("of", "pair", "docs", "best").groupBy("of")).applyInArrow(_judged_texts, judged)
    rows = rows.select(*(f"row.{quoted(c)}" for c in linked.schema["row"].dataType.names), "n_best", "count_sum")
    return rows if keep else rows.select(*map(quoted, names), *_RESULTS, "groups")


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's byte-level tokens aligned with its sentence pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    paths = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return align_tokens(docs, *paths, "doc_id", *_OWN_RESULTS, digest).select("doc_id", *_RESULTS, "groups_sha256")


def _hashable(field) -> bool:
    return "map<" not in field.dataType.simpleString()


class Words:
    """Words that a worker has seen, each encoded and aligned once.

    A word is a piece between two single spaces; it can hold other white space.
    """

    def __init__(self, path_a: str, path_b: str):
        self._vocabularies = _vocabulary_a(path_a), _vocabulary_b(path_b)
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self._known = 0
        #: Each word's groups as text; its tokens of both and its groups, counted.
        self.groups: list[str] = []
        self.sizes = np.zeros((0, 3), np.int64)
        #: Each link's pair and how often its word holds it; where each word's links end.
        self.links, self.times, self.ends = np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.int64)
        #: Both ids of a pair as one number.
        self.pairs = np.zeros(0, np.int64)
        self._pair_number: dict[int, int] = {}

    def of(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """Numbers of the words of each text in order; None for a text without tokens."""
        split = [_BETWEEN_WORDS.split(text) if text else [] for text in texts]
        if len(self.number) > REMEMBERED_WORDS:
            self._forget()
        self._learn(set().union(*split).difference(self.number))
        numbers = [np.fromiter(map(self.number.__getitem__, words), np.int64, len(words)) for words in split]
        return [found if len(found) and found.min() >= 0 else None for found in numbers]

    def links_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of all links of the given words, and how many each word has."""
        ends = self.ends[numbers]
        sizes = ends - np.where(numbers > 0, self.ends[numbers - 1], 0)
        return np.repeat(ends - sizes.cumsum(), sizes) + np.arange(sizes.sum()), sizes

    def _learn(self, words: set[str]) -> None:
        # Words with white space at an edge, at the start or end of a text, keep to themselves.
        plain = [word for word in words if word and not (word[0].isspace() or word[-1].isspace())]
        aligned: list[tuple[np.ndarray, ...]] = []
        for at in range(0, len(plain), _AT_ONCE):
            self._align(plain[at : at + _AT_ONCE], aligned)
        for word in words.difference(plain):
            self._align([word], aligned)
        if not aligned:
            return
        sizes, links, pairs, times = (np.concatenate(c) for c in zip(*aligned))
        distinct, place = np.unique(pairs, return_inverse=True)
        numbers = [self._pair_number.setdefault(pair, len(self._pair_number)) for pair in distinct.tolist()]
        self.pairs = np.fromiter(self._pair_number, np.int64, len(self._pair_number))
        self.ends = np.append(self.ends, len(self.links) + links.cumsum())
        self.links = np.append(self.links, np.array(numbers, np.int32)[place])
        self.times = np.append(self.times, times.astype(np.int32))
        self.sizes = np.concatenate([self.sizes, sizes])

    def _align(self, words: list[str], aligned: list[tuple[np.ndarray, ...]]) -> None:
        """Lay both id lists over the bytes of some words and cut them where tokens of both end."""
        text = " ".join(words)
        whole = b" " + text.encode()
        ids, ends, cut = [], [], np.zeros(len(whole) + 1, np.int8)
        for encode, token_bytes, lengths in self._vocabularies:
            own = encode(text)
            if b"".join(map(token_bytes.__getitem__, own)) != whole:
                if len(words) == 1:
                    self.number[text] = -1
                else:
                    for word in words:
                        self._align([word], aligned)
                return
            ids.append(own)
            ends.append(lengths[own].cumsum())
            cut[ends[-1]] += 1
        cuts = np.flatnonzero(cut == 2)
        to = [np.append(0, np.searchsorted(places, cuts, "right")) for places in ends]
        word_ends = np.fromiter(map(len, map(str.encode, words)), np.int64, len(words)) + 1
        lasts = np.searchsorted(cuts, word_ends.cumsum()) + 1
        firsts = np.append(0, lasts[:-1])
        sizes = np.stack([*(places[lasts] - places[firsts] for places in to), lasts - firsts], axis=1)
        group, pairs, times = _links(*(np.array(own) for own in ids), *map(np.diff, to))
        aligned.append((sizes, np.diff(np.searchsorted(group, np.append(0, lasts))), pairs, times))
        self.number.update(zip(words, count(self._known)))
        self._known += len(words)
        groups = _written(*ids, *(places.tolist() for places in to))
        self.groups += [";".join(groups[i:j]) for i, j in zip(firsts.tolist(), lasts.tolist())]


@lru_cache(maxsize=1)
def _words(path_a: str, path_b: str) -> Words:
    """The worker's memory of words; asking for other tokenizers drops the one before."""
    return Words(path_a, path_b)


def _links(a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, ...]:
    """All tokens of a group linked with each other: group, both ids as one number, and how often."""
    groups = np.arange(len(sizes_a))
    # Equal ids of a group are put together first, so that a long group can't square.
    held_a, n_a = np.unique(np.repeat(groups, sizes_a) << 32 | a, return_counts=True)
    held_b, n_b = np.unique(np.repeat(groups, sizes_b) << 32 | b, return_counts=True)
    start_b = np.searchsorted(held_b >> 32, groups)
    width = np.diff(np.append(start_b, len(held_b)))[held_a >> 32]
    left = np.repeat(np.arange(len(held_a)), width)
    right = np.arange(len(left)) - np.repeat(width.cumsum() - width, width) + start_b[held_a[left] >> 32]
    return held_a[left] >> 32, (held_a[left] & _LOW) << 32 | held_b[right] & _LOW, n_a[left] * n_b[right]


def _written(a: list[int], b: list[int], to_a: list[int], to_b: list[int]) -> list[str]:
    """Each group as text: its ids in order."""
    a, b = list(map(str, a)), list(map(str, b))
    return [
        f"{a[i]}|{b[k]}" if j - i == 1 == m - k else f"{','.join(a[i:j])}|{','.join(b[k:m])}"
        for i, j, k, m in zip(to_a, to_a[1:], to_b, to_b[1:])
    ]


#: How byte-level tokenizers split a text before they merge anything.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@cache
def _vocabulary_a(path: str):
    """Encoder of a text with a space before it, the bytes of each id and their number; loaded once a worker.

    Where ids are in the order of the merges, as byte-level vocabularies have them, they are
    the ranks by which tiktoken merges, at a fifth of the time.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    token_bytes = {i: _byte_level_bytes(token) for token, i in tokenizer.get_vocab().items()}
    model = json.loads(tokenizer.to_str())["model"]
    merged = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
    if merged != sorted(merged):
        return lambda text: tokenizer.encode(" " + text, add_special_tokens=False).ids, token_bytes, _lengths(token_bytes)
    ranks = {token_bytes[i]: i for i in [*range(256), *merged]}
    quick = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
    return lambda text: quick.encode_ordinary(" " + text), token_bytes, _lengths(token_bytes)


@cache
def _vocabulary_b(path: str):
    """Encoder of a text, which adds the space itself, the bytes of each id and their number; loaded once a worker."""
    pieces = SentencePieceProcessor(model_file=path)
    token_bytes = {i: _piece_bytes(pieces, i) for i in range(pieces.get_piece_size())}
    return lambda text: pieces.encode(text, num_threads=1), token_bytes, _lengths(token_bytes)


def _lengths(token_bytes: dict[int, bytes]) -> np.ndarray:
    lengths = np.zeros(max(token_bytes) + 1, np.int64)
    lengths[list(token_bytes)] = list(map(len, token_bytes.values()))
    return lengths


@cache
def _byte_symbols() -> dict[str, int]:
    """Byte-level vocabularies write a byte that is no visible character as one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + place): b for place, b in enumerate(hidden)}


def _byte_level_bytes(token: str) -> bytes:
    return bytes(_byte_symbols().get(ch, 0x3F) for ch in token)


def _piece_bytes(pieces: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = pieces.id_to_piece(piece_id)
    return bytes([int(piece[3:5], 16)]) if pieces.is_byte(piece_id) else piece.replace("▁", " ").encode()


def _totals(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of stretches of the given sizes, which can be empty."""
    upto = np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), values.cumsum(axis=0, dtype=np.int64)])
    ends = sizes.cumsum()
    return upto[ends] - upto[ends - sizes]


def _linked_texts(path_a: str, path_b: str, text_at: int):
    """A chunk's documents with their groups, and their links in the form of ``_LINKS``."""

    def run(chunk: pa.Table) -> pa.Table:
        words = _words(path_a, path_b)
        texts = words.of(pc.struct_field(chunk.column("row"), text_at).to_pylist())
        groups = ["" if own is None else ";".join(map(words.groups.__getitem__, own.tolist())) for own in texts]
        n_words = np.array([0 if own is None else len(own) for own in texts])
        numbers = np.concatenate([np.zeros(0, np.int64), *(own for own in texts if own is not None)])
        places, n_places = words.links_of(numbers)
        text = np.repeat(np.arange(len(texts)), _totals(n_places, n_words))
        times = words.times[places].astype(np.int64)

        # Equal pairs of a text are put together.
        keys = text << 32 | words.links[places]
        order = keys.argsort()
        keys = keys[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        times = np.add.reduceat(times[order], first) if len(first) else times
        text, pairs = keys[first] >> 32, keys[first] & _LOW
        docs = np.bincount(pairs, minlength=len(words.pairs))
        held = np.flatnonzero(docs)
        number = np.zeros(len(docs), np.int32)
        number[held] = np.arange(len(held))

        n_pairs = np.bincount(text, minlength=len(texts))
        ends = pa.array(np.append(0, n_pairs.cumsum()).astype(np.int32))
        ids = [pa.array(x.astype(np.int32)) for x in (words.pairs[held] >> 32, words.pairs[held] & _LOW)]
        known = pa.StructArray.from_arrays([*ids, pa.array(docs[held])], ["a", "b", "docs"])
        once = pa.array(np.append(0, np.full(len(texts), len(held))).astype(np.int32))
        links = [
            chunk.column("chunk").combine_chunks(),
            pa.ListArray.from_arrays(ends, pa.array(number[pairs])),
            pa.ListArray.from_arrays(ends, pa.array(times)),
            pa.ListArray.from_arrays(once, known),
        ]
        results = [*_totals(words.sizes[numbers], n_words).T, _totals(times, n_pairs)]
        columns = [chunk.column("row"), *map(pa.array, results), pa.array(groups, pa.string())]
        columns.append(pa.StructArray.from_arrays(links, ["chunk", "pairs", "times", "held"]))
        return pa.Table.from_arrays(columns, ["row", *_OWN_RESULTS, "groups", "_token_links"])

    return run


def _judged_texts(chunk: pa.Table, counts: pa.Table) -> pa.Table:
    """A chunk's documents with the corpus-wide counts of their links."""
    values = np.zeros((counts.num_rows, 2), np.int64)
    values[counts.column("pair").to_numpy()] = np.stack([counts.column(c).to_numpy() for c in ("best", "docs")], axis=1)
    n_pairs = pc.list_value_length(chunk.column("pairs")).to_numpy().astype(np.int64)
    pairs, times = (pc.list_flatten(chunk.column(c)).to_numpy() for c in ("pairs", "times"))
    results = _totals(values[pairs] * times[:, None], n_pairs)
    return pa.Table.from_arrays([chunk.column("row"), *map(pa.array, results.T)], ["row", "n_best", "count_sum"])

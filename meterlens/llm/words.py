"""Words of a text as 64-bit hashes, and hashes of word runs, in numpy.

A word is a run of bytes other than space and U+0009 to U+000D. Hashing happens
inside Spark tasks, one document at a time.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: Words whose digests a worker remembers; the memory is emptied when full.
REMEMBERED_WORDS = 300_000

_ODD = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


class _Digests(dict):
    """Word -> its 8-byte digest, computed on first use."""

    def __missing__(self, word: bytes) -> bytes:
        digest = xxhash.xxh3_64_digest(word)
        self[word] = digest
        return digest


_digests = _Digests()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One unsigned 64-bit hash per word."""
    if len(_digests) > REMEMBERED_WORDS:
        _digests.clear()
    return np.frombuffer(b"".join(map(_digests.__getitem__, words)), dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that their order looks random."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words; none if there are fewer words.

    A polynomial in the word hashes, built by doubling the run length.
    """
    if len(hashes) < length:
        return np.empty(0, dtype=np.uint64)
    count = len(hashes) - length + 1
    total = np.zeros(count, dtype=np.uint64)
    power, size, done = hashes, 1, 0
    while True:
        if length & size:
            total = total * np.uint64(pow(_ODD, size, 1 << 64)) + power[done : done + count]
            done += size
        if done == length:
            return mixed(total)
        power = power[:-size] * np.uint64(pow(_ODD, size, 1 << 64)) + power[size:]
        size *= 2

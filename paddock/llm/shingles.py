"""Word shingles of whole texts as sets of 64-bit hashes, and their MinHashes.

Words are the runs of characters other than space, tab, line feed, vertical
tab, form feed and carriage return, with A-Z lower-cased and every other
character left as it is.  A text's set holds its distinct ``width``-word
shingles; a text of fewer words has its whole word sequence as its only
shingle, and a text without words has the empty set.
"""

from __future__ import annotations

import numpy as np
import xxhash

# Constants of the 64-bit finaliser of MurmurHash3.
MIX_1 = np.uint64(0xFF51AFD7ED558CCD)
MIX_2 = np.uint64(0xC4CEB9FE1A85EC53)
SHIFT = np.uint64(33)
STEP = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Hashes of words, kept up to ``limit`` words; a new word is hashed once."""

    def __init__(self, limit: int = 200_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 bytes (``bytes`` methods know ASCII only)."""
    return (text or "").encode("utf-8", "replace").lower().split()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of the input over the 64 bits of the output."""
    values = (values ^ (values >> SHIFT)) * MIX_1
    values = (values ^ (values >> SHIFT)) * MIX_2
    return values ^ (values >> SHIFT)


def shingle_set(text: str | None, hashes: WordHashes, width: int = 5) -> np.ndarray:
    """Sorted distinct shingle hashes of one text."""
    words = hashes.of(words_of(text))
    if not len(words):
        return words
    width = min(width, len(words))
    rolled = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        rolled = mix(rolled * STEP + words[i:len(words) - width + 1 + i])
    return np.unique(rolled)


class MinHasher:
    """MinHash signatures of ``size`` 32-bit values from multiply-shift hashes."""

    def __init__(self, size: int, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.factor = draw.integers(1, 2**63, size, dtype=np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
        self.offset = draw.integers(0, 2**63, size, dtype=np.uint64)[:, None]

    def signature(self, shingles: np.ndarray, block: int = 4096) -> np.ndarray:
        least = np.full(len(self.factor), 2**64 - 1, np.uint64)
        for start in range(0, len(shingles), block):
            part = shingles[None, start:start + block]
            np.minimum(least, (part * self.factor + self.offset).min(axis=1), out=least)
        return (least >> np.uint64(32)).astype(np.uint32)

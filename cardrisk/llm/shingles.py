"""Words and five-word shingles as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE = 5
#: Odd multipliers, one for each word of a shingle.
MIX = np.array([(0x9E3779B97F4A7C15 * (2 * i + 1) ^ (i << 17)) & (2**64 - 1) | 1 for i in range(64)], np.uint64)


def scrambled(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def windows(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` words, in order of their starts."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(n):
        total += words[i : i + count] * MIX[i]
    return scrambled(total)


def shingle_list(text: str | None) -> np.ndarray:
    """Hashes of the shingles of a text in order: ASCII white space parts words, A-Z count as a-z.

    A text of fewer than five words is one shingle; one without words has none.
    """
    words = word_hashes((text or "").encode("utf-8", "replace").lower().split())
    return windows(words, min(SHINGLE, len(words))) if len(words) else words


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct shingle hashes of a text, sorted."""
    return np.unique(shingle_list(text))

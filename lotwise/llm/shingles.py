"""Hashed word shingles of whole texts.

Words are runs of bytes other than ASCII white space, with A-Z in lower case.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: Words whose hashes a worker remembers; the memo starts anew beyond it.
MEMO_WORDS = 200_000


class WordHashes(dict):
    """64-bit hashes by word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit value."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None, n: int, memo: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the text's ``n``-word shingles.

    A text with fewer words has its whole sequence as one; without words it has none.
    """
    found = [memo[w] for w in words(text)]
    if not found:
        return np.empty(0, np.uint64)
    if len(found) < n:
        return np.array([xxhash.xxh3_64_intdigest(np.array(found, np.uint64).tobytes())], np.uint64)
    h = np.array(found, np.uint64)
    total = h[: len(h) - n + 1].copy()
    for i in range(1, n):
        total *= np.uint64(0xD6E8FEB86659FD93)
        total += h[i: len(h) - n + 1 + i]
    total = mix(total)
    total.sort()
    return total[np.concatenate(([True], total[1:] != total[:-1]))]

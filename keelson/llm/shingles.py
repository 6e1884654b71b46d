"""Word shingles as 64-bit numbers: the sets that near-duplicate detection compares."""

from __future__ import annotations

import numpy as np
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    return (values ^ (values >> np.uint64(27))) * _STEP


def words(text: str | None) -> list[bytes]:
    """Words of a text: runs of anything but ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of every `size` consecutive words of the text.

    A text with fewer words gives one shingle of all its words; one without words
    (or null) gives an empty set.
    """
    found = words(text)
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(size, len(found))
    total = np.full(len(found) - size + 1, size, np.uint64)
    for i in range(size):
        total = mix(total + hashes[i : len(found) - size + 1 + i])
    return np.unique(total)

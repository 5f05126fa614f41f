"""Sets of hashed five-word shingles."""

from __future__ import annotations

import numpy as np

from cohort_text.llm.rows import WordHashes, ascii_words

WIDTH = 5
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(33))) * _MIX
    return x ^ (x >> np.uint64(29))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash per window of ``width`` consecutive words."""
    n = len(hashes) - width + 1
    out = hashes[:n].copy()
    for i in range(1, width):
        out *= _FACTOR
        out += hashes[i:n + i]
    return mixed(out)


def shingle_set(text: str | None, memory: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of a text's five-word shingles.  A text of one to four
    words has one shingle, its whole word sequence; one without words has none."""
    words = ascii_words(text)
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(windows(memory.of(words), min(WIDTH, len(words))))

"""Hashes of words and word shingles, for use inside tasks."""

from __future__ import annotations

import re

import numpy as np
import xxhash

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_SEGMENT = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the words ``[^\\x20\\x09-\\x0D]+`` of a whole text, A-Z lower-cased.

    Long texts are cut at white space into segments, so the words of a text never all exist at
    once as Python objects.
    """
    data = (text or "").encode("utf-8", "surrogatepass").lower()
    parts, start = [], 0
    while start < len(data):
        space = _SPACE.search(data, start + _SEGMENT) if start + _SEGMENT < len(data) else None
        end = space.start() if space else len(data)
        words = data[start:end].split()
        parts.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))
        start = end
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words, in order; a shorter text gives one for all its words."""
    width = min(size, len(words))
    if width == 0:
        return words
    count = len(words) - width + 1
    out = np.full(count, width, np.uint64)
    for k in range(width):
        out = (out ^ words[k : k + count]) * _ODD
        out ^= out >> np.uint64(29)
    return out

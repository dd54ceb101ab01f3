"""Words of a text and their hashes, vectorised with numpy.

A word is a run of characters other than the space and U+0009 to U+000D. All
functions work on one text at a time, so memory follows the longest text, and
use fixed constants, so every worker computes the same hashes.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: The same words as a regular expression for Spark and Python.
WORD = r"[^\x20\x09-\x0D]+"

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Odd multipliers of the polynomial hashes; the second family is independent of the first.
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def encode(text: str | None, lower: bool = False) -> bytes:
    """UTF-8 of a text, null as empty; ``lower`` folds A to Z only."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return data.lower() if lower else data


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    """Words of a text as UTF-8 (``bytes.split`` parts at exactly the space and U+0009 to U+000D)."""
    return encode(text, lower).split()


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=8)
def _power_table(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers(base: int, n: int) -> np.ndarray:
    size = 1024
    while size < n:
        size *= 2
    return _power_table(base, size)[:n]


def word_hashes(data: bytes) -> np.ndarray:
    """One 64-bit hash for each word of UTF-8 text, in order."""
    chars = np.frombuffer(data, dtype=np.uint8)
    inside = ~_SPACE[chars]
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    chars, inside = chars[starts[0] :], inside[starts[0] :]
    starts = starts - starts[0]
    gaps = np.diff(np.append(starts, len(chars)))
    place = np.arange(len(chars)) - np.repeat(starts, gaps)
    values = np.where(inside, chars.astype(np.uint64) + np.uint64(1), np.uint64(0))
    return mix(np.add.reduceat(values * _powers(_BASES[0], int(gaps.max()))[place], starts))


def span_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, family: int = 0) -> np.ndarray:
    """One 64-bit hash for each span of word hashes, equal for equal spans wherever they stand."""
    base = _BASES[family]
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * _powers(base, len(words)), dtype=np.uint64)))
    back = _powers(pow(base, -1, 1 << 64), len(words) + 1)
    return mix((total[ends] - total[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def ngram_hashes(words: np.ndarray, n: int, family: int = 0) -> np.ndarray:
    """One 64-bit hash for each run of ``n`` word hashes; empty if there are fewer words."""
    if len(words) < n:
        return np.empty(0, dtype=np.uint64)
    starts = np.arange(len(words) - n + 1)
    return span_hashes(words, starts, starts + n, family)


def shingles(data: bytes, n: int) -> np.ndarray:
    """Sorted distinct hashes of the ``n``-word shingles; a shorter text is one shingle, an empty one none."""
    words = word_hashes(data)
    return np.unique(ngram_hashes(words, min(n, len(words)))) if len(words) else words

"""Word and shingle hashes of a text, computed on whole byte arrays.

Words are runs of characters other than ASCII white space, with A-Z in lower
case. Hashes are 64-bit; two different shingles of a corpus share one with a
chance of about one in 10^19 per pair.
"""

from __future__ import annotations

import numpy as np

_RNG = np.random.default_rng(7)
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEPS = _RNG.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.cumprod(np.full(4096, _BASE))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word, in text order; empty for a null or blank text."""
    global _powers
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
    inside = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    if (longest := int(lengths.max())) > len(_powers):
        _powers = np.cumprod(np.full(2 * longest, _BASE))
    firsts = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum())) - np.repeat(firsts, lengths)
    return mix(np.add.reduceat(_BYTE[data[inside]] * _powers[within], firsts))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words in order; the whole sequence where it is shorter."""
    if not len(words):
        return words
    size = min(size, len(words))
    last = len(words) - size + 1
    total = np.full(last, size, np.uint64)
    for i in range(size):
        total += words[i : i + last] * _STEPS[i]
    return mix(total)

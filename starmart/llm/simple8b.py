"""Simple-8b: small integers packed into 64-bit words, decoded without a loop over values.

The top four bits of a word select how many values the other 60 hold and how
wide each is. A value of more than 60 bits is escaped: an ``ESCAPE`` word
announces that the next word is the value itself.
"""

from __future__ import annotations

import numpy as np

#: (values per word, bits per value) by selector, most values first.
LAYOUTS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]
ESCAPE = 15
_COUNTS = np.array([n for n, _ in LAYOUTS] + [0, 1])


def pack(values: np.ndarray) -> np.ndarray:
    """Pack unsigned integers in order into as few words as taking the fullest layout each time gives."""
    n = len(values)
    padded = np.concatenate([np.asarray(values, np.uint64), np.zeros(60, np.uint64)])
    selector = np.full(n, ESCAPE, np.uint8)
    for k in range(len(LAYOUTS) - 1, -1, -1):
        count, bits = LAYOUTS[k]
        fits = padded < np.uint64(1 << bits)
        if not fits[:n].any():
            break
        width = 1
        while width < count:
            step = min(width, count - width)
            fits = fits[:-step] & fits[step:]
            width += step
        selector[fits[:n]] = k
    steps, chosen, at = _COUNTS[selector].astype(np.uint8).tobytes(), [], 0
    while at < n:
        chosen.append(at)
        at += steps[at]
    chosen = np.array(chosen, np.int64)
    kinds = selector[chosen]
    escaped = kinds == ESCAPE
    slots = np.arange(len(chosen)) + np.cumsum(escaped) - escaped
    words = np.zeros(len(chosen) + int(escaped.sum()), np.uint64)
    for k in np.unique(kinds):
        mine, into = chosen[kinds == k], slots[kinds == k]
        words[into] = np.uint64(int(k) << 60)
        if k == ESCAPE:
            words[into + 1] = padded[mine]
            continue
        count, bits = LAYOUTS[k]
        for j in range(count):
            words[into] |= padded[mine + j] << np.uint64(j * bits)
    return words


def unpack(words: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` values packed in ``words``."""
    kinds = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    if (kinds == ESCAPE).any():
        after = False
        for i in np.flatnonzero(kinds == ESCAPE):
            after = not (i and raw[i])
            if after:
                raw[i + 1] = True
        kinds[raw] = -1
    counts = np.where(raw, 1, np.where(kinds == ESCAPE, 0, _COUNTS[kinds]))
    starts = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), np.uint64)
    out[starts[raw]] = words[raw]
    for k in np.unique(kinds[(kinds >= 0) & (kinds < ESCAPE)]):
        count, bits = LAYOUTS[k]
        mine, at = words[kinds == k], starts[kinds == k]
        for j in range(count):
            out[at + j] = (mine >> np.uint64(j * bits)) & np.uint64((1 << bits) - 1)
    return out[:n]

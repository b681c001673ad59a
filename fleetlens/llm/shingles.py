"""Hashes of word shingles: the runs of ``size`` words that overlap in a text.

Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
shingle's 64-bit hash depends on its words only, in every process.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash


class _Numbers(dict):
    """Numbers of the distinct words, in order of appearance."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a finaliser of multiplications and shifts)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(texts: Sequence[str], size: int, short: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, text after text, and how many each text has.

    A text with fewer words than ``size`` gives its whole sequence of words as
    one shingle if ``short``, else none.
    """
    cut = [t.encode().lower().split() for t in texts]  # bytes: ASCII letters and white space only
    numbers = _Numbers()
    word = np.fromiter((numbers[w] for ws in cut for w in ws), np.int64)
    sizes = np.array([len(ws) for ws in cut], np.int64)
    value = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers))[word]
    factors = np.random.default_rng(size).integers(0, 2**63, size, np.uint64) * np.uint64(2) + np.uint64(1)
    windows = max(0, len(word) - size + 1)
    total = np.zeros(windows, np.uint64)
    for k in range(size):
        total += value[k:k + windows] * factors[k]
    owner = np.repeat(np.arange(len(cut)), sizes)
    inside = owner[:windows] == owner[size - 1:size - 1 + windows]
    total, owner = mixed(total[inside]), owner[:windows][inside]
    few = np.flatnonzero((sizes > 0) & (sizes < size)) if short else np.zeros(0, np.int64)
    if len(few):
        ends = np.cumsum(sizes)
        whole = [(value[ends[i] - sizes[i]:ends[i]] * factors[:sizes[i]]).sum(dtype=np.uint64) for i in few]
        total = np.concatenate([total, mixed(np.array(whole, np.uint64) + sizes[few].astype(np.uint64))])
        owner = np.concatenate([owner, few])
        order = np.argsort(owner, kind="stable")
        total, owner = total[order], owner[order]
    return total, np.bincount(owner, minlength=len(cut)).astype(np.int64)

"""Hashed word shingles of whole texts, computed a block of texts at a time.

Words are runs of characters other than the ASCII white space, with A-Z in
lower case.  A word's hash is a polynomial over its bytes, taken for all words
of a block from one running sum; a shingle's hash combines those of its words.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTES = _BYTES[_LOWER]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for blocks of usual size."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        factors = np.full(max(n, 1 << 20), base, np.uint64)
        factors[0] = 1
        have = np.cumprod(factors, dtype=np.uint64)
        if n <= 1 << 21:
            _powers[base] = have
    return have[:n]


def word_places(raw: np.ndarray, at: np.ndarray,
                breaks: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash, first byte and end byte of every word, in order.

    ``raw`` holds the texts' bytes one after another, ``at`` their starts, and
    ``breaks`` is true for the bytes that part words.
    """
    if not len(raw):
        none = np.zeros(0, np.int64)
        return none, none.astype(np.uint64), none, none
    ink = ~breaks[raw]
    before = np.append(False, ink[:-1])
    edge = np.zeros(len(raw) + 1, bool)
    edge[at] = True
    starts = np.flatnonzero(ink & (~before | edge[:-1]))
    ends = np.flatnonzero(ink & (~np.append(ink[1:], False) | edge[1:])) + 1
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTES[raw] * _power(_BASE, len(raw)), out=total[1:])
    hashes = (total[ends] - total[starts]) * _power(_UNBASE, len(raw))[starts]
    text = np.searchsorted(at, starts, "right") - 1
    return text, mix(hashes + (ends - starts).astype(np.uint64)), starts, ends


def words(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text number and the hash of every word, in order."""
    return word_places(raw, at)[:2]


def shingle_sets(raw: np.ndarray, at: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of ``width`` words, as (text number, hash) by text.

    A text of fewer words gives its whole sequence as one shingle; one without
    words gives none.
    """
    text, word = words(raw, at)
    if not len(text):
        return text, word
    n = np.bincount(text, minlength=len(at) - 1)
    first = np.cumsum(n) - n
    full = np.arange(len(text)) + width <= (first + n)[text]
    starts = np.flatnonzero(full)
    sums = np.zeros(len(starts), np.uint64)
    for k in range(width):
        sums = mix(sums + word[starts + k])
    owner = text[starts]
    short = np.flatnonzero((n > 0) & (n < width))
    if len(short):
        few = np.zeros(len(short), np.uint64)
        for k in range(width - 1):
            has = n[short] > k
            few[has] = mix(few[has] + word[first[short[has]] + k])
        owner = np.concatenate([owner, short])
        sums = np.concatenate([sums, mix(few + n[short].astype(np.uint64))])
    order = np.argsort(sums)
    order = order[np.argsort(owner[order].astype(np.uint16), kind="stable")]
    owner, sums = owner[order], sums[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (sums[1:] != sums[:-1])
    return owner[new], sums[new]

"""Sort suffixes of a few megabytes of text by comparing prefix hashes.

A polynomial hash of every prefix gives the hash of any substring in constant
time.  Two suffixes are compared by a binary search for the length of their
common prefix, so a comparison costs the logarithm of that length.  The merge
sort below runs all merges of one level at once in numpy.
"""

from __future__ import annotations

import functools

import numpy as np

#: Powers of a base that a worker keeps, 8 bytes each.
KEPT_POWERS = 1 << 20

_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95, 0xC2B2AE3D27D4EB4F, 0xA0761D6478BD642F)


def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for factor in (base, pow(base, -1, 2**64)):
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps))
    return out[0], out[1]


@functools.cache
def _kept_powers(base: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(base, KEPT_POWERS)


def powers_of(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers of the base and of its inverse modulo 2**64.

    Only short tables are kept, so that idle workers hold little memory.
    """
    return _kept_powers(base) if size <= KEPT_POWERS else _powers(base, size)


class PrefixHashes:
    """Hashes of all substrings of ``text`` (a uint8 array)."""

    def __init__(self, text: np.ndarray, base: int = _BASES[0]):
        values = np.random.default_rng(base % 2**32).integers(1, 2**64, 256, dtype=np.uint64)
        powers, self._inverse = powers_of(base, len(text))
        self._sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(values[text] * powers[: len(text)], out=self._sums[1:])

    def every(self, length: int) -> np.ndarray:
        """The mixed hash of the substring of ``length`` bytes at every position."""
        x = (self._sums[length:] - self._sums[:-length]) * self._inverse[: len(self._sums) - length]
        x ^= x >> np.uint64(32)
        x *= np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the substrings at ``a`` and ``b`` have the same hash."""
        left = (self._sums[a + length] - self._sums[a]) * self._inverse[a]
        return left == (self._sums[b + length] - self._sums[b]) * self._inverse[b]

    def common(self, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
        """Length of the common prefix of the suffixes at ``a`` and ``b``, up to ``most``."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), most, np.int64)
        for _ in range(most.bit_length()):
            middle = (low + high + 1) // 2
            same = self.equal(a, b, middle)
            low = np.where(same, middle, low)
            high = np.where(same, high, middle - 1)
        return low


def _sorted(text: np.ndarray, hashes: PrefixHashes, starts: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """``starts`` with each group (equal neighbours in ``groups``) in the order of its suffixes' first bytes."""
    n = len(starts)
    first = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    sizes = np.diff(np.r_[first, n])
    base, end = np.repeat(first, sizes), np.repeat(first + sizes, sizes)
    within = np.arange(n) - base
    width = 1
    while width < sizes.max():
        run = within // width
        low = np.minimum(base + (run ^ 1) * width, end)
        high = np.minimum(low + width, end)
        from_low, is_left = low.copy(), run % 2 == 0
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            own, other = starts[active], starts[middle]
            common = hashes.common(own, other, length)
            at = np.minimum(common, length - 1)
            a, b = text[own + at], text[other + at]
            # Equal suffixes keep their order: those of the left run come first.
            after = np.where(common == length, ~is_left[active], a > b)
            low[active] = np.where(after, middle + 1, low[active])
            high[active] = np.where(after, high[active], middle)
            active = active[low[active] < high[active]]
        moved = np.empty_like(starts)
        moved[base + run // 2 * 2 * width + within % width + low - from_low] = starts
        starts, width = moved, width * 2
    return starts


def _really_equal(text: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> bool:
    """Compare the bytes of all pairs; a pair that continues another one adds only its last byte."""
    if not len(a):
        return True
    order = np.lexsort((a, b - a))
    a, b = a[order], b[order]
    follows = np.r_[False, (a[1:] == a[:-1] + 1) & (b[1:] == b[:-1] + 1)]
    if (text[a + length - 1] != text[b + length - 1]).any():
        return False
    a, b = a[~follows], b[~follows]
    return all((text[a + i] == text[b + i]).all() for i in range(length))


def repeated_starts(text: np.ndarray, starts: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """The ``starts`` whose next ``length`` bytes also begin at another start of the same group.

    In suffix order equal beginnings are neighbours.  What the hashes call
    equal is compared byte by byte; after a collision the next base is used.
    """
    if not len(starts):
        return starts
    order = np.argsort(groups, kind="stable")
    starts, groups = starts[order], groups[order]
    for base in _BASES:
        hashes = PrefixHashes(text, base)
        found = _sorted(text, hashes, starts, groups, length)
        same = np.flatnonzero(
            (groups[1:] == groups[:-1]) & hashes.equal(found[:-1], found[1:], np.full(len(found) - 1, length))
        )
        if _really_equal(text, found[same], found[same + 1], length):
            return np.unique(np.r_[found[same], found[same + 1]])
    raise ValueError("substring hashes collide under every base")

"""Hashes of every window of a sequence, computed on whole arrays."""

from __future__ import annotations

import numpy as np

_random = np.random.default_rng(20_240_301)
#: A random 64-bit number for each byte value.
BYTE_CODES = _random.integers(0, 2**64, 256, dtype=np.uint64)
#: Odd multipliers: of each doubling, of an overlap, of the last mix, and of a word's bytes.
_DOUBLING = _random.integers(0, 2**64, 64, dtype=np.uint64) | np.uint64(1)
_OVERLAP, _SPREAD, _POWER = _random.integers(0, 2**64, 3, dtype=np.uint64) | np.uint64(1)
#: Windows hashed at a time, so that the steps stay in a core's cache.
_CHUNK = 16_384


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole number, in place."""
    h ^= h >> np.uint64(32)
    h *= _SPREAD
    h ^= h >> np.uint64(29)
    return h


def _joined(h: np.ndarray, apart: int, factor: np.uint64) -> np.ndarray:
    joined = h[:-apart] * factor
    joined += h[apart:]
    return joined


def window_hashes(codes: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """For each of the rising lengths, the hash of ``codes[i : i + length]`` wherever it fits.

    Windows double in size until the next doubling would be too long; two overlapping
    ones then make up the rest.
    """
    found = [np.empty(max(0, len(codes) - n + 1), np.uint64) for n in lengths]
    for at in range(0, len(found[0]), _CHUNK):
        h, size, level = codes[at : at + _CHUNK + lengths[-1] - 1], 1, 0
        for length, out in zip(lengths, found, strict=True):
            while size * 2 <= length and len(h) > size:
                h, size, level = _joined(h, size, _DOUBLING[level]), size * 2, level + 1
            own = out[at : at + _CHUNK]
            if len(own):
                rest = length - size
                own[:] = _mixed((_joined(h, rest, _OVERLAP) if rest else h.copy())[: len(own)])
    return found


def _rises(ranked: np.ndarray) -> np.ndarray:
    """Where a sorted array has a new value."""
    return np.r_[True, ranked[1:] != ranked[:-1]][: len(ranked)]


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct hashes, and those that occur more than once."""
    ranked = np.sort(hashes)
    new = _rises(ranked)
    again = ranked[~new]
    return ranked[new], again[_rises(again)]


def least_of_each(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For every hash the least value that comes with an equal one."""
    order = np.argsort(hashes)
    starts = np.flatnonzero(_rises(hashes[order]))
    own = np.empty_like(values)
    if len(starts):
        own[order] = np.repeat(np.minimum.reduceat(values[order], starts), np.diff(starts, append=len(order)))
    return own


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def word_bounds(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; ``breaks`` are positions at which a word must end."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~is_space(data)
    starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cut = breaks[(breaks > 0) & (breaks < len(data))]
    cut = cut[inside[cut] & inside[cut + 1]]
    starts[cut] = True
    ends[cut] = True
    return np.flatnonzero(starts), np.flatnonzero(ends)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each word's bytes."""
    if not len(starts):
        return np.empty(0, np.uint64)
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    at = np.arange(int(sizes.sum())) - np.repeat(first, sizes)
    powers = np.multiply.accumulate(np.full(int(sizes.max()), _POWER, np.uint64))
    terms = BYTE_CODES[data[at + np.repeat(starts, sizes)]] * powers[at]
    return _mixed(np.add.reduceat(terms, first) + sizes.astype(np.uint64))

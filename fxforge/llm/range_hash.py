"""Hashes of any byte ranges of a text from one pass over it.

``prefix_sums`` adds up a random number per byte value times a power of an odd factor;
the difference of two sums, divided by the power at the range's start, depends only on
the bytes in the range. All arithmetic is modulo 2**64.
"""

from __future__ import annotations

import numpy as np

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {_FACTOR: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _powers_of(factor: int, n: int) -> np.ndarray:
    known = _powers[factor]
    while len(known) < n:
        step = np.uint64(pow(factor, len(known), 1 << 64))
        known = np.concatenate((known, known * step))
    _powers[factor] = known
    return known[:n]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running sums before each byte, and after the last one."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers_of(_FACTOR, len(data)), out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start up to its end."""
    h = (sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(sums))[starts]
    return mixed(h)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the differences in low bits over all bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    return h


def window_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from each place on."""
    h = sums[length:] - sums[:-length]
    h *= _powers_of(_INVERSE, len(h))
    return mixed(h)

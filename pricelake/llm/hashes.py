"""Hashes of all words of a block of text at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)
#: Powers for blocks of up to this many characters are kept; a worker lives long.
KEPT = 1 << 18


def powers(base: int, size: int) -> np.ndarray:
    """``base`` to the powers 0, 1, ... modulo 2**64, at least ``size`` of them."""
    return kept_powers(base) if size <= KEPT else computed_powers(base, size)


def computed_powers(base: int, size: int) -> np.ndarray:
    found = np.full(size, base, np.uint64)
    found[:1] = 1
    return np.cumprod(found, out=found)


@lru_cache(maxsize=2)
def kept_powers(base: int) -> np.ndarray:
    return computed_powers(base, KEPT)


def word_hashes(characters: np.ndarray, starts: np.ndarray, counted: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit polynomial hash of every word.

    A word reaches from its start to the next one; only characters that are
    ``counted`` take part, all if that is not given.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    values = (characters.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= powers(MULTIPLIER, len(characters))[: len(characters)]
    if counted is not None:
        values *= counted
    found = np.add.reduceat(values, starts) * powers(INVERSE, len(characters))[starts]
    return found ^ (found >> np.uint64(29))

"""Hashed word shingles of texts in numpy."""

from __future__ import annotations

import numpy as np

WIDTH = 5

#: Odd constants of the hashes: the base of the byte polynomial, and those that mix its result.
_BASE = 0xB5026F5AA96619E9
_MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))
_STEP = 1 << 16


def _powers(base: int, size: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)], dtype=np.uint64)


_UP = _powers(_BASE, _STEP)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), _STEP)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits are even."""
    for factor in _MIX:
        values = (values ^ (values >> np.uint64(33))) * factor
    return values ^ (values >> np.uint64(33))


def words(text: str | None) -> list[bytes]:
    """Words of a text with A-Z in lower case; only blanks and ASCII white space divide them."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def windows(parts: list[bytes], width: int = WIDTH) -> np.ndarray:
    """A hash of every ``width`` words in a row, in the order of the text; fewer words make one window."""
    if not parts:
        return np.zeros(0, np.uint64)
    data = np.frombuffer(b" ".join(parts), np.uint8).astype(np.uint64) + np.uint64(1)
    # sums[i]: the polynomial of all bytes before i, so that a difference is that of the bytes between.
    at = np.arange(len(data))
    up = _UP[at] if len(data) <= _STEP else _UP[at % _STEP] * _powers(pow(_BASE, _STEP, 1 << 64), len(data) // _STEP + 1)[at // _STEP]
    sums = np.append(np.uint64(0), np.cumsum(data * up, dtype=np.uint64))
    blank = np.flatnonzero(data == 33)
    starts, ends = np.append(0, blank + 1), np.append(blank, len(data))
    width = min(width, len(starts))
    starts, ends = starts[: len(starts) - width + 1], ends[width - 1 :]
    down = _DOWN[starts % _STEP]
    if len(data) > _STEP:
        down = down * _powers(pow(pow(_BASE, _STEP, 1 << 64), -1, 1 << 64), len(data) // _STEP + 1)[starts // _STEP]
    return mix((sums[ends] - sums[starts]) * down)


def shingles(text: str | None, width: int = WIDTH) -> np.ndarray:
    """Sorted distinct hashes of every ``width`` words in a row; a shorter text is one shingle, an empty one none."""
    return np.unique(windows(words(text), width))


def shared(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two results of ``shingles``."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return 0
    at = np.searchsorted(b, a)
    return int((b[np.minimum(at, len(b) - 1)] == a).sum())

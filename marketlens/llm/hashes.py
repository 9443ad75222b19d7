"""Hashes of all windows of a text at once, as numpy arrays."""

from __future__ import annotations

import numpy as np

ODD = np.uint64(0x9E3779B97F4A7C15)
OTHER = np.uint64(0xC2B2AE3D27D4EB4F)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that their order looks random."""
    values = values * ODD
    values ^= values >> np.uint64(29)
    values *= OTHER
    values ^= values >> np.uint64(32)
    return values


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hashes of windows made of two neighbouring ones."""
    return mixed(left * OTHER + right)


def windows(data: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` values of ``data``; empty if shorter."""
    if len(data) < size:
        return np.empty(0, np.uint64)
    level, width, whole, done = data.astype(np.uint64), 1, None, 0
    while True:
        if size & width:
            part = level[done:]
            whole = part if whole is None else joined(whole[:len(part)], part)
            done += width
            if done == size:
                return mixed(whole) if size == 1 else whole
        level, width = joined(level[:-width], level[width:]), 2 * width


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values

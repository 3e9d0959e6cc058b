"""Rabin-Karp hashes of all windows of a symbol sequence, and its runs of windows by content."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones((2, 1), np.uint64)


def _powers_to(n: int) -> np.ndarray:
    """Powers of the base and of its inverse, modulo 2^64."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.ones((2, 1 << n.bit_length()), np.uint64)
        steps[:, 1:] = [[_BASE], [_INVERSE]]
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def mix(x: np.ndarray, shift: int = 31) -> np.ndarray:
    """Spread every bit over the whole word."""
    x = (x ^ (x >> np.uint64(shift))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(shift - 3))


class Rolling:
    """Hashes of any window of ``symbols`` (unsigned 64-bit) in constant time each."""

    def __init__(self, symbols: np.ndarray):
        power, self.undo = _powers_to(len(symbols) + 1)
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * power[:len(symbols)], out=self.sums[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.undo[start]

    def windows(self, size: int) -> np.ndarray:
        count = max(0, len(self.sums) - size)
        return (self.sums[size:] - self.sums[:count]) * self.undo[:count]


def least_of_next(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every ``size`` consecutive values."""
    span = 1
    while span * 2 <= size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = size - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def content_runs(symbols: np.ndarray, window: int, gram: int, asked: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows that share their smallest gram hash.

    Equal windows have equal labels wherever they stand, so only windows under one
    label need comparing.  Returns each run's label, a hash of all it covers, its
    first window and its number of windows; there are far fewer runs than windows.
    ``asked`` marks the windows to return, if not all.
    """
    if len(symbols) < window:
        return (np.zeros(0, np.int64),) * 4
    labels = least_of_next(mix(Rolling(symbols).windows(gram)), window - gram + 1)
    edge = labels[1:] != labels[:-1]
    start = np.flatnonzero(np.append(True, edge if asked is None else edge | (asked[1:] != asked[:-1])))
    count = np.diff(np.append(start, len(labels)))
    if asked is not None:
        start, count = start[asked[start]], count[asked[start]]
    covered = mix(Rolling(mix(symbols, 29)).spans(start, start + count + window - 1) + count.astype(np.uint64))
    return labels[start].view(np.int64), covered.view(np.int64), start, count

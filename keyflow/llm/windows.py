"""Hashes of all fixed-length windows of a byte string, and anchors that equal windows share."""

from __future__ import annotations

import numpy as np

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_BYTES = np.random.default_rng(11).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones((2, 1), np.uint64)


def _factors(size: int) -> np.ndarray:
    """Powers of the factor and of its inverse, modulo 2**64; kept for the next text."""
    global _powers
    if _powers.shape[1] < size:
        steps = np.full((2, max(size, 1 << 17)), np.array([[_FACTOR], [_INVERSE]], np.uint64))
        steps[:, 0] = 1
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers[:, :size]


def mixed(values: np.ndarray) -> np.ndarray:
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Hashes:
    """Polynomial hashes of any substring of a text, after one pass over it."""

    def __init__(self, text: bytes):
        codes = _BYTES[np.frombuffer(text, np.uint8)]
        self.up, self.down = _factors(len(text) + 1)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * self.up[:-1], dtype=np.uint64)))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[start])

    def all(self, size: int) -> np.ndarray:
        """Hashes of all substrings of one size, in order."""
        return mixed((self.sums[size:] - self.sums[:-size]) * self.down[:len(self.sums) - size])


def _sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    blocks = -(-len(values) // size)
    padded = np.full(blocks * size, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    rows = padded.reshape(blocks, size)
    left = np.minimum.accumulate(rows, axis=1).ravel()
    right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:len(values) - size + 1], left[size - 1:len(values)])


def anchored_runs(text: bytes, window: int, anchor: int) -> tuple[Hashes, np.ndarray, np.ndarray, np.ndarray]:
    """Cuts the windows of a text (by start) into runs that share an anchor: the substring of
    ``anchor`` bytes with the least hash in the window, the first one of equals. Equal windows
    have equal anchors, wherever they are. Returns the hashes, and per run the first window,
    the last one and the anchor's start."""
    hashes = Hashes(text)
    places = np.uint64((1 << 32) - 1)  # half the bits compare anchors, the other half find them
    grams = (hashes.all(anchor) & ~places) | np.arange(len(text) - anchor + 1, dtype=np.uint64)
    chosen = (_sliding_least(grams, window - anchor + 1) & places).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
    last = np.concatenate((first[1:], [len(chosen)])) - 1
    return hashes, first, last, chosen[first]

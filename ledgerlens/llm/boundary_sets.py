"""Compressed sets of text offsets that find the nth offset quickly.

Offsets are split by their upper bits into containers of 65,536 values. Each container
takes the smallest of three forms: a sorted array, a bitmap, or runs of consecutive
values. The containers' cumulative cardinalities lead from a rank to its container, where
a local search ends the lookup.
"""

from __future__ import annotations

import numpy as np

LOW_BITS = 16
BITMAP_BYTES = 1 << LOW_BITS >> 3


class ArrayContainer:
    """Few scattered values: kept as they are."""

    def __init__(self, low: np.ndarray) -> None:
        self.low = low.astype(np.uint16)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self.low[ranks].astype(np.int64)


class RunContainer:
    """Consecutive values: the first of each run, and how many values come before it."""

    def __init__(self, low: np.ndarray, starts: np.ndarray) -> None:
        self.first = low[starts].astype(np.uint16)
        self.before = starts

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.before, ranks, side="right") - 1
        return self.first[run].astype(np.int64) + ranks - self.before[run]


class BitmapContainer:
    """Many scattered values: one bit each, with the number of values up to each 64-bit word."""

    def __init__(self, low: np.ndarray) -> None:
        flags = np.zeros(1 << LOW_BITS, dtype=np.uint8)
        flags[low] = 1
        self.words = np.packbits(flags, bitorder="little").reshape(-1, 8)
        self.upto = np.cumsum(flags.reshape(-1, 64).sum(axis=1, dtype=np.int64))

    def select(self, ranks: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.upto, ranks, side="right")
        bits = np.unpackbits(self.words[word], axis=1, bitorder="little")
        before = self.upto[word] - bits.sum(axis=1, dtype=np.int64)
        return word * 64 + (np.cumsum(bits, axis=1, dtype=np.int64) > (ranks - before)[:, None]).argmax(axis=1)


class BoundarySet:
    """An unchanging set of offsets, made from distinct ascending integers."""

    def __init__(self, offsets: np.ndarray) -> None:
        high = offsets >> LOW_BITS
        edges = np.flatnonzero(np.diff(high, prepend=-1))
        self.high = high[edges]
        self.upto = np.append(edges[1:], len(offsets))
        self.containers = [self._container(part & ((1 << LOW_BITS) - 1)) for part in np.split(offsets, edges[1:]) if len(part)]

    @staticmethod
    def _container(low: np.ndarray) -> ArrayContainer | RunContainer | BitmapContainer:
        runs = np.flatnonzero(np.diff(low, prepend=-2) != 1)
        if 2 * len(runs) < min(len(low), BITMAP_BYTES // 2):
            return RunContainer(low, runs)
        return ArrayContainer(low) if 2 * len(low) <= BITMAP_BYTES else BitmapContainer(low)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The offsets with these ranks, counted from 0 in ascending order."""
        out = np.empty(len(ranks), dtype=np.int64)
        place = np.searchsorted(self.upto, ranks, side="right")
        for i in np.unique(place).tolist():
            mine = place == i
            before = self.upto[i - 1] if i else 0
            out[mine] = (self.high[i] << LOW_BITS) + self.containers[i].select(ranks[mine] - before)
        return out

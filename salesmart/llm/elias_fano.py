"""Elias-Fano coding of ascending integers in flat NumPy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

U = np.uint64
ONE = U(1)


# Every byte of a 64-bit word: its lowest bit, and its highest.
LOWEST, HIGHEST = U(0x0101010101010101), U(0x8080808080808080)
# Position of the set bit of each rank in each byte value.
IN_BYTE = np.array([([bit for bit in range(8) if byte >> bit & 1] + [0] * 8)[:8] for byte in range(256)], np.uint8).T.copy()


def _select(words: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Position of the set bit with the given rank (from 0) in each 64-bit word."""
    rank = rank.astype(U)
    # The number of set bits up to each byte, in that byte.
    bits = words - ((words >> ONE) & U(0x5555555555555555))
    bits = (bits & U(0x3333333333333333)) + ((bits >> U(2)) & U(0x3333333333333333))
    bits = ((bits + (bits >> U(4))) & U(0x0F0F0F0F0F0F0F0F)) * LOWEST
    shift = np.bitwise_count(((rank * LOWEST | HIGHEST) - bits) & HIGHEST).astype(U) << U(3)
    rank -= ((bits << U(8)) >> shift) & U(0xFF)
    return IN_BYTE.ravel()[((rank << U(8)) & U(0x700)) | ((words >> shift) & U(0xFF))] + shift.astype(np.int64)


def _following(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Position of the first set bit after position ``at`` in each 64-bit word, 64 if there is none."""
    later = (words >> at.astype(U)) >> ONE
    return np.where(later > 0, at + 1 + np.bitwise_count((later & (~later + ONE)) - ONE), 64)


@dataclass(frozen=True)
class EliasFano:
    """Ascending integers: packed low bits, and high bits as gaps in a bit vector."""

    size: int
    low_bits: int
    lows: np.ndarray
    highs: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        values = values.astype(U)
        n = values.size
        largest = int(values[-1]) if n else 0
        low_bits = max(0, (largest // max(n, 1)).bit_length() - 1)
        at = np.arange(n, dtype=U) * U(low_bits)
        low = values & U((1 << low_bits) - 1)
        lows = np.zeros(n * low_bits // 64 + 2, U)
        np.bitwise_or.at(lows, at >> U(6), low << (at & U(63)))
        np.bitwise_or.at(lows, (at >> U(6)) + ONE, (low >> ONE) >> (U(63) - (at & U(63))))
        ones = (values >> U(low_bits)) + np.arange(n, dtype=U)
        highs = np.zeros(((largest >> low_bits) + n) // 64 + 1, U)
        np.bitwise_or.at(highs, ones >> U(6), ONE << (ones & U(63)))
        before = np.concatenate(([0], np.cumsum(np.bitwise_count(highs), dtype=np.int64)))
        return cls(n, low_bits, lows, highs, before)

    def _low(self, i: np.ndarray) -> np.ndarray:
        at = i.astype(U) * U(self.low_bits)
        word, shift = at >> U(6), at & U(63)
        both = (self.lows[word] >> shift) | ((self.lows[word + ONE] << ONE) << (U(63) - shift))
        return both & U((1 << self.low_bits) - 1)

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.ones_before, i, "right") - 1
        at = word * 64 + _select(self.highs[word], i - self.ones_before[word])
        return ((at - i).astype(U) << U(self.low_bits)) | self._low(i)

    def following(self, i: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values with numbers ``i`` and ``i + 1``."""
        word = np.searchsorted(self.ones_before, i, "right") - 1
        inside = _select(self.highs[word], i - self.ones_before[word])
        after = _following(self.highs[word], inside)
        value = ((word * 64 + inside - i).astype(U) << U(self.low_bits)) | self._low(i)
        successor = ((word * 64 + after - i - 1).astype(U) << U(self.low_bits)) | self._low(i + 1)
        far = np.flatnonzero(after == 64)
        successor[far] = self[i[far] + 1]
        return value, successor

    def _with_high(self, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of the values whose high part is ``high``."""
        zeros = np.arange(self.ones_before.size) * 64 - self.ones_before

        def up_to(high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            inside = (high > 0) & (high <= zeros[-1])
            rank = np.where(inside, high - 1, 0)
            word = np.minimum(np.searchsorted(zeros, rank, "right") - 1, self.highs.size - 1)
            at = _select(~self.highs[word], rank - zeros[word])
            return np.where(inside, word * 64 + at - rank, np.where(high > 0, self.size, 0)), word, at

        first, word, at = up_to(high)
        after = _following(~self.highs[word], at)
        stop = word * 64 + after - high
        far = np.flatnonzero((after == 64) | (high == 0) | (high >= zeros[-1]))
        stop[far] = up_to(high[far] + 1)[0]
        return first, stop

    def find(self, values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Index of each value within its range ``[start, end)``, found as successor; -1 if it is not there."""
        high, low = (values >> U(self.low_bits)).astype(np.int64), values & U((1 << self.low_bits) - 1)
        first, stop = self._with_high(high)
        first, stop = np.maximum(first, start), np.minimum(stop, end)
        at, top = first.copy(), np.maximum(first, stop)
        open_ = np.flatnonzero(at < top)
        while open_.size:  # the low bits ascend between the two, so halving finds the successor
            middle = (at[open_] + top[open_]) >> 1
            less = self._low(middle) < low[open_]
            at[open_], top[open_] = np.where(less, middle + 1, at[open_]), np.where(less, top[open_], middle)
            open_ = open_[at[open_] < top[open_]]
        found = np.full(values.size, -1, np.int64)
        inside = np.flatnonzero(at < stop)
        hit = inside[self._low(at[inside]) == low[inside]]
        found[hit] = at[hit]
        return found

"""A wavelet matrix: a sequence of small integers as bit-planes that answer access, rank and select."""

from __future__ import annotations

import numpy as np

BLOCK = 64  # bytes between two stored ranks


def split_places(ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of the zeros and of the ones. On random bits, moving values by place is much faster than by mask."""
    return np.flatnonzero(~ones), np.flatnonzero(ones)


class WaveletMatrix:
    """Plane ``k`` holds one bit of every value, highest bit first.

    Below each plane, values with a 0 there come before those with a 1, each in
    their former order. ``ranks`` stores the number of ones before every block,
    so counting ones up to any place reads at most one block.
    """

    def __init__(self, length: int, planes: list[bytes], ranks: list[bytes]):
        self.length = length
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ranks = [np.frombuffer(r, np.uint32) for r in ranks]
        self.zeros = [length - self._ones(k, length) for k in range(len(planes))]

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        planes, ranks = [], []
        if values.max(initial=0) < 1 << 16:
            values = values.astype(np.uint16)
        for bit in reversed(range(max(1, int(values.max(initial=0)).bit_length()))):
            ones = (values & values.dtype.type(1 << bit)) != 0
            plane = np.packbits(ones)
            starts = np.arange(0, len(plane), BLOCK)
            held = np.add.reduceat(np.bitwise_count(plane), starts, dtype=np.uint32) if len(plane) else starts
            planes.append(plane.tobytes())
            ranks.append(np.concatenate([[0], np.cumsum(held)]).astype(np.uint32).tobytes())
            values = np.concatenate([values.take(places) for places in split_places(ones)])
        return cls(len(values), planes, ranks)

    def _ones(self, k: int, end: int) -> int:
        """Ones among the first ``end`` bits of plane ``k``."""
        byte, rest = divmod(end, 8)
        block = byte // BLOCK
        total = int(self.ranks[k][block]) + int(np.bitwise_count(self.planes[k][block * BLOCK:byte]).sum())
        return total + (int(self.planes[k][byte]) >> (8 - rest)).bit_count() if rest else total

    def _bit(self, k: int, at: int) -> int:
        return int(self.planes[k][at // 8]) >> (7 - at % 8) & 1

    def access(self, at: int) -> int:
        """The value at a place."""
        value = 0
        for k in range(len(self.planes)):
            bit = self._bit(k, at)
            at = self.zeros[k] + self._ones(k, at) if bit else at - self._ones(k, at)
            value = value << 1 | bit
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` among the first ``end`` values lie below the last plane."""
        start = 0
        if value >> len(self.planes):
            return 0, 0
        for k in range(len(self.planes)):
            if value >> (len(self.planes) - 1 - k) & 1:
                start, end = self.zeros[k] + self._ones(k, start), self.zeros[k] + self._ones(k, end)
            else:
                start, end = start - self._ones(k, start), end - self._ones(k, end)
        return start, end

    def rank(self, value: int, end: int) -> int:
        """How often ``value`` occurs among the first ``end`` values."""
        start, end = self._range(value, end)
        return end - start

    def select(self, value: int, nth: int) -> int:
        """The place of the ``nth`` occurrence of ``value``, from 0."""
        start, end = self._range(value, self.length)
        if not 0 <= nth < end - start:
            raise IndexError(f"{value} occurs {end - start} times")
        at = start + nth
        for k in reversed(range(len(self.planes))):
            one = value >> (len(self.planes) - 1 - k) & 1
            nth_bit, low, high = at - self.zeros[k] if one else at, 0, self.length
            while low < high:  # the shortest prefix of the plane with more than nth_bit such bits
                middle = (low + high) // 2
                ones = self._ones(k, middle + 1)
                if (ones if one else middle + 1 - ones) > nth_bit:
                    high = middle
                else:
                    low = middle + 1
            at = low
        return at

    def values(self) -> np.ndarray:
        """The whole sequence, put back in order plane by plane from the last."""
        out = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for k in reversed(range(len(self.planes))):
            ones = np.unpackbits(self.planes[k], count=self.length).view(bool)
            above, (low, high) = np.empty_like(out), split_places(ones)
            above[low] = out[:self.zeros[k]]
            above[high] = out[self.zeros[k]:] | out.dtype.type(1 << (len(self.planes) - 1 - k))
            out = above
        return out.astype(np.uint32)

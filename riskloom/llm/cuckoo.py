"""Cuckoo filters: sets of 128-bit keys in about five bytes a key, with removal."""

from __future__ import annotations

import numpy as np

from riskloom.llm.words import mix

SLOTS = 4
FULL = 0.9
_EVICTIONS = 400
_LOW = np.uint64(0xFFFFFFFF)


class CuckooFilter:
    """Buckets of four 32-bit marks; a key's mark lies in one of two buckets.

    A key is a row of two 64-bit numbers, of which the filter reads the second.
    It never misses a key that it holds and accepts another one with a
    probability of 2e-9 at most. Equal marks are held as often as they were
    added, so removing a key leaves others with its mark in place.
    """

    def __init__(self, cells: np.ndarray):
        self.cells = cells

    @classmethod
    def for_count(cls, count: int) -> CuckooFilter:
        """An empty filter with room for ``count`` keys."""
        buckets = 1 << max(1, int(np.ceil(np.log2(max(1, count) / (SLOTS * FULL)))))
        return cls(np.zeros((buckets, SLOTS), np.uint32))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint32).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.cells.tobytes()

    def _other(self, bucket: np.ndarray, marks: np.ndarray) -> np.ndarray:
        """The second bucket of a mark in the first one, and the other way round."""
        return bucket ^ (mix(marks.astype(np.uint64)) & np.uint64(len(self.cells) - 1)).astype(np.int64)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values = np.ascontiguousarray(keys[:, 1]).view(np.uint64)
        bucket = ((values >> np.uint64(32)) & np.uint64(len(self.cells) - 1)).astype(np.int64)
        return np.maximum(values & _LOW, np.uint64(1)).astype(np.uint32), bucket

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Which keys the filter holds."""
        marks, bucket = self._places(keys)
        return ((self.cells[bucket] == marks[:, None]).any(axis=1)
                | (self.cells[self._other(bucket, marks)] == marks[:, None]).any(axis=1))

    def add(self, keys: np.ndarray) -> bool:
        """Add keys; False if the filter is too full, which leaves it unusable."""
        marks, bucket = self._places(keys)
        chance = np.random.default_rng(len(self.cells))
        for turn in range(_EVICTIONS):
            if not len(marks):
                return True
            order = np.argsort(bucket, kind="stable")
            marks, bucket = marks[order], bucket[order]
            # The n-th newcomer of a bucket takes its n-th free slot.
            rank = np.arange(len(bucket)) - np.searchsorted(bucket, bucket)
            free = np.cumsum(self.cells[bucket] == 0, axis=1)
            fits = free[:, -1] > rank
            slot = (free > rank[:, None]).argmax(axis=1)
            self.cells[bucket[fits], slot[fits]] = marks[fits]
            marks, bucket = marks[~fits], bucket[~fits]
            if turn:
                # The bucket is full: one newcomer takes the place of an older mark.
                first = np.unique(bucket, return_index=True)[1]
                slot = chance.integers(SLOTS, size=len(first))
                evicted = self.cells[bucket[first], slot]
                self.cells[bucket[first], slot] = marks[first]
                marks[first] = evicted
            bucket = self._other(bucket, marks)
        return not len(marks)

    def remove(self, keys: np.ndarray) -> None:
        """Remove keys that were added before."""
        marks, bucket = self._places(keys)
        for _ in range(2):
            while len(marks):
                # Equal marks of one bucket leave it one by one.
                _, first = np.unique(bucket.astype(np.uint64) << np.uint64(32) | marks, return_index=True)
                held = self.cells[bucket[first]] == marks[first][:, None]
                found = held.any(axis=1)
                if not found.any():
                    break
                gone = first[found]
                self.cells[bucket[gone], held[found].argmax(axis=1)] = 0
                marks, bucket = np.delete(marks, gone), np.delete(bucket, gone)
            bucket = self._other(bucket, marks)
        if len(marks):
            raise ValueError(f"{len(marks)} keys were never added")

"""Cuckoo filters: sets of keys in two bytes each, from which keys can be removed.

A key leaves a 16-bit fingerprint in one of two buckets. The second bucket
follows from the first and the fingerprint, so entries can move between their
buckets to make room. Where that is not enough all buckets get wider, which
needs no look at the keys. All keys of a call are handled together with array
operations.
"""

from __future__ import annotations

import numpy as np

from tweetsift.llm.words import mix

BUCKETS = 1 << 15
_WIDTH = 4
_FILL = 0.8


class CuckooFilter:
    """``contains`` is true for every key added and not removed since, and for
    about one other key in ``32768 / width``. Add a key once and remove only keys
    that were added."""

    def __init__(self, cells: bytes | None = None):
        slots = np.zeros((BUCKETS, _WIDTH), np.uint16) if cells is None else np.frombuffer(cells, np.uint16).copy()
        self._slots = slots.reshape(BUCKETS, -1)

    def to_bytes(self) -> bytes:
        return self._slots.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = mix(keys)
        prints = (keys % np.uint64(65535)).astype(np.uint16) + np.uint16(1)
        return prints, (keys >> np.uint64(40)).astype(np.int64) % BUCKETS

    def _other(self, prints: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        return bucket ^ (mix(prints.astype(np.uint64)) >> np.uint64(40)).astype(np.int64) % BUCKETS

    def contains(self, keys: np.ndarray) -> np.ndarray:
        prints, bucket = self._places(keys)
        return np.logical_or(*((self._slots[b] == prints[:, None]).any(1) for b in (bucket, self._other(prints, bucket))))

    def add(self, keys: np.ndarray) -> None:
        prints, bucket = self._places(keys)
        self._widen_for(len(keys))
        tries = 0
        while len(prints):
            if tries and tries % 500 == 0:
                self._widen_for(self._slots.size)
            # One entry per bucket and try: into a free slot, or in place of another.
            target, at = np.unique(bucket, return_index=True)
            free = self._slots[target] == 0
            slot = np.where(free.any(1), free.argmax(1), tries % self._slots.shape[1])
            moved = self._slots[target, slot]
            self._slots[target, slot] = prints[at]
            out = moved > 0
            prints = np.append(np.delete(prints, at), moved[out])
            bucket = np.append(np.delete(bucket, at), self._other(moved[out], target[out]))
            tries += 1

    def _widen_for(self, more: int) -> None:
        needed = (np.count_nonzero(self._slots) + more) / (_FILL * BUCKETS)
        extra = -(-max(int(np.ceil(needed)) - self._slots.shape[1], 0) // _WIDTH) * _WIDTH
        self._slots = np.pad(self._slots, ((0, 0), (0, extra)))

    def remove(self, keys: np.ndarray) -> None:
        prints, bucket = self._places(keys)
        for second in (False, True):
            while len(prints):
                places = self._other(prints, bucket) if second else bucket
                here = self._slots[places] == prints[:, None]
                found = np.flatnonzero(here.any(1))
                if not len(found):
                    break
                # Entries of one bucket go one after another.
                at = found[np.unique(places[found], return_index=True)[1]]
                self._slots[places[at], here[at].argmax(1)] = 0
                prints, bucket = np.delete(prints, at), np.delete(bucket, at)

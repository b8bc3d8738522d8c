"""Vectorised word hashing for operators that run on Arrow batches.

A word is a maximal run of bytes other than space and ``\\t\\n\\v\\f\\r``. All
words of many texts are hashed together with array operations: a prefix sum
of ``value[byte] * base**position`` gives every word's polynomial hash as one
subtraction, without a Python loop over words or texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are hashed in blocks of about this many bytes, which bounds the
# temporary arrays to a few MB whatever the batch holds.
BLOCK_BYTES = 1 << 16

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_VALUES = np.random.Generator(np.random.PCG64(20240501)).integers(
    1, 1 << 63, 256, dtype=np.uint64
)


class Words(NamedTuple):
    """The words of some consecutive texts, in order."""

    first_text: int
    n_texts: int
    text: np.ndarray  # index of each word's text, counted from first_text
    start: np.ndarray  # byte offsets into data
    end: np.ndarray
    hash: np.ndarray  # 64-bit, equal for equal words
    data: np.ndarray

    def bounds(self) -> np.ndarray:
        """Position of each text's first word, and the number of words."""
        return np.searchsorted(self.text, np.arange(self.n_texts + 1))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (an invertible finaliser)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_TABLES: list[np.ndarray] = []


def _power_tables(size: int) -> list[np.ndarray]:
    if not _TABLES or len(_TABLES[0]) < size:
        _TABLES[:] = [_powers(_BASE, size), _powers(_BASE_INVERSE, size)]
    return _TABLES


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's bytes and its offsets into them; null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), ends
    return np.frombuffer(data, np.uint8), ends


def hashed_words(column: pa.Array, lower: bool = False) -> Iterator[Words]:
    """The hashed words of a text column, in blocks of whole texts.

    ``lower`` folds A-Z first. Null and empty texts have no words. A text
    longer than a block is a block of its own.
    """
    data, offsets = text_bytes(column)
    first, n = 0, len(column)
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), n)
        block = data[offsets[first] : offsets[last]]
        starts = offsets[first : last + 1] - offsets[first]
        yield _hash_block(first, block, starts, lower)
        first = last


def _hash_block(first: int, data: np.ndarray, offsets: np.ndarray, lower: bool) -> Words:
    if lower:
        data = _LOWER[data]
    word = ~_SEPARATOR[data]
    after_gap = np.ones(len(data) + 1, bool)
    after_gap[1:-1] = ~word[:-1]
    after_gap[offsets] = True
    start = np.flatnonzero(word & after_gap[:-1])
    before_gap = np.ones(len(data), bool)
    before_gap[:-1] = ~word[1:] | after_gap[1:-1]
    end = np.flatnonzero(word & before_gap) + 1
    up, down = _power_tables(max(len(data), BLOCK_BYTES) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * up[: len(data)], out=total[1:])
    hashes = mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))
    text = np.searchsorted(offsets, start, "right") - 1
    return Words(first, len(offsets) - 1, text, start, end, hashes, data)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive words; run i starts at word i.

    Runs are taken over the whole array: callers drop those that cross from
    one text into the next.
    """
    size = max(len(hashes) - n + 1, 0)
    total = np.zeros(size, np.uint64)
    for i in range(n):
        total = total * np.uint64(_BASE) + hashes[i : i + size]
    return mix(total)


def range_hashes(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the words from each start up to each end, whatever their number."""
    up, down = _power_tables(max(len(hashes), BLOCK_BYTES) + 1)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


class Lines(NamedTuple):
    """The lines of some consecutive texts, in order."""

    first_text: int
    text: np.ndarray  # index of each line's text, counted from first_text
    start: np.ndarray  # byte offsets into the block, without the line's end
    end: np.ndarray
    chars: np.ndarray  # characters of the line without white space at its ends
    hashes: np.ndarray  # two 64-bit hashes of these characters in lower case (A-Z)


def hashed_lines(column: pa.Array) -> Iterator[Lines]:
    """The hashed lines of a text column, split at ``\\n``, in blocks of whole
    texts. Null and empty texts have one empty line."""
    data, offsets = text_bytes(column)
    first, n = 0, len(column)
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), n)
        yield _lines(first, data[offsets[first] : offsets[last]], offsets[first + 1 : last + 1] - offsets[first])
        first = last


def _lines(first: int, data: np.ndarray, text_ends: np.ndarray) -> Lines:
    # Twice the place where a line ends, plus one where that is a line break.
    marks = np.sort(np.append(2 * text_ends, 2 * np.flatnonzero(data == 0x0A) + 1), kind="stable")
    closes_text = marks % 2 == 0
    start, end = np.append(0, (marks[:-1] + 1) // 2), marks // 2
    solid = np.append(np.flatnonzero(~_SEPARATOR[data]), 0)
    lo, hi = np.searchsorted(solid[:-1], start), np.searchsorted(solid[:-1], end)
    left = np.where(hi > lo, solid[lo], 0)
    right = np.where(hi > lo, solid[hi - 1] + 1, 0)
    chars = np.append(0, np.cumsum(data & 0xC0 != 0x80))
    up, down = _power_tables(max(len(data), BLOCK_BYTES) + 1)
    hashes = []
    for values in (_VALUES, mix(_VALUES)):
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[_LOWER[data]] * up[: len(data)], out=total[1:])
        hashes.append(mix((total[right] - total[left]) * down[left] + (right - left).astype(np.uint64)))
    return Lines(first, np.cumsum(closes_text) - closes_text, start, end, chars[right] - chars[left], np.stack(hashes))


def replaced(texts: pa.Array, changed: dict[int, str]) -> pa.Array:
    """A text column with new values at some positions."""
    texts = texts.cast(pa.string())
    if not changed:
        return texts
    mask = np.zeros(len(texts), bool)
    mask[list(changed)] = True
    return pc.replace_with_mask(texts, pa.array(mask), pa.array([changed[i] for i in sorted(changed)], pa.string()))

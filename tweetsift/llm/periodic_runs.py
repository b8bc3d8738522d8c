"""Periodic runs: stretches of a text in which the same words come round again
and again, as in looping generations or repeated table rows.

A run has a smallest period of q words, is at least ``MIN_WORDS`` and
``MIN_TURNS * q`` words long, and cannot be extended by a word on either side.
Texts are handled in blocks with array operations:

1. Candidates. A run of period q is long enough to hold a whole group of
   ``GROUP`` words and its copy q words later at one of the positions on a
   grid whose step grows with q. So n/1 + n/2 + n/3 + ... comparisons find at
   least one place in every run, whatever its period.
2. Grammar. Texts with a candidate are recompressed: equal neighbours become
   one symbol with a count, then pairs of neighbours become one symbol, by turns,
   until one symbol is left. Both steps look only at neighbours, so equal
   stretches are cut alike apart from their ends.
3. Extension. How far two places agree is read from the grammar: climb while
   both places begin a symbol, descend where the symbols differ. Each level takes
   a few steps, so long runs cost no more than short ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tweetsift.llm.words import Words, hashed_words, mix, ngram_hashes, replaced

MIN_WORDS = 24
MIN_TURNS = 3
GROUP = 8

# Candidates are tried this many at a time, which bounds the arrays in use.
_AT_ONCE = 1 << 18

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


class Level(NamedTuple):
    """One step of the grammar: neighbours that became one symbol."""

    symbols: np.ndarray
    begins: np.ndarray  # whether a symbol of the level above begins here
    parent: np.ndarray  # index of that symbol
    first: np.ndarray  # where each symbol of the level above begins
    is_blocks: bool


def recompress(symbols: np.ndarray) -> list[Level]:
    """The grammar of a sequence whose last symbol occurs nowhere else."""
    levels: list[Level] = []
    for step in count():
        if len(symbols) == 1:
            return levels
        is_blocks = step % 2 == 0
        begins = np.ones(len(symbols), bool)
        if is_blocks:
            begins[1:] = symbols[1:] != symbols[:-1]
        else:
            # Each symbol is a left or a right one, drawn anew at every step.
            left = mix(symbols + np.uint64(step)) & np.uint64(1) == 0
            begins[1:] = ~(left[:-1] & ~left[1:])
        first = np.flatnonzero(begins)
        if len(first) < len(symbols):
            levels.append(Level(symbols, begins, np.cumsum(begins) - 1, first, is_blocks))
            size = np.diff(np.append(first, len(symbols))).astype(np.uint64)
            last = symbols[first + size.astype(np.int64) - 1]
            rule = size * np.uint64(3) if is_blocks else mix(last) | np.uint64(1)
            symbols = np.where(size > 1, mix(mix(symbols[first]) + rule), symbols[first])


def agreement(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols agree from each place in ``a`` and its partner in ``b``."""
    start = a
    a, b = a.copy(), b.copy()
    stuck = np.full(len(a), -1)
    for depth, level in enumerate(levels):
        rising = np.flatnonzero(stuck < 0)
        waiting = rising
        while len(waiting := waiting[~(level.begins[a[waiting]] & level.begins[b[waiting]])]):
            step = _agreeing(level, a[waiting], b[waiting])
            a[waiting] += step
            b[waiting] += step
            stuck[waiting[step == 0]] = depth
            waiting = waiting[step > 0]
        rising = rising[stuck[rising] < 0]
        a[rising], b[rising] = level.parent[a[rising]], level.parent[b[rising]]
    for depth in range(len(levels) - 1, -1, -1):
        level = levels[depth]
        above = np.flatnonzero((stuck < 0) | (stuck > depth))
        a[above], b[above] = level.first[a[above]], level.first[b[above]]
        moving = above
        while len(moving):
            step = _agreeing(level, a[moving], b[moving])
            a[moving] += step
            b[moving] += step
            moving = moving[step > 0]
    return a - start


def _agreeing(level: Level, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Symbols that can be passed at once: the common rest of two blocks, or one."""
    same = level.symbols[a] == level.symbols[b]
    if not level.is_blocks:
        return same.astype(np.int64)
    ends = np.append(level.first, len(level.symbols))
    rest = np.minimum(ends[level.parent[a] + 1] - a, ends[level.parent[b] + 1] - b)
    return np.where(same, rest, 0)


def _candidates(block: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods where a group of words comes again one period later."""
    bounds = block.bounds()
    groups = ngram_hashes(block.hash, GROUP)
    longest = int(np.diff(bounds).max(initial=0)) // MIN_TURNS
    period = np.arange(1, longest + 1)
    step = np.maximum(MIN_WORDS, MIN_TURNS * period) - period - GROUP + 1
    tries = np.maximum(-(-(len(groups) - period) // step), 0)
    reached = np.cumsum(tries)
    for lo in range(0, int(tries.sum()), _AT_ONCE):
        number = np.arange(lo, min(lo + _AT_ONCE, int(reached[-1])))
        which = np.searchsorted(reached, number, "right")
        at = (number - reached[which] + tries[which]) * step[which]
        q = period[which]
        hit = (groups[at] == groups[at + q]) & (block.text[at] == block.text[at + q + GROUP - 1])
        if hit.any():
            yield at[hit], q[hit]


def block_runs(block: Words) -> np.ndarray:
    """All runs of a block's texts: rows of start (in the block's words), end
    and period, in order of start and period."""
    found = [np.zeros((0, 3), np.int64)]
    levels = None
    for at, period in _candidates(block):
        if levels is None:
            levels, forward, backward = _both_ways(block, np.unique(block.text[at]))
        elif (forward[at] < 0).any():
            more = np.flatnonzero(forward >= 0)
            levels, forward, backward = _both_ways(block, np.unique(np.append(block.text[more], block.text[at])))
        ahead = agreement(levels, forward[at], forward[at + period])
        behind = agreement(levels, backward[at], backward[at + period]) - 1
        start, end = at - behind, at + period + ahead
        long = end - start >= np.maximum(MIN_WORDS, MIN_TURNS * period)
        found.append(np.unique(np.stack([start, end, period], 1)[long], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # A stretch also repeats with every multiple of its period.
    smallest = np.ones(len(runs), bool)
    smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _both_ways(block: Words, texts: np.ndarray):
    """The grammar of some texts, forwards and backwards, each text closed by a
    symbol of its own, and where each word of the block stands in both."""
    chosen = np.flatnonzero(np.isin(block.text, texts))
    closing = np.searchsorted(texts, block.text[chosen])
    forward = np.full(len(block.hash), -1)
    forward[chosen] = np.arange(len(chosen)) + closing
    half = len(chosen) + len(texts)
    backward = np.where(forward >= 0, 2 * half - 1 - forward, -1)
    # Closing symbols are numbers, which no hashed word is likely to equal.
    symbols = np.arange(2 * half + 1, dtype=np.uint64)
    symbols[forward[chosen]] = block.hash[chosen]
    symbols[backward[chosen]] = block.hash[chosen]
    return recompress(symbols), forward, backward


def _collapsed(raw: bytes, start: np.ndarray, runs: np.ndarray) -> bytes:
    """The text with only the first turn of each run, and the white space
    after the words that stay. ``start`` holds the byte offset of each word."""
    depth = np.zeros(len(start) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 1], -1)
    again = np.cumsum(depth)[:-1] > 0
    begins = np.append(start, len(raw))
    edges = np.flatnonzero(np.diff(np.concatenate([[True], again, [True]])))
    return raw[: start[0]] + b"".join(raw[begins[a] : begins[b]] for a, b in zip(edges[::2], edges[1::2]))


def periodic_runs(text: Column) -> Column:
    """The runs of each text and the text without their repeats.

    A struct of ``runs`` (start, length and period in words, ordered by start,
    then period) and ``collapsed``, the text with only the first turn of every
    run. A word is any stretch without white space; case counts. Texts without
    runs, null and empty ones included, have no entries and stay as they are.
    """

    @arrow_udf(f"struct<runs:{RUNS},collapsed:string>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes, rows, changed = np.zeros(len(texts), np.int64), [], {}
            for block in hashed_words(texts):
                runs, bounds = block_runs(block), block.bounds()
                owner = block.text[runs[:, 0]]
                edges = np.flatnonzero(np.diff(owner, prepend=-1, append=-1))
                for lo, hi in zip(edges[:-1], edges[1:]):
                    i = int(owner[lo])
                    own = runs[lo:hi] - [bounds[i], bounds[i], 0]
                    sizes[block.first_text + i] = hi - lo
                    rows.append(own)
                    raw = texts[block.first_text + i].as_py().encode()
                    words = block.start[bounds[i] : bounds[i + 1]]
                    base = words[0] - (len(raw) - len(raw.lstrip(b" \t\n\v\f\r")))
                    changed[block.first_text + i] = _collapsed(raw, words - base, own).decode()
            start, end, period = np.concatenate([np.zeros((0, 3), np.int64), *rows]).T
            entries = pa.StructArray.from_arrays(
                [pa.array(start), pa.array(end - start), pa.array(period)], ["start", "length", "period"]
            )
            offsets = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(offsets, entries), replaced(texts, changed)], ["runs", "collapsed"]
            )

    return find(text)


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Keep only the first turn of every periodic run of a text column. All
    rows and other columns stay as they are."""
    return docs.withColumn(text, periodic_runs(F.col(text))["collapsed"])

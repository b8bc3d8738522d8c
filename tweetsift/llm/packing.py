"""Packing of documents into training sequences of a fixed length.

Documents are packed in groups of two million tokens, each inside one task
and without a shuffle, so packing scales with the number of input splits and
a lost executor only repeats its own splits. In a group:

1. Every document longer than a window fills whole windows with its front.
2. The lengths that remain form a histogram of ``CLASS_TOKENS``-wide classes.
   All combinations of up to three classes that fill a window are enumerated,
   and non-negative least squares finds how often to repeat each so that
   together they use up the histogram.
3. The repeat counts are rounded and the combinations filled with documents.
4. Documents left over are laid end to end, longest first, and cut where a
   window is full. The last stretch becomes sequences whose lengths are powers
   of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tweetsift.llm import tables
from tweetsift.llm.bpe import Tokenizer, encode_text

WINDOW = 2048
CLASS_TOKENS = 16
GROUP_TOKENS = 1 << 21
# Pieces that leave a task together, at most a few MB of tokens.
_PIECES_AT_ONCE = 512
# Sequence ids are the task's number shifted by this, plus a running number.
_TASK_SHIFT = 40


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that minimises |a x - b|, by an active-set search.

    The result has at most as many non-zero entries as ``a`` has rows.
    """
    gram, target = a.T @ a, a.T @ b
    x = np.zeros(a.shape[1])
    used = np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(float(np.abs(target).max(initial=0)), 1.0)
    for _ in range(3 * a.shape[1]):
        gradient = np.where(used, -np.inf, target - gram @ x)
        best = int(np.argmax(gradient))
        if gradient[best] <= tolerance:
            break
        used[best] = True
        while used.any():
            at = np.flatnonzero(used)
            solution = np.linalg.lstsq(gram[np.ix_(at, at)], target[at], rcond=None)[0]
            if solution.min() > 0:
                x[:] = 0
                x[at] = solution
                break
            falling = solution <= 0
            step = np.min(x[at][falling] / (x[at][falling] - solution[falling] + 1e-300))
            x[at] += step * (solution - x[at])
            drop = at[falling & (x[at] <= 1e-12)]
            if not len(drop):
                drop = at[falling]
            x[drop] = 0
            used[drop] = False
    return x


@lru_cache(maxsize=4)
def fillings(parts: int, depth: int = 3) -> tuple[list[tuple[int, ...]], np.ndarray]:
    """All multisets of up to ``depth`` classes that add up to ``parts``, and
    the matrix that counts each class in each of them."""
    found = [
        combo
        for n in range(1, depth + 1)
        for head in combinations_with_replacement(range(1, parts + 1), n - 1)
        if (last := parts - sum(head)) >= max(head, default=1)
        for combo in [(*head, last)]
    ]
    counts = np.zeros((parts + 1, len(found)))
    for j, combo in enumerate(found):
        for c in combo:
            counts[c, j] += 1
    return found, counts


def plan(lengths: np.ndarray, window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold each token
    of documents with these lengths once."""
    pieces = []
    sequence = 0
    for doc in np.flatnonzero(lengths >= window):
        for start in range(0, int(lengths[doc]) - window + 1, window):
            pieces.append((int(doc), start, window, sequence, 0))
            sequence += 1
    rest = lengths % window
    parts = window // CLASS_TOKENS
    size_class = -(-rest // CLASS_TOKENS)
    queues = {
        int(c): np.flatnonzero(size_class == c).tolist() for c in np.unique(size_class[rest > 0])
    }
    histogram = np.bincount(size_class[rest > 0], minlength=parts + 1).astype(float)
    combos, counts = fillings(parts)
    possible = np.flatnonzero((counts <= histogram[:, None]).all(axis=0))
    repeats = np.zeros(len(combos))
    if len(possible):
        repeats[possible] = nonnegative_least_squares(counts[:, possible], histogram)
    for j in np.argsort(-repeats, kind="stable"):
        for _ in range(int(np.rint(repeats[j]))):
            if any(len(queues[c]) < counts[c, j] for c in combos[j]):
                break
            offset = 0
            for c in combos[j]:
                doc = queues[c].pop()
                pieces.append((doc, int(lengths[doc] - rest[doc]), int(rest[doc]), sequence, offset))
                offset += int(rest[doc])
            sequence += 1
    left = sorted((d for q in queues.values() for d in q), key=lambda d: (-rest[d], d))
    return pieces + _end_to_end(left, lengths, rest, sequence, window)


def _end_to_end(left, lengths, rest, sequence, window):
    """Documents one after another, cut where a sequence is full."""
    pieces = []
    remaining = int(sum(rest[d] for d in left))
    capacity = offset = 0
    for doc in left:
        start = int(lengths[doc] - rest[doc])
        while start < lengths[doc]:
            if offset == capacity:
                sequence += bool(capacity)
                offset, capacity = 0, min(window, 1 << (remaining.bit_length() - 1))
            length = min(int(lengths[doc]) - start, capacity - offset)
            pieces.append((doc, start, length, sequence, offset))
            start, offset, remaining = start + length, offset + length, remaining - length
    return pieces


def pack(
    docs: DataFrame, tokenizer: Tokenizer, key: str = "doc_id", text: str = "text", end_id: int = 1
) -> DataFrame:
    """Pieces of documents with their place in a packed sequence.

    One row per piece: the key column, ``start`` (tokens of the document
    before the piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset``
    (in the sequence) and ``token_ids`` (little-endian unsigned 32-bit).
    ``end_id`` closes every document, so null and empty texts are one token.
    Keys may be null or repeated: each row is packed by itself. Other columns
    are left out.
    """
    schema = T.StructType(
        [T.StructField(key, docs.schema[key].dataType)]
        + [T.StructField(c, T.LongType()) for c in ("start", "length", "doc_tokens", "sequence_id", "offset")]
        + [T.StructField("token_ids", T.BinaryType())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = tokenizer.vocabulary()
        base = TaskContext.get().partitionId() << _TASK_SHIFT
        end = np.array([end_id], "<u4")
        keys, ids, held = [], [], 0
        for batch in batches:
            for k, t in zip(batch.column(0), batch.column(1)):
                tokens = np.concatenate([*encode_text(vocabulary, t.as_py() or ""), end])
                keys.append(k.as_py())
                ids.append(tokens.astype("<u4", copy=False))
                held += len(tokens)
                if held >= GROUP_TOKENS:
                    base = yield from pack_group(keys, ids, base, batch.schema.field(0).type)
                    keys, ids, held = [], [], 0
        if keys:
            yield from pack_group(keys, ids, base, batch.schema.field(0).type)

    def pack_group(keys, ids, base, key_type):
        """Yields the pieces of a group and returns the next free sequence id."""
        pieces = plan(np.array([len(i) for i in ids]))
        for at in range(0, len(pieces), _PIECES_AT_ONCE):
            rows = pieces[at : at + _PIECES_AT_ONCE]
            doc, start, length, sequence, offset = map(list, zip(*rows))
            columns = [
                pa.array([keys[d] for d in doc], key_type),
                pa.array(start, pa.int64()),
                pa.array(length, pa.int64()),
                pa.array([len(ids[d]) for d in doc], pa.int64()),
                pa.array([base + s for s in sequence], pa.int64()),
                pa.array(offset, pa.int64()),
                pa.array([ids[d][s : s + n].tobytes() for d, s, n in zip(doc, start, length)], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema.names)
        return base + pieces[-1][3] + 1

    return docs.select(key, text).mapInArrow(run, schema)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    return pack(tables.documents(spark, folder), Tokenizer()).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from tweetsift.llm import packing
from tweetsift.llm.bpe import Tokenizer


def check_plan(lengths):
    """Every token lies in one piece and every sequence is gapless; returns
    the sequence lengths."""
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for doc, start, length, sequence, offset in packing.plan(np.array(lengths)):
        by_doc[doc].append((start, length))
        by_sequence[sequence].append((offset, length))
    for spans, totals in ((by_doc, lengths), (by_sequence, None)):
        for key, pieces in spans.items():
            at = 0
            for start, length in sorted(pieces):
                assert start == at and length > 0
                at += length
            assert at == (totals[key] if totals else at) and (totals or at <= packing.WINDOW)
    assert set(by_doc) == set(range(len(lengths)))
    return [sum(n for _, n in p) for p in by_sequence.values()]


def padding(sizes):
    return sum(packing.WINDOW - s for s in sizes if s & (s - 1))


@pytest.mark.parametrize(
    "lengths",
    [[1], [2048], [2049], [5000, 1, 1], [700] * 50, [1] * 30, [2047] * 9, [1024] * 7, [1_000_003]],
)
def test_odd_groups(lengths):
    check_plan(lengths)


def test_padding_is_small_and_few_documents_are_cut():
    rng = np.random.default_rng(3)
    lengths = np.maximum(rng.lognormal(6.3, 1.0, 4000).astype(int), 1).tolist()
    sizes = check_plan(lengths)
    assert padding(sizes) < 0.015 * sum(lengths)
    pieces = packing.plan(np.array(lengths))
    needed = sum(-(-n // packing.WINDOW) for n in lengths)
    assert len(pieces) < 1.1 * needed


def test_least_squares_against_known_solutions():
    a = np.array([[1.0, 1.0, 0.0], [0.0, 1.0, 1.0]])
    x = packing.nonnegative_least_squares(a, np.array([3.0, 2.0]))
    assert (x >= 0).all() and np.allclose(a @ x, [3, 2])
    x = packing.nonnegative_least_squares(np.array([[1.0, -1.0]]), np.array([-2.0]))
    assert np.allclose(x, [0, 2])


def test_pieces_hold_the_documents_ids(spark):
    rows = [(1, "a b c " * 900), (None, None), (2, ""), (2, "same"), (2, "same"), (3, "long" * 3000)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, offset string")
    pieces = packing.pack(df, Tokenizer()).collect()
    vocabulary = Tokenizer().vocabulary()
    expected = sorted(
        (k is None, k or 0, [*vocabulary.encode(t or "").tolist(), 1]) for k, t in rows
    )
    assert sum(p.length for p in pieces) == sum(len(e[2]) for e in expected)
    whole = [p for p in pieces if p.doc_id == 1]
    ids = b"".join(p.token_ids for p in sorted(whole, key=lambda p: p.start))
    assert np.frombuffer(ids, "<u4").tolist() == [*vocabulary.encode(rows[0][1]).tolist(), 1]
    assert {p.doc_tokens for p in pieces if p.doc_id is None} == {1}
    assert packing.pack(df.limit(0), Tokenizer()).count() == 0

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from helpers import data_dir

from tweetsift.llm.cuckoo import CuckooFilter
from tweetsift.llm.repeated_lines import LineIndex, drop_repeated_lines

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(docs):
    """Texts by key without the lines that a smaller key has."""
    keeper = {}
    line_key = lambda line: line.strip(SPACE).translate(LOWER)
    for key in sorted(docs):
        for line in (docs[key] or "").split("\n"):
            keeper.setdefault(line_key(line), key)
    stays = lambda line, key: len(line_key(line)) < 10 or keeper[line_key(line)] == key
    return {k: t and "\n".join(x for x in t.split("\n") if stays(x, k)) for k, t in docs.items()}


def frame(spark, docs):
    return spark.createDataFrame([(k, t, 1) for k, t in docs.items()], "doc_id long, text string, line int")


def check(spark, index, docs):
    rows = drop_repeated_lines(frame(spark, docs), index).collect()
    assert len(rows) == len(docs)
    assert {r.doc_id: r.text for r in rows} == brute_force(docs)
    assert {r.line for r in rows} <= {1}


def test_cuckoo_filter():
    rng = np.random.default_rng(5)
    keys = np.unique(rng.integers(0, 1 << 63, 400_000, dtype=np.uint64))
    rng.shuffle(keys)
    inside, outside = keys[:250_000], keys[250_000:]
    seen = CuckooFilter()
    for part in np.split(inside, [10, 1000, 150_000]):
        seen.add(part)
    seen = CuckooFilter(seen.to_bytes())
    assert seen.contains(inside).all()
    assert seen.contains(outside).mean() < 0.002
    seen.remove(inside[:100_000])
    assert seen.contains(inside[100_000:]).all()
    assert seen.contains(inside[:100_000]).mean() < 0.002
    seen.remove(inside[100_000:])
    assert not seen.contains(keys).any()


def test_corpus(spark):
    table = pq.read_table(f"{data_dir('sf0.01')}/documents.parquet", columns=["doc_id", "text"])
    docs = dict(zip(*(c.to_pylist() for c in table.columns)))
    index = LineIndex(spark)
    index.add(frame(spark, docs))
    check(spark, index, docs)


def test_documents_come_and_go(spark, tmp_path):
    """Any order of additions and removals leaves what a fresh index would give."""
    rng = random.Random(3)
    lines = [f"line number {i}" for i in range(40)] + ["short", "", "  LINE number 3\t", "Line Number 3é", "x" * 9, "x" * 10]
    text = lambda: "\n".join(rng.choices(lines, k=rng.randrange(6)))
    present = {}
    folder = str(tmp_path / "index")
    for step in range(4):
        new = {k: text() for k in rng.sample(range(step * 100, step * 100 + 100), 12)}
        # Keys smaller than earlier ones take over the lines they share.
        new = {k - 2 * (k % 2) * k: t for k, t in new.items()}
        LineIndex(spark, folder).add(frame(spark, new))
        present |= new
        gone = {k: present.pop(k) for k in rng.sample(sorted(present), 8)}
        index = LineIndex(spark, folder)
        index.remove(frame(spark, gone))
        if step in (1, 3):
            check(spark, index, present)


def test_odd_rows(spark):
    docs = {5: None, 6: "", 7: "\n\n", 8: "a common line\n", 9: "\na common line", 10: "a common line", 11: "same in one\nsame in one"}
    long = "\n".join(f"line {i} of a long text" for i in range(30_000))
    docs |= {12: long, 13: long + "\nand one more"}
    index = LineIndex(spark)
    index.add(frame(spark, docs))
    check(spark, index, docs)
    twice = spark.createDataFrame([(None, "a common line"), (1, "some other line"), (1, "some other line")], "doc_id int, text string")
    index = LineIndex(spark)
    index.add(twice)
    assert sorted(drop_repeated_lines(twice, index).collect(), key=str) == sorted(twice.collect(), key=str)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    index = LineIndex(spark)
    index.add(empty)
    assert drop_repeated_lines(empty, index).count() == 0

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from helpers import data_dir

from tweetsift.llm import components, near_duplicates
from tweetsift.llm.near_duplicates import group_near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, n):
    words = WORD.findall((text or "").translate(LOWER))
    if 0 < len(words) < n:
        return {tuple(words)}
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


def brute_force(rows, n, percent=80):
    """(key, set size) -> smallest key of the component, by comparing all
    sets that share a shingle."""
    sets = [shingles(t, n) for _, t in rows]
    holders = {}
    for i, s in enumerate(sets):
        for g in s:
            holders.setdefault(g, []).append(i)
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, s in enumerate(sets):
        common = {}
        for g in s:
            for j in holders[g]:
                if j < i:
                    common[j] = common.get(j, 0) + 1
        for j, c in common.items():
            if 100 * c >= percent * (len(s) + len(sets[j]) - c):
                parent[root(i)] = root(j)
    lowest = {}
    for i, (k, _) in enumerate(rows):
        if k is not None:
            lowest[root(i)] = min(lowest.get(root(i), k), k)
    return [
        (k, len(s), lowest.get(root(i)), k == lowest.get(root(i)))
        for i, ((k, _), s) in enumerate(zip(rows, sets))
    ]


def order(rows):
    return sorted(map(tuple, rows), key=repr)


def grouped(df, **options):
    rows = group_near_duplicates(df, **options).drop("text_id").collect()
    return order(rows)


def test_matches_brute_force_on_a_small_corpus(spark):
    table = pq.read_table(f"{data_dir('sf0.01')}/documents.parquet", columns=["doc_id", "text"])
    rows = list(zip(*(c.to_pylist() for c in table.columns)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert grouped(df, shingle_words=4) == order(brute_force(rows, 4))


def test_large_family_of_edited_copies(spark, monkeypatch):
    """Copies with 0 to 30 changed words, in several blocks."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 32)
    rng = random.Random(5)
    base = [f"w{rng.randrange(3000)}" for _ in range(300)]
    rows = []
    for i in range(160):
        words = list(base)
        for _ in range(rng.randrange(31)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(10_000)}"
        rows.append((1000 - i, " ".join(words)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert grouped(df) == order(brute_force(rows, 5))


def test_near_copies_among_documents_with_one_licence_text(spark, monkeypatch):
    """All documents share a third of their text and, as in a very large
    collection, a bucket with one that is no near copy."""

    def one_bucket(registers):
        return pa.array([[0]] * len(registers), pa.list_(pa.int64()))

    monkeypatch.setattr(near_duplicates, "_band_keys", one_bucket)
    rng = random.Random(8)
    licence = [f"l{i}" for i in range(90)]
    rows = []
    for i in range(40):
        words = licence + [f"w{rng.randrange(10_000)}" for _ in range(110)]
        rows.append((2 * i, " ".join(words)))
        if i % 2:
            words[150] = "changed"
            rows.append((2 * i + 1, " ".join(words)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert grouped(df) == order(brute_force(rows, 5))


def test_large_groups_keep_about_one_link_a_set(spark):
    """2,000 sets, each linked with 12 of 30 small ones, and a pair apart."""
    rng = random.Random(4)
    links = [(i, b) for i in range(100, 2100) for b in rng.sample(range(30), 12)] + [(9001, 9000)]
    df = spark.createDataFrame(links, "a long, b long")
    fewer = near_duplicates._fewer_links(df)
    assert fewer.count() < 2000 + 30 * 30
    expected = {i: 0 for i in (*range(30), *range(100, 2100))} | {9000: 9000, 9001: 9000}
    assert dict(map(tuple, components.components(fewer).collect())) == expected


def test_odd_rows(spark):
    rows = [
        (5, None), (4, ""), (3, " \n"), (9, "one two"), (8, "ONE two"), (7, "one two three"),
        (2, "é a b c d e f"), (2, "é a b c d e f"), (None, "É a b c d e f"), (None, "lonely text"),
        (1, "q " * 40_000), (6, "q " * 9),
    ] 
    rows = [(k, t) for k, t in rows]
    df = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, component long, n_a long")
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in group_near_duplicates(df).collect()}
    assert {(5, 0, 5), (4, 0, 4), (3, 0, 3), (9, 1, 8), (8, 1, 8), (7, 1, 7), (2, 3, 2)} <= got
    assert {(None, 3, None), (None, 1, None), (1, 1, 1), (6, 1, 1)} <= got
    assert group_near_duplicates(df).count() == len(rows)
    assert group_near_duplicates(df.limit(0)).count() == 0


def test_dropping_keeps_one_of_each_group(spark):
    rows = [(3, "a b c d e f", 1), (1, "A b c d e f", 2), (2, "g", 3), (2, "g", 4), (None, None, 5), (2, "h", 6)]
    df = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    left = near_duplicates.drop_near_duplicates(df)
    assert left.columns == df.columns
    assert sorted(r.text or "" for r in left.collect()) == ["", "A b c d e f", "g", "h"]


def test_estimates_follow_the_overlap():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 1 << 63, 4000, dtype=np.uint64)
    for size, shared in ((300, 270), (1000, 600), (2000, 200), (5, 4)):
        a, b = pool[:size], pool[size - shared : 2 * size - shared]
        owner = np.repeat([0, 1], size)
        registers = near_duplicates.sketch(owner, np.concatenate([a, b]), 2)
        n = np.array([size])
        found = near_duplicates.estimated_overlap(registers[:1], registers[1:], n, n)[0]
        assert abs(found - shared / (2 * size - shared)) < 0.1


def test_components_of_chains_stars_and_pairs(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(10, 60)]
    links = chain + star + [(2, 1), (1, 2), (3, 3)]
    rng = random.Random(2)
    rng.shuffle(links)
    df = spark.createDataFrame(links, "a long, b long")
    expected = {i: 100 for i in range(100, 161)} | {i: 7 for i in (7, *range(10, 60))} | {1: 1, 2: 1}
    assert dict(map(tuple, components.components(df).collect())) == expected
    assert components.components(df.limit(0)).count() == 0

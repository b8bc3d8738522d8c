from __future__ import annotations

import random

import pytest

from tweetsift.llm.periodic_runs import MIN_TURNS, MIN_WORDS, collapse_runs, periodic_runs
from tweetsift.llm.words import BLOCK_BYTES


def brute_force(words):
    """Runs (start, length, period) by comparing all words, period by period."""
    found = {}
    for q in range(1, len(words) // MIN_TURNS + 1):
        start = 0
        for end in range(len(words) - q + 1):
            if end == len(words) - q or words[end] != words[end + q]:
                if end + q - start >= max(MIN_WORDS, MIN_TURNS * q):
                    found.setdefault((start, end + q), q)
                start = end + 1
    return sorted(((s, e - s, q) for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


def without_repeats(words, runs):
    again = {i for s, n, q in runs for i in range(s + q, s + n)}
    return [w for i, w in enumerate(words) if i not in again]


def check(spark, texts):
    df = spark.createDataFrame(enumerate(texts), "id int, text string")
    rows = {r.id: r.r for r in df.select("id", periodic_runs(df.text).alias("r")).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = [(r.start, r.length, r.period) for r in rows[i].runs]
        assert runs == brute_force(words)
        assert (rows[i].collapsed or "").split() == without_repeats(words, runs)
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_loops(spark, seed):
    """Few words and many loops give overlapping, nested and touching runs."""
    rng = random.Random(seed)
    texts = []
    for _ in range(300):
        words = []
        for _ in range(rng.randrange(1, 8)):
            unit = rng.choices("abc", k=rng.randrange(1, 14))
            words += (unit * 40)[: rng.randrange(1, 90)] + rng.choices("abcd", k=rng.randrange(5))
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    check(spark, texts)


def test_odd_texts(spark):
    line = " ".join(f"é{i}" for i in range(50))
    texts = [None, "", " \n", "a", "a " * 23, "a " * 24, " A a" * 12, f" x\n{line}\n{line}", f" x\n{line}\n{line}\n{line} "]
    rows = check(spark, texts)
    assert [rows[i].collapsed for i in (0, 1, 2, 5, 8)] == [None, "", " \n", "a ", f" x\n{line}\n"]


def test_text_longer_than_a_block(spark):
    plain = [f"w{i}" for i in range(BLOCK_BYTES // 6)]
    loop = plain[:9000] * 3
    df = spark.createDataFrame([(" ".join(plain + loop + ["end"] + ["x"] * 70_000),)], "text string")
    runs = df.select(periodic_runs(df.text)["runs"]).first()[0]
    n = len(plain)
    assert [tuple(r) for r in runs] == [(n, 27_000, 9000), (n + 27_001, 70_000, 1)]


def test_other_columns_and_empty_table(spark):
    df = spark.createDataFrame([("a b " * 20, 7)], "text string, runs int")
    assert [tuple(r) for r in collapse_runs(df).collect()] == [("a b ", 7)]
    assert collapse_runs(df.limit(0)).count() == 0

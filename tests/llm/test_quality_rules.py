from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow.parquet as pq
from helpers import data_dir

from tweetsift.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def judged(spark, rows, trusted):
    df = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, score double")
    return quality_rules.judge(df, spark.createDataFrame([(t,) for t in trusted], "doc_id long")).collect()


def test_measures_match_brute_force(spark):
    table = pq.read_table(f"{data_dir('odd')}/documents.parquet", columns=["doc_id", "text"])
    rows = list(zip(*(c.to_pylist() for c in table.columns)))
    long = " ".join(f"w{i % 7000}" for i in range(30_000))
    rows += [(-1, "a b c d e f g h " * 3), (-2, long), (-3, "é🙂 <a>\n\né🙂 <a>\n \n"), (-4, " x"), (-5, "")]
    texts = dict(rows)
    got = judged(spark, rows, [r[0] for r in rows[:300]])
    assert len(got) == len(rows)
    for r in got:
        expected = measures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        failed = expected[0] < 20 or 100 * expected[4] > 30 * expected[0]
        assert r.base_failed == failed and not (failed and r.kept)


def test_score_is_the_mean_log_ratio(spark, monkeypatch):
    """With far more buckets than words, hashing does not blur the counts."""
    monkeypatch.setattr(quality_rules, "BUCKETS", 4096)
    texts = {1: "good fine good day", 2: "bad bad spam day", 3: "good spam"}
    got = {r.doc_id: r.score for r in judged(spark, list(texts.items()), [1])}

    def grams(text):
        words = text.split()
        return [*words, *zip(words, words[1:])]

    raw, trusted = Counter(g for t in texts.values() for g in grams(t)), Counter(grams(texts[1]))
    shift = math.log(sum(raw.values()) + 4096) - math.log(sum(trusted.values()) + 4096)
    for key, text in texts.items():
        parts = [math.log(trusted[g] + 1) - math.log(raw[g] + 1) + shift for g in grams(text)]
        assert math.isclose(got[key], sum(parts) / len(parts), abs_tol=1e-9)


def test_unlike_documents_are_dropped_and_likely_ones_kept(spark):
    """Held out: the labels of these documents are not among the trusted."""
    folder = data_dir("sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    good = labels.where("quality = 1 AND toxic = 0 AND doc_id % 2 = 0")
    kept = quality_rules.judge(docs, good).join(labels.where("doc_id % 2 = 1"), "doc_id")
    share = {
        r.quality: (r.kept, r.plain)
        for r in kept.groupBy("quality")
        .agg({"*": "count"})
        .join(kept.selectExpr("quality", "int(kept) k", "int(base_failed) f").groupBy("quality").avg("k", "f"), "quality")
        .selectExpr("quality", "`avg(k)` kept", "`avg(f)` plain")
        .collect()
    }
    assert share[1][0] > 0.99 - share[1][1]
    assert share[0][0] < 0.2


def test_no_trusted_documents_and_no_rows(spark):
    rows = [(1, " ".join("abcdefghijklmnopqrstuvwxyz")), (1, "short"), (None, None)]
    assert sorted(r.kept for r in judged(spark, rows, [])) == [False, False, True]
    assert judged(spark, [], [1]) == []

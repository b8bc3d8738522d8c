from __future__ import annotations

import os
import random
from collections import Counter
from functools import reduce

import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers
from helpers import data_dir

from tweetsift.llm import alignment
from tweetsift.llm.alignment import TokenizerPair, align, finished, join_fragments, link_counts, link_strength, parts
from tweetsift.llm.stages import BATCH_BYTES

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = [
    None, "", " ", "  ", "a", " a", "a  b", "a \n b  ", "\t", "a▁b", "▁", "ﬁ é é", "<s> </s><|endoftext|><0x0A>",
    "\x00a", "x　y​", "\r\n", "中文字 ไทย", "it's 'll 's", "a\xa0 b", "👩‍👩‍👧 😀", "=" * 300, " " * 40 + "x",
]


@pytest.fixture(scope="module")
def brute_force():
    """Groups of one text as the two tokenizer libraries give them."""
    a = tokenizers.Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(i): i for i in printable}
    byte |= {chr(0x100 + n): i for n, i in enumerate(i for i in range(256) if i not in printable)}

    def piece(i):
        p = b.id_to_piece(i)
        return bytes([int(p[1:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()

    def groups(text):
        if not text:
            return []
        sides = []
        coded = a.encode(" " + text, add_special_tokens=False)
        ids = b.encode(text)
        sides.append([(i, bytes(byte[c] for c in t)) for i, t in zip(coded.ids, coded.tokens)])
        sides.append([(i, piece(i)) for i in ids])
        if any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides):
            return []
        ends = []
        for side in sides:
            at, found = 0, {}
            for i, t in side:
                at += len(t)
                found[at] = i
            ends.append(found)
        out, start = [], 0
        for cut in sorted(ends[0].keys() & ends[1].keys()):
            out.append(tuple([i for e, i in side.items() if start < e <= cut] for side in ends))
            start = cut
        return out

    return groups


def as_text(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)


def check(spark, texts, brute_force, **options):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, links string")
    aligned = align(df, TokenizerPair(), key="id", **options).cache()
    expected = [brute_force(t) for t in texts]
    counts = Counter((a[-1], b[-1]) for groups in expected for a, b in groups)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    rows = {r.id: r for r in link_strength(aligned, link_counts(aligned)).collect()}
    assert len(rows) == len(texts)
    assert [rows[i].groups for i in range(len(texts))] == [as_text(groups) for groups in expected]
    for i, groups in enumerate(expected):
        links = [(a[-1], b[-1]) for a, b in groups]
        assert (rows[i].n_a, rows[i].n_b) == tuple(sum(len(g[side]) for g in groups) for side in (0, 1))
        assert rows[i].n_groups == len(groups) == len(rows[i].links) // 8
        assert rows[i].count_sum == sum(counts[x] for x in links)
        assert rows[i].n_best == sum(counts[x] == best[x[1]] for x in links)


def test_odd_texts(spark, brute_force):
    check(spark, ODD, brute_force)


def test_corpus(spark, brute_force):
    texts = pq.read_table(f"{data_dir('sf0.001')}/documents.parquet", columns=["text"]).column(0).to_pylist()
    check(spark, texts, brute_force)


def test_long_texts_in_many_parts(spark, brute_force):
    """Small parts stand in for very long texts: some need three rounds of joining."""
    texts = pq.read_table(f"{data_dir('sf0.001')}/documents.parquet", columns=["text"]).column(0).to_pylist()
    check(spark, [*ODD, *texts[:60], "word" * 300, "a▁b " * 50, " ".join(texts)[:6000]], brute_force, part_chars=20)


@pytest.mark.parametrize("seed", range(3))
def test_joining_is_associative(seed):
    rng = random.Random(seed)
    aligner = TokenizerPair().aligner()
    text = "".join(rng.choice(["word", " ", "ë", "ing", "  ", "\n", "12", "'s", "中"]) for _ in range(400))
    fragments = [aligner.fragment(p) for p in parts(text, 7)]
    while len(fragments) > 1:
        at = rng.randrange(len(fragments) - 1)
        fragments[at : at + 2] = [join_fragments(*fragments[at : at + 2])]
    assert finished(fragments[0]) == finished(aligner.fragment(next(parts(text))))
    assert reduce(join_fragments, [aligner.fragment(p) for p in parts(text, 7)]) == fragments[0]


def test_empty_table(spark):
    aligned = align(spark.createDataFrame([], "doc_id long, text string"), TokenizerPair())
    assert link_strength(aligned, link_counts(aligned)).count() == 0


def test_long_texts_reach_python_in_small_batches(spark, monkeypatch):
    """Made-up texts of 100 kB: 100 of them are 10 MB."""
    spark.conf.unset(BATCH_BYTES)
    large = spark.sparkContext.accumulator(0)
    inner = alignment._small

    def small(batch):
        large.add(batch.nbytes > 2_000_000)
        return inner(batch)

    monkeypatch.setattr(alignment, "_small", small)
    docs = spark.range(100, numPartitions=1).selectExpr("id AS doc_id", "repeat('word ', 20000) AS text")
    assert align(docs, TokenizerPair()).selectExpr("sum(n_a)").first()[0] >= 2_000_000
    assert large.value == 0

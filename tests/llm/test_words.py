from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

from tweetsift.llm import words
from tweetsift.llm.words import hashed_words, ngram_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [None, "", " ", "a", " b\tc ", "The the the", "x" * 50, "é　ß d\n", "end", "end", "ab", "c a b"]


def found(texts, lower=False):
    """Words and hashes per text, by way of the block reader."""
    out = [[] for _ in texts]
    for block in hashed_words(pa.array(texts, pa.string()), lower):
        for t, s, e, h in zip(block.text, block.start, block.end, block.hash):
            out[block.first_text + t].append((block.data[s:e].tobytes().decode(), int(h)))
    return out


def test_words_match_the_pattern_in_any_block_size(monkeypatch):
    for size in (1, 5, 1 << 20):
        monkeypatch.setattr(words, "BLOCK_BYTES", size)
        assert [[w for w, _ in t] for t in found(TEXTS)] == [WORD.findall(t or "") for t in TEXTS]


def test_equal_words_and_only_those_share_a_hash():
    pairs = {p for t in found([*TEXTS, "ba ab aab aba baa a\x00 \x00a"]) for p in t}
    assert len({h for _, h in pairs}) == len(pairs) == len({w for w, _ in pairs})


def test_lower_folds_ascii_letters_only():
    assert [w for w, _ in found(["AbZ ÀÉ"], lower=True)[0]] == ["abz", "ÀÉ"]


def test_slices_and_empty_columns():
    column = pa.array(["a b", "c d", "e"])[1:]
    assert [len(b.hash) for b in hashed_words(column)] == [3]
    assert list(hashed_words(pa.array([], pa.string()))) == []


def test_ngrams_depend_on_every_word_and_on_order():
    a = np.array([1, 2, 3, 1, 2, 3, 2, 1], np.uint64)
    grams = ngram_hashes(a, 3)
    assert len(grams) == 6 and grams[0] == grams[3] and len(set(grams.tolist())) == 5
    assert len(ngram_hashes(a[:2], 3)) == 0

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer as ReferenceTokenizer

from tweetsift.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)

ODD_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces\n\n\tand tabs \r\n",
    "don't WE'LL !'s ''''s",
    "<|endoftext|>middle<|endoftext|> <|endoftext",
    "naïve 北京市 🙂🙂 é   \x00 \x1c x",
    "a" * 70_000,
    " " * 40_000 + "x",
    "!?" * 20_000 + "'s",
    "word " * 9_000,
    "漢字" * 15_000,
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Tokenizer().vocabulary()


@pytest.fixture(scope="module")
def expected_ids():
    tokenizer = ReferenceTokenizer.from_file(PATH)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_columns_match_the_tokenizers_library(spark, expected_ids):
    tokenizer = bpe.Tokenizer()
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS)], "id int, text string")
    rows = (
        df.withColumn("ids", bpe.encode(F.col("text"), tokenizer))
        .withColumn("decoded", bpe.decode(F.col("ids"), tokenizer))
        .collect()
    )
    for row in rows:
        assert np.frombuffer(row.ids, "<u4").tolist() == expected_ids(row.text or "")
        assert row.decoded == (row.text or "")


def test_streaming_in_small_blocks_gives_the_same_ids(vocabulary, expected_ids):
    rng = random.Random(7)
    for _ in range(60):
        alphabet = rng.choice(["ab", "the ran ", "'st l!", " \n\t x", "0123 a", "漢字é "])
        text = "".join(rng.choice(alphabet) for _ in range(rng.randrange(3000)))
        encoder = bpe.StreamEncoder(vocabulary)
        ids, at = [], 0
        while at < len(text):
            size = rng.randrange(1, 900)
            ids += encoder.feed(text[at : at + size]).tolist()
            at += size
        assert ids + encoder.finish().tolist() == expected_ids(text)


def test_unbroken_text_leaves_the_buffer_once_stable(vocabulary):
    encoder = bpe.StreamEncoder(vocabulary)
    emitted = sum(len(encoder.feed("abcdefgh" * 500)) for _ in range(20))
    assert emitted > 0
    assert len(encoder._rest) <= vocabulary.lookahead + 5000


def test_lookahead_of_small_merge_lists():
    assert bpe.sufficient_lookahead([]) == 0
    assert bpe.sufficient_lookahead([("a", "b")]) == 1
    # "ab" stands unless "bc" forms first, which "cd" can prevent.
    assert bpe.sufficient_lookahead([("c", "d"), ("b", "c"), ("a", "b")]) == 3


def test_decoder_holds_back_unfinished_characters(vocabulary):
    ids = vocabulary.encode("🙂 é")
    decoder = bpe.StreamDecoder(vocabulary)
    parts = [decoder.feed(ids[i : i + 1]) for i in range(len(ids))]
    assert "".join(parts) + decoder.feed(ids[:0], last=True) == "🙂 é"
    assert "�" not in "".join(parts)
    broken = bpe.StreamDecoder(vocabulary)
    assert broken.feed(ids[:1], last=True) == "�"

"""Byte-level BPE encoding and decoding as streams of bounded memory.

The encoder is a transducer: text goes in block by block, and a token comes
out once nothing that may still follow can change it. Two facts make that
safe:

* A word never continues across white space, so everything before the last
  space of the buffer is final.
* Inside an unbroken run without such a place, a merge can be influenced
  only by a bounded stretch to its right. ``sufficient_lookahead`` computes
  that bound from the merge list; tokens further than this from the end of
  the buffer are final.

The decoder turns token bytes into text incrementally and holds back at most
the few bytes of an unfinished character.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tweetsift.llm import tables

TOKENIZER_FILE = "byte_bpe_50k.json"

# Characters fed to the encoder at a time.
BLOCK_CHARS = 1 << 14

# How a text is split into words before merging.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """Bytes after a token that can decide whether the token stands.

    ``merges`` are pairs of byte strings in order of priority. For each merge
    (a, b) the reach is how far beyond its end its application can depend on
    the text: through the merges that form a and b, and through the earlier
    merges that may take a or b away. Reaches only build on earlier merges,
    so one pass in order of priority gives them all.
    """
    formed: dict[str, int] = defaultdict(int)  # reach of the merge making a token
    taken_right: dict[str, int] = defaultdict(int)  # token joined with what follows it
    taken_left: dict[str, int] = defaultdict(int)  # token joined with what precedes it
    for a, b in merges:
        reach = max(
            formed[b],
            taken_right[b],
            max(formed[a], taken_right[a], taken_left[a]) - len(b),
        )
        formed[a + b] = max(formed[a + b], reach)
        taken_right[a] = max(taken_right[a], len(b) + reach)
        taken_left[b] = max(taken_left[b], reach)
    return max(taken_right.values(), default=0)


def _byte_of_char() -> dict[str, int]:
    """The vocabulary file's printable stand-in for each byte: printable
    Latin-1 characters stand for themselves, the other bytes, in order, for
    the characters from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(other)}


class Vocabulary:
    """Tokens, merges and special tokens of a byte-level BPE file."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(any(c.isspace() for c in s) for s in special):
            raise ValueError("special tokens with white space are not supported")
        order = [model["vocab"][a + b] for a, b in merges]
        if order != sorted(order):
            raise ValueError("token ids must follow the order of the merges")
        byte = _byte_of_char()
        ranks = {
            bytes(map(byte.__getitem__, token)): i
            for token, i in model["vocab"].items()
            if token not in special
        }
        self.lookahead = sufficient_lookahead(merges)
        self._encoding = tiktoken.Encoding(
            "corpus", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special
        )

    def encode(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, allowed_special="all")

    def encode_plain(self, text: str) -> np.ndarray:
        """The ids of a text in which special tokens are ordinary text."""
        return self._encoding.encode_to_numpy(text, disallowed_special=())

    def all_token_bytes(self) -> list[bytes]:
        return self.token_bytes(np.arange(self._encoding.n_vocab))

    def token_bytes(self, ids: np.ndarray) -> list[bytes]:
        return self._encoding.decode_tokens_bytes(ids.tolist())

    def joined_bytes(self, ids: np.ndarray) -> bytes:
        return self._encoding.decode_bytes(ids.tolist())


@lru_cache(maxsize=4)
def _load(digest: str, content: bytes) -> Vocabulary:
    return Vocabulary(content)


class Tokenizer:
    """A vocabulary file's content, shipped to tasks and parsed once per
    Python worker."""

    def __init__(self, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
        with open(path, "rb") as file:
            self._content = file.read()
        self._digest = hashlib.sha256(self._content).hexdigest()

    def vocabulary(self) -> Vocabulary:
        return _load(self._digest, self._content)


class StreamEncoder:
    """Feeds on blocks of one text and returns token ids once they are final."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._rest = ""

    def feed(self, block: str) -> np.ndarray:
        text = self._rest + block
        cut = _last_word_gap(text)
        if cut:
            self._rest = text[cut:]
            return self._vocabulary.encode(text[:cut])
        ids, self._rest = self._settled(text)
        return ids

    def finish(self, block: str = "") -> np.ndarray:
        ids = self._vocabulary.encode(self._rest + block)
        self._rest = ""
        return ids

    def _settled(self, text: str) -> tuple[np.ndarray, str]:
        """Final tokens of an unbroken run, and the text after them."""
        raw = text.encode()
        if len(raw) <= self._vocabulary.lookahead:
            return np.zeros(0, np.uint32), text
        ids = self._vocabulary.encode(text)
        ends = np.cumsum([len(t) for t in self._vocabulary.token_bytes(ids)])
        n = int(np.searchsorted(ends, len(raw) - self._vocabulary.lookahead, "left"))
        while n and not _may_cut(raw, int(ends[n - 1])):
            n -= 1
        if not n:
            return ids[:0], text
        return ids[:n], raw[ends[n - 1] :].decode()


def _last_word_gap(text: str) -> int:
    """Index of the last space that follows a character other than white
    space, or 0: no word crosses it, whatever comes later."""
    at = text.rfind(" ")
    while at > 0 and text[at - 1].isspace():
        at = text.rfind(" ", 0, at)
    return max(at, 0)


def _may_cut(raw: bytes, at: int) -> bool:
    """Whether splitting into words may start afresh here: between characters,
    and clear of apostrophes, which begin words of their own."""
    return raw[at] & 0xC0 != 0x80 and b"'" not in raw[max(at - 2, 0) : at + 1]


class StreamDecoder:
    """Turns token ids into text as they come; invalid bytes become U+FFFD."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._text = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: np.ndarray, last: bool = False) -> str:
        return self._text.decode(self._vocabulary.joined_bytes(ids), last)


def encode_text(vocabulary: Vocabulary, text: str) -> Iterator[np.ndarray]:
    """The ids of one text, in pieces of bounded size."""
    encoder = StreamEncoder(vocabulary)
    last = max(len(text) - 1, 0) // BLOCK_CHARS * BLOCK_CHARS
    for at in range(0, last, BLOCK_CHARS):
        yield encoder.feed(text[at : at + BLOCK_CHARS])
    yield encoder.finish(text[last:])


def encode(text: Column, tokenizer: Tokenizer) -> Column:
    """Token ids of a text column as little-endian unsigned 32-bit integers
    in one binary value. Null and empty texts give an empty value."""

    @arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = tokenizer.vocabulary()
        for batch in batches:
            yield pa.array(
                [
                    b"".join(p.astype("<u4").tobytes() for p in encode_text(vocabulary, t.as_py() or ""))
                    for t in batch
                ],
                pa.binary(),
            )

    return ids(text)


def decode(ids: Column, tokenizer: Tokenizer) -> Column:
    """The text of a column made by ``encode``. Null gives an empty text."""

    @arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = tokenizer.vocabulary()
        for batch in batches:
            yield pa.array([_decode_one(vocabulary, i.as_py() or b"") for i in batch], pa.string())

    return text(ids)


def _decode_one(vocabulary: Vocabulary, packed: bytes) -> str:
    ids = np.frombuffer(packed, "<u4")
    decoder = StreamDecoder(vocabulary)
    parts = [decoder.feed(ids[i : i + BLOCK_CHARS]) for i in range(0, len(ids), BLOCK_CHARS)]
    return "".join([*parts, decoder.feed(ids[:0], last=True)])


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of
    the ids and of the decoded text."""
    tokenizer = Tokenizer()
    encoded = tables.documents(spark, folder).select(
        "doc_id", encode(F.col("text"), tokenizer).alias("ids")
    )
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), tokenizer).cast("binary"), 256).alias("decoded_sha256"),
    )

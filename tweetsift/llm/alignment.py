"""Alignment of two tokenizers on the same texts.

Where a token of one vocabulary ends at the same byte as a token of the other,
the text is cut. The tokens between two such cuts form a group, which covers the
same bytes in both vocabularies, and the last two tokens of a group are linked.

Long texts are aligned in parts by several tasks. Each part gives a fragment: a
head up to its first cut, closed groups, and a tail after its last cut. Joining
two fragments closes the group between them. Joining is associative, so the
fragments of a text are combined in a tree, a few neighbours at a time.

One token of a linked pair ends with all bytes of the other. A vocabulary
therefore allows no more different pairs than its tokens have bytes in all,
which bounds the table of link counts whatever the size of the corpus.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tweetsift.llm import tables
from tweetsift.llm.bpe import Tokenizer, Vocabulary
from tweetsift.llm.stages import pass_texts_in_small_batches, stored
from tweetsift.llm.words import BLOCK_BYTES

PIECES_FILE = "piece_bpe_32k.model"

# Characters of a text that one task aligns at a time, and neighbouring
# fragments that are joined at a time.
PART_CHARS = 1 << 17
FAN_IN = 16

# A space that follows a word and does not end the text.
_GAP = re.compile(r"(?<=\S) (?!\Z)")


class Pieces:
    """A piece model: its ids, and the bytes that each id stands for."""

    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        size = self._model.get_piece_size()
        self.bytes = [self._bytes(i) for i in range(size)]

    def _bytes(self, i: int) -> bytes:
        piece = self._model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._model.encode(text), np.int64)


class Side(NamedTuple):
    """What alignment needs of one vocabulary."""

    lengths: np.ndarray
    inner: np.ndarray  # each id as text, followed by a comma
    last: np.ndarray  # each id as text, followed by the mark that ends its side


def _side(lengths: Iterable[int], mark: str) -> Side:
    lengths = np.fromiter(lengths, np.int64)
    texts = [[f"{i}{end}" for i in range(len(lengths))] for end in (",", mark)]
    return Side(lengths, *(np.array(t, object) for t in texts))


class Fragment(NamedTuple):
    """An aligned stretch of a text. Without a cut, all its tokens are its head.

    ``groups`` and ``links`` are those of the closed groups after the head.
    """

    exact: bool  # whether both vocabularies give back the text
    n_a: int
    n_b: int
    n_groups: int
    has_cut: bool
    head_a: bytes
    head_b: bytes
    groups: str
    links: bytes
    tail_a: bytes
    tail_b: bytes


# Columns of the tables that tasks exchange.
_FRAGMENT = (
    "exact boolean, n_a long, n_b long, n_groups long, has_cut boolean, head_a binary, head_b binary, "
    "groups string, links binary, tail_a binary, tail_b binary"
)
_RESULT = "n_a long, n_b long, n_groups long, groups string, links binary"
FRAGMENT = list(Fragment._fields)
RESULT = ["n_a", "n_b", "n_groups", "groups", "links"]
PART = ["key", "row", "part", "context", "start", "end"]
_ARROW = {
    **dict.fromkeys(["exact", "has_cut"], pa.bool_()),
    **dict.fromkeys(["n_a", "n_b", "n_groups"], pa.int64()),
    **dict.fromkeys(["head_a", "head_b", "links", "tail_a", "tail_b"], pa.binary()),
    "groups": pa.string(),
}
_IDS = np.dtype("<u4")


def _closed(a: bytes, b: bytes) -> tuple[str, bytes]:
    """The text and the link of one whole group."""
    ids = [np.frombuffer(side, _IDS) for side in (a, b)]
    return "|".join(",".join(map(str, i.tolist())) for i in ids) + ";", a[-4:] + b[-4:]


def join_fragments(x: Fragment, y: Fragment) -> Fragment:
    """The fragment of two neighbouring stretches."""
    sums = (x.exact and y.exact, x.n_a + y.n_a, x.n_b + y.n_b)
    if not x.has_cut:
        return Fragment(*sums, y.n_groups, y.has_cut, x.head_a + y.head_a, x.head_b + y.head_b, *y[7:])
    between = (x.tail_a + y.head_a, x.tail_b + y.head_b)
    if not y.has_cut:
        return Fragment(*sums, *x[3:9], *between)
    groups, link = _closed(*between)
    return Fragment(
        *sums, x.n_groups + y.n_groups, True, x.head_a, x.head_b,
        x.groups + groups + y.groups, x.links + link + y.links, y.tail_a, y.tail_b,
    )


def finished(x: Fragment) -> tuple[int, int, int, str, bytes]:
    """Counts of tokens and groups, the groups and the links of a whole text;
    nothing where a vocabulary cannot give back the text."""
    if not x.exact or not x.has_cut:
        return 0, 0, 0, "", b""
    first, link = _closed(x.head_a, x.head_b)
    return x.n_a, x.n_b, x.n_groups, (first + x.groups)[:-1], link + x.links


class Part(NamedTuple):
    """Part of a text, with the words around it that both vocabularies need."""

    context: str  # begins with a space
    start: int  # byte offsets of the part within the context
    end: int


def parts(text: str, size: int = PART_CHARS) -> Iterator[Part]:
    """Cut a text, with a space before it, into parts of about ``size``
    characters. No token reaches over a space that follows a word, so the words
    at both ends are enough context. Stretches without such a space stay whole."""
    text = " " + text
    start = before = 0
    while start < len(text):
        end = min(start + size, len(text))
        found = _GAP.search(text, end)
        after = found.start() if found else len(text)
        following = text.rfind(" ", 0, min(end + 1, len(text) - 1))
        while following > 0 and text[following - 1].isspace():
            following = text.rfind(" ", 0, following)
        if after - following > size or end == len(text):
            end = following = after
        lead = len(text[before:start].encode())
        yield Part(text[before:after], lead, lead + len(text[start:end].encode()))
        start, before = end, following


class Aligner:
    """Aligns parts of texts under two vocabularies."""

    def __init__(self, a: Vocabulary, b: Pieces):
        self._a, self._b = a, b
        self._a_side = _side(map(len, a.all_token_bytes()), "|")
        self._b_side = _side(map(len, b.bytes), ";")

    def fragment(self, part: Part) -> Fragment:
        a = self._a.encode_plain(part.context).astype(np.int64)
        b = self._b.encode(part.context[1:])
        exact = b"".join(map(self._b.bytes.__getitem__, b.tolist())) == part.context.encode()
        a, a_end = _within(a, self._a_side, part)
        b, b_end = _within(b, self._b_side, part)
        cuts = np.intersect1d(a_end, b_end, assume_unique=True)
        if not len(cuts):
            return Fragment(exact, len(a), len(b), 0, False, _packed(a), _packed(b), "", b"", b"", b"")
        to_a, to_b = np.searchsorted(a_end, cuts) + 1, np.searchsorted(b_end, cuts) + 1
        links = np.stack([a[to_a[1:] - 1], b[to_b[1:] - 1]], 1)
        return Fragment(
            exact, len(a), len(b), len(cuts), True, _packed(a[: to_a[0]]), _packed(b[: to_b[0]]),
            self._groups(a, b, to_a, to_b), _packed(links), _packed(a[to_a[-1] :]), _packed(b[to_b[-1] :]),
        )

    def _groups(self, a: np.ndarray, b: np.ndarray, to_a: np.ndarray, to_b: np.ndarray) -> str:
        """The groups after the first cut as text: ``a1,a2|b1;a3|b2,b3;``."""
        out = np.empty(to_a[-1] - to_a[0] + to_b[-1] - to_b[0], object)
        # Each side's tokens come after the other side's tokens of earlier groups.
        for ids, to, side, others in (
            (a, to_a, self._a_side, to_b[:-1] - to_b[0]),
            (b, to_b, self._b_side, to_a[1:] - to_a[0]),
        ):
            own = ids[to[0] : to[-1]]
            texts = side.inner[own]
            ends = to[1:] - to[0] - 1
            texts[ends] = side.last[own[ends]]
            out[np.arange(len(own)) + np.repeat(others, np.diff(to))] = texts
        return "".join(out.tolist())


def _within(ids: np.ndarray, side: Side, part: Part) -> tuple[np.ndarray, np.ndarray]:
    """The tokens that end within a part, and where."""
    ends = np.cumsum(side.lengths[ids])
    lo, hi = np.searchsorted(ends, [part.start, part.end], "right")
    return ids[lo:hi], ends[lo:hi]


def _packed(ids: np.ndarray) -> bytes:
    return ids.astype(_IDS).tobytes()


@lru_cache(maxsize=2)
def _aligner(a: Vocabulary, pieces: bytes) -> Aligner:
    return Aligner(a, Pieces(pieces))


class TokenizerPair:
    """The content of two vocabulary files, shipped to tasks and parsed once
    per Python worker: a byte-level BPE file and a piece model."""

    def __init__(self, a: Tokenizer | None = None, pieces_path: str | None = None):
        self._a = a or Tokenizer()
        with open(pieces_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE), "rb") as file:
            self._pieces = file.read()

    def aligner(self) -> Aligner:
        return _aligner(self._a.vocabulary(), self._pieces)


_EMPTY = Fragment(True, 0, 0, 0, False, b"", b"", "", b"", b"", b"")


def align(
    docs: DataFrame, pair: TokenizerPair, key: str = "doc_id", text: str = "text", part_chars: int = PART_CHARS
) -> DataFrame:
    """The aligned groups of each text.

    Returns the key column, ``n_a`` and ``n_b`` (tokens of both vocabularies),
    ``n_groups``, ``groups`` (ids as text, ``a1,a2|b1;a3|b2,b3``) and ``links``
    (per group its last two ids, little-endian unsigned 32-bit). Texts are read
    with a space before them. Null and empty texts, and those that a vocabulary
    cannot give back byte by byte, have zeros and empty values. Keys may be null
    or repeated: each row is aligned by itself. Other columns are left out.
    """
    pass_texts_in_small_batches(docs.sparkSession)
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    size = F.coalesce(F.length("text"), F.lit(0))
    kind = docs.schema["key"].dataType.simpleString()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = pair.aligner()
        for batch in (small for large in batches for small in _small(large)):
            fragments = (aligner.fragment(next(parts(t))) if t else _EMPTY for t in _texts(batch.column(1)))
            yield _beside(batch.select([0]), RESULT, map(finished, fragments))

    aligned = docs.where(size < part_chars).mapInArrow(whole, f"key {kind}, {_RESULT}")
    longest = docs.agg(F.max(size)).first()[0] or 0
    if longest >= part_chars:
        aligned = aligned.union(_align_long(docs.where(size >= part_chars), pair, kind, part_chars, longest))
    return aligned.withColumnRenamed("key", key)


def _align_long(docs: DataFrame, pair: TokenizerPair, kind: str, part_chars: int, longest: int) -> DataFrame:
    """``align`` for texts of many parts: parts are dealt out to all tasks, and
    their fragments joined with their neighbours until one is left per text."""
    place = f"key {kind}, row long, part long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for i, text in enumerate(_texts(batch.column(1))):
                for number, part in enumerate(parts(text, part_chars)):
                    values = [batch.column(0)[i : i + 1], *([v] for v in (row, number, *part))]
                    yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], PART)
                row += 1

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = pair.aligner()
        for batch in batches:
            for i in range(len(batch)):
                one = batch.slice(i, 1)
                part = Part(*(c[0].as_py() for c in one.columns[3:]))
                yield _beside(one.select([0, 1, 2]), FRAGMENT, [aligner.fragment(part)])

    def joined(group: pa.Table) -> pa.Table:
        group = group.sort_by("part")
        columns = (group.column(name).to_pylist() for name in FRAGMENT)
        whole = reduce(join_fragments, map(Fragment._make, zip(*columns)))
        first = group.slice(0, 1).select([0, 1]).combine_chunks().to_batches()[0]
        first = first.append_column("part", pa.array([group.column("part")[0].as_py() // FAN_IN]))
        return pa.Table.from_batches([_beside(first, FRAGMENT, [whole])])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(name).to_pylist() for name in FRAGMENT))
            yield _beside(batch.select([0]), RESULT, (finished(Fragment(*r)) for r in rows))

    dealt = docs.mapInArrow(cut, f"{place}, context string, start long, end long").repartition("row", "part")
    level = dealt.mapInArrow(fragments, f"{place}, {_FRAGMENT}")
    n_parts = longest // part_chars + 1
    while n_parts > 1:
        level = level.groupBy("row", F.floor(F.col("part") / FAN_IN)).applyInArrow(joined, f"{place}, {_FRAGMENT}")
        n_parts = -(-n_parts // FAN_IN)
    return level.mapInArrow(finish, f"key {kind}, {_RESULT}")


def _small(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in pieces of about ``BLOCK_BYTES`` of text: groups written as text
    take several times the space of what they align."""
    upto = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False))
    edges = np.flatnonzero(np.diff(upto // BLOCK_BYTES, prepend=-1, append=-1))
    for lo, hi in zip(edges[:-1], edges[1:]):
        yield batch.slice(lo, hi - lo)


def _texts(column: pa.Array) -> Iterator[str | None]:
    return (value.as_py() for value in column)


def _beside(kept: pa.RecordBatch, names: list[str], rows: Iterable[tuple]) -> pa.RecordBatch:
    """Some columns of a batch followed by the values of one tuple per row."""
    columns = [pa.array(values, _ARROW[name]) for name, values in zip(names, zip(*rows))]
    return pa.RecordBatch.from_arrays([*kept.columns, *columns], [*kept.schema.names, *names])


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all texts: a, b, n.

    The vocabularies bound the number of rows, see above.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sums = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            links = _links(batch.column(0))
            for at in range(0, len(links), _LINKS_AT_ONCE):
                more, n = np.unique(links[at : at + _LINKS_AT_ONCE], return_counts=True)
                keys, where = np.unique(np.append(keys, more), return_inverse=True)
                sums = np.bincount(where, np.append(sums, n), len(keys)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(sums)], ["link", "n"])

    counts = aligned.select("links").mapInArrow(count, "link long, n long")
    return counts.groupBy("link").agg(F.sum("n").alias("n")).selectExpr(
        "link & 4294967295 AS a", "shiftrightunsigned(link, 32) AS b", "n"
    )


_LINKS_AT_ONCE = 1 << 21


def _links(column: pa.Array) -> np.ndarray:
    """The links of many texts, each as one number: the low half is a."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    if offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint64)
    return np.frombuffer(column.buffers()[2], np.uint64, (offsets[-1] - offsets[0]) // 8, offsets[0])


def link_strength(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best``, the links whose pair is the most frequent one
    of its b (ties count), and ``count_sum``, the counts of all links added up."""
    best = counts.withColumn("best", F.max("n").over(Window.partitionBy("b")))
    table = best.selectExpr("a | shiftleft(b, 32) AS link", "n", "n = best AS best").orderBy("link").toArrow()
    known = aligned.sparkSession.sparkContext.broadcast([c.to_numpy() for c in table.columns])

    @arrow_udf("struct<n_best:long,count_sum:long>")
    def strength(links: pa.Array) -> pa.Array:
        link, n, is_best = known.value
        size = pc.binary_length(links).to_numpy(zero_copy_only=False) // 8
        at = np.searchsorted(link, _links(links).view(np.int64))
        upto = np.append(0, np.cumsum(size)).astype(np.int64)
        sums = [np.diff(np.append(0, np.cumsum(v[at]))[upto]) for v in (is_best.astype(np.int64), n)]
        return pa.StructArray.from_arrays([pa.array(s) for s in sums], ["n_best", "count_sum"])

    return aligned.withColumn("strength", strength("links")).select(*aligned.columns, "strength.*")


def align_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents under both vocabularies: counts of tokens, groups and
    links, how common the links are in the corpus, and a digest of the groups."""
    aligned = align(tables.documents(spark, folder), TokenizerPair())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    return link_strength(aligned, link_counts(aligned)).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        F.col("n_groups").alias("n_links"),
        "n_best",
        "count_sum",
        "groups_sha256",
    )

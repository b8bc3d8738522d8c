"""N-gram language model with Katz backoff, kept in tables.

Training counts every n-gram of every order. Counts up to ``MAX_DISCOUNTED`` are
discounted as by Good and Turing, and what this frees in a context is handed to
the words not seen there, in proportion to the model one order lower. Backoff
weights are computed from the sums over each context's own n-grams, so the
probabilities of all words, an unknown one included, add up to one in every
context.

Texts are cut into blocks of about ``BLOCK_TOKENS`` tokens, which are hashed once
and stored. A block asks for its different n-grams and contexts only: their hashes
travel in sorted arrays, one for each part of the hash range, and each part adds up
what all blocks say and answers every block. A frequent n-gram or context is thus
one entry a block, not one row a token. With the answers a block evaluates its own
tokens recursively: the n-gram's own value when it was seen in training, else its
context's backoff weight plus the value found one order lower. A text's score is the
sum over its tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetsift.llm import tables
from tweetsift.llm.stages import briefly_stored, stored
from tweetsift.llm.words import hashed_words, mix

ORDER = 2
MAX_DISCOUNTED = 5
BLOCK_TOKENS = 1 << 21
# Entries that one part of the hash range adds up, at most about this many.
PART_ENTRIES = 1 << 20

# Stand-ins for the end of a text and for the place before its first word.
END = np.uint64(0x5851F42D4C957F2D)
BEGIN = np.uint64(0x14057B7EF767814F)

BLOCKS = "block long, tokens long, row array<long>, trained array<boolean>, length array<long>, words binary, ids binary"
ENTRIES = "block long, name string, part long, keys binary, amounts binary"
ANSWERS = "block long, name string, part long, sums binary, first binary, found array<long>"
SCORES = "row long, n_tokens long, n_known long, base_score double, score double"


def packed(values: np.ndarray) -> bytes:
    """An array as compressed bytes, all first bytes of its values before all
    second ones, and so on, which brings equal bytes together."""
    size = np.int64(values.nbytes).tobytes()
    planes = np.ascontiguousarray(values.reshape(-1, 1).view(np.uint8).T)
    return size + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size = int(np.frombuffer(data[:8], np.int64)[0])
    planes = np.frombuffer(pa.decompress(data[8:], size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).reshape(-1)


class Distinct(NamedTuple):
    """The different values of an array."""

    keys: np.ndarray  # sorted
    of: np.ndarray  # index into keys of each value
    sample: np.ndarray  # where one of the values equal to each key lies


def distinct(values: np.ndarray) -> Distinct:
    order = np.argsort(values)
    values = values[order]
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    of = np.empty(len(values), np.int64)
    of[order] = np.cumsum(new) - 1
    return Distinct(values[new], of, order[new])


def _block(number: int, held: list[tuple]) -> pa.RecordBatch:
    """One row of BLOCKS from consecutive texts. Every text has one more token,
    its end."""
    length = np.concatenate([h[2] for h in held]) + 1
    tokens = np.full(int(length.sum()), END)
    is_word = np.ones(len(tokens), bool)
    is_word[np.cumsum(length) - 1] = False
    tokens[is_word] = np.concatenate([h[3] for h in held])
    words = distinct(tokens)
    # Frequent words get small numbers, which take less space.
    by_count = np.argsort(-np.bincount(words.of), kind="stable")
    number_of = np.empty(len(by_count), np.int32)
    number_of[by_count] = np.arange(len(by_count))
    row, trained = (pa.concat_arrays([h[i] for h in held]) for i in (0, 1))
    values = [number, len(tokens), row, trained, length, packed(words.keys[by_count]), packed(number_of[words.of])]
    names = [c.split()[0] for c in BLOCKS.split(", ")]
    lists = {"row": pa.list_(pa.int64()), "trained": pa.list_(pa.bool_()), "length": pa.list_(pa.int64())}
    return pa.RecordBatch.from_arrays([pa.array([v], lists.get(n)) for n, v in zip(names, values)], names)


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of whole texts; a very long text is a block of its own."""
    number = TaskContext.get().partitionId() << 32
    held, size = [], 0
    for batch in batches:
        for words in hashed_words(batch.column(2), lower=True):
            texts = [batch.column(i).slice(words.first_text, words.n_texts) for i in (0, 1)]
            held.append((*texts, np.diff(words.bounds()), words.hash))
            size += len(words.hash) + words.n_texts
            if size >= BLOCK_TOKENS:
                yield _block(number, held)
                number, held, size = number + 1, [], 0
    if held:
        yield _block(number, held)


class Texts:
    """The texts of one row of BLOCKS, with the n-grams that end at each token."""

    def __init__(self, block: dict) -> None:
        self.block, self.row = block["block"], block["row"]
        self.length = np.array(block["length"], np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.text = np.repeat(np.arange(len(self.length)), self.length)
        self.trained = np.array(block["trained"], bool)[self.text]
        self.words = unpacked(block["words"], np.uint64)
        self.ids = unpacked(block["ids"], np.int32)
        self._position = np.arange(len(self.ids)) - self.start[self.text]
        self._ngrams: dict[int, np.ndarray] = {}

    def ngrams(self, n: int) -> np.ndarray:
        """Hash of the n-gram that ends at each token."""
        if n not in self._ngrams:
            tokens = self.words[self.ids]
            if n == 1:
                self._ngrams[n] = mix(tokens)
            else:
                earlier = np.full(len(tokens), BEGIN)
                inside = np.flatnonzero(self._position >= n - 1)
                earlier[inside] = tokens[inside - (n - 1)]
                self._ngrams[n] = mix(self.ngrams(n - 1) * np.uint64(0x9E3779B97F4A7C15) + earlier)
        return self._ngrams[n]

    def contexts(self, n: int) -> np.ndarray:
        """Hash of the ``n - 1`` tokens before each token."""
        before = np.full(len(self.ids), BEGIN)
        inside = np.flatnonzero(self._position > 0)
        before[inside] = self.ngrams(n - 1)[inside - 1]
        return mix(before + np.uint64(n))


def _entries(block: int, name: str, keys: np.ndarray, amounts: np.ndarray, parts: int) -> pa.Table:
    """Sorted hashes, kept as differences, and what the block adds to each, as
    one row for each part of the hash range that holds any."""
    part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    ends = np.append(starts[1:], len(keys))
    columns = {
        "block": pa.array(np.full(len(starts), block, np.int64)),
        "name": pa.array([name] * len(starts), pa.string()),
        "part": pa.array(part[starts]),
        "keys": pa.array([packed(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in zip(starts, ends)], pa.binary()),
        "amounts": pa.array([packed(amounts[a:b]) for a, b in zip(starts, ends)], pa.binary()),
    }
    return pa.table(columns)


def _ngram_entries(order: int, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How often each n-gram of a block occurs in its training texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                texts = Texts(batch.slice(i, 1).to_pylist()[0])
                for n in range(1, order + 1):
                    grams = distinct(texts.ngrams(n))
                    seen = np.bincount(grams.of, texts.trained, len(grams.keys))
                    yield from _entries(texts.block, f"ngrams {n}", grams.keys, seen, parts).to_batches()

    return run


def _add_up(table: pa.Table) -> pa.Table:
    """Add up the amounts of each hash over all blocks, and answer each block in
    the order of its own hashes.

    ``first`` marks, for each hash with a positive amount, the one block that speaks for
    it. ``found``, on the first answer of a part, says how many hashes have the sums
    1 to ``MAX_DISCOUNTED + 1``, how many have any, and the sum of all.
    """
    table = table.sort_by("block")
    keys = [np.cumsum(unpacked(k.as_py(), np.uint64)) for k in table["keys"]]
    sizes = [len(k) for k in keys]
    keys = np.concatenate(keys)
    amounts = np.concatenate([unpacked(a.as_py(), np.float64) for a in table["amounts"]]).reshape(len(keys), -1)
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    totals = np.add.reduceat(amounts[order], starts)
    sums = np.empty_like(amounts)
    sums[order] = np.repeat(totals, np.diff(starts, append=len(keys)), axis=0)
    given = order[amounts[order, 0] > 0]
    first = np.zeros(len(keys), bool)
    first[given[np.diff(keys[given], prepend=~keys[given[:1]]) != 0]] = True
    seen = totals[totals[:, 0] > 0, 0]
    found = [*(int((seen == r).sum()) for r in range(1, MAX_DISCOUNTED + 2)), len(seen), int(seen.sum())]
    ends = np.cumsum(sizes)
    answers = {
        "sums": [packed(sums[end - size : end]) for size, end in zip(sizes, ends)],
        "first": [packed(first[end - size : end]) for size, end in zip(sizes, ends)],
        "found": pa.array([found] + [None] * (len(sizes) - 1), pa.list_(pa.int64())),
    }
    table = table.select(["block", "name", "part"])
    for name, values in answers.items():
        table = table.append_column(name, values if name == "found" else pa.array(values, pa.binary()))
    return table


def _answered(entries: DataFrame) -> DataFrame:
    return stored(entries.groupBy("name", "part").applyInArrow(_add_up, ANSWERS), "answers")


def _discounts(of_count: dict[int, int]) -> dict[int, float]:
    """Katz's factor for each small count r, from how many n-grams occur r
    times. Where too few do for a sensible factor, half a count is taken off."""
    top = MAX_DISCOUNTED + 1
    common = top * of_count[top] / of_count[1] if of_count[1] else 1.0
    out = {}
    for r in range(1, top):
        factor = 0.0
        if of_count[r] and common < 1:
            factor = ((r + 1) * of_count[r + 1] / of_count[r] / r - common) / (1 - common)
        out[r] = factor if 0 < factor < 1 else 1 - 0.5 / r
    return out


class Model(NamedTuple):
    """What all blocks need to know about the training texts."""

    tokens: int
    words: int
    unseen: float  # share of all tokens that new words may expect
    discounts: dict[int, dict[int, float]]  # by order

    @classmethod
    def of(cls, answers: DataFrame, order: int) -> Model:
        sums = [F.sum(F.col("found")[i]).alias(f"f{i}") for i in range(MAX_DISCOUNTED + 3)]
        found = {r["name"]: r[1:] for r in answers.groupBy("name").agg(*sums).collect()}
        found = {n: found.get(f"ngrams {n}", [0] * (MAX_DISCOUNTED + 3)) for n in range(1, order + 1)}
        *of_count, words, tokens = found[1]
        discounts = {n: _discounts(dict(enumerate(found[n][:-2], 1))) for n in range(2, order + 1)}
        return cls(tokens, words, min(max(of_count[0], 1) / (tokens + 1), 0.5), discounts)

    def kept(self, n: int, seen: np.ndarray) -> np.ndarray:
        """Discounted counts of n-grams."""
        factors = np.array([1.0, *self.discounts[n].values(), 1.0])
        return seen * factors[np.minimum(seen, MAX_DISCOUNTED + 1).astype(np.int64)]


class Answers:
    """What a block was told about its n-grams and contexts."""

    def __init__(self, table: pa.Table) -> None:
        self._table = table.sort_by("part")

    def _joined(self, name: str, column: str, kind: type) -> np.ndarray:
        rows = self._table.filter(pc.equal(self._table["name"], name))
        return np.concatenate([unpacked(v.as_py(), kind) for v in rows[column]])

    def seen(self, n: int) -> np.ndarray:
        return self._joined(f"ngrams {n}", "sums", np.float64)

    def first(self, n: int) -> np.ndarray:
        return self._joined(f"ngrams {n}", "first", bool)

    def contexts(self, n: int) -> np.ndarray:
        """Per context: count, discounted count and lower probability of the
        n-grams seen there."""
        return self._joined(f"contexts {n}", "sums", np.float64).reshape(-1, 3)


def _log_probabilities(texts: Texts, answers: Answers, model: Model, order: int) -> np.ndarray:
    """Log10 probability of each token under the model of one order."""
    if order == 1:
        seen = answers.seen(1)[distinct(texts.ngrams(1)).of]
        known = np.log10(np.maximum(seen, 1) / max(model.tokens, 1)) + np.log10(1 - model.unseen)
        return np.where(seen > 0, known, np.log10(model.unseen))
    lower = _log_probabilities(texts, answers, model, order - 1)
    total, kept, below = answers.contexts(order).T
    empty = total == 0
    total, kept = np.where(empty, 1, total), np.where(empty, 1, kept)
    # At least one count in each context goes to words not seen there.
    free = np.maximum(1 - kept / total, 1 / (total + 1))
    scale = np.log10((1 - free) / kept)
    weight = np.where(empty, 0, np.log10(free / np.maximum(1 - below, 1e-12)))
    context = distinct(texts.contexts(order)).of
    seen = answers.seen(order)[distinct(texts.ngrams(order)).of]
    own = np.log10(np.maximum(model.kept(order, seen), 1e-300)) + scale[context]
    return np.where(seen > 0, own, weight[context] + lower)


def _context_entries(n: int, model: Model, parts: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """What the n-grams that a block speaks for add to the sums of their contexts."""

    def run(table: pa.Table, told: pa.Table) -> pa.Table:
        texts, answers = Texts(table.to_pylist()[0]), Answers(told)
        lower = _log_probabilities(texts, answers, model, n - 1)
        grams, contexts = distinct(texts.ngrams(n)), distinct(texts.contexts(n))
        first = answers.first(n)
        seen, at = answers.seen(n)[first], grams.sample[first]
        amounts = [
            np.bincount(contexts.of[at], values, len(contexts.keys))
            for values in (seen, model.kept(n, seen), 10 ** lower[at])
        ]
        return _entries(texts.block, f"contexts {n}", contexts.keys, np.stack(amounts, axis=1), parts)

    return run


def _text_scores(order: int, model: Model) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The sums over the tokens of each text."""

    def run(table: pa.Table, told: pa.Table) -> pa.Table:
        texts, answers = Texts(table.to_pylist()[0]), Answers(told)
        seen = answers.seen(1)[distinct(texts.ngrams(1)).of]
        smoothed = np.log10((seen + 0.1) / (model.tokens + 0.1 * (model.words + 1)))
        columns = {
            "row": pa.array(texts.row, pa.int64()),
            "n_tokens": texts.length,
            "n_known": np.add.reduceat((seen > 0).astype(np.int64), texts.start),
            "base_score": np.add.reduceat(smoothed, texts.start),
            "score": np.add.reduceat(_log_probabilities(texts, answers, model, order), texts.start),
        }
        return pa.table(columns)

    return run


def score(texts: DataFrame, row: str, trained: str, text: str = "text", order: int = ORDER) -> DataFrame:
    """Score all texts under a model of those with ``trained`` true.

    Per ``row`` (a long that numbers the texts): ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens`` (all training tokens), ``base_score`` (log10
    probability with 0.1 added to every word's count) and ``score`` (log10
    probability of the model). Null and empty texts are a lone end, a null
    ``trained`` is false, and other columns are left out. Texts that share a
    ``row``, null included, are summed up in one result.
    """
    texts = texts.select(
        F.col(row).cast("long").alias("row"), F.coalesce(trained, F.lit(False)).alias("trained"), F.col(text).alias("text")
    )
    with briefly_stored(texts.mapInArrow(_to_blocks, BLOCKS), "blocks") as blocks:
        tokens = blocks.agg(F.sum("tokens")).first()[0] or 0
        parts = tokens // PART_ENTRIES + 1
        grouped = blocks.groupBy("block")
        answers = _answered(blocks.mapInArrow(_ngram_entries(order, parts), ENTRIES))
        model = Model.of(answers, order)
        for n in range(2, order + 1):
            entries = grouped.cogroup(answers.groupBy("block")).applyInArrow(_context_entries(n, model, parts), ENTRIES)
            answers = answers.union(_answered(entries))
        scores = grouped.cogroup(answers.groupBy("block")).applyInArrow(_text_scores(order, model), SCORES)
        sums = [F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]
        scores = stored(scores.groupBy("row").agg(*sums), "scores")
    return scores.withColumn("train_tokens", F.lit(model.tokens).cast("long"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents under a model of nine tenths of them; the rest,
    by the checksum of their id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    docs = tables.documents(spark, folder).select("doc_id", "text", (~held_out).alias("trained"))
    return score(docs, "doc_id", "trained").withColumnRenamed("row", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )

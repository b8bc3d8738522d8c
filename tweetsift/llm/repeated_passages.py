"""Removal of passages that occur more than once in a corpus.

A word goes when it lies in a run of ``MIN_WORDS`` words that also starts
anywhere else, in the same document or another.

* Seeds: every window of ``MIN_WORDS`` words names one short anchor inside it,
  the one with the smallest hash. Equal windows name equal anchors, so only
  documents that share an anchor can share a window. Neighbouring windows
  mostly name the same anchor, which makes anchors few.
* Extension: an anchor stands with its stretch, the words of all windows that
  name it, on both sides. When all stretches of an anchor are equal, the whole
  stretch repeats. Where they differ, at the ends of a repeat and around edits,
  the single windows of the stretches are compared.
* The windows found join up to the maximal repeats, which are cut out.

Anchors and windows are counted with partial sums, so a passage that a third of
the corpus shares does not gather in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetsift.llm import tables
from tweetsift.llm.native import words
from tweetsift.llm.stages import pass_texts_in_small_batches, stored
from tweetsift.llm.words import hashed_words, ngram_hashes, range_hashes

MIN_WORDS = 35
ANCHOR_WORDS = 8


def _anchor_rows(min_words: int):
    """Per anchor: its hash, the hash of its stretch, and its windows."""
    width = min_words - ANCHOR_WORDS + 1
    schema = pa.schema(
        [("anchor", pa.int64()), ("stretch", pa.int64()), ("text_id", pa.int64())]
        + [("start", pa.int32()), ("windows", pa.int32())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_ids = batch.column(0).to_numpy()
            for block in hashed_words(batch.column(1)):
                first, last, anchor = stretches(block.hash, block.text, min_words, width)
                if not len(first):
                    continue
                text = block.text[first]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ngram_hashes(block.hash, ANCHOR_WORDS)[anchor].view(np.int64)),
                        pa.array(range_hashes(block.hash, first, last + min_words).view(np.int64)),
                        pa.array(text_ids[block.first_text + text]),
                        pa.array((first - block.bounds()[text]).astype(np.int32)),
                        pa.array((last - first + 1).astype(np.int32)),
                    ],
                    schema=schema,
                )

    return run


def stretches(hashes: np.ndarray, text: np.ndarray, min_words: int, width: int):
    """First and last window, and the anchor's position, of each run of
    windows of one text that name the same anchor."""
    n = len(hashes) - min_words + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3
    grams = ngram_hashes(hashes, ANCHOR_WORDS)
    views = np.lib.stride_tricks.sliding_window_view(grams, width)
    anchor = np.arange(n) + views.argmin(axis=1)
    window = np.flatnonzero(text[:n] == text[min_words - 1 :])
    anchor = anchor[window]
    begins = np.ones(len(window), bool)
    begins[1:] = (anchor[1:] != anchor[:-1]) | (window[1:] != window[:-1] + 1)
    at = np.flatnonzero(begins)
    ends = np.append(at[1:], len(window)) - 1
    return window[at], window[ends], anchor[at]


def _window_rows(min_words: int):
    """The hash of every window in the given stretches."""
    schema = pa.schema([("window", pa.int64()), ("text_id", pa.int64()), ("start", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_ids, spans = batch.column(0).to_numpy(), batch.column(2)
            for block in hashed_words(batch.column(1)):
                grams = ngram_hashes(block.hash, min_words)
                bounds = block.bounds()
                for i in range(block.n_texts):
                    span = spans[block.first_text + i].values
                    start = span.field("start").to_numpy()
                    length = span.field("windows").to_numpy()
                    at = np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(grams[bounds[i] + at].view(np.int64)),
                            pa.array(np.full(len(at), text_ids[block.first_text + i])),
                            pa.array(at.astype(np.int32)),
                        ],
                        schema=schema,
                    )

    return run


def repeated_windows(texts: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The windows that occur more than once: text_id and ``spans``, an array
    of (start, windows) with the first window's word position and the number
    of windows that follow each other.

    ``texts`` has text_id and text, one row per occurrence of a text.
    """
    anchors = texts.mapInArrow(
        _anchor_rows(min_words), "anchor long, stretch long, text_id long, start int, windows int"
    )
    shared = stored(
        anchors.groupBy("anchor")
        .agg(F.count(F.lit(1)).alias("n"), F.min("stretch").alias("low"), F.max("stretch").alias("high"))
        .where("n > 1")
        .select("anchor", (F.col("low") == F.col("high")).alias("whole")),
        "shared-anchors",
    )
    found = stored(
        anchors.join(shared, "anchor").groupBy("text_id", "start", "windows", "whole").count().drop("count"),
        "shared-stretches",
    )
    span = F.struct("start", "windows")
    open_ends = found.where("NOT whole").groupBy("text_id").agg(F.collect_list(span).alias("spans"))
    single = stored(
        texts.join(open_ends, "text_id")
        .select("text_id", "text", "spans")
        .mapInArrow(_window_rows(min_words), "window long, text_id long, start int")
        .groupBy("window", "text_id", "start")
        .agg(F.count(F.lit(1)).alias("n")),
        "windows",
    )
    again = single.groupBy("window").agg(F.sum("n").alias("n")).where("n > 1").select("window")
    repeated = single.join(again, "window").select("text_id", "start", F.lit(1).alias("windows"))
    return (
        found.where("whole")
        .select("text_id", "start", "windows")
        .union(repeated)
        .groupBy("text_id")
        .agg(F.collect_list(span).alias("spans"))
    )


def _cut(min_words: int):
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        repeats = spans.is_valid()
        rows = np.flatnonzero(repeats.to_numpy(zero_copy_only=False))
        affected = texts.take(pa.array(rows))
        left = []
        for block in hashed_words(affected):
            bounds = block.bounds()
            for i in range(block.n_texts):
                span = spans[rows[block.first_text + i]].values
                start = span.field("start").to_numpy()
                end = start + span.field("windows").to_numpy() + min_words - 1
                depth = np.zeros(bounds[i + 1] - bounds[i] + 1, np.int64)
                np.add.at(depth, start, 1)
                np.add.at(depth, end, -1)
                raw = affected[block.first_text + i].as_py().encode()
                left.append(_without(raw, block, bounds[i], np.cumsum(depth)[:-1] > 0))
        return pc.replace_with_mask(texts, repeats, pa.array(left, texts.type))

    return cut


def _without(raw: bytes, block, first: int, covered: np.ndarray) -> str:
    """The text without its covered words and the white space after them."""
    words = slice(first, first + len(covered))
    base = block.start[first] - (len(raw) - len(raw.lstrip(b" \t\n\v\f\r")))
    begins = np.append(block.start[words] - base, len(raw))
    edges = np.flatnonzero(np.diff(np.concatenate([[True], covered, [True]])))
    kept = [raw[begins[a] : begins[b]] for a, b in zip(edges[::2], edges[1::2])]
    lead = b"" if covered[0] else raw[: begins[0]]
    return (lead + b"".join(kept)).decode()


def remove_repeats(docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Cut every repeated passage out of a text column.

    White space around what stays is left as it was. All rows and other columns
    stay; null texts stay null, and a text that consists of repeats becomes
    empty. Copies of a text repeat each other, so none of them keeps a word
    once the text has ``min_words`` words. The name ``_spans`` is reserved.
    """
    pass_texts_in_small_batches(docs.sparkSession)
    rows = docs.withColumn("_text_id", F.xxhash64(F.col(text)))
    texts = rows.where(F.col(text).isNotNull()).select(
        F.col("_text_id").alias("text_id"), F.col(text).alias("text")
    )
    found = stored(
        repeated_windows(texts, min_words).select(
            F.col("text_id").alias("_text_id"), F.col("spans").alias("_spans")
        ),
        "repeats",
    )
    cut = F.arrow_udf(_cut(min_words), "string")
    joined = rows.join(found, "_text_id", "left")
    return joined.withColumn(text, cut(F.col(text), F.col("_spans"))).select(*docs.columns)


def repeats_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without passages of 35 words or more that repeat: words
    before, words removed, and a digest of the words kept."""
    docs = tables.documents(spark, folder).select(
        "doc_id", "text", F.size(words(F.col("text"))).cast("long").alias("n_words")
    )
    kept = remove_repeats(docs).select("doc_id", "n_words", words(F.col("text")).alias("kept"))
    return kept.select(
        "doc_id",
        "n_words",
        (F.col("n_words") - F.size("kept")).alias("n_removed"),
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )

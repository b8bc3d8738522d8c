"""The language tag that a tweet's text suggests, learned from other tweets.

Texts are dealt into ``FOLDS`` parts by their hash, and each part is judged by a
model that has learned from the tags of the other parts only. Equal texts lie in
one part, so neither a tweet's own tag nor that of a copy can sway its prediction.

The model is naive Bayes over pieces of one to three letters, hashed into
``BUCKETS`` counters per tag. Its size depends on neither the number of tweets nor
that of different texts, so it fits in memory at any scale.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetsift.plans.records import LINE_KEY, valid_tweets
from tweetsift.sinks.scratch import written

FOLDS = 2
BUCKETS = 1 << 15
# Tags that can be predicted: the most common ones, which bounds the model.
MAX_TAGS = 64

# Links and names say nothing about the language around them.
_NOT_PROSE = r"https?://\S+|@\w+"
_SMOOTHING = 0.1
_PIECES_AT_ONCE = 1 << 17


def _pieces(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Bucket of every piece of the texts, in blocks of whole texts: the first
    text, the buckets, and where each text's buckets begin."""
    prose = pc.utf8_lower(pc.replace_substring_regex(texts.cast(pa.string()), _NOT_PROSE, " "))
    # A space on both sides marks where a text begins and ends.
    letters = [np.frombuffer(f" {t} ".encode("utf-32-le"), np.uint32) for t in prose.to_pylist()]
    sizes = np.array([3 * len(x) - 3 for x in letters])
    block = np.cumsum(sizes) // _PIECES_AT_ONCE
    for first in np.unique(block, return_index=True)[1].tolist():
        last = int(np.searchsorted(block, block[first], "right"))
        found = []
        for x in letters[first:last]:
            one = x.astype(np.uint64) + np.uint64(1)
            two = one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:]
            three = two[:-1] * np.uint64(0xBF58476D1CE4E5B9) + one[2:]
            found += [one, two, three]
        mixed = np.concatenate(found) * np.uint64(0x94D049BB133111EB)
        starts = np.append(0, np.cumsum(sizes[first:last]))[:-1]
        yield first, (mixed >> np.uint64(40)).astype(np.int64) % BUCKETS, starts


def _count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces per bucket of tweets (part, tag, text), summed up within a task."""
    counts = np.zeros((FOLDS * MAX_TAGS, BUCKETS), np.int32)
    for batch in batches:
        row = batch.column(0).to_numpy() * MAX_TAGS + batch.column(1).to_numpy()
        for first, buckets, starts in _pieces(batch.column(2)):
            own = np.repeat(row[first : first + len(starts)], np.diff(np.append(starts, len(buckets))))
            np.add.at(counts, (own, buckets), 1)
    row, bucket = np.nonzero(counts)
    for at in range(0, len(row), _PIECES_AT_ONCE):
        part = slice(at, at + _PIECES_AT_ONCE)
        columns = [row[part], bucket[part], counts[row[part], bucket[part]].astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "bucket", "n"])


class _Model:
    """Judges the texts of one part."""

    def __init__(self, tags: list[str], tweets: np.ndarray, counts: np.ndarray):
        self.tags = tags
        self._prior = np.log(tweets)
        smooth = counts + _SMOOTHING
        self._weights = np.log(smooth / smooth.sum(1, keepdims=True)).T.astype(np.float32)

    def predict(self, texts: pa.Array) -> np.ndarray:
        best = [
            (np.add.reduceat(self._weights[buckets], starts) + self._prior).argmax(1)
            for _, buckets, starts in _pieces(texts)
        ]
        return np.array(self.tags, object)[np.concatenate(best)]


def _learn(tweets: DataFrame) -> tuple[list[_Model | None], str | None]:
    """A model per part, and the tag to fall back on where no other part has tweets."""
    tags = tweets.groupBy("part", "language").agg(F.count(F.lit(1)).alias("n"))
    tags = written(tags, "tags")
    total = [F.sum(F.when(F.col("part") != p, F.col("n"))).alias(f"n{p}") for p in range(FOLDS)]
    others = tags.groupBy("language").agg(*total)
    listed = [
        others.where(f"n{p} > 0").orderBy(F.desc(f"n{p}"), "language").limit(MAX_TAGS).select("language", f"n{p}").collect()
        for p in range(FOLDS)
    ]
    # Each tweet teaches the models of all parts but its own.
    known = [(p, i, r.language) for p, rows in enumerate(listed) for i, r in enumerate(rows)]
    known = tweets.sparkSession.createDataFrame(known, "model long, tag long, language string")
    lessons = tweets.join(F.broadcast(known), "language").where("part <> model").select("model", "tag", "text")
    counted = lessons.mapInArrow(_count_pieces, "row long, bucket long, n long")
    table = counted.groupBy("row", "bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((FOLDS * MAX_TAGS, BUCKETS))
    row, bucket, n = (c.to_numpy() for c in table.columns)
    counts[row, bucket] = n
    models = [
        _Model([r[0] for r in rows], np.array([r[1] for r in rows]), counts[p * MAX_TAGS :][: len(rows)]) if rows else None
        for p, rows in enumerate(listed)
    ]
    return models, tags.agg(F.min("language")).first()[0]


def suggest_languages(tweets: DataFrame) -> DataFrame:
    """``tweets`` (text, language and any other columns) with ``predicted``, one
    of the tags that occur among them; no text is without a prediction."""
    parted = tweets.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(FOLDS)))
    learned = tweets.sparkSession.sparkContext.broadcast(_learn(parted.select("part", "language", "text")))

    def predict(part: pa.Array, texts: pa.Array) -> pa.Array:
        models, fallback = learned.value
        part = part.to_numpy()
        out = np.full(len(part), fallback, object)
        for p, model in enumerate(models):
            own = np.flatnonzero(part == p)
            if model and len(own):
                out[own] = model.predict(texts.take(pa.array(own)))
        return pa.array(out, pa.string())

    predicted = F.arrow_udf(predict, "string")("part", "text")
    return parted.withColumn("predicted", predicted).drop("part")


def language_from_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid tweet line with its own tag and the one its text suggests.
    Rows where they differ are likely to be mislabelled."""
    tweets = valid_tweets(spark, data_dir, keep=LINE_KEY).select(*LINE_KEY, "text", "language")
    return suggest_languages(written(tweets, "tagged-texts")).select(*LINE_KEY, "language", "predicted")

"""Document quality from the text and from the site it comes from.

The evidence of a text is a log-odds score: word weights learned from labelled
documents are summed up in a few features, which boosted trees turn into a
score. The site adds a prior by hierarchical empirical Bayes: the share of good
documents of each path is drawn towards that of its host, and the host's towards
the corpus, the more so the fewer documents they have. How strongly is read off
the spread between sites. A document's own score is left out of its prior.

Labelled documents fall into two halves by their text's hash: one teaches the
word weights, the other, up to ``SAMPLE_DOCUMENTS`` of it, the trees.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetsift.llm import boosting, tables
from tweetsift.llm.stages import stored
from tweetsift.llm.words import hashed_words
from tweetsift.operators.joins import join_checked

BUCKETS = 1 << 17
SAMPLE_DOCUMENTS = 20_000
# Each word's weight is drawn towards 0 as if this many more documents held it,
# good and bad ones in their usual shares.
PRIOR_DOCUMENTS = 10.0
MAX_WEIGHT = 6.0
# Words below these weights are counted, and this many lowest weights summed up.
BAD_WEIGHTS = (-1.0, -2.0)
LOWEST_WEIGHTS = (2, 4)
FEATURES = 5 + len(BAD_WEIGHTS) + len(LOWEST_WEIGHTS)
KEEP_PROBABILITY = 0.5


def _word_buckets(words) -> tuple[np.ndarray, np.ndarray]:
    return words.text, (words.hash % np.uint64(BUCKETS)).astype(np.int64)


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per bucket and label; bucket -1 counts all of them."""
    counts = np.zeros((2, BUCKETS + 1), np.int64)
    for batch in batches:
        good = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
        counts[:, -1] += np.bincount(good, minlength=2)
        for words in hashed_words(batch.column(0)):
            text, bucket = _word_buckets(words)
            present = np.unique(text * BUCKETS + bucket)
            label = good[words.first_text + present // BUCKETS]
            for k in (0, 1):
                counts[k, :-1] += np.bincount(present[label == k] % BUCKETS, minlength=BUCKETS)
    used = np.flatnonzero(counts.sum(axis=0))
    yield pa.RecordBatch.from_arrays(
        [pa.array(used), pa.array(counts[0, used]), pa.array(counts[1, used])], ["bucket", "bad", "good"]
    )


def word_weights(labelled: DataFrame) -> np.ndarray:
    """Log-ratio of good to bad documents that hold a word, per hash bucket;
    the fewer documents, the nearer to 0. ``labelled`` has text and good
    (boolean)."""
    rows = (
        labelled.select("text", "good")
        .mapInArrow(_count_documents, "bucket long, bad long, good long")
        .groupBy("bucket")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .toArrow()
    )
    counts = np.zeros((2, BUCKETS + 1))
    at = rows.column("bucket").to_numpy()
    counts[0, at], counts[1, at] = rows.column("bad").to_numpy(), rows.column("good").to_numpy()
    total = counts[:, -1:] + 1
    smoothed = counts[:, :-1] + PRIOR_DOCUMENTS * total / total.sum()
    bad, good = np.log(smoothed / total)
    return np.clip(good - bad, -MAX_WEIGHT, MAX_WEIGHT)


def features(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Per text: mean weight, lowest weight, share of words with a negative
    weight, share of distinct words, and log of the number of words; then, of
    its distinct words, how many are below each of ``BAD_WEIGHTS`` and the sums
    of the lowest negative weights. Several rare words together are evidence
    that none of them is alone."""
    out = np.zeros((len(texts), FEATURES))
    for words in hashed_words(texts):
        text, bucket = _word_buckets(words)
        weight = weights[bucket]
        n = np.bincount(text, minlength=words.n_texts)
        present = np.unique(text * BUCKETS + bucket)
        holder, each = present // BUCKETS, weights[present % BUCKETS]
        distinct = np.bincount(holder, minlength=words.n_texts)
        order = np.lexsort((each, holder))
        rank = np.arange(len(holder)) - np.searchsorted(holder, holder)
        negative = np.minimum(each[order], 0)
        lowest = np.zeros(words.n_texts)
        np.minimum.at(lowest, text, weight)
        some = np.maximum(n, 1)
        out[words.first_text : words.first_text + words.n_texts] = np.column_stack(
            [
                np.bincount(text, weight, words.n_texts) / some,
                lowest,
                np.bincount(text, weight < 0, words.n_texts) / some,
                distinct / some,
                np.log1p(n),
                *(np.bincount(holder, each < limit, words.n_texts) for limit in BAD_WEIGHTS),
                *(np.bincount(holder, negative * (rank < k), words.n_texts) for k in LOWEST_WEIGHTS),
            ]
        )
    return out


def train(docs: DataFrame, labels: DataFrame, key: str, text: str) -> Callable[[Column], Column]:
    """A function from a text column to its log-odds of being good.

    ``labels`` has the key and ``good`` (boolean); rows with a null are left
    out. Without labels of both kinds every text scores the same.
    """
    labels = labels.select(key, "good").dropna().dropDuplicates([key])
    labelled = join_checked(docs.select(key, F.coalesce(text, F.lit("")).alias("text")), labels, [key])
    labelled = labelled.select("text", "good", F.xxhash64("text").alias("h"))
    weights = word_weights(labelled.where("h % 2 = 0"))
    columns = F.arrow_udf(
        lambda t: pa.array(features(t, weights).tolist(), pa.list_(pa.float64())), "array<double>"
    )
    sample = (
        labelled.where("h % 2 <> 0")
        .select("h", "good", columns("text").alias("x"))
        .orderBy("h")
        .limit(SAMPLE_DOCUMENTS)
        .collect()
    )
    x = np.array([r.x for r in sample]).reshape(-1, FEATURES)
    trees = boosting.fit(x, np.array([float(r.good) for r in sample]))
    return F.arrow_udf(lambda t: pa.array(trees.predict(features(t, weights))), "double")


def _strength(groups: DataFrame) -> float:
    """Documents that the level above is worth, by the method of moments.

    ``groups`` has n (documents), s (their expected good ones) and m (the
    share of the level above).
    """
    row = groups.where("n > 1").agg(
        F.sum(F.col("n") * (F.col("s") / F.col("n") - F.col("m")) ** 2).alias("spread"),
        F.sum(F.col("m") * (1 - F.col("m"))).alias("chance"),
        F.sum((F.col("n") - 1) * F.col("m") * (1 - F.col("m"))).alias("room"),
    ).first()
    if not row.room:
        return 1.0
    # The share of all variance that lies between groups.
    between = min(max((row.spread - row.chance) / row.room, 1e-4), 0.5)
    return 1 / between - 1


def judge(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``evidence`` (log-odds of the text alone), ``prior`` (share of good
    documents expected of its site), ``quality`` (probability of being good)
    and ``kept``.

    All rows and other columns stay; columns with these names are replaced.
    Null texts count as empty, and null hosts and paths as one site each.
    """
    score = train(docs, labels, key, text)
    rows = docs.drop("evidence", "prior", "quality", "kept").withColumn(
        "evidence", score(F.coalesce(text, F.lit("")))
    )
    rows = rows.withColumn("_site", F.struct(F.coalesce(host, F.lit("")).alias("h"), F.coalesce(path, F.lit("")).alias("p")))
    good = 1 / (1 + F.exp(-F.col("evidence")))
    paths = stored(
        rows.groupBy("_site").agg(F.count(F.lit(1)).alias("n"), F.sum(good).alias("s")), "sites"
    )
    whole = paths.agg((F.sum("s") / F.sum("n")).alias("m")).first().m
    overall = min(max(whole if whole is not None else 0.5, 0.01), 0.99)
    hosts = paths.groupBy(F.col("_site.h").alias("h")).agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    k_host = _strength(hosts.withColumn("m", F.lit(overall)))
    hosts = hosts.select("h", ((F.col("s") + k_host * overall) / (F.col("n") + k_host)).alias("m"))
    paths = paths.join(hosts, F.col("_site.h") == F.col("h")).select("_site", "n", "s", "m")
    k_path = _strength(paths)
    sites = paths.select("_site", F.struct("n", "s", "m").alias("_level"))
    judged = join_checked(rows, sites, ["_site"], "left")
    own = F.col("_level.s") - good
    prior = (own + k_path * F.col("_level.m")) / (F.col("_level.n") - 1 + k_path)
    prior = F.least(F.greatest(prior, F.lit(0.01)), F.lit(0.99))
    odds = F.col("evidence") - float(np.log(overall / (1 - overall))) + F.log(F.col("prior") / (1 - F.col("prior")))
    return (
        judged.withColumn("prior", prior)
        .withColumn("quality", 1 / (1 + F.exp(-odds)))
        .withColumn("kept", F.col("quality") >= KEEP_PROBABILITY)
        .drop("_site", "_level")
    )


def good_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled documents; good ones are of high quality and not toxic."""
    return tables.labels(spark, folder).select("doc_id", F.expr("quality = 1 AND toxic = 0").alias("good"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents; the source is the host, and each language of
    a source is a path."""
    docs = tables.documents(spark, folder).select("doc_id", "text", "source", "lang")
    judged = judge(docs, good_labels(spark, folder), F.col("source"), F.col("lang"))
    return judged.select("doc_id", "source", "lang", "evidence", "prior", "quality", "kept")

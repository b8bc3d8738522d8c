"""Rule-based document quality, with a learned rule for resemblance to
trusted text.

Plain rules reject documents that are too short or repeat themselves. The
learned rule hashes every word and word pair into a fixed number of buckets,
counts the buckets over the trusted documents and over the whole corpus, and
scores a document by the mean log-ratio of the two distributions over its
n-grams. A document is kept when its score reaches that of all but the lowest
``TRUSTED_REJECTS`` of the trusted documents, so the same corpus always gives
the same decisions.

Everything is Spark SQL expressions. The only values that pass through the
driver are the ``BUCKETS`` log-ratios and the threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetsift.llm import tables
from tweetsift.llm.native import SEPARATORS, count_chars, let, total, words
from tweetsift.operators.joins import join_checked

BUCKETS = 1 << 14
TRUSTED_REJECTS = 0.002

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = "#*$%&|<>"


def repeated_window_words(words: Column) -> Column:
    """Words inside runs of ``REPEAT_WINDOW`` words that occur twice or more
    in the text, the first occurrence included.

    Runs are compared by 64-bit hashes, built by doubling: pairs of words,
    pairs of pairs, and so on.
    """

    def doubled(hashes: Column, step: int) -> Column:
        return let(
            hashes,
            lambda h: F.zip_with(
                h, F.slice(h, F.lit(step + 1), F.size(h)), lambda a, b: F.xxhash64(a, b)
            ),
        )

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    step = 1
    while step < REPEAT_WINDOW:
        hashes, step = doubled(hashes, step), step * 2
    n = F.size(words) - (REPEAT_WINDOW - 1)
    windows = F.slice(hashes, F.lit(1), F.greatest(n, F.lit(0)))
    return let(
        windows,
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(
            _covered(w)
        ),
    )


def _covered(windows: Column) -> Column:
    """Words covered by the windows whose hash occurs more than once."""
    by_hash = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    pairs = let(
        by_hash,
        lambda s: F.zip_with(
            s,
            F.slice(s, F.lit(2), F.size(s)),
            lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])),
        ),
    )
    starts = F.array_sort(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))
    return let(
        starts,
        lambda s: total(
            F.zip_with(
                s,
                F.slice(s, F.lit(2), F.size(s)),
                lambda a, b: F.least(F.coalesce(b - a, F.lit(REPEAT_WINDOW)), F.lit(REPEAT_WINDOW)),
            )
        ),
    )


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, SEPARATORS, "")) > 0)
    return let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def buckets(words: Column) -> Column:
    """The hash bucket of every word and of every pair of adjacent words."""
    return let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda h: F.transform(
            F.concat(
                h,
                F.zip_with(
                    F.slice(h, F.lit(1), F.greatest(F.size(h) - 1, F.lit(0))),
                    F.slice(h, F.lit(2), F.size(h)),
                    lambda a, b: F.xxhash64(a, b),
                ),
            ),
            lambda x: F.pmod(x, F.lit(BUCKETS)).cast("int"),
        ),
    )


def log_ratios(docs: DataFrame, trusted: DataFrame, key: str, text: str) -> Column:
    """The array of log(trusted share / corpus share) per bucket, as a
    constant. Each count is smoothed by one."""
    flagged = join_checked(
        docs.select(key, text), trusted.select(key, F.lit(1).alias("_trusted")), [key], "left"
    )
    counts = (
        flagged.select("_trusted", F.explode(buckets(words(F.col(text)))).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("_trusted").alias("trusted"), F.count(F.lit(1)).alias("raw"))
    )
    every = counts.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    rows = every.join(counts, "bucket", "left").fillna(0).agg(
        F.sum(F.col("trusted") + 1).alias("t"),
        F.sum(F.col("raw") + 1).alias("r"),
        F.array_sort(
            F.collect_list(F.struct("bucket", (F.log(F.col("trusted") + 1) - F.log(F.col("raw") + 1)).alias("x")))
        ).alias("parts"),
    )
    shift = F.log("r") - F.log("t")
    ratios = rows.select(F.to_json(F.transform("parts", lambda p: p["x"] + shift)).alias("json")).first()
    return F.from_json(F.lit(ratios.json), "array<double>")


def resemblance(words: Column, ratios: Column) -> Column:
    """Mean log-ratio over the n-grams of a text; null without words."""
    return let(
        buckets(words),
        lambda b: F.try_divide(total(F.transform(b, lambda i: F.get(ratios, i)), "double"), F.size(b)),
    )


def judge(
    docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Apply all rules to every document.

    ``trusted`` holds the keys of trusted documents. One row per document: the
    key, the measures, ``base_failed``, ``score`` and ``kept``. Null and empty
    texts have no words, fail and are dropped. Rows that repeat are judged
    alike; a null key is never trusted. Without any trusted document the plain
    rules decide alone. Other columns are left out.
    """
    trusted = trusted.select(key).where(F.col(key).isNotNull()).distinct()
    ratios = log_ratios(docs, trusted, key, text)
    examples = join_checked(docs.select(key, text), trusted, [key], "left_semi")
    threshold = examples.agg(
        F.percentile_approx(resemblance(words(F.col(text)), ratios), TRUSTED_REJECTS, 10_000).alias("t")
    ).first().t
    body = docs.select(key, F.coalesce(text, F.lit("")).alias("text"))
    body = body.select("*", words(F.col("text")).alias("words"))
    measured = body.select(
        key,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", SEPARATORS, "")).cast("long").alias("word_chars"),
        count_chars(F.col("text"), SYMBOLS).alias("n_symbols"),
        repeated_lines(F.col("text")).alias("n_dup_lines"),
        repeated_window_words(F.col("words")).alias("n_repeat_words"),
        resemblance(F.col("words"), ratios).alias("score"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    enough = F.lit(True) if threshold is None else F.coalesce(F.col("score") >= threshold, F.lit(False))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & enough)


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules over all documents; trusted are those labelled good."""
    good = tables.labels(spark, folder).where("quality = 1 AND toxic = 0")
    return judge(tables.documents(spark, folder), good)

"""Structured Streaming jobs over a folder where tweet files land.

The batch transforms hold no state, so the same decode and validation run
unchanged on ``readStream``. Every job here is restartable from its
checkpoint folder without losing or repeating a line:

* Row outputs use Spark's file sink, which records each committed
  micro-batch in the output's ``_spark_metadata`` log; readers of the output
  folder see committed batches only, exactly once.
* Running counts use a stateful aggregation whose state is checkpointed.
  Each micro-batch's updated counts are written by ``foreachBatch`` to their
  own ``batch_id=<n>`` folder with overwrite, so a batch replayed after a
  failure replaces its own earlier attempt. The current count of a key is
  the one from its latest batch.

Files are picked up in modification-time order. A micro-batch takes up to
``MAX_BATCH_BYTES`` of files: each one has a fixed cost, so their number must
follow the amount of data and not the number of small files. A job may be given
``max_files_per_trigger`` instead. Files whose names start with ``_`` or ``.``
are skipped, as in batch reads.

At scale: the file source lists the watched folder on every trigger, in a few
tasks that share its subfolders. That still grows with all files kept, so a
landing folder should be partitioned by time and processed files moved away
by the process that lands them (the source's own ``cleanSource`` option can
archive them). Readers of running counts read every batch's update folder
since the last snapshot; :func:`compact_counts` makes a new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tweetsift.operators import records as ops
from tweetsift.plans.outputs import split_valid_and_rejected
from tweetsift.plans.threads import tweets_with_replies
from tweetsift.schema import TWEET_COLUMNS
from tweetsift.sinks.json_lines import read_json_lines
from tweetsift.sinks.run_folders import folder_names
from tweetsift.sources.text_files import parent_folder

# The epoch milliseconds a timestamp can hold: 64 bits of microseconds.
MIN_EVENT_MS = -(2**63) // 1000 + 1
MAX_EVENT_MS = (2**63 - 1) // 1000

# The file source skips files much older than the newest one it has seen, by
# default after a week. Files that land late must count, so they get ten years.
MAX_FILE_AGE = "3650d"

# Size of the files that one micro-batch takes, as they lie on disk.
MAX_BATCH_BYTES = 1 << 30

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _list_in_few_tasks(spark: SparkSession) -> None:
    """Share the listing of folders among twice as many tasks as there are cores.

    Spark gives each folder its own task, which takes far longer than listing it.
    The file source reads the setting as long as the stream runs, so it stays set
    for the session; a value chosen by the user is kept.
    """
    if spark.conf.get(LISTING_TASKS, None) is None:
        spark.conf.set(LISTING_TASKS, str(2 * spark.sparkContext.defaultParallelism))


def watch_lines(
    spark: SparkSession, watch_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of raw lines (``value``) of files landing anywhere under
    ``watch_dir``, with ``path`` naming each line's file."""
    _list_in_few_tasks(spark)
    reader = (
        spark.readStream.format("text")
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(MAX_BATCH_BYTES))
    return reader.load(watch_dir).select("value", F.col("_metadata.file_path").alias("path"))


def _start(writer, trigger: dict | None) -> StreamingQuery:
    trigger = trigger or {"availableNow": True}
    return writer.trigger(**trigger).start()


def start_tweet_stream(
    spark: SparkSession,
    watch_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    language: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append the valid tweets of landing files (only those tagged exactly
    ``language`` when given) to a JSON-lines folder. Bad lines are dropped
    and never stop the stream."""
    tweets = ops.parse_tweets(watch_lines(spark, watch_dir, max_files_per_trigger))
    if language is not None:
        tweets = ops.filter_language(tweets, language)
    writer = (
        tweets.writeStream.format("json")
        .outputMode("append")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _start(writer, trigger)


def start_quarantine_stream(
    spark: SparkSession,
    watch_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Route each landing line in one pass: valid tweets to
    ``<output_dir>/kind=valid``, unusable lines with their reason and the
    id of the folder their file sits in to ``<output_dir>/kind=rejected``."""
    lines = watch_lines(spark, watch_dir, max_files_per_trigger).select(
        parent_folder(F.col("path")).cast("bigint").alias("file_id"),
        F.lit(None).cast("bigint").alias("line_no"),
        "value",
    )
    routed = split_valid_and_rejected(lines).drop("line_no")
    writer = (
        routed.writeStream.format("json")
        .outputMode("append")
        .partitionBy("kind")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _start(writer, trigger)


def _write_updates(output_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir}/batch_id={batch_id}")

    return write


def start_language_count_stream(
    spark: SparkSession,
    watch_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep a running count of valid tweets per exact language tag."""
    counts = (
        ops.parse_tweets(watch_lines(spark, watch_dir, max_files_per_trigger))
        .groupBy("language")
        .agg(F.count(F.lit(1)).alias("n_tweets"))
    )
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_write_updates(output_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    return _start(writer, trigger)


def event_time(ms: F.Column) -> F.Column:
    """Timestamp of epoch milliseconds; NULL where it cannot be one."""
    return F.when(ms.between(MIN_EVENT_MS, MAX_EVENT_MS), F.timestamp_millis(ms))


def start_window_count_stream(
    spark: SparkSession,
    watch_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    window: str = "1 hour",
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Event-time counts of valid tweets per ``window`` and language tag.

    Late tweets and late files are counted into the window of their own
    timestamp. Every window stays open, so no row is ever dropped; state holds
    one counter per (window, language), which grows with the time covered, not
    with rows.
    """
    tweets = ops.parse_tweets(watch_lines(spark, watch_dir, max_files_per_trigger)).select(
        "language", event_time(F.col("timestampMs")).alias("event_time")
    ).where(F.col("event_time").isNotNull())
    counts = (
        tweets.groupBy(F.window("event_time", window).alias("w"), "language")
        .agg(F.count(F.lit(1)).alias("n_tweets"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "language",
            "n_tweets",
        )
    )
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_write_updates(output_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    return _start(writer, trigger)


# Replies to one tweet are spread over this many keys, each with a copy of the
# tweet, so that one task does not hold all replies to a popular tweet.
REPLY_SPREAD = 4

REPLY_TIMES = "replyId LONG, parentId LONG, reply_ms LONG, parent_ms LONG"


def start_reply_time_stream(
    spark: SparkSession,
    watch_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Match landing replies with the tweets they answer, whichever lands first.

    Appends one row per different reply and parent to a Parquet folder: replyId,
    parentId, and the timestampMs of both. A match may come at any time, so the
    state keeps the ids and times of all tweets; it needs a state store on disk
    (``spark.sql.streaming.stateStore.providerClass`` for RocksDB) once they
    outgrow the executors' memory.
    """
    tweets = tweets_with_replies(watch_lines(spark, watch_dir, max_files_per_trigger))
    replies = (
        tweets.where("repliesTo IS NOT NULL")
        .selectExpr("tweetId AS replyId", "repliesTo AS parentId", "timestampMs AS reply_ms")
        .withColumn("spread", F.pmod(F.xxhash64("replyId"), F.lit(REPLY_SPREAD)))
        .dropDuplicates()
    )
    parents = (
        tweets.selectExpr("tweetId AS parentId", "timestampMs AS parent_ms")
        .dropDuplicates()
        .withColumn("spread", F.explode(F.expr(f"sequence(0L, {REPLY_SPREAD - 1}L)")))
    )
    matched = replies.join(parents, ["parentId", "spread"]).select("replyId", "parentId", "reply_ms", "parent_ms")
    writer = (
        matched.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _start(writer, trigger)


def read_reply_times(spark: SparkSession, output_dir: str) -> DataFrame:
    """The matches found so far."""
    return spark.read.schema(REPLY_TIMES).parquet(output_dir)


# Folder of the snapshots of a running count; readers of the updates skip it.
SNAPSHOTS = "_snapshots"

LANGUAGE_COUNTS = "language string, n_tweets long"
WINDOW_COUNTS = "window_start timestamp, window_end timestamp, language string, n_tweets long"


def _newest_snapshot(spark: SparkSession, output_dir: str) -> int:
    """Batch id up to which updates are folded into a complete snapshot."""
    root = f"{output_dir}/{SNAPSHOTS}"
    ids = sorted((int(n.split("=")[1]) for n in folder_names(spark, root) if "=" in n), reverse=True)
    return next((i for i in ids if "_SUCCESS" in folder_names(spark, f"{root}/batch_id={i}")), -1)


def _updates(spark: SparkSession, output_dir: str, schema: str) -> DataFrame:
    """The newest snapshot and the updates after it, with their batch ids."""
    schema = f"{schema}, batch_id long"
    if not any(n.startswith("batch_id=") for n in folder_names(spark, output_dir)):
        return spark.createDataFrame([], schema)
    snapshot = _newest_snapshot(spark, output_dir)
    updates = spark.read.schema(schema).parquet(output_dir).where(F.col("batch_id") > snapshot)
    if snapshot < 0:
        return updates
    folded = spark.read.parquet(f"{output_dir}/{SNAPSHOTS}/batch_id={snapshot}")
    return updates.unionByName(folded.withColumn("batch_id", F.lit(snapshot).cast("long")))


def read_latest_counts(spark: SparkSession, output_dir: str, schema: str) -> DataFrame:
    """Current value of a running count: per key, the row of its latest
    micro-batch; no rows before the first one.

    ``schema`` is that of the counts, ``LANGUAGE_COUNTS`` or ``WINDOW_COUNTS``;
    its columns other than ``n_tweets`` are the keys.
    """
    updates = _updates(spark, output_dir, schema)
    keys = [c for c in updates.columns if c not in ("n_tweets", "batch_id")]
    return updates.groupBy(*keys).agg(F.max_by("n_tweets", "batch_id").alias("n_tweets"))


def compact_counts(spark: SparkSession, output_dir: str, schema: str) -> int | None:
    """Fold all updates so far into one snapshot; the stream may go on.

    From then on readers take the snapshot and the updates after it. Returns the
    last batch id folded, or None when there was nothing new. The update folders
    up to that id are no longer read and may be removed by whoever keeps the
    folder; nothing is deleted here. A snapshot that was not finished is ignored
    and written again the next time.
    """
    newest = _updates(spark, output_dir, schema).agg(F.max("batch_id").alias("b")).first().b
    if newest is None or newest <= _newest_snapshot(spark, output_dir):
        return None
    counts = read_latest_counts(spark, output_dir, schema)
    counts.write.mode("overwrite").parquet(f"{output_dir}/{SNAPSHOTS}/batch_id={newest}")
    return newest


def read_stream_tweets(spark: SparkSession, output_dir: str) -> DataFrame:
    """Committed rows of a tweet stream's output folder."""
    return read_json_lines(spark, output_dir).select(*TWEET_COLUMNS)

"""A clean tweet table that is kept up to date from arriving files.

Each tweet id has one row: the tweet as it was first seen, or a mark that a
deletion notice has withdrawn it. Merging more arrivals takes the earliest
sighting and keeps every mark, so the table comes out the same however arrivals
are cut into batches, in whatever order they come, and however often one is
merged.

Tweet ids are time-ordered, so the table is cut into slices of ids, about one per
day. A merge adds its arrivals to the slices they touch, as a further part of each;
readers combine the parts. A slice with ``MAX_PARTS`` of them is written anew as one,
so a tweet is not written again each time that others of its day arrive. New parts lie
beside the old ones; a small list of the current parts of each slice is written last,
so a merge that stops half-way changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetsift.operators import records as ops
from tweetsift.operators.joins import join_checked
from tweetsift.plans.jobs import utc_date
from tweetsift.schema import TWEET_COLUMNS, TWEET_DDL
from tweetsift.sinks.run_folders import folder_names
from tweetsift.sinks.scratch import new_work_dir, written
from tweetsift.sources.tables import input_files, tweet_lines

NOTICE_KEY = "delete.status.id"

# Ids given out in a day: 2**22 for each millisecond. All 64-bit ids together
# make 51,000 slices, which bounds the list of slices.
SLICE_IDS = 86_400_000 << 22

# Parts of a slice that readers combine at most.
MAX_PARTS = 6

_SEEN = "struct<undated:boolean,arrived_at:timestamp,file_id:bigint,line_no:bigint>"
_TWEET = TWEET_DDL.replace("tweetId BIGINT, ", "").replace(" ", ":").replace(":,", ",").replace(",:", ",")
ENTRY = f"tweetId BIGINT, withdrawn BOOLEAN, seen {_SEEN}, tweet struct<{_TWEET}>"


def withdrawn_ids(lines: DataFrame) -> DataFrame:
    """The tweet ids that deletion notices among raw lines name, as ``tweetId``."""
    notices = ops.with_integer(lines, "tweetId", NOTICE_KEY)
    return notices.where("tweetId IS NOT NULL").drop("value")


def entries(lines: DataFrame) -> DataFrame:
    """What raw lines (file_id, line_no, value, arrived_at) tell of tweet ids: a
    row for each valid tweet and for each deletion notice. Columns other than these
    are carried along."""
    others = [c for c in lines.columns if c not in ("file_id", "line_no", "value", "arrived_at")]
    seen = F.struct(F.col("arrived_at").isNull().alias("undated"), "arrived_at", "file_id", "line_no")
    tweets = ops.parse_tweets(lines, keep=[c for c in lines.columns if c != "value"])
    tweets = tweets.select(
        *others, "tweetId", F.lit(False).alias("withdrawn"), seen.alias("seen"), F.struct(*TWEET_COLUMNS[1:]).alias("tweet")
    )
    notices = withdrawn_ids(lines.select(*others, "value")).withColumns(
        {"withdrawn": F.lit(True), "seen": F.lit(None).cast(_SEEN), "tweet": F.lit(None).cast(f"struct<{_TWEET}>")}
    )
    return tweets.unionByName(notices)


def _combined(found: DataFrame) -> DataFrame:
    """One entry per tweet id. The text of withdrawn tweets is not kept."""
    one = found.groupBy("tweetId").agg(
        F.bool_or("withdrawn").alias("withdrawn"), F.min("seen").alias("seen"), F.min_by("tweet", "seen").alias("tweet")
    )
    return one.withColumn("tweet", F.when(~F.col("withdrawn"), F.col("tweet")))


class TweetTable:
    """The table in a folder. A merge may be repeated, and started again after a stop."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder.rstrip("/")

    def _parts(self) -> dict[int, list[int]]:
        """The merges that wrote the current parts of each slice."""
        root = f"{self._folder}/current"
        merges = sorted((int(n.split("=")[1]) for n in folder_names(self._spark, root) if "=" in n), reverse=True)
        parts: dict[int, list[int]] = {}
        for merge in merges:
            if "_SUCCESS" in folder_names(self._spark, f"{root}/merge={merge}"):
                for r in self._spark.read.schema("slice LONG, version LONG").parquet(f"{root}/merge={merge}").collect():
                    parts.setdefault(r.slice, []).append(r.version)
                break
        return parts

    def _read(self, parts: dict[int, list[int]]) -> DataFrame:
        paths = [f"{self._folder}/slices/merge={v}/slice={s}" for s, versions in parts.items() for v in versions]
        return self._spark.read.schema(ENTRY).parquet(*paths) if paths else self._spark.createDataFrame([], ENTRY)

    def merge(self, arrived: DataFrame) -> None:
        """Take in the :func:`entries` of some lines."""
        parts = self._parts()
        merge = max((v for versions in parts.values() for v in versions), default=0) + 1
        touched = self._add(arrived, merge)
        if not touched:
            return
        parts |= {s: [*parts.get(s, []), merge] for s in touched}
        full = {s: versions for s, versions in parts.items() if len(versions) >= MAX_PARTS}
        if full:
            merge += 1
            parts |= {s: [merge] for s in self._add(self._read(full), merge)}
        rows = [(s, v) for s, versions in parts.items() for v in versions]
        current = self._spark.createDataFrame(rows, "slice LONG, version LONG")
        self._write(current.coalesce(1), f"current/merge={merge}")

    def _add(self, found: DataFrame, merge: int) -> list[int]:
        """Write entries, combined, as new parts of their slices; returns the slices."""
        number = F.floor(F.col("tweetId") / SLICE_IDS)
        # Rebalancing gives few files per slice and splits a slice that holds most rows.
        self._write(_combined(found).withColumn("slice", number).hint("rebalance", "slice"), f"slices/merge={merge}", "slice")
        names = folder_names(self._spark, f"{self._folder}/slices/merge={merge}")
        return [int(n.split("=")[1]) for n in names if n.startswith("slice=")]

    def _write(self, df: DataFrame, name: str, *by: str) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*by).parquet(f"{self._folder}/{name}")

    def tweets(self) -> DataFrame:
        """The tweets that are not withdrawn, as the six tweet columns."""
        known = _combined(self._read(self._parts())).where("NOT withdrawn")
        return known.select("tweetId", *(F.col(f"tweet.{c}").alias(c) for c in TWEET_COLUMNS[1:]))


def dated_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Raw lines with the time their file arrived, NULL for unknown files."""
    return join_checked(lines, files.select("file_id", "arrived_at"), ["file_id"], "left")


def tweet_table_upkeep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean tweet table after merging the archive's files day by day, in the
    order they arrived, lines of unknown files last."""
    lines = dated_lines(tweet_lines(spark, data_dir), input_files(spark, data_dir))
    arrivals = entries(lines.withColumn("day", utc_date(F.col("arrived_at"))))
    arrivals = written(arrivals, "dated-arrivals")
    table = TweetTable(spark, new_work_dir(spark, "tweet-table"))
    days = [r.day for r in arrivals.select("day").distinct().orderBy(F.asc_nulls_last("day")).collect()]
    for day in days:
        table.merge(arrivals.where(F.col("day").eqNullSafe(F.lit(day))).drop("day"))
    return table.tweets()

"""How many authors two languages share, from small daily summaries.

A summary is a theta sketch of the authors who tweeted in one language on one UTC
day: at most 128 KB, exact up to about ``2**SKETCH_SIZE`` authors, and with a standard
error of about 0.8% beyond. Sketches can be united and intersected, so any span of days is
answered from the summaries, without reading a tweet again.

Adding tweets appends the summaries of just these tweets; readers unite what is
stored for a day. An author in two sketches counts once, so late tweets may be
added at any time, and adding some again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetsift.operators import records as ops
from tweetsift.operators.joins import join_checked
from tweetsift.plans.jobs import utc_date
from tweetsift.plans.reports import MAX_DATE_MS, MIN_DATE_MS, utc_day
from tweetsift.plans.upkeep import dated_lines
from tweetsift.sinks.scratch import new_work_dir, written
from tweetsift.sources.tables import input_files, tweet_lines

SKETCH_SIZE = 14
SPAN_DAYS = 7
SUMMARY = "day DATE, language STRING, users BINARY"


def add_tweets(tweets: DataFrame, folder: str) -> None:
    """Add tweets (userId, language, timestampMs) to the summaries in a folder.
    Tweets without an author or a calendar date are left out."""
    dated = tweets.where(F.col("userId").isNotNull() & F.col("timestampMs").between(MIN_DATE_MS, MAX_DATE_MS))
    summaries = dated.groupBy(utc_day(F.col("timestampMs")).alias("day"), "language").agg(
        F.theta_sketch_agg("userId", F.lit(SKETCH_SIZE)).alias("users")
    )
    summaries.write.mode("append").parquet(folder)


def overlap(spark: SparkSession, folder: str, span_days: int = SPAN_DAYS) -> DataFrame:
    """For each day with tweets and every two languages in use in the
    ``span_days`` days that end on it: the estimated authors of each and of both.

    Tweets play no part here: a span holds one sketch per language.
    """
    stored = spark.read.schema(SUMMARY).parquet(folder)
    days = stored.select(F.col("day").alias("last_day")).distinct()
    reaches = F.explode(F.sequence(F.lit(0), F.lit(span_days - 1))).alias("later")
    in_span = stored.select("*", reaches).select(F.date_add("day", F.col("later")).alias("last_day"), "language", "users")
    spans = join_checked(in_span, days, ["last_day"], "left_semi").groupBy("last_day", "language")
    spans = written(spans.agg(F.theta_union_agg("users", F.lit(SKETCH_SIZE)).alias("users")), "audience-spans")

    def side(letter: str) -> DataFrame:
        n = F.theta_sketch_estimate("users").cast("double").alias(f"users_{letter}")
        return spans.select("last_day", F.col("language").alias(f"language_{letter}"), n, F.col("users").alias(letter))

    both = F.theta_sketch_estimate(F.theta_intersection("a", "b")).cast("double").alias("users_both")
    pairs = side("a").join(side("b"), "last_day").where("language_a < language_b")
    return pairs.select("last_day", "language_a", "language_b", "users_a", "users_b", both)


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared authors of every two languages over each week of the archive, whose
    files are summarised day by day as they arrived, lines of unknown files last."""
    lines = dated_lines(tweet_lines(spark, data_dir), input_files(spark, data_dir))
    lines = lines.select("value", utc_date(F.col("arrived_at")).alias("arrived"))
    tweets = ops.parse_tweets(lines, keep=["arrived"]).select("arrived", "userId", "language", "timestampMs")
    tweets = written(tweets, "dated-tweets")
    folder = new_work_dir(spark, "audiences")
    arrivals = tweets.select("arrived").distinct().orderBy(F.asc_nulls_last("arrived")).collect()
    for row in arrivals:
        add_tweets(tweets.where(F.col("arrived").eqNullSafe(F.lit(row.arrived))), folder)
    if not arrivals:
        add_tweets(tweets, folder)
    return overlap(spark, folder)

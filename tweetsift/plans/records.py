"""Per-line queries over the ``tweet_lines`` table.

Each function takes a session and the folder holding the archive's tables
and returns a lazy DataFrame. All of them are a single pipelined scan with
no shuffle, except ``reject_reason_counts`` (one small aggregation).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetsift.operators import records as ops
from tweetsift.sources.tables import tweet_lines
from tweetsift.schema import TWEET_COLUMNS

LINE_KEY = ["file_id", "line_no"]


def valid_tweets(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Every ``tweet_lines`` row that holds a valid tweet, as the six tweet
    columns (after any ``keep`` columns). Repeated rows stay repeated."""
    return ops.parse_tweets(tweet_lines(spark, data_dir), keep=keep)


def classified_lines(spark: SparkSession, data_dir: str, keep_value: bool = False) -> DataFrame:
    """Every ``tweet_lines`` row with the tweet columns and its ``reason``."""
    return ops.classify(tweet_lines(spark, data_dir), keep_value=keep_value)


def decode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that hold exactly one JSON object, with a presence flag for
    each required top-level key."""
    return ops.key_presence(tweet_lines(spark, data_dir), keep=LINE_KEY)


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four typed top-level fields of each valid tweet."""
    return valid_tweets(spark, data_dir, keep=LINE_KEY).select(
        *LINE_KEY, "tweetId", "text", "language", "timestampMs"
    )


def flatten_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author id and name lifted out of the nested user object."""
    return valid_tweets(spark, data_dir, keep=LINE_KEY).select(
        *LINE_KEY, "tweetId", "userId", "userName"
    )


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with the reason it is dropped, NULL when it is kept."""
    return classified_lines(spark, data_dir).select(*LINE_KEY, "reason")


def parse_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed six-column tweet table of all valid lines."""
    return valid_tweets(spark, data_dir)


def filter_language(spark: SparkSession, data_dir: str, language: str = "es") -> DataFrame:
    """Valid tweets whose language tag equals ``language`` exactly."""
    return ops.filter_language(valid_tweets(spark, data_dir), language)


def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid tweet rendered as one JSON object string."""
    return ops.to_json_lines(valid_tweets(spark, data_dir, keep=LINE_KEY), TWEET_COLUMNS)


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines were kept (NULL reason) and dropped for each reason."""
    return (
        classified_lines(spark, data_dir)
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def reject_quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are not valid tweets, unchanged, with their reason."""
    return (
        classified_lines(spark, data_dir, keep_value=True)
        .where(F.col("reason").isNotNull())
        .select(*LINE_KEY, "value", "reason")
    )

"""Whole jobs: read raw tweet files, keep valid tweets, write and publish.

``language_filter_job`` is the archive's classic job: given a language, an
output path, a destination bucket and a list of input files, it keeps the
valid tweets in that language from all inputs, writes them as JSON lines and
publishes the same rows under the bucket. It is one lazy plan: scan,
decode, validate, filter and write run as a single stage with no shuffle.

Each job takes file paths (or a table of files) as arguments; nothing here
assumes a particular storage layout.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetsift.operators import records as ops
from tweetsift.schema import TWEET_COLUMNS
from tweetsift.sinks.json_lines import normalize_save_mode, read_json_lines, write_json_lines
from tweetsift.sinks.publish import DEFAULT_PREFIX, dataset_name, publish_uri
from tweetsift.sinks.run_folders import holds_other_runs, is_finished, run_folder, write_run
from tweetsift.sources.text_files import read_lines

MICROS_PER_DAY = 86_400_000_000


def tweets_from_files(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Valid tweets of all lines of all files, as the six tweet columns."""
    return ops.parse_tweets(read_lines(spark, paths))


def check_arguments(
    language: str | None,
    input_paths: Sequence[str],
    output_path: str,
    bucket: str | None,
    save_mode: str | None,
) -> None:
    """Reject unusable arguments before any data is read."""
    if not dataset_name(output_path):
        raise ValueError("the output path must end in the name of the result")
    if len(input_paths) == 0:
        raise ValueError("no input files given")
    if language is None:
        raise ValueError("no language given")
    if not bucket:
        raise ValueError("no destination bucket given")
    normalize_save_mode(save_mode)


def language_filter_job(
    spark: SparkSession,
    language: str,
    input_paths: Sequence[str],
    output_path: str,
    bucket: str,
    prefix: str | None = DEFAULT_PREFIX,
    save_mode: str | None = None,
    run_key: str | None = None,
) -> str:
    """Keep valid tweets in ``language`` from all inputs, write them as JSON
    lines to ``output_path`` and publish them under ``bucket``/``prefix``.

    A file listed twice contributes its rows twice. The output follows
    ``save_mode`` (default errorifexists). Returns the published location.

    Output and published rows lie in a folder named by ``run_key`` (by default
    a digest of language and inputs). A run started again after a stop replaces
    its own rows in both places and leaves those of other runs, so nothing is
    doubled or missing. Publishing copies what this run has written instead of
    decoding the inputs again.
    """
    input_paths = list(input_paths)
    check_arguments(language, input_paths, output_path, bucket, save_mode)
    uri = publish_uri(bucket, prefix, dataset_name(output_path))
    key = run_key or hashlib.sha256(json.dumps([language, input_paths]).encode()).hexdigest()[:16]
    mode = normalize_save_mode(save_mode)
    if mode not in ("append", "overwrite"):
        taken = is_finished(spark, uri, key) or any(holds_other_runs(spark, p, key) for p in (output_path, uri))
        if taken and mode == "ignore":
            return uri
        if taken:
            raise FileExistsError(f"{output_path} or {uri} already holds a result")
    tweets = ops.filter_language(tweets_from_files(spark, input_paths), language)
    write_run(tweets, output_path, key, replace_all=mode == "overwrite")
    written = read_json_lines(spark, run_folder(output_path, key))
    write_run(written, uri, key, replace_all=mode == "overwrite")
    return uri


def run_request(spark: SparkSession, run: dict, files: DataFrame) -> str:
    """Carry out one requested run.

    ``run`` holds the fields of a run request (language, input_file_ids,
    output_path, bucket, prefix, save_mode); ``files`` maps file_id to
    path. Arguments are checked first; an input id that names no file fails
    the run before any tweet is read.
    """
    ids = list(run["input_file_ids"] or [])
    check_arguments(run.get("language"), ids, run["output_path"], run.get("bucket"), run.get("save_mode"))
    wanted = sorted(set(ids))
    found = {
        r["file_id"]: r["path"]
        for r in files.where(F.col("file_id").isin(wanted)).select("file_id", "path").collect()
    }
    unknown = [i for i in wanted if i not in found]
    if unknown:
        raise ValueError(f"input files not found: {unknown}")
    return language_filter_job(
        spark,
        run["language"],
        [found[i] for i in ids],
        run["output_path"],
        run["bucket"],
        run.get("prefix"),
        run.get("save_mode"),
        run_key=str(run["run_id"]) if run.get("run_id") is not None else None,
    )


def ingest_archive(
    spark: SparkSession, input_paths: Sequence[str], output_path: str, save_mode: str | None = None
) -> str:
    """Write every valid tweet of all inputs, any language, as JSON lines.

    Inputs may be files, folders or patterns such as ``raw/2024/05/*/*``, so
    the list need not grow with the archive.
    """
    input_paths = list(input_paths)
    if not input_paths:
        raise ValueError("no input files given")
    write_json_lines(tweets_from_files(spark, input_paths), output_path, mode=save_mode)
    return output_path


def utc_date(ts: F.Column) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def arrival_dates(files: DataFrame) -> list[dt.date]:
    """Distinct UTC arrival dates of ``files`` (file_id, path, arrived_at),
    in order: one small row per day."""
    rows = files.select(utc_date(F.col("arrived_at")).alias("d")).distinct().collect()
    return sorted(r["d"] for r in rows)


def paths_arrived_on(files: DataFrame, day: dt.date) -> list[str]:
    """Paths of the files that arrived on ``day`` (UTC), in file_id order.

    Only one day's file list reaches the Spark driver, the list a read of
    that day's files needs anyway.
    """
    rows = files.where(utc_date(F.col("arrived_at")) == F.lit(day)).select("file_id", "path").collect()
    return [r["path"] for r in sorted(rows)]


def daily_partition(output_path: str, day: dt.date) -> str:
    return f"{output_path.rstrip('/')}/arrival_date={day.isoformat()}"


def append_day(
    spark: SparkSession,
    day: dt.date,
    paths: Sequence[str],
    language: str,
    output_path: str,
) -> str | None:
    """Daily batch: filter the files that arrived on ``day`` (UTC) and add
    their ``language`` tweets to the growing output at ``output_path``.

    Each day's rows go to their own subfolder ``arrival_date=<day>``, written
    with overwrite, so earlier days are never touched and rerunning a day
    (for instance after a stop) replaces its rows instead of repeating
    them. Returns the day's folder, or None when no file arrived that day.
    """
    paths = list(paths)
    if not paths:
        return None
    target = daily_partition(output_path, day)
    tweets = ops.filter_language(tweets_from_files(spark, paths), language)
    write_json_lines(tweets, target, mode="overwrite")
    return target


def append_arrivals(
    spark: SparkSession,
    files: DataFrame,
    day: dt.date,
    language: str,
    output_path: str,
) -> str | None:
    """:func:`append_day` for the files of ``files`` that arrived on
    ``day``."""
    return append_day(spark, day, paths_arrived_on(files, day), language, output_path)


def read_daily_output(spark: SparkSession, output_path: str) -> DataFrame:
    """All days of an incrementally built output, as the six tweet columns."""
    return read_json_lines(spark, output_path).select(*TWEET_COLUMNS)

"""Command line: run the language filter job or a report with spark-submit.

    spark-submit --py-files tweetsift.zip tweetsift/__main__.py filter \\
        --language es --output s3a://results/out/tweets-es --bucket results \\
        s3a://archive/raw/2024/05/01/00/a.json.gz s3a://archive/raw/...

    python -m tweetsift report language_counts --tables s3a://archive/tables \\
        --output s3a://reports/language_counts

``filter`` keeps the valid tweets of all inputs in one language, writes them
as JSON lines and publishes them under ``<bucket>/<prefix>/<name>``.
``report`` runs one report over the archive's tables and writes it as
Parquet.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tweetsift.plans import jobs, monitoring, records, reports, runs
from tweetsift.sinks.publish import DEFAULT_PREFIX

REPORTS = {
    "reject_reason_counts": records.reject_reason_counts,
    "file_quality_summary": reports.file_quality_summary,
    "language_counts": reports.language_counts,
    "daily_language_counts": reports.daily_language_counts,
    "user_tweet_counts": reports.user_tweet_counts,
    "top_users_by_language": reports.top_users_by_language,
    "dedup_tweets": reports.dedup_tweets,
    "duplicate_tweet_report": reports.duplicate_tweet_report,
    "approx_distinct_users_by_language": reports.approx_distinct_users_by_language,
    "language_near_miss_report": reports.language_near_miss_report,
    "run_arguments_check": runs.run_arguments_check,
    "missing_input_report": runs.missing_input_report,
    "output_conflict_report": runs.output_conflict_report,
    "publish_location_resolve": runs.publish_location_resolve,
    "run_output_counts": runs.run_output_counts,
    "run_missed_tweets_report": runs.run_missed_tweets_report,
    "language_drift_report": monitoring.language_drift_report,
    "late_arrival_report": monitoring.late_arrival_report,
    "collector_outage_report": monitoring.collector_outage_report,
    "hashtag_trends": monitoring.hashtag_trends,
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tweetsift", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    run = sub.add_parser("filter", help="keep one language of raw tweet files, write and publish")
    run.add_argument("--language", required=True, help="language tag to keep, compared exactly")
    run.add_argument("--output", required=True, help="output folder for the JSON lines")
    run.add_argument("--bucket", required=True, help="bucket name or base URI to publish under")
    run.add_argument("--prefix", default=DEFAULT_PREFIX, help="key prefix under the bucket")
    run.add_argument("--mode", default=None, help="save mode: errorifexists (default), overwrite, append, ignore")
    run.add_argument("inputs", nargs="+", help="raw tweet files (plain, .gz or .bz2)")

    rep = sub.add_parser("report", help="run one report over the archive's tables")
    rep.add_argument("name", choices=sorted(REPORTS))
    rep.add_argument("--tables", required=True, help="folder holding the archive's Parquet tables")
    rep.add_argument("--output", required=True, help="output folder for the report, as Parquet")
    rep.add_argument("--mode", default="errorifexists", help="save mode of the report output")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tweetsift-{args.command}").getOrCreate()
    if args.command == "filter":
        uri = jobs.language_filter_job(
            spark, args.language, args.inputs, args.output, args.bucket, args.prefix, args.mode
        )
        print(f"published {uri}")
    else:
        REPORTS[args.name](spark, args.tables).write.mode(args.mode).parquet(args.output)
        print(f"wrote {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Readers for the archive's tables, stored as Parquet under one folder.

* ``tweet_lines(file_id, line_no, value)``: one row per raw line of a
  collected file. Rows that agree in ``file_id`` and ``line_no`` are copies
  of one line (a file delivered twice).
* ``input_files(file_id, path, collector, arrived_at)``: one row per
  collected file.
* ``filter_runs(run_id, requested_at, language, input_file_ids,
  output_path, bucket, prefix, save_mode)``: one row per requested
  filtering job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Schemas of the archive's tables, given on read so that no file footer has
# to be opened to infer them.
TABLE_SCHEMAS = {
    "tweet_lines": "file_id BIGINT, line_no BIGINT, value STRING",
    "input_files": "file_id BIGINT, path STRING, collector STRING, arrived_at TIMESTAMP",
    "filter_runs": (
        "run_id BIGINT, requested_at TIMESTAMP, language STRING, input_file_ids ARRAY<BIGINT>, "
        "output_path STRING, bucket STRING, prefix STRING, save_mode STRING"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``<data_dir>/<name>.parquet``."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


# Largest scan, in input splits, that is worth spreading over all cores
# with a shuffle. Splits hold at most spark.sql.files.maxPartitionBytes
# (128 MB by default), so this caps the shuffle at a few GB; anything larger
# already keeps many tasks busy.
SPREAD_MAX_INPUT_PARTITIONS = 32


def spread_small_input(df: DataFrame, keys: list[str]) -> DataFrame:
    """Spread a small scan over every core before costly per-row work.

    A small table may arrive as a single Parquet row group, which one task
    would then decode alone. When the scan has fewer partitions than the
    session's default parallelism and at most
    ``SPREAD_MAX_INPUT_PARTITIONS`` of them, it is hash partitioned on
    ``keys`` into one partition per core. Larger tables are returned as they
    are. Hash partitioning on the row key keeps a retried task's input
    identical, unlike round-robin.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    parts = df.rdd.getNumPartitions()
    if parts >= target or parts > SPREAD_MAX_INPUT_PARTITIONS:
        return df
    return df.repartition(target, *keys)


def tweet_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines, spread over all cores when the table is small."""
    return spread_small_input(read_table(spark, data_dir, "tweet_lines"), ["file_id", "line_no"])


def input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "input_files")


def filter_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "filter_runs")

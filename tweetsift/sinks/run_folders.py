"""Outputs that several runs share, each run in a folder of its own.

A run writes to ``<path>/run=<key>`` and replaces only that folder when it is
repeated, so a run that stopped half-way can simply be started again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetsift.sinks.json_lines import write_json_lines


def run_folder(path: str, key: str) -> str:
    return f"{path.rstrip('/')}/run={key}"


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder of any file system; none when it does not exist."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not system.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in system.listStatus(hadoop_path)]


def write_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file of any file system, without the cost of a Spark job."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = system.create(hadoop_path, True)
    stream.write(bytearray(text, "utf-8"))
    stream.close()


def is_finished(spark: SparkSession, path: str, key: str) -> bool:
    """Whether the run has written its rows to ``path`` in full."""
    return "_SUCCESS" in folder_names(spark, run_folder(path, key))


def holds_other_runs(spark: SparkSession, path: str, key: str) -> bool:
    """Whether ``path`` has data that is not this run's."""
    names = [n for n in folder_names(spark, path) if not n.startswith(("_", "."))]
    return any(n != f"run={key}" for n in names)


def write_run(tweets: DataFrame, path: str, key: str, replace_all: bool = False) -> None:
    """Write a run's tweets to its folder under ``path``; with ``replace_all``
    everything else under ``path`` is replaced as well."""
    if replace_all and holds_other_runs(tweets.sparkSession, path, key):
        tweets.limit(0).withColumn("run", F.lit(key)).write.partitionBy("run").mode("overwrite").option(
            # A session may be set to keep partitions that a write does not touch.
            "partitionOverwriteMode", "static"
        ).json(path)
    write_json_lines(tweets, run_folder(path, key), mode="overwrite")

"""Results kept between the steps of a long job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tweetsift.sinks.scratch import new_work_dir

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def pass_texts_in_small_batches(spark: SparkSession) -> None:
    """Let Spark hand texts to Python workers in batches of about 1 MB.

    By default a batch has 10,000 rows whatever their length, and the executor and
    the worker each hold whole batches. Spark reads the setting when it runs the
    result, so it stays set for the session; a value chosen by the user is kept.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, str(1 << 20))


def _written(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a new folder of the shared work space and read it
    back. Later steps start from the files: lost executors cost no earlier
    step, and Spark knows the table's true size when it plans joins."""
    return _written(df, label)[0]


@contextmanager
def briefly_stored(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """``stored`` for one block of code; the new folder is removed after it."""
    table, path = _written(df, label)
    yield table
    context = df.sparkSession.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)

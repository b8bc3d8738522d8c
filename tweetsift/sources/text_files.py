"""Scan of raw tweet files: any number of JSON-lines files, read in parallel.

Spark's line reader splits on LF, CRLF and CR, accepts a missing final line
break, removes a UTF-8 byte-order mark at the start of a file, and picks a
decompression codec from the file extension (``.gz``, ``.bz2``, ...). Each
plain or bzip2 file is split across tasks; a gzip file is read by one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _as_list(paths: str | Iterable[str]) -> list[str]:
    if isinstance(paths, str):
        return [paths]
    return list(paths)


def read_lines(
    spark: SparkSession, paths: str | Iterable[str], with_path: bool = False
) -> DataFrame:
    """Read raw lines of all ``paths`` into one table with column ``value``.

    Paths are read in full and a path listed twice contributes its lines
    twice. A path that does not exist fails the read; an empty list raises
    ``ValueError``. A file whose name starts with ``_`` or ``.`` is treated as
    hidden and skipped by Spark even when it is named explicitly; that is how
    temporary files left by writers stay out of results.

    With ``with_path`` a ``path`` column holds the file each line came from.
    """
    path_list = _as_list(paths)
    if not path_list:
        raise ValueError("read_lines needs at least one input path")
    df = spark.read.text(path_list)
    if with_path:
        df = df.select("value", F.col("_metadata.file_path").alias("path"))
    return df


def parent_folder(path: F.Column) -> F.Column:
    """Name of the folder that holds a file, from its full path."""
    return F.element_at(F.split(path, "/"), -2)

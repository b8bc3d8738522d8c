"""Readers of the corpus tables, Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def pages(spark: SparkSession, folder: str) -> DataFrame:
    """page_id, url, html."""
    return spark.read.parquet(f"{folder}/pages.parquet")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, quality (0 or 1), toxic (0 or 1)."""
    return spark.read.parquet(f"{folder}/labels.parquet")

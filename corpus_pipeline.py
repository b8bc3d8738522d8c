"""From raw documents to packed training sequences.

Each stage works on what the one before it kept. Results between stages are
written to the shared work space, so a stage that fails is repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetsift.llm import (
    near_duplicates,
    packing,
    private_data,
    repeated_passages,
    site_quality,
    tables,
)
from tweetsift.llm.bpe import Tokenizer
from tweetsift.llm.stages import stored


def _with_new_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs`` after a change of text."""
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed = changed.withColumn("n_chars", F.length("text").cast(kind))
    return changed.select(*docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that their text and site show to be of low quality."""
    labels = site_quality.good_labels(spark, sf_dir)
    judged = site_quality.judge(docs, labels, F.col("source"), F.col("lang"))
    return judged.where("kept").select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts."""
    return _with_new_text(docs, repeated_passages.remove_repeats(docs))


def redact_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _with_new_text(docs, private_data.redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences."""
    return packing.pack(docs, Tokenizer())


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("private_data", redact_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = tables.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs

"""Removal of lines that several documents share, which can be taken back.

A :class:`LineIndex` follows the lines of a corpus as documents come and go:

* Each shard of the index has a cuckoo filter of the lines it has seen. A line
  that its filter does not know is new and needs no further look, which settles
  most lines of a corpus.
* The references table holds which document has which line. Lines that the filter
  knows are counted there exactly, so a filter's errors never reach a result.
* When a document is removed, its references are taken back, and lines that no
  document holds any more leave the filter.

Only the document with the smallest key keeps a line that others have as well.
Once that document is removed, the next one keeps it.

Lines are told apart by 128-bit hashes of what is left without white space at
their ends, in lower case (A-Z). Lines under ``MIN_CHARS`` characters always stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetsift.llm import tables
from tweetsift.llm.cuckoo import CuckooFilter
from tweetsift.llm.stages import stored
from tweetsift.llm.words import hashed_lines, mix, replaced
from tweetsift.sinks.run_folders import folder_names
from tweetsift.sinks.scratch import new_work_dir

MIN_CHARS = 10

# Lines of the first documents that one shard is meant for. Later ones make
# its filter wider.
SHARD_LINES = 250_000

# Lines held by the most documents are joined apart from the rest.
FREQUENT = 1000

LINE = ["line", "line2"]
_AT_ONCE = 1 << 16


def _lines_of(min_chars: int):
    """The different lines of each document: key, line, line2."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lines in hashed_lines(batch.column(1)):
                long = lines.chars >= min_chars
                found = np.rec.fromarrays([lines.text[long].astype(np.uint64), *lines.hashes[:, long]])
                text, *hashes = (np.unique(found)[name] for name in found.dtype.names)
                keys = batch.column(0).take(pa.array(lines.first_text + text.astype(np.int64)))
                columns = [keys, *(pa.array(h.view(np.int64)) for h in map(np.ascontiguousarray, hashes))]
                yield pa.RecordBatch.from_arrays(columns, ["key", *LINE])

    return run


def _thinned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """At most two rows per batch for each line, so that a line of very many
    documents does not fill its shard."""
    for batch in batches:
        lines = batch.column(0).to_numpy()
        order = np.argsort(lines, kind="stable")
        third = np.zeros(len(order), bool)
        third[2:] = lines[order[2:]] == lines[order[:-2]]
        yield batch.take(pa.array(np.sort(order[~third])))


def _pass_filter(lines: pa.Table, state: pa.Table) -> pa.Table:
    """Show a shard's lines to its filter, after the corrections among them.

    Returns the filter, and the lines it knew: ``n`` times, and ``before`` unless
    it learned them in this call.
    """
    shard = (lines if len(lines) else state).column("shard")[0].as_py()
    seen = CuckooFilter(state.column("cells")[0].as_py() if len(state) else None)
    line = lines.column("line").to_numpy().view(np.uint64)
    correction = lines.column("correction").to_numpy()
    seen.add(line[correction > 0])
    seen.remove(line[correction < 0])
    line = line[correction == 0]
    again = np.ones(len(line), bool)
    for at in range(0, len(line), _AT_ONCE):
        part = line[at : at + _AT_ONCE]
        first = np.unique(part, return_index=True)[1]
        first = first[~seen.contains(part[first])]
        seen.add(part[first])
        again[at + first] = False
    found, n = np.unique(line[again], return_counts=True)
    nothing = pa.nulls(1)
    return pa.table(
        {
            "shard": pa.array(np.full(len(found) + 1, shard)),
            "line": pa.chunked_array([pa.array(found.view(np.int64)), nothing.cast(pa.int64())]),
            "n": pa.chunked_array([pa.array(n), nothing.cast(pa.int64())]),
            "before": pa.chunked_array([pa.array(~np.isin(found, line[~again])), nothing.cast(pa.bool_())]),
            "cells": pa.chunked_array([pa.nulls(len(found), pa.binary()), pa.array([seen.to_bytes()], pa.binary())]),
        }
    )


def _meet(rows: DataFrame, lines: DataFrame, on: list[str]) -> DataFrame:
    """Join rows with a table of lines and ``n``, a measure of their frequency.

    The most frequent lines, a fixed number, are sent to where the rows are, so
    that no task gathers all rows of such a line.
    """
    frequent = F.broadcast(stored(lines.orderBy(F.desc("n"), *on).limit(FREQUENT), "frequent-lines"))
    others = rows.join(frequent, on, "left_anti").join(lines, on)
    return rows.join(frequent, on).unionByName(others)


class LineIndex:
    """The lines of a corpus that changes, kept in a folder.

    Every call of :meth:`add` and :meth:`remove` is a step with files of its own.
    A step that stopped half-way is not part of the index and is written anew by
    the next call.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, min_chars: int = MIN_CHARS):
        self._spark = spark
        self._folder = folder or new_work_dir(spark, "line-index")
        self._min_chars = min_chars
        done = [n for n in folder_names(spark, f"{self._folder}/done") if n.startswith("step=")]
        self._steps = sorted(int(n.split("=")[1]) for n in done)

    def _read(self, table: str, steps: list[int]) -> DataFrame:
        return self._spark.read.parquet(*(f"{self._folder}/{table}/step={n}" for n in steps))

    def _write(self, df: DataFrame, table: str, step: int) -> DataFrame:
        path = f"{self._folder}/{table}/step={step}"
        df.write.mode("overwrite").parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def _filtered(self) -> list[int]:
        """The steps that showed lines to the filters."""
        names = folder_names(self._spark, f"{self._folder}/filters")
        return [n for n in self._steps if f"step={n}" in names]

    def _step(self, docs: DataFrame, key: str, text: str, change: int) -> tuple[int, DataFrame]:
        """Write a new step's references: one row per document and line."""
        step = max(self._steps, default=-1) + 1
        docs = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))
        kind = docs.schema["key"].dataType.simpleString()
        lines = docs.mapInArrow(_lines_of(self._min_chars), f"key {kind}, line long, line2 long")
        return step, self._write(lines.withColumn("change", F.lit(change)), "references", step)

    def _finish(self, step: int) -> None:
        self._write(self._spark.range(1), "done", step)
        self._steps.append(step)

    def add(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> None:
        """Take in documents. Their keys must be new to the index. Rows without a
        key are left out, and rows that share a key count as one document."""
        step, references = self._step(docs, key, text, 1)
        lines = references.select("line").mapInArrow(_thinned, "line long").withColumn("correction", F.lit(0))
        earlier = self._filtered()
        if earlier:
            last = self._read("filters", earlier[-1:])
            n_shards = last.first().shards
            lines = lines.union(self._corrections(earlier[-1]))
            state = last.where("cells IS NOT NULL").select("shard", "cells")
        else:
            n_shards = references.count() // SHARD_LINES + 1
            state = self._spark.createDataFrame([], "shard long, cells binary")
        passed = (
            lines.withColumn("shard", F.pmod("line", F.lit(n_shards)))
            .groupBy("shard")
            .cogroup(state.groupBy("shard"))
            .applyInArrow(_pass_filter, "shard long, line long, n long, before boolean, cells binary")
        )
        self._write(passed.withColumn("shards", F.lit(n_shards)), "filters", step)
        self._finish(step)

    def remove(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> None:
        """Take out documents that were added, given with the same texts."""
        self._finish(self._step(docs, key, text, -1)[0])

    def _holders(self, lines: DataFrame, steps: list[int]) -> DataFrame:
        """The documents that had any of some lines (line, n) after some steps."""
        references = self._read("references", steps)
        matched = _meet(references, lines.select("line", "n"), ["line"])
        return matched.groupBy("key", *LINE).agg(F.sum("change").alias("held")).where("held > 0").drop("held")

    def _corrections(self, last: int) -> DataFrame:
        """What the filters must still learn: lines of step ``last`` that they took
        for known although no document had them, and lines that no document has
        any more since then."""
        known = self._read("filters", [last]).where("before")
        earlier, later = ([n for n in self._steps if (n < last) == before and n != last] for before in (True, False))
        new = known.join(self._holders(known, earlier), "line", "left_anti") if earlier else known
        corrections = new.select("line", F.lit(1).alias("correction"))
        if later:
            removed = self._read("references", later).groupBy("line").agg(F.count(F.lit(1)).alias("n"))
            gone = removed.join(self._holders(removed, self._steps), "line", "left_anti")
            corrections = corrections.union(gone.select("line", F.lit(-1)))
        return corrections

    def lines_to_drop(self) -> DataFrame:
        """Per document the lines that another one keeps: key, lines (an array)."""
        known = self._read("filters", self._filtered()).where("cells IS NULL").groupBy("line").agg(F.sum("n").alias("n"))
        holders = stored(self._holders(known, self._steps), "line-holders")
        shared = holders.groupBy(*LINE).agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("keeper")).where("n > 1")
        return (
            _meet(holders, stored(shared, "shared-lines"), LINE)
            .where("key <> keeper")
            .groupBy("key")
            .agg(F.collect_list(F.struct(*LINE)).alias("lines"))
        )


def without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """A text without some of its lines, and how many it had and lost."""
    n_lines, n_dropped, kept = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64), {}
    owner = pc.list_parent_indices(dropped).to_numpy()
    gone = _in_text(owner, *(dropped.flatten().field(n).to_numpy().view(np.uint64) for n in LINE))
    for lines in hashed_lines(texts):
        text = lines.first_text + lines.text
        drop = np.isin(_in_text(text, *lines.hashes), gone)
        n_lines += np.bincount(text, minlength=len(texts))
        n_dropped += np.bincount(text[drop], minlength=len(texts))
        bounds = np.searchsorted(text, np.arange(lines.first_text, text[-1] + 2))
        for i in np.unique(text[drop]).tolist():
            lo, hi = bounds[i - lines.first_text : i - lines.first_text + 2]
            stay = np.flatnonzero(~drop[lo:hi]) + lo
            raw = texts[i].as_py().encode()
            spans = zip((lines.start[stay] - lines.start[lo]).tolist(), (lines.end[stay] - lines.start[lo]).tolist())
            kept[i] = b"\n".join(raw[a:b] for a, b in spans).decode()
    return pa.StructArray.from_arrays(
        [replaced(texts, kept), pa.array(n_lines), pa.array(n_dropped)], ["text", "n_lines", "n_dropped"]
    )


def _in_text(text: np.ndarray, line: np.ndarray, line2: np.ndarray) -> np.ndarray:
    """One number for a line of a text."""
    return mix(mix(line + text.astype(np.uint64)) + line2)


def drop_repeated_lines(docs: DataFrame, index: LineIndex, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Take the lines that another document keeps out of a text column.

    All rows and other columns stay. Lines that stay are as they were. Null texts,
    and documents that the index does not know, do not change.
    """
    return _cut(docs, index, key, text).withColumn(text, F.col("_cut.text")).select(*docs.columns)


def _cut(docs: DataFrame, index: LineIndex, key: str, text: str) -> DataFrame:
    dropped = index.lines_to_drop().select(F.col("key").alias("_key"), F.col("lines").alias("_lines"))
    joined = docs.join(dropped, docs[key] == dropped["_key"], "left")
    cut = F.arrow_udf(without_lines, "struct<text:string,n_lines:long,n_dropped:long>")
    return joined.withColumn("_cut", cut(F.col(text), F.col("_lines")))


def drop_lines_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that an earlier one has: lines before,
    lines dropped, and a digest of the text that stays."""
    docs = tables.documents(spark, folder).select("doc_id", "text")
    index = LineIndex(spark)
    index.add(docs)
    kept = F.coalesce("_cut.text", F.lit(""))
    return _cut(docs, index, "doc_id", "text").select(
        "doc_id", "_cut.n_lines", "_cut.n_dropped", F.sha2(kept, 256).alias("kept_sha256")
    )

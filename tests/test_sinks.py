"""Sources, sinks and the queries that write and read back."""

from __future__ import annotations

import bz2
import gzip
import json
import os

import pytest
from pyspark.errors import AnalysisException
from record_cases import GOOD

from tweetsift.operators import records as ops
from tweetsift.sources.text_files import read_lines


def _data_files(folder):
    return [f for f in os.listdir(folder) if not f.startswith((".", "_"))]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_read_lines_endings_compression_and_listing(spark, tmp_path):
    (tmp_path / "lf.json").write_bytes(b"a\nb\n")
    (tmp_path / "crlf.json").write_bytes(b"c\r\nd")
    (tmp_path / "cr.json").write_bytes(b"e\rf\r")
    (tmp_path / "bom.json").write_bytes("\ufeffg\nh\n".encode("utf-8"))
    with gzip.open(tmp_path / "z.json.gz", "wb") as fh:
        fh.write(b"i\nj\n")
    with bz2.open(tmp_path / "z.json.bz2", "wb") as fh:
        fh.write(b"k\n")
    (tmp_path / "empty.json").write_bytes(b"")
    (tmp_path / "_tmp-skip.json").write_bytes(b"never\n")
    names = ["lf.json", "crlf.json", "cr.json", "bom.json", "z.json.gz", "z.json.bz2", "empty.json", "_tmp-skip.json"]
    paths = [str(tmp_path / n) for n in names] + [str(tmp_path / "lf.json")]
    got = sorted(r["value"] for r in read_lines(spark, paths).collect())
    assert got == sorted(["a", "b", "c", "d", "e", "f", "g", "h", "i", "j", "k", "a", "b"])


def test_read_lines_rejects_empty_list_and_missing_path(spark, tmp_path):
    with pytest.raises(ValueError):
        read_lines(spark, [])
    with pytest.raises(AnalysisException):
        read_lines(spark, [str(tmp_path / "absent.json")]).collect()


def test_read_lines_reports_file_path(spark, tmp_path):
    folder = tmp_path / "7000000001"
    folder.mkdir()
    (folder / "x.json").write_bytes(b"a\n")
    row = read_lines(spark, [str(folder / "x.json")], with_path=True).collect()[0]
    assert row["path"].endswith("/7000000001/x.json")


def _tweets(spark, lines):
    return ops.parse_tweets(spark.createDataFrame([(v,) for v in lines], "value string"))


def test_daily_batch_of_only_temporary_files_adds_nothing(spark, tmp_path):
    import datetime as dt

    from tweetsift.plans import jobs

    hidden = tmp_path / "in" / "_tmp-a.json"
    hidden.parent.mkdir()
    hidden.write_text(GOOD + "\n", encoding="utf-8")
    visible = tmp_path / "in" / "b.json"
    visible.write_text(GOOD + "\n" + GOOD + "\n", encoding="utf-8")
    out = str(tmp_path / "daily")
    day1, day2 = dt.date(2024, 5, 1), dt.date(2024, 5, 2)
    jobs.append_day(spark, day1, [str(hidden)], "es", out)
    jobs.append_day(spark, day2, [str(visible)], "es", out)
    jobs.append_day(spark, day2, [str(visible)], "es", out)
    assert jobs.read_daily_output(spark, out).count() == 2


def test_run_request_rejects_bad_arguments_before_reading(spark, tmp_path):
    from tweetsift.plans import jobs

    files = spark.createDataFrame([(1, str(tmp_path / "missing.json"))], "file_id long, path string")
    base = {"language": "es", "input_file_ids": [1], "output_path": str(tmp_path / "o"), "bucket": "file://" + str(tmp_path / "b"), "prefix": "p", "save_mode": None}
    for change in ({"input_file_ids": []}, {"language": None}, {"bucket": ""}, {"bucket": None}, {"save_mode": "merge"}, {"input_file_ids": [2]}):
        with pytest.raises(ValueError):
            jobs.run_request(spark, {**base, **change}, files)
    assert not os.path.exists(tmp_path / "o")

"""The language filter job: what it publishes, and what a repeat changes."""

from __future__ import annotations

import os

import pytest

from tweetsift.plans import jobs
from tweetsift.sinks import scratch


def test_output_without_a_name_is_rejected():
    with pytest.raises(ValueError):
        jobs.check_arguments("es", ["f"], "s3a://bucket/x/", "bucket", "overwrite")


def test_work_folders_are_full_uris(spark, tmp_path):
    assert scratch.qualified(spark, "hdfs://name/work/") == "hdfs://name/work"
    assert scratch.qualified(spark, "s3a://bucket/work") == "s3a://bucket/work"
    assert scratch.qualified(spark, str(tmp_path)) == f"file://{tmp_path}"
    assert scratch.qualified(spark, f"file:{tmp_path}") == f"file://{tmp_path}"
    assert scratch.new_work_dir(spark, "x").startswith("file:///")
    assert os.path.basename(scratch.new_work_dir(spark, "x")).startswith("x-")

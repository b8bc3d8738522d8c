"""Shared helpers of the tests: table folders and the brute-force lines."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from brute_force import classify_table

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


_BRUTE: dict[str, tuple[list[dict], int]] = {}


def brute_force_lines(name: str) -> tuple[list[dict], int]:
    """Every tweet_lines row of a table folder, classified in Python."""
    if name not in _BRUTE:
        table = pq.read_table(os.path.join(data_dir(name), "tweet_lines.parquet"))
        rows = zip(*(table.column(c).to_pylist() for c in ("file_id", "line_no", "value")))
        _BRUTE[name] = classify_table(rows)
    return _BRUTE[name]

"""Reports compared with the same figures computed in pandas from the
brute-force classification of every line."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from helpers import brute_force_lines, data_dir

from tweetsift.plans import records

NAMES = ["odd", "sf0.01"]


def _lines(name) -> pd.DataFrame:
    rows, skipped = brute_force_lines(name)
    assert skipped == 0
    longs = ["file_id", "line_no", "tweetId", "userId", "timestampMs"]
    data = {c: [r[c] for r in rows] for c in rows[0]}
    df = pd.DataFrame({c: v for c, v in data.items() if c not in longs})
    for c in longs:
        df[c] = pd.array(data[c], dtype="Int64")
    return df


def _valid(name) -> pd.DataFrame:
    df = _lines(name)
    return df[df["reason"].isna()]


def _rows(df, columns):
    def norm(v):
        return None if v is None or (not isinstance(v, str) and pd.isna(v)) else v

    return sorted((tuple(norm(r[c]) for c in columns) for r in df.to_dict("records")), key=repr)


def _spark_rows(df, columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


@pytest.mark.parametrize("name", NAMES)
def test_reject_reason_counts(spark, name):
    lines = _lines(name)
    want = lines.groupby(lines["reason"].fillna("\x00"), dropna=False).size().reset_index(name="n_lines")
    want["reason"] = want["reason"].replace("\x00", None)
    got = records.reject_reason_counts(spark, data_dir(name))
    assert _spark_rows(got, ["reason", "n_lines"]) == _rows(want, ["reason", "n_lines"])

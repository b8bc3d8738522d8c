from __future__ import annotations

import json
import random

import pyarrow.parquet as pq
import pytest
from brute_force import _DECODER, _member, classify_line, to_long
from helpers import data_dir

from tweetsift.plans import upkeep
from tweetsift.schema import TWEET_COLUMNS


def notice(value):
    """The id that a deletion notice names."""
    try:
        records = _DECODER.raw_decode("[" + value.removeprefix("\ufeff") + "]")[0]
        return to_long(_member(_member(_member(records[0], "delete"), "status"), "id")) if len(records) == 1 else None
    except (ValueError, TypeError, AttributeError):
        return None


def brute_force(rows, arrived):
    """Clean tweets of (file_id, line_no, value) rows."""
    withdrawn = {notice(v) for _, _, v in rows}
    first = {}
    for row in sorted(rows, key=lambda r: (r[0] not in arrived, str(arrived.get(r[0])), r[0], r[1])):
        reason, tweet = classify_line(row[2])
        if reason is None and tweet["tweetId"] not in withdrawn:
            first.setdefault(tweet["tweetId"], tuple(tweet[c] for c in TWEET_COLUMNS))
    return sorted(first.values(), key=repr)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_archive(spark, name):
    read = lambda table, *columns: zip(*(c.to_pylist() for c in pq.read_table(f"{data_dir(name)}/{table}.parquet", columns=list(columns)).columns))
    expected = brute_force(list(read("tweet_lines", "file_id", "line_no", "value")), dict(read("input_files", "file_id", "arrived_at")))
    assert rows_of(upkeep.tweet_table_upkeep_job(spark, data_dir(name))) == expected


def made_up_lines():
    """Tweets that repeat, with notices before, with and after them."""
    tweet = lambda i, text: json.dumps({"id": i, "text": text, "user": {}, "lang": "en", "timestamp_ms": 1})
    delete = lambda i: json.dumps({"delete": {"status": {"id": i}}})
    far = 2**62
    values = [tweet(i, f"{i} {n}") for n in range(3) for i in (1, 2, 3, -5, far, far + 1)]
    odd = [delete(2), "\ufeff" + delete(str(far)), delete(99), delete(None), delete("3 "), delete(3) + " x", delete(1) * 2]
    odd += ['{"d\\u0065lete": {"status": {"id": -5e0}}}', json.dumps({"delete": [1]}), json.dumps({"x": {"delete": {"status": {"id": 1}}}})]
    return [(n % 5, n, v) for n, v in enumerate(values + odd)]


def test_any_cut_and_order_of_arrivals(spark, tmp_path):
    rows = made_up_lines()
    arrived = {i: f"2024-05-0{9 - i} 00:00:00" for i in range(4)}
    lines = spark.createDataFrame([(*r, arrived.get(r[0])) for r in rows], "file_id long, line_no long, value string, arrived_at string")
    entries = upkeep.entries(lines.withColumn("arrived_at", lines.arrived_at.cast("timestamp")).withColumn("part", lines.line_no))
    expected = brute_force(rows, arrived)
    assert {r[0] for r in expected} == {1, 3, 2**62 + 1}
    rng = random.Random(2)
    for attempt in range(2):
        table = upkeep.TweetTable(spark, str(tmp_path / str(attempt)))
        parts = [rng.sample(range(len(rows)), len(rows) // 2), range(len(rows)), [3, 4], []]
        for part in parts:
            table.merge(entries.where(entries.part.isin(list(part))).drop("part"))
        assert rows_of(table.tweets()) == expected


def test_stopped_merge_changes_nothing(spark, tmp_path, monkeypatch):
    rows = made_up_lines()
    lines = spark.createDataFrame([(*r, None) for r in rows], "file_id long, line_no long, value string, arrived_at timestamp")
    table = upkeep.TweetTable(spark, str(tmp_path))
    table.merge(upkeep.entries(lines.where("line_no < 3")))
    before, write = rows_of(table.tweets()), table._write

    def stop(df, name, *by):
        if name.startswith("current"):
            raise KeyboardInterrupt
        write(df, name, *by)

    monkeypatch.setattr(table, "_write", stop)
    with pytest.raises(KeyboardInterrupt):
        table.merge(upkeep.entries(lines))
    monkeypatch.undo()
    assert rows_of(table.tweets()) == before
    table.merge(upkeep.entries(lines))
    assert rows_of(table.tweets()) == brute_force(rows, {})


def test_merges_write_their_arrivals_and_now_and_then_a_whole_slice(spark, tmp_path):
    tweet = lambda i: json.dumps({"id": i, "text": "made up", "user": {}, "lang": "en", "timestamp_ms": 1})
    rows = [(n, n, tweet(n)) for n in range(1, 60)]
    lines = spark.createDataFrame([(*r, None) for r in rows], "file_id long, line_no long, value string, arrived_at timestamp")
    table = upkeep.TweetTable(spark, str(tmp_path))
    table.merge(upkeep.entries(lines.where("line_no < 50")))
    for n in range(50, 60):
        table.merge(upkeep.entries(lines.where(f"line_no = {n}")))
        assert all(len(parts) < upkeep.MAX_PARTS for parts in table._parts().values())
    written = [spark.read.parquet(str(folder)).count() for folder in (tmp_path / "slices").iterdir()]
    assert sum(written) < 3 * len(rows)
    assert rows_of(table.tweets()) == brute_force(rows, {})

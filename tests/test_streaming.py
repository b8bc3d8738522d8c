"""Streaming jobs over files that land in a watched folder, with restarts.

Files are written by the test in small groups; after each group the job is
started from its checkpoint, runs until the landed files are done and stops,
so every group after the first exercises a restart.
"""

from __future__ import annotations

import datetime as dt
import os
import time
from functools import partial

import pytest
from pyspark.sql import functions as F
from record_cases import CASES, GOOD

from tweetsift.operators import records as ops
from tweetsift.streaming import file_streams as fs


def _hour_line(tweet_id: int, lang: str, ts_ms: int) -> str:
    return (
        '{"id":%d,"text":"t","user":{"id":%d,"name":"u"},"lang":"%s","timestamp_ms":"%d"}'
        % (tweet_id, tweet_id % 5, lang, ts_ms)
    )


def _files(tmp_path):
    """Made-up tweet files: good and bad lines, a late file and late tweets."""
    base = 1714521600000  # 2024-05-01T00:00:00Z
    hour = 3_600_000
    mixed = [c[0] for c in CASES]
    files = [
        ("7000000001", "a.json", mixed),
        ("7000000002", "b.json", [_hour_line(i, "es" if i % 2 else "en", base + i * 60_000) for i in range(40)]),
        ("7000000003", "c.json", [_hour_line(100 + i, "es", base + 5 * hour + i) for i in range(10)]),
        # a file landing days after its hour, holding tweets three days older still
        ("7000000004", "late.json", [_hour_line(200 + i, "fr", base - 3 * 24 * hour + i) for i in range(7)]),
        ("7000000005", "_tmp-skip.json", [GOOD] * 3),
    ]
    staged = tmp_path / "staged"
    out = []
    for folder, name, lines in files:
        (staged / folder).mkdir(parents=True)
        path = staged / folder / name
        path.write_text("\n".join(lines) + "\n", encoding="utf-8")
        out.append((folder, name, path, lines))
    return out


def _land_and_run(tmp_path, start):
    watch, output, checkpoint = (str(tmp_path / d) for d in ("watch", "out", "ckpt"))
    os.makedirs(watch)
    files = _files(tmp_path)
    mtime = time.time() - 1000
    for group in (files[:2], files[2:4], files[4:]):
        for folder, name, path, _ in group:
            os.makedirs(os.path.join(watch, folder), exist_ok=True)
            dest = os.path.join(watch, folder, name)
            with open(path, "rb") as src, open(dest, "wb") as dst:
                dst.write(src.read())
            mtime += 10
            os.utime(dest, (mtime, mtime))
        query = start(watch, output, checkpoint)
        query.awaitTermination()
        assert query.exception() is None
    # One more start with nothing new: a restart must add nothing.
    query = start(watch, output, checkpoint)
    query.awaitTermination()
    readable = [lines for folder, name, _, lines in files if not name.startswith("_")]
    return output, [line for lines in readable for line in lines]


def _expected_tweets(spark, lines, language=None):
    tweets = ops.parse_tweets(spark.createDataFrame([(v,) for v in lines], "value string"))
    if language is not None:
        tweets = ops.filter_language(tweets, language)
    return tweets


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_tweet_stream_exactly_once(spark, tmp_path):
    out, lines = _land_and_run(
        tmp_path, lambda w, o, c: fs.start_tweet_stream(spark, w, o, c, max_files_per_trigger=1)
    )
    assert _rows(fs.read_stream_tweets(spark, out)) == _rows(_expected_tweets(spark, lines))


def test_language_filter_stream(spark, tmp_path):
    out, lines = _land_and_run(
        tmp_path, lambda w, o, c: fs.start_tweet_stream(spark, w, o, c, language="es", max_files_per_trigger=1)
    )
    assert _rows(fs.read_stream_tweets(spark, out)) == _rows(_expected_tweets(spark, lines, "es"))


def test_language_count_stream(spark, tmp_path):
    out, lines = _land_and_run(
        tmp_path, lambda w, o, c: fs.start_language_count_stream(spark, w, o, c, max_files_per_trigger=1)
    )
    want = _expected_tweets(spark, lines).groupBy("language").agg(F.count(F.lit(1)).alias("n_tweets"))
    assert _rows(fs.read_latest_counts(spark, out, fs.LANGUAGE_COUNTS)) == _rows(want)


def test_window_count_stream_keeps_late_rows(spark, tmp_path):
    out, lines = _land_and_run(
        tmp_path, lambda w, o, c: fs.start_window_count_stream(spark, w, o, c, max_files_per_trigger=1)
    )
    got = fs.read_latest_counts(spark, out, fs.WINDOW_COUNTS)
    tweets = _expected_tweets(spark, lines).collect()
    want = {}
    for t in tweets:
        start = dt.datetime.fromtimestamp(t["timestampMs"] // 3_600_000 * 3600, dt.timezone.utc).replace(tzinfo=None)
        want[(start, t["language"])] = want.get((start, t["language"]), 0) + 1
    rows = {(r["window_start"], r["language"]): r["n_tweets"] for r in got.collect()}
    assert rows == want
    for r in got.collect():
        assert r["window_end"] - r["window_start"] == dt.timedelta(hours=1)


def _land_all(tmp_path, watch):
    files = _files(tmp_path)
    mtime = time.time() - 1000
    for folder, name, path, _ in files:
        os.makedirs(os.path.join(watch, folder), exist_ok=True)
        dest = os.path.join(watch, folder, name)
        with open(path, "rb") as src, open(dest, "wb") as dst:
            dst.write(src.read())
        mtime += 10
        os.utime(dest, (mtime, mtime))
    return [line for _, name, _, ls in files if not name.startswith("_") for line in ls]


def _stop_after_first_batch(query):
    deadline = time.time() + 60
    while time.time() < deadline and not query.recentProgress:
        time.sleep(0.05)
    query.stop()


def test_count_stream_stopped_midway_stays_exact(spark, tmp_path):
    watch, output, checkpoint = (str(tmp_path / d) for d in ("watch", "out", "ckpt"))
    lines = _land_all(tmp_path, watch)
    _stop_after_first_batch(
        fs.start_language_count_stream(
            spark, watch, output, checkpoint, max_files_per_trigger=1, trigger={"processingTime": "0 seconds"}
        )
    )
    fs.start_language_count_stream(spark, watch, output, checkpoint, max_files_per_trigger=1).awaitTermination()
    want = _expected_tweets(spark, lines).groupBy("language").agg(F.count(F.lit(1)).alias("n_tweets"))
    assert _rows(fs.read_latest_counts(spark, output, fs.LANGUAGE_COUNTS)) == _rows(want)


def test_stream_stopped_midway_resumes_exactly_once(spark, tmp_path):
    watch, output, checkpoint = (str(tmp_path / d) for d in ("watch", "out", "ckpt"))
    lines = _land_all(tmp_path, watch)
    _stop_after_first_batch(
        fs.start_tweet_stream(
            spark, watch, output, checkpoint, max_files_per_trigger=1, trigger={"processingTime": "0 seconds"}
        )
    )
    fs.start_tweet_stream(spark, watch, output, checkpoint, max_files_per_trigger=1).awaitTermination()
    assert _rows(fs.read_stream_tweets(spark, output)) == _rows(_expected_tweets(spark, lines))


def test_every_possible_time_counts_and_impossible_ones_do_no_harm(spark, tmp_path):
    times = [9_000_000_000_001, 1_714_521_600_000_000, -(2**63), 2**63 - 1, -62_135_596_800_001]
    watch = tmp_path / "watch"
    watch.mkdir()
    (watch / "a.json").write_text("\n".join(_hour_line(i, "es", t) for i, t in enumerate(times)))
    out = str(tmp_path / "out")
    fs.start_window_count_stream(spark, str(watch), out, str(tmp_path / "ckpt")).awaitTermination()
    counts = fs.read_latest_counts(spark, out, fs.WINDOW_COUNTS)
    got = {(r.s, r.n_tweets) for r in counts.select(F.unix_micros("window_start").alias("s"), "n_tweets").collect()}
    hour = 3_600_000
    assert got == {(t // hour * hour * 1000, 1) for t in (times[0], times[1], times[4])}


def test_micro_batches_follow_the_size_of_files_and_not_their_number(spark, tmp_path, monkeypatch):
    watch = tmp_path / "watch"
    watch.mkdir()
    line = _hour_line(1, "es", 1714521600000)
    for i in range(6):
        (watch / f"{i}.json").write_text(line)

    def batches(limit):
        monkeypatch.setattr(fs, "MAX_BATCH_BYTES", limit)
        out = tmp_path / f"out-{limit}"
        fs.start_language_count_stream(spark, str(watch), str(out), str(tmp_path / f"ckpt-{limit}")).awaitTermination()
        assert [tuple(r) for r in fs.read_latest_counts(spark, str(out), fs.LANGUAGE_COUNTS).collect()] == [("es", 6)]
        return len(list(out.glob("batch_id=*")))

    assert (batches(2 * len(line)), batches(1 << 30)) == (3, 1)


@pytest.mark.parametrize(
    "start",
    [
        fs.start_window_count_stream,
        fs.start_reply_time_stream,
        fs.start_language_count_stream,
        fs.start_quarantine_stream,
        fs.start_tweet_stream,
        partial(fs.start_tweet_stream, language="es"),
    ],
)
def test_subfolders_share_listing_tasks(spark, tmp_path, start):
    watch = tmp_path / "watch"
    for i in range(60):
        (watch / str(i)).mkdir(parents=True)
        (watch / str(i) / "a.json").write_text(_hour_line(i, "es", 1714521600000))
    context = spark.sparkContext
    context.setJobGroup("loading", "the first listing of the watched folder")
    query = start(spark, str(watch), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    context.setLocalProperty("spark.jobGroup.id", None)
    query.awaitTermination()
    status = context.statusTracker()
    jobs = [j for group in ("loading", query.runId) for j in status.getJobIdsForGroup(group)]
    tasks = [status.getStageInfo(s).numTasks for j in jobs for s in status.getJobInfo(j).stageIds]
    assert len(jobs) > 2 and max(tasks) < 60


def test_files_much_older_than_the_newest_are_read(spark, tmp_path):
    watch, out, ckpt = (str(tmp_path / d) for d in ("watch", "out", "ckpt"))
    os.makedirs(watch)
    assert fs.read_latest_counts(spark, out, fs.LANGUAGE_COUNTS).count() == 0
    for name, days in (("new.json", 0), ("old.json", 9), ("older.json", 400)):
        path = os.path.join(watch, name)
        with open(path, "w") as file:
            file.write(_hour_line(days, "es", 1714521600000))
        os.utime(path, (time.time() - days * 86_400,) * 2)
        fs.start_language_count_stream(spark, watch, out, ckpt).awaitTermination()
    assert [tuple(r) for r in fs.read_latest_counts(spark, out, fs.LANGUAGE_COUNTS).collect()] == [("es", 3)]


def test_folding_counts_changes_nothing_a_reader_sees(spark, tmp_path):
    watch, out, ckpt = (str(tmp_path / d) for d in ("watch", "out", "ckpt"))
    os.makedirs(watch)
    read = lambda: _rows(fs.read_latest_counts(spark, out, fs.LANGUAGE_COUNTS))
    assert fs.compact_counts(spark, out, fs.LANGUAGE_COUNTS) is None and read() == []
    for i, tags in enumerate((["es", "en"], ["es"], ["fr", "es"])):
        with open(os.path.join(watch, f"{i}.json"), "w") as file:
            file.write("\n".join(_hour_line(10 * i + k, t, 1714521600000) for k, t in enumerate(tags)))
        fs.start_language_count_stream(spark, watch, out, ckpt).awaitTermination()
        before = read()
        assert fs.compact_counts(spark, out, fs.LANGUAGE_COUNTS) == i
        assert read() == before
        assert fs.compact_counts(spark, out, fs.LANGUAGE_COUNTS) is None and read() == before
        # A snapshot that was stopped half-way does not count.
        os.makedirs(os.path.join(out, fs.SNAPSHOTS, f"batch_id={i + 1}"), exist_ok=True)
        assert read() == before
    assert before == [("en", 1), ("es", 3), ("fr", 1)]


def test_reply_times_in_any_landing_order(spark, tmp_path):
    """Made-up replies that land before, with and after the tweets they answer.
    Files land one at a time, and the stream starts again after each."""
    def line(tweet, ms, answers=None):
        reply = "null" if answers is None else answers
        return _hour_line(tweet, "en", ms).replace('"text"', f'"in_reply_to_status_id":{reply},"text"')

    files = [
        [line(2, 20, 1), line(3, 30, '"1"'), line(9, 90, 8), line(5, 50, 5)],
        [line(1, 10), line(4, 40, 3), "not json"],
        [line(2, 20, 1), line(1, 10), line(1, 11), line(6, 60, 404)],
    ]
    expected = {(2, 1, 20, 10), (3, 1, 30, 10), (5, 5, 50, 50), (4, 3, 40, 30), (2, 1, 20, 11), (3, 1, 30, 11)}
    for order in ([0, 1, 2], [2, 1, 0]):
        watch, out, checkpoint = (str(tmp_path / f"{order[0]}" / d) for d in ("watch", "out", "checkpoint"))
        for n, i in enumerate(order):
            os.makedirs(os.path.join(watch, str(i)))
            with open(os.path.join(watch, str(i), "a.json"), "w") as file:
                file.write("\n".join(files[i]))
            fs.start_reply_time_stream(spark, watch, out, checkpoint).awaitTermination()
        rows = [tuple(r) for r in fs.read_reply_times(spark, out).collect()]
        assert len(rows) == len(expected) and set(rows) == expected

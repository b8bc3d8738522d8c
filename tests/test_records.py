from __future__ import annotations

import pytest
from helpers import brute_force_lines, data_dir
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from record_cases import BASE, CASES, GOOD

from tweetsift.operators import records as ops
from tweetsift.plans import records as plans
from tweetsift.schema import REASONS, TWEET_COLUMNS

FIELDS = TWEET_COLUMNS


def _lines_df(spark, lines):
    return spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")


def test_hand_written_cases(spark):
    rows = {r["i"]: r for r in ops.classify(_lines_df(spark, [c[0] for c in CASES])).collect()}
    for i, (line, expected) in enumerate(CASES):
        got = rows[i]
        if isinstance(expected, str):
            assert got["reason"] == expected, (line, got)
        else:
            want = {**BASE, **expected}
            assert got["reason"] is None, (line, got["reason"])
            assert {k: got[k] for k in FIELDS} == want, line


def test_parse_keeps_only_valid_lines(spark):
    lines = [c[0] for c in CASES]
    kept = ops.parse_tweets(_lines_df(spark, lines)).collect()
    assert len(kept) == sum(1 for _, e in CASES if not isinstance(e, str))
    assert [c for c in ops.parse_tweets(_lines_df(spark, lines)).columns] == FIELDS


def test_brute_force_agrees_on_hand_written_cases():
    from brute_force import Unsupported, classify_line

    for line, expected in CASES:
        try:
            reason, fields = classify_line(line)
        except Unsupported:
            continue
        if isinstance(expected, str):
            assert reason == expected, line
        else:
            assert reason is None and fields == {**BASE, **expected}, line


def _key(row: dict) -> tuple:
    return tuple((row[c] if row[c] is not None else "\x00NULL") for c in ["file_id", "line_no", "reason", *FIELDS])


@pytest.mark.parametrize("name", ["odd", "sf0.001", "sf0.01", "sf0.1"])
def test_classify_matches_brute_force(spark, name):
    expected, skipped = brute_force_lines(name)
    assert skipped <= len(expected) // 1000
    got = [r.asDict() for r in plans.classified_lines(spark, data_dir(name)).collect()]
    modelled = {(e["file_id"], e["line_no"]) for e in expected}
    got = [g for g in got if (g["file_id"], g["line_no"]) in modelled]
    assert sorted(map(_key, got)) == sorted(map(_key, expected))


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_every_reason_is_known_and_rows_add_up(spark, name):
    classified = plans.classified_lines(spark, data_dir(name))
    counts = {r["reason"]: r["n"] for r in classified.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(counts) <= {None, *REASONS}
    total = spark.read.parquet(f"{data_dir(name)}/tweet_lines.parquet").count()
    assert sum(counts.values()) == total
    assert plans.parse_tweets(spark, data_dir(name)).count() == counts.get(None, 0)


def test_plan_decodes_each_line_once_without_shuffle_or_python(spark, tmp_path):
    path = tmp_path / "lines.json"
    path.write_text("\n".join(c[0] for c in CASES[:20]) + "\n", encoding="utf-8")
    df = ops.filter_language(ops.parse_tweets(spark.read.text(str(path))), "es")
    plan = df._jdf.queryExecution().executedPlan().toString()
    decode_schema = "StructField(text,VariantType"
    assert plan.count(decode_schema) == 1
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "ArrowEval" not in plan
    assert df.count() > 0


# Lines made up for the property tests: a valid line, its truncations and
# random edits, and random text.
_line = st.one_of(
    st.just(GOOD),
    st.integers(min_value=0, max_value=len(GOOD)).map(lambda n: GOOD[:n]),
    st.tuples(st.integers(0, len(GOOD) - 1), st.text(max_size=3)).map(lambda t: GOOD[: t[0]] + t[1] + GOOD[t[0] + 1 :]),
    st.text(max_size=40),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(_line, min_size=1, max_size=200))
def test_kept_plus_dropped_equals_input(spark, lines):
    classified = ops.classify(_lines_df(spark, lines))
    rows = classified.collect()
    assert len(rows) == len(lines)
    assert all(r["reason"] in (None, *REASONS) for r in rows)
    kept = sum(1 for r in rows if r["reason"] is None)
    assert ops.parse_tweets(_lines_df(spark, lines)).count() == kept


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(_line, min_size=0, max_size=60), st.lists(_line, min_size=0, max_size=60))
def test_filter_distributes_over_union(spark, a, b):
    da, db = _lines_df(spark, a), _lines_df(spark, b)
    left = ops.filter_language(ops.union_inputs(ops.parse_tweets(da), ops.parse_tweets(db)), "es")
    right = ops.union_inputs(
        ops.filter_language(ops.parse_tweets(da), "es"), ops.filter_language(ops.parse_tweets(db), "es")
    )
    assert sorted(left.collect(), key=repr) == sorted(right.collect(), key=repr)


def test_key_presence(spark):
    lines = [GOOD, '{"id":null}', '{"delete":{}}', "", "[1]", GOOD + " junk"]
    rows = ops.key_presence(_lines_df(spark, lines), keep=["i"]).orderBy("i").collect()
    assert [r["i"] for r in rows] == [0, 1, 2]
    assert [r["has_id"] for r in rows] == [True, True, False]
    assert rows[0]["has_timestamp_ms"] and not rows[1]["has_text"]


def test_encode_json_round_trips(spark):
    import json

    lines = [c[0] for c in CASES if not isinstance(c[1], str)]
    tweets = ops.parse_tweets(_lines_df(spark, lines), keep=["i"])
    encoded = {r["i"]: r["json"] for r in ops.to_json_lines(tweets).collect()}
    for r in tweets.collect():
        text = encoded[r["i"]]
        assert "\n" not in text and "\r" not in text
        obj = json.loads(text)
        want = {k: r[k] for k in FIELDS if r[k] is not None}
        assert list(obj) == list(want)
        assert obj == want


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_decode_json_matches_brute_force(spark, name):
    import pyarrow.parquet as pq
    from brute_force import key_flags

    table = pq.read_table(f"{data_dir(name)}/tweet_lines.parquet")
    want = []
    for file_id, line_no, value in zip(*(table.column(c).to_pylist() for c in ("file_id", "line_no", "value"))):
        flags = key_flags(value)
        if flags is not None:
            want.append((file_id, line_no, *flags.values()))
    got = [tuple(r) for r in plans.decode_json(spark, data_dir(name)).collect()]
    assert sorted(got) == sorted(want)


def test_lines_with_deep_repeated_keys_are_dropped(spark):
    from record_cases import DROPPED

    rows = ops.classify(_lines_df(spark, DROPPED)).collect()
    assert all(r["reason"] is not None for r in rows)


def test_rare_lines(spark):
    digits = "12345678901234567890123456789012345678901"
    lines = [
        GOOD.replace('"id":7', '"id":7,"id":8'),
        GOOD.replace('"ana"', digits),
        GOOD.replace('"ana"', "-" + digits),
    ]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    flags = ops.key_presence(df).collect()
    assert len(flags) == 3 and all(all(r) for r in flags)
    assert [r.userName for r in ops.parse_tweets(df).collect()] == [digits, "-" + digits]

"""Physical plan shapes that matter at scale."""

from __future__ import annotations

import pytest
from helpers import data_dir

from tweetsift.operators import joins
from tweetsift.plans import records

TABLE_QUERIES = [
    records.decode_json,
    records.project_fields,
    records.flatten_user,
    records.validate_records,
    records.parse_tweets,
    records.filter_language,
    records.encode_json,
    records.reject_reason_counts,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", TABLE_QUERIES, ids=lambda q: q.__name__)
def test_no_python_and_one_decode(spark, query):
    plan = _plan(query(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "ArrowEval" not in plan and "FlatMapGroupsInPandas" not in plan
    assert plan.count("StructField(text,VariantType") <= 1


def test_join_checked_falls_back_to_a_shuffle_join_beyond_the_bound(spark):
    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(100).withColumnRenamed("id", "k")
    hinted = joins.join_checked(big, small, ["k"], max_rows=100)
    unhinted = joins.join_checked(big, small, ["k"], max_rows=99)

    def has_hint(df):
        return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()

    assert has_hint(hinted) and not has_hint(unhinted)
    assert hinted.count() == unhinted.count() == 100


def test_only_small_scans_are_spread(spark):
    from tweetsift.sources.tables import SPREAD_MAX_INPUT_PARTITIONS, spread_small_input

    target = spark.sparkContext.defaultParallelism
    one = spark.range(100).coalesce(1)
    spread = spread_small_input(one, ["id"])
    assert spread.rdd.getNumPartitions() == target
    many = spark.range(100).repartition(max(target, SPREAD_MAX_INPUT_PARTITIONS + 1))
    assert spread_small_input(many, ["id"]) is many
    assert sorted(r["id"] for r in spread.collect()) == list(range(100))

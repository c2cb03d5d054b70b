"""Tests that range-partitioned timeline operations match a sequential scan of each key."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from quarterbook.cli import find_jobs
from quarterbook.operators import timelines
from quarterbook.operators.joins import join_as_of
from quarterbook.operators.timelines import (
    LastValue,
    RunningSum,
    look_back_in_ranges,
    look_back_whole,
)
from quarterbook.plans.sql import REGISTRY_HISTORY_SQL, REPLAY_REGISTRY_LOADS_SQL
from quarterbook.reports.sql import CLAIMS_BY_STATE_AS_OF_SQL
from tests.helpers import assert_same_rows, query_duckdb

pytestmark = pytest.mark.usefixtures("large_table_plans")

STEPS_SCHEMA = "key string, time int, value int"


def largest_task_share(df) -> float:
    partition_counts = Counter(
        df.select(spark_partition_id(), "*").toArrow().column(0).to_pylist()
    )
    return max(partition_counts.values()) / partition_counts.total()


@pytest.mark.parametrize("look_back", [look_back_whole, look_back_in_ranges])
def test_look_back_matches_sequential_scan(spark, look_back):
    rng = random.Random(0)
    keys = rng.choices(["hot", None, "a", "z"], [12, 6, 1, 1], k=3_000)
    # Include a run of null values that spans several range partitions.
    rows = [
        (
            key,
            time,
            None if 200 < time < 2_800 or time < 20 else rng.choice([None, -3, 0, 5]),
        )
        for time, key in enumerate(keys)
    ]
    expected, values_by_key = [], {}
    for key, time, value in rows:
        prior_values = values_by_key.setdefault(key, [])
        expected_aggregates = (
            (prior_values[-1], sum(prior_values)) if prior_values else (None, None)
        )
        expected.append((key, time, value, *expected_aggregates))
        prior_values += [] if value is None else [value]
    aggregations = {
        "latest": LastValue(col("value")),
        "total": RunningSum(col("value")),
    }
    df = spark.createDataFrame(rng.sample(rows, len(rows)), STEPS_SCHEMA)
    assert Counter(look_back(df, "key", ["time"], **aggregations).collect()) == Counter(
        expected
    )
    assert (
        look_back(
            spark.createDataFrame([], STEPS_SCHEMA), "key", ["time"], **aggregations
        ).collect()
        == []
    )


def test_uses_range_partitioning_only_when_a_timeline_exceeds_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(timelines, "SHORT_TIMELINE", 10)
    df = spark.range(100).selectExpr("id % 10 AS short", "id % 9 AS long")
    assert timelines.choose_look_back_strategy(df, "short") is look_back_whole
    assert (
        timelines.choose_look_back_strategy(df, "short", "long") is look_back_in_ranges
    )


def test_as_of_join_spreads_skewed_key_and_timestamp_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(timelines, "SHORT_TIMELINE", 1_000)
    events_df = spark.range(20_000).selectExpr(
        "'hot' AS key", "if(id % 2 = 0, 25, id) AS time", "id"
    )
    versions_df = spark.range(0, 20_000, 10).selectExpr(
        "'hot' AS key", "id AS time", "id AS value"
    )
    joined_df = join_as_of(events_df, versions_df, "key", "time", "value")
    assert (
        joined_df.filter("value = time - time % 10").count()
        == joined_df.count()
        == 20_000
    )
    assert largest_task_share(joined_df) < 0.3


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        ("registry_history", REGISTRY_HISTORY_SQL),
        ("claims_by_state_as_of", CLAIMS_BY_STATE_AS_OF_SQL),
        ("replay_registry_loads", REPLAY_REGISTRY_LOADS_SQL),
    ],
    ids=["history", "as_of", "replay"],
)
def test_job_matches_reference_sql_with_range_partitioning(
    spark, awkward_dir, monkeypatch, job, sql
):
    monkeypatch.setattr(timelines, "SHORT_TIMELINE", 0)
    assert_same_rows(
        find_jobs()[job](spark, awkward_dir), query_duckdb(awkward_dir, sql)
    )

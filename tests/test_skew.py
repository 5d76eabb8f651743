"""Check that hot keys are split across partitions without changing joins, running values or row numbers."""

import random
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from broadsheet.operators.ordering import number_rows, top_per_group
from broadsheet.operators.running import with_previous_value, with_running_totals
from broadsheet.operators.skew import HotKeys, skew_join
from broadsheet.sources.sizing import prefilter_by_keys
from tests.support import (
    assert_rows_equal,
    timestamp_at_minute,
    collect_sorted,
    settings,
    table,
)


@pytest.fixture
def sixteen_tasks(spark):
    conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf):
        yield


@pytest.fixture
def half_on_one_key(spark):
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    return spark.range(100_000).select(
        "id",
        key.alias("key"),
        F.lit(timestamp_at_minute(0)).cast("timestamp_ntz").alias("ts"),
    )


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_only_dominant_keys_are_hot(spark, half_on_one_key):
    assert len(HotKeys(half_on_one_key, "key").parts) == 1
    assert HotKeys(half_on_one_key, "id").parts == {}


def test_skew_join_spreads_hot_key_across_partitions(
    spark, half_on_one_key, sixteen_tasks
):
    lookup_df = spark.range(100_000).toDF("key")
    assert largest_task_share(half_on_one_key.join(lookup_df, "key")) > 0.5
    assert largest_task_share(skew_join(half_on_one_key, lookup_df, "key")) < 0.2


def test_running_totals_spread_hot_key_with_identical_timestamps(
    half_on_one_key, sixteen_tasks
):
    totals = with_running_totals(
        half_on_one_key.withColumn("n", F.lit(1)), ["key"], ["ts", "id"], ["n"]
    )
    assert largest_task_share(totals) < 0.2
    assert totals.filter(
        (F.col("key") == 0) & (F.col("n") != F.col("id") / 2 + 1)
    ).isEmpty()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, as_if_large, how):
    df = table(
        spark, "n int, key long", enumerate([1] * 30 + [None] * 20 + [9] * 20 + [2, 3])
    )
    lookup_df = table(
        spark,
        "key int, name string",
        [(1, "a"), (1, "b"), (2, None), (4, "d"), (None, "e")],
    )
    assert len(HotKeys(df, "key").parts) == 3
    assert collect_sorted(skew_join(df, lookup_df, "key", how)) == collect_sorted(
        df.join(lookup_df, "key", how)
    )


def test_skew_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError):
        skew_join(spark.range(1), spark.range(1), "id", "full")


def test_prefilter_applies_only_when_keys_can_be_broadcast(spark):
    df = spark.range(1000)
    keys_df = spark.range(0, 1000, 10)
    assert collect_sorted(prefilter_by_keys(df, keys_df)) == collect_sorted(keys_df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert prefilter_by_keys(df, keys_df) is df


@pytest.fixture
def steps() -> list[tuple]:
    """Return events sorted by (ts, id), with many tied timestamps and two hot keys."""
    rng = random.Random(3)
    timestamps = [None] * 5 + sorted(
        timestamp_at_minute(rng.randrange(8) / 7) for _ in range(300)
    )
    keys = ["hot"] * 8 + [None] * 5 + list("abcdefg")
    return [
        (rng.choice(keys), ts, event_id, rng.choice([None, None, -1, 2, 5]))
        for event_id, ts in enumerate(timestamps)
    ]


EVENTS_SCHEMA = "key string, ts timestamp_ntz, id long, value long"


def test_running_totals(spark, as_if_large, steps):
    totals, expected = Counter(), []
    for key, ts, event_id, value in steps:
        totals[key] += value or 0
        expected.append((key, ts, event_id, totals[key]))
    assert_rows_equal(
        with_running_totals(
            table(spark, EVENTS_SCHEMA, reversed(steps)),
            ["key"],
            ["ts", "id"],
            ["value"],
        ),
        expected,
    )


@pytest.mark.parametrize("backwards", [False, True])
def test_previous_value(spark, as_if_large, steps, backwards):
    last_value_by_key, expected = {}, []
    for row in reversed(steps) if backwards else steps:
        expected.append((*row, last_value_by_key.get(row[0])))
        if row[3] is not None:
            last_value_by_key[row[0]] = row[3]
    actual = with_previous_value(
        table(spark, EVENTS_SCHEMA, steps),
        ["key"],
        ["ts", "id"],
        "value",
        "other",
        backwards=backwards,
    )
    assert_rows_equal(actual, expected)


def test_row_numbers_follow_sort_order_across_partitions(spark, sixteen_tasks):
    names = [
        f"{number}{suffix}"
        for number in range(200)
        for suffix in ("a", "B", "￥", "𠀀")
    ]
    numbered_df = number_rows(
        table(spark, "name string", zip(names)), ["name"], "number", start=2**40
    )
    assert_rows_equal(
        numbered_df,
        [
            (name, 2**40 + offset)
            for offset, name in enumerate(sorted(names, key=str.encode))
        ],
    )


def test_unordered_row_numbers_have_no_gaps(spark):
    numbered_df = number_rows(spark.range(0, 500, 5, numPartitions=7), [], "number")
    assert collect_sorted(numbered_df, "number") == list(zip(range(1, 101)))


def test_row_numbers_stay_contiguous_after_task_retries(spark):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError("stopped by the test")

    flaky_df = spark.range(100, numPartitions=3).mapInArrow(
        fail_at_end_of_first_attempt, "id long"
    )
    numbered_df = number_rows(flaky_df, [], "number", start=0)
    assert (
        collect_sorted(numbered_df, "number")
        == collect_sorted(numbered_df, "id")
        == list(zip(range(100)))
    )


def test_top_per_group_applies_limit_before_shuffle(half_on_one_key, capsys):
    top_per_group(half_on_one_key, ["key"], ["id"], 3).explain()
    assert capsys.readouterr().out.count("WindowGroupLimit") == 2

"""Test the operators that mitigate data skew by spreading hot keys across tasks."""

import random

import pandas as pd
import pytest
from pyspark.sql.functions import col, count_if, lit, spark_partition_id, when

from tests.support.compare import physical_plan, to_sorted_tuples
from touchline.operators import ordered
from touchline.operators.skew import (
    MAX_GROUP_ROWS_SETTING,
    TASK_ROWS_SETTING,
    join_lookup,
    join_salted,
    find_oversized_groups,
)


@pytest.fixture(params=[1_000_000, 12], ids=["whole groups", "sliced groups"])
def rows(request, configure):
    """Return rows in skewed groups, including a null key, tied values and long runs of nulls."""
    configure(
        {
            MAX_GROUP_ROWS_SETTING: request.param,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    rng = random.Random(3)
    sizes = {"hot": 300, None: 60, "small": 5, "single": 1}
    return [
        (
            key,
            index,
            (
                None
                if 90 < index < 220
                else rng.choice([None, -1, 0, 0, 2, 2**53, 2**53 + 1])
            ),
        )
        for key, size in sizes.items()
        for index in range(size)
    ]


def test_window_measures_match_reference_implementation(spark, rows):
    groups = ordered.build_ordered_groups(
        spark.createDataFrame(rows * 2, "key string, turn int, x long"),
        ["key"],
        ["turn"],
        distinct=True,
    )
    actual = groups.add(
        previous=ordered.lag_value("x"),
        following=ordered.lead_value("x"),
        last_known=ordered.previous_non_null("x"),
        next_known=ordered.next_non_null("x"),
        least_before=ordered.min_before("x"),
        sum_before=ordered.sum_before("x"),
        rows_before=ordered.count_before(),
        group_sum=ordered.group_sum("x"),
    )
    expected = []
    for key, index, value in rows:
        group = [x for row_key, _, x in rows if row_key == key]
        before, after, non_null = (
            [x for x in part if x is not None]
            for part in (group[:index], group[index + 1 :], group)
        )
        neighbours = (
            [None, *group][index],
            [*group, None][index + 1],
            [None, *before][-1],
            [*after, None][0],
        )
        aggregates = (
            min(before, default=None),
            sum(before),
            index,
            sum(non_null) if non_null else None,
        )
        expected.append((key, index, value, *neighbours, *aggregates))
    assert sorted(to_sorted_tuples(actual.rows), key=str) == sorted(expected, key=str)


def test_only_large_groups_count_as_oversized(spark, configure):
    configure({MAX_GROUP_ROWS_SETTING: 10_000})
    df = spark.range(90_000).withColumn(
        "key", when(col("id") < 30_000, -1).otherwise(col("id") % 100)
    )
    assert to_sorted_tuples(find_oversized_groups(df, ["key"])) == [(-1,)]
    assert find_oversized_groups(df.where("key >= 0"), ["key"]) is None


def test_finds_all_oversized_groups_when_too_many_to_broadcast(spark, configure):
    configure({MAX_GROUP_ROWS_SETTING: 2})
    assert (
        find_oversized_groups(
            spark.range(36_000).withColumn("key", col("id") % 12_000), ["key"]
        ).count()
        == 12_000
    )


def test_salted_join_spreads_hot_key_below_aqe_skew_threshold(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    configure({"spark.sql.shuffle.partitions": 32})
    df = spark.range(30_000).withColumn(
        "key", when(col("id") % 3 > 0, col("id") % 1000)
    )
    joined = join_salted(df, df.groupBy("key").count(), ["key"], spread="id")
    partition_counts = [
        size
        for _, size in to_sorted_tuples(joined.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_counts) == 30_000 and max(partition_counts) < 3000


def test_oversized_group_is_split_across_partitions(spark, configure):
    configure(
        {
            MAX_GROUP_ROWS_SETTING: 10_000,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    df = spark.range(80_000).withColumn("key", lit(1))
    numbered = (
        ordered.build_ordered_groups(df, ["key"], ["id"])
        .add(before=ordered.count_before())
        .rows
    )
    correct_count = count_if(col("before") == col("id")).alias("right")
    partition_counts = (
        numbered.groupBy(spark_partition_id()).agg(correct_count).collect()
    )
    assert sum(row.right for row in partition_counts) == 80_000
    assert max(row.right for row in partition_counts) < 45_000


def test_partition_size_stays_bounded_as_group_grows(spark, configure):
    configure({MAX_GROUP_ROWS_SETTING: 1_000, TASK_ROWS_SETTING: 1_000})
    df = spark.range(80_000).withColumn("key", lit(1))
    numbered = (
        ordered.build_ordered_groups(df, ["key"], ["id"])
        .add(before=ordered.count_before())
        .rows
    )
    correct_count = count_if(col("before") == col("id"))
    partition_counts = [
        size
        for _, size in to_sorted_tuples(
            numbered.groupBy(spark_partition_id()).agg(correct_count)
        )
    ]
    assert sum(partition_counts) == 80_000 and max(partition_counts) < 8_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_aqe_skew_join_applies_with_aggregated_lookup(spark, configure, how):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 100_000, 1, 8).withColumn(
        "key", when(col("id") % 10 == 0, col("id"))
    )
    joined = join_lookup(df, df.groupBy("key").count(), ["key"], how)
    assert len(joined.collect()) == 100_000
    assert "skew=true" in physical_plan(joined)

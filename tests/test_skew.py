"""Test that skew-handling operators match standard windows and joins while splitting hot keys across tasks."""

from itertools import combinations
from random import Random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    last,
    lit,
    spark_partition_id,
)

from itemflow.operators import ordered
from itemflow.operators.ordered import OrderedGroups, as_of_join
from itemflow.operators.pairs import pairs_within_groups
from itemflow.operators.skew import with_group_totals
from tests.comparing import assert_same_rows


@pytest.fixture
def rows(spark) -> DataFrame:
    """Return skewed data where two thirds of the rows share a key and half of those share a timestamp.

    The `rare` column is sparse, so it can be entirely null within a slice.
    """
    return spark.range(6000).selectExpr(
        "id",
        "CASE WHEN id % 3 > 0 THEN 'hot' WHEN id % 2 = 0 THEN string(id % 100) END AS key",
        "IF(id % 3 = 1, 500, nullif(hash(id) % 1000, 7)) AS time",
        "IF(id % 701 = 0, id, NULL) AS rare",
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_window_matches_standard_window(rows, as_if_large, keys):
    sliced_groups = (
        OrderedGroups.of(rows, keys, ["time", "id"])
        .with_previous(last_rare=col("rare"), last_id=col("id"))
        .with_running_sum(so_far=coalesce("last_id", lit(0)))
        .with_totals(size=count("*"), greatest=F.max("rare"))
    )
    group_window = Window.partitionBy(*keys)
    time_window = group_window.orderBy("time", "id")
    expected_df = (
        rows.withColumn(
            "last_rare",
            last("rare", True).over(
                time_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn("last_id", lag("id").over(time_window))
        .withColumn("so_far", F.sum(coalesce("last_id", lit(0))).over(time_window))
        .withColumns(
            {
                "size": count("*").over(group_window),
                "greatest": F.max("rare").over(group_window),
            }
        )
    )
    assert_same_rows(sliced_groups.rows, expected_df)


def test_hot_key_is_split_across_partitions(spark, rows, monkeypatch):
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", 1)
    numbered_df = (
        OrderedGroups.of(rows, ["key"], ["time", "id"])
        .with_running_sum(place=lit(1))
        .rows
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        partition_counts = (
            numbered_df.groupBy(spark_partition_id())
            .agg(count("place").alias("rows"))
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(partition.rows for partition in partition_counts) < 2500


def test_salted_totals_equal_window_totals(rows):
    salted_df = with_group_totals(
        rows, ["key"], "id", total=(F.sum, col("time")), least=(F.min, col("rare"))
    )
    group_window = Window.partitionBy("key")
    assert_same_rows(
        salted_df,
        rows.select(
            "*", F.sum("time").over(group_window), F.min("rare").over(group_window)
        ),
    )


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_finds_nearest_match(spark, as_if_large, forward):
    rng = Random(2)
    timestamps = [None, -(2**63), 2**63 - 1, *range(40)]
    events = [
        (event_id, rng.choice(["hot", "hot", "cold", None]), rng.choice(timestamps))
        for event_id in range(400)
    ]
    left_rows = events[:340]
    right_rows = events[340:]
    direction = -1 if forward else 1

    def find_nearest_id(key: str | None, time: int | None) -> int | None:
        candidates = [
            (direction * ts, row_id)
            for row_id, row_key, ts in right_rows
            if row_key == key and None not in (key, time, ts)
        ]
        return max(
            (candidate for candidate in candidates if candidate[0] <= direction * time),
            default=[None],
        )[-1]

    schema = "id int, key string, time bigint"
    right_df = spark.createDataFrame(right_rows, schema).withColumn("mark", col("id"))
    joined_df = as_of_join(
        spark.createDataFrame(left_rows, schema),
        right_df,
        ["key"],
        "time",
        "id",
        forward,
    )
    assert_same_rows(
        joined_df, [(*row, find_nearest_id(*row[1:])) for row in left_rows]
    )


def test_blockwise_pairing_emits_each_pair_once(spark, as_if_large):
    groups = {"large": range(25), "small": range(2), "single": range(1)}
    members_df = spark.createDataFrame(
        [(key, n) for key, group in groups.items() for n in group], "key string, n int"
    )
    expected = [
        (key, *pair) for key, group in groups.items() for pair in combinations(group, 2)
    ]
    assert_same_rows(pairs_within_groups(members_df, ["key"], "n"), expected)

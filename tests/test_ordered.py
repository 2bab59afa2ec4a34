"""Test that splitting skewed groups and paging timelines redistribute work without changing results."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    spark_partition_id,
    timestamp_seconds,
)

from tagtrail.operators import ordered, timeline
from tagtrail.operators.rankings import join_top_ranked
from tagtrail.operators.timeline import Timeline
from tests.support.logs import at, sort_rows, collect_sorted_rows


@pytest.fixture
def groups(spark):
    rng = random.Random(3)
    keys = ["hot"] * 6 + [None] * 2 + list("abcdefgh")
    values = [None, *range(-5, 40)]
    rows = [
        (rng.choice(keys), at(rng.randrange(4)), step, rng.choice(values))
        for step in range(300)
    ]
    df = spark.createDataFrame(
        rows, "key string, ts timestamp, step bigint, value bigint"
    )
    return df, [
        list(group) for _, group in groupby(sort_rows(rows), key=lambda row: row[0])
    ]


@pytest.mark.parametrize("chunk_rows", [1, 7, 10**9])
def test_scan_matches_sequential_reference_per_group(configure, groups, chunk_rows):
    configure({ordered.MIN_CHUNK_ROWS_SETTING: chunk_rows})
    df, sorted_groups = groups
    scanned_df = ordered.scan(
        df,
        ["key"],
        ["ts", "step"],
        number=ordered.row_number(),
        total=ordered.RunningSum("value"),
        highest=ordered.RunningMax("value"),
        before=ordered.lag("value"),
        after=ordered.lead("value"),
    )

    def accumulate_non_null(values, agg_func):
        return accumulate(
            values,
            lambda acc, x: (
                x if acc is None else acc if x is None else agg_func((acc, x))
            ),
        )

    expected = []
    for group in sorted_groups:
        values = [row[3] for row in group]
        measures = zip(
            accumulate_non_null(values, sum),
            accumulate_non_null(values, max),
            [None, *values],
            [*values[1:], None],
        )
        expected += [
            (*row, row_number, *rest)
            for row_number, (row, rest) in enumerate(zip(group, measures), start=1)
        ]
    assert collect_sorted_rows(scanned_df) == expected


@pytest.mark.parametrize("chunk_rows", [1, 7, 10**9])
def test_preceding_values_span_chunks_smaller_than_lookback(
    configure, groups, chunk_rows
):
    configure({ordered.MIN_CHUNK_ROWS_SETTING: chunk_rows})
    df, sorted_groups = groups
    expected = [
        (*row, [prev[2] for prev in group[:i][-6:]])
        for group in sorted_groups
        for i, row in enumerate(group)
    ]
    assert (
        collect_sorted_rows(
            ordered.with_preceding_values(
                df, ["key"], ["ts", "step"], "step", 6, "recent"
            )
        )
        == expected
    )


def test_scan_splits_hot_key_with_identical_timestamps_across_tasks(spark, configure):
    configure(
        {
            ordered.MIN_CHUNK_ROWS_SETTING: 1_000,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    df = spark.range(80_000).withColumns(
        {"key": lit("hot"), "ts": timestamp_seconds(lit(0))}
    )
    scanned_df = ordered.scan(df, ["key"], ["ts", "id"], number=ordered.row_number())
    by_task = scanned_df.withColumn("task", spark_partition_id()).groupBy("task")
    sizes = [
        size
        for _, size in collect_sorted_rows(
            by_task.agg(count_if(col("number") == col("id") + 1))
        )
    ]
    assert sum(sizes) == 80_000 and max(sizes) < 80_000 / 4


@pytest.mark.parametrize("broadcast_bytes", [0, 10**7])
def test_timeline_join_finds_interval_across_multiple_page_levels(
    spark, configure, monkeypatch, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    monkeypatch.setattr(timeline, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(4)
    bounds = [
        None,
        *sorted(rng.randrange(9_000) for _ in range(2 * timeline.PAGE_SIZE**2)),
        10**9,
        None,
    ]
    intervals = [
        ("busy", n, *bounds[n : n + 2])
        for n in range(len(bounds) - 1)
        if n % 7 != 3 and not 100 < n < 300
    ]
    intervals.append(("calm", 1, 10, 20))
    points = [("busy", second) for second in (*range(-5, 9_005, 13), 10**9)]
    points += [("calm", 10), ("calm", 20), ("none", 15)]

    def find_interval_sequence(key, second):
        for interval_key, sequence, start, end in intervals:
            if (
                interval_key == key
                and (start is None or start <= second)
                and (end is None or second < end)
            ):
                return sequence
        return None

    intervals_df = spark.createDataFrame(
        intervals, "key string, sequence bigint, valid_from bigint, valid_to bigint"
    )
    intervals_df = intervals_df.withColumns(
        {bound: timestamp_seconds(bound) for bound in ("valid_from", "valid_to")}
    )
    points_df = spark.createDataFrame(points, "key string, second bigint").withColumn(
        "ts", timestamp_seconds("second")
    )
    joined_df = Timeline(intervals_df, ["key"]).join(
        points_df, "ts", ["sequence"], "left"
    )
    assert collect_sorted_rows(joined_df.drop("ts")) == sort_rows(
        (*point, find_interval_sequence(*point)) for point in points
    )


def test_join_top_ranked_respects_per_row_depth(spark, tiny_chunks):
    rows = [(key, f"i{votes}", votes) for key in "ab" for votes in range(100)]
    entries_df = spark.createDataFrame(rows, "key string, item string, votes int")
    depths = [("a", 1), ("a", 8), ("a", 16), ("b", 33), ("b", 500), ("c", 5)]
    joined_df = join_top_ranked(
        spark.createDataFrame(depths, "key string, depth int"),
        entries_df,
        ["key"],
        "votes",
        "item",
    )
    expected = [
        (key, depth, votes)
        for key, depth in depths[:-1]
        for votes in range(100)[-depth:]
    ]
    assert collect_sorted_rows(joined_df, "key", "depth", "votes") == expected

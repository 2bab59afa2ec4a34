"""Tests for tag profiles of short and long sessions and their shuffle cost. All sessions are synthetic."""

import pytest
from pyspark.sql.functions import array, col, lit, timestamp_seconds

from tagtrail.analytics import sessions
from tagtrail.sources.schemas import ENVELOPE_SCHEMA
from tests.support.costs import measured
from tests.support.logs import at, collect_sorted_rows

LOOKUPS_SCHEMA = (
    f"{ENVELOPE_SCHEMA}, product_id string, session_id string, tags array<string>"
)


def make_lookups_with_ten_tags(spark, num_rows, session_id_col):
    return spark.range(num_rows, numPartitions=8).select(
        lit(0).cast("bigint").alias("log_partition"),
        col("id").alias("log_offset"),
        timestamp_seconds("id").alias("record_ts"),
        (col("id") % 7).cast("string").alias("product_id"),
        session_id_col.cast("string").alias("session_id"),
        array(*[(col("id") % 7 * 10 + i).cast("string") for i in range(10)]).alias(
            "tags"
        ),
    )


@pytest.mark.parametrize(
    ("limit", "top_count"), [(0, 3), (4, 3), (1_000, 3), (4, 0), (4, -1)]
)
def test_short_and_long_sessions_handle_ties_duplicates_and_nulls_consistently(
    spark, monkeypatch, limit, top_count
):
    monkeypatch.setattr(sessions, "MAX_SHORT_SESSION_ROWS", limit)
    rows = [
        (1, 1, at(5), "q", "busy", ["b", "b", None, "é"]),
        (0, 2, at(5), "p", "busy", ["é", "B"]),
        (0, 3, at(9), "p", "busy", ["a"]),
        (0, 4, at(9), "r", "busy", []),
        (0, 5, at(1), "p", "untagged", None),
        (0, 6, at(2), None, "untagged", [None]),
        (0, 7, at(3), "p", "twice", [""]),
        (0, 7, at(3), "p", "twice", [""]),
        (0, 8, at(4), "p", None, ["a"]),
    ]
    assert collect_sorted_rows(
        sessions.build_tag_profiles(
            spark.createDataFrame(rows, LOOKUPS_SCHEMA), top_count
        )
    ) == [
        (None, at(4), at(4), 1, 1, "p", "p", 0, []),
        (
            "busy",
            at(5),
            at(9),
            4,
            3,
            "p",
            "r",
            4,
            ["é", "B", "a"] if top_count > 0 else [],
        ),
        ("twice", at(3), at(3), 2, 1, "p", "p", 1, [""] if top_count > 0 else []),
        ("untagged", at(1), at(2), 2, 1, "p", None, 0, []),
    ]


def test_empty_input_returns_no_profiles(spark):
    assert (
        collect_sorted_rows(
            sessions.build_tag_profiles(spark.createDataFrame([], LOOKUPS_SCHEMA), 5)
        )
        == []
    )


def test_short_sessions_do_not_shuffle_exploded_tags(spark):
    with measured(spark) as metrics:
        profiles = collect_sorted_rows(
            sessions.build_tag_profiles(
                make_lookups_with_ten_tags(spark, 4_000, col("id") % 1_000), 5
            )
        )
    assert [(row[3], row[7]) for row in profiles] == [(4, 40)] * 1_000
    assert metrics["shuffled_rows"] < 4 * 4_000


def test_skewed_session_is_aggregated_before_shuffle(spark):
    with measured(spark) as metrics:
        profiles = collect_sorted_rows(
            sessions.build_tag_profiles(
                make_lookups_with_ten_tags(spark, 21_001, lit("crawler")), 2
            )
        )
    assert [row[3:] for row in profiles] == [(21_001, 7, "0", "0", 70, ["0", "1"])]
    assert metrics["shuffled_rows"] < 2_000

"""Log offset operators: partition offset ranges, consumer positions and lag, and ordering audits."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    explode,
    lit,
    max_by,
    unix_micros,
    when,
)

from tagtrail.functions.times import (
    from_micros,
    timestamp_literal,
    millis_between,
    shift_timestamp,
)
from tagtrail.operators import ordered
from tagtrail.sources.schemas import ENVELOPE_COLUMNS
from tagtrail.sources.scratch import materialize, materialize_if_large

POSITIONS_SCHEMA = "log_partition bigint, next_offset bigint"
# Limits on the partition positions collected to the driver and on the predicates pushed down to the scan.
MAX_FETCHED_POSITIONS = 100_000
MAX_PUSHED_BOUNDS = 128


def filter_from_offsets(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Keep records at or after their partition's ``next_offset``. Partitions without one are kept in full.

    Positions become literal predicates, so Parquet pushdown can skip data that has already been read. If there are
    too many to push down, adjacent partitions share their lowest bound and an anti join removes the remaining rows.
    """
    valid_positions = positions.select("log_partition", "next_offset").dropna()
    position_rows = sorted(valid_positions.take(MAX_FETCHED_POSITIONS))
    # A file with multiple partitions can only be skipped by a predicate covering a whole run of consecutive partitions.
    runs = [
        [row for _, row in run]
        for _, run in groupby(enumerate(position_rows), lambda x: x[1][0] - x[0])
    ]
    batch_size = len(position_rows) // MAX_PUSHED_BOUNDS + 1
    batches = [
        run[i : i + batch_size]
        for run in runs
        if len(run) > batch_size
        for i in range(0, len(run), batch_size)
    ]
    predicates = [
        f"(log_partition < {min(group)} OR log_partition > {max(group)} OR log_offset >= {min(group.values())})"
        for group in map(dict, [*runs, *batches][: 2 * MAX_PUSHED_BOUNDS])
    ]
    unread = log.filter(" AND ".join(predicates) or "true")
    if batch_size == 1:
        return unread
    is_consumed = (col("log_partition") == col("_partition")) & (
        col("log_offset") < col("_next_offset")
    )
    return unread.join(
        valid_positions.toDF("_partition", "_next_offset"), is_consumed, "anti"
    )


def build_reset_commits(
    log: DataFrame, consumer_group: str, reset_ts: datetime
) -> DataFrame:
    """Build commits that reset a group to each partition's first record at or after ``reset_ts``, or else its end.

    Commit ids are derived from the current time, so they sort after earlier commits.
    """
    reset_offset = F.min(
        when(col("record_ts") >= timestamp_literal(reset_ts), col("log_offset"))
    )
    positions = log.groupBy("log_partition").agg(
        coalesce(reset_offset, F.max("log_offset") + 1).alias("next_offset")
    )
    return positions.select(
        (unix_micros(current_timestamp()) + col("log_partition")).alias("commit_id"),
        lit(consumer_group).alias("consumer_group"),
        "log_partition",
        "next_offset",
        current_timestamp().alias("commit_ts"),
    )


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest committed ``next_offset`` per consumer group and partition, even if it is a rewind."""
    grouped = commits.groupBy("consumer_group", "log_partition")
    return grouped.agg(max_by("next_offset", "commit_id").alias("next_offset"))


def get_offset_bounds(log: DataFrame) -> DataFrame:
    """Return the ``first_offset`` and ``last_offset`` of each partition."""
    return log.groupBy("log_partition").agg(
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
    )


def get_time_range(log: DataFrame, column: str = "record_ts") -> tuple[Column, Column]:
    """Return the earliest and latest timestamps as literals, so they can be checked against file statistics."""
    earliest, latest = log.agg(
        unix_micros(F.min(column)), unix_micros(F.max(column))
    ).first()
    return from_micros(earliest), from_micros(latest)


def resume_points(bounds: DataFrame, positions: DataFrame) -> DataFrame:
    """Add the saved ``next_offset``, its ``status`` and the ``resume_at`` offset to the partition ``bounds``.

    A consumer with a missing or out-of-range position restarts from the earliest offset.
    """
    next_offset = col("next_offset")
    is_in_range = (next_offset >= col("first_offset")) & (
        next_offset - 1 <= col("last_offset")
    )
    join_keys = [column for column in positions.columns if column != "next_offset"]
    return bounds.join(positions, join_keys, "left").withColumns(
        {
            "status": when(next_offset.isNull(), "none")
            .when(is_in_range, "ok")
            .otherwise("out_of_range"),
            "resume_at": when(is_in_range, next_offset).otherwise(col("first_offset")),
        }
    )


def consumer_lag(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Count the records each consumer group would have to read from each partition after a restart.

    The groups' resume offsets split a partition into segments. Records are counted once per segment, and a
    group's lag is the sum over the segments at or after its resume offset.
    """
    groups = commits.agg(collect_set("consumer_group")).scalar()
    group_bounds = (
        get_offset_bounds(log)
        .withColumn("groups", groups)
        .withColumn("consumer_group", explode("groups"))
    )
    resume_offsets = materialize(
        resume_points(group_bounds.drop("groups"), get_latest_commits(commits)),
        "resume-points",
    )
    segment_starts = resume_offsets.groupBy("log_partition").agg(
        collect_set("resume_at").alias("starts")
    )
    segment = array_max(F.filter("starts", lambda start: start <= col("log_offset")))
    segments = (
        log.join(materialize_if_large(segment_starts, "starts"), "log_partition")
        .filter(col("log_offset") >= array_min("starts"))
        .select(*ENVELOPE_COLUMNS, segment.alias("segment"))
        .distinct()
        .groupBy(col("log_partition").alias("in_partition"), "segment")
        .agg(count("*").alias("records"), F.min("record_ts").alias("oldest_ts"))
    )
    is_pending = (col("in_partition") == col("log_partition")) & (
        col("segment") >= col("resume_at")
    )
    return (
        resume_offsets.join(segments, is_pending, "left")
        .groupBy(
            "consumer_group",
            "log_partition",
            col("next_offset").alias("committed"),
            "status",
            "resume_at",
        )
        .agg(
            coalesce(F.sum("records"), lit(0)).alias("pending_records"),
            F.min("oldest_ts").alias("oldest_pending_ts"),
        )
    )


def audit(log: DataFrame, allowed_lateness: timedelta) -> DataFrame:
    """Report redeliveries, offset gaps and records with out-of-order timestamps for each partition."""
    records = ordered.scan(
        ordered.materialize_for_scan(log.groupBy(*ENVELOPE_COLUMNS).count(), "records"),
        ["log_partition"],
        ["log_offset"],
        latest_ts=ordered.RunningMax("record_ts"),
        earlier_offset=ordered.lag("log_offset"),
    )
    gap_size = coalesce(col("log_offset") - col("earlier_offset") - 1, lit(0))
    return records.groupBy("log_partition").agg(
        count("*").alias("records"),
        F.sum(col("count") - 1).alias("redelivered"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        count_if(gap_size > 0).alias("gaps"),
        F.sum(gap_size).alias("missing_offsets"),
        count_if(
            col("latest_ts") > shift_timestamp("record_ts", allowed_lateness)
        ).alias("late_records"),
        F.max(millis_between("record_ts", "latest_ts")).alias("max_lateness_ms"),
    )

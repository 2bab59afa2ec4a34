"""Route product lookups from the session topic to another topic."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tagtrail.operators import frames, offsets
from tagtrail.plans.streams import new_stream_run, create_output_topic
from tagtrail.sources.schemas import (
    FRAMES_SCHEMA,
    OFFSET_COMMITS_SCHEMA,
    POSITION_COLUMNS,
    SESSION_EVENT,
    SESSION_EVENTS_SCHEMA,
)
from tagtrail.sources.scratch import new_path
from tagtrail.sources.stored import new_commit_id
from tagtrail.sources.tables import DataLocation, Tables
from tagtrail.sources.topics import FolderTopic, open_topic
from tagtrail.streaming import positions, routing


def route_lookups_keyed(
    spark: SparkSession, data: DataLocation, *, output: str | None = None
) -> DataFrame:
    """Stream lookups from the binary session topic to an output topic, preserving keys, and return the output.

    The ``stream route_frames`` command runs the same job under an application ID and resumes where it stopped.
    """
    tables = Tables(spark, data)
    topic = create_output_topic(spark, output, "keyed-lookups")
    sessions = tables.topic("session_frames")
    schemas_path = tables.location("writer_schemas")
    routing.route_frames(
        spark,
        new_stream_run(spark),
        sessions=sessions,
        output=topic,
        schemas=schemas_path,
    )
    return frames.format_for_display(topic.read(spark, FRAMES_SCHEMA))


def route_lookups_unkeyed(
    spark: SparkSession, data: DataLocation, *, output: str | None = None
) -> DataFrame:
    """Stream lookups from the typed session log to an output topic, dropping keys, and return the output.

    The ``stream route_events --drop-keys`` command runs the same job for a consumer group and resumes where it stopped.
    """
    sessions = Tables(spark, data).topic("session_events")
    topic = create_output_topic(spark, output, "unkeyed-lookups")
    routing.route_events(
        spark, new_stream_run(spark), sessions=sessions, output=topic, drop_keys=True
    )
    return topic.read(spark, SESSION_EVENTS_SCHEMA).select(
        *POSITION_COLUMNS, "record_key", *SESSION_EVENT.columns
    )


def route_lookups_strict(
    spark: SparkSession,
    data: DataLocation,
    *,
    output: str | None = None,
    progress: str | None = None,
    fail: bool = False,
) -> DataFrame:
    """Route binary lookups up to each partition's first corrupt frame and report where each partition halted.

    Reuse the ``progress`` directory to resume a previous run. If ``fail`` is set, a halted partition raises an error.
    """
    tables = Tables(spark, data)
    return positions.route_strictly(
        tables.read("session_frames"),
        tables.read("writer_schemas"),
        open_topic(output or new_path(spark, "unkeyed-lookups")),
        progress or new_path(spark, "positions"),
        fail,
    )


def resume_from_commits(
    spark: SparkSession,
    data: DataLocation,
    *,
    group: str = "keyed-router",
    output: str | None = None,
    progress: str | None = None,
) -> DataFrame:
    """Resume routing lookups from a stopped consumer group's committed offsets and return the output topic's records.

    Reuse the ``progress`` directory to resume a previous run.
    """
    tables = Tables(spark, data)
    topic = FolderTopic(output or new_path(spark, "keyed-lookups"))
    progress = progress or new_path(spark, "positions")
    positions.resume_routing(
        tables.events, tables.read("offset_commits"), group, topic, progress
    )
    routed_df = topic.read(spark, f"{SESSION_EVENTS_SCHEMA}, resumed_at bigint")
    return routed_df.select(
        *POSITION_COLUMNS, "resumed_at", "record_key", *SESSION_EVENT.columns
    )


def replay_lookups_in_order(
    spark: SparkSession,
    data: DataLocation,
    *,
    since: datetime = datetime(2025, 3, 10),
    group: str = "keyed-router",
    commits: str | None = None,
    keep_commits: bool = False,
    output: str | None = None,
    progress: str | None = None,
) -> DataFrame:
    """Reset a consumer group's offsets on the binary session topic to ``since`` and route lookups in source order.

    The reset is appended to the ``commits`` table. If ``keep_commits`` is set, the reset is skipped and routing
    starts from the existing commits. Reuse the ``progress`` directory to resume a previous run.
    """
    tables = Tables(spark, data)
    log_df = tables.read("session_frames")
    schemas_df = tables.read("writer_schemas")
    commit_log = FolderTopic(commits or new_path(spark, "commits"))
    if not keep_commits:
        commit_log.append(
            offsets.build_reset_commits(log_df, group, since), new_commit_id()
        )
    topic = FolderTopic(output or new_path(spark, "keyed-lookups"))
    progress = progress or new_path(spark, "positions")
    positions.resume_frame_routing(
        log_df,
        schemas_df,
        commit_log.read(spark, OFFSET_COMMITS_SCHEMA),
        group,
        topic,
        progress,
    )
    routed_df = topic.read(
        spark, f"{FRAMES_SCHEMA}, resumed_at bigint, output_offset bigint"
    )
    return frames.format_for_display(routed_df, "resumed_at", "output_offset")

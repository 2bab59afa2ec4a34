"""Replay stored logs from start to end through a streaming job.

The replay functions yield the inputs for one job run per delivery (a batch of replayed records). All runs share
a checkpoint, so the job stops and resumes between deliveries. A single delivery streams the logs in place;
multiple deliveries require a copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    greatest,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from tagtrail.sources import scratch
from tagtrail.sources.files import Folder
from tagtrail.sources.replay import Replay, equal_width_boundaries, bucket_index
from tagtrail.sources.schemas import CHANGE_ORDER, POSITION_COLUMNS
from tagtrail.sources.tables import Tables
from tagtrail.sources.topics import FolderTopic, Topic
from tagtrail.streaming.runner import StreamRun


def new_stream_run(spark: SparkSession) -> StreamRun:
    """Create a run over bounded input with a fresh checkpoint location."""
    return StreamRun(
        checkpoints=scratch.new_path(spark, "checkpoints"), end_of_input=True
    )


def create_output_folder(spark: SparkSession, output: str | None, label: str) -> str:
    """Create the ``output`` directory, which must be new or empty. Defaults to a scratch directory."""
    folder = Folder(spark, output or scratch.new_path(spark, label))
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty")
    folder.create()
    return folder.path


def create_output_topic(
    spark: SparkSession, output: str | None, label: str
) -> FolderTopic:
    return FolderTopic(create_output_folder(spark, output, label))


def replay_shuffled(
    tables: Tables, name: str, deliveries: int
) -> Iterator[tuple[StreamRun, Topic]]:
    """Replay one log, assigning records to deliveries pseudo-randomly by a hash of their partition and offset."""
    if deliveries == 1:
        return iter([(new_stream_run(tables.spark), tables.topic(name))])
    return iter_deliveries(
        tables.spark,
        deliveries,
        Replay(tables.read(name), pmod(xxhash64(*POSITION_COLUMNS), deliveries)),
    )


def replay_ordered(
    tables: Tables, name: str, sort_key: Column, deliveries: int
) -> Iterator[tuple[StreamRun, Topic]]:
    """Replay one log, split into deliveries by equal-width ranges of the integer ``sort_key``."""
    if deliveries == 1:
        return iter([(new_stream_run(tables.spark), tables.topic(name))])
    log_df = tables.read(name)
    return iter_deliveries(
        tables.spark,
        deliveries,
        Replay(
            log_df,
            bucket_index(
                sort_key, equal_width_boundaries(log_df, sort_key, deliveries)
            ),
        ),
    )


def replay_aligned(
    tables: Tables, deliveries: int
) -> Iterator[tuple[StreamRun, Topic, Topic]]:
    """Replay the session log and the product changelog, split at the same timestamps."""
    if deliveries == 1:
        return iter(
            [
                (
                    new_stream_run(tables.spark),
                    tables.topic("session_events"),
                    tables.topic("product_changes"),
                )
            ]
        )
    boundaries = equal_width_boundaries(
        tables.events, unix_micros("record_ts"), deliveries
    )
    return replay_split_at(tables, boundaries, boundaries)


def replay_split_at(
    tables: Tables,
    event_boundaries: list[int],
    change_boundaries: list[int],
    is_backlog: bool = False,
) -> Iterator[tuple[StreamRun, Topic, Topic]]:
    """Replay the session log and product changelog, each split at its own timestamps. Both are copied concurrently."""
    with ThreadPoolExecutor(1) as pool:
        events_future = pool.submit(
            copy_context().run, events_cut_at, tables.events, event_boundaries
        )
        changes_replay = build_changelog_replay(
            tables.changes, change_boundaries, is_backlog
        )
    return iter_deliveries(
        tables.spark,
        1 + max(len(event_boundaries), len(change_boundaries)),
        events_future.result(),
        changes_replay,
    )


def events_cut_at(events: DataFrame, cuts: list[int]) -> Replay:
    """Build a replay of session events, split by log time at ``cuts`` (epoch microseconds)."""
    return Replay(events, bucket_index(unix_micros("record_ts"), cuts))


def build_changelog_replay(
    changes_df: DataFrame, cuts: list[int], is_backlog: bool = False
) -> Replay:
    """Build a replay of product changes, split by effective time to keep each product's changes in log order.

    A product's first change logged at or after a boundary, and all its subsequent changes, fall after that boundary.
    """
    if not cuts:
        return Replay(changes_df, lit(0))
    log_micros = unix_micros("record_ts")
    position = struct(*CHANGE_ORDER)
    first_positions = array(
        *[F.min(when(log_micros >= boundary, position)) for boundary in cuts]
    )
    first_positions_df = changes_df.groupBy("record_key").agg(
        first_positions.alias("firsts")
    )
    delivery_index = greatest(
        array_size(F.filter("firsts", lambda x: x <= position)),
        bucket_index(log_micros, cuts),
    )
    return Replay(
        changes_df.join(first_positions_df, "record_key", "left"),
        delivery_index,
        changes_df.columns,
        is_backlog,
    )


def iter_deliveries(
    spark: SparkSession, deliveries: int, *replays: Replay
) -> Iterator[tuple]:
    """Yield ``(run, *topics)`` for each delivery, with one topic per replay."""
    run = new_stream_run(spark)
    for index in range(deliveries):
        yield replace(run, end_of_input=index == deliveries - 1), *[
            replay.deliver(index) for replay in replays
        ]
    for replay in replays:
        replay.discard()

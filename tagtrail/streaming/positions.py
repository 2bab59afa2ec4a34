"""Routers that manage their own per-partition offsets, for cases that streaming checkpoints do not support.

A checkpoint can neither start from another consumer's committed offsets nor pause one partition while the others
continue. These jobs read from their stored offsets, write each partition in source order, and save the new offsets
after the write. The planned offset ranges are persisted first, as a write-ahead log. After a crash, the next call
replays those ranges under the same commit ID, so a folder topic receives each record exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tagtrail.functions.event_types import LOOKUP, has_type
from tagtrail.operators import frames, offsets, ordered
from tagtrail.operators.events import drop_key, filter_by_type
from tagtrail.sources.schemas import ENVELOPE_COLUMNS, POSITION_COLUMNS, SESSION_EVENT
from tagtrail.sources.scratch import materialize, materialize_if_large, scope
from tagtrail.sources.stored import StoredTable, new_commit_id
from tagtrail.sources.topics import Topic

OFFSET_RANGES_SCHEMA = "log_partition bigint, resumed_at bigint, last_offset bigint"
PROGRESS_SCHEMA = f"{offsets.POSITIONS_SCHEMA}, forwarded bigint"
STRICT_PROGRESS_SCHEMA = (
    f"{PROGRESS_SCHEMA}, consumed bigint, halted_at bigint, reason string"
)


class CorruptFrameError(RuntimeError):
    """Raised when a strict router encounters a frame that it cannot decode."""

    def __init__(self, partition: int, offset: int, reason: str):
        super().__init__(f"{reason} in partition {partition}, offset {offset}")
        self.partition = partition
        self.offset = offset
        self.reason = reason


def resume_routing(
    events: DataFrame,
    commits: DataFrame,
    consumer_group: str,
    output: Topic,
    progress_path: str,
) -> None:
    """Forward the typed lookups that ``consumer_group`` has not committed, adding the start offset as ``resumed_at``.

    The group's committed offsets apply only to partitions that have no offset stored in ``progress_path`` yet.
    """
    progress_table = StoredTable(
        events.sparkSession, progress_path, offsets.POSITIONS_SCHEMA
    )

    def forward_ranges(ranges: DataFrame, commit_id: str) -> DataFrame:
        output.append_in_order(
            filter_by_type(_filter_to_ranges(events, ranges), LOOKUP), commit_id
        )
        return _next_offsets(ranges)

    _route_with_recovery(
        progress_table,
        lambda: _plan_resume_ranges(events, progress_table, commits, consumer_group),
        forward_ranges,
    )


def resume_frame_routing(
    log: DataFrame,
    writer_schemas: DataFrame,
    commits: DataFrame,
    consumer_group: str,
    output: Topic,
    progress_path: str,
) -> None:
    """Resume routing a binary topic, as ``resume_routing`` does for a typed one. Log and skip corrupt frames.

    Each record is forwarded once, with an ``output_offset`` that is sequential per output partition across runs.
    """
    progress_table = StoredTable(log.sparkSession, progress_path, PROGRESS_SCHEMA)

    def forward_ranges(ranges: DataFrame, commit_id: str) -> DataFrame:
        corrupt_filter = frames.CorruptFrameFilter()
        decoded = frames.decode(
            _filter_to_ranges(log, ranges), writer_schemas, SESSION_EVENT, "resumed_at"
        )
        encoded = frames.encode(
            filter_by_type(corrupt_filter.skip(decoded), LOOKUP),
            SESSION_EVENT,
            "resumed_at",
        )
        lookups = materialize(encoded.distinct(), "lookups")
        corrupt_filter.report()
        end_offsets = (
            _next_offsets(ranges)
            .join(progress_table.read().drop("next_offset"), "log_partition", "left")
            .fillna(0, ["forwarded"])
        )
        numbered = ordered.scan(
            lookups, ["log_partition"], ["log_offset"], number=ordered.row_number()
        )
        output_offset = (col("forwarded") + col("number") - 1).alias("output_offset")
        numbered = numbered.join(
            materialize_if_large(end_offsets, "ends"), "log_partition"
        )
        output.append_in_order(
            numbered.select(*lookups.columns, output_offset), commit_id
        )
        with_counts = end_offsets.join(
            lookups.groupBy("log_partition").count(), "log_partition", "left"
        ).fillna(0, ["count"])
        return with_counts.withColumn(
            "forwarded", col("forwarded") + col("count")
        ).drop("count")

    _route_with_recovery(
        progress_table,
        lambda: _plan_resume_ranges(log, progress_table, commits, consumer_group),
        forward_ranges,
    )


def route_strictly(
    log: DataFrame,
    writer_schemas: DataFrame,
    output: Topic,
    progress_path: str,
    fail_on_corrupt: bool = False,
) -> DataFrame:
    """Forward binary lookups without keys, halting each partition at its first corrupt frame.

    For a halted partition, later runs retry only that frame until it decodes, and count the backlog without decoding
    it. Returns each partition's status, with cumulative counts across runs. With ``fail_on_corrupt``, a halt raises
    ``CorruptFrameError`` once everything before it has been forwarded.
    """
    progress_table = StoredTable(
        log.sparkSession, progress_path, STRICT_PROGRESS_SCHEMA
    )

    def plan_ranges() -> DataFrame:
        unconsumed = _filter_unconsumed(log, progress_table)
        bounds = offsets.get_offset_bounds(unconsumed).withColumnRenamed(
            "first_offset", "resumed_at"
        )
        if progress_table.is_new():
            return bounds
        halt_offsets = progress_table.read().select(
            "log_partition", col("halted_at").alias("log_offset")
        )
        retried = frames.decode(
            unconsumed.join(halt_offsets, list(POSITION_COLUMNS), "semi"),
            writer_schemas,
            SESSION_EVENT,
        )
        still_corrupt = (
            retried.filter(col("reason").isNotNull())
            .select(*POSITION_COLUMNS)
            .distinct()
        )
        last_offset = coalesce("log_offset", "last_offset").alias("last_offset")
        return bounds.join(still_corrupt, "log_partition", "left").select(
            "log_partition", "resumed_at", last_offset
        )

    def forward_ranges(ranges: DataFrame, commit_id: str) -> DataFrame:
        records = _with_halt_offsets(
            frames.decode(_filter_to_ranges(log, ranges), writer_schemas, SESSION_EVENT)
        )
        lookups = records.filter(col("is_consumed") & col("is_lookup"))
        output.append_in_order(frames.encode(lookups, SESSION_EVENT), commit_id)
        return _compute_strict_progress(records, progress_table.read())

    _route_with_recovery(progress_table, plan_ranges, forward_ranges)
    halted = progress_table.read().filter(col("halted_at").isNotNull())
    if fail_on_corrupt and (first_halted := halted.orderBy("log_partition").first()):
        raise CorruptFrameError(
            first_halted.log_partition, first_halted.halted_at, first_halted.reason
        )
    backlog = (
        _filter_unconsumed(log, progress_table)
        .select(*POSITION_COLUMNS)
        .join(halted, "log_partition", "semi")
        .distinct()
    )
    backlog_counts = backlog.groupBy("log_partition").agg(count("*").alias("waiting"))
    report = (
        progress_table.read()
        .join(backlog_counts, "log_partition", "left")
        .fillna(0, ["waiting"])
    )
    return report.select(
        "log_partition", "halted_at", "reason", "consumed", "forwarded", "waiting"
    )


def _route_with_recovery(
    progress_table: StoredTable,
    plan_ranges: Callable[[], DataFrame],
    forward_ranges: Callable[[DataFrame, str], DataFrame],
) -> None:
    """Recover any interrupted run, then forward the new offset ranges returned by ``plan_ranges``.

    ``forward_ranges`` writes the ranges under a commit ID and returns the updated progress of their partitions.
    """
    plans_dir = progress_table.folder / "_plans"

    def execute_plan(commit_id: str) -> None:
        progress = forward_ranges(
            progress_table.spark.read.schema(OFFSET_RANGES_SCHEMA).parquet(
                (plans_dir / commit_id).path
            ),
            commit_id,
        )
        progress_table.replace(
            progress_table.read()
            .join(progress, "log_partition", "anti")
            .unionByName(progress),
            commit_id,
        )

    with scope():
        for planned_commit_id in plans_dir.names():
            if not progress_table.has_commit(planned_commit_id):
                execute_plan(planned_commit_id)
        commit_id = new_commit_id()
        plans_dir.publish(commit_id, plan_ranges())
        execute_plan(commit_id)
        (plans_dir / commit_id).remove()


def _filter_unconsumed(log: DataFrame, progress_table: StoredTable) -> DataFrame:
    return (
        log
        if progress_table.is_new()
        else offsets.filter_from_offsets(log, progress_table.read())
    )


def _plan_resume_ranges(
    log: DataFrame, progress_table: StoredTable, commits: DataFrame, consumer_group: str
) -> DataFrame:
    committed_offsets = offsets.get_latest_commits(
        commits.filter(col("consumer_group") == consumer_group)
    ).drop("consumer_group")
    resume_offsets = offsets.resume_points(
        offsets.get_offset_bounds(_filter_unconsumed(log, progress_table)),
        committed_offsets,
    ).drop("next_offset")
    resumed_at = coalesce("next_offset", "resume_at").alias("resumed_at")
    return resume_offsets.join(progress_table.read(), "log_partition", "left").select(
        "log_partition", resumed_at, "last_offset"
    )


def _filter_to_ranges(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the records within the offset ranges, each with its range's ``resumed_at``."""
    unconsumed = offsets.filter_from_offsets(
        log, ranges.withColumnRenamed("resumed_at", "next_offset")
    )
    return (
        unconsumed.join(ranges, "log_partition")
        .filter(col("log_offset") <= col("last_offset"))
        .drop("last_offset")
    )


def _next_offsets(ranges: DataFrame) -> DataFrame:
    return ranges.select("log_partition", (col("last_offset") + 1).alias("next_offset"))


def _with_halt_offsets(decoded: DataFrame) -> DataFrame:
    """Deduplicate records and add each partition's first corrupt offset. Only lookups keep their payload."""
    payload = [
        when(col("is_lookup"), col(column)).alias(column)
        for column in SESSION_EVENT.columns
    ]
    flagged = drop_key(decoded).withColumn("is_lookup", has_type(LOOKUP))
    records = flagged.select(
        *ENVELOPE_COLUMNS, "record_key", "reason", "is_lookup", *payload
    )
    records = materialize(records.distinct(), "records")
    corrupt = records.select(
        "log_partition", col("log_offset").alias("halted_at"), "reason"
    ).dropna()
    halt_offsets = materialize_if_large(
        ordered.first_per_group(corrupt, ["log_partition"], ["halted_at"]), "halts"
    )
    is_consumed = col("halted_at").isNull() | (col("log_offset") < col("halted_at"))
    return (
        records.drop("reason")
        .join(halt_offsets, "log_partition", "left")
        .withColumn("is_consumed", is_consumed)
    )


def _compute_strict_progress(
    records: DataFrame, previous_progress: DataFrame
) -> DataFrame:
    run_progress = records.groupBy("log_partition", "halted_at", "reason").agg(
        coalesce("halted_at", F.max("log_offset") + 1).alias("next_offset"),
        count_if("is_consumed").alias("newly_consumed"),
        count_if(col("is_consumed") & col("is_lookup")).alias("newly_forwarded"),
    )
    totals = [
        (coalesce(name, lit(0)) + col(f"newly_{name}")).alias(name)
        for name in ("consumed", "forwarded")
    ]
    return run_progress.join(
        previous_progress.select("log_partition", "consumed", "forwarded"),
        "log_partition",
        "left",
    ).select("log_partition", "next_offset", "halted_at", "reason", *totals)

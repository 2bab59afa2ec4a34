"""Route events of one type from the session topic to another topic, with or without their keys."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagtrail.functions.event_types import LOOKUP, has_type
from tagtrail.operators import frames
from tagtrail.operators.events import drop_key, filter_by_type
from tagtrail.sources.schemas import (
    FRAMES_SCHEMA,
    SESSION_EVENT,
    SESSION_EVENTS_SCHEMA,
    WRITER_SCHEMAS_SCHEMA,
)
from tagtrail.sources.scratch import materialize
from tagtrail.sources.topics import FolderTopic, Topic
from tagtrail.streaming.quarantine import Quarantine
from tagtrail.streaming.runner import Batch, Consumer, StreamRun


def route_events(
    spark: SparkSession,
    run: StreamRun,
    *,
    sessions: Topic,
    output: Topic,
    event_type: str = LOOKUP,
    drop_keys: bool = False,
) -> None:
    """Forward typed events matching ``event_type`` unchanged, optionally dropping their keys."""
    consumer = Consumer(spark, _job_name("events", event_type, drop_keys), run)
    routed = _select_routed_events(
        consumer.read(sessions, SESSION_EVENTS_SCHEMA), event_type, drop_keys
    )
    consumer.process(routed, lambda batch: output.append(batch.rows, batch.commit))


def route_frames(
    spark: SparkSession,
    run: StreamRun,
    *,
    sessions: Topic,
    output: Topic,
    schemas: str,
    event_type: str = LOOKUP,
    drop_keys: bool = False,
    fail_on_corrupt: bool = False,
    quarantine: str | None = None,
    output_schema_id: int = SESSION_EVENT.schema_id,
) -> None:
    """Forward binary events matching ``event_type``, re-encoded with the current session schema.

    With ``fail_on_corrupt``, corrupt frames fail the job before their micro-batch is committed. Otherwise they are
    logged and skipped, and written to the ``quarantine`` folder if one is set. The schema table is reloaded for every
    micro-batch, so producers can roll out a schema while the job runs.
    """
    output_record_type = replace(SESSION_EVENT, schema_id=output_schema_id)

    def route_batch(batch: Batch) -> None:
        decoded = frames.decode(
            batch.rows,
            FolderTopic(schemas).read(spark, WRITER_SCHEMAS_SCHEMA),
            SESSION_EVENT,
        )
        corrupt_filter = frames.CorruptFrameFilter()
        decoded = corrupt_filter.count(
            frames.fail_on_corrupt(decoded) if fail_on_corrupt else decoded
        )
        if quarantine:
            decoded = materialize(
                decoded.filter(col("reason").isNotNull() | has_type(event_type)),
                "decoded",
            )
            Quarantine(spark, quarantine).add(
                frames.get_corrupt_frames(decoded), batch.commit
            )
        valid_events = decoded.filter(col("reason").isNull())
        if output.append(
            frames.encode(
                _select_routed_events(valid_events, event_type, drop_keys),
                output_record_type,
            ),
            batch.commit,
        ):
            corrupt_filter.report()

    consumer = Consumer(spark, _job_name("frames", event_type, drop_keys), run)
    consumer.process(consumer.read(sessions, FRAMES_SCHEMA), route_batch)


def _select_routed_events(
    events: DataFrame, event_type: str, drop_keys: bool
) -> DataFrame:
    filtered = filter_by_type(events, event_type)
    return drop_key(filtered) if drop_keys else filtered


def _job_name(record_format: str, event_type: str, drop_keys: bool) -> str:
    return f"route-{record_format}-{event_type}-{'unkeyed' if drop_keys else 'keyed'}"

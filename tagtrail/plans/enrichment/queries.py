"""Batch and streaming queries that enrich lookups with product tags and audit dropped lookups."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from tagtrail.functions.times import epoch_micros, to_micros
from tagtrail.operators import changelog, enrichment, frames
from tagtrail.operators.enrichment import TAGGED_LOOKUPS_SCHEMA
from tagtrail.operators.ordered import first_per_group
from tagtrail.plans import streams
from tagtrail.sources.replay import equal_width_boundaries
from tagtrail.sources.schemas import (
    ENVELOPE_COLUMNS,
    FRAMES_SCHEMA,
    POSITION_COLUMNS,
    TAGGED_LOOKUP,
)
from tagtrail.sources.scratch import materialize, new_path
from tagtrail.sources.stored import new_commit_id
from tagtrail.sources.tables import DataLocation, Tables
from tagtrail.sources.topics import FolderTopic
from tagtrail.streaming import periods, rescue
from tagtrail.streaming.enrichment import (
    TimeSemantics,
    enrich_events,
    enrich_frames,
    enrich_preloaded,
)


def enrich_sessions(
    spark: SparkSession, data: DataLocation, *, output: str | None = None
) -> DataFrame:
    """Replay both logs and write each lookup with its product's tags as of the lookup time."""
    tables = Tables(spark, data)
    return materialize(
        enrichment.enrich(tables.events, tables.changes), "tagged-lookups", output
    ).drop("record_key")


def lookup_join(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Enrich each lookup with its product's current tags in a single batch join."""
    tables = Tables(spark, data)
    return enrichment.enrich_from_catalog(tables.events, tables.changes).drop(
        "record_key"
    )


def stream_table_join(
    spark: SparkSession,
    data: DataLocation,
    *,
    output: str | None = None,
    deliveries: int = 1,
) -> DataFrame:
    """Join the session stream to the changelog stream. For time-ordered input, this matches the batch replay."""
    topic = streams.create_output_topic(spark, output, "tagged-lookups")
    for run, sessions, products in streams.replay_aligned(
        Tables(spark, data), deliveries
    ):
        enrich_events(spark, run, sessions=sessions, products=products, output=topic)
    return topic.read(spark, TAGGED_LOOKUPS_SCHEMA).drop("record_key")


def enrich_topics_stream(
    spark: SparkSession, data: DataLocation, *, output: str | None = None
) -> DataFrame:
    """Run streaming enrichment on both binary topics, and return the records of the binary output topic.

    The ``stream enrich_frames`` command runs the same job under an application id, resuming from its checkpoint.
    """
    tables = Tables(spark, data)
    topic = streams.create_output_topic(spark, output, "tagged-frames")
    enrich_frames(
        spark,
        streams.new_stream_run(spark),
        sessions=tables.topic("session_frames"),
        products=tables.topic("product_frames"),
        output=topic,
        schemas=tables.location("writer_schemas"),
    )
    return frames.format_for_display(topic.read(spark, FRAMES_SCHEMA))


def enrich_sessions_restart(
    spark: SparkSession,
    data: DataLocation,
    *,
    stop_at: datetime = datetime(2025, 3, 17),
    output: str | None = None,
) -> DataFrame:
    """Stream both logs with a restart at ``stop_at``, and report which run first wrote each record."""
    tables = Tables(spark, data)
    all_runs = streams.create_output_topic(spark, output, "tagged-lookups")
    splits = [epoch_micros(stop_at)]
    for run_number, (run, sessions, products) in enumerate(
        streams.replay_split_at(tables, splits, splits), start=1
    ):
        topic = FolderTopic(f"{all_runs.path}/run={run_number}")
        enrich_events(spark, run, sessions=sessions, products=products, output=topic)
    enriched = all_runs.read(spark, f"{TAGGED_LOOKUPS_SCHEMA}, run int").drop(
        "record_key"
    )
    return first_per_group(enriched, POSITION_COLUMNS, ["run"]).withColumnRenamed(
        "run", "first_run"
    )


def enrich_aligned_backlog(
    spark: SparkSession,
    data: DataLocation,
    *,
    event_cuts: Sequence[datetime] = (
        datetime(2025, 3, 17),
        datetime(2025, 3, 19),
        datetime(2025, 3, 24),
    ),
    change_cuts: Sequence[datetime] = (
        datetime(2025, 3, 5),
        datetime(2025, 3, 12),
        datetime(2025, 3, 28),
    ),
    output: str | None = None,
) -> DataFrame:
    """Process two backlogs that are consumed at different rates, without dropping or mistagging lookups.

    ``event_cuts`` and ``change_cuts`` set each log's batch boundaries. Each batch reads the next chunk of both
    logs, and the job restarts between batches. The ``stream enrich_events`` and ``stream enrich_frames`` commands
    do the same with a batch size limit for each topic.
    """
    tables = Tables(spark, data)
    topic = streams.create_output_topic(spark, output, "tagged-lookups")
    splits_per_log = [
        [epoch_micros(ts) for ts in splits] for splits in (event_cuts, change_cuts)
    ]
    for run, sessions, products in streams.replay_split_at(
        tables, *splits_per_log, is_backlog=True
    ):
        enrich_events(spark, run, sessions=sessions, products=products, output=topic)
    return topic.read(spark, TAGGED_LOOKUPS_SCHEMA).drop("record_key")


def enrich_late_events_stream(
    spark: SparkSession, data: DataLocation, *, output: str | None = None
) -> DataFrame:
    """Enrich lookups in per-partition arrival order, so late events join to the newer product version."""
    topic = streams.create_output_topic(spark, output, "tagged-lookups")
    for run, sessions, products in streams.replay_aligned(
        Tables(spark, data), deliveries=1
    ):
        enrich_events(
            spark,
            run,
            sessions=sessions,
            products=products,
            output=topic,
            clock=TimeSemantics.ARRIVAL,
        )
    enriched = topic.read(spark, f"{TAGGED_LOOKUPS_SCHEMA}, arrival_ts timestamp")
    return enriched.select(*ENVELOPE_COLUMNS, "arrival_ts", *TAGGED_LOOKUP.columns)


def enrich_live_unaligned(
    spark: SparkSession,
    data: DataLocation,
    *,
    product_lag: timedelta = timedelta(days=3),
    output: str | None = None,
    deliveries: int = 2,
) -> DataFrame:
    """Enrich lookups with the latest product version received while the product topic lags the session topic.

    ``version_offset`` is the offset of the change that the lookup was joined to.
    """
    tables = Tables(spark, data)
    topic = streams.create_output_topic(spark, output, "tagged-lookups")
    event_splits = equal_width_boundaries(
        tables.events, unix_micros("record_ts"), deliveries
    )
    change_splits = [split - to_micros(product_lag) for split in event_splits]
    for run, sessions, products in streams.replay_split_at(
        tables, event_splits, change_splits
    ):
        enrich_events(
            spark,
            run,
            sessions=sessions,
            products=products,
            output=topic,
            clock=TimeSemantics.PROCESSING,
        )
    return topic.read(spark, f"{TAGGED_LOOKUPS_SCHEMA}, version_offset bigint").drop(
        "record_key"
    )


def enrich_with_fixed_catalog(
    spark: SparkSession, data: DataLocation, *, output: str | None = None
) -> DataFrame:
    """Preload the full changelog, then join the session stream to the resulting static catalogue."""
    topic = streams.create_output_topic(spark, output, "tagged-lookups")
    for run, sessions, products in streams.replay_aligned(
        Tables(spark, data), deliveries=1
    ):
        enrich_preloaded(spark, run, sessions=sessions, products=products, output=topic)
    return topic.read(spark, TAGGED_LOOKUPS_SCHEMA).drop("record_key")


def enrich_incremental_runs(
    spark: SparkSession,
    data: DataLocation,
    *,
    cuts: Sequence[date] = (date(2025, 3, 12), date(2025, 3, 24)),
    output: str | None = None,
) -> DataFrame:
    """Backfill the enrichment with one run per period delimited by ``cuts``, and return a daily summary."""
    tables = Tables(spark, data)
    out_dir = streams.create_output_folder(spark, output, "tagged-days")
    state_dir = new_path(spark, "product-states")
    for run_number, (start, end) in enumerate(
        pairwise([None, *sorted(cuts), None]), start=1
    ):
        periods.enrich_period(
            tables.events, tables.changes, start, end, out_dir, state_dir, run_number
        )
    return periods.summarize_days(periods.read_periods(spark, out_dir))


def enrich_period(
    spark: SparkSession,
    data: DataLocation,
    *,
    output: str,
    state: str,
    start: date | None = None,
    end: date | None = None,
    run_number: int = 1,
) -> DataFrame:
    """Backfill a single period and return its daily summary. Intended for use from a scheduler."""
    tables = Tables(spark, data)
    periods.enrich_period(
        tables.events, tables.changes, start, end, output, state, run_number
    )
    return periods.summarize_days(periods.read_periods(spark, output, start, end))


def restate_enriched_lookups(
    spark: SparkSession, data: DataLocation, *, output: str | None = None
) -> DataFrame:
    """Write the point-in-time enrichment, restate it against the current catalogue, and return the corrections."""
    tables = Tables(spark, data)
    table = periods.enriched_table(
        spark, streams.create_output_folder(spark, output, "tagged-table")
    )
    lookups = materialize(
        enrichment.get_distinct_lookups(tables.events, "session_id", "event_time"),
        "lookups",
    )
    timeline = enrichment.build_product_timeline(
        changelog.filter_keyed_changes(tables.changes)
    )
    table.replace(
        enrichment.to_tagged_records(enrichment.attach_tags(lookups, timeline)),
        new_commit_id(),
    )
    with_current_tags = enrichment.attach_catalog_tags(
        lookups, enrichment.get_final_catalog(timeline)
    )
    return periods.restate(table, enrichment.to_tagged_records(with_current_tags))


def unmatched_lookups(
    spark: SparkSession, data: DataLocation, *, output: str | None = None
) -> DataFrame:
    """Write the lookups dropped by the enrichment to a dead-letter table, and return them with the reason."""
    tables = Tables(spark, data)
    dead_letters = materialize(
        enrichment.unmatched_lookups(tables.events, tables.changes),
        "dead-letters",
        output,
    )
    return dead_letters.select(*ENVELOPE_COLUMNS, "product_id", "reason")


def stream_retry_unmatched(
    spark: SparkSession,
    data: DataLocation,
    *,
    grace: timedelta = timedelta(hours=24),
    output: str | None = None,
    deliveries: int = 1,
) -> DataFrame:
    """Buffer lookups that arrive before their product, and report which were matched within the ``grace`` period."""
    out_dir = streams.create_output_folder(spark, output, "held-lookups")
    outputs = {
        name: streams.create_output_topic(spark, f"{out_dir}/{name}", name)
        for name in ("rescued", "expired")
    }
    for run, sessions, products in streams.replay_aligned(
        Tables(spark, data), deliveries
    ):
        rescue.retry_unmatched(
            spark, run, sessions=sessions, products=products, **outputs, grace=grace
        )
    matched, expired = (
        topic.read(spark, rescue.RESOLVED_LOOKUPS_SCHEMA) for topic in outputs.values()
    )
    return matched.union(expired).select(
        *POSITION_COLUMNS, "session_id", "product_id", "outcome", "rescued_ts", "tags"
    )


def audit_live_enrichment(
    spark: SparkSession, data: DataLocation, *, written: str | None = None
) -> DataFrame:
    """Count daily mismatches between a live run's output and the exact replay, to find days that need restating.

    ``written`` is the directory containing a live run's typed output. If it is omitted, the logs are first
    streamed in per-partition arrival order.
    """
    tables = Tables(spark, data)
    live = (
        FolderTopic(written).read(spark, TAGGED_LOOKUPS_SCHEMA)
        if written
        else enrich_late_events_stream(spark, data)
    )
    return enrichment.count_daily_mismatches(
        live, enrichment.enriched_lookups(tables.events, tables.changes)
    )


def racing_lookups(
    spark: SparkSession,
    data: DataLocation,
    *,
    distance: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Find lookups within ``distance`` of a change to their product, which risk a race condition in a live run."""
    tables = Tables(spark, data)
    return enrichment.racing_lookups(tables.events, tables.changes, distance)


def enrichment_daily_ledger(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Reconcile daily session row counts: how many were enriched, and how many were dropped at each stage."""
    tables = Tables(spark, data)
    return enrichment.reconcile_daily_counts(tables.events, tables.changes)

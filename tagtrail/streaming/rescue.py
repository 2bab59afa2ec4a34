"""Retry unmatched lookups against late-arriving products."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from tagtrail.functions.times import shift_timestamp
from tagtrail.operators import ordered
from tagtrail.operators.enrichment import attach_tags
from tagtrail.operators.timeline import Timeline
from tagtrail.sources.schemas import CHANGE_ORDER, ENVELOPE_COLUMNS, ENVELOPE_SCHEMA
from tagtrail.sources.scratch import materialize
from tagtrail.sources.topics import Topic
from tagtrail.streaming.alignment import (
    AlignedJoin,
    MaterializedBatch,
    to_lookups_and_changes,
    read_typed_logs,
)
from tagtrail.streaming.copies import SeenPositions
from tagtrail.streaming.runner import Batch, Consumer, StreamRun

PENDING_COLUMNS = (*ENVELOPE_COLUMNS, "session_id", "event_time", "product_id")
PENDING_LOOKUPS_SCHEMA = (
    f"{ENVELOPE_SCHEMA}, session_id string, event_time string, product_id string"
)
RESOLVED_LOOKUPS_SCHEMA = f"{PENDING_LOOKUPS_SCHEMA}, outcome string, rescued_ts timestamp, tags array<string>"


def retry_unmatched(
    spark: SparkSession,
    run: StreamRun,
    *,
    sessions: Topic,
    products: Topic,
    rescued: Topic,
    expired: Topic,
    grace: timedelta = timedelta(hours=24),
) -> None:
    """Buffer lookups that match no active product, and enrich them if the product is published within ``grace``.

    Both logs must arrive in timestamp order, but may advance independently. A pending lookup expires once any lookup
    or a version of its product is logged after its deadline, or the input ends. Redelivered lookups are deduplicated.
    """
    consumer = Consumer(spark, "retry-unmatched", run)
    join = AlignedJoin(consumer)
    seen_positions = SeenPositions(consumer)
    pending_state = consumer.state("waiting", PENDING_LOOKUPS_SCHEMA)

    def resolve_batch(batch: Batch) -> None:
        pending = pending_state.read(before=batch.commit)
        outcomes = pending.withColumn("outcome", lit("waiting"))
        if ready := join.release(MaterializedBatch.of(batch), batch.commit):
            unmatched = attach_tags(ready.lookups, ready.products, how="left").filter(
                col("tags").isNull()
            )
            pending = seen_positions.first_sightings(
                unmatched.select(*PENDING_COLUMNS), batch.commit
            ).unionByName(pending)
            outcomes = materialize(
                _resolve_pending_lookups(pending, *ready, grace),
                "outcomes",
                partition_by="outcome",
            )
            rescued.append(outcomes.filter(col("outcome") == "rescued"), batch.commit)
        if batch.is_closing:
            outcomes = outcomes.replace("waiting", "expired", "outcome")
        expired.append(
            outcomes.filter(col("outcome") == "expired").select(
                *PENDING_COLUMNS, "outcome"
            ),
            batch.commit,
        )
        pending_state.replace(
            outcomes.filter(col("outcome") == "waiting").select(*PENDING_COLUMNS),
            batch.commit,
        )

    consumer.process(
        to_lookups_and_changes(read_typed_logs(consumer, sessions, products)),
        resolve_batch,
        closes=True,
    )


def _resolve_pending_lookups(
    pending: DataFrame, lookups: DataFrame, products: Timeline, grace: timedelta
) -> DataFrame:
    """Join each pending lookup to the next version of its product, and classify it as rescued, expired or waiting."""
    upserts = products.intervals.filter(~col("is_tombstone"))
    next_version_intervals = ordered.scan(
        upserts.select(
            "product_id", *CHANGE_ORDER, "tags", col("effective_ts").alias("valid_to")
        ),
        ["product_id"],
        CHANGE_ORDER,
        sequence=ordered.row_number(),
        valid_from=ordered.lag("valid_to"),
    )
    next_version_columns = [col("valid_to").alias("rescued_ts"), "tags"]
    deadline = shift_timestamp("record_ts", grace)
    stream_time = lookups.agg(F.max("record_ts")).scalar()
    outcome = (
        when(col("rescued_ts") <= deadline, "rescued")
        .when(greatest("rescued_ts", stream_time) > deadline, "expired")
        .otherwise("waiting")
    )
    return (
        Timeline(next_version_intervals, ["product_id"])
        .join(pending, "record_ts", next_version_columns, "left")
        .withColumn("outcome", outcome)
    )

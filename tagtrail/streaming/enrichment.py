"""Join the session event stream with the product changelog stream.

Only lookups produce output, at most one record each. A product change never emits or updates a record, and a
lookup without an active product is dropped. The jobs differ in which product version a lookup is joined to.
"""

from __future__ import annotations

from dataclasses import replace
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tagtrail.operators import frames, ordered
from tagtrail.operators.enrichment import (
    attach_catalog_tags,
    attach_tags,
    get_final_catalog,
    load_catalog,
    to_tagged_records,
)
from tagtrail.operators.events import rekey_by_product
from tagtrail.sources import schemas as layouts
from tagtrail.sources.schemas import PRODUCT, SESSION_EVENT, TAGGED_LOOKUP
from tagtrail.sources.scratch import scope
from tagtrail.sources.topics import FolderTopic, Topic
from tagtrail.streaming.alignment import (
    AlignedJoin,
    MaterializedBatch,
    to_lookups_and_changes,
    read_combined_stream,
    read_typed_logs,
)
from tagtrail.streaming.products import ProductHistory
from tagtrail.streaming.quarantine import Quarantine
from tagtrail.streaming.runner import Batch, Consumer, StreamRun


class TimeSemantics(StrEnum):
    """The point in time used to select the product version for a lookup."""

    # The lookup's log timestamp. Matches the batch enrichment as long as changes arrive in timestamp order.
    RECORD = "record"
    # The maximum log timestamp so far in the lookup's partition, so a late event joins to the newer product version.
    ARRIVAL = "arrival"
    # The end of the lookup's micro-batch, for topics that advance independently and have incomparable timestamps.
    PROCESSING = "processing"


def enrich_frames(
    spark: SparkSession,
    run: StreamRun,
    *,
    sessions: Topic,
    products: Topic,
    output: Topic,
    schemas: str,
    quarantine: str | None = None,
    output_schema_id: int = TAGGED_LOOKUP.schema_id,
) -> None:
    """Run the main job: read both binary topics, enrich lookups with product tags, and write them as frames.

    A lookup is buffered while the product topic has unread records that may precede it. Corrupt frames are logged
    and skipped, and written to the ``quarantine`` folder if one is set. The schema table is reloaded for every
    micro-batch, so producers can roll out a schema while the job runs.
    """
    consumer = Consumer(spark, "enrich-frames", run)
    join = AlignedJoin(consumer)

    def decode_batch(batch: Batch) -> MaterializedBatch:
        writer_schemas = FolderTopic(schemas).read(spark, layouts.WRITER_SCHEMAS_SCHEMA)
        corrupt_filter = frames.CorruptFrameFilter()
        decoded = corrupt_filter.count(
            frames.decode_topics(batch.rows, writer_schemas, [SESSION_EVENT, PRODUCT])
        )
        incoming = MaterializedBatch(
            to_lookups_and_changes(decoded, skipped=frames.corrupt_frame_struct())
        )
        corrupt_filter.report()
        if quarantine:
            Quarantine(spark, quarantine).add(incoming.skipped, batch.commit)
        return incoming

    def enrich_batch(batch: Batch) -> None:
        if ready := join.release(
            None if batch.is_closing else decode_batch(batch), batch.commit
        ):
            tagged = to_tagged_records(attach_tags(ready.lookups, ready.products))
            output.append(
                frames.encode(
                    tagged, replace(TAGGED_LOOKUP, schema_id=output_schema_id)
                ),
                batch.commit,
            )

    consumer.process(
        read_combined_stream(
            consumer, sessions, layouts.FRAMES_SCHEMA, products, layouts.FRAMES_SCHEMA
        ),
        enrich_batch,
        closes=True,
    )


def enrich_events(
    spark: SparkSession,
    run: StreamRun,
    *,
    sessions: Topic,
    products: Topic,
    output: Topic,
    clock: TimeSemantics = TimeSemantics.RECORD,
) -> None:
    """Read both typed logs and append each lookup with its product's tags as of the time selected by ``clock``.

    With record or arrival time, a lookup is buffered while the product topic has unread records that may precede it.
    Arrival time also adds an ``arrival_ts`` column. With processing time nothing is buffered, and the output
    includes ``version_offset``, the offset of the matched product change.
    """
    consumer = Consumer(spark, f"enrich-by-{clock}-time", run)
    records = to_lookups_and_changes(
        read_typed_logs(consumer, sessions, products), clock == TimeSemantics.ARRIVAL
    )
    if clock == TimeSemantics.PROCESSING:
        _enrich_at_processing_time(consumer, records, output)
        return
    timestamp_columns = ["arrival_ts"] if clock == TimeSemantics.ARRIVAL else []
    join = AlignedJoin(consumer, *timestamp_columns)
    stream_times = PartitionStreamTimes(consumer)

    def enrich_batch(batch: Batch) -> None:
        incoming = MaterializedBatch.of(batch)
        if incoming and timestamp_columns:
            incoming.lookups = stream_times.stamp(
                incoming.lookups, batch.commit
            ).filter(col("product_id").isNotNull())
        if ready := join.release(incoming, batch.commit):
            output.append(
                to_tagged_records(
                    attach_tags(ready.lookups, ready.products, join.at),
                    *timestamp_columns,
                ),
                batch.commit,
            )

    consumer.process(records, enrich_batch, closes=True)


def _enrich_at_processing_time(
    consumer: Consumer, records: DataFrame, output: Topic
) -> None:
    history = ProductHistory(consumer)

    def enrich_batch(batch: Batch) -> None:
        incoming = MaterializedBatch(batch.rows)
        timeline = history.advance(
            incoming.changes,
            batch.commit,
            incoming.lookups,
            at=lit(None).cast("timestamp"),
        )
        catalog = get_final_catalog(timeline).withColumnRenamed(
            "log_offset", "version_offset"
        )
        tagged = attach_catalog_tags(incoming.lookups, catalog, "version_offset")
        output.append(to_tagged_records(tagged, "version_offset"), batch.commit)

    consumer.process(records, enrich_batch)


def enrich_preloaded(
    spark: SparkSession,
    run: StreamRun,
    *,
    sessions: Topic,
    products: Topic,
    output: Topic,
) -> None:
    """Load the whole product changelog first, then enrich the session stream against that static catalog."""
    consumer = Consumer(spark, "enrich-preloaded", run)

    def enrich_batch(batch: Batch) -> None:
        output.append(
            to_tagged_records(attach_catalog_tags(batch.rows, catalog)), batch.commit
        )

    with scope():
        catalog = load_catalog(products.read(spark, layouts.PRODUCT_CHANGES_SCHEMA))
        consumer.process(
            rekey_by_product(consumer.read(sessions, layouts.SESSION_EVENTS_SCHEMA)),
            enrich_batch,
        )


class PartitionStreamTimes:
    """Tracks the stream time of each session partition, defined as the maximum log timestamp seen so far."""

    def __init__(self, consumer: Consumer):
        self._table = consumer.state(
            "partition-times", "log_partition bigint, record_ts timestamp"
        )

    def stamp(self, events: DataFrame, commit_id: str) -> DataFrame:
        """Add ``arrival_ts``, the running maximum log timestamp in the event's partition, in offset order."""
        previous_times = self._table.read(before=commit_id)
        combined = events.unionByName(previous_times, allowMissingColumns=True)
        self._table.replace(
            combined.groupBy("log_partition").agg(
                F.max("record_ts").alias("record_ts")
            ),
            commit_id,
        )
        flagged = combined.withColumn("is_new", col("log_offset").isNotNull()).fillna(
            0, ["log_offset", "row_id"]
        )
        order_by = ["is_new", "log_offset", "row_id"]
        with_arrival_ts = ordered.scan(
            flagged,
            ["log_partition"],
            order_by,
            arrival_ts=ordered.RunningMax("record_ts"),
        )
        return with_arrival_ts.filter("is_new").drop("is_new")

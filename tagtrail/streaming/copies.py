"""Remove the duplicates that at-least-once delivery introduces into the session stream.

A redelivered record has the same log position as the original. A producer retry has the same payload at a new one.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    lit,
    pmod,
    shiftright,
)

from tagtrail.functions.times import log_date, shift_timestamp
from tagtrail.operators import offsets, ordered
from tagtrail.sources.files import Folder
from tagtrail.sources.schemas import (
    EVENT_ORDER,
    POSITION_COLUMNS,
    SESSION_EVENT,
    SESSION_EVENTS_SCHEMA,
)
from tagtrail.sources.scratch import materialize, materialize_if_large
from tagtrail.sources.stored import Clustering
from tagtrail.sources.topics import Topic
from tagtrail.streaming.runner import Batch, Consumer, StreamRun

BLOCK_BITS = 6
# Adjacent offset blocks are read together, so each slot clusters 2**SLOT_BITS of them.
SLOT_BITS = 10
PAYLOAD_COLUMNS = ["record_key", *SESSION_EVENT.columns]


class SeenPositions:
    """A bitmap of the log positions a consumer has seen, used to detect redeliveries however late they arrive."""

    def __init__(self, consumer: Consumer):
        schema = "log_partition bigint, block bigint, seen bigint"
        clustering = Clustering(["block"], shiftright("block", SLOT_BITS))
        self._table = consumer.state(
            "seen-positions", schema, ["log_partition", "block"], clustering
        )

    def first_sightings(self, df: DataFrame, commit_id: str) -> DataFrame:
        """Deduplicate records within the batch and against earlier batches, and mark their positions as seen."""
        keys = self._table.keys
        mask = call_function(
            "shiftleft",
            lit(1).cast("bigint"),
            pmod("log_offset", 1 << BLOCK_BITS).cast("int"),
        )
        records = materialize(df.distinct(), "records")
        with_bits = records.withColumns(
            {"block": shiftright("log_offset", BLOCK_BITS), "bit": mask}
        )
        existing = materialize_if_large(
            self._table.read(before=commit_id, only=with_bits.select(*keys)),
            "known-blocks",
        )
        merged = (
            existing.union(with_bits.select(*keys, "bit"))
            .groupBy(*keys)
            .agg(bit_or("seen").alias("seen"))
        )
        self._table.merge(merged, commit_id)
        is_unseen = coalesce("seen", lit(0)).bitwiseAND(col("bit")) == 0
        return (
            with_bits.join(existing, keys, "left")
            .filter(is_unseen)
            .select(*records.columns)
        )


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Read the records written by ``archive_events``, including the ``log_date`` partition column."""
    return spark.read.schema(f"{SESSION_EVENTS_SCHEMA}, log_date date").parquet(archive)


def archive_events(
    spark: SparkSession, run: StreamRun, *, sessions: Topic, archive: str
) -> None:
    """Archive each record of the session stream exactly once, partitioned by log date.

    The archive itself is the deduplication state: each batch is anti-joined against the dates and offsets it covers.
    Redeliveries are therefore dropped however late they arrive, and retrying a partially written batch appends only
    the missing records.
    """
    folder = Folder(spark, archive)
    folder.create()

    def process_batch(batch: Batch) -> None:
        df = batch.rows.select("*", log_date())
        records = df.distinct()
        if folder.names():
            dates, min_offset, max_offset = df.agg(
                collect_set("log_date"), F.min("log_offset"), F.max("log_offset")
            ).first()
            in_range = col("log_date").isin(dates) & col("log_offset").between(
                min_offset, max_offset
            )
            records = records.join(
                read_archive(spark, archive).filter(in_range),
                list(POSITION_COLUMNS),
                "anti",
            )
        records.write.parquet(archive, mode="append", partitionBy="log_date")

    consumer = Consumer(spark, "archive", run)
    consumer.process(consumer.read(sessions, SESSION_EVENTS_SCHEMA), process_batch)


def drop_retries(
    spark: SparkSession,
    run: StreamRun,
    *,
    sessions: Topic,
    output: Topic,
    span: timedelta = timedelta(minutes=10),
) -> None:
    """Forward session events, dropping those with the same key and payload as an event at most ``span`` earlier.

    Redelivered records are dropped however late they arrive. New records must arrive in timestamp order, since state
    retains only the last ``span`` of payloads. Records with the latest timestamp are buffered until the next batch,
    which may contain a duplicate that has the same timestamp but sorts before them.
    """
    consumer = Consumer(spark, "drop-retries", run)
    seen_positions = SeenPositions(consumer)
    recent_state = consumer.state(
        "recent", f"{SESSION_EVENTS_SCHEMA}, is_decided boolean"
    )
    events = consumer.read(sessions, SESSION_EVENTS_SCHEMA).filter(~col("is_tombstone"))

    def process_batch(batch: Batch) -> None:
        new_records = (
            batch.rows
            if batch.is_closing
            else seen_positions.first_sightings(batch.rows, batch.commit)
        )
        # The new records are already materialized and deduplicated, and do not overlap with the recent state.
        records = new_records.withColumn("is_decided", lit(False)).unionByName(
            recent_state.read(before=batch.commit)
        )
        _, stream_time = offsets.get_time_range(records)
        is_ready = (col("record_ts") < stream_time) | lit(batch.is_closing)
        is_retry = col("copy_ts").isNotNull() & (
            col("record_ts") <= shift_timestamp("copy_ts", span)
        )
        with_prev_ts = ordered.scan(
            records, PAYLOAD_COLUMNS, EVENT_ORDER, copy_ts=ordered.lag("record_ts")
        )
        output.append(
            with_prev_ts.filter(is_ready & ~col("is_decided") & ~is_retry).select(
                *events.columns
            ),
            batch.commit,
        )
        retained = records.filter(
            col("record_ts") >= shift_timestamp(stream_time, -span)
        )
        recent_state.replace(
            retained.withColumn("is_decided", col("is_decided") | is_ready),
            batch.commit,
        )

    consumer.process(events, process_batch, closes=True)

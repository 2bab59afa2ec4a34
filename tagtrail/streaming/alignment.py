"""Align the session stream with the product changelog, regardless of their throughput and batch limits.

When the session stream is ahead, lookups are buffered until the changelog passes their timestamps or has no
backlog. When the changelog is ahead, lookups are joined to the matching versions in the product history. As long
as changes arrive in effective-time order, every lookup gets the same result as in a batch replay.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from tagtrail.functions.event_types import LOOKUP, has_type
from tagtrail.functions.times import from_micros
from tagtrail.operators import frames
from tagtrail.operators.events import with_product_id, with_session_id
from tagtrail.operators.timeline import Timeline
from tagtrail.sources.files import Folder
from tagtrail.sources.schemas import (
    ENVELOPE_COLUMNS,
    ENVELOPE_SCHEMA,
    PRODUCT,
    PRODUCT_CHANGES_SCHEMA,
    SESSION_EVENT,
    SESSION_EVENTS_SCHEMA,
)
from tagtrail.sources.scratch import new_path
from tagtrail.sources.stored import cluster_by_hour, empty_dataframe
from tagtrail.sources.topics import Topic
from tagtrail.streaming.products import ProductHistory
from tagtrail.streaming.runner import Batch, Consumer

PRODUCT_INPUT_INDEX = 1
SKIPPED = "skipped"
LOOKUPS_SCHEMA = f"{ENVELOPE_SCHEMA}, product_id string, session_id string, event_time string, row_id bigint"


def read_combined_stream(
    consumer: Consumer,
    sessions: Topic,
    session_schema: str,
    products: Topic,
    product_schema: str,
) -> DataFrame:
    """Union both topics into one stream, so that a single checkpoint tracks progress for both."""
    events = consumer.read(sessions, session_schema)
    changes = consumer.read(products, product_schema, consumer.run.product_batch_limit)
    return frames.union_topics({SESSION_EVENT: events, PRODUCT: changes})


def read_typed_logs(consumer: Consumer, sessions: Topic, products: Topic) -> DataFrame:
    return read_combined_stream(
        consumer, sessions, SESSION_EVENTS_SCHEMA, products, PRODUCT_CHANGES_SCHEMA
    )


def to_lookups_and_changes(
    records: DataFrame, keep_other_events: bool = False, skipped: Column | None = None
) -> DataFrame:
    """Select the rows and columns of both logs that the join needs. Other events, if kept, have no product ID.

    Records where ``skipped`` is not null are routed to the ``SKIPPED`` topic and passed through with that value.
    """
    records = records.withColumn(
        SKIPPED, lit(None).cast("boolean") if skipped is None else skipped
    )
    records = records.withColumn(
        "topic", when(col(SKIPPED).isNull(), col("topic")).otherwise(SKIPPED)
    )
    has_product_id = col("product_id").isNotNull()
    join_input = with_product_id(records, wanted=has_type(LOOKUP))
    if not keep_other_events:
        join_input = join_input.filter(
            (col("topic") != SESSION_EVENT.topic) | has_product_id
        )
    return with_session_id(join_input, wanted=has_product_id).select(
        "topic",
        *ENVELOPE_COLUMNS,
        when(col("topic") == PRODUCT.topic, col("record_key")).alias("record_key"),
        "is_tombstone",
        "tags",
        "product_id",
        "session_id",
        "event_time",
        SKIPPED,
    )


class MaterializedBatch:
    """A batch of ``to_lookups_and_changes`` output, materialized so that it is read and decoded only once.

    ``lookups`` has a ``row_id`` that is unique even across duplicate records. ``changes`` is None if there are none.
    """

    def __init__(self, df: DataFrame):
        with_row_ids = df.withColumn("row_id", monotonically_increasing_id())
        self._folder = Folder(df.sparkSession, new_path(df.sparkSession, "batch"))
        with_row_ids.write.parquet(self._folder.path, partitionBy="topic")
        self._schema = StructType(
            [field for field in with_row_ids.schema if field.name != "topic"]
        )
        self._topics = {name.removeprefix("topic=") for name in self._folder.names()}
        self.has_lookups = SESSION_EVENT.topic in self._topics
        self.lookups = self._read(SESSION_EVENT.topic).select(
            *StructType.fromDDL(LOOKUPS_SCHEMA).names
        )
        self.changes = (
            self._read(PRODUCT.topic) if PRODUCT.topic in self._topics else None
        )

    @classmethod
    def of(cls, batch: Batch) -> MaterializedBatch | None:
        """Materialize the batch, or return None at the end of the input."""
        return None if batch.is_closing else cls(batch.rows)

    @property
    def skipped(self) -> DataFrame:
        return self._read(SKIPPED).select(f"{SKIPPED}.*")

    def _read(self, topic: str) -> DataFrame:
        """Read one topic's partition directly, so that the planner uses its size rather than the whole batch's."""
        spark = self._folder.spark
        partition_folder = self._folder / f"topic={topic}"
        if topic not in self._topics:
            return empty_dataframe(spark, self._schema)
        return spark.read.schema(self._schema).parquet(partition_folder.path)


class ReadyLookups(NamedTuple):
    """Lookups that no unread change can precede, with the product versions from the earliest lookup onward."""

    lookups: DataFrame
    products: Timeline


class AlignedJoin:
    """Join state for a consumer that uses ``read_combined_stream``. ``at`` names the lookup timestamp column.

    While the product topic has a backlog, the watermark (stored as ``horizon``) is the timestamp, in microseconds,
    reached by the slowest product partition in a batch. Lookups at or after it are buffered. They are written once,
    and each batch reads those between the previous watermark and its own. Without a backlog there is no watermark
    and nothing is buffered.
    """

    def __init__(self, consumer: Consumer, at: str = "record_ts"):
        self.at = at
        self._consumer = consumer
        self._history = ProductHistory(consumer)
        self._horizon = consumer.value("horizon")
        schema = f"{LOOKUPS_SCHEMA}, held_by string" + (
            "" if at in ENVELOPE_COLUMNS else f", {at} timestamp"
        )
        self._held = consumer.state(
            "held-lookups", schema, ["held_by", "row_id"], cluster_by_hour(at)
        )

    def release(
        self, batch: MaterializedBatch | None, commit_id: str
    ) -> ReadyLookups | None:
        """Process a batch and return the lookups that are ready to join.

        Pass None at the end of the input to flush the buffer. Returns None if the input ends with nothing buffered.
        """

        def compute_watermark(prev_watermark: int | None) -> int | None:
            if batch is None or not self._consumer.has_unread(PRODUCT_INPUT_INDEX):
                return None
            if batch.changes is None:
                return prev_watermark or 0
            partition_max_ts = batch.changes.groupBy("log_partition").agg(
                F.max("record_ts").alias("latest")
            )
            return max(
                prev_watermark or 0,
                partition_max_ts.agg(unix_micros(F.min("latest"))).first()[0],
            )

        prev_watermark, watermark = self._horizon.settle(commit_id, compute_watermark)
        is_ready = (
            lit(True) if watermark is None else col(self.at) < from_micros(watermark)
        )
        ready = batch and batch.lookups.filter(is_ready)
        if prev_watermark is not None:
            buffered = self._held.read_writes(
                before=commit_id,
                where=(col(self.at) >= from_micros(prev_watermark)) & is_ready,
            )
            ready = (
                ready.unionByName(buffered.drop("held_by"))
                if batch
                else buffered.drop("held_by")
            )
            if watermark is None:
                self._held.replace(buffered.limit(0), commit_id)
        if watermark is not None and batch.has_lookups:
            self._held.merge(
                batch.lookups.filter(~is_ready).withColumn("held_by", lit(commit_id)),
                commit_id,
            )
        if ready is None:
            return None
        return ReadyLookups(
            ready,
            self._history.advance(
                batch and batch.changes, commit_id, ready, col(self.at)
            ),
        )

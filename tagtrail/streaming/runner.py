"""Run streaming queries, managing checkpoints, state, triggers and graceful shutdown."""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tagtrail.session import configured
from tagtrail.sources import scratch
from tagtrail.sources.files import Folder
from tagtrail.sources.stored import Clustering, StoredTable, empty_dataframe
from tagtrail.sources.topics import CheckpointProgress, Topic

STOP_CHECK_SECONDS = 0.05


@dataclass(frozen=True)
class StreamRun:
    """Run configuration for a streaming job.

    Attributes:
        application_id: The consumer group. Runs share a checkpoint only if they have the same job and id.
        checkpoints: Root directory for checkpoints and state. Defaults to ``spark.checkpoint.dir``. One of
            the two must be set, since the next run could not resume otherwise.
        follow: Poll for new records until ``stop`` is set, instead of exiting after the available ones.
        poll_interval: The trigger interval when ``follow`` is enabled.
        batch_limit: Maximum number of files or Kafka records to read from a topic per micro-batch. The
            remainder is read in later batches.
        product_batch_limit: Overrides the limit for the product topic in a two-topic join; 0 means unlimited.
        end_of_input: No more records will arrive, so pending state is flushed at the end of the run.
        stop: Set from any thread to stop the run after the in-flight batch.
        stop_timeout: How long to wait for that batch. On timeout it is aborted and the next run reprocesses it.
    """

    application_id: str = "tagtrail"
    checkpoints: str | None = None
    follow: bool = False
    poll_interval: timedelta = timedelta(milliseconds=250)
    batch_limit: int | None = None
    product_batch_limit: int | None = None
    end_of_input: bool = False
    stop: threading.Event = field(default_factory=threading.Event)
    stop_timeout: timedelta = timedelta(minutes=2)


@dataclass(frozen=True)
class Batch:
    """A micro-batch with a unique ``commit`` id. Retries have the same rows and the same id."""

    rows: DataFrame
    commit: str
    is_closing: bool = False


class CheckpointedBatchValue:
    """An optional integer computed once per batch. Retries reuse the value from the first attempt.

    The value is encoded in the name of an empty directory, so reads and writes do not trigger a Spark job.
    """

    def __init__(self, folder: Folder):
        self._folder = folder
        self._written: list[Folder] = []

    def settle(
        self, commit_id: str, update_fn: Callable[[int | None], int | None]
    ) -> tuple[int | None, int | None]:
        """Return the previous and current batch values, persisting ``update_fn(previous)`` on the first attempt."""
        sequence_number, previous = -1, None
        for name in self._folder.names()[-2:]:
            sequence_number, stored_commit_id, raw_value = name.split("_")
            value = int(raw_value) if raw_value else None
            if stored_commit_id == commit_id:
                return previous, value
            previous = value
        value = update_fn(previous)
        self._written.append(
            self._folder
            / f"{int(sequence_number) + 1:012d}_{commit_id}_{'' if value is None else value}"
        )
        self._written[-1].create()
        while len(self._written) > 2:
            self._written.pop(0).remove()
        return previous, value


class Consumer:
    """A stream consumer for one job and application id, with its own checkpoint directory."""

    def __init__(self, spark: SparkSession, job_name: str, run: StreamRun):
        self.spark = spark
        self.run = run
        self._inputs: list[tuple[Topic, int | None]] = []
        checkpoint_root = run.checkpoints or spark.conf.get(
            "spark.checkpoint.dir", None
        )
        if not checkpoint_root:
            raise ValueError(
                "name a folder for the job's progress, in checkpoints or in spark.checkpoint.dir"
            )
        self._folder = Folder(
            spark, f"{checkpoint_root}/{run.application_id}/{job_name}"
        )

    def read(
        self, topic: Topic, schema: str, batch_limit: int | None = None
    ) -> DataFrame:
        """Stream a topic, defaulting to the run's batch limit. Multiple sources must be unioned in read order."""
        limit = self.run.batch_limit if batch_limit is None else batch_limit
        self._inputs.append((topic, limit))
        return topic.read_stream(self.spark, schema, limit)

    def has_unread(self, source_index: int) -> bool:
        """Return whether the source at this zero-based index has records beyond the current batch."""
        topic, batch_limit = self._inputs[source_index]
        return topic.has_unread(
            self.spark,
            (
                CheckpointProgress(self._folder / "progress", source_index)
                if batch_limit
                else None
            ),
        )

    def state(
        self,
        name: str,
        schema: str,
        keys: Sequence[str] = (),
        clustering: Clustering | None = None,
    ) -> StoredTable:
        """Return a state table with the same lifetime as the consumer's checkpoint."""
        return StoredTable(
            self.spark, f"{self._folder.path}/state/{name}", schema, keys, clustering
        )

    def value(self, name: str) -> CheckpointedBatchValue:
        """Return a per-batch value with the same lifetime as the consumer's checkpoint."""
        return CheckpointedBatchValue(self._folder / "values" / name)

    def process(
        self,
        stream_df: DataFrame,
        handler: Callable[[Batch], None],
        closes: bool = False,
    ) -> None:
        """Call ``handler`` for each micro-batch. The batch is committed after it returns; an error fails the run.

        If ``closes`` is set, the handler also receives a final empty batch at the end of the input.
        """
        consumer_id = self._identity()

        def process_batch(
            batch_df: DataFrame, batch_id: int, is_closing: bool = False
        ) -> None:
            commit_id = (
                f"batch-{consumer_id}-{batch_id:09d}{'-closing' if is_closing else ''}"
            )
            with scratch.scope():
                handler(Batch(batch_df, commit_id, is_closing))

        with configured(self.spark):
            self._execute(stream_df.writeStream.foreachBatch(process_batch))
            if closes and self.run.end_of_input and not self.run.stop.is_set():
                committed_ids = [
                    int(name)
                    for name in (self._folder / "progress" / "commits").names()
                ]
                process_batch(
                    empty_dataframe(self.spark, stream_df.schema),
                    max(committed_ids, default=-1) + 1,
                    is_closing=True,
                )

    def _identity(self) -> str:
        """Return the consumer id, generated on the first run so a fresh checkpoint never reuses commit ids."""
        folder = self._folder / "identity"
        if not folder.names():
            (folder / uuid.uuid4().hex[:12]).create()
        return folder.names()[0]

    def _execute(self, writer: DataStreamWriter) -> None:
        if self.run.follow:
            writer = writer.trigger(
                processingTime=f"{self.run.poll_interval.total_seconds():f} seconds"
            )
        else:
            writer = writer.trigger(availableNow=True)
        query = writer.option(
            "checkpointLocation", f"{self._folder.path}/progress"
        ).start()
        try:
            while not query.awaitTermination(STOP_CHECK_SECONDS):
                if self.run.stop.is_set():
                    self._finish_batch(query)
                    query.stop()
        finally:
            if query.isActive:
                query.stop()

    def _finish_batch(self, query: StreamingQuery) -> None:
        """Wait up to ``stop_timeout`` for any in-flight batch to be written and committed."""

        def get_progress_timestamp() -> str | None:
            progress = query.lastProgress
            return progress and progress.timestamp

        deadline = time.monotonic() + self.run.stop_timeout.total_seconds()
        initial_timestamp = get_progress_timestamp()
        while (
            query.isActive
            and query.status["isTriggerActive"]
            and get_progress_timestamp() == initial_timestamp
        ):
            if time.monotonic() > deadline:
                return
            time.sleep(STOP_CHECK_SECONDS)

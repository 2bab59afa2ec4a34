"""Topics used as streaming sources and sinks, backed by Parquet folders or Kafka."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tagtrail.sources.files import Folder
from tagtrail.sources.schemas import FRAMES_SCHEMA, POSITION_COLUMNS

# By default a file stream ignores files that are a week older than the newest it has seen.
MAX_FILE_AGE = "36500d"


class CheckpointProgress(NamedTuple):
    """The read progress of a streaming source, identified by its checkpoint folder and source index."""

    checkpoint: Folder
    source: int

    def files(self) -> set[str]:
        """Return all input files up to and including the current batch. A compacted entry covers all earlier ones."""
        source_log = self.checkpoint / "sources" / str(self.source)
        files = set()
        for name in sorted(
            source_log.names(), key=lambda name: -int(name.removesuffix(".compact"))
        ):
            files.update(
                json.loads(line)["path"] for line in (source_log / name).lines()[1:]
            )
            if name.endswith(".compact"):
                break
        return files

    def offsets(self) -> str:
        """Return the source's end offsets for the current batch as JSON, skipping the version and metadata lines."""
        offset_log = self.checkpoint / "offsets"
        return (offset_log / max(offset_log.names(), key=int)).lines()[2 + self.source]


@dataclass(frozen=True)
class FolderTopic:
    """A log stored as a Parquet table whose rows include their log position. Any Parquet reader can open it.

    ``is_filling`` signals that a backfill is in progress, so the available files do not reach the end of the log.
    """

    path: str
    is_filling: bool = False

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read all records written so far."""
        return (
            spark.read.schema(schema)
            .parquet(self.path)
            .select(*StructType.fromDDL(schema).names)
        )

    def read_stream(
        self, spark: SparkSession, schema: str, batch_limit: int | None = None
    ) -> DataFrame:
        """Stream from the earliest record, with at most ``batch_limit`` files per micro-batch."""
        reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
        if batch_limit:
            reader = reader.option("maxFilesPerTrigger", batch_limit)
        return reader.parquet(self.path, recursiveFileLookup=True)

    def has_unread(
        self, spark: SparkSession, progress: CheckpointProgress | None
    ) -> bool:
        """Check for a backlog after the current batch. Without ``progress``, assume it read all available files."""
        if self.is_filling or progress is None:
            return self.is_filling
        available_files = (
            spark.read.schema(FRAMES_SCHEMA)
            .parquet(self.path, recursiveFileLookup=True)
            .inputFiles()
        )
        return not progress.files().issuperset(available_files)

    def append_in_order(self, records: DataFrame, commit_id: str) -> bool:
        """Append the records so that reading the files in name order preserves each partition's source order."""
        return self.append(records.orderBy(*POSITION_COLUMNS), commit_id)

    def append(self, records: DataFrame, commit_id: str) -> bool:
        """Append the records atomically. Return False without writing if the commit already exists.

        Multiple jobs may append to a topic. Spark's file sink would silently skip a second job's batches.
        """
        folder = Folder(records.sparkSession, self.path)
        name = f"commit={commit_id}"
        if (folder / name).exists():
            return False
        folder.publish(name, records)
        return True


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic of binary frames. Needs Spark's Kafka connector; writes are at least once."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self, batch_limit: int | None = None) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        if batch_limit:
            options["maxOffsetsPerTrigger"] = str(batch_limit)
        return {**options, **self.options}

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            **self.options,
        }

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read all records still retained by the brokers."""
        _require_frames(schema == FRAMES_SCHEMA)
        return from_kafka_rows(
            spark.read.format("kafka").options(**self.reader_options()).load()
        )

    def read_stream(
        self, spark: SparkSession, schema: str, batch_limit: int | None = None
    ) -> DataFrame:
        """Stream from the earliest offsets, with at most ``batch_limit`` records per micro-batch."""
        _require_frames(schema == FRAMES_SCHEMA)
        return from_kafka_rows(
            spark.readStream.format("kafka")
            .options(**self.reader_options(batch_limit))
            .load()
        )

    def has_unread(
        self, spark: SparkSession, progress: CheckpointProgress | None
    ) -> bool:
        """Check for a backlog after the current batch. Without ``progress``, assume it read all available records."""
        if progress is None:
            return False
        options = {**self.reader_options(), "startingOffsets": progress.offsets()}
        return not spark.read.format("kafka").options(**options).load().isEmpty()

    def append_in_order(self, records: DataFrame, commit_id: str) -> bool:
        """Write each record to its ``log_partition``. Preserving order requires a single producer per partition."""
        sorted_records = records.repartition("log_partition").sortWithinPartitions(
            *POSITION_COLUMNS
        )
        kafka_rows = to_kafka_rows(
            sorted_records, col("log_partition").cast("int").alias("partition")
        )
        kafka_rows.write.format("kafka").options(**self.writer_options()).save()
        return True

    def append(self, records: DataFrame, commit_id: str) -> bool:
        """Append the records and wait for all replicas to acknowledge. Retrying a commit writes duplicates."""
        to_kafka_rows(records).write.format("kafka").options(
            **self.writer_options()
        ).save()
        return True


Topic = FolderTopic | KafkaTopic


def open_topic(location: str) -> Topic:
    """Open ``kafka://host:port[,host:port]/name[?option=value&...]`` as a Kafka topic, anything else as a folder."""
    url = urlsplit(location)
    if url.scheme == "kafka":
        return KafkaTopic(url.netloc, url.path.lstrip("/"), dict(parse_qsl(url.query)))
    return FolderTopic(location)


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the binary frame schema."""
    return df.select(
        col("partition").cast("bigint").alias("log_partition"),
        col("offset").alias("log_offset"),
        col("timestamp").alias("record_ts"),
        col("key").alias("record_key"),
        col("value").alias("record_value"),
    )


def to_kafka_rows(frames: DataFrame, *extra_columns: Column) -> DataFrame:
    """Map frames to the Kafka sink schema. Kafka assigns new log positions, partitioning by key if present."""
    _require_frames("record_value" in frames.columns)
    return frames.select(
        col("record_key").alias("key"),
        col("record_value").alias("value"),
        *extra_columns,
    )


def _require_frames(is_framed: bool) -> None:
    if not is_framed:
        raise ValueError(
            "a Kafka topic holds binary frames; use a job that decodes and encodes them"
        )

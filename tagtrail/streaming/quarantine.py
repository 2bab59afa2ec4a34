"""Quarantine the corrupt frames that streaming jobs skip, and redrive those that can be decoded later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tagtrail.operators import frames
from tagtrail.sources.files import Folder
from tagtrail.sources.schemas import (
    ENVELOPE_COLUMNS,
    FRAMES_SCHEMA,
    POSITION_COLUMNS,
    PRODUCT,
    SESSION_EVENT,
)
from tagtrail.sources.scratch import materialize
from tagtrail.sources.stored import new_commit_id
from tagtrail.sources.topics import FolderTopic

CORRUPT_FRAMES_SCHEMA = (
    f"topic string, {FRAMES_SCHEMA}, reason string, schema_id bigint"
)
RECORD_TYPES = (SESSION_EVENT, PRODUCT)


class Quarantine:
    """Dead-letter folder storing each corrupt frame once, with its topic, position, raw bytes and failure reason."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._topic = FolderTopic(path)
        Folder(spark, path).create()

    def read(self) -> DataFrame:
        return self._topic.read(self._spark, CORRUPT_FRAMES_SCHEMA)

    def add(self, corrupt_frames: DataFrame, commit_id: str) -> None:
        """Append the frames that are not already quarantined. ``corrupt_frames`` should be cheap to recompute."""
        min_offset, max_offset = corrupt_frames.agg(
            F.min("log_offset"), F.max("log_offset")
        ).first()
        if min_offset is not None:
            existing_in_range = self.read().filter(
                col("log_offset").between(min_offset, max_offset)
            )
            self._topic.append(
                corrupt_frames.distinct().join(
                    existing_in_range, ["topic", *POSITION_COLUMNS], "anti"
                ),
                commit_id,
            )

    def redrive(self, writer_schemas: DataFrame, retry_path: str) -> DataFrame:
        """Retry decoding all frames, and idempotently append the recovered ones to the topic ``<retry_path>/<topic>``.

        Recovered frames keep their keys and positions and are re-encoded with the current schema. The quarantine is
        not modified. Returns every frame with its ``first_reason`` and ``final_reason``. For a recovered frame,
        ``final_reason`` is null and ``record_value`` is the re-encoded value.
        """
        quarantined = self.read().withColumnRenamed("reason", "first_reason")
        decoded = materialize(
            frames.decode_topics(
                quarantined, writer_schemas, RECORD_TYPES, "first_reason"
            ),
            "redriven",
        )
        decoded = decoded.withColumns(
            {"record_key": col("raw_key"), "record_value": col("raw_value")}
        )
        for record_type in RECORD_TYPES:
            is_recovered = (col("topic") == record_type.topic) & col("reason").isNull()
            value = when(is_recovered, frames.encode_frame(record_type)).otherwise(
                col("record_value")
            )
            decoded = decoded.withColumn("record_value", value)
            retry_topic = FolderTopic(f"{retry_path}/{record_type.topic}")
            Folder(self._spark, retry_topic.path).create()
            newly_recovered = decoded.filter(is_recovered).join(
                retry_topic.read(self._spark, FRAMES_SCHEMA),
                list(POSITION_COLUMNS),
                "anti",
            )
            if not newly_recovered.isEmpty():
                retry_topic.append(
                    newly_recovered.select(
                        *ENVELOPE_COLUMNS, "record_key", "record_value"
                    ),
                    new_commit_id(),
                )
        final_reason = col("reason").alias("final_reason")
        return decoded.select(
            "topic",
            *ENVELOPE_COLUMNS,
            "first_reason",
            final_reason,
            "record_key",
            "record_value",
        )

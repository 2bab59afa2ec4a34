"""Decode, encode and validate binary topics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, when

from tagtrail.operators import frames
from tagtrail.operators.partitioning import (
    REPARTITIONED_FRAMES_SCHEMA,
    partition_by_key,
)
from tagtrail.plans.streams import (
    new_stream_run,
    create_output_folder,
    create_output_topic,
)
from tagtrail.sources.schemas import (
    ENVELOPE_COLUMNS,
    FRAMES_SCHEMA,
    POSITION_COLUMNS,
    PRODUCT,
    SESSION_EVENT,
    TAGGED_LOOKUP,
    RecordType,
)
from tagtrail.sources.scratch import materialize, new_path
from tagtrail.sources.stored import new_commit_id
from tagtrail.sources.tables import DataLocation, Tables
from tagtrail.sources.topics import FolderTopic
from tagtrail.streaming.enrichment import enrich_frames
from tagtrail.streaming.quarantine import Quarantine


def decode_session_topic(
    spark: SparkSession, data: DataLocation, *, output: str | None = None
) -> DataFrame:
    """Decode the binary session topic and write it as a typed log. Skip corrupt frames and log their count."""
    return _decode_topic(Tables(spark, data), "session_frames", SESSION_EVENT, output)


def decode_product_topic(
    spark: SparkSession, data: DataLocation, *, output: str | None = None
) -> DataFrame:
    """Decode the binary product topic and write it as a typed changelog. Skip corrupt frames and log their count."""
    return _decode_topic(Tables(spark, data), "product_frames", PRODUCT, output)


def decode_tagged_topic(
    spark: SparkSession, data: DataLocation, *, output: str | None = None
) -> DataFrame:
    """Decode the binary enrichment output and write it as typed rows. Skip corrupt frames and log their count."""
    return _decode_topic(Tables(spark, data), "tagged_frames", TAGGED_LOOKUP, output)


def encode_session_topic(
    spark: SparkSession, data: DataLocation, *, output: str | None = None
) -> DataFrame:
    """Append typed session events to a binary topic, and report each row as encoded, tombstone or rejected."""
    return _encode_topic(Tables(spark, data).events, SESSION_EVENT, output)


def encode_product_topic(
    spark: SparkSession, data: DataLocation, *, output: str | None = None
) -> DataFrame:
    """Append the typed changelog to a binary topic, and report each row as encoded, tombstone or rejected."""
    return _encode_topic(Tables(spark, data).changes, PRODUCT, output)


def quarantine_corrupt_frames(
    spark: SparkSession, data: DataLocation, *, output: str | None = None
) -> DataFrame:
    """Quarantine undecodable records from both binary topics with their raw bytes, and report each failure reason."""
    corrupt_df = materialize(
        frames.get_corrupt_frames(_decode_both_topics(Tables(spark, data))),
        "quarantine",
        output,
    )
    value_bytes = length("record_value").cast("bigint").alias("value_bytes")
    return corrupt_df.select(
        "topic", *POSITION_COLUMNS, "reason", "schema_id", value_bytes
    )


def redrive_skipped_frames(
    spark: SparkSession,
    data: DataLocation,
    *,
    missing_ids: Sequence[int] = (300, 70001),
    output: str | None = None,
) -> DataFrame:
    """Run enrichment without the schemas in ``missing_ids``, then redrive skipped frames with the full schema table.

    Writes the ``tagged``, ``quarantine`` and ``retries`` directories under ``output``.
    """
    tables = Tables(spark, data)
    output_dir = create_output_folder(spark, output, "redrive")
    partial_schemas_path = new_path(spark, "schemas")
    tables.read("writer_schemas").filter(
        ~col("schema_id").isin(list(missing_ids))
    ).write.parquet(partial_schemas_path)
    enrich_frames(
        spark,
        new_stream_run(spark),
        sessions=tables.topic("session_frames"),
        products=tables.topic("product_frames"),
        output=FolderTopic(f"{output_dir}/tagged"),
        schemas=partial_schemas_path,
        quarantine=f"{output_dir}/quarantine",
    )
    return redrive_quarantine(
        spark,
        data,
        quarantine=f"{output_dir}/quarantine",
        retries=f"{output_dir}/retries",
    )


def redrive_quarantine(
    spark: SparkSession, data: DataLocation, *, quarantine: str, retries: str
) -> DataFrame:
    """Append a live job's quarantined frames to retry topics if they now decode, and report every frame's outcome."""
    report_df = Quarantine(spark, quarantine).redrive(
        Tables(spark, data).read("writer_schemas"), retries
    )
    return report_df.select(
        "topic",
        *ENVELOPE_COLUMNS,
        "first_reason",
        "final_reason",
        *_key_value_hex_columns(),
    )


def copartition_product_topic(
    spark: SparkSession,
    data: DataLocation,
    *,
    partitions: int = 12,
    output: str | None = None,
) -> DataFrame:
    """Repartition the binary product topic by key into a new topic, keeping each product's changes in order."""
    topic = create_output_topic(spark, output, "copartitioned")
    topic.append(
        partition_by_key(Tables(spark, data).read("product_frames"), partitions),
        new_commit_id(),
    )
    return topic.read(spark, REPARTITIONED_FRAMES_SCHEMA).select(
        col("source_partition").alias("log_partition"),
        col("source_offset").alias("log_offset"),
        "record_ts",
        col("log_partition").alias("new_partition"),
        col("log_offset").alias("new_offset"),
        *_key_value_hex_columns(),
    )


def schema_usage(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Report daily writer schema usage per binary topic, to track rollouts and detect faulty producers."""
    tables = Tables(spark, data)
    return frames.summarize_schema_usage(
        _decode_both_topics(tables), tables.read("writer_schemas")
    )


def _key_value_hex_columns() -> list[Column]:
    return [
        frames.to_hex("record_key").alias("key_hex"),
        frames.to_hex("record_value").alias("value_hex"),
    ]


def _decode_topic(
    tables: Tables, name: str, record_type: RecordType, output: str | None
) -> DataFrame:
    corrupt_filter = frames.CorruptFrameFilter()
    valid_df = corrupt_filter.skip(
        frames.decode(tables.read(name), tables.read("writer_schemas"), record_type)
    )
    materialized_df = materialize(
        frames.to_typed_log(valid_df, record_type), "decoded", output
    )
    corrupt_filter.report()
    return materialized_df


def _decode_both_topics(tables: Tables) -> DataFrame:
    logs_by_type = {
        SESSION_EVENT: tables.read("session_frames"),
        PRODUCT: tables.read("product_frames"),
    }
    return frames.decode_topics(
        frames.union_topics(logs_by_type),
        tables.read("writer_schemas"),
        list(logs_by_type),
    )


def _encode_topic(
    log_df: DataFrame, record_type: RecordType, output: str | None
) -> DataFrame:
    spark = log_df.sparkSession
    is_accepted = col("is_tombstone") | frames.is_encodable(record_type)
    topic = FolderTopic(output or new_path(spark, "encoded"))
    commit_id = new_commit_id()
    topic.append(frames.encode(log_df.filter(is_accepted), record_type), commit_id)
    written_df = frames.format_for_display(
        topic.read(spark, f"{FRAMES_SCHEMA}, commit string").filter(
            col("commit") == commit_id
        )
    )
    status = when(col("value_hex").isNull(), "tombstone").otherwise("encoded")
    rejected_df = log_df.filter(~is_accepted).select(
        *POSITION_COLUMNS, "record_key", lit("rejected").alias("status")
    )
    report_df = written_df.select(
        *POSITION_COLUMNS, "record_key", status.alias("status"), "value_hex"
    )
    return report_df.unionByName(rejected_df, allowMissingColumns=True)

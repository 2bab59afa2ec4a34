"""Read, filter and validate session events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tagtrail.functions.event_types import CART, LOOKUP, PURCHASE, SEARCH, SIGN_IN
from tagtrail.operators import events, quality
from tagtrail.sources.schemas import POSITION_COLUMNS, SESSION_EVENT
from tagtrail.sources.scratch import materialize
from tagtrail.sources.tables import DataLocation, Tables


def filter_event_type(
    spark: SparkSession,
    data: DataLocation,
    *,
    event_types: Sequence[str] = (LOOKUP, SEARCH, CART, PURCHASE, SIGN_IN),
    output: str | None = None,
) -> DataFrame:
    """Write events unchanged to one partition per requested type. Matching ignores case and surrounding whitespace."""
    routed_df = events.route_by_type(Tables(spark, data).events, event_types)
    materialized_df = materialize(routed_df, "routes", output, partition_by="route")
    return materialized_df.select(
        "route", *POSITION_COLUMNS, "record_key", *SESSION_EVENT.columns
    )


def extract_metadata_fields(
    spark: SparkSession,
    data: DataLocation,
    *,
    fields: Sequence[str] = ("product_id", "session_id", "channel"),
) -> DataFrame:
    """Extract the given fields from each event's metadata, along with the format each was written in."""
    return events.select_metadata_fields(
        _read_non_tombstone_events(spark, data), POSITION_COLUMNS, fields
    )


def extract_json_field(
    spark: SparkSession, data: DataLocation, *, field: str = "product_id"
) -> DataFrame:
    """Return the value of ``field`` for events whose metadata contains it as JSON."""
    return _extract_field_values(spark, data, field, "json")


def extract_key_value_field(
    spark: SparkSession, data: DataLocation, *, field: str = "product_id"
) -> DataFrame:
    """Return the value of ``field`` for events whose metadata contains it as a key-value pair."""
    return _extract_field_values(spark, data, field, "pair")


def extract_bare_value(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return events whose metadata is a single token, which serves as both the product ID and the session ID."""
    return _extract_field_values(spark, data, "value", "bare")


def resolve_session_id(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Resolve the session ID and product ID for events of every type."""
    resolved_df = events.with_session_id(
        events.with_product_id(_read_non_tombstone_events(spark, data))
    )
    return resolved_df.select(*POSITION_COLUMNS, "session_id", "product_id")


def rekey_by_product(
    spark: SparkSession, data: DataLocation, *, event_type: str = LOOKUP
) -> DataFrame:
    """Return the join input: lookups that reference a product, with their product and session IDs."""
    return events.rekey_by_product(Tables(spark, data).events, event_types=[event_type])


def validate_session_events(
    spark: SparkSession, data: DataLocation, *, output: str | None = None
) -> DataFrame:
    """Validate each event, parse its client timestamp, and write it to ``status=clean`` or ``status=quarantine``."""
    validated_df = quality.validate_events(Tables(spark, data).events)
    status = when(col("verdict") == quality.VALID, "clean").otherwise("quarantine")
    output_df = materialize(
        validated_df.withColumn("status", status),
        "validated-events",
        output,
        partition_by="status",
    )
    return output_df.select(*POSITION_COLUMNS, "client_ts", "verdict")


def metadata_field_census(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Profile the metadata field names that producers use, including those on lookups with no resolvable product."""
    return quality.profile_metadata_fields(Tables(spark, data).events)


def _read_non_tombstone_events(spark: SparkSession, data: DataLocation) -> DataFrame:
    return Tables(spark, data).events.filter(~col("is_tombstone"))


def _extract_field_values(
    spark: SparkSession, data: DataLocation, field: str, form: str
) -> DataFrame:
    fields_df = events.select_metadata_fields(
        _read_non_tombstone_events(spark, data), POSITION_COLUMNS, [field], [form]
    )
    return (
        fields_df.toDF(*POSITION_COLUMNS, "value", "form")
        .drop("form")
        .filter(col("value").isNotNull())
    )

"""Data quality checks for events that producers write to the session log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, when

from tagtrail.functions.metadata import extract_field_names
from tagtrail.functions.text import strip_padding
from tagtrail.functions.times import parse_client_time
from tagtrail.operators.events import with_lookup_flags
from tagtrail.operators.frames import is_encodable
from tagtrail.sources.schemas import SESSION_EVENT

VALID = "valid"


def validate_events(events: DataFrame) -> DataFrame:
    """Return distinct non-tombstone records with a parsed ``client_ts`` and the first failed check as ``verdict``."""
    validation_result = (
        when(~is_encodable(SESSION_EVENT), "null_field")
        .when(strip_padding(col("event_type")) == "", "blank_type")
        .when(col("client_ts").isNull(), "bad_time")
        .when(col("is_lost"), "no_product_id")
        .otherwise(VALID)
    )
    return (
        with_lookup_flags(events.filter(~col("is_tombstone")).distinct())
        .withColumn("client_ts", parse_client_time(col("event_time")))
        .select(*events.columns, "client_ts", validation_result.alias("verdict"))
    )


def profile_metadata_fields(events: DataFrame) -> DataFrame:
    """Count records, and lookups with no product id, for each metadata field name and format (``form``)."""
    records = (
        events.filter(~col("is_tombstone")).drop("record_key", "event_time").distinct()
    )
    return (
        with_lookup_flags(records)
        .select("record_ts", "is_lost", strip_padding(col("metadata")).alias("text"))
        .select(
            "record_ts",
            "is_lost",
            explode(extract_field_names(col("text"))).alias("form", "names"),
        )
        .withColumn("field_name", explode("names"))
        .groupBy("form", "field_name")
        .agg(
            count("*").alias("records"),
            count_if("is_lost").alias("lost_lookups"),
            F.min("record_ts").alias("first_seen"),
            F.max("record_ts").alias("last_seen"),
        )
    )

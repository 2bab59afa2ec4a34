"""Declared layouts of the stored logs, and the record types that travel in binary frames."""

from __future__ import annotations

from dataclasses import dataclass

# Composite key of a record. Rows with the same key are duplicates caused by redelivery.
POSITION_COLUMNS = ("log_partition", "log_offset")
ENVELOPE_COLUMNS = (*POSITION_COLUMNS, "record_ts")

# Events are ordered by log time. A product's changes are ordered by offset, regardless of timestamp.
EVENT_ORDER = ("record_ts", "log_partition", "log_offset")
CHANGE_ORDER = ("log_offset", "log_partition")

ENVELOPE_SCHEMA = "log_partition bigint, log_offset bigint, record_ts timestamp"
SESSION_EVENTS_SCHEMA = (
    f"{ENVELOPE_SCHEMA}, record_key string, is_tombstone boolean, "
    "customer_id string, event_type string, event_time string, metadata string"
)
PRODUCT_CHANGES_SCHEMA = f"{ENVELOPE_SCHEMA}, record_key string, is_tombstone boolean, product_id string, tags array<string>"
FRAMES_SCHEMA = f"{ENVELOPE_SCHEMA}, record_key binary, record_value binary"
WRITER_SCHEMAS_SCHEMA = (
    "schema_id bigint, subject string, schema_version int, schema_json string"
)
OFFSET_COMMITS_SCHEMA = "commit_id bigint, consumer_group string, log_partition bigint, next_offset bigint, commit_ts timestamp"


@dataclass(frozen=True)
class Field:
    """Mapping from an Avro field to a DataFrame column. Strings are required; lists default to empty."""

    avro_name: str
    column: str
    is_list: bool = False


@dataclass(frozen=True)
class RecordType:
    """The record type of a topic. ``schema_id`` identifies its registered writer schema."""

    topic: str
    schema_id: int
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]


# The three record types, with their Avro field names in wire order.
PRODUCT = RecordType(
    "products",
    1,
    (Field("productId", "product_id"), Field("tags", "tags", is_list=True)),
)
SESSION_EVENT = RecordType(
    "sessions",
    2,
    (
        Field("customerId", "customer_id"),
        Field("eventType", "event_type"),
        Field("timestamp", "event_time"),
        Field("metadata", "metadata"),
    ),
)
TAGGED_LOOKUP = RecordType(
    "tagged-lookups",
    3,
    (
        Field("sessionId", "session_id"),
        Field("timestamp", "event_time"),
        Field("productId", "product_id"),
        Field("tags", "tags", is_list=True),
    ),
)

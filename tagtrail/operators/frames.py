"""Convert between typed records and binary frames.

A frame is the byte 0, a four-byte big-endian schema id, and one record in Avro binary encoding. A null value
is a tombstone. Writer schemas come from a table that is joined to the frames, and fields are matched by name.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    assert_true,
    coalesce,
    col,
    concat,
    conv,
    count_if,
    forall,
    format_string,
    from_json,
    get_json_object,
    inline,
    is_valid_utf8,
    length,
    lit,
    lower,
    map_from_arrays,
    regexp_replace,
    size,
    struct,
    substring,
    transform,
    when,
)

from tagtrail.functions.avro_read import ARRAY, STRING, decode_record
from tagtrail.functions.avro_write import encode_string, encode_string_list
from tagtrail.functions.tags import tag_list
from tagtrail.functions.times import log_date
from tagtrail.sources.schemas import (
    ENVELOPE_COLUMNS,
    POSITION_COLUMNS,
    Field,
    RecordType,
)

log = logging.getLogger(__name__)

MAGIC = b"\x00"
SCHEMA_ID_BYTES = 4
HEADER_BYTES = len(MAGIC) + SCHEMA_ID_BYTES
CORRUPTION_REASONS = (
    "short_frame",
    "bad_magic",
    "unknown_schema",
    "wrong_schema",
    "bad_body",
)
REPORT_TIMEOUT_SECONDS = 30


def union_topics(logs: Mapping[RecordType, DataFrame]) -> DataFrame:
    """Union several logs into one DataFrame, adding a ``topic`` column to identify each row's source."""
    topic_dfs = [
        df.withColumn("topic", lit(record.topic)) for record, df in logs.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), topic_dfs
    )


def decode(
    frames: DataFrame, writer_schemas: DataFrame, record: RecordType, *extra_cols: str
) -> DataFrame:
    """Decode a single topic. See ``decode_topics`` for details."""
    return decode_topics(
        union_topics({record: frames}), writer_schemas, [record], *extra_cols
    )


def decode_topics(
    frames: DataFrame,
    writer_schemas: DataFrame,
    records: Sequence[RecordType],
    *extra_cols: str,
) -> DataFrame:
    """Decode frames labelled by ``topic`` in one pass, keeping every row and passing through ``extra_cols``.

    The result contains ``record_key`` as a string, ``is_tombstone`` and the record types' columns; the original
    bytes as ``raw_key`` and ``raw_value``; the ``schema_id`` if there is a header; and a ``reason`` if the frame is
    corrupt. Malformed UTF-8 is replaced with U+FFFD and does not count as corruption.
    """
    value = col("raw_value")
    is_short = length(value) < HEADER_BYTES
    has_magic = substring(value, 1, len(MAGIC)) == lit(MAGIC)
    schema_id = conv(
        F.hex(substring(value, len(MAGIC) + 1, SCHEMA_ID_BYTES)), 16, 10
    ).cast("bigint")
    body = substring(value, HEADER_BYTES + 1, length(value))
    fields = {field.column: field for record in records for field in record.fields}
    field_kinds = {column: _field_kind(field) for column, field in fields.items()}
    reason = (
        when(value.isNull(), None)
        .when(is_short, "short_frame")
        .when(~has_magic, "bad_magic")
        .when(col("is_registered").isNull(), "unknown_schema")
        .when(col("layout").isNull(), "wrong_schema")
        .when(col("decoded").isNull(), "bad_body")
    )
    return (
        frames.withColumnsRenamed(
            {"record_key": "raw_key", "record_value": "raw_value"}
        )
        .withColumn("schema_id", when(~is_short & has_magic, schema_id))
        .join(_resolve_layouts(writer_schemas, records), ["topic", "schema_id"], "left")
        .withColumn("decoded", decode_record(body, col("layout"), field_kinds))
        .select(
            "topic",
            *ENVELOPE_COLUMNS,
            _decode_utf8(col("raw_key")).alias("record_key"),
            value.isNull().alias("is_tombstone"),
            *[_decoded_column(field) for field in fields.values()],
            "raw_key",
            "raw_value",
            "schema_id",
            reason.alias("reason"),
            *extra_cols,
        )
    )


def to_typed_log(decoded: DataFrame, record: RecordType) -> DataFrame:
    """Project decoded frames to the typed log schema."""
    return decoded.select(
        *ENVELOPE_COLUMNS, "record_key", "is_tombstone", *record.columns
    )


class CorruptFrameFilter:
    """Drops corrupt frames and counts them on the way, without a second pass. Good for one action."""

    def __init__(self):
        self._observation = Observation()

    def skip(self, decoded: DataFrame) -> DataFrame:
        return self.count(decoded).filter(col("reason").isNull())

    def count(self, decoded: DataFrame) -> DataFrame:
        """Count corrupt frames without dropping them, for callers that filter them out themselves."""
        is_corrupt = col("reason").isNotNull()
        counts = [
            count_if(col("reason") == reason).alias(reason)
            for reason in CORRUPTION_REASONS
        ]
        example = F.min(when(is_corrupt, _corrupt_frame_message())).alias("example")
        return decoded.observe(self._observation, example, *counts)

    def report(self) -> None:
        """Log the number of skipped rows by reason. Call this after the action completes.

        The counts arrive via Spark's listener bus, which drops events under load, so the wait has a timeout.
        """
        reporter = threading.Thread(target=self._log_counts, daemon=True)
        reporter.start()
        reporter.join(REPORT_TIMEOUT_SECONDS)
        if reporter.is_alive():
            log.warning("the number of corrupt frames skipped has not been reported")

    def _log_counts(self) -> None:
        metrics = self._observation.get
        counts = {
            reason: metrics[reason]
            for reason in CORRUPTION_REASONS
            if metrics.get(reason)
        }
        if counts:
            log.warning(
                "skipped %d corrupt frames %s, such as %s",
                sum(counts.values()),
                counts,
                metrics["example"],
            )


def fail_on_corrupt(decoded: DataFrame) -> DataFrame:
    """Make any action fail on a corrupt frame, reporting the frame's position in the error."""
    return decoded.filter(
        assert_true(col("reason").isNull(), _corrupt_frame_message()).isNull()
    )


def get_corrupt_frames(decoded: DataFrame) -> DataFrame:
    """Return the distinct corrupt records with their corruption reason and original key and value."""
    return (
        decoded.filter(col("reason").isNotNull()).select(*_corrupt_columns()).distinct()
    )


def corrupt_frame_struct() -> Column:
    """Return a struct with the columns of ``get_corrupt_frames``, or null if the decoded frame is valid."""
    return when(col("reason").isNotNull(), struct(*_corrupt_columns()))


def summarize_schema_usage(decoded: DataFrame, writer_schemas: DataFrame) -> DataFrame:
    """Count records, corrupt records and bytes per topic, day and writer schema."""
    usage = (
        decoded.filter(col("schema_id").isNotNull())
        .select(
            "topic",
            *POSITION_COLUMNS,
            log_date(),
            "schema_id",
            "reason",
            length("raw_value").alias("size"),
        )
        .distinct()
        .groupBy("topic", "log_date", "schema_id")
        .agg(
            F.count("*").alias("records"),
            F.count("reason").alias("corrupt_records"),
            F.sum("size").alias("value_bytes"),
        )
    )
    return usage.join(writer_schemas, "schema_id", "left").select(
        "topic",
        "log_date",
        "schema_id",
        "subject",
        "schema_version",
        "records",
        "corrupt_records",
        "value_bytes",
    )


def is_encodable(record: RecordType) -> Column:
    """Check whether the row conforms to the schema. Null strings are invalid; null lists are treated as empty."""
    checks = [
        (
            forall(tag_list(field.column), lambda item: item.isNotNull())
            if field.is_list
            else col(field.column).isNotNull()
        )
        for field in record.fields
    ]
    return reduce(Column.__and__, checks)


def encode_frame(record: RecordType) -> Column:
    """Encode a row as a binary frame. The row must satisfy ``is_encodable``."""
    header = lit(MAGIC + record.schema_id.to_bytes(SCHEMA_ID_BYTES, "big"))
    parts = [
        (encode_string_list if field.is_list else encode_string)(col(field.column))
        for field in record.fields
    ]
    return concat(header, *parts)


def encode(df: DataFrame, record: RecordType, *extra_cols: str) -> DataFrame:
    """Convert encodable rows to binary keys and frames, passing through ``extra_cols``. Tombstones get a null value."""
    value = encode_frame(record)
    if "is_tombstone" in df.columns:
        value = when(~col("is_tombstone"), value)
    return df.select(
        *ENVELOPE_COLUMNS,
        col("record_key").cast("binary"),
        value.alias("record_value"),
        *extra_cols,
    )


def format_for_display(frames: DataFrame, *extra_cols: str) -> DataFrame:
    """Format frames for display, with the key as text and the value as lower-case hexadecimal."""
    key = _decode_utf8(col("record_key")).alias("record_key")
    return frames.select(
        *ENVELOPE_COLUMNS, *extra_cols, key, to_hex("record_value").alias("value_hex")
    )


def to_hex(column: str) -> Column:
    return lower(F.hex(column))


def _corrupt_columns() -> list[Column | str]:
    raw_cols = [
        col("raw_key").alias("record_key"),
        col("raw_value").alias("record_value"),
    ]
    return ["topic", *ENVELOPE_COLUMNS, *raw_cols, "reason", "schema_id"]


def _corrupt_frame_message() -> Column:
    return format_string(
        "%s in topic %s, partition %d, offset %d", "reason", "topic", *POSITION_COLUMNS
    )


def _decode_utf8(raw: Column) -> Column:
    """Decode UTF-8, replacing malformed bytes as JVM consumers do: an encoded surrogate becomes one U+FFFD.

    The no-op ``regexp_replace`` forces the text through Java's decoder. ``make_valid_utf8`` would emit three U+FFFD.
    """
    text = raw.cast("string")
    return when(is_valid_utf8(text), text).otherwise(regexp_replace(text, r"\A", ""))


def _decoded_column(field: Field) -> Column:
    raw = col("decoded")[field.column]
    return (transform(raw, _decode_utf8) if field.is_list else _decode_utf8(raw)).alias(
        field.column
    )


def _field_kind(field: Field) -> str:
    return ARRAY if field.is_list else STRING


def _resolve_layouts(
    writer_schemas: DataFrame, records: Sequence[RecordType]
) -> DataFrame:
    """Resolve the decoding layout for each topic and registered schema. Incompatible schemas get a null layout."""

    def is_string(avro_type: Column) -> Column:
        return (avro_type == "string") | (
            get_json_object(avro_type, "$.type") == "string"
        )

    def classify_field(field: Column) -> Column:
        avro_type = field["type"]
        is_array = get_json_object(avro_type, "$.type") == "array"
        is_string_array = is_array & is_string(get_json_object(avro_type, "$.items"))
        kind = when(is_string(avro_type), STRING).when(is_string_array, ARRAY)
        return struct(field["name"].alias("name"), kind.alias("kind"))

    schema = from_json(
        "schema_json", "type string, fields array<struct<name: string, type: string>>"
    )
    writer_fields = when(
        schema["type"] == "record", transform(schema["fields"], classify_field)
    )
    topic_layouts = [
        struct(
            lit(record.topic).alias("topic"),
            _resolve_layout(col("written"), record).alias("layout"),
        )
        for record in records
    ]
    return writer_schemas.withColumn("written", writer_fields).select(
        "schema_id", lit(True).alias("is_registered"), inline(array(*topic_layouts))
    )


def _resolve_layout(writer_fields: Column, record: RecordType) -> Column:
    """Match the writer schema's ``(name, kind)`` fields to the fields of the record type."""

    def map_literal(mapping: Mapping[str, str]) -> Column:
        return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))

    column_map = map_literal({field.avro_name: field.column for field in record.fields})
    kind_map = map_literal(
        {field.avro_name: _field_kind(field) for field in record.fields}
    )
    required_names = lit(
        [field.avro_name for field in record.fields if not field.is_list]
    )
    field_names = writer_fields["name"]
    is_compatible = (
        forall(
            writer_fields,
            lambda f: f["kind"] == coalesce(kind_map[f["name"]], f["kind"]),
        )
        & (size(array_distinct(array_compact(field_names))) == size(field_names))
        & (size(array_except(required_names, field_names)) == 0)
    )
    field_specs = transform(
        writer_fields,
        lambda f: concat(f["kind"], lit(":"), coalesce(column_map[f["name"]], lit(""))),
    )
    return when(is_compatible, array_join(field_specs, ","))

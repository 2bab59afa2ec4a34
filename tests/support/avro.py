"""Byte-by-byte reference encoder and decoder for Avro frames, used to verify the library's vectorized codec."""

from __future__ import annotations

import io
import json
import re

ENCODED_SURROGATE = re.compile(rb"\xed[\xa0-\xbf][\x80-\xbf]?")
STRING_LIST = {"type": "array", "items": "string"}
SESSION_FIELDS = ("customerId", "eventType", "timestamp", "metadata")


def schema_row(schema_id: int, subject: str = "test-value", **fields) -> dict:
    avro_fields = [
        {"name": name, "type": field_type} for name, field_type in fields.items()
    ]
    schema = {"type": "record", "name": "Row", "fields": avro_fields}
    return {
        "schema_id": schema_id,
        "subject": subject,
        "schema_version": 1,
        "schema_json": json.dumps(schema),
    }


REGISTRY = [
    schema_row(1, productId="string", tags=STRING_LIST),
    schema_row(2, **dict.fromkeys(SESSION_FIELDS, "string")),
    schema_row(
        3, sessionId="string", timestamp="string", productId="string", tags=STRING_LIST
    ),
    schema_row(7, productId="string"),
    schema_row(
        300,
        title="string",
        markets=STRING_LIST,
        tags=STRING_LIST,
        productId={"type": "string"},
    ),
    schema_row(
        70001, trials=STRING_LIST, **dict.fromkeys(reversed(SESSION_FIELDS), "string")
    ),
]


def number(value: int) -> bytes:
    zigzag = (value << 1) ^ (value >> 63)
    encoded = bytearray()
    while zigzag >= 0x80:
        encoded.append(zigzag & 0x7F | 0x80)
        zigzag >>= 7
    return bytes([*encoded, zigzag])


def field(value: str | bytes | list) -> bytes:
    if isinstance(value, list):
        return (
            number(len(value)) + b"".join(map(field, value)) if value else b""
        ) + b"\x00"
    raw = value.encode() if isinstance(value, str) else value
    return number(len(raw)) + raw


def encode_frame(schema_id: int, *values: str | bytes | list) -> bytes:
    return b"\x00" + schema_id.to_bytes(4, "big") + b"".join(map(field, values))


def read_fields(body: bytes, field_types: list[str]) -> list | None:
    """Read string and list fields as raw bytes. Return None if the record is truncated or malformed."""
    stream = io.BytesIO(body)

    def read_bytes(size: int) -> bytes:
        if not 0 <= size <= len(body) - stream.tell():
            raise EOFError
        return stream.read(size)

    def read_long() -> int:
        zigzag = 0
        for shift in range(0, 70, 7):
            (byte,) = read_bytes(1)
            zigzag = (zigzag | (byte & 0x7F) << shift) % 2**64
            if byte < 0x80:
                return (zigzag >> 1) ^ -(zigzag & 1)
        raise EOFError

    def read_array() -> list[bytes]:
        items = []
        while count := read_long():
            if count < 0:
                read_long()
            items += [read_bytes(read_long()) for _ in range(abs(count))]
        return items

    try:
        return [
            read_array() if field_type == "list" else read_bytes(read_long())
            for field_type in field_types
        ]
    except EOFError:
        return None


def read_frame(
    value: bytes, registry: list[dict], required: tuple[str, ...]
) -> dict | str:
    """Return the decoded fields by name, or an error reason if the frame is corrupt."""
    if len(value) < 5:
        return "short_frame"
    if value[0] != 0:
        return "bad_magic"
    schemas = {row["schema_id"]: row["schema_json"] for row in registry}
    schema = schemas.get(int.from_bytes(value[1:5], "big"))
    if schema is None:
        return "unknown_schema"
    field_types = {
        spec["name"]: "list" if spec["type"] == STRING_LIST else "string"
        for spec in json.loads(schema)["fields"]
    }
    if not set(required) <= set(field_types):
        return "wrong_schema"
    values = read_fields(value[5:], list(field_types.values()))
    return "bad_body" if values is None else dict(zip(field_types, map(text, values)))


def text(raw: bytes | list | None):
    if isinstance(raw, list):
        return [text(item) for item in raw]
    return (
        None
        if raw is None
        else ENCODED_SURROGATE.sub(b"\xff", raw).decode(errors="replace")
    )


def read_log(
    frames: list[dict], registry: list[dict], topic: str
) -> tuple[list[dict], list[dict]]:
    """Decode a binary log. Return the valid typed rows and the corrupt rows with their ``reason``."""
    columns = dict(
        zip(SESSION_FIELDS, ("customer_id", "event_type", "event_time", "metadata"))
    )
    required = SESSION_FIELDS
    if topic == "products":
        columns, required = {"productId": "product_id", "tags": "tags"}, ("productId",)
    if topic == "tagged":
        required = ("sessionId", "timestamp", "productId")
        columns = dict(
            zip((*required, "tags"), ("session_id", "event_time", "product_id", "tags"))
        )
    valid, corrupt = [], []
    for row in frames:
        is_tombstone = row["record_value"] is None
        fields = (
            dict.fromkeys(columns)
            if is_tombstone
            else read_frame(row["record_value"], registry, required)
        )
        if isinstance(fields, str):
            corrupt.append({**row, "reason": fields})
            continue
        envelope = {
            name: row[name] for name in ("log_partition", "log_offset", "record_ts")
        }
        payload = {column: fields.get(name, []) for name, column in columns.items()}
        valid.append(
            {
                **envelope,
                "record_key": text(row["record_key"]),
                "is_tombstone": is_tombstone,
                **payload,
            }
        )
    return valid, corrupt

"""Decoding and encoding of binary frames. The corrupt frames here are made up for the tests."""

import logging
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tagtrail.functions.avro_read import decode_batch
from tagtrail.functions.avro_write import encode_length
from tagtrail.plans.topics import queries
from tests.support import avro
from tests.support.avro import (
    REGISTRY,
    field,
    encode_frame,
    number,
    read_log,
    schema_row,
)
from tests.support.logs import (
    InputDataset,
    make_frame,
    sort_rows,
    collect_sorted_rows,
    make_upsert,
)

EDGE_CASE_SCHEMAS = [
    {**schema_row(20), "schema_json": "not json"},
    {**schema_row(21), "schema_json": '"string"'},
    {
        **schema_row(22),
        "schema_json": schema_row(22, productId="string")["schema_json"][:-2],
    },
    schema_row(23, productId="string", price="long"),
    schema_row(24, productId=["null", "string"]),
    schema_row(25, productId="string", sizes={"type": "array", "items": "int"}),
    schema_row(26, productId=avro.STRING_LIST),
    schema_row(27, productId="string", tags="string"),
    schema_row(28),
]
TWO_BLOCK_ARRAY = (
    number(1)
    + field("a")
    + number(-2)
    + number(4)
    + field("b")
    + field("c")
    + number(0)
)
VALID_PRODUCT_CASES = [
    (
        bytes.fromhex("00 00000001 06313233 04 0a7461672d61 0a7461672d62 00"),
        "123",
        ["tag-a", "tag-b"],
    ),
    (bytes.fromhex("00 00000001 06313233 00"), "123", []),
    (encode_frame(1, "", ["", "a", "a"]), "", ["", "a", "a"]),
    (encode_frame(7, "old"), "old", []),
    (encode_frame(300, "title", ["fr", "de"], ["x"], "new"), "new", ["x"]),
    (encode_frame(1, "p", ["x"]) + b"trailing", "p", ["x"]),
    (encode_frame(1, b"a\xffb\xe2\x82", [b"\xc3("]), "a\ufffdb\ufffd", ["\ufffd("]),
    (encode_frame(1, b"\xed\xa0\x80\xf0\x9f\x98\x80$1", []), "\ufffd\U0001f600$1", []),
    (encode_frame(1, "p") + TWO_BLOCK_ARRAY, "p", list("abc")),
    (
        encode_frame(1, "x" * 70_000, [str(n) for n in range(300)]),
        "x" * 70_000,
        [str(n) for n in range(300)],
    ),
    (None, None, None),
]
CORRUPT_PRODUCT_CASES = [
    (b"", "short_frame", None),
    (b"\x01\x00\x00\x00", "short_frame", None),
    (b'{"productId": "1"}', "bad_magic", None),
    (encode_frame(99, "p", []), "unknown_schema", 99),
    (encode_frame(2**32 - 1, "p", []), "unknown_schema", 2**32 - 1),
    (encode_frame(2, "c", "t", "now", "m"), "wrong_schema", 2),
    *[
        (encode_frame(row["schema_id"], "p", []), "wrong_schema", row["schema_id"])
        for row in EDGE_CASE_SCHEMAS
    ],
    (encode_frame(1), "bad_body", 1),
    (encode_frame(1, "123")[:-2], "bad_body", 1),
    (encode_frame(1, "p", ["a"])[:-1], "bad_body", 1),
    (encode_frame(1) + number(-1) + b"p\0", "bad_body", 1),
    (encode_frame(1) + number(2**62) + b"p\0", "bad_body", 1),
    (encode_frame(1, "p") + number(-(2**63)) + b"\0\0", "bad_body", 1),
    (encode_frame(1) + b"\x80" * 10 + b"\0\0", "bad_body", 1),
    (encode_frame(300, "title", ["fr"])[:-1], "bad_body", 300),
]


@pytest.fixture
def odd_frames(tmp_path):
    values = [case[0] for case in VALID_PRODUCT_CASES + CORRUPT_PRODUCT_CASES]
    frames = [
        make_frame(offset, 0, b"k\xff", value) for offset, value in enumerate(values)
    ]
    return InputDataset.write(
        tmp_path,
        product_frames=frames * 2,
        session_frames=[],
        writer_schemas=REGISTRY + EDGE_CASE_SCHEMAS,
    )


def read_frames_and_errors_by_topic(dataset):
    """Yield each topic with its deduplicated frames and decode errors, both keyed by (partition, offset)."""
    for topic, table in (
        ("sessions", "session_frames"),
        ("products", "product_frames"),
    ):
        records = {
            (row["log_partition"], row["log_offset"]): row
            for row in dataset.table(table)
        }
        _, corrupt_rows = read_log(
            list(records.values()), dataset.table("writer_schemas"), topic
        )
        yield topic, records, {
            (row["log_partition"], row["log_offset"]): row["reason"]
            for row in corrupt_rows
        }


def test_decodes_valid_frames_and_logs_corrupt_count(spark, odd_frames, caplog):
    with caplog.at_level(logging.WARNING):
        decoded_df = queries.decode_product_topic(spark, odd_frames.path)
    expected = [
        (offset, "k\ufffd", value is None, *fields)
        for offset, (value, *fields) in enumerate(VALID_PRODUCT_CASES)
    ]
    assert collect_sorted_rows(
        decoded_df, "log_offset", "record_key", "is_tombstone", "product_id", "tags"
    ) == sort_rows(expected * 2)
    assert f"skipped {2 * len(CORRUPT_PRODUCT_CASES)} corrupt frames" in caplog.text


def test_corrupt_frames_are_quarantined_once_with_raw_bytes(
    spark, odd_frames, tmp_path
):
    report_df = queries.quarantine_corrupt_frames(
        spark, odd_frames.path, output=str(tmp_path / "quarantine")
    )
    cases = list(enumerate(CORRUPT_PRODUCT_CASES, start=len(VALID_PRODUCT_CASES)))
    assert collect_sorted_rows(report_df) == [
        ("products", 0, offset, *error_fields, len(value))
        for offset, (value, *error_fields) in cases
    ]
    quarantined_rows = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "quarantine")),
        "log_offset",
        "record_key",
        "record_value",
    )
    assert quarantined_rows == [
        (offset, b"k\xff", value) for offset, (value, *_) in cases
    ]


@pytest.mark.parametrize(
    ("query", "table", "topic"),
    [
        (queries.decode_session_topic, "session_frames", "sessions"),
        (queries.decode_product_topic, "product_frames", "products"),
        (queries.decode_tagged_topic, "tagged_frames", "tagged"),
    ],
)
def test_decoded_topics_match_reference_decoder(spark, shop, query, table, topic):
    valid_rows, _ = read_log(shop.table(table), shop.table("writer_schemas"), topic)
    assert collect_sorted_rows(query(spark, shop.path)) == sort_rows(
        tuple(row.values()) for row in valid_rows
    )


def test_quarantine_matches_reference_decoder_errors(spark, shop):
    expected = [
        (topic, *position, reason)
        for topic, _, errors in read_frames_and_errors_by_topic(shop)
        for position, reason in errors.items()
    ]
    report_df = queries.quarantine_corrupt_frames(spark, shop.path)
    assert collect_sorted_rows(
        report_df, "topic", "log_partition", "log_offset", "reason"
    ) == sorted(expected)


def test_schema_usage_counts_every_frame_with_a_header(spark, shop):
    schemas_by_id = {
        row["schema_id"]: (row["subject"], row["schema_version"])
        for row in shop.table("writer_schemas")
    }
    usage = defaultdict(list)
    for topic, records, errors in read_frames_and_errors_by_topic(shop):
        for position, row in records.items():
            value = row["record_value"] or b""
            if len(value) >= 5 and value[0] == 0:
                key = topic, row["record_ts"].date(), int.from_bytes(value[1:5])
                usage[key].append((1, position in errors, len(value)))
    expected = [
        (*key, *schemas_by_id.get(key[2], (None, None)), *map(sum, zip(*frame_stats)))
        for key, frame_stats in usage.items()
    ]
    assert collect_sorted_rows(queries.schema_usage(spark, shop.path)) == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    ("encode", "decode", "typed", "binary"),
    [
        (
            queries.encode_session_topic,
            queries.decode_session_topic,
            "session_events",
            "session_frames",
        ),
        (
            queries.encode_product_topic,
            queries.decode_product_topic,
            "product_changes",
            "product_frames",
        ),
    ],
)
def test_encode_decode_round_trip_preserves_accepted_rows(
    spark, awkward_shop, tmp_path, encode, decode, typed, binary
):
    encoded_dataset = InputDataset.write(tmp_path, writer_schemas=REGISTRY)
    report_df = encode(
        spark, awkward_shop.path, output=encoded_dataset.topic(binary).path
    )
    rejected_positions = set(
        collect_sorted_rows(
            report_df.filter("status = 'rejected'"), "log_partition", "log_offset"
        )
    )
    accepted_rows = [
        row
        for row in awkward_shop.table(typed)
        if (row["log_partition"], row["log_offset"]) not in rejected_positions
    ]
    for row in accepted_rows:
        if row.get("tags", []) is None and not row["is_tombstone"]:
            row["tags"] = []
    assert rejected_positions
    assert collect_sorted_rows(decode(spark, encoded_dataset.path)) == sort_rows(
        tuple(row.values()) for row in accepted_rows
    )


def test_encoded_records_are_readable_by_apache_avro(spark, tmp_path):
    tags = ["", "\U0001f600", "x" * 64, "y" * 8192, *map(str, range(70))]
    report_df = queries.encode_product_topic(
        spark,
        InputDataset.write(tmp_path, product_changes=[make_upsert(1, 0, tags)]).path,
    )
    jvm_avro = spark._jvm.org.apache.avro
    reader = jvm_avro.generic.GenericDatumReader(
        jvm_avro.Schema.Parser().parse(REGISTRY[0]["schema_json"])
    )
    body = bytearray.fromhex(report_df.first().value_hex)[5:]
    record = reader.read(
        None, jvm_avro.io.DecoderFactory.get().binaryDecoder(body, None)
    )
    assert (
        record.get("productId").toString(),
        [tag.toString() for tag in record.get("tags")],
    ) == ("p", tags)


def test_lengths_are_encoded_as_minimal_varints(spark):
    lengths = sorted(
        {0, 1, 7, 8, 2**31 - 1}
        | {2**bits + delta for bits in (6, 13, 20, 27) for delta in (-1, 0, 1)}
    )
    lengths_df = spark.createDataFrame([(length,) for length in lengths], "length int")
    assert collect_sorted_rows(
        lengths_df.select("length", encode_length(col("length")))
    ) == [(n, number(n)) for n in lengths]


PAYLOAD_FRAGMENT_STRATEGY = st.one_of(
    st.binary(max_size=3),
    st.binary(max_size=80).map(field),
    st.lists(st.binary(max_size=4), max_size=4).map(field),
    st.integers(-3, 3).map(number),
    st.integers(-(2**63), 2**63 - 1).map(number),
)
LAYOUT_STRATEGY = st.sampled_from(
    [
        None,
        "string:name",
        "string:name,list:items",
        "list:,list:items,string:,string:name",
    ]
)


@given(
    st.lists(
        st.tuples(
            st.none() | st.lists(PAYLOAD_FRAGMENT_STRATEGY, max_size=6).map(b"".join),
            LAYOUT_STRATEGY,
        ),
        max_size=8,
    )
)
def test_batch_decoding_matches_row_decoding_for_arbitrary_bytes(rows):
    def decode_row(body, layout):
        if body is None or layout is None:
            return None
        field_types, field_names = zip(
            *[field_spec.split(":") for field_spec in layout.split(",")]
        )
        values = avro.read_fields(body, field_types)
        return values and {
            "items": [],
            **{name: value for name, value in zip(field_names, values) if name},
        }

    bodies = pa.array([b"before the slice", *[body for body, _ in rows]], pa.binary())[
        1:
    ]
    layouts = pa.array([layout for _, layout in rows], pa.string())
    decoded = decode_batch(bodies, layouts, {"name": "string", "items": "list"})
    assert decoded.to_pylist() == [decode_row(*row) for row in rows]

"""Tests for event type matching, metadata extraction and re-keying."""

from pyspark.sql.functions import col

from tagtrail.functions.event_types import LOOKUP, has_type
from tagtrail.plans.events import queries
from tagtrail.sources.tables import Tables
from tests.support.logs import (
    InputDataset,
    make_event,
    collect_sorted_rows,
    make_tombstone,
)

# Each case is (metadata, expected product ID, expected session ID).
EXTRACTION_CASES = [
    ("session_id=s-1;product_id=123", "123", "s-1"),
    ("sku=123", None, None),
    ("home", "home", "home"),
    (" 123 ", "123", "123"),
    ("", None, None),
    (" \t ", None, None),
    (None, None, None),
    ('{"product_id":"123","session_id":"s-1"}', "123", "s-1"),
    ('{"product_id": 123 }', "123", None),
    ('{"product_id":null}', "null", None),
    ('{"product_id": ""}', None, None),
    ('{"PRODUCT_ID":"1"}', None, None),
    ('{"a":{"product_id":"7"}}', "7", None),
    ('{"product_id":"a,b"}', "a", None),
    ('{"product_id":[1,2]}', "[1", None),
    ('{"product_id":" ","product_id":"2"}', None, None),
    ('{"product_id":"","product_id":"2"}', "2", None),
    ("PRODUCT_ID : 9 & Session_Id=s", "9", "s"),
    ("product_id=1;product_id=2", "1", None),
    ("x_product_id=1", None, None),
    ("/p?product_id=1&session_id=s", None, "s"),
    ('product_id="1"', '"1"', None),
    ("product_id=;session_id=s", None, "s"),
    ("product_id= session_id=s", "session_id=s", "s"),
    ('product_id=1 "product_id":"2"', "2", None),
    ('{"product_id":" "} product_id=3', "3", None),
    ("product_id=a%20b", "a%20b", None),
    ("{}", "{}", "{}"),
    ('{"product_id":"\u2003"}', None, None),
    ('{"product_id":"\xa0"}', "\xa0", None),
    ('{"product_id":"\x01"}', "", None),
    ('{"product_id":"line\nbreak', "line\nbreak", None),
    ("\u017fession_id=s", None, None),
    ("filler=" + "x" * 200_000 + ";product_id=last", "last", None),
]

EVENT_TYPE_CASES = {
    "lookup_product": True,
    " LOOKUP_PRODUCT ": True,
    "\tLookup_Product\n": True,
    "\x00lookup_product": True,
    "loo\u212aup_product": True,
    "\xa0lookup_product": False,
    "lookup_products": False,
    "page_view": False,
    "": False,
    None: False,
}


def test_extracts_fields_from_all_three_metadata_formats(spark, tmp_path):
    events = [
        make_event(offset, 0, metadata=case[0])
        for offset, case in enumerate(EXTRACTION_CASES)
    ]
    dataset = InputDataset.write(tmp_path, session_events=events)
    extracted_rows = collect_sorted_rows(
        queries.extract_metadata_fields(spark, dataset.path),
        "log_offset",
        "product_id",
        "session_id",
    )
    assert extracted_rows == [
        (offset, product_id, session_id)
        for offset, (_, product_id, session_id) in enumerate(EXTRACTION_CASES)
    ]
    rekeyed_rows = collect_sorted_rows(
        queries.rekey_by_product(spark, dataset.path),
        "log_offset",
        "product_id",
        "session_id",
    )
    assert rekeyed_rows == [
        (offset, product_id, session_id or "c")
        for offset, product_id, session_id in extracted_rows
        if product_id is not None
    ]


def test_field_names_are_matched_literally(spark, tmp_path):
    dataset = InputDataset.write(
        tmp_path,
        session_events=[
            make_event(1, 0, metadata=r'axb=1;a.b=2;"c\E+":3,metadata=4;log_offset=5')
        ],
    )
    extracted_df = queries.extract_metadata_fields(
        spark, dataset.path, fields=["metadata", "a.b", r"c\E+", "%s"]
    )
    assert collect_sorted_rows(extracted_df) == [
        (0, 1, "4", "pair", "2", "pair", "3", "json", None, None)
    ]


def test_field_names_may_differ_only_in_case_or_collide_with_columns(spark, tmp_path):
    dataset = InputDataset.write(
        tmp_path,
        session_events=[
            make_event(1, 0, metadata='{"sku":"a","SKU":"b","log_offset":5}')
        ],
    )
    extracted_df = queries.extract_metadata_fields(
        spark, dataset.path, fields=["sku", "SKU", "log_offset", "sku_form"]
    )
    assert extracted_df.collect() == [
        (0, 1, "a", "json", "b", "json", "5", "json", None, None)
    ]
    assert collect_sorted_rows(
        queries.extract_json_field(spark, dataset.path, field="log_offset")
    ) == [(0, 1, "5")]


def test_event_type_matching_ignores_case_and_padding(spark, tmp_path):
    events = [
        make_event(offset, 0, event_type=name)
        for offset, name in enumerate(EVENT_TYPE_CASES)
    ]
    dataset = InputDataset.write(
        tmp_path, session_events=[*events, make_tombstone(len(events), 0)]
    )
    result_df = Tables(spark, dataset.path).events.select(
        "log_offset", has_type(LOOKUP)
    )
    assert collect_sorted_rows(result_df) == list(
        enumerate([*EVENT_TYPE_CASES.values(), False])
    )


def test_session_id_falls_back_to_customer_id_then_empty_string(spark, tmp_path):
    events = [
        make_event(1, 0),
        make_event(2, 0, metadata="product_id=p", customer_id=" C ", record_key=None),
        make_event(3, 0, metadata="product_id=p", customer_id=None),
    ]
    rekeyed_df = queries.rekey_by_product(
        spark, InputDataset.write(tmp_path, session_events=events).path
    )
    assert collect_sorted_rows(rekeyed_df, "log_offset", "session_id") == [
        (1, "s"),
        (2, " C "),
        (3, ""),
    ]


def test_output_is_partitioned_by_requested_event_type(spark, tmp_path):
    events = [
        make_event(1, 0),
        make_event(2, 0, event_type="S\u0130GN_\u0131n ", record_key="k"),
        make_event(3, 0, event_type="x"),
    ]
    queries.filter_event_type(
        spark,
        InputDataset.write(tmp_path, session_events=events).path,
        output=str(tmp_path / "out"),
    )
    assert sorted(path.name for path in (tmp_path / "out").glob("route=*")) == [
        "route=lookup_product",
        "route=sign_in",
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/route=sign_in")),
        "log_offset",
        "record_key",
    ) == [(2, "k")]


def test_invalid_events_are_quarantined_unchanged(spark, tmp_path):
    events = [make_event(1, 0), make_event(2, 0, event_time="2025-02-30T00:00:00Z")]
    dataset = InputDataset.write(tmp_path, session_events=events)
    queries.validate_session_events(spark, dataset.path, output=str(tmp_path / "out"))
    clean_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / f"out/status={name}"))
        for name in ("clean", "quarantine")
    )
    assert collect_sorted_rows(clean_df, "log_offset") == [(1,)]
    assert collect_sorted_rows(
        quarantine_df.filter(col("verdict") == "bad_time"), *events[1]
    ) == [tuple(events[1].values())]

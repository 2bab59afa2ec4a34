"""Tests for router output and restart recovery. Corrupt frames are synthetic."""

import logging
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tagtrail.plans.routing import queries
from tagtrail.sources.schemas import FRAMES_SCHEMA, SESSION_EVENT, SESSION_EVENTS_SCHEMA
from tagtrail.sources.stored import StoredTable
from tagtrail.sources.tables import Tables
from tagtrail.streaming import positions, routing
from tests.support.avro import REGISTRY, encode_frame, read_log
from tests.support.faults import FailingTopic
from tests.support.logs import (
    InputDataset,
    at,
    make_event,
    make_frame,
    sort_rows,
    collect_sorted_rows,
)

LOOKUP_FRAME = encode_frame(2, "c", " LOOKUP_PRODUCT ", "noon", "sku=1")
PAGE_VIEW_FRAME = encode_frame(2, "c", "page_view", "noon", "home")


def read_decoded_lookups(dataset, work_dir):
    """Return the binary session topic's lookups as (partition, offset, timestamp, key, frame in the current schema)."""
    events, _ = read_log(
        dataset.table("session_frames"), dataset.table("writer_schemas"), "sessions"
    )
    columns = ", ".join(
        [
            "log_partition",
            "log_offset",
            "record_ts",
            "record_key",
            *SESSION_EVENT.columns,
        ]
    )
    decoded_dataset = InputDataset.write(work_dir, session_events=events)
    lookups = decoded_dataset.stated(
        "parsed_events", f"SELECT {columns} FROM result WHERE kind = 'lookup_product'"
    )
    return [(*row[:4], encode_frame(2, *row[4:])) for row in lookups]


def test_keyed_router_reencodes_lookups_with_current_schema(spark, shop, tmp_path):
    expected = [
        (*row[:4], row[4].hex()) for row in read_decoded_lookups(shop, tmp_path)
    ]
    assert collect_sorted_rows(
        queries.route_lookups_keyed(spark, shop.path)
    ) == sort_rows(expected)


def test_routers_on_same_topic_track_offsets_independently(
    spark, run, tmp_path, caplog
):
    dataset = InputDataset.write(tmp_path, writer_schemas=REGISTRY)
    inputs = {
        "sessions": dataset.topic("session_frames"),
        "schemas": dataset.topic("writer_schemas").path,
    }
    dataset.append(
        session_frames=[
            make_frame(1, 0, b"1", LOOKUP_FRAME),
            make_frame(2, 0, b"2", PAGE_VIEW_FRAME),
            make_frame(3, 0, b"3", b"junk!"),
        ]
    )
    with caplog.at_level(logging.WARNING):
        routing.route_frames(spark, run, **inputs, output=dataset.topic("keyed"))
    dataset.append(
        session_frames=[
            make_frame(4, 0, None, LOOKUP_FRAME),
            make_frame(5, 0, b"5", None),
        ]
    )
    routing.route_frames(spark, run, **inputs, output=dataset.topic("keyed"))
    routing.route_frames(
        spark, run, **inputs, output=dataset.topic("unkeyed"), drop_keys=True
    )

    columns = ("log_offset", "record_key", "record_value")
    assert collect_sorted_rows(
        dataset.topic("keyed").read(spark, FRAMES_SCHEMA), *columns
    ) == [(1, b"1", LOOKUP_FRAME), (4, None, LOOKUP_FRAME)]
    assert collect_sorted_rows(
        dataset.topic("unkeyed").read(spark, FRAMES_SCHEMA), *columns
    ) == [(1, None, LOOKUP_FRAME), (4, None, LOOKUP_FRAME)]
    assert "bad_magic in topic sessions, partition 0, offset 3" in caplog.text


def test_fail_on_corrupt_reports_frame_without_advancing_checkpoint(
    spark, run, tmp_path
):
    dataset = InputDataset.write(tmp_path, writer_schemas=REGISTRY)
    dataset.append(
        session_frames=[
            make_frame(1, 0, None, b""),
            make_frame(2, 0, None, LOOKUP_FRAME),
        ]
    )
    inputs = {
        "sessions": dataset.topic("session_frames"),
        "schemas": dataset.topic("writer_schemas").path,
    }
    with pytest.raises(
        StreamingQueryException,
        match="short_frame in topic sessions, partition 0, offset 1",
    ):
        routing.route_frames(
            spark, run, **inputs, output=dataset.topic("out"), fail_on_corrupt=True
        )
    routing.route_frames(spark, run, **inputs, output=dataset.topic("out"))
    assert collect_sorted_rows(
        dataset.topic("out").read(spark, FRAMES_SCHEMA), "log_offset"
    ) == [(2,)]


def test_typed_routers_share_output_and_resume_without_loss_or_duplicates(
    spark, run, tmp_path
):
    dataset = InputDataset(tmp_path)
    for events in (
        [make_event(1, 0), make_event(2, 0, event_type="search")],
        [],
        [make_event(3, 0, record_key="k")],
    ):
        dataset.append(session_events=events)
        routing.route_events(
            spark,
            run,
            sessions=dataset.topic("session_events"),
            output=dataset.topic("out"),
        )
    routing.route_events(
        spark,
        run,
        sessions=dataset.topic("session_events"),
        output=dataset.topic("out"),
        drop_keys=True,
    )
    output_rows = collect_sorted_rows(
        dataset.topic("out").read(spark, SESSION_EVENTS_SCHEMA),
        "log_offset",
        "record_key",
    )
    assert output_rows == [(1, None), (1, "c"), (3, None), (3, "k")]


def test_strict_router_forwards_each_partition_up_to_its_first_corrupt_frame(
    spark, shop, tmp_path
):
    _, corrupt_frames = read_log(
        shop.table("session_frames"), shop.table("writer_schemas"), "sessions"
    )
    error_reasons = {
        (row["log_partition"], row["log_offset"]): row["reason"]
        for row in corrupt_frames
    }
    lookups = {row[:2]: row[4] for row in read_decoded_lookups(shop, tmp_path)}
    log_positions = sorted(
        {
            (row["log_partition"], row["log_offset"])
            for row in shop.table("session_frames")
        }
    )
    expected_report, expected_output = [], []
    for partition, partition_positions in groupby(
        log_positions, key=lambda position: position[0]
    ):
        partition_positions = list(partition_positions)
        first_corrupt = next(
            (position for position in partition_positions if position in error_reasons),
            None,
        )
        consumed = (
            partition_positions[: partition_positions.index(first_corrupt)]
            if first_corrupt
            else partition_positions
        )
        forwarded = [
            (*position, None, lookups[position])
            for position in consumed
            if position in lookups
        ]
        counts = len(consumed), len(forwarded), len(partition_positions) - len(consumed)
        expected_report.append(
            (
                partition,
                first_corrupt and first_corrupt[1],
                error_reasons.get(first_corrupt),
                *counts,
            )
        )
        expected_output += forwarded

    output = InputDataset(tmp_path).topic("out")
    for _ in range(2):
        report_df = queries.route_lookups_strict(
            spark, shop.path, output=output.path, progress=str(tmp_path / "progress")
        )
        assert collect_sorted_rows(report_df) == expected_report
        assert (
            collect_sorted_rows(output.read(spark, FRAMES_SCHEMA).drop("record_ts"))
            == expected_output
        )


def test_strict_router_can_raise_on_corrupt_frame_after_forwarding_earlier_records(
    spark, tmp_path
):
    dataset = InputDataset.write(tmp_path, writer_schemas=REGISTRY)
    dataset.append(
        session_frames=[
            make_frame(1, 0, b"k", LOOKUP_FRAME),
            make_frame(2, 0, b"k", None),
        ]
    )
    paths = {
        "output": dataset.topic("out").path,
        "progress": str(tmp_path / "progress"),
    }
    assert collect_sorted_rows(
        queries.route_lookups_strict(spark, dataset.path, fail=True, **paths)
    ) == [(0, None, None, 2, 1, 0)]
    dataset.append(
        session_frames=[
            make_frame(3, 0, b"k", LOOKUP_FRAME),
            make_frame(5, 0, b"k", LOOKUP_FRAME[:-1]),
            make_frame(6, 0, b"k", LOOKUP_FRAME),
        ]
    )
    with pytest.raises(
        positions.CorruptFrameError, match="bad_body in partition 0, offset 5"
    ):
        queries.route_lookups_strict(spark, dataset.path, fail=True, **paths)
    assert collect_sorted_rows(
        dataset.topic("out").read(spark, FRAMES_SCHEMA), "log_offset"
    ) == [(1,), (3,)]


def test_resume_from_commits_saves_offsets_only_after_successful_write(spark, tmp_path):
    commit = dict(
        commit_id=1,
        consumer_group="keyed-router",
        log_partition=0,
        next_offset=2,
        commit_ts=at(0),
    )
    dataset = InputDataset.write(
        tmp_path,
        session_events=[make_event(1, 0), make_event(3, 0)],
        offset_commits=[commit],
    )
    tables = Tables(spark, dataset.path)
    paths = {
        "output": dataset.topic("out").path,
        "progress": str(tmp_path / "progress"),
    }
    commits_df = tables.read("offset_commits")
    failing_topic = FailingTopic(paths["output"])
    with pytest.raises(OSError, match="disk full"):
        positions.resume_routing(
            tables.events, commits_df, "keyed-router", failing_topic, paths["progress"]
        )

    for _ in range(2):
        assert collect_sorted_rows(
            queries.resume_from_commits(spark, dataset.path, **paths),
            "log_offset",
            "resumed_at",
        ) == [(3, 2)]
    dataset.append(session_events=[make_event(7, 0)])
    forwarded_df = queries.resume_from_commits(spark, dataset.path, **paths)
    assert collect_sorted_rows(forwarded_df, "log_offset", "resumed_at") == [
        (3, 2),
        (7, 4),
    ]


def test_replay_starts_at_reset_offsets_and_writes_each_partition_in_order(
    spark, shop, tmp_path
):
    reset_ts, frames, expected = at(7 * 86_400), shop.table("session_frames"), []
    for partition, lookups in groupby(
        sort_rows(set(read_decoded_lookups(shop, tmp_path))), key=lambda row: row[0]
    ):
        start_offset = min(
            row["log_offset"]
            for row in frames
            if row["log_partition"] == partition and row["record_ts"] >= reset_ts
        )
        replayed = enumerate(row for row in lookups if row[1] >= start_offset)
        expected += [
            (*row[:3], start_offset, output_offset, row[3], row[4].hex())
            for output_offset, row in replayed
        ]
    assert (
        collect_sorted_rows(
            queries.replay_lookups_in_order(
                spark, shop.path, output=str(tmp_path / "out")
            )
        )
        == expected
    )
    output_rows = [
        row
        for file in sorted((tmp_path / "out").glob("*/part-*"))
        for row in pq.read_table(file).to_pylist()
    ]
    assert [(row["log_partition"], row["log_offset"]) for row in output_rows] == [
        row[:2] for row in expected
    ]


def test_replay_keeps_output_offsets_contiguous_after_crash_between_write_and_commit(
    spark, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("power cut")

    invalid_commit = dict(
        commit_id=1,
        consumer_group="keyed-router",
        log_partition=0,
        next_offset=99,
        commit_ts=at(0),
    )
    initial_frames = [
        make_frame(1, 0, b"k", LOOKUP_FRAME),
        make_frame(1, 0, b"k", LOOKUP_FRAME),
        make_frame(2, 0, None, b""),
        make_frame(4, 0, None, LOOKUP_FRAME),
    ]
    dataset = InputDataset.write(
        tmp_path,
        writer_schemas=REGISTRY,
        session_frames=initial_frames,
        offset_commits=[invalid_commit],
    )
    options = {name: dataset.topic(name).path for name in ("output", "progress")}
    options.update(commits=dataset.topic("offset_commits").path, keep_commits=True)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(StoredTable, "replace", simulate_crash)
        queries.replay_lookups_in_order(spark, dataset.path, **options)

    dataset.append(
        session_frames=[
            make_frame(7, 0, None, LOOKUP_FRAME),
            make_frame(3, 0, None, LOOKUP_FRAME, log_partition=1),
            initial_frames[0],
        ]
    )
    forwarded_df = queries.replay_lookups_in_order(spark, dataset.path, **options)
    offsets = collect_sorted_rows(
        forwarded_df, "log_partition", "log_offset", "resumed_at", "output_offset"
    )
    assert offsets == [(0, 1, 1, 0), (0, 4, 1, 1), (0, 7, 5, 2), (1, 3, 3, 0)]


def test_halted_partition_resumes_after_schema_is_registered(spark, tmp_path):
    new_schema_frame = encode_frame(70001, [], "sku=1", "noon", "lookup_product", "c")
    dataset = InputDataset.write(tmp_path, writer_schemas=REGISTRY[:3])
    dataset.append(
        session_frames=[
            make_frame(1, 0, None, new_schema_frame),
            make_frame(2, 0, None, LOOKUP_FRAME),
        ]
    )
    paths = {
        "output": dataset.topic("out").path,
        "progress": str(tmp_path / "progress"),
    }
    assert collect_sorted_rows(
        queries.route_lookups_strict(spark, dataset.path, **paths)
    ) == [(0, 1, "unknown_schema", 0, 0, 2)]
    dataset.append(writer_schemas=REGISTRY[3:])
    assert collect_sorted_rows(
        queries.route_lookups_strict(spark, dataset.path, **paths)
    ) == [(0, None, None, 2, 2, 0)]

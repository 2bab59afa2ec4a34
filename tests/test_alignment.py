"""Test that the streaming join matches the batch replay regardless of topic lag and after crash recovery."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tagtrail.operators.enrichment import TAGGED_LOOKUPS_SCHEMA
from tagtrail.sources import stored
from tagtrail.sources.files import Folder
from tagtrail.sources.schemas import FRAMES_SCHEMA, SESSION_EVENT, SESSION_EVENTS_SCHEMA
from tagtrail.sources.topics import FolderTopic, CheckpointProgress
from tagtrail.streaming.enrichment import enrich_events, enrich_frames
from tagtrail.streaming.runner import Consumer
from tests.support.avro import REGISTRY, encode_frame
from tests.support.costs import measured
from tests.support.logs import (
    InputDataset,
    make_event,
    collect_sorted_rows,
    make_tombstone,
    make_upsert,
)

# Covers equal timestamps across files, an out-of-order change, an empty file and a duplicate lookup.
PRODUCT_FILES = [
    [make_upsert(1, 0, ["old"]), make_upsert(2, 10, ["fleeting"])],
    [],
    [make_upsert(3, 5, ["new"]), make_upsert(4, 20, ["x"], "q"), make_tombstone(5, 30)],
]
SESSION_FILES = [
    [make_event(1, 9), make_event(2, 10), make_event(2, 10), make_event(3, 19, "q")],
    [
        make_event(4, 20, "q"),
        make_event(5, 29),
        make_event(6, 30),
        make_event(7, 99, "q"),
    ],
]
EXPECTED_ENRICHED_LOOKUPS = [
    (1, "p", ["old"]),
    (2, "p", ["new"]),
    (2, "p", ["new"]),
    (4, "q", ["x"]),
    (5, "p", ["new"]),
    (7, "q", ["x"]),
]


def encode_as_frame(row, schema_id, columns):
    value = (
        None
        if row["is_tombstone"]
        else encode_frame(schema_id, *[row[column] for column in columns])
    )
    return {**row, "record_key": row["record_key"].encode(), "record_value": value}


@pytest.fixture
def backlog(tmp_path):
    dataset = InputDataset.write(tmp_path, writer_schemas=REGISTRY)
    for rows in PRODUCT_FILES:
        dataset.append(
            product_changes=rows,
            product_frames=[
                encode_as_frame(row, 1, ["product_id", "tags"]) for row in rows
            ],
        )
    for rows in SESSION_FILES:
        dataset.append(
            session_events=rows,
            session_frames=[
                encode_as_frame(row, 2, SESSION_EVENT.columns) for row in rows
            ],
        )
    return dataset


@pytest.fixture
def with_a_crash(monkeypatch):
    """Return a runner that crashes a job right after its second batch writes output, then restarts it."""

    def crash_and_restart(job):
        original_append, commits = FolderTopic.append, []

        def append_and_crash(self, records, commit):
            original_append(self, records, commit)
            commits.append(commit)
            if len(commits) == 2:
                raise OSError("power cut")

        monkeypatch.setattr(FolderTopic, "append", append_and_crash)
        with pytest.raises(StreamingQueryException, match="power cut"):
            job()
        job()

    return crash_and_restart


@pytest.mark.parametrize(("sessions", "products"), [(None, 1), (1, 9), (2, 2)])
def test_typed_backlog_is_emitted_as_changelog_advances(
    spark, run, backlog, with_a_crash, sessions, products
):
    limited_run = replace(run, batch_limit=sessions, product_batch_limit=products)
    topics = {
        "sessions": backlog.topic("session_events"),
        "products": backlog.topic("product_changes"),
    }
    with_a_crash(
        lambda: enrich_events(spark, limited_run, **topics, output=backlog.topic("out"))
    )
    output_df = backlog.topic("out").read(
        spark, f"{TAGGED_LOOKUPS_SCHEMA}, commit string"
    )
    assert (
        collect_sorted_rows(output_df, "log_offset", "product_id", "tags")
        == EXPECTED_ENRICHED_LOOKUPS
    )
    assert (
        backlog.stated(
            "enrich_sessions", "SELECT log_offset, product_id, tags FROM result"
        )
        == EXPECTED_ENRICHED_LOOKUPS
    )
    assert collect_sorted_rows(output_df, "log_offset", "commit")[0][1].endswith("000")


@pytest.mark.parametrize(("sessions", "products"), [(1, 1), (1, 9)])
def test_binary_backlog_is_enriched_across_restart(
    spark, run, backlog, with_a_crash, sessions, products
):
    limited_run = replace(run, batch_limit=sessions, product_batch_limit=products)
    topics = {
        "sessions": backlog.topic("session_frames"),
        "products": backlog.topic("product_frames"),
    }
    schemas_path = backlog.topic("writer_schemas").path
    with_a_crash(
        lambda: enrich_frames(
            spark,
            limited_run,
            **topics,
            output=backlog.topic("out"),
            schemas=schemas_path,
        )
    )
    output_rows = collect_sorted_rows(
        backlog.topic("out").read(spark, FRAMES_SCHEMA), "log_offset", "record_value"
    )
    assert output_rows == [
        (offset, encode_frame(3, "s", "2025-03-03T00:00:00Z", *fields))
        for offset, *fields in EXPECTED_ENRICHED_LOOKUPS
    ]


def test_lookups_stay_buffered_until_end_of_input_when_a_partition_lags(
    spark, run, tmp_path
):
    dataset = InputDataset.write(tmp_path, session_events=[make_event(1, 50)])
    topics = {
        "sessions": dataset.topic("session_events"),
        "output": dataset.topic("out"),
    }
    live_topic = replace(dataset.topic("product_changes"), is_filling=True)
    for changes in (
        [make_upsert(1, 0, ["old"]), make_upsert(1, 99, [], "q", log_partition=1)],
        [make_upsert(2, 40, ["new"])],
    ):
        dataset.append(product_changes=changes)
        enrich_events(
            spark,
            replace(run, end_of_input=len(changes) == 1),
            **topics,
            products=live_topic,
        )
    assert collect_sorted_rows(
        dataset.topic("out").read(spark, TAGGED_LOOKUPS_SCHEMA), "tags"
    ) == [(["new"],)]


def test_buffered_lookups_are_read_twice_and_unchanged_products_are_not_rewritten(
    spark, run, tmp_path
):
    dataset = InputDataset(tmp_path)
    lookups = [make_event(offset, 50) for offset in range(4_000)]
    topics = {
        "sessions": dataset.topic("session_events"),
        "output": dataset.topic("out"),
    }
    live_topic = replace(dataset.topic("product_changes"), is_filling=True)
    for index, tag in enumerate(["old", "new"]):
        dataset.append(
            session_events=lookups[index::2],
            product_changes=[make_upsert(index, index, [tag])],
        )
        enrich_events(spark, run, **topics, products=live_topic)
    dataset.append(product_changes=[make_upsert(2, 99, [], "q")])
    with measured(spark) as metrics:
        enrich_events(spark, run, **topics, products=live_topic)
    assert collect_sorted_rows(
        dataset.topic("out").read(spark, TAGGED_LOOKUPS_SCHEMA), "tags"
    ) == [(["new"],)] * len(lookups)
    assert metrics["read_rows"] < 2.5 * len(lookups)
    latest_state_path = max(tmp_path.glob("checkpoints/*/*/state/product-versions/0*"))
    assert collect_sorted_rows(
        spark.read.parquet(str(latest_state_path)), "record_key"
    ) == [("q",)]


@pytest.mark.parametrize("max_parts", [2, stored.MAX_PARTS])
def test_duplicates_and_nulls_do_not_restore_superseded_versions(
    spark, run, tmp_path, monkeypatch, max_parts
):
    monkeypatch.setattr(stored, "MAX_PARTS", max_parts)
    initial_changes = [
        make_upsert(1, 0, ["old"]),
        make_upsert(2, 0, None, "q"),
        make_upsert(3, 0, ["keyless"], None),
    ]
    change_batches = [
        initial_changes,
        [
            make_upsert(4, 10, ["fleeting"]),
            make_upsert(5, 10, ["new", None]),
            make_upsert(5, 10, ["new", None]),
        ],
        [*initial_changes, make_tombstone(6, 20)],
        [make_upsert(7, 30, ["keyless"], None)],
    ]
    lookups = [
        make_event(seconds, seconds, "pq"[seconds % 2]) for seconds in range(40)
    ] + [make_event(40, 5, metadata=None)]
    dataset = InputDataset(tmp_path)
    for changes in change_batches:
        dataset.append(session_events=lookups, product_changes=changes)
    topics = {
        "sessions": dataset.topic("session_events"),
        "products": dataset.topic("product_changes"),
    }
    enrich_events(
        spark, replace(run, batch_limit=1), **topics, output=dataset.topic("out")
    )
    dataset.assert_stated(
        "enrich_sessions",
        dataset.topic("out").read(spark, TAGGED_LOOKUPS_SCHEMA).drop("record_key"),
    )


def test_consumer_tracks_backlog_after_spark_log_compaction(spark, run, tmp_path):
    dataset = InputDataset(tmp_path / "a folder")
    unread_flags = []
    for offset in range(12):
        dataset.append(session_events=[make_event(offset, 0)])
    consumer = Consumer(spark, "probe", replace(run, batch_limit=1))
    events = consumer.read(dataset.topic("session_events"), SESSION_EVENTS_SCHEMA)
    consumer.process(events, lambda batch: unread_flags.append(consumer.has_unread(0)))
    assert unread_flags == [True] * 11 + [False]
    assert (
        CheckpointProgress(
            Folder(spark, f"{run.checkpoints}/tagtrail/probe/progress"), 0
        ).offsets()
        == '{"logOffset":11}'
    )


def test_retried_batch_reuses_value_from_first_attempt(spark, run):
    state = Consumer(spark, "probe", run).value("horizon")
    assert [
        state.settle(commit, lambda previous: (previous or 0) - 1) for commit in "abc"
    ] == [(None, -1), (-1, -2), (-2, -3)]
    restored_state = Consumer(spark, "probe", run).value("horizon")
    assert restored_state.settle("c", lambda previous: None) == (-2, -3)
    assert (
        restored_state.settle("d", lambda previous: None)
        == restored_state.settle("d", lambda previous: 5)
        == (-3, None)
    )

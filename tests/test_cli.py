"""Tests for the command-line interface."""

import os
import signal
from datetime import date, timedelta

import pytest

from tagtrail import cli
from tagtrail.sources.schemas import FRAMES_SCHEMA
from tagtrail.sources.topics import FolderTopic, KafkaTopic
from tagtrail.streaming.enrichment import TimeSemantics
from tests.support.avro import REGISTRY, encode_frame
from tests.support.logs import (
    InputDataset,
    make_event,
    make_frame,
    collect_sorted_rows,
    make_upsert,
)


def test_options_are_parsed_by_parameter_type():
    parse = cli.build_parser().parse_args
    topics = "--sessions kafka://b:1/s --products p --output o"
    args = parse(
        f"stream enrich_events {topics} --clock arrival --poll-interval 1.5m".split()
    )
    assert (args.sessions, args.products) == (KafkaTopic("b:1", "s"), FolderTopic("p"))
    assert (args.clock, args.poll_interval, args.follow) == (
        TimeSemantics.ARRIVAL,
        timedelta(seconds=90),
        False,
    )
    assert parse(
        "query enrich_incremental_runs --data d --cuts 2025-01-02".split()
    ).cuts == [date(2025, 1, 2)]
    with pytest.raises(SystemExit):
        parse("query racing_lookups --data d --distance soon".split())


def test_query_accepts_individual_table_paths(spark, tmp_path):
    dataset = InputDataset.write(
        tmp_path,
        session_events=[make_event(1, 0)],
        product_changes=[make_upsert(1, 0, ["a"])],
    )
    table_options = [
        f"--table={name}={dataset.topic(name).path}"
        for name in ("session_events", "product_changes")
    ]
    cli.main(
        [
            "query",
            "enrich_sessions",
            *table_options,
            f"--output={tmp_path}/topic",
            f"--result={tmp_path}/result",
        ]
    )
    for folder in ("topic", "result"):
        assert collect_sorted_rows(
            spark.read.parquet(str(tmp_path / folder)), "product_id", "tags"
        ) == [("p", ["a"])]


def test_enrich_frames_follows_topics_until_sigterm(spark, tmp_path, monkeypatch):
    client_time = "2026-06-12T10:00:00Z"
    tags = ["tag-a", "tag-b"]
    lookup = encode_frame(
        2, "c-1", "lookup_product", client_time, "session_id=s-1;product_id=123"
    )
    dataset = InputDataset.write(
        tmp_path,
        writer_schemas=REGISTRY,
        product_frames=[make_frame(1, 0, b"123", encode_frame(1, "123", tags))],
        session_frames=[make_frame(1, 1, b"c-1", lookup)],
    )
    original_append = FolderTopic.append

    def send_sigterm_and_append(self, records, commit):
        os.kill(os.getpid(), signal.SIGTERM)
        return original_append(self, records, commit)

    monkeypatch.setattr(FolderTopic, "append", send_sigterm_and_append)
    topic_by_option = {
        "sessions": "session_frames",
        "products": "product_frames",
        "schemas": "writer_schemas",
        "output": "out",
    }
    options = [
        f"--{option}={dataset.topic(name).path}"
        for option, name in topic_by_option.items()
    ]
    cli.main(
        [
            "stream",
            "enrich_frames",
            *options,
            "--follow",
            "--application-id=shop",
            f"--checkpoints={tmp_path}/c",
        ]
    )
    output_rows = collect_sorted_rows(
        dataset.topic("out").read(spark, FRAMES_SCHEMA), "record_key", "record_value"
    )
    assert output_rows == [(b"123", encode_frame(3, "s-1", client_time, "123", tags))]

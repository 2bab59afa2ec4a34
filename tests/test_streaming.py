"""Tests for stateful streaming jobs under redelivery, late data, crashes and graceful shutdown."""

import random
import threading
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from tagtrail.operators.enrichment import TAGGED_LOOKUPS_SCHEMA
from tagtrail.session import RUNTIME_SETTINGS
from tagtrail.sources.schemas import SESSION_EVENTS_SCHEMA
from tagtrail.streaming import activity, copies, products, rescue, routing
from tagtrail.streaming.enrichment import enrich_events
from tagtrail.streaming.runner import Consumer, StreamRun
from tests.support.costs import measured
from tests.support.faults import FailingTopic
from tests.support.logs import (
    InputDataset,
    at,
    make_event,
    collect_sorted_rows,
    make_tombstone,
    make_upsert,
)

HOUR = 3_600


@pytest.fixture
def live(tmp_path):
    return InputDataset(tmp_path / "live")


@pytest.fixture
def batches_run_twice(monkeypatch):
    """Process every micro-batch twice to simulate a crash between its writes and its checkpoint commit."""
    original_process = Consumer.process

    def process_twice(self, stream_df, handler, **options):
        original_process(
            self, stream_df, lambda batch: [handler(batch), handler(batch)], **options
        )

    monkeypatch.setattr(Consumer, "process", process_twice)


def replay_shuffled_with_duplicates(source, target, table_name, run):
    """Append a table's rows in two overlapping random batches, yielding the run config after each."""
    rows = source.table(table_name)
    random.Random(9).shuffle(rows)
    for batch_rows, is_last in (
        (rows[: len(rows) * 3 // 5], False),
        (rows[len(rows) * 2 // 5 :], True),
    ):
        target.append(**{table_name: batch_rows})
        yield replace(run, end_of_input=is_last)


@pytest.mark.usefixtures("batches_run_twice")
class TestAnyOrderWithRepeatedBatches:
    def test_product_table(self, spark, run, awkward_shop, live, tmp_path):
        table_path = str(tmp_path / "table")
        for run_config in replay_shuffled_with_duplicates(
            awkward_shop, live, "product_changes", run
        ):
            products.maintain_product_table(
                spark,
                run_config,
                products=live.topic("product_changes"),
                table=table_path,
            )
        awkward_shop.assert_stated(
            "maintain_product_table", products.product_table(spark, table_path).read()
        )

    def test_archive(self, spark, run, awkward_shop, live, tmp_path):
        archive_path = str(tmp_path / "archive")
        for run_config in replay_shuffled_with_duplicates(
            awkward_shop, live, "session_events", run
        ):
            copies.archive_events(
                spark,
                run_config,
                sessions=live.topic("session_events"),
                archive=archive_path,
            )
        expected = {
            (*row.values(), row["record_ts"].date())
            for row in awkward_shop.table("session_events")
        }
        assert collect_sorted_rows(copies.read_archive(spark, archive_path)) == sorted(
            expected
        )

    def test_tag_windows(self, spark, run, awkward_shop, live, tmp_path):
        table_path = str(tmp_path / "table")
        topics = {
            "sessions": live.topic("session_events"),
            "products": awkward_shop.topic("product_changes"),
        }
        for run_config in replay_shuffled_with_duplicates(
            awkward_shop, live, "session_events", run
        ):
            activity.count_tag_windows(spark, run_config, **topics, table=table_path)
        awkward_shop.assert_stated(
            "stream_tag_windows", activity.tag_window_table(spark, table_path).read()
        )

    def test_visits(self, spark, run, awkward_shop, live, tmp_path):
        table_path = str(tmp_path / "table")
        for run_config in replay_shuffled_with_duplicates(
            awkward_shop, live, "session_events", run
        ):
            activity.track_visits(
                spark,
                run_config,
                sessions=live.topic("session_events"),
                table=table_path,
            )
        awkward_shop.assert_stated(
            "stream_customer_visits", activity.visit_table(spark, table_path).read()
        )

    def test_cart_outcomes(self, spark, run, awkward_shop, live, tmp_path):
        table_path = str(tmp_path / "table")
        for run_config in replay_shuffled_with_duplicates(
            awkward_shop, live, "session_events", run
        ):
            activity.match_carts(
                spark,
                run_config,
                sessions=live.topic("session_events"),
                table=table_path,
            )
        awkward_shop.assert_stated(
            "stream_lookup_to_cart",
            activity.cart_outcome_table(spark, table_path).read(),
        )

    def test_recent_products(self, spark, run, awkward_shop, live, tmp_path):
        table_path = str(tmp_path / "table")
        for run_config in replay_shuffled_with_duplicates(
            awkward_shop, live, "session_events", run
        ):
            activity.track_recent_products(
                spark,
                run_config,
                sessions=live.topic("session_events"),
                table=table_path,
            )
        recent_products = collect_sorted_rows(
            activity.recent_product_table(spark, table_path).read(),
            "customer_id",
            "recent.product_id",
        )
        assert recent_products == [
            row[:2] for row in awkward_shop.stated("stream_recently_viewed")
        ]


@pytest.mark.usefixtures("batches_run_twice")
def test_tag_feed_ignores_redelivered_changes(spark, run, live):
    initial_changes = [make_upsert(1, 0, ["a"]), make_upsert(2, 0, ["b", "b"])]
    for changes in (
        initial_changes,
        [*initial_changes, make_upsert(3, 0, ["b", None]), make_tombstone(4, 0)],
    ):
        live.append(product_changes=changes)
        products.publish_tag_changes(
            spark, run, products=live.topic("product_changes"), output=live.topic("out")
        )
    feed = collect_sorted_rows(
        live.topic("out").read(spark, products.TAG_CHANGES_SCHEMA),
        "log_offset",
        "tag",
        "change_kind",
    )
    assert feed == [
        (1, "a", "added"),
        (2, "a", "removed"),
        (2, "b", "added"),
        (4, "b", "removed"),
    ]


@pytest.mark.usefixtures("batches_run_twice")
def test_deduplication_chains_retries_across_batches_and_breaks_ties_by_offset(
    spark, run, live
):
    batches = [
        [make_event(5, 0)],
        [make_event(4, 0), make_event(5, 0), make_event(6, 600)],
        [make_event(7, 1_200), make_event(8, 1_801)],
    ]
    for events in batches:
        live.append(session_events=events)
        run_config = replace(run, end_of_input=events is batches[-1])
        copies.drop_retries(
            spark,
            run_config,
            sessions=live.topic("session_events"),
            output=live.topic("out"),
        )
    assert collect_sorted_rows(
        live.topic("out").read(spark, SESSION_EVENTS_SCHEMA), "log_offset"
    ) == [(4,), (8,)]


def test_deduplication_drops_redelivered_record_after_retry_window(spark, run, live):
    for events in ([make_event(1, 0), make_event(2, 1_000, "q")], [make_event(1, 0)]):
        live.append(session_events=events)
        run_config = replace(run, end_of_input=len(events) == 1)
        copies.drop_retries(
            spark,
            run_config,
            sessions=live.topic("session_events"),
            output=live.topic("out"),
        )
    assert collect_sorted_rows(
        live.topic("out").read(spark, SESSION_EVENTS_SCHEMA), "log_offset"
    ) == [(1,), (2,)]


def test_deduplication_shuffles_records_at_most_twice_and_distinguishes_null_fields(
    spark, run, live
):
    # Use random synthetic metadata so that shuffle compression cannot hide the payload size.
    rng, payload_size = random.Random(1), 4_000
    events = [
        make_event(i, i, metadata=rng.randbytes(payload_size // 2).hex())
        for i in range(300)
    ]
    field_overrides = [
        {"record_key": None},
        {"customer_id": None},
        {"record_key": ""},
        {"record_key": None},
    ]
    live.append(
        session_events=events
        + [
            make_event(300 + n, HOUR + n, **fields)
            for n, fields in enumerate(field_overrides)
        ]
    )
    topics = {"sessions": live.topic("session_events"), "output": live.topic("out")}
    with measured(spark) as metrics:
        copies.drop_retries(spark, replace(run, end_of_input=True), **topics)
    assert collect_sorted_rows(
        live.topic("out").read(spark, SESSION_EVENTS_SCHEMA), "log_offset"
    ) == [(n,) for n in range(303)]
    assert metrics["shuffled_bytes"] < 2.5 * payload_size * len(events)


def test_tag_windows_apply_product_changes_while_stream_is_running(
    spark, run, live, tmp_path, monkeypatch
):
    pending_batches = [
        {
            "product_changes": [
                make_upsert(2, 2, ["new"]),
                make_upsert(3, 2, ["fresh"], "q"),
            ],
            "session_events": [make_event(2, 3), make_event(3, 3, "q")],
        }
    ]
    original_process = Consumer.process
    run_config = replace(run, follow=True)

    def handle_then_append(handler, batch):
        handler(batch)
        if pending_batches:
            live.append(**pending_batches.pop())
        elif not batch.rows.filter("topic = 'sessions'").isEmpty():
            run_config.stop.set()

    def process_and_append(self, stream_df, handler, **options):
        original_process(
            self, stream_df, lambda batch: handle_then_append(handler, batch), **options
        )

    monkeypatch.setattr(Consumer, "process", process_and_append)
    live.append(
        product_changes=[make_upsert(1, 0, ["old"])], session_events=[make_event(1, 1)]
    )
    topics = {
        "sessions": live.topic("session_events"),
        "products": live.topic("product_changes"),
    }
    activity.count_tag_windows(
        spark, run_config, **topics, table=str(tmp_path / "table")
    )
    tag_counts = collect_sorted_rows(
        activity.tag_window_table(spark, str(tmp_path / "table")).read(),
        "tag",
        "lookups",
    )
    assert tag_counts == sorted([("old", 1), ("new", 1), ("fresh", 1)] * 2)


def test_unmatched_lookups_persist_across_restart_and_expire_as_event_time_advances(
    spark, run, live
):
    def append_and_run(run_config, **tables):
        live.append(**tables)
        topics = {
            "sessions": live.topic("session_events"),
            "products": live.topic("product_changes"),
        }
        rescue.retry_unmatched(
            spark,
            run_config,
            **topics,
            rescued=live.topic("rescued"),
            expired=live.topic("expired"),
        )
        resolved_dfs = [
            live.topic(name).read(spark, rescue.RESOLVED_LOOKUPS_SCHEMA)
            for name in ("rescued", "expired")
        ]
        return [
            collect_sorted_rows(df, "log_offset", "rescued_ts", "tags")
            for df in resolved_dfs
        ]

    events = [
        make_event(1, 0, "never"),
        make_event(2, 25 * HOUR, "soon"),
        make_event(3, 25 * HOUR, "never"),
    ]
    assert append_and_run(run, session_events=events, product_changes=[]) == [
        [],
        [(1, None, None)],
    ]
    changes = [
        make_upsert(1, 49 * HOUR, None, "soon"),
        make_upsert(2, 49 * HOUR, ["b"], "soon"),
    ]
    assert append_and_run(
        replace(run, end_of_input=True), session_events=events, product_changes=changes
    ) == [
        [(2, at(49 * HOUR), [])],
        [(1, None, None), (3, None, None)],
    ]


def test_write_failure_stops_job_and_restart_recovers_without_data_loss(
    spark, run, live
):
    live.append(
        session_events=[make_event(1, 1), make_event(2, 3)],
        product_changes=[make_upsert(1, 0, ["a"]), make_upsert(2, 2, ["b"])],
    )
    topics = {
        "sessions": live.topic("session_events"),
        "products": live.topic("product_changes"),
    }
    with pytest.raises(StreamingQueryException, match="disk full"):
        enrich_events(spark, run, **topics, output=FailingTopic(live.topic("out").path))
    enrich_events(spark, run, **topics, output=live.topic("out"))
    assert collect_sorted_rows(
        live.topic("out").read(spark, TAGGED_LOOKUPS_SCHEMA), "log_offset", "tags"
    ) == [(1, ["a"]), (2, ["b"])]


def test_graceful_shutdown_completes_current_batch(spark, run, live):
    def consume(run_config):
        def handle_batch(batch):
            run_config.stop.set()
            threading.Event().wait(0.5)
            processed_offsets.extend(collect_sorted_rows(batch.rows, "log_offset"))

        consumer = Consumer(spark, "probe", run_config)
        consumer.process(
            consumer.read(live.topic("session_events"), SESSION_EVENTS_SCHEMA),
            handle_batch,
        )

    processed_offsets = []
    for offset in (1, 2):
        live.append(session_events=[make_event(offset, 0)])
        consume(replace(run, follow=True, stop=threading.Event()))
    assert processed_offsets == [(1,), (2,)]


def test_new_application_id_starts_from_earliest_offset_and_respects_batch_limit(
    spark, run, live
):
    for offset in (1, 2):
        live.append(session_events=[make_event(offset, 0)])
    for application_id in ("first", "second"):
        consumer = Consumer(
            spark, "probe", replace(run, application_id=application_id, batch_limit=1)
        )
        events_df = consumer.read(live.topic("session_events"), SESSION_EVENTS_SCHEMA)
        consumer.process(
            events_df, lambda batch: live.topic("out").append(batch.rows, batch.commit)
        )
    assert collect_sorted_rows(
        live.topic("out").read(spark, SESSION_EVENTS_SCHEMA), "log_offset"
    ) == [(1,), (1,), (2,), (2,)]
    assert len(list((live.folder / "out.parquet").iterdir())) == 4


def test_job_requires_checkpoint_dir_and_resumes_in_new_spark_session(
    spark, live, tmp_path
):
    live.append(session_events=[make_event(1, 0)])
    topics = {"sessions": live.topic("session_events"), "output": live.topic("out")}
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        routing.route_events(SimpleNamespace(conf={}), StreamRun(), **topics)
    for session in (spark.newSession(), spark.newSession()):
        # The checkpoint directory is normally configured at application launch.
        session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
        session.conf.set("spark.checkpoint.dir", str(tmp_path / "shared"))
        routing.route_events(session, StreamRun(), **topics)
        assert all(session.conf.get(name, None) is None for name in RUNTIME_SETTINGS)
    assert collect_sorted_rows(
        live.topic("out").read(spark, SESSION_EVENTS_SCHEMA), "log_offset"
    ) == [(1,)]

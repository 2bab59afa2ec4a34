"""Tests for stored tables, scratch storage and topics."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from tagtrail.sources import scratch, stored
from tagtrail.sources.schemas import SESSION_EVENTS_SCHEMA
from tagtrail.sources.stored import StoredTable
from tagtrail.sources.topics import (
    FolderTopic,
    from_kafka_rows,
    open_topic,
    to_kafka_rows,
)
from tests.support.logs import at, count_result_and_scanned_rows, collect_sorted_rows

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.mark.parametrize(
    ("base_rows", "is_base_rewritten"), [(5, True), (20_000, False)]
)
def test_stored_table_merge_compacts_small_segments_and_preserves_files_from_other_runs(
    spark, tmp_path, monkeypatch, base_rows, is_base_rewritten
):
    def make_df(values_by_key):
        return spark.createDataFrame(
            pa.table(
                {"key": list(values_by_key), "value": list(values_by_key.values())}
            ),
            KEY_VALUE_SCHEMA,
        )

    monkeypatch.setattr(stored, "MAX_PARTS", 3)
    expected = {f"old{i}": 0 for i in range(base_rows)}
    StoredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).merge(
        make_df(expected).coalesce(1), "earlier-run"
    )
    table = StoredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    for step in range(1, 5):
        previous_rows = sorted(expected.items())
        upserts = {"always": step, f"new{step}": step}
        table.merge(
            make_df(upserts),
            f"c-{step}",
            deletes=make_df({f"old{step}": expected.pop(f"old{step}")}),
        )
        expected.update(upserts)
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
        assert collect_sorted_rows(table.read(before=f"c-{step}")) == previous_rows

    table.merge(make_df({"always": -1}), "c-4")
    assert collect_sorted_rows(
        table.read(only=make_df({"always": 0, "old1": 0}).select("key"))
    ) == [("always", 4)]
    segments = [
        stored.TableSegment.parse(path.name) for path in sorted(tmp_path.iterdir())
    ]
    assert segments == [
        (0, 0, "earlier-run"),
        (3, 0 if is_base_rewritten else 1, "c-3"),
        (4, 4, "c-4"),
    ]
    assert (
        table.superseded_folders()
        == [str(tmp_path / segments[0].name)] * is_base_rewritten
    )


def test_key_and_time_filters_use_data_skipping_in_new_spark_session(spark, tmp_path):
    session = spark.newSession()
    df = session.range(400_000).selectExpr(
        "string(id) AS key", "timestamp_seconds(id * 7919 % 400000) AS moment"
    )
    schema = "key string, moment timestamp"
    table_by_key = StoredTable(session, str(tmp_path / "by-key"), schema, ["key"])
    table_by_time = StoredTable(
        session,
        str(tmp_path / "by-time"),
        schema,
        ["key"],
        stored.cluster_by_hour("moment"),
    )
    for table in (table_by_key, table_by_time):
        table.merge(df, "base")
        table.merge(df.limit(10), "change")
    assert session.conf.get("spark.sql.parquet.outputTimestampType", None) is None

    session.conf.set("spark.sql.adaptive.enabled", "false")
    dfs_by_expected_count = {
        1: table_by_key.read(only=session.sql("SELECT '123456' AS key")),
        3_600: table_by_time.read(
            where=table_by_time.in_slots(session.sql("SELECT 50"))
        ),
        1_000: table_by_time.read(where=expr("moment >= timestamp_seconds(399000)")),
    }
    for expected_count, filtered_df in dfs_by_expected_count.items():
        result_count, scanned_count = count_result_and_scanned_rows(filtered_df)
        assert result_count == expected_count and scanned_count - result_count < 10_000


def test_scratch_scope_deletes_temp_tables_but_preserves_explicit_paths(
    spark, tmp_path
):
    with scratch.scope():
        (temp_file,) = scratch.materialize(
            spark.range(1, numPartitions=1), "test"
        ).inputFiles()
        retained_df = scratch.materialize(
            spark.range(1), "test", str(tmp_path / "kept")
        )
    assert scratch.shared_root(spark).removeprefix("file:") in temp_file
    assert not Path(temp_file.removeprefix("file:")).exists()
    assert collect_sorted_rows(retained_df) == [(0,)]


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///c/"}
    )
    assert scratch.shared_root(configured_session) == "hdfs:///c"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_kafka_topics_default_to_earliest_offsets_and_acks_all(spark):
    topic = open_topic("kafka://one:9092,two:9092/sessions?kafka.security.protocol=SSL")
    common_options = {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "kafka.security.protocol": "SSL",
    }
    assert topic.reader_options() == {
        **common_options,
        "subscribe": "sessions",
        "startingOffsets": "earliest",
    }
    assert topic.reader_options(500) == {
        **topic.reader_options(),
        "maxOffsetsPerTrigger": "500",
    }
    assert topic.writer_options() == {
        **common_options,
        "topic": "sessions",
        "kafka.acks": "all",
    }
    assert open_topic("s3a://bucket/sessions") == FolderTopic("s3a://bucket/sessions")
    with pytest.raises(ValueError, match="binary frames"):
        topic.read_stream(spark, SESSION_EVENTS_SCHEMA)


def test_kafka_rows_round_trip_through_frames(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    frames_df = from_kafka_rows(
        spark.createDataFrame([(b"k", None, "t", 3, 9, at(0))], schema)
    )
    assert collect_sorted_rows(frames_df) == [(3, 9, at(0), b"k", None)]
    assert collect_sorted_rows(to_kafka_rows(frames_df), "key", "value") == [
        (b"k", None)
    ]

"""Live jobs keep the frames that they skip, and a redrive recovers them. The corrupt frames here are made up."""

from tagtrail.plans.topics import queries
from tagtrail.sources.schemas import FRAMES_SCHEMA, PRODUCT, SESSION_EVENT
from tagtrail.streaming import routing
from tagtrail.streaming.quarantine import Quarantine
from tests.support.avro import REGISTRY, encode_frame, read_log
from tests.support.logs import InputDataset, make_frame, sort_rows, collect_sorted_rows


def reference_redrive(dataset, table, record_type):
    schemas = dataset.table("writer_schemas")
    stale_registry = [row for row in schemas if row["schema_id"] not in (300, 70001)]
    for row in read_log(dataset.table(table), stale_registry, record_type.topic)[1]:
        valid, corrupt = read_log([row], schemas, record_type.topic)
        value = (
            encode_frame(record_type.schema_id, *map(valid[0].get, record_type.columns))
            if valid
            else row["record_value"]
        )
        envelope = row["log_partition"], row["log_offset"], row["record_ts"]
        yield record_type.topic, *envelope, row["reason"], (
            None if valid else corrupt[0]["reason"]
        ), row["record_key"], value


def test_redrive_recovers_frames_with_late_registered_schemas_exactly_once(
    spark, small_shop, tmp_path
):
    record_types = {"session_frames": SESSION_EVENT, "product_frames": PRODUCT}
    expected = sort_rows(
        {
            row
            for table, record_type in record_types.items()
            for row in reference_redrive(small_shop, table, record_type)
        }
    )
    expected_report = [
        (*row[:6], None if row[6] is None else row[6].hex(), row[7].hex())
        for row in expected
    ]
    assert (
        collect_sorted_rows(
            queries.redrive_skipped_frames(spark, small_shop.path, output=str(tmp_path))
        )
        == expected_report
    )

    paths = {name: str(tmp_path / name) for name in ("quarantine", "retries")}
    assert (
        collect_sorted_rows(queries.redrive_quarantine(spark, small_shop.path, **paths))
        == expected_report
    )
    for topic in ("sessions", "products"):
        recovered = [
            (*row[1:4], *row[6:])
            for row in expected
            if row[0] == topic and row[5] is None
        ]
        assert recovered and len(list((tmp_path / "retries" / topic).iterdir())) == 1
        assert (
            collect_sorted_rows(
                spark.read.parquet(str(tmp_path / "retries" / topic)).drop("commit")
            )
            == recovered
        )


def test_router_deduplicates_redelivered_frames_in_quarantine(spark, run, tmp_path):
    dataset = InputDataset.write(tmp_path, writer_schemas=REGISTRY)
    quarantine_path = str(tmp_path / "quarantine")
    inputs = {
        "sessions": dataset.topic("session_frames"),
        "schemas": dataset.topic("writer_schemas").path,
    }
    corrupt = make_frame(1, 0, b"\xff", b"junk!")
    lookup = make_frame(2, 0, None, encode_frame(2, "c", "lookup_product", "noon", "p"))
    for batch in (
        [corrupt, corrupt, lookup],
        [corrupt, make_frame(3, 0, None, b""), make_frame(4, 0, None, None)],
    ):
        dataset.append(session_frames=batch)
        routing.route_frames(
            spark,
            run,
            **inputs,
            output=dataset.topic("out"),
            quarantine=quarantine_path,
        )
    quarantined = collect_sorted_rows(
        Quarantine(spark, quarantine_path).read(),
        "log_offset",
        "record_key",
        "record_value",
        "reason",
    )
    assert quarantined == [
        (1, b"\xff", b"junk!", "bad_magic"),
        (3, None, b"", "short_frame"),
    ]
    assert collect_sorted_rows(
        dataset.topic("out").read(spark, FRAMES_SCHEMA), "log_offset"
    ) == [(2,)]

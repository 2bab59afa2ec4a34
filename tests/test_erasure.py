"""Tests for erasing customers from date-partitioned tables. All customer data is synthetic."""

import random
from pathlib import Path

import pytest

from tagtrail.functions.times import log_date
from tagtrail.operators import enrichment, erasure
from tagtrail.plans.logs.queries import erase_customers, prepare_erasure
from tagtrail.sources.tables import Tables
from tests.support.costs import measured
from tests.support.logs import (
    InputDataset,
    at,
    make_event,
    sort_rows,
    collect_sorted_rows,
    make_tombstone,
    make_upsert,
)

DAY = 86_400
EVENTS = [
    make_event(1, 10, customer_id="ann", record_key="ann"),
    make_event(2, 20, customer_id="bob", record_key="bob"),
    make_event(3, 30, customer_id="kiosk", record_key="ann"),
    make_event(4, 40, customer_id="Ann", record_key=None),
    make_event(1, 50, customer_id=None, record_key=None, log_partition=1),
    make_event(5, DAY, customer_id="ann", record_key=None),
    make_tombstone(6, DAY + 1, "ann"),
    make_event(7, 2 * DAY, customer_id="cy", record_key=""),
    make_tombstone(8, 3 * DAY, ""),
]
EXPECTED_WITHOUT_ANN = [(0, 2), (0, 4), (0, 7), (0, 8), (1, 1)], [
    (0, 2),
    (0, 4),
    (0, 7),
    (1, 1),
]
EXPECTED_WITHOUT_BOTH = [(0, 4), (0, 7), (0, 8), (1, 1)], [(0, 4), (0, 7), (1, 1)]


class ErasureTables:
    """Archive and enriched test tables, each with one file per date partition."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir / "tables"
        self.shop = InputDataset.write(
            base_dir,
            session_events=EVENTS,
            product_changes=[make_upsert(0, 0, ["tag"])],
        )
        self.paths = [str(self.folder / name) for name in ("archive", "enriched")]
        tables = Tables(spark, self.shop.path)
        for df, path in zip(
            [tables.events, enrichment.enrich(tables.events, tables.changes)],
            self.paths,
        ):
            df.select("*", log_date()).coalesce(1).write.parquet(
                path, partitionBy="log_date"
            )

    def prepare(self, *customer_ids):
        requests_df = self.spark.createDataFrame(
            [(customer_id,) for customer_id in customer_ids], "customer_id string"
        )
        return [
            Path(path)
            for _, path in collect_sorted_rows(
                erasure.prepare(*self.paths, requests_df), "step", "path"
            )
        ]

    def erase(self, *customer_ids, stop_after=None):
        for path in self.prepare(*customer_ids)[:stop_after]:
            path.unlink()

    def rows(self, *columns):
        return tuple(
            collect_sorted_rows(self.spark.read.parquet(path), *columns)
            for path in self.paths
        )

    def positions(self):
        return self.rows("log_partition", "log_offset")

    def files(self, day="*"):
        return {
            path: path.stat().st_mtime_ns
            for path in self.folder.glob(f"*/log_date={day}/*.parquet")
        }


@pytest.fixture
def store(spark, tmp_path):
    return ErasureTables(spark, tmp_path)


def test_erasure_preserves_unaffected_rows_and_partitions_and_is_idempotent(
    store, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rows_before = store.rows()
    unaffected_files = store.files("2025-03-05")
    store.erase("ann", "ann", None, "nobody")
    assert store.rows() == tuple(
        [row for row in rows if row[:2] in positions]
        for rows, positions in zip(rows_before, EXPECTED_WITHOUT_ANN)
    )
    assert store.files("2025-03-05") == unaffected_files and not store.files(
        "2025-03-04"
    )
    files_after = store.files()
    assert store.prepare("ann") == [] and store.files() == files_after


def test_prepare_deletes_nothing_and_is_idempotent(store):
    files_before = store.files()
    paths_to_delete = store.prepare("ann")
    files_after = store.files()
    assert files_before.items() < files_after.items()
    assert store.prepare("ann") == paths_to_delete and store.files() == files_after


@pytest.mark.parametrize("removed", [0, 1, 3, None])
def test_interrupted_erasure_completes_with_later_requests(store, removed):
    store.erase("ann", stop_after=removed)
    store.erase("bob", *([] if removed is None else ["ann"]))
    assert store.positions() == EXPECTED_WITHOUT_BOTH


def test_requests_are_read_from_a_table(spark, store):
    spark.sql("SELECT 'bob' AS customer_id").write.parquet(
        f"{store.shop.path}/erasure_requests.parquet"
    )
    manifest_df = prepare_erasure(
        spark, store.shop.path, archive=store.paths[0], enriched=store.paths[1]
    )
    assert [row[:2] for row in manifest_df.collect()] == [
        (1, at(0).date()),
        (2, at(0).date()),
    ]


def test_records_are_shuffled_on_initial_write_but_not_on_erasure(spark, tmp_path):
    # Use random synthetic metadata so that shuffle compression cannot shrink it.
    rng, metadata_size = random.Random(1), 4_000
    events = [
        make_event(
            n,
            n,
            customer_id=f"c{n % 10}",
            metadata=rng.randbytes(metadata_size // 2).hex(),
        )
        for n in range(500)
    ]
    events = [{**record, "event_type": "search"} for record in events] + [
        make_tombstone(500, 500, "c3")
    ]
    dataset = InputDataset.write(
        tmp_path, session_events=events, product_changes=[make_upsert(0, 0, ["tag"])]
    )
    with measured(spark) as metrics:
        assert collect_sorted_rows(erase_customers(spark, dataset.path)) == [
            (at(0).date(), 501, 450, 0, 0)
        ]
    assert metrics["shuffled_bytes"] < 1.5 * metadata_size * len(events)


def test_erasure_scans_archive_only_to_count_search_locate_rewrite_and_recount(
    spark, tmp_path
):
    events = [
        make_event(n, n, customer_id=f"c{n % 10}", event_type="search")
        for n in range(5_000)
    ]
    dataset = InputDataset.write(
        tmp_path,
        session_events=[*events, make_tombstone(5_000, 0, "c3")],
        product_changes=[],
    )
    with measured(spark) as metrics:
        assert collect_sorted_rows(erase_customers(spark, dataset.path)) == [
            (at(0).date(), 5_001, 4_500, 0, 0)
        ]
    log_scans, archive_scans = 5, 5
    assert metrics["read_rows"] < (log_scans + archive_scans + 0.5) * len(events)


@pytest.mark.parametrize(
    ("odd", "added"),
    [
        ([EVENTS[0], EVENTS[1], EVENTS[1]], []),
        ([EVENTS[1]], []),
        ([EVENTS[7]], [(0, 7)]),
        ([make_event(1, 2 * DAY, customer_id="dee", record_key=None)], []),
        ([make_event(9, 60, customer_id="ann", log_partition=None)], [(None, 9)]),
        ([make_event(None, 60, customer_id="ann")], [(0, None)]),
    ],
    ids=[
        "copies",
        "saved copy",
        "copy on a quiet day",
        "reused position",
        "no partition",
        "no offset",
    ],
)
def test_duplicate_and_null_positions_in_appended_file(
    spark, store, tmp_path, odd, added
):
    extra_events_df = Tables(
        spark, InputDataset.write(tmp_path / "odd", session_events=odd).path
    ).events
    extra_events_df.select("*", log_date()).write.parquet(
        store.paths[0], mode="append", partitionBy="log_date"
    )
    store.erase("ann")
    assert store.positions() == (
        sort_rows(EXPECTED_WITHOUT_ANN[0] + added),
        EXPECTED_WITHOUT_ANN[1],
    )
    assert store.prepare("ann") == []


def test_daily_counts_include_fully_erased_partitions(spark, store):
    counts = [(5, 3, 5, 3), (2, 0, 1, 0), (1, 1, 1, 1), (1, 1, 0, 0)]
    expected = [(at(day * DAY).date(), *row) for day, row in enumerate(counts)]
    assert collect_sorted_rows(erase_customers(spark, store.shop.path)) == expected

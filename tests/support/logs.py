"""Build small logs, and compare results with DuckDB's."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tagtrail.plans import statements
from tagtrail.sources.topics import FolderTopic

BASE_TIME = datetime(2025, 3, 3, tzinfo=timezone.utc)

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
ENVELOPE_FIELDS = [
    ("log_partition", pa.int64()),
    ("log_offset", pa.int64()),
    ("record_ts", TIMESTAMP_TYPE),
]
TYPED_RECORD_FIELDS = [
    *ENVELOPE_FIELDS,
    ("record_key", pa.string()),
    ("is_tombstone", pa.bool_()),
]
FRAME_FIELDS = [
    *ENVELOPE_FIELDS,
    ("record_key", pa.binary()),
    ("record_value", pa.binary()),
]
EVENT_FIELDS = [
    (name, pa.string())
    for name in ("customer_id", "event_type", "event_time", "metadata")
]
TABLE_SCHEMAS = {
    "session_events": [*TYPED_RECORD_FIELDS, *EVENT_FIELDS],
    "product_changes": [
        *TYPED_RECORD_FIELDS,
        ("product_id", pa.string()),
        ("tags", pa.list_(pa.string())),
    ],
    "session_frames": FRAME_FIELDS,
    "product_frames": FRAME_FIELDS,
    "tagged_frames": FRAME_FIELDS,
    "writer_schemas": [
        ("schema_id", pa.int64()),
        ("subject", pa.string()),
        ("schema_version", pa.int32()),
        ("schema_json", pa.string()),
    ],
    "offset_commits": [
        ("commit_id", pa.int64()),
        ("consumer_group", pa.string()),
        ("log_partition", pa.int64()),
        ("next_offset", pa.int64()),
        ("commit_ts", TIMESTAMP_TYPE),
    ],
}


def at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def make_envelope(offset: int, seconds: float) -> dict:
    return {"log_partition": 0, "log_offset": offset, "record_ts": at(seconds)}


def make_event(offset: int, seconds: float, product: str = "p", **overrides) -> dict:
    """A lookup of ``product`` in session s, unless overridden."""
    payload = {
        "customer_id": "c",
        "event_type": "lookup_product",
        "event_time": "2025-03-03T00:00:00Z",
        "metadata": f"session_id=s;product_id={product}",
    }
    return {
        **make_envelope(offset, seconds),
        "record_key": "c",
        "is_tombstone": False,
        **payload,
        **overrides,
    }


def make_upsert(
    offset: int,
    seconds: float,
    tags: list | None,
    product: str | None = "p",
    **overrides,
) -> dict:
    payload = {"product_id": product, "tags": tags}
    return {
        **make_envelope(offset, seconds),
        "record_key": product,
        "is_tombstone": False,
        **payload,
        **overrides,
    }


def make_tombstone(
    offset: int, seconds: float, key: str | None = "p", **overrides
) -> dict:
    return {
        **make_envelope(offset, seconds),
        "record_key": key,
        "is_tombstone": True,
        **overrides,
    }


def make_frame(
    offset: int, seconds: float, key: bytes | None, value: bytes | None, **overrides
) -> dict:
    return {
        **make_envelope(offset, seconds),
        "record_key": key,
        "record_value": value,
        **overrides,
    }


def collect_sorted_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """The rows as sorted tuples, with timestamps in UTC."""
    return _to_sorted_tuples((result.select(*columns) if columns else result).toArrow())


def count_result_and_scanned_rows(result: DataFrame) -> tuple[int, int]:
    """Run a query, with adaptive execution off, and count its rows and those that its file scans produced."""
    found = len(result.collect())
    leaves = result._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    return found, sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


class InputDataset:
    """A folder of input tables, which queries take as their ``data``."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.path = str(folder)

    @classmethod
    def write(cls, folder: Path, **tables: list[dict]) -> InputDataset:
        shop = cls(folder)
        shop.append(**tables)
        return shop

    def append(self, **tables: list[dict]) -> None:
        """Add one file to each table, dated after those before it, so that streams take them in order."""
        for name, rows in tables.items():
            target = self.folder / f"{name}.parquet"
            target.mkdir(parents=True, exist_ok=True)
            number = len(list(target.iterdir()))
            pq.write_table(
                pa.Table.from_pylist(rows, pa.schema(TABLE_SCHEMAS[name])),
                target / f"{number}.parquet",
            )
            os.utime(target / f"{number}.parquet", (at(number).timestamp(),) * 2)

    def topic(self, name: str) -> FolderTopic:
        return FolderTopic(str(self.folder / f"{name}.parquet"))

    def table(self, name: str) -> list[dict]:
        return pq.read_table(self.folder / f"{name}.parquet").to_pylist()

    def stated(self, name: str, query: str = "FROM result") -> list[tuple]:
        """The rows of the library's SQL statement ``name``, or of a ``query`` over them as the table result."""
        return _to_sorted_tuples(self._run(name, query))

    def assert_stated(self, name: str, result: DataFrame) -> None:
        """Check that a result has the columns and the rows of the SQL statement ``name``."""
        expected = self._run(name, "FROM result")
        assert result.columns == expected.column_names
        tolerant = [
            tuple(
                pytest.approx(value) if isinstance(value, float) else value
                for value in row
            )
            for row in _to_sorted_tuples(expected)
        ]
        assert collect_sorted_rows(result) == tolerant

    def _run(self, name: str, query: str) -> pa.Table:
        with duckdb.connect() as database:
            for table in TABLE_SCHEMAS:
                if (self.folder / f"{table}.parquet").exists():
                    database.register(
                        table, pq.read_table(self.folder / f"{table}.parquet")
                    )
            database.execute(
                f"CREATE TABLE result AS {statements.load_statement(name)}"
            )
            return database.sql(query).to_arrow_table()


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(TIMESTAMP_TYPE) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return sort_rows(zip(*[column.to_pylist() for column in columns]))


def _sort_key(value) -> tuple:
    if isinstance(value, list):
        return 1, [_sort_key(item) for item in value]
    return (0,) if value is None else (1, value)

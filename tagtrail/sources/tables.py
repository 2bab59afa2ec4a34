"""Resolve input tables by name and read them with their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tagtrail.sources import schemas
from tagtrail.sources.topics import Topic, open_topic

SCHEMAS = {
    "session_events": schemas.SESSION_EVENTS_SCHEMA,
    "product_changes": schemas.PRODUCT_CHANGES_SCHEMA,
    "session_frames": schemas.FRAMES_SCHEMA,
    "product_frames": schemas.FRAMES_SCHEMA,
    "tagged_frames": schemas.FRAMES_SCHEMA,
    "writer_schemas": schemas.WRITER_SCHEMAS_SCHEMA,
    "offset_commits": schemas.OFFSET_COMMITS_SCHEMA,
}

# A folder containing each table as <name>.parquet, or a mapping from table name to location.
DataLocation = str | Mapping[str, str]


class Tables:
    """The input tables of a job."""

    def __init__(self, spark: SparkSession, data: DataLocation):
        self.spark = spark
        self.data = data

    def location(self, name: str) -> str:
        if not isinstance(self.data, Mapping):
            return f"{str(self.data).rstrip('/')}/{name}.parquet"
        if name not in self.data:
            raise ValueError(f"no location is given for the table {name}")
        return self.data[name]

    def topic(self, name: str) -> Topic:
        return open_topic(self.location(name))

    def read(self, name: str) -> DataFrame:
        return self.topic(name).read(self.spark, SCHEMAS[name])

    @property
    def events(self) -> DataFrame:
        return self.read("session_events")

    @property
    def changes(self) -> DataFrame:
        return self.read("product_changes")

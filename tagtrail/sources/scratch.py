"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss and truncates the lineage. The planner also knows its size, so it
broadcasts the table if it is small and otherwise plans a plain shuffle join whose skewed partitions AQE can
split. That is not possible when one side of the join comes directly from an aggregation.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from tagtrail.sources.files import Folder

_folders_of_process: list[Folder] = []
_folders_in_scope: ContextVar[list[Folder]] = ContextVar(
    "folders_in_scope", default=_folders_of_process
)


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a one-machine session may go without it."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tagtrail-"))
    return sc.getCheckpointDir()


def new_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared root. It is deleted when the enclosing ``scope`` or the process exits."""
    path = f"{shared_root(spark)}/tagtrail-scratch/{label}-{uuid.uuid4().hex}"
    _folders_in_scope.get().append(Folder(spark, path))
    return path


def materialize(
    df: DataFrame, label: str, path: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to Parquet and read it back. ``path`` must not exist and defaults to a scratch path."""
    spark = df.sparkSession
    path = path or new_path(spark, label)
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def materialize_if_large(df: DataFrame, label: str) -> DataFrame:
    """Materialize the lookup side of a join if its estimated size exceeds the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df if estimated_bytes(df) <= threshold else materialize(df, label)


def estimated_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate, derived from file sizes. It is very large if the size is unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


@contextmanager
def scope() -> Iterator[None]:
    """On exit, delete the scratch directories created in the block. DataFrames backed by them become unusable."""
    folders: list[Folder] = []
    token = _folders_in_scope.set(folders)
    try:
        yield
    finally:
        _folders_in_scope.reset(token)
        for folder in folders:
            folder.remove()


@atexit.register
def _remove_folders_of_process() -> None:
    """Delete unscoped scratch directories. If the JVM has stopped, leave them to the storage retention policy."""
    with suppress(Py4JError, ConnectionError):
        for folder in _folders_of_process:
            folder.remove()

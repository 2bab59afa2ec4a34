"""Replay a stored log into a topic in batches (deliveries) to backfill a streaming job incrementally.

The file stream source reads files in write order, which is arbitrary for a stored log. A replay controls
which records go into each delivery. The records themselves are not modified.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tagtrail.sources import scratch
from tagtrail.sources.files import Folder
from tagtrail.sources.topics import FolderTopic


class Replay:
    """Stage the selected ``columns`` of ``log_df`` and publish them to a topic in batches by ``delivery_index``.

    Pending deliveries represent records that have not been produced yet, or an unread backlog if ``is_backlog``.
    """

    def __init__(
        self,
        log_df: DataFrame,
        delivery_index: Column,
        columns: Sequence[str] = ("*",),
        is_backlog: bool = False,
    ):
        self._is_backlog = is_backlog
        self._folder = Folder(
            log_df.sparkSession, scratch.new_path(log_df.sparkSession, "replay")
        )
        self._pending, self._delivered = (
            self._folder / "pending",
            self._folder / "delivered",
        )
        batched_df = log_df.select(
            *columns, delivery_index.cast("int").alias("delivery")
        )
        batched_df.write.parquet(self._pending.path, partitionBy="delivery")
        self._delivered.create()

    def deliver(self, index: int) -> FolderTopic:
        """Publish one delivery, which may be empty, and return the topic."""
        partition_dir = self._pending / f"delivery={index}"
        if partition_dir.exists():
            partition_dir.move_to(self._delivered / f"delivery={index}")
        return FolderTopic(
            self._delivered.path,
            is_filling=self._is_backlog and bool(self._pending.names()),
        )

    def discard(self) -> None:
        """Delete this replay's copy of the log."""
        self._folder.remove()


def equal_width_boundaries(df: DataFrame, value: Column, num_buckets: int) -> list[int]:
    """Return boundaries that split the range of an integer ``value`` into ``num_buckets`` equal-width buckets."""
    min_value, max_value = df.agg(F.min(value), F.max(value)).first()
    if min_value is None:
        return []
    return [
        min_value + (max_value - min_value + 1) * i // num_buckets
        for i in range(1, num_buckets)
    ]


def bucket_index(value: Column, boundaries: list[int]) -> Column:
    """Return the zero-based bucket index of ``value``. A value equal to a boundary falls in the upper bucket."""
    return sum(((value >= boundary).cast("int") for boundary in boundaries), lit(0))

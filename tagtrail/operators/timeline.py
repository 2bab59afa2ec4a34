"""Point-in-time join: match each row to the validity interval of its key that contains its timestamp.

Joining on the key and filtering by time would compare every lookup of a popular product with every one of its
versions. Instead, each key's intervals are grouped into a multi-level page index. A row is resolved to its page
with one small join per level, comparing at most ``PAGE_SIZE`` candidates in each. Nearly all keys fit in a single
page and need no index entries.

The large side is scanned once, and is not shuffled as long as the timeline is small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    shiftright,
    unix_micros,
    when,
)

from tagtrail.sources.scratch import materialize

PAGE_BITS = 6
PAGE_SIZE = 1 << PAGE_BITS
MAX_BROADCAST_BYTES = 64 << 20
PAGE_ENTRY_BYTES = 64
MIN_MICROS = -(2**63)
MAX_MICROS = 2**63 - 1


class Timeline:
    """Validity intervals materialized for point-in-time joins.

    ``intervals`` has the string columns ``keys``, ``valid_from`` (inclusive), ``valid_to`` (exclusive), a
    ``sequence`` that numbers each key's intervals from 1 in time order, and any other columns. A null bound means
    unbounded. A key's intervals must not overlap, but may be empty or have gaps, and the oldest may be omitted.
    The intervals are materialized unless ``is_stored`` indicates that they already are.
    """

    def __init__(
        self, intervals: DataFrame, keys: Sequence[str], is_stored: bool = False
    ):
        self.keys = list(keys)
        self.intervals = intervals if is_stored else materialize(intervals, "timeline")
        self._page_bytes = self._measure_pages()

    def join(
        self,
        df: DataFrame,
        at: str,
        columns: Sequence[Column | str],
        how: str = "inner",
    ) -> DataFrame:
        """Add ``columns`` from the interval that contains each row's timestamp ``at``. ``how`` is inner or left."""
        with_page = df.withColumn("_page", lit(0).cast("bigint"))
        for level in sorted(self._page_bytes, reverse=True):
            pages = self._pages(level)
            if self._page_bytes[level] <= MAX_BROADCAST_BYTES:
                pages = broadcast(pages)
            with_page = self._descend(with_page, pages, at, "left")
            with_page = with_page.withColumn("_page", coalesce("_entry", lit(0))).drop(
                "_entry"
            )
        entries = self.intervals.select(
            *self.keys, col("sequence").alias("_entry"), *_interval_bounds(), *columns
        )
        entries = entries.filter(col("_from") < col("_to"))
        return self._descend(with_page, entries, at, how).drop("_page", "_entry")

    def _descend(
        self, df: DataFrame, entries: DataFrame, at: str, how: str
    ) -> DataFrame:
        """Join each row to the entry in its current page that contains its timestamp."""
        key_aliases = {key: f"_key_{key}" for key in self.keys}
        condition = [
            *[col(key) == col(alias) for key, alias in key_aliases.items()],
            col("_page") == shiftright("_entry", PAGE_BITS),
            col("_from") <= unix_micros(at),
            unix_micros(at) < col("_to"),
        ]
        return df.join(entries.withColumnsRenamed(key_aliases), condition, how).drop(
            "_from", "_to", *key_aliases.values()
        )

    def _pages(self, level: int) -> DataFrame:
        """Return the time range of each page at ``level``. Page 0 is omitted because unmatched rows default to it."""
        return (
            self.intervals.filter(col("sequence") >= PAGE_SIZE**level)
            .select(
                *self.keys,
                shiftright("sequence", PAGE_BITS * level).alias("_entry"),
                *_interval_bounds(),
            )
            .groupBy(*self.keys, "_entry")
            .agg(F.min("_from").alias("_from"), F.max("_to").alias("_to"))
        )

    def _measure_pages(self) -> dict[int, int]:
        """Return an upper bound on the size in bytes of each non-empty index level."""
        entry_bytes = sum(
            (octet_length(key) for key in self.keys), lit(PAGE_ENTRY_BYTES)
        )
        # Count each key's last interval as a proxy for the start of its first page, which may have been omitted.
        is_page_start = (col("sequence") % PAGE_SIZE == 0) | col("valid_to").isNull()
        paged = self.intervals.filter(col("sequence") >= PAGE_SIZE)
        max_seq, size = paged.agg(
            F.max("sequence"), F.sum(when(is_page_start, entry_bytes).otherwise(0))
        ).first()
        num_levels = ((max_seq or 1).bit_length() - 1) // PAGE_BITS
        return dict.fromkeys(range(1, num_levels + 1), size)


def _interval_bounds() -> list[Column]:
    return [
        coalesce(unix_micros("valid_from"), lit(MIN_MICROS)).alias("_from"),
        coalesce(unix_micros("valid_to"), lit(MAX_MICROS)).alias("_to"),
    ]

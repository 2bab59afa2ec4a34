"""Skew-tolerant running aggregates and lag/lead over ordered groups of any size.

A regular window sends a whole group to one task, and a single product, session or log partition may hold a third
of the rows. Skewed groups are therefore split into ordered chunks. The window runs per chunk, and a summary table
with one row per chunk supplies the carry-over from the other chunks. Without skew, this is just a regular window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    collect_list,
    concat,
    desc,
    flatten,
    get,
    greatest,
    lit,
    max_by,
    min_by,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from tagtrail.functions.literals import typed_literal
from tagtrail.sources.scratch import estimated_bytes, materialize

# Minimum rows per chunk. On large inputs, a chunk is about an eighth of a shuffle partition.
MIN_CHUNK_ROWS_SETTING = "spark.tagtrail.minChunkRows"
DEFAULT_MIN_CHUNK_ROWS = 50_000
CHUNKS_PER_PARTITION = 8
MAX_SPLIT_POINTS = 16_384

# Inputs smaller than one chunk, assuming this many bytes per row, are not sampled for skew.
STORED_BYTES_PER_ROW = 16
SAMPLES_PER_CHUNK = 16
MIN_SAMPLE_TASKS = 4


@dataclass(frozen=True)
class RunningMax:
    """Cumulative maximum up to and including the current row."""

    column: str

    def within(self, window: WindowSpec) -> Column:
        return F.max(self.column).over(window.rowsBetween(Window.unboundedPreceding, 0))

    def across(self, order_by: Sequence[str], chunk_window: WindowSpec) -> Column:
        return F.max(F.max(self.column)).over(
            chunk_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, partial: Column, carry: Column | None) -> Column:
        return partial if carry is None else greatest(partial, carry)


@dataclass(frozen=True)
class RunningSum:
    """Cumulative sum up to and including the current row."""

    column: Column | str

    def within(self, window: WindowSpec) -> Column:
        return F.sum(self.column).over(window.rowsBetween(Window.unboundedPreceding, 0))

    def across(self, order_by: Sequence[str], chunk_window: WindowSpec) -> Column:
        return F.sum(F.sum(self.column)).over(
            chunk_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, partial: Column, carry: Column | None) -> Column:
        return partial if carry is None else coalesce(partial + carry, partial, carry)


@dataclass(frozen=True)
class AdjacentValue:
    """Value from the next row (``step`` 1) or the previous row (-1); null at the group boundary.

    Values are wrapped in a struct so that a null value is not mistaken for a chunk boundary.
    """

    column: str
    step: int

    def within(self, window: WindowSpec) -> Column:
        return F.lead(struct(self.column), self.step).over(window)

    def across(self, order_by: Sequence[str], chunk_window: WindowSpec) -> Column:
        boundary_agg = min_by if self.step > 0 else max_by
        return F.lead(
            boundary_agg(struct(self.column), struct(*order_by)), self.step
        ).over(chunk_window)

    def combine(self, partial: Column, carry: Column | None) -> Column:
        return (partial if carry is None else coalesce(partial, carry))[self.column]


def row_number() -> RunningSum:
    """Return a measure for the 1-based row number within each group."""
    return RunningSum(lit(1))


def lag(column: str) -> AdjacentValue:
    return AdjacentValue(column, -1)


def lead(column: str) -> AdjacentValue:
    return AdjacentValue(column, 1)


def materialize_for_scan(df: DataFrame, label: str) -> DataFrame:
    """Materialize an expensive DataFrame if it is large enough for ``scan`` to read it more than once."""
    return materialize(df, label) if _may_have_skewed_groups(df) else df


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: RunningMax | RunningSum | AdjacentValue,
) -> DataFrame:
    """Add a column for each measure, computed over a window partitioned by ``keys`` and sorted by ``order_by``.

    The ``order_by`` columns must be non-null integers or timestamps that uniquely identify a row within its group.
    ``df`` is read up to three times, so it should be cheap to compute or materialized.
    """
    chunked, has_splits = _split_skewed_groups(df, keys, order_by)
    window = Window.partitionBy(*keys, "_chunk").orderBy(*order_by)
    windowed = chunked.withColumns(
        {name: measure.within(window) for name, measure in measures.items()}
    )
    carry_cols = dict.fromkeys(measures)
    if has_splits:
        chunk_window = Window.partitionBy(*keys).orderBy("_chunk")
        carry_aggs = [
            measure.across(order_by, chunk_window).alias(name)
            for name, measure in measures.items()
        ]
        summary = chunked.filter("_is_cut").groupBy(*keys, "_chunk").agg(*carry_aggs)
        windowed = _attach_carry(windowed, summary, keys, struct(*measures))
        carry_cols = {name: F.col("_carry")[name] for name in measures}
    result_cols = {
        name: measure.combine(F.col(name), carry_cols[name])
        for name, measure in measures.items()
    }
    return windowed.withColumns(result_cols).drop("_is_cut", "_chunk", "_carry")


def with_preceding_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    column: str,
    depth: int,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, an array of the ``column`` values from up to ``depth`` preceding rows, oldest first.

    ``column`` must be non-null. The other inputs have the same requirements as in ``scan``.
    """

    def take_last(values: Column) -> Column:
        return F.slice(values, greatest(size(values) - depth + 1, lit(1)), depth)

    chunked, has_splits = _split_skewed_groups(df, keys, order_by)
    window = Window.partitionBy(*keys, "_chunk").orderBy(*order_by)
    lagged = [F.lag(column, offset).over(window) for offset in range(depth, 0, -1)]
    windowed = chunked.withColumn(output_col, array_compact(array(*lagged)))
    if has_splits:
        chunk_keys = [*keys, "_chunk"]
        tail_rows = top_per_group(
            chunked.filter("_is_cut"),
            chunk_keys,
            [desc(col) for col in order_by],
            depth,
            "_rank",
        )
        tail = sort_array(collect_list(struct("_rank", column)), asc=False)[column]
        chunk_window = (
            Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(-depth, -1)
        )
        carry = take_last(flatten(collect_list("_tail").over(chunk_window)))
        windowed = _attach_carry(
            windowed,
            tail_rows.groupBy(*chunk_keys).agg(tail.alias("_tail")),
            keys,
            carry,
        )
        windowed = windowed.withColumn(
            output_col, coalesce(take_last(concat("_carry", output_col)), output_col)
        )
    return windowed.drop("_is_cut", "_chunk", "_carry")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the group limit before the shuffle (for limits up to 1,000 by default), so skewed groups are safe.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def last_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    return first_per_group(df, keys, [desc(column) for column in order_by])


def _split_skewed_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Add ``_chunk``, non-decreasing in each group's order, and return whether any group was split (``_is_cut``)."""
    dtypes = dict(df.dtypes)
    sort_keys = [
        unix_micros(col) if dtypes[col] == "timestamp" else F.col(col).cast("bigint")
        for col in order_by
    ]
    group_hash = xxhash64(lit(0), *keys)
    range_key = array(group_hash, *sort_keys)
    splits = _choose_split_points(df, range_key)
    chunked = df.withColumn("_chunk", lit(0))
    if not splits:
        return chunked, False

    chunked = chunked.withColumns(
        {
            "_point": range_key,
            "_is_cut": group_hash.isin(sorted({s[0] for s in splits})),
        }
    )
    # Binary search for the number of split points at or before each row. Each projection resolves one more bit.
    for bit in reversed(range(len(splits).bit_length())):
        pivots = typed_literal(
            splits[2**bit - 1 :: 2 ** (bit + 1)], "array<array<bigint>>"
        )
        is_upper_half = F.col("_is_cut") & (get(pivots, "_chunk") <= F.col("_point"))
        chunked = chunked.withColumn(
            "_chunk", 2 * F.col("_chunk") + when(is_upper_half, 1).otherwise(0)
        )
    return chunked.drop("_point"), True


def _choose_split_points(df: DataFrame, range_key: Column) -> list[list[int]]:
    """Return at most ``MAX_SPLIT_POINTS`` sorted points that split skewed groups into roughly equal chunks.

    As in range partitioning, they are quantiles of a bounded random sample. The sample only affects how the work
    is distributed: every row is processed, and any choice of split points gives the same result.
    """
    if not _may_have_skewed_groups(df):
        return []
    min_rows = _min_chunk_rows(df)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_splits = min(MAX_SPLIT_POINTS, CHUNKS_PER_PARTITION * num_partitions)
    stride = min(SAMPLES_PER_CHUNK, min_rows)
    # Use enough tasks that none receives more than a chunk's worth of sampled rows.
    num_tasks = max(
        MIN_SAMPLE_TASKS,
        min(
            num_partitions,
            CHUNKS_PER_PARTITION * num_partitions * stride // min_rows + 1,
        ),
    )
    sample_hash = shiftrightunsigned(xxhash64("point"), 2)
    samples = (
        df.select(range_key.alias("point"))
        .filter(sample_hash < 2**62 * stride // min_rows)
        .repartition(num_tasks)
        .orderBy(sample_hash)
        .take(stride * max_splits)
    )
    points_by_group = groupby(
        sorted(row.point for row in samples), key=lambda point: point[0]
    )
    return [
        split for _, points in points_by_group for split in list(points)[stride::stride]
    ]


def _min_chunk_rows(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(MIN_CHUNK_ROWS_SETTING, str(DEFAULT_MIN_CHUNK_ROWS))
    )


def _may_have_skewed_groups(df: DataFrame) -> bool:
    return estimated_bytes(df) >= _min_chunk_rows(df) * STORED_BYTES_PER_ROW


def _attach_carry(
    df: DataFrame, chunk_summary: DataFrame, keys: Sequence[str], carry: Column
) -> DataFrame:
    """Join each row to its chunk's ``_carry``. A split point adds at most two chunks, bounding the broadcast size."""
    chunk_key = struct(*keys, "_chunk")
    carry_lookup = broadcast(
        chunk_summary.select(chunk_key.alias("_of_chunk"), carry.alias("_carry"))
    )
    return df.join(carry_lookup, chunk_key == F.col("_of_chunk"), "left").drop(
        "_of_chunk"
    )

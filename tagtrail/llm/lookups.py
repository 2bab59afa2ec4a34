"""Count integer keys extracted from text, such as word hashes, and sum their lookup values per document."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, inline, lit, log2

from tagtrail.llm.batches import to_list_array, sliced_udf, iter_slices
from tagtrail.llm.rows import row_key, text_bytes
from tagtrail.sources.scratch import materialize

# Maps a batch of UTF-8 texts to one list of 64-bit keys per text.
KeyExtractor = Callable[[pa.Array], pa.ListArray]

MAX_BROADCAST_KEYS = 1 << 20
PARTIAL_SUMS_SCHEMA = "n_keys bigint, n_found bigint, total double, rest array<struct<key: bigint, times: bigint>>"


def count_keys(docs: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Return each ``key`` and its occurrence count ``n`` across all texts. Batches are pre-aggregated in Python."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            slice_counts = pa.concat_arrays(
                [
                    extract_keys(texts).flatten().value_counts()
                    for texts in iter_slices(batch.column(0))
                ]
            )
            codes, keys = pd.factorize(slice_counts.field("values").to_numpy())
            yield pa.record_batch(
                {
                    "key": keys,
                    "n": np.bincount(codes, slice_counts.field("counts")).astype(
                        np.int64
                    ),
                }
            )

    return (
        docs.select(text_bytes())
        .mapInArrow(count_batches, "key bigint, n bigint")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )


def sum_values(
    docs: DataFrame,
    extract_keys: KeyExtractor,
    lookup_table: DataFrame,
    broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return ``n_keys``, the match count ``n_found`` and the ``total`` value per distinct ``row`` (see ``row_key``).

    ``lookup_table`` is a materialized table with a unique ``key``, its frequency ``n`` and a ``value``. Up to
    ``broadcast_keys`` of the most frequent keys are broadcast and looked up map-side. Only the remaining keys are
    joined, so the join handles a small fraction of the occurrences and none of the table's hot keys.
    """
    hot_keys = docs.sparkSession.sparkContext.broadcast(
        _collect_hot_keys(lookup_table, broadcast_keys)
    )

    def compute_partial_sums(texts: pa.Array) -> pa.Array:
        index, values = hot_keys.value
        key_lists = extract_keys(texts)
        keys = key_lists.flatten().to_numpy()
        row_indices = pc.list_parent_indices(key_lists).to_numpy()
        lookup_indices = index.get_indexer(keys)
        misses = np.flatnonzero(lookup_indices < 0)
        codes, unmatched_keys = pd.factorize(keys[misses])
        row_key_pairs, counts = np.unique(
            row_indices[misses] << 32 | codes, return_counts=True
        )
        unmatched = pa.StructArray.from_arrays(
            [unmatched_keys[row_key_pairs & 0xFFFFFFFF], counts], ["key", "times"]
        )
        sizes = key_lists.value_lengths().to_numpy().astype(np.int64)
        sums = {
            "n_keys": sizes,
            "n_found": sizes - np.bincount(row_indices[misses], minlength=len(texts)),
            "total": np.bincount(
                row_indices, values[lookup_indices], len(texts)
            ).astype(float),
            "rest": to_list_array(
                unmatched, np.bincount(row_key_pairs >> 32, minlength=len(texts))
            ),
        }
        return pa.StructArray.from_arrays(sums.values(), list(sums))

    partial_sums = docs.select(
        row_key().alias("row"),
        sliced_udf(compute_partial_sums, PARTIAL_SUMS_SCHEMA)(text_bytes()).alias(
            "sums"
        ),
    )
    partial_sums = materialize(partial_sums.select("row", "sums.*").distinct(), "sums")
    joined = partial_sums.select("row", inline("rest")).join(lookup_table, "key")
    joined = joined.select("row", lit(0), "times", col("times") * col("value"))
    totals = [F.sum(column).alias(column) for column in ("n_keys", "n_found", "total")]
    return partial_sums.drop("rest").union(joined).groupBy("row").agg(*totals)


def _collect_hot_keys(
    lookup_table: DataFrame, limit: int
) -> tuple[pd.Index, np.ndarray]:
    """Collect hot keys and values, using the lowest power-of-two frequency cutoff that keeps at most ``limit`` keys.

    A trailing zero is appended to the values so that lookup misses (index -1) resolve to zero.
    """
    magnitude = floor(log2("n"))
    min_magnitude, total = 64, 0
    for power, count in sorted(
        lookup_table.groupBy(magnitude).count().collect(), reverse=True
    ):
        total += count
        min_magnitude = power if total <= limit else min_magnitude
    hot_keys = (
        lookup_table.where(magnitude >= min_magnitude).select("key", "value").toArrow()
    )
    return pd.Index(hot_keys["key"].to_numpy()), np.append(
        hot_keys["value"].to_numpy(), 0.0
    )

"""Count item co-occurrences across baskets without exploding each basket into pairs."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

ITEMS_PER_TILE = 512

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_pairs(baskets: DataFrame) -> DataFrame:
    """For each co-occurring pair ``source < target``, count the ``baskets`` whose ``items`` array contains both.

    Each batch's counts are the product of its item-by-basket incidence matrix and its transpose. This is best suited
    to a small vocabulary, such as frequent items only.
    """
    partial_counts = baskets.select("items").mapInArrow(
        _count_batches, "source string, target string, baskets bigint"
    )
    pair_cols = [
        least("source", "target").alias("source"),
        greatest("source", "target").alias("target"),
    ]
    return partial_counts.groupBy(*pair_cols).agg(F.sum("baskets").alias("baskets"))


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items = batch["items"].flatten().dictionary_encode()
        vocabulary = items.dictionary
        incidence = np.zeros((len(vocabulary), len(batch)), bool)
        incidence[
            items.indices.to_numpy(), batch["items"].value_parent_indices().to_numpy()
        ] = True
        for row_start, col_start in combinations_with_replacement(
            range(0, len(vocabulary), ITEMS_PER_TILE), 2
        ):
            left, right = (
                incidence[start : start + ITEMS_PER_TILE].astype(float)
                for start in (row_start, col_start)
            )
            tile = left @ right.T
            rows, columns = np.nonzero(
                np.triu(tile, 1) if row_start == col_start else tile
            )
            pairs = {
                "source": vocabulary.take(row_start + rows),
                "target": vocabulary.take(col_start + columns),
            }
            yield pa.record_batch(
                {**pairs, "baskets": tile[rows, columns].astype(np.int64)}
            )

"""Helpers for NumPy code that runs on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1 << 20


def iter_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The values in order, in runs of at most ``limit`` bytes. A larger value comes whole and alone."""
    if len(values) > 1 and values.nbytes > limit:
        half = len(values) // 2
        yield from iter_slices(values[:half], limit)
        yield from iter_slices(values[half:], limit)
    elif len(values):
        yield values


def sliced_udf(
    compute: Callable[[pa.Array], pa.Array], returns: str, limit: int = SLICE_BYTES
) -> Callable[..., Column]:
    """A column function that applies ``compute`` to ``slices`` of its argument.

    Working arrays are many times the size of the text, so slicing bounds a task's memory whatever the session's
    batch size is.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(compute, iter_slices(batch, limit))

    return arrow_udf(apply, returns)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these sizes begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Cut the values into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes), values)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + size)`` for each pair, one after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """The little-endian 64-bit word that starts at each byte, as far as the data holds whole words."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()

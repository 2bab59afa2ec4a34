"""Split texts into fragments so that identical byte windows always fall in fragments with the same key.

A window's anchor is the minimum hash of its substrings of about half its length (a minimizer: Roberts et al.,
"Reducing storage requirements for biological sequence comparison", 2004). Identical windows have identical anchors,
and adjacent windows usually share one. A run is a sequence of consecutive windows with the same anchor, and the
bytes it spans form a fragment.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tagtrail.llm.batches import sliding_uint64_view, concat_ranges

# Windows are hashed in blocks that fit in the CPU cache.
BLOCK_SIZE = 1 << 15
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WindowRuns(NamedTuple):
    """The start offset, window count and 64-bit anchor hash of each run."""

    starts: np.ndarray
    sizes: np.ndarray
    hashes: np.ndarray

    def select(self, indexer: np.ndarray) -> WindowRuns:
        return WindowRuns(*(column[indexer] for column in self))

    def split(self, max_sizes: np.ndarray) -> tuple[WindowRuns, np.ndarray]:
        """Split each run into parts no larger than its maximum size. Also return each part's source run index."""
        part_counts = -(-self.sizes // max_sizes)
        run_indices = np.repeat(np.arange(len(part_counts)), part_counts)
        offsets = (
            concat_ranges(np.zeros_like(part_counts), part_counts)
            * max_sizes[run_indices]
        )
        runs = self.select(run_indices)
        return (
            WindowRuns(
                runs.starts + offsets,
                np.minimum(runs.sizes - offsets, max_sizes[run_indices]),
                runs.hashes,
            ),
            run_indices,
        )


def find_runs(data: bytes, offsets: np.ndarray, window_size: int) -> WindowRuns:
    """Return the runs of all windows of ``window_size`` bytes (at least 8) that do not cross a text boundary.

    ``data`` holds the concatenated texts, delimited by ``offsets``.
    """
    text_sizes = np.diff(offsets)
    window_counts = np.maximum(text_sizes - window_size + 1, 0)
    is_within_text = np.repeat(
        np.tile([True, False], len(text_sizes)),
        np.column_stack([window_counts, text_sizes - window_counts]).ravel(),
    )
    end = max(len(data) - window_size + 1, 0)
    starts = [np.empty(0, np.int64)]
    hashes = [np.empty(0, np.uint64)]
    for block_start in range(0, end, BLOCK_SIZE):
        anchors = (
            _compute_anchors(
                data[block_start : block_start + BLOCK_SIZE + window_size - 1],
                window_size,
            )
            | 1
        )
        anchors *= is_within_text[block_start : block_start + len(anchors)]
        run_starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
        starts.append(block_start + run_starts)
        hashes.append(anchors[run_starts])
    starts = np.concatenate(starts)
    hashes = np.concatenate(hashes)
    return WindowRuns(starts, np.diff(starts, append=end), hashes).select(hashes != 0)


def _compute_anchors(data: bytes, window_size: int) -> np.ndarray:
    substring_size = 8 * max(1, window_size // 16)
    words = sliding_uint64_view(data)
    hashes = np.zeros(len(data) - substring_size + 1, np.uint64)
    for offset in range(0, substring_size, 8):
        hashes += words[offset : offset + len(hashes)]
        hashes ^= hashes >> 32
        hashes *= HASH_MULTIPLIER
    span = 1
    target_span = window_size - substring_size + 1
    while span < target_span:
        step = min(span, target_span - span)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span += step
    return hashes

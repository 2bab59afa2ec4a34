"""Build and merge Burrows-Wheeler transforms (BWTs) of collections of short strings.

Each shard of strings is suffix-sorted once. Shards are then merged using only their transforms, by refining the
interleave of their rows (Holt and McMillan, "Merging of multi-string BWTs with applications", 2014). Rows that
remain in the same block share a prefix, so the refinement also yields the longest common prefix (LCP) array (Egidi
and Manzini, "Lightweight BWT and LCP merging via the Gap algorithm", 2017). This implementation uses prefix
doubling, so comparing 50 symbols takes six steps.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tagtrail.llm.batches import sizes_to_offsets

# String terminator; bytes are encoded as their value plus one. Terminators never compare equal: earlier ones sort first.
END_SYMBOL = 0
# Three ranks and a position within a shard must fit in one 64-bit sort key.
MAX_SHARD_SYMBOLS = (1 << 16) - 257


class Shard(NamedTuple):
    """A shard's BWT and suffix array: the preceding symbol and start position of each suffix, in sorted order."""

    transform: np.ndarray
    positions: np.ndarray


def encode_symbols(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Encode concatenated byte strings of the given lengths as symbols, adding a terminator after each string."""
    return np.insert(data.astype(np.uint16) + 1, np.cumsum(lengths), END_SYMBOL)


def build_shard(symbols: np.ndarray) -> Shard:
    """Sort the suffixes of at most ``MAX_SHARD_SYMBOLS`` symbols, tripling the compared prefix length in each step."""
    size = len(symbols)
    end_positions = np.flatnonzero(symbols == END_SYMBOL)
    ranks = np.zeros(3 * size, np.uint64)
    ranks[:size] = symbols + np.uint64(len(end_positions))
    ranks[end_positions] = np.arange(len(end_positions))
    positions = np.arange(size, dtype=np.uint64)
    prefix_length = 1
    while True:
        keys = (
            ranks[:size] << 48
            | ranks[prefix_length:][:size] << 32
            | ranks[2 * prefix_length :][:size] << 16
            | positions
        )
        keys.sort()
        suffix_array = (keys & 0xFFFF).astype(np.intp)
        new_ranks = _assign_run_ids(keys >> 16)
        if new_ranks[-1] == size - 1:
            return Shard(symbols[suffix_array - 1], suffix_array)
        ranks[suffix_array] = new_ranks
        prefix_length *= 3


def merge(
    transforms: Sequence[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the interleave: the global row indices of all shards, sorted by each row's first ``depth`` symbols.

    Also return the LCP array: the length of the prefix that each row of the interleave shares with the previous
    row, capped at ``depth``.
    """
    # Inverse LF mapping: the k-th suffix starting with a symbol continues in the k-th row preceded by that symbol.
    offsets = sizes_to_offsets([len(transform) for transform in transforms])
    next_rows = np.concatenate(
        [
            offset + np.argsort(transform, kind="stable")
            for offset, transform in zip(offsets, transforms)
        ]
    )
    first_symbols = np.concatenate(transforms)[next_rows]
    rows = np.arange(len(next_rows))
    next_rows = np.where(first_symbols == END_SYMBOL, rows, next_rows).astype(np.int32)

    interleave, block_ids = _refine_interleave(
        np.where(first_symbols == END_SYMBOL, rows, first_symbols + np.int64(len(rows)))
    )
    steps = []
    while 1 << len(steps) <= depth:
        steps.append((block_ids, next_rows))
        interleave, block_ids = _refine_interleave(
            block_ids.astype(np.int64) << 32 | block_ids.take(next_rows)
        )
        next_rows = next_rows.take(next_rows)
    return interleave, np.minimum(_common_prefix_lengths(interleave, steps), depth)


def find_min_owners(
    symbols: np.ndarray, owners: np.ndarray, length: int, shard_size: int = 1 << 15
) -> np.ndarray:
    """For each position, return the minimum owner over all positions that start with the same ``length`` symbols.

    These positions form an interval of the merged BWT whose rows share a prefix of at least ``length`` symbols.
    """
    ends = np.flatnonzero(symbols == END_SYMBOL) + 1
    boundaries = np.unique(
        [
            0,
            *ends[np.searchsorted(ends, range(shard_size, len(symbols), shard_size))],
            ends[-1],
        ]
    )
    if np.diff(boundaries).max() > MAX_SHARD_SYMBOLS:
        raise ValueError("a string is too long for a shard")
    shards = [
        build_shard(symbols[start:end])
        for start, end in zip(boundaries, boundaries[1:])
    ]
    interleave, lcp = merge([shard.transform for shard in shards], length)
    positions = np.concatenate(
        [start + shard.positions for start, shard in zip(boundaries, shards)]
    )[interleave]
    interval_starts = np.flatnonzero(lcp < length)
    min_owners = np.empty_like(owners)
    interval_sizes = np.diff(interval_starts, append=len(min_owners))
    min_owners[positions] = np.repeat(
        np.minimum.reduceat(owners[positions], interval_starts), interval_sizes
    )
    return min_owners


def _refine_interleave(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the interleave sorted by ``keys`` and each row's block id. Rows with equal keys share a block.

    The keys are already sorted within each shard, so the stable sort only merges one run per shard.
    """
    interleave = np.argsort(keys, kind="stable")
    block_ids = np.empty(len(keys), np.int32)
    block_ids[interleave] = _assign_run_ids(keys[interleave])
    return interleave, block_ids


def _assign_run_ids(values: np.ndarray) -> np.ndarray:
    run_ids = np.zeros(len(values), np.int32)
    np.cumsum(values[1:] != values[:-1], out=run_ids[1:])
    return run_ids


def _common_prefix_lengths(
    interleave: np.ndarray, steps: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the LCP array by binary lifting.

    Two rows in the same block at step k share 2**k symbols, so skip those symbols and continue with step k - 1.
    """
    left_rows = interleave[:-1].copy()
    right_rows = interleave[1:].copy()
    lcp = np.zeros(len(interleave), np.int32)
    for step, (block_ids, next_rows) in reversed(list(enumerate(steps))):
        matches = np.flatnonzero(block_ids[left_rows] == block_ids[right_rows])
        lcp[matches + 1] += 1 << step
        left_rows[matches], right_rows[matches] = (
            next_rows[left_rows[matches]],
            next_rows[right_rows[matches]],
        )
    return lcp

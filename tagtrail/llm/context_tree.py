"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995), computed one tree level at a time.

A byte is encoded as eight binary decisions. A node represents a context of preceding bytes plus a bit prefix of the
current byte. It counts the zeros and ones that followed, which give its Krichevsky-Trofimov (KT) estimate. Its
weighted probability is the mean of that estimate and the product over its children, whose contexts are a byte longer.

A gram packs a byte and the ``depth`` preceding bytes into one little-endian integer. A node's key stores its context,
packed the same way, in the high bytes. The low byte holds a sentinel 1 bit followed by the bit prefix.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tagtrail.llm.batches import to_list_array, sliding_uint64_view, sizes_to_offsets

# This byte never occurs in UTF-8. It pads the context at the start of a text and is encoded once as the terminator.
BOUNDARY = b"\xff"


class TreeLevel(NamedTuple):
    """The nodes at one depth, sorted by key.

    ``below`` is the log of the product of the children's weighted probabilities, or None at the leaf level.
    """

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    below: np.ndarray | None = None

    def weigh(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's log weighted probability and the posterior weight of its KT estimate."""
        log_kt = _log_kt_estimate(self.zeros, self.ones)
        if self.below is None:
            return log_kt, np.ones(len(log_kt))
        log_total = np.logaddexp(log_kt, self.below)
        return log_total - math.log(2), np.exp(log_kt - log_total)

    def above(self) -> TreeLevel:
        """Aggregate these nodes into their parent level. Parent totals include only these nodes' contributions."""
        log_probs, _ = self.weigh()
        return TreeLevel(
            *_sum_by_key(_get_parent_keys(self.keys), self.zeros, self.ones, log_probs)
        )

    def mix(
        self, keys: np.ndarray, bits: np.ndarray, child_probs: np.ndarray
    ) -> np.ndarray:
        """Return each bit's probability as the posterior-weighted mix of its node's KT estimate and ``child_probs``."""
        if not len(self.keys):
            return child_probs
        _, weights = self.weigh()
        idx = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        estimate = (np.where(bits, self.ones[idx], self.zeros[idx]) + 0.5) / (
            self.zeros[idx] + self.ones[idx] + 1
        )
        return np.where(
            self.keys[idx] == keys,
            weights[idx] * estimate + (1 - weights[idx]) * child_probs,
            child_probs,
        )


def grams_of(texts: pa.Array, depth: int) -> pa.ListArray:
    """Return the packed grams of each text: one per byte, plus one for the terminator."""
    padding = BOUNDARY * depth
    data = padding + padding.join(texts.to_numpy(zero_copy_only=False)) + BOUNDARY * 8
    sizes = pc.binary_length(texts).to_numpy() + 1
    ends = sizes_to_offsets(sizes + depth - 1)[1:]
    grams = (
        sliding_uint64_view(data)[: ends[-1]].view(np.int64) & (1 << 8 * depth + 8) - 1
    )
    return to_list_array(
        np.delete(grams, (ends[:, None] - np.arange(1, depth)).ravel()), sizes
    )


def build_levels(
    grams: np.ndarray, counts: np.ndarray, depth: int, top: int
) -> list[TreeLevel]:
    """Build the tree levels from ``depth`` up to ``top`` using the given gram counts."""
    keys, bits = _get_bit_decisions(grams, depth)
    counts = np.repeat(counts, 8)
    levels = [TreeLevel(*_sum_by_key(keys, counts * (1 - bits), counts * bits))]
    while len(levels) <= depth - top:
        levels.append(levels[-1].above())
    return levels


def compute_code_lengths(grams: np.ndarray, levels: Sequence[TreeLevel]) -> np.ndarray:
    """Return the code length in bits of each gram's byte given its context. ``levels`` are ordered leaf to root."""
    keys, bits = _get_bit_decisions(grams, len(levels) - 1)
    probabilities = np.full(len(keys), 0.5)
    for level in levels:
        probabilities = level.mix(keys, bits, probabilities)
        keys = _get_parent_keys(keys)
    return -np.log2(probabilities).reshape(-1, 8).sum(axis=1)


def _get_bit_decisions(grams: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf node key and bit value for each of a gram's eight binary decisions."""
    bit_prefixes = (256 | grams[:, None] >> 8 * depth) >> np.arange(7, -1, -1)
    contexts = grams[:, None] & (1 << 8 * depth) - 1
    return (contexts << 8 | bit_prefixes >> 1).ravel(), (bit_prefixes & 1).ravel()


def _get_parent_keys(keys: np.ndarray) -> np.ndarray:
    return keys >> 16 << 8 | keys & 0xFF


def _sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return [
        unique_keys,
        *(np.bincount(inverse, column).astype(float) for column in columns),
    ]


def _log_kt_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the log probability of a sequence with these counts under the Krichevsky-Trofimov estimator."""
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1)
        - math.log(math.pi)
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    encoded = pa.array(values).dictionary_encode()
    return np.array([math.lgamma(value) for value in encoded.dictionary.to_numpy()])[
        encoded.indices.to_numpy()
    ]

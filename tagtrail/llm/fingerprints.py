"""Fingerprint documents with consistent weighted sampling (Ioffe, "Improved consistent sampling", 2010).

A document is treated as a set of weighted terms. Each sample in its weighted MinHash signature selects one term and
its quantized weight, using gamma variates seeded by the term. The probability that two documents match on a sample
equals their generalised Jaccard similarity: sum(min weights) / sum(max weights). No shuffle is required.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    lower,
    lpad,
    size,
    transform,
    zip_with,
)

from tagtrail.llm.batches import to_list_array, sizes_to_offsets, sliced_udf
from tagtrail.llm.rows import valid_text

# Number of terms per sampling batch, and maximum number of terms whose draws are held in memory.
SAMPLED_TERMS = 256
HELD_TERMS = 1 << 17
SLICE_BYTES = 4 << 20
GOLDEN_32 = 0x9E3779B9
GOLDEN_64 = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Sampler:
    """Compute signatures of ``samples`` 32-bit values, comparable only across identically configured samplers.

    Terms are lowercased, whitespace-delimited words. With ``sublinear``, a term's weight is ``1 + ln(count)``, so
    that stop words do not make all texts in a language look similar. Otherwise the weight is the raw count.
    """

    samples: int = 128
    sublinear: bool = True
    seed: int = 0

    def sign(self, texts: list[str]) -> np.ndarray:
        """Return one signature row per text. A text with no terms gets all zeros."""
        signatures = np.zeros((len(texts), self.samples), np.uint32)
        terms, counts, offsets = self._count_terms(texts)
        log_weights = np.log(1 + np.log(counts) if self.sublinear else counts).astype(
            np.float32
        )
        rows = np.flatnonzero(np.diff(offsets))
        min_indices = self._winners(terms, counts, log_weights, offsets)[rows]
        _, levels = self._draw(terms[min_indices], log_weights[min_indices])
        signatures[rows] = _mix32(
            (terms[min_indices] >> 16).astype(np.uint32)
            + levels.astype(np.uint32) * GOLDEN_32
        )
        return signatures.view(np.int32)

    def _count_terms(
        self, texts: list[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms, counts = [], []
        for text in texts:
            term_counts = Counter(text.lower().encode().split())
            terms.append(
                np.fromiter(
                    map(xxhash.xxh3_64_intdigest, term_counts),
                    np.uint64,
                    len(term_counts),
                )
            )
            counts.append(
                np.fromiter(term_counts.values(), np.uint64, len(term_counts))
            )
        return (
            np.concatenate(terms),
            np.concatenate(counts),
            sizes_to_offsets([len(hashes) for hashes in terms]),
        )

    def _winners(
        self,
        terms: np.ndarray,
        counts: np.ndarray,
        log_weights: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Return the lowest-cost term index per text and sample. Each distinct (term, weight) pair is drawn once."""
        min_costs = np.full((len(offsets) - 1, self.samples), np.inf, np.float32)
        min_indices = np.zeros(min_costs.shape, np.int64)
        codes, uniques = pd.factorize(terms + counts * GOLDEN_64)
        unique_indices = np.empty(len(uniques), np.int64)
        unique_indices[codes] = np.arange(len(codes))
        for start in range(0, len(uniques), HELD_TERMS):
            chunk = unique_indices[start : start + HELD_TERMS, None]
            costs = np.empty((len(chunk), self.samples), np.float32)
            weight_order = np.argsort(log_weights[chunk[:, 0]] > 0, kind="stable")
            for batch in np.array_split(weight_order, len(chunk) // SAMPLED_TERMS + 1):
                costs[batch], _ = self._draw(
                    terms[chunk[batch]], log_weights[chunk[batch]]
                )
            entries = np.flatnonzero((start <= codes) & (codes < start + HELD_TERMS))
            for row, row_entries in enumerate(
                np.split(entries, np.searchsorted(entries, offsets[1:-1]))
            ):
                if len(row_entries):
                    best = row_entries[
                        costs.take(codes[row_entries] - start, axis=0).argmin(axis=0)
                    ]
                    cost = costs[codes[best] - start, np.arange(self.samples)]
                    is_better = (cost < min_costs[row]) | (cost == min_costs[row]) & (
                        best < min_indices[row]
                    )
                    min_costs[row, is_better], min_indices[row, is_better] = (
                        cost[is_better],
                        best[is_better],
                    )
        return min_indices

    def _draw(
        self, terms: np.ndarray, log_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each term's cost and quantized weight level, with one column per sample.

        ``scale`` and ``rate`` are the two gamma variates. Each is the sum of two exponential variates, and the ratio
        of either summand to the sum is uniform and independent of the sum. With this construction, the cost at
        weight 1 (the common case) reduces to the first exponential variate.
        """
        seeds = np.random.SeedSequence(self.seed).generate_state(self.samples)
        state = _mix32(terms.astype(np.uint32) ^ seeds) + (terms >> 32).astype(
            np.uint32
        )

        def draw_exponential() -> np.ndarray:
            np.add(state, GOLDEN_32, out=state)
            return -np.log(
                (_mix32(state) >> 8 | 1).astype(np.float32) * np.float32(2.0**-24)
            )

        unit_cost = draw_exponential()
        if not log_weights.any():
            return unit_cost, np.zeros_like(unit_cost)
        scale = unit_cost + draw_exponential()
        first_step = np.log(scale / unit_cost)
        rate = first_step + draw_exponential()
        levels = np.maximum(np.ceil((log_weights - first_step) / rate), 0)
        return unit_cost * np.exp(-rate * levels), levels


def compute_signatures(*texts: Column | str, sampler: Sampler = Sampler()) -> Column:
    """Return an array with one full-text signature per input column.

    Processing related texts in one call is cheaper than processing them separately. Identical texts have identical
    signatures. Null, empty and whitespace-only texts get an all-zero signature.
    """

    def sign_batch(text_lists: pa.ListArray) -> pa.Array:
        encoded = text_lists.flatten().dictionary_encode()
        rows = sampler.sign(encoded.dictionary.to_pylist())[encoded.indices.to_numpy()]
        return to_list_array(
            to_list_array(rows.ravel(), np.full(len(rows), sampler.samples)),
            text_lists.value_lengths().to_numpy(),
        )

    return sliced_udf(sign_batch, "array<array<int>>", SLICE_BYTES)(
        array(*map(valid_text, texts))
    )


def with_signature(docs: DataFrame, sampler: Sampler = Sampler()) -> DataFrame:
    """Add a ``signature`` column computed from ``text``. See ``compute_signatures``."""
    return docs.withColumn("signature", compute_signatures("text", sampler=sampler)[0])


def similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples in two signatures, an unbiased estimate of the texts' similarity."""
    return size(array_remove(zip_with(left, right, lambda x, y: x == y), False)) / size(
        left
    )


def signature_to_hex(signature: Column) -> Column:
    """Format a signature as a hex string with eight digits per sample."""
    digits = transform(
        signature, lambda sample: lpad(F.hex(sample.bitwiseAND(0xFFFFFFFF)), 8, "0")
    )
    return lower(array_join(digits, ""))


def _mix32(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 32-bit hash mixer in which every input bit affects every output bit."""
    values = (values ^ values >> 16) * 0x85EBCA6B
    values = (values ^ values >> 13) * 0xC2B2AE35
    return values ^ values >> 16

"""Exact substring deduplication: remove passages that already occur in an earlier document.

Repeats are found as intervals of merged Burrows-Wheeler transforms (see ``bwt``). A single transform of the whole
corpus would shuffle every byte at each merge step. Instead, suffixes are first partitioned by anchor (see
``anchors``) so that no repeat crosses a bucket boundary, and each bucket merges its own shards.

Documents are hash-partitioned into chunks, which exchange two rounds of messages with the buckets:

1. Each chunk sends its distinct anchors. The buckets reply with those that occur in more than one document.
2. Each chunk sends its distinct fragments around these anchors, each with its owner (the first document containing
   it). The buckets build and merge the transforms, and reply with the windows that occur in an earlier document.

Chunks deduplicate anchors and fragments before sending them, so duplicate documents do not cause bucket skew. An
anchor that occurs in many contexts is marked hot, and its windows are distributed across all buckets by their own
hash. A message is one row of arrays per chunk and bucket. The texts are shuffled once, and all stages reuse that
shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, struct
from pyspark.sql.types import StructType

from tagtrail.llm import bwt
from tagtrail.llm.anchors import WindowRuns, find_runs
from tagtrail.llm.batches import to_list_array, sizes_to_offsets, concat_ranges
from tagtrail.llm.rows import text_bytes

MIN_LENGTH, MAX_LENGTH = 8, 4096
MAX_RUN_WINDOWS = 64
# Fragments with different keys are independent, so they are merged in batches that fit in the CPU cache.
MERGE_BYTES = 1 << 16
MAX_DOC_ID = 2**63 - 1
# Estimated per-row overhead, excluding the text.
ROW_BYTES = 64
# Target minimum amount of input text covered by each chunk-to-bucket message.
MESSAGE_BYTES = 1024
MIN_CHUNK_BYTES = 4 << 20
MAX_CHUNK_BYTES = 64 << 20

ROUTING_SCHEMA = "chunk int, bucket int"
ANCHORS_SCHEMA = (
    f"{ROUTING_SCHEMA}, marks array<int>, runs array<int>, is_shared array<boolean>"
)
SHARED_ANCHORS_SCHEMA = f"{ROUTING_SCHEMA}, marks array<int>, is_hot array<boolean>"
FRAGMENTS_SCHEMA = f"{ROUTING_SCHEMA}, marks array<int>, owners array<bigint>, lengths array<smallint>, packed binary"
REPEATED_WINDOWS_SCHEMA = f"{ROUTING_SCHEMA}, is_repeated array<boolean>"
DEDUP_RESULT_SCHEMA = (
    "n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
)


@dataclass(frozen=True)
class PartitionSizing:
    """Partitioning settings. These never affect the result.

    A task processes about ``chunk_bytes`` of text at a time, or a single longer document, and needs roughly 30 times
    that in memory. An anchor is hot if it has more than ``hot_runs`` occurrences.
    """

    chunk_bytes: int | None = None
    hot_runs: int = 10_000

    def chunks_for(self, total_bytes: int) -> int:
        """Return the number of chunks for a corpus of ``total_bytes``.

        The default chunk size scales with the square root of the corpus size, so messages still carry several anchors.
        """
        default_chunk_bytes = min(
            max(math.isqrt(total_bytes * MESSAGE_BYTES), MIN_CHUNK_BYTES),
            MAX_CHUNK_BYTES,
        )
        return -(-total_bytes // (self.chunk_bytes or default_chunk_bytes))


def find_repeated_spans(
    docs: DataFrame, length: int = 50, sizing: PartitionSizing = PartitionSizing()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, maximal ``removed`` spans (``end`` exclusive) and ``kept`` bytes.

    A byte is removed if it is part of a ``length``-byte substring of the UTF-8 text that also occurs in a document
    with a smaller ``doc_id``. Matching always uses the original input. Rows with equal ids are not deduplicated
    against each other, and null ids sort last. Nothing is removed from null, empty or short texts.
    """
    deduplicated = _deduplicate_substrings(
        docs.select("doc_id", "text"), length, sizing, whole_characters=False
    )
    return deduplicated.select("rest.doc_id", "n_bytes", "removed", "kept")


def remove_repeats(
    docs: DataFrame, length: int = 50, sizing: PartitionSizing = PartitionSizing()
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from ``text``, expanding them to character boundaries.

    Rows whose text is removed entirely are dropped. Null text becomes an empty string.
    """
    deduplicated = _deduplicate_substrings(
        docs, length, sizing, whole_characters=True
    ).where((F.length("kept") > 0) | (col("n_bytes") == 0))
    text = col("kept").cast("string")
    return deduplicated.select(
        *[
            (text if name == "text" else col("rest")[name]).alias(name)
            for name in docs.columns
        ]
    )


def _deduplicate_substrings(
    docs: DataFrame, length: int, sizing: PartitionSizing, whole_characters: bool
) -> DataFrame:
    if not MIN_LENGTH <= length <= MAX_LENGTH:
        raise ValueError(f"the length must be from {MIN_LENGTH} to {MAX_LENGTH} bytes")
    total_bytes = docs.agg(F.sum(F.length(text_bytes()) + ROW_BYTES)).first()[0] or 0
    num_chunks = max(
        sizing.chunks_for(total_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    stages = _DedupStages(length, num_chunks, sizing.hot_runs, whole_characters)
    chunks = docs.select(
        pmod(F.hash("doc_id", "text"), lit(num_chunks)).alias("chunk"),
        coalesce(col("doc_id").cast("bigint"), lit(MAX_DOC_ID)).alias("id"),
        text_bytes().alias("data"),
        struct("*").dropFields("text").alias("rest"),
    )

    def apply_per_bucket(
        messages: DataFrame, stage: Callable, schema: str
    ) -> DataFrame:
        return messages.groupBy("bucket").applyInArrow(
            lambda received: stage(received), schema
        )

    def apply_per_chunk(
        replies: DataFrame, stage: Callable, schema: str | StructType
    ) -> DataFrame:
        cogrouped = chunks.groupBy("chunk").cogroup(replies.groupBy("chunk"))
        return cogrouped.applyInArrow(
            lambda rows, received: stage(rows, received), schema
        )

    anchors = chunks.groupBy("chunk").applyInArrow(
        lambda rows: stages.send_anchors(rows), ANCHORS_SCHEMA
    )
    shared_anchors = apply_per_bucket(
        anchors, stages.find_shared, SHARED_ANCHORS_SCHEMA
    )
    repeated_windows = apply_per_bucket(
        apply_per_chunk(shared_anchors, stages.send_fragments, FRAGMENTS_SCHEMA),
        stages.find_repeated,
        REPEATED_WINDOWS_SCHEMA,
    )
    result_schema = StructType(
        [chunks.schema["rest"], *StructType.fromDDL(DEDUP_RESULT_SCHEMA)]
    )
    return apply_per_chunk(
        shared_anchors.unionByName(repeated_windows, allowMissingColumns=True),
        stages.cut,
        result_schema,
    )


class _Chunk(NamedTuple):
    """A chunk's rows sorted by id, with their texts concatenated into one buffer."""

    rows: pa.Table
    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> _Chunk:
        rows = rows.sort_by([("id", "ascending"), ("data", "ascending")])
        return cls(
            rows,
            b"".join(rows["data"].to_numpy()),
            sizes_to_offsets(pc.binary_length(rows["data"]).to_numpy()),
        )

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def ids_at(self, positions: np.ndarray) -> np.ndarray:
        return self.rows["id"].to_numpy()[self.rows_at(positions)]


class _Fragments(NamedTuple):
    """A chunk's distinct fragments sorted by key, with the first run of each. ``which`` maps runs to fragments."""

    runs: WindowRuns
    which: np.ndarray
    first_runs: WindowRuns
    keys: np.ndarray
    data: pa.BinaryArray


@dataclass(frozen=True)
class _DedupStages:
    """Alternating per-chunk and per-bucket stages. A key packs a bucket (high 32 bits) and a hash ``mark`` (low 32)."""

    length: int
    buckets: int
    hot_runs: int
    whole_characters: bool

    def send_anchors(self, rows: pa.Table) -> pa.Table:
        chunk = _Chunk.of(rows)
        runs = find_runs(chunk.data, chunk.offsets, self.length)
        codes, keys = pd.factorize(self._keys(runs.hashes), sort=True)
        doc_ids = chunk.ids_at(runs.starts)
        representative_ids = np.empty(len(keys), np.int64)
        representative_ids[codes] = doc_ids
        is_shared = np.bincount(codes, doc_ids != representative_ids[codes]) > 0
        return _build_bucket_messages(
            rows, keys, runs=np.bincount(codes).astype(np.int32), is_shared=is_shared
        )

    def find_shared(self, messages: pa.Table) -> pa.Table:
        hashes = _flatten_column(messages, "marks")
        codes, _ = pd.factorize(hashes)
        is_shared = (
            np.bincount(codes, 1 + _flatten_column(messages, "is_shared")) > 1
        )[codes]
        is_hot = (
            np.bincount(codes, _flatten_column(messages, "runs")) > self.hot_runs
        )[codes]
        return _build_replies(
            messages, is_shared, marks=hashes[is_shared], is_hot=is_hot[is_shared]
        )

    def send_fragments(self, rows: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        chunk = _Chunk.of(rows)
        fragments = self._fragments(chunk, shared_anchors)
        owners = chunk.ids_at(fragments.first_runs.starts)
        lengths = pc.binary_length(fragments.data).cast(pa.int16())
        messages = _build_bucket_messages(
            rows,
            fragments.keys,
            owners=owners,
            lengths=lengths,
            fragments=fragments.data,
        )
        return messages.drop_columns("fragments").append_column(
            "packed", _compress_fragments(messages["fragments"])
        )

    def find_repeated(self, messages: pa.Table) -> pa.Table:
        owners = _flatten_column(messages, "owners")
        received_fragments = _decompress_fragments(
            messages["packed"], _flatten_column(messages, "lengths")
        )
        fragments, hashes, fragment_indices = _deduplicate_fragments(
            received_fragments, _flatten_column(messages, "marks")
        )
        first_owners = np.full(len(fragments), MAX_DOC_ID)
        np.minimum.at(first_owners, fragment_indices, owners)

        lengths = pc.binary_length(fragments).to_numpy()
        batch_ids = (
            sizes_to_offsets(lengths)[np.searchsorted(hashes, hashes)] // MERGE_BYTES
        )
        batch_bounds = [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(batch_ids)]
        batch_owners = [
            self._window_owners(fragments[start:end], first_owners[start:end])
            for start, end in zip(batch_bounds, batch_bounds[1:])
        ]
        min_owners = np.concatenate([np.empty(0, np.int64), *batch_owners])

        window_counts = lengths - self.length + 1
        windows = concat_ranges(
            sizes_to_offsets(window_counts)[fragment_indices],
            window_counts[fragment_indices],
        )
        return _build_replies(
            messages,
            window_counts[fragment_indices],
            is_repeated=min_owners[windows]
            < np.repeat(owners, window_counts[fragment_indices]),
        )

    def cut(self, rows: pa.Table, replies: pa.Table) -> pa.Table:
        chunk = _Chunk.of(rows)
        runs, fragment_indices, first_runs, _, _ = self._fragments(
            chunk, replies.filter(pc.field("marks").is_valid())
        )
        is_repeated = _flatten_column(replies.sort_by("bucket"), "is_repeated")
        is_repeated = is_repeated[
            concat_ranges(
                sizes_to_offsets(first_runs.sizes)[fragment_indices], runs.sizes
            )
        ]
        is_repeated |= np.repeat(
            chunk.ids_at(runs.starts)
            > chunk.ids_at(first_runs.starts)[fragment_indices],
            runs.sizes,
        )
        spans = self._spans(chunk, concat_ranges(runs.starts, runs.sizes)[is_repeated])
        deduplicated_texts = [
            _remove_spans(text, row_spans)
            for text, row_spans in zip(chunk.rows["data"].to_numpy(), spans)
        ]
        return pa.table(
            {
                "rest": chunk.rows["rest"],
                "n_bytes": np.diff(chunk.offsets),
                "removed": pa.array(
                    spans,
                    pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])),
                ),
                "kept": pa.array(deduplicated_texts, pa.binary()),
            }
        )

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return (
            (hashes >> 32) % self.buckets << 32 | (hashes & 0xFFFFFFFF) >> 1
        ).astype(np.int64)

    def _fragments(self, chunk: _Chunk, shared_anchors: pa.Table) -> _Fragments:
        """Extract fragments around shared anchors. Independent of row order, so the final stage can recompute them."""
        buckets = (
            shared_anchors["bucket"]
            .take(pc.list_parent_indices(shared_anchors["marks"]))
            .to_numpy()
            .astype(np.int64)
        )
        runs = find_runs(chunk.data, chunk.offsets, self.length)
        anchor_indices = pd.Index(
            buckets << 32 | _flatten_column(shared_anchors, "marks")
        ).get_indexer(self._keys(runs.hashes))
        is_hot = _flatten_column(shared_anchors, "is_hot")[
            anchor_indices[anchor_indices >= 0]
        ]
        runs, parent_indices = runs.select(anchor_indices >= 0).split(
            np.where(is_hot, 1, MAX_RUN_WINDOWS)
        )

        ends = runs.starts + runs.sizes + self.length - 1
        fragments = [
            chunk.data[start:end]
            for start, end in zip(runs.starts.tolist(), ends.tolist())
        ]
        hot_indices = np.flatnonzero(is_hot[parent_indices])
        runs.hashes[hot_indices] = np.fromiter(
            (xxhash.xxh3_64_intdigest(fragments[run]) for run in hot_indices), np.uint64
        )
        data, keys, fragment_indices = _deduplicate_fragments(
            pa.array(fragments, pa.binary()), self._keys(runs.hashes)
        )
        first_run_indices = np.full(len(keys), len(fragment_indices))
        np.minimum.at(
            first_run_indices, fragment_indices, np.arange(len(fragment_indices))
        )
        return _Fragments(
            runs, fragment_indices, runs.select(first_run_indices), keys, data
        )

    def _window_owners(
        self, fragments: pa.BinaryArray, owners: np.ndarray
    ) -> np.ndarray:
        """For each window of each fragment, return the minimum owner id among fragments containing the same bytes."""
        lengths = pc.binary_length(fragments).to_numpy()
        data = np.frombuffer(
            b"".join(fragments.to_numpy(zero_copy_only=False)), np.uint8
        )
        min_owners = bwt.find_min_owners(
            bwt.encode_symbols(data, lengths),
            np.repeat(owners, lengths + 1),
            self.length,
        )
        return min_owners[
            concat_ranges(sizes_to_offsets(lengths + 1)[:-1], lengths - self.length + 1)
        ]

    def _spans(
        self, chunk: _Chunk, window_starts: np.ndarray
    ) -> list[list[tuple[int, int]]]:
        """Merge windows into maximal spans for each row. ``window_starts`` must be in ascending order."""
        spans: list[list[tuple[int, int]]] = [[] for _ in range(len(chunk.rows))]
        starts = window_starts[np.diff(window_starts, prepend=-2) > 1]
        ends = (
            window_starts[np.diff(window_starts, append=len(chunk.data) + 1) > 1]
            + self.length
        )
        for row, start, end in zip(
            chunk.rows_at(starts).tolist(), starts.tolist(), ends.tolist()
        ):
            row_start, row_end = chunk.offsets[row : row + 2].tolist()
            while (
                self.whole_characters
                and start > row_start
                and _is_utf8_continuation(chunk.data[start])
            ):
                start -= 1
            while (
                self.whole_characters
                and end < row_end
                and _is_utf8_continuation(chunk.data[end])
            ):
                end += 1
            touches_previous = spans[row] and spans[row][-1][1] >= start - row_start
            spans[row].append(
                (
                    spans[row].pop()[0] if touches_previous else start - row_start,
                    end - row_start,
                )
            )
        return spans


def _is_utf8_continuation(byte: int) -> bool:
    return byte >> 6 == 0b10


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))


def _deduplicate_fragments(
    fragments: pa.BinaryArray, keys: np.ndarray
) -> tuple[pa.BinaryArray, np.ndarray, np.ndarray]:
    """Return the distinct fragments sorted by key, their keys, and each input fragment's index in the result."""
    encoded = fragments.dictionary_encode()
    distinct_keys = np.empty(len(encoded.dictionary), keys.dtype)
    distinct_keys[encoded.indices.to_numpy()] = keys
    order = np.argsort(distinct_keys, kind="stable")
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return (
        encoded.dictionary.take(order),
        distinct_keys[order],
        inverse_order[encoded.indices.to_numpy()],
    )


def _compress_fragments(fragments: pa.ChunkedArray) -> pa.BinaryArray:
    """Compress each message's fragments with zstandard.

    Fragments make up most of the shuffle data, and Spark's default codec compresses such short strings poorly.
    """
    compressor = zstandard.ZstdCompressor(level=1)
    return pa.array(
        [
            compressor.compress(joined.as_buffer())
            for joined in pc.binary_join(fragments, b"")
        ],
        pa.binary(),
    )


def _decompress_fragments(
    compressed: pa.ChunkedArray, lengths: np.ndarray
) -> pa.BinaryArray:
    data = b"".join(map(zstandard.ZstdDecompressor().decompress, compressed.to_numpy()))
    buffers = [None, pa.py_buffer(sizes_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def _flatten_column(messages: pa.Table, column: str) -> np.ndarray:
    return pc.list_flatten(messages[column]).to_numpy()


def _build_bucket_messages(
    rows: pa.Table, keys: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.Table:
    """Build a chunk's messages, one row per bucket, with the hashes (``marks``) of the sorted keys and their values."""
    buckets, sizes = np.unique((keys >> 32).astype(np.int32), return_counts=True)
    list_columns = {
        name: to_list_array(values, sizes)
        for name, values in {"marks": keys.astype(np.int32), **columns}.items()
    }
    return pa.table(
        {
            "chunk": pa.repeat(rows["chunk"][0], len(buckets)),
            "bucket": buckets,
            **list_columns,
        }
    )


def _build_replies(
    messages: pa.Table, counts: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Build a bucket's replies, with ``counts`` values for each hash received in ``marks``. Omit empty replies."""
    message_indices = pc.list_parent_indices(messages["marks"]).to_numpy()
    sizes = np.bincount(message_indices, counts, len(messages)).astype(np.int64)
    list_columns = {
        name: to_list_array(values, sizes) for name, values in columns.items()
    }
    return pa.table(
        {"chunk": messages["chunk"], "bucket": messages["bucket"], **list_columns}
    ).filter(sizes > 0)

"""Byte-level byte-pair encoding (BPE) and decoding with a given table of token ranks.

A regex pre-tokenizes the text into pieces. The distinct pieces of a batch are bucketed by length and stored as the
rows of padded matrices. In each step, every row merges its leftmost lowest-rank pair, looked up in a hash table. The
matrix is then compacted by dropping one column and any rows with no merges left. No shuffle is required.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tagtrail.llm.batches import to_list_array, sizes_to_offsets, sliced_udf
from tagtrail.llm.rows import valid_text, with_struct_fields

# Matches contractions; runs of letters, digits or other symbols, with an optional leading space; and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points of letters and digits added after Unicode 16, the version tiktoken uses for pre-tokenization.
RECENT_UNICODE_RANGES = """558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168
    1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F""".split()
RECENT_UNICODE_PATTERN = (
    "["
    + "".join(regex.sub(r"\w+", r"\\x{\g<0>}", span) for span in RECENT_UNICODE_RANGES)
    + "]"
)
UNASSIGNED_CHAR = "\ufdd0"

BUCKET_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256)
PAD = -1
NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Lookup tables from token id to bytes and from id pair to merged token. A token's id is its rank."""

    tokens: pa.BinaryArray
    byte_ids: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    pattern: str

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a local rank file with one base64-encoded token and its rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        byte_ids = [ranks.get(bytes([byte])) for byte in range(256)]
        if None in byte_ids:
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        merges = {
            (ranks[token[:split_at]] << 32) | ranks[token[split_at:]]: rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )
        # A lookup miss returns index -1, which selects the trailing NO_MERGE sentinel.
        merged = np.array([*merges.values(), NO_MERGE], np.int32)
        return cls(
            tokens,
            np.array(byte_ids, np.int32),
            pd.Index(list(merges), np.int64),
            merged,
            pattern,
        )

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or ``NO_MERGE`` if there is none."""
        keys = (left.astype(np.int64) << 32) | right
        return self.merged[self.pairs.get_indexer(keys.ravel())].reshape(keys.shape)


def with_token_ids(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``token_ids`` column that encodes the full text. Null or empty text produces an empty array.

    Special tokens are not supported: text that looks like one is encoded as ordinary text.
    """
    return docs.withColumn(
        "token_ids",
        sliced_udf(lambda texts: encode(texts, vocabulary), "array<int>")(valid_text()),
    )


def with_decoded_bytes(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, which is null if the array is null or has a null or unknown id."""
    return df.withColumn(
        "decoded",
        sliced_udf(lambda ids: decode(ids, vocabulary), "binary")(col("token_ids")),
    )


def with_round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids`` and their ``decoded`` bytes in one pass, for verifying that the encoding is lossless."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encode(texts, vocabulary)
        return pa.StructArray.from_arrays(
            [ids, decode(ids, vocabulary)], ["token_ids", "decoded"]
        )

    return with_struct_fields(
        docs,
        sliced_udf(encode_and_decode, "token_ids array<int>, decoded binary")(
            valid_text()
        ),
    )


def encode(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode a batch of strings into lists of token ids."""
    pieces_by_text = _pretokenize(texts, regex.compile(vocabulary.pattern))
    pieces = (
        pa.array(list(chain.from_iterable(pieces_by_text)), pa.string())
        .cast(pa.binary())
        .dictionary_encode()
    )
    ids = _encode_pieces(pieces.dictionary, vocabulary).take(pieces.indices)
    return pa.ListArray.from_arrays(
        ids.offsets.take(sizes_to_offsets([len(row) for row in pieces_by_text])),
        ids.values,
    )


def decode(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.BinaryArray:
    """Decode a batch of token id lists into bytes."""
    ids = id_lists.flatten().fill_null(PAD).to_numpy()
    tokens = vocabulary.tokens.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.tokens)))
    )
    decoded = pc.binary_join(
        to_list_array(tokens, id_lists.value_lengths().fill_null(0).to_numpy()), b""
    )
    return pc.if_else(id_lists.is_valid(), decoded, None)


def _pretokenize(texts: pa.Array, pattern: regex.Pattern) -> list[list[str]]:
    """Split each text into pieces.

    Characters matching ``RECENT_UNICODE_PATTERN`` are treated as unassigned, even if ``regex`` supports them.
    """
    strings = texts.to_pylist()
    pieces = list(map(pattern.findall, strings))
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, RECENT_UNICODE_PATTERN)
    ).to_pylist():
        masked = pc.replace_substring_regex(
            texts[row], RECENT_UNICODE_PATTERN, UNASSIGNED_CHAR
        ).as_py()
        pieces[row] = [
            strings[row][match.start() : match.end()]
            for match in pattern.finditer(masked)
        ]
    return pieces


def _encode_pieces(pieces: pa.BinaryArray, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode each piece. A piece that is already in the vocabulary maps directly to its id, bypassing the merges."""
    piece_ids = pc.index_in(pieces, vocabulary.tokens).fill_null(PAD).to_numpy()
    index_groups = [np.flatnonzero(piece_ids != PAD)]
    encoded = [to_list_array(piece_ids[index_groups[0]], np.ones_like(index_groups[0]))]
    lengths = pc.binary_length(pieces).to_numpy()
    buckets = np.searchsorted(BUCKET_WIDTHS, lengths)
    for bucket in np.unique(buckets[piece_ids == PAD]):
        indices = np.flatnonzero((buckets == bucket) & (piece_ids == PAD))
        data = np.frombuffer(
            b"".join(pieces.take(indices).to_numpy(zero_copy_only=False)), np.uint8
        )
        merge_func = _merge_in_matrix if bucket < len(BUCKET_WIDTHS) else _merge_by_heap
        index_groups.append(indices)
        encoded.append(
            merge_func(vocabulary.byte_ids[data], lengths[indices], vocabulary)
        )
    return pa.concat_arrays(encoded).take(
        np.argsort(np.concatenate(index_groups), kind="stable")
    )


def _merge_in_matrix(
    ids: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary
) -> pa.ListArray:
    """Apply vectorized BPE merges to pieces of similar length. Each piece is a matrix row, padded at both ends."""
    rows = np.full((len(lengths), lengths.max() + 2), PAD, np.int32)
    rows[:, 1:-1][np.arange(lengths.max()) < lengths[:, None]] = ids
    ranks = vocabulary.merge(rows[:, :-1], rows[:, 1:])
    result = np.full_like(rows, PAD)
    piece_indices = np.arange(len(rows))
    while len(rows):
        merge_pos = ranks.argmin(axis=1)
        merged = ranks[np.arange(len(rows)), merge_pos]
        is_done = merged == NO_MERGE
        result[piece_indices[is_done], : rows.shape[1]] = rows[is_done]
        piece_indices, rows, ranks, merge_pos, merged = (
            array[~is_done] for array in (piece_indices, rows, ranks, merge_pos, merged)
        )

        shift_mask = np.arange(ranks.shape[1]) > merge_pos[:, None]
        rows = np.where(shift_mask, rows[:, 1:], rows[:, :-1])
        ranks = np.where(shift_mask[:, :-1], ranks[:, 1:], ranks[:, :-1])
        row_indices = np.arange(len(rows))
        rows[row_indices, merge_pos] = merged
        ranks[row_indices, merge_pos - 1] = vocabulary.merge(
            rows[row_indices, merge_pos - 1], merged
        )
        ranks[row_indices, merge_pos] = vocabulary.merge(
            merged, rows[row_indices, merge_pos + 1]
        )
    return to_list_array(result[result != PAD], (result != PAD).sum(axis=1))


def _merge_by_heap(
    ids: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary
) -> pa.ListArray:
    """Apply BPE merges with a heap to pieces longer than the widest bucket, where a matrix takes quadratic time."""
    merges = dict(zip(vocabulary.pairs.tolist(), vocabulary.merged.tolist()))
    pieces = np.split(ids, np.cumsum(lengths)[:-1])
    return pa.array(
        [_merge_long_piece(piece.tolist(), merges) for piece in pieces],
        pa.list_(pa.int32()),
    )


def _merge_long_piece(ids: list[int], merges: Mapping[int, int]) -> list[int]:
    ids = [PAD, *ids, PAD]
    prev_pos = list(range(-1, len(ids) - 1))
    next_pos = list(range(1, len(ids) + 1))

    def get_pair_rank(pos: int) -> int | None:
        return merges.get((ids[pos] << 32) | ids[next_pos[pos]])

    heap = sorted(
        (rank, pos)
        for pos in range(len(ids) - 1)
        if (rank := get_pair_rank(pos)) is not None
    )
    while heap:
        rank, pos = heapq.heappop(heap)
        if get_pair_rank(pos) != rank:
            continue
        removed_pos = next_pos[pos]
        ids[pos], ids[removed_pos] = rank, PAD
        next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
        for changed_pos in (prev_pos[pos], pos):
            if (rank := get_pair_rank(changed_pos)) is not None:
                heapq.heappush(heap, (rank, changed_pos))
    return [token for token in ids if token != PAD]

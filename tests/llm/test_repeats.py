"""Test Burrows-Wheeler transform merging and repeated-span removal against brute-force references."""

import os
import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagtrail.llm import anchors, bwt, queries, repeats
from tagtrail.llm.batches import sizes_to_offsets, concat_ranges
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    random_text,
    get_texts_by_id,
    with_clashing_columns,
)
from tests.support.logs import sort_rows, collect_sorted_rows

BYTE_STRING_LISTS = st.lists(
    st.lists(st.sampled_from([0, 1, 255]), max_size=40).map(bytes),
    min_size=1,
    max_size=12,
)


def reference_removals(rows, length):
    """Yield (document ID, size in bytes, removed spans, remaining bytes) for each row."""
    texts = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for _, rank, data in sorted(texts, key=lambda row: row[1]):
        for start in range(len(data) - length + 1):
            min_rank_by_window.setdefault(data[start : start + length], rank)
    for doc_id, rank, data in texts:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if min_rank_by_window[data[start : start + length]] < rank:
                removal_mask[start : start + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def assert_removals(spark, rows, length, sizing):
    result = repeats.find_repeated_spans(
        with_clashing_columns(make_documents(spark, rows)), length, sizing
    )
    expected = [
        (
            doc_id,
            size,
            [start for start, _ in spans],
            [end for _, end in spans],
            remaining,
        )
        for doc_id, size, spans, remaining in reference_removals(rows, length)
    ]
    assert collect_sorted_rows(
        result, "doc_id", "n_bytes", "removed.start", "removed.end", "kept"
    ) == sort_rows(expected)


def symbols_of(strings):
    return bwt.encode_symbols(
        np.frombuffer(b"".join(strings), np.uint8),
        np.array([len(string) for string in strings]),
    )


@settings(deadline=None)
@given(
    st.lists(BYTE_STRING_LISTS, min_size=1, max_size=4), st.sampled_from([1, 3, 8, 50])
)
def test_merge_sorts_suffixes_and_computes_lcp_array(shards, depth):
    suffixes, transforms = [], []
    for strings in shards:
        shard = bwt.build_shard(symbols_of(strings))
        shard_suffixes = [
            string[start:] for string in strings for start in range(len(string) + 1)
        ]
        assert [shard_suffixes[position] for position in shard.positions] == sorted(
            shard_suffixes
        )
        suffixes += sorted(shard_suffixes)
        transforms.append(shard.transform)
    interleave, lcp = bwt.merge(transforms, depth)
    merged = [suffixes[row][:depth] for row in interleave]
    assert merged == sorted(suffix[:depth] for suffix in suffixes)
    assert lcp.tolist() == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(merged, merged[1:])),
    ]


@settings(deadline=None)
@given(BYTE_STRING_LISTS, st.sampled_from([8, 9, 33]))
def test_runs_cover_each_window_once_and_equal_windows_share_anchor(strings, length):
    data = b"".join(strings)
    offsets = sizes_to_offsets([len(string) for string in strings])
    runs = anchors.find_runs(data, offsets, length)
    starts = concat_ranges(runs.starts, runs.sizes).tolist()
    assert starts == [
        start
        for first, end in zip(offsets, offsets[1:])
        for start in range(first, end - length + 1)
    ]
    windows = [data[start : start + length] for start in starts]
    assert len(set(zip(windows, np.repeat(runs.hashes, runs.sizes).tolist()))) == len(
        set(windows)
    )


@pytest.mark.parametrize("hot_runs", [1, 10_000])
def test_minimum_repeat_length_boundary_with_edge_case_rows(spark, hot_runs):
    line = "0123456789 the same line, again and again 9876543210"[:50]
    rows = edge_case_rows() + [
        (10, line),
        (11, line),
        (12, f"<{line[:49]}>"),
        (13, line + line),
        (14, random_text(9) * 2),
    ]
    rows += [
        (20 + i, f"{random_text(i + 20, 9)}{line}{random_text(i + 50, 9)}")
        for i in range(20)
    ]
    rows += [
        (50, "=" * 5_000),
        (51, "ab" * 500 + "=" * 50),
        (52, "ba" * 30),
        (2**62 + 1, random_text(3, 20_000)[70_000:]),
    ]
    assert_removals(
        spark, rows, 50, repeats.PartitionSizing(chunk_bytes=20_000, hot_runs=hot_runs)
    )


def test_finds_frequent_repeats_in_random_two_letter_texts(spark):
    rng = random.Random(4)
    rows = [
        (rng.randrange(80), "".join(rng.choices("ab", k=rng.randrange(150))))
        for _ in range(100)
    ]
    assert_removals(spark, rows, 14, repeats.PartitionSizing(hot_runs=30))


def test_removal_preserves_columns_and_valid_utf8_and_drops_emptied_rows(spark):
    passage = "-" * 20 + "a passage of more than fifty bytes" + "+" * 20
    rows = [
        (1, f"é{passage}é"),
        (2, f"one ©{passage}è two"),
        (3, passage),
        (4, None),
        (4, None),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    result = repeats.remove_repeats(docs)
    assert result.columns == docs.columns
    expected = [rows[0], (2, "one  two"), (4, ""), (4, "")]
    assert collect_sorted_rows(result, "doc_id", "text", "kept") == [
        (*row, "mine") for row in expected
    ]


def test_chunk_size_scales_with_corpus_size_within_bounds():
    corpus_sizes = [1 << 30, 1 << 40, 1 << 47]
    assert [
        size // repeats.PartitionSizing().chunks_for(size) for size in corpus_sizes
    ] == [4 << 20, 32 << 20, 64 << 20]


def test_handles_empty_input_and_rejects_invalid_length(spark):
    assert repeats.find_repeated_spans(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="length"):
        repeats.find_repeated_spans(make_documents(spark, []), length=7)


def test_repeated_passages_query_matches_reference_and_scans_input_once(spark, shop):
    expected = [
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        for doc_id, size, spans, remaining in reference_removals(
            sorted(get_texts_by_id(shop).items()), 50
        )
    ]
    result = queries.repeated_passages(spark, shop.path)
    assert collect_sorted_rows(result) == expected
    final_plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1

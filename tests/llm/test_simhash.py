"""Test SimHash fingerprints, BK-trees and near-duplicate grouping against brute-force references."""

import random

import numpy as np
import pytest
import xxhash

from tagtrail.llm import queries, simhash
from tagtrail.llm.bk_trees import BKForest
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    random_text,
    table,
    get_texts_by_id,
    with_clashing_columns,
)
from tests.support.logs import sort_rows, collect_sorted_rows


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def connected_components(values, edges):
    components = {value: {value} for value in values}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_components(values, radius):
    return connected_components(
        values,
        [
            (left, right)
            for left in values
            for right in values
            if hamming_distance(left, right) <= radius
        ],
    )


def reference_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_components({value for _, value in fingerprints}, 3)
    for doc_id, value in fingerprints:
        ids = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in groups[value] and other_id is not None
        ]
        yield doc_id, value, min(ids, default=None)


def random_walks(seed):
    """Return signed values from walks that flip 1-5 bits per step, plus a dense cluster that varies in only 12 bits."""
    rng = random.Random(seed)
    values = {rng.getrandbits(12) << 52 for _ in range(150)}
    for _ in range(30):
        value = rng.getrandbits(64)
        for _ in range(10):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            values.add(value)
    return np.array(sorted(values), np.uint64).view(np.int64)


@pytest.mark.parametrize(
    ("mask", "radius"), [(0, 0), (0, 3), (0, 8), (-(2**63) + 1, 3)]
)
def test_bk_forest_radius_search_matches_brute_force(mask, radius):
    values = random_walks(1)[::2]
    probes = random_walks(1)
    batches = BKForest.build(mask, values).search(probes, radius)
    actual = [
        pair
        for probe_indices, nodes in batches
        for pair in zip(probes[probe_indices].tolist(), values[nodes].tolist())
    ]
    pairs = [
        (probe, value)
        for probe in probes.tolist()
        for value in values.tolist()
        if probe & mask == value & mask
    ]
    assert sorted(actual) == sorted(
        pair for pair in pairs if hamming_distance(*pair) <= radius
    )


@pytest.mark.parametrize(
    ("total", "tables"), [(0, 4), (10**6, 4), (10**9, 10), (10**11, 20)]
)
def test_at_least_one_block_mask_ignores_any_three_bit_difference(total, tables):
    masks = simhash.build_block_masks(total, 3)
    rng = random.Random(2)
    assert len(masks) == tables
    for _ in range(500):
        difference = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(mask & difference == 0 for mask in masks)


def test_sharding_skewed_buckets_preserves_connected_components(spark):
    values = random_walks(3).tolist()
    edges = collect_sorted_rows(
        simhash.links(
            table(spark, [(value,) for value in values], "fingerprint bigint"),
            3,
            shard_size=16,
        )
    )
    assert connected_components(values, edges) == reference_components(values, 3)


def test_deduplication_keeps_one_row_per_group_with_edge_case_rows(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rows = (
        edge_case_rows()
        + [(20 + step, random_text(5, 2_000) + " more" * step) for step in range(3)]
        + [(None, random_text(6))]
    )
    docs = with_clashing_columns(make_documents(spark, rows))
    actual = [
        (doc_id, value % 2**64, group)
        for doc_id, value, group in collect_sorted_rows(
            simhash.find_near_duplicate_groups(docs)
        )
    ]
    assert sort_rows(actual) == sort_rows(reference_groups(rows))
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert (
        deduplicated._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 2
    )
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated, "doc_id")] == [
        None,
        -5,
        2,
        3,
        3,
        6,
        20,
        2**62,
    ]


def test_handles_empty_input(spark):
    assert simhash.find_near_duplicate_groups(make_documents(spark, [])).isEmpty()


def test_near_duplicate_groups_query_matches_reference(spark, small_shop):
    groups = reference_groups(sorted(get_texts_by_id(small_shop).items()))
    expected = [(doc_id, f"{value:016x}", group) for doc_id, value, group in groups]
    assert (
        collect_sorted_rows(queries.near_duplicate_groups(spark, small_shop.path))
        == expected
    )

"""Tests for frequent itemsets, set similarity and co-occurrence counts against brute-force implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tagtrail.operators import cooccurrence, itemsets, similarity
from tagtrail.plans.browsing.queries import frequent_product_sets
from tests.support.costs import measured
from tests.support.logs import sort_rows, collect_sorted_rows


def reference_frequent_itemsets(pairs, min_support):
    baskets_by_item = defaultdict(set)
    for basket, item in pairs:
        baskets_by_item[item].add(basket)

    def extend_prefix(prefix, extensions):
        frequent = [
            (item, baskets)
            for item, baskets in extensions
            if len(baskets) >= min_support
        ]
        for index, (item, baskets) in enumerate(frequent):
            if prefix:
                yield [*prefix, item], len(baskets)
            yield from extend_prefix(
                [*prefix, item],
                [
                    (other_item, baskets & other_baskets)
                    for other_item, other_baskets in frequent[index + 1 :]
                ],
            )

    return sort_rows(extend_prefix([], sorted(baskets_by_item.items())))


def test_frequent_product_sets(spark, shop):
    expected = reference_frequent_itemsets(
        shop.stated("session_steps", "SELECT session_id, product_id FROM result"), 10
    )
    assert collect_sorted_rows(frequent_product_sets(spark, shop.path)) == [
        (items, len(items), count) for items, count in expected
    ]


@pytest.mark.parametrize("min_support", [1, 3])
def test_wide_baskets_count_towards_itemset_support(spark, monkeypatch, min_support):
    monkeypatch.setattr(itemsets, "WIDE_BASKET", 2)
    baskets = ["abcd", "abcd", "bcde", "abce", "ab", "de", "ae", "e", "aab"]
    pairs = [
        (str(basket_id), item)
        for basket_id, items in enumerate(baskets)
        for item in items
    ]
    itemsets_df = itemsets.frequent_sets(
        spark.createDataFrame(pairs, "basket string, item string"), min_support
    )
    assert collect_sorted_rows(itemsets_df) == reference_frequent_itemsets(
        pairs, min_support
    )


def test_shuffle_size_is_linear_for_basket_containing_every_item(spark, monkeypatch):
    monkeypatch.setattr(itemsets, "WIDE_BASKET", 2)
    pairs = [
        (basket, f"i{i:04d}")
        for i in range(1_000)
        for basket in ("crawler", str(i // 2))
    ]
    with measured(spark) as metrics:
        itemsets_df = itemsets.frequent_sets(
            spark.createDataFrame(pairs, "basket string, item string"), 2
        )
    assert collect_sorted_rows(itemsets_df) == reference_frequent_itemsets(pairs, 2)
    assert metrics["shuffled_rows"] < 25 * len(pairs)


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_similar_pairs_of_small_large_and_identical_sets(spark, monkeypatch, threshold):
    monkeypatch.setattr(similarity, "MEMBERS_PER_BLOCK", 2)
    rng = random.Random(6)
    universe = [f"e{i}" for i in range(90)] + [""]
    sets = [set(), set(), *[{"same"}] * 7]
    for size in (*range(1, 20), 30, 60):
        base = rng.sample(universe, size)
        sets += [
            set(base[rng.randrange(3) :] + rng.sample(universe, rng.randrange(3)))
            for _ in range(8)
        ]
    items = [
        (f"p{i:03d}", elements)
        for i, elements in enumerate(rng.sample(sets, len(sets)))
    ]
    expected = [
        (left_id, right_id, len(a & b), len(a & b) / len(a | b))
        for (left_id, a), (right_id, b) in combinations(items, 2)
        if a and len(a & b) / len(a | b) >= threshold
    ]
    rows = [(item_id, list(elements)) for item_id, elements in items]
    sets_df = spark.createDataFrame(rows, "id string, elements array<string>")
    assert (
        collect_sorted_rows(similarity.find_similar_pairs(sets_df, threshold))
        == expected
    )


def test_pair_counts_across_tiles_and_batches(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "ITEMS_PER_TILE", 3)
    rng = random.Random(8)
    baskets = [rng.sample([*"abcdefghij", ""], rng.randrange(8)) for _ in range(60)]
    expected = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    pair_counts_df = cooccurrence.count_pairs(
        spark.createDataFrame([(basket,) for basket in baskets], "items array<string>")
    )
    assert collect_sorted_rows(pair_counts_df) == sorted(
        (*pair, count) for pair, count in expected.items()
    )

"""Exact Jaccard similarity self-join that avoids comparing sets just because they share a frequent element.

Identical sets are deduplicated first. Two small sets are similar if and only if they share a subset whose size is
determined by their own sizes, so they are joined on those subsets and every candidate is a match. Large sets have
too many subsets, and are joined on their rarest elements instead (prefix filtering).
"""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction
from itertools import combinations, takewhile
from math import ceil, comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tagtrail.functions.literals import typed_literal
from tagtrail.sources.scratch import materialize

MAX_SUBSETS = 128
MAX_SMALL_SET_SIZE = 32
MEMBERS_PER_BLOCK = 1_000


def find_similar_pairs(items: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs ``id < other_id`` with ``similarity >= threshold``, and their ``shared`` element count.

    ``items`` has a unique ``id`` and an array of distinct, non-null ``elements``. Empty sets match nothing.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_sim = Fraction(str(threshold))
    items = items.select("id", sort_array("elements").alias("elements"))
    items = materialize(items.filter(F.size("elements") > 0), "items")
    sets = items.groupBy("elements").agg(
        F.min("id").alias("set_id"), count("*").alias("members")
    )
    sets = materialize(sets.withColumn("size", F.size("elements")), "sets")

    small_sizes = takewhile(
        lambda n: comb(n, ceil(min_sim * n)) <= MAX_SUBSETS,
        range(1, MAX_SMALL_SET_SIZE + 1),
    )
    max_small_size = max(small_sizes)
    candidates = (
        _match_by_shared_subset(sets, min_sim, max_small_size)
        .union(_prefix_filter_candidates(sets, min_sim, max_small_size))
        .filter(col("set_id") != col("other_set_id"))
        .union(sets.filter(col("members") > 1).select("set_id", "set_id"))
        .select(*_canonical_pair("set_id"))
        .distinct()
    )
    set_pairs = (
        candidates.join(sets, "set_id")
        .join(_with_other_prefix(sets), "other_set_id")
        .withColumn("shared", F.size(array_intersect("elements", "other_elements")))
        .withColumn(
            "similarity",
            col("shared") / (col("size") + col("other_size") - col("shared")),
        )
        .filter(col("similarity") >= threshold)
    )
    return _expand_to_item_pairs(set_pairs, items.join(sets, "elements"))


def _match_by_shared_subset(
    sets: DataFrame, min_sim: Fraction, max_small_size: int
) -> DataFrame:
    """Find similar pairs among sets of up to ``max_small_size`` elements by joining on subset hashes."""
    smaller_subsets = defaultdict(list)
    larger_subsets = defaultdict(list)
    for larger_size in range(1, max_small_size + 1):
        for smaller_size in range(ceil(min_sim * larger_size), larger_size + 1):
            overlap = ceil(min_sim / (1 + min_sim) * (smaller_size + larger_size))
            if overlap == larger_size:
                continue
            for subsets_by_size, size in (
                (smaller_subsets, smaller_size),
                (larger_subsets, larger_size),
            ):
                for indices in combinations(range(size), overlap):
                    subsets_by_size[size].append(
                        {"sizes": [smaller_size, larger_size], "picks": indices}
                    )

    def hash_subsets(subsets_by_size: dict[int, list]) -> DataFrame:
        specs = [subsets_by_size[size] for size in range(max_small_size + 1)]
        subsets = get(
            typed_literal(
                specs, "array<array<struct<sizes: array<int>, picks: array<int>>>>"
            ),
            "size",
        )
        signature = xxhash64(
            "sizes", transform("picks", lambda index: get("elements", index))
        )
        return sets.select("set_id", "elements", inline(subsets)).select(
            "set_id", signature.alias("signature")
        )

    larger_sets = hash_subsets(larger_subsets).withColumnRenamed(
        "set_id", "other_set_id"
    )
    return (
        hash_subsets(smaller_subsets)
        .hint("merge")
        .join(larger_sets, "signature")
        .select("set_id", "other_set_id")
    )


def _prefix_filter_candidates(
    sets: DataFrame, min_sim: Fraction, max_small_size: int
) -> DataFrame:
    """Return a superset of the similar pairs whose larger set has more than ``max_small_size`` elements."""

    def min_overlap(size_col: str) -> Column:
        return F.ceil(
            col(size_col).cast("bigint") * min_sim.numerator / min_sim.denominator
        )

    eligible = sets.filter(col("size") >= ceil(min_sim * (max_small_size + 1)))
    elements = eligible.select("set_id", "size", explode("elements").alias("element"))
    frequencies = materialize(elements.groupBy("element").count(), "frequencies")
    rarest_first = sort_array(collect_list(struct("count", "element")))["element"]
    prefixes = (
        elements.join(frequencies, "element")
        .groupBy("set_id", "size")
        .agg(
            F.slice(
                rarest_first, 1, (col("size") - min_overlap("size") + 1).cast("int")
            ).alias("prefix")
        )
        .select("set_id", "size", explode("prefix").alias("element"))
    )
    large_set_prefixes = _with_other_prefix(
        prefixes.filter(col("size") > max_small_size)
    )
    join_condition = [
        col("element") == col("other_element"),
        col("size").between(min_overlap("other_size"), col("other_size")),
    ]
    return prefixes.join(large_set_prefixes, join_condition).select(
        "set_id", "other_set_id"
    )


def _expand_to_item_pairs(set_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand set pairs into item pairs, salting sets with many members into blocks to spread them across tasks."""

    def num_blocks(count_col: str) -> Column:
        return F.ceil(col(count_col) / MEMBERS_PER_BLOCK)

    members = members.select(
        "id", "set_id", (pmod(xxhash64("id"), num_blocks("members")) + 1).alias("block")
    )
    return (
        set_pairs.withColumn(
            "other_block", explode(sequence(lit(1), num_blocks("other_members")))
        )
        .join(members, "set_id")
        .join(_with_other_prefix(members), ["other_set_id", "other_block"])
        .filter((col("set_id") != col("other_set_id")) | (col("id") < col("other_id")))
        .select(*_canonical_pair("id"), "shared", "similarity")
    )


def _canonical_pair(column: str) -> list[Column]:
    other = f"other_{column}"
    return [least(column, other).alias(column), greatest(column, other).alias(other)]


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*[f"other_{column}" for column in df.columns])

"""Level-wise frequent itemset mining using joins.

Baskets are never collected into a single row, because a crawler's basket can contain most of the catalogue. The
working table has one row per basket and frequent itemset in it, with the itemset split into its ``prefix`` and
last ``item``. Two itemsets with the same basket and prefix are joined into a candidate one item longer, provided
their last items form a frequent pair.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tagtrail.operators.ordered import top_per_group
from tagtrail.sources import scratch
from tagtrail.sources.scratch import materialize

ITEMSET_COLUMNS = ["prefix", "item"]
CANDIDATE_COLUMNS = [*ITEMSET_COLUMNS, "partner"]
WIDE_BASKET = 64


def frequent_sets(baskets: DataFrame, min_support: int) -> DataFrame:
    """Return each itemset of two or more sorted ``items`` in at least ``min_support`` baskets, with its ``support``.

    ``baskets`` must have a ``basket`` column and a string ``item`` column.
    """
    if min_support < 1:
        raise ValueError("the support must be at least 1")
    path = scratch.new_path(baskets.sparkSession, "frequent-sets")
    with scratch.scope():
        basket_sets = (
            baskets.select("basket", "item")
            .distinct()
            .withColumn("prefix", array().cast("array<string>"))
        )
        basket_sets = materialize(basket_sets, "basket-items")
        supports = basket_sets.groupBy(*ITEMSET_COLUMNS).agg(
            count("*").alias("support")
        )
        levels = []
        while True:
            levels.append(
                materialize(supports.filter(col("support") >= min_support), "frequent")
            )
            if levels[-1].isEmpty():
                break
            occurrences = materialize(
                basket_sets.join(levels[-1], ITEMSET_COLUMNS, "semi"), "occurrences"
            )
            basket_sets, supports = _extend_itemsets(
                occurrences, min_support, levels[1] if len(levels) > 1 else None
            )
        itemsets = reduce(DataFrame.union, levels).select(
            _itemset_array().alias("items"), "support"
        )
        return materialize(itemsets.filter(size("items") > 1), "sets", path)


def _extend_itemsets(
    occurrences: DataFrame, min_support: int, frequent_pairs: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return occurrences and support counts for itemsets one item longer. Both are exact for frequent itemsets.

    A frequent itemset occurs in at least ``min_support`` baskets, so it is still generated if the
    ``min_support - 1`` widest baskets are excluded from candidate generation. These deferred baskets skip the
    self-join, which is quadratic in basket width, and are only checked for candidates generated by other baskets.
    The remaining wide baskets are self-joined in blocks distributed across all tasks.

    That check can add at most the smaller of the two parent itemsets' deferred basket counts to a candidate's
    support. Nearly all candidates fall short even with this upper bound and are pruned in the task that counts them.
    """
    widths = occurrences.groupBy("basket", "prefix").agg(count("*").alias("width"))
    wide_baskets = materialize(
        widths.filter(col("width") > WIDE_BASKET), "wide-baskets"
    )
    support = count("*").alias("support")
    if wide_baskets.isEmpty():
        partners = occurrences.withColumnRenamed("item", "partner")
        pairs = occurrences.join(partners, ["basket", "prefix"]).filter(
            col("item") < col("partner")
        )
        return _candidates_to_itemsets(pairs, "basket"), _candidates_to_itemsets(
            _prune_by_frequent_pairs(pairs, frequent_pairs)
            .groupBy(*CANDIDATE_COLUMNS)
            .agg(support)
        )

    wide_occurrences = occurrences.join(wide_baskets, ["basket", "prefix"])
    deferred = top_per_group(
        wide_occurrences, ITEMSET_COLUMNS, [desc("width"), "basket"], min_support - 1
    )
    deferred_baskets = materialize(
        deferred.groupBy(*ITEMSET_COLUMNS).agg(collect_list("basket").alias("baskets")),
        "to-ask",
    )
    deferral_cols = {
        "spared": coalesce(array_size("baskets"), lit(0)),
        "is_spared": coalesce(array_contains("baskets", col("basket")), lit(False)),
    }
    flagged = materialize(
        occurrences.join(deferred_baskets, ITEMSET_COLUMNS, "left")
        .withColumns(deferral_cols)
        .drop("baskets"),
        "marked",
    )
    partners = flagged.drop("is_spared").withColumnsRenamed(
        {"item": "partner", "spared": "partner_spared"}
    )
    pairs = pair_in_blocks(
        flagged.filter(~col("is_spared")).drop("is_spared"), partners, wide_baskets
    )

    max_extra_support = F.max(least("spared", "partner_spared")).alias("unasked")
    partial_supports = (
        _prune_by_frequent_pairs(pairs, frequent_pairs)
        .groupBy(*CANDIDATE_COLUMNS)
        .agg(support, max_extra_support)
    )
    candidates = materialize(
        partial_supports.filter(col("support") + col("unasked") >= min_support),
        "candidates",
    )
    deferred_matches = (
        candidates.filter(col("unasked") > 0)
        .join(deferred_baskets, ITEMSET_COLUMNS)
        .select(explode("baskets").alias("basket"), *CANDIDATE_COLUMNS)
        .join(
            wide_occurrences.withColumnRenamed("item", "partner"),
            ["basket", "prefix", "partner"],
            "semi",
        )
    )
    deferred_matches = materialize(
        _candidates_to_itemsets(deferred_matches, "basket"), "confirmed"
    )
    counts = _candidates_to_itemsets(candidates).union(
        deferred_matches.select(*ITEMSET_COLUMNS, lit(1))
    )
    supports = counts.groupBy(*ITEMSET_COLUMNS).agg(F.sum("support").alias("support"))
    return _candidates_to_itemsets(pairs, "basket").union(deferred_matches), supports


def _prune_by_frequent_pairs(
    candidates: DataFrame, frequent_pairs: DataFrame | None
) -> DataFrame:
    """Keep candidates whose last two items are in ``frequent_pairs``, or all candidates if it is None."""
    if frequent_pairs is None:
        return candidates
    suffixes = frequent_pairs.select(
        col("prefix")[0].alias("item"), col("item").alias("partner")
    )
    return candidates.join(suffixes, ["item", "partner"], "semi")


def _candidates_to_itemsets(
    candidates: DataFrame, extra_col: str = "support"
) -> DataFrame:
    """Convert candidates to itemsets with ``partner`` as the last item, passing through ``extra_col``."""
    return candidates.select(
        _itemset_array().alias("prefix"), col("partner").alias("item"), extra_col
    )


def pair_in_blocks(
    seeds: DataFrame, partners: DataFrame, wide_baskets: DataFrame
) -> DataFrame:
    """Join each seed ``item`` to every greater ``partner`` with the same basket and prefix.

    Seeds in ``wide_baskets`` are split into blocks, and the partners are replicated to each block. The block count
    depends on the seed count rather than the basket width; otherwise a basket without seeds would be replicated
    needlessly, at a cost quadratic in its width. The partition count is fixed because AQE sees only the small input.
    """
    num_partitions = int(seeds.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = ["basket", "prefix", "block"]
    seed_counts = (
        seeds.join(wide_baskets, join_keys[:2], "semi")
        .groupBy(*join_keys[:2])
        .agg(count("*").alias("seeds"))
    )
    split_baskets = materialize(
        seed_counts.filter(col("seeds") > WIDE_BASKET), "split-baskets"
    )
    num_blocks = coalesce(ceil(col("seeds") / WIDE_BASKET), lit(1))

    def repartition_by_block(df: DataFrame, block: Column) -> DataFrame:
        return (
            df.join(split_baskets, join_keys[:2], "left")
            .withColumn("block", block)
            .drop("seeds")
            .repartition(num_partitions, *join_keys)
        )

    replicated_partners = repartition_by_block(
        partners, explode(sequence(lit(0), num_blocks - 1))
    )
    pairs = repartition_by_block(seeds, pmod(xxhash64("item"), num_blocks)).join(
        replicated_partners, join_keys
    )
    return pairs.filter(col("item") < col("partner")).drop("block")


def _itemset_array() -> Column:
    return array_append("prefix", col("item"))

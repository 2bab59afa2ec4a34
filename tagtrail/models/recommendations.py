"""Recommend products using association rules mined from customers' co-views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tagtrail.analytics.browsing import count_coviews
from tagtrail.operators.ordered import top_per_group
from tagtrail.operators.rankings import join_top_ranked
from tagtrail.operators.sizing import estimate_task_count
from tagtrail.sources.schemas import EVENT_ORDER
from tagtrail.sources.scratch import materialize, materialize_if_large

MAX_COVIEW_DISTANCE = 5
# Added to a product's audience size, so that one chance co-view of a rare product does not get high confidence.
SHRINKAGE = 10
DEPTH_PER_PART = 256


def recommend(lookups: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` products for each customer in ``lookups``, excluding those they have already looked up.

    A product's score is the highest confidence of any "who viewed this also viewed that" rule from a product the
    customer has seen. Products without such a rule are ranked after them by popularity, with negative scores. As the
    score is a maximum, the first ``top_k + seen`` rules of each seen product give an exact result. Most of those
    score below the customer's lower bound and are pruned before any shuffle.
    """
    lookups = materialize(
        lookups.select("customer_id", *EVENT_ORDER, "product_id"), "training"
    )
    seen = materialize(lookups.select("customer_id", "product_id").distinct(), "seen")
    depth = (count("*") + top_k).alias("depth")
    customers = materialize_if_large(
        seen.groupBy("customer_id").agg(depth), "customers"
    )
    audiences = materialize(
        seen.groupBy("product_id").agg(count("*").alias("audience")), "audiences"
    )
    rules = count_coviews(
        lookups, MAX_COVIEW_DISTANCE, "customer_id"
    ).withColumnRenamed("source", "product_id")
    # Sorting by product greatly improves compression, both here and in the shuffle that ranks the rules.
    rules = materialize(rules.sortWithinPartitions("product_id"), "rules")
    rule_stats = rules.groupBy("product_id").agg(
        count("*").alias("rules"), F.max(struct("viewers", "target")).alias("strongest")
    )
    products = materialize(audiences.join(rule_stats, "product_id", "left"), "products")
    interactions = materialize(
        seen.join(customers, "customer_id").join(products, "product_id"), "interests"
    )
    lower_bounds = materialize(
        _compute_score_lower_bounds(interactions, top_k), "floors"
    )

    seed_products = interactions.join(lower_bounds.drop("depth"), "customer_id")
    seed_products = seed_products.filter(
        _confidence(col("strongest.viewers")) >= col("floor")
    )
    rule_candidates = join_top_ranked(
        seed_products,
        rules,
        ["product_id"],
        by="viewers",
        item="target",
        is_stored=True,
    ).select(
        *lower_bounds.columns,
        col("target").alias("product_id"),
        _confidence(col("viewers")).alias("score"),
    )
    popular_candidates = join_top_ranked(
        lower_bounds, audiences, [], by="audience", item="product_id", is_stored=True
    ).select(*lower_bounds.columns, "product_id", (-1 / col("audience")).alias("score"))
    candidates = rule_candidates.union(popular_candidates).filter(
        col("score") >= col("floor")
    )
    return _select_top_unseen(
        candidates, interactions, top_k, least("depth", coalesce("rules", lit(0)))
    )


def _compute_score_lower_bounds(interactions: DataFrame, top_k: int) -> DataFrame:
    """Return each customer's ``depth`` and a lower bound (``floor``) on the scores of their recommendations.

    The bound comes from either a single seen product with at least ``depth`` rules, which always yields ``top_k``
    unseen products, or the strongest rule of each seen product, if together they yield that many.
    """
    guaranteed_score = when(
        col("rules") >= col("depth"), _confidence(lit(1))
    ).otherwise(float("-inf"))
    strongest_rules = interactions.filter(col("rules") > 0).withColumns(
        {
            "product_id": col("strongest.target"),
            "score": _confidence(col("strongest.viewers")),
        }
    )
    kth_best = _select_top_unseen(strongest_rules, interactions, top_k, lit(1)).filter(
        col("position") == top_k
    )
    return (
        interactions.select("customer_id", "depth", guaranteed_score.alias("score"))
        .unionByName(kth_best.select("customer_id", "score"), allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(F.max("depth").alias("depth"), F.max("score").alias("floor"))
    )


def _select_top_unseen(
    candidates: DataFrame, interactions: DataFrame, top_k: int, fanout: Column
) -> DataFrame:
    """Select each customer's ``top_k`` unseen ``candidates``. ``fanout`` estimates the candidates per seen product.

    Seen products are unioned in with a sentinel score, so one shuffle both deduplicates candidates and excludes seen
    ones. To limit skew, customers who have seen many products are salted by product hash.
    """
    columns = ["customer_id", "depth", "product_id"]
    seen_sentinel = lit(float("inf"))
    unseen = (
        candidates.select(*columns, "score")
        .union(interactions.select(*columns, seen_sentinel))
        .withColumn(
            "part", pmod(xxhash64("product_id"), ceil(col("depth") / DEPTH_PER_PART))
        )
        .repartition(
            estimate_task_count(interactions, fanout + 1), "customer_id", "part"
        )
        .groupBy("customer_id", "part", "product_id")
        .agg(F.max("score").alias("score"))
        .filter(col("score") < seen_sentinel)
    )
    top_products = top_per_group(
        unseen, ["customer_id"], [desc("score"), "product_id"], top_k
    )
    return top_products.select("customer_id", "position", "product_id", "score")


def _confidence(viewers: Column) -> Column:
    return viewers / (col("audience") + SHRINKAGE)

"""Suggest tags for a product from the products that are browsed alongside it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    ceil,
    col,
    explode,
    pmod,
    row_number,
    size,
    sqrt,
    xxhash64,
)

from tagtrail.functions.tags import tag_set
from tagtrail.operators.graphs import with_reverse_edges
from tagtrail.operators.ordered import top_per_group
from tagtrail.operators.rankings import join_top_ranked
from tagtrail.operators.sizing import estimate_task_count
from tagtrail.sources.scratch import materialize

EDGES_PER_PART = 10_000


def suggest_tags(catalog: DataFrame, transitions: DataFrame, count: int) -> DataFrame:
    """Predict the top ``count`` tags for each catalogue product in the browsing graph, without using its own tags.

    Neighbours vote for their tags. Each vote is the transition count between the two products divided by the square
    root of the neighbour's total transitions, so a hub product does not propagate its tags to the whole catalogue.
    Tags with no votes get negative scores and are ranked by the number of other products that have them.
    """
    products = materialize(
        catalog.select("product_id", tag_set().alias("tags")), "catalog"
    )
    edges = with_reverse_edges(materialize(transitions, "moves"))
    traffic = edges.groupBy(col("source").alias("product_id")).agg(
        F.sum("moves").alias("traffic"), F.count("*").alias("edges")
    )
    targets = materialize(products.join(traffic, "product_id"), "targets")
    num_tasks = estimate_task_count(targets, (col("edges") + 1) * (size("tags") + 1))

    vote_scores = _aggregate_top_votes(edges, targets, count, num_tasks)
    tag_counts = (
        products.select(explode("tags").alias("tag"))
        .groupBy("tag")
        .agg(F.count("*").alias("carriers"))
    )
    other_product_count = col("carriers") - array_contains("tags", col("tag")).cast(
        "int"
    )
    targets_with_depth = targets.repartition(num_tasks, "product_id").withColumn(
        "depth", size("tags") + count
    )
    popularity_scores = join_top_ranked(
        targets_with_depth, tag_counts, [], by="carriers", item="tag"
    ).select("product_id", "tag", (-1 / (other_product_count + 1)).alias("score"))
    scores = (
        vote_scores.union(popularity_scores)
        .groupBy("product_id", "tag")
        .agg(F.max("score").alias("score"))
    )
    top_tags = top_per_group(
        scores, ["product_id"], _score_sort_order(col("score")), count
    )
    return top_tags.join(targets, "product_id").select(
        "product_id",
        "position",
        (size("tags") == 0).alias("is_untagged"),
        "tag",
        "score",
    )


def _aggregate_top_votes(
    edges: DataFrame, targets: DataFrame, count: int, num_tasks: int
) -> DataFrame:
    """Return the vote ``score`` of at least the top ``count`` tags for each product.

    Tags are shuffled as one array per edge and exploded only in the task that sums and ranks the votes. High-degree
    products are salted into several parts to handle skew, and all their partial sums reach the final aggregation.
    """
    salt_counts = targets.select(
        "product_id", ceil(col("edges") / EDGES_PER_PART)
    ).toDF("target", "parts")
    neighbours = targets.select(col("product_id").alias("source"), "traffic", "tags")
    vote_weight = (col("moves") / sqrt("traffic")).cast("decimal(20, 9)")
    rank_window = Window.partitionBy("target", "part").orderBy(
        *_score_sort_order(col("votes").cast("double"))
    )
    return (
        edges.join(salt_counts, "target")
        .join(neighbours, "source")
        .withColumn("part", pmod(xxhash64("source"), "parts"))
        .repartition(num_tasks, "target", "part")
        .withColumn("vote", vote_weight)
        .select("target", "part", "parts", "vote", explode("tags").alias("tag"))
        .groupBy("target", "part", "parts", "tag")
        .agg(F.sum("vote").alias("votes"))
        .withColumn("position", row_number().over(rank_window))
        .filter((col("position") <= count) | (col("parts") > 1))
        .groupBy(col("target").alias("product_id"), "tag")
        .agg(F.sum("votes").cast("double").alias("score"))
    )


def _score_sort_order(score: Column) -> list[Column]:
    return [score.desc(), xxhash64("tag")]

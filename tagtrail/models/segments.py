"""Cluster customers by the tags of the products that they look up."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    sqrt,
    struct,
    transform,
    zip_with,
)

from tagtrail.analytics.demand import get_top_tags
from tagtrail.functions.literals import typed_literal
from tagtrail.functions.tags import explode_tags
from tagtrail.sources.scratch import materialize

SEED = 7


def segment_customers(
    lookups: DataFrame,
    num_segments: int,
    num_tags: int,
    tolerance: float = 1e-3,
    max_iterations: int = 100,
) -> DataFrame:
    """Return each customer's k-means ``segment`` and Euclidean ``distance`` from its centroid.

    A customer's feature vector holds the share of their lookups that have each of the top ``num_tags`` tags.
    Training stops when no centroid moves by more than ``tolerance``, or after ``max_iterations``.
    """
    lookups = materialize(lookups.select("customer_id", "tags"), "customer-lookups")
    # Feature vectors need at least one dimension, even if no lookup has a tag.
    tags = get_top_tags(lookups, num_tags) or [""]
    customers = materialize(_compute_tag_shares(lookups, tags), "customer-vectors")

    if customers.isEmpty():
        clustered = customers.withColumn("segment", lit(0))
    else:
        # The default solver fails on high-dimensional dense vectors when fewer than k are distinct.
        kmeans = KMeans(
            k=num_segments,
            solver="row",
            maxIter=max_iterations,
            tol=tolerance,
            seed=SEED,
        )
        features = customers.withColumn("features", array_to_vector(col("shares")))
        clustered = (
            kmeans.fit(features)
            .transform(features)
            .withColumnRenamed("prediction", "segment")
        )
    centroid = array(*[avg(col("shares")[dim]) for dim in range(len(tags))])
    # Safe to broadcast: with one row per segment, this is as small as the model.
    centroids = broadcast(clustered.groupBy("segment").agg(centroid.alias("mean")))
    squared_diffs = zip_with("shares", "mean", lambda share, mean: (share - mean) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return clustered.join(centroids, "segment").select(
        "customer_id", "lookups", "segment", distance.alias("distance")
    )


def _compute_tag_shares(lookups: DataFrame, tags: list[str]) -> DataFrame:
    """Return each customer's lookup count (``lookups``) and the fraction that have each tag (``shares``)."""
    tag_array = typed_literal(tags, "array<string>")
    totals = lookups.groupBy("customer_id").agg(count("*").alias("lookups"))
    tag_counts = (
        lookups.select("customer_id", explode_tags())
        .filter(col("tag").isin(tags))
        .groupBy("customer_id", "tag")
        .count()
        .groupBy("customer_id")
        .agg(map_from_entries(collect_list(struct("tag", "count"))).alias("carried"))
    )
    shares = transform(
        tag_array, lambda tag: coalesce(col("carried")[tag], lit(0)) / col("lookups")
    )
    return totals.join(tag_counts, "customer_id", "left").select(
        "customer_id", "lookups", shares.alias("shares")
    )

"""Compute product embeddings from browsing data by smoothing random vectors over the co-view graph.

This is iterated random projection (Chen et al., "Fast and accurate network embeddings via very sparse random
projection", 2019). Unlike Word2Vec, it never holds all products on one machine: each step is a join and a sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, sqrt, xxhash64

from tagtrail.analytics.browsing import count_coviews
from tagtrail.sources.schemas import EVENT_ORDER
from tagtrail.sources.scratch import materialize

MAX_COVIEW_DISTANCE = 3
SMOOTHING_STEPS = 3


def embed_products(lookups: DataFrame, dimensions: int, min_lookups: int) -> DataFrame:
    """Return a unit vector per product with at least ``min_lookups``. Rarer products still contribute to smoothing."""
    lookups = materialize(
        lookups.select("session_id", *EVENT_ORDER, "product_id"), "training"
    )
    products = materialize(
        lookups.groupBy("product_id").agg(count("*").alias("lookups")), "products"
    )
    edges = (
        count_coviews(lookups, MAX_COVIEW_DISTANCE)
        .union(products.select("product_id", "product_id", lit(1)))
        .withColumnRenamed("source", "product_id")
        .join(products, "product_id")
        .select(
            "product_id", "target", (col("viewers") / sqrt("lookups")).alias("weight")
        )
    )
    edges = materialize(edges, "links")

    axes = [f"axis_{index}" for index in range(dimensions)]
    l2_norm = sqrt(sum(col(axis) * col(axis) for axis in axes))
    weighted_sums = [F.sum(col("weight") * col(axis)).alias(axis) for axis in axes]
    normalized = [(col(axis) / col("length")).alias(axis) for axis in axes]
    random_init = [
        (xxhash64("product_id", lit(axis)) / 2.0**63).alias(axis) for axis in axes
    ]
    vectors = products.select("product_id", *random_init)
    for _ in range(SMOOTHING_STEPS):
        sums = (
            edges.join(vectors, "product_id")
            .groupBy(col("target").alias("product_id"))
            .agg(*weighted_sums)
        )
        vectors = materialize(
            sums.withColumn("length", l2_norm).select("product_id", *normalized),
            "vectors",
        )
    frequent_products = products.filter(col("lookups") >= min_lookups)
    return frequent_products.join(vectors, "product_id").select(
        "product_id", "lookups", array(*axes).alias("embedding")
    )

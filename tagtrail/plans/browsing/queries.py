"""Queries on product co-views and the browsing graph."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tagtrail.analytics import browsing
from tagtrail.functions.times import timestamp_literal
from tagtrail.models.embeddings import embed_products
from tagtrail.models.tag_suggestions import suggest_tags
from tagtrail.operators import changelog
from tagtrail.operators.communities import find_communities
from tagtrail.operators.enrichment import get_session_lookups
from tagtrail.operators.graphs import page_rank
from tagtrail.operators.itemsets import frequent_sets
from tagtrail.sources.tables import DataLocation, Tables


def product_transitions(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Build the browsing graph by counting transitions between consecutive product lookups within sessions."""
    return browsing.compute_transition_probabilities(
        _read_session_lookups(spark, data)
    ).toDF("from_product", "to_product", "moves", "probability")


def coviewed_products(
    spark: SparkSession, data: DataLocation, *, reach: int = 5, count: int = 10
) -> DataFrame:
    """List each product's top co-viewed products, using lookups at most ``reach`` steps apart in a session."""
    return browsing.get_top_coviewed_products(
        _read_session_lookups(spark, data), reach, count
    )


def product_browse_rank(
    spark: SparkSession,
    data: DataLocation,
    *,
    damping: float = 0.85,
    iterations: int = 20,
) -> DataFrame:
    """Score each product's centrality in the browsing graph using weighted PageRank."""
    edges = browsing.compute_transition_probabilities(
        _read_session_lookups(spark, data)
    ).drop("moves")
    return page_rank(edges, damping, iterations).toDF("product_id", "score")


def product_communities(
    spark: SparkSession,
    data: DataLocation,
    *,
    sweep_gain: float = 0.01,
    level_gain: float = 0.01,
) -> DataFrame:
    """Detect product communities in the browsing graph, without using tags.

    ``sweep_gain`` and ``level_gain`` are the modularity gains required to run another sweep over the products and
    another level of community aggregation, respectively.
    """
    edges = browsing.count_transitions(
        _read_session_lookups(spark, data)
    ).withColumnRenamed("moves", "weight")
    return find_communities(edges, sweep_gain, level_gain).toDF(
        "product_id", "community_id", "community_size"
    )


def frequent_product_sets(
    spark: SparkSession, data: DataLocation, *, min_sessions: int = 10
) -> DataFrame:
    """Mine frequent itemsets of products looked up in the same session, as bundle candidates."""
    baskets = _read_session_lookups(spark, data).select(
        col("session_id").alias("basket"), col("product_id").alias("item")
    )
    return frequent_sets(baskets, min_sessions).select(
        col("items").alias("products"),
        size("items").alias("set_size"),
        col("support").alias("sessions"),
    )


def suggest_missing_tags(
    spark: SparkSession, data: DataLocation, *, count: int = 3
) -> DataFrame:
    """Suggest tags from neighbours in the browsing graph, to label untagged products and review tagged ones."""
    catalog = changelog.current_products(Tables(spark, data).changes)
    return suggest_tags(
        catalog, browsing.count_transitions(_read_session_lookups(spark, data)), count
    )


def product_embeddings(
    spark: SparkSession,
    data: DataLocation,
    *,
    dimensions: int = 32,
    min_lookups: int = 5,
    cutoff: datetime = datetime(2025, 3, 24),
) -> DataFrame:
    """Train product embeddings on lookups before ``cutoff``, so that co-viewed products have similar vectors."""
    training = _read_session_lookups(spark, data).filter(
        col("record_ts") < timestamp_literal(cutoff)
    )
    return embed_products(training, dimensions, min_lookups)


def _read_session_lookups(spark: SparkSession, data: DataLocation) -> DataFrame:
    tables = Tables(spark, data)
    return get_session_lookups(tables.events, tables.changes)

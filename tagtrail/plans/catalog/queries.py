"""Product changelog queries: catalogue snapshots, version history and maintenance."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagtrail.functions.tags import tag_set
from tagtrail.operators import changelog
from tagtrail.operators.similarity import find_similar_pairs
from tagtrail.plans.streams import (
    replay_shuffled,
    replay_ordered,
    create_output_folder,
    create_output_topic,
)
from tagtrail.sources.scratch import materialize
from tagtrail.sources.tables import DataLocation, Tables
from tagtrail.streaming import products


def current_products(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the current catalogue: the latest change for each key, excluding deleted products."""
    return changelog.current_products(Tables(spark, data).changes)


def product_version_history(
    spark: SparkSession, data: DataLocation, *, output: str | None = None
) -> DataFrame:
    """Write every product version with its validity interval (SCD Type 2)."""
    return materialize(
        changelog.build_product_versions(Tables(spark, data).changes),
        "product-history",
        output,
    )


def catalog_diff(
    spark: SparkSession,
    data: DataLocation,
    *,
    first: datetime = datetime(2025, 3, 10),
    second: datetime = datetime(2025, 3, 24),
) -> DataFrame:
    """List the products that were added, removed or retagged between two timestamps."""
    return changelog.catalog_diff(Tables(spark, data).changes, first, second)


def compact_product_log(
    spark: SparkSession,
    data: DataLocation,
    *,
    horizon: datetime = datetime(2025, 3, 24),
    output: str | None = None,
) -> DataFrame:
    """Write a compacted changelog that preserves exact replay results for lookups from ``horizon`` onwards."""
    return materialize(
        changelog.compact(Tables(spark, data).changes, horizon), "compacted-log", output
    )


def validate_product_changes(
    spark: SparkSession, data: DataLocation, *, output: str | None = None
) -> DataFrame:
    """Write the product records that violate the schema or the join's key and ordering assumptions."""
    return materialize(
        changelog.find_data_quality_issues(Tables(spark, data).changes),
        "product-issues",
        output,
    )


def maintain_product_table(
    spark: SparkSession,
    data: DataLocation,
    *,
    output: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Upsert a possibly out-of-order changelog stream into a table of active and deleted products."""
    table_path = create_output_folder(spark, output, "product-table")
    for run, changes in replay_shuffled(
        Tables(spark, data), "product_changes", deliveries
    ):
        products.maintain_product_table(spark, run, products=changes, table=table_path)
    return products.product_table(spark, table_path).read()


def stream_tag_changes(
    spark: SparkSession,
    data: DataLocation,
    *,
    output: str | None = None,
    deliveries: int = 1,
) -> DataFrame:
    """Publish the tags added or removed by each change in the changelog stream."""
    topic = create_output_topic(spark, output, "tag-changes")
    for run, changes in replay_ordered(
        Tables(spark, data), "product_changes", col("log_offset"), deliveries
    ):
        products.publish_tag_changes(spark, run, products=changes, output=topic)
    return topic.read(spark, products.TAG_CHANGES_SCHEMA)


def similar_products_by_tags(
    spark: SparkSession, data: DataLocation, *, threshold: float = 0.8
) -> DataFrame:
    """Find all pairs of active products whose tag sets have a Jaccard similarity of at least ``threshold``."""
    items = current_products(spark, data).select(
        col("product_id").alias("id"), tag_set().alias("elements")
    )
    return find_similar_pairs(items, threshold).toDF(
        "product_id", "other_product_id", "shared_tags", "similarity"
    )

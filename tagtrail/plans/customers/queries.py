"""Queries on customers and their sessions."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_micros

from tagtrail.analytics import customers, sessions
from tagtrail.functions.times import timestamp_literal
from tagtrail.models import purchases, recommendations, segments
from tagtrail.operators import changelog, offsets
from tagtrail.operators.enrichment import (
    get_customer_lookups,
    get_distinct_lookups,
    build_product_timeline,
    get_session_lookups,
)
from tagtrail.plans.streams import replay_shuffled, replay_ordered, create_output_folder
from tagtrail.sources.tables import DataLocation, Tables
from tagtrail.streaming import activity


def session_tag_profiles(
    spark: SparkSession, data: DataLocation, *, top_count: int = 5
) -> DataFrame:
    """Summarise each session's time range, entry and exit points, and top tags."""
    tables = Tables(spark, data)
    return sessions.build_tag_profiles(
        get_session_lookups(tables.events, tables.changes), top_count
    )


def customer_tag_affinity(
    spark: SparkSession, data: DataLocation, *, half_life: timedelta = timedelta(days=7)
) -> DataFrame:
    """Compute each customer's time-decayed affinity for each tag as of the end of the log."""
    tables = Tables(spark, data)
    _, log_end = offsets.get_time_range(tables.events)
    return customers.compute_tag_affinity(
        get_customer_lookups(tables.events, tables.changes), log_end, half_life
    )


def flag_automated_customers(
    spark: SparkSession,
    data: DataLocation,
    *,
    limit: int = 30,
    window: timedelta = timedelta(seconds=60),
) -> DataFrame:
    """Flag customers whose lookup rate indicates bot traffic."""
    lookups = get_distinct_lookups(Tables(spark, data).events, "customer_id").filter(
        col("customer_id") != ""
    )
    return customers.flag_automated(lookups, limit, window)


def stitch_customer_identities(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Resolve identities by linking device and account ids that share sessions, directly or transitively."""
    return customers.stitch_identities(Tables(spark, data).events)


def stream_customer_visits(
    spark: SparkSession,
    data: DataLocation,
    *,
    gap: timedelta = timedelta(minutes=30),
    output: str | None = None,
    deliveries: int = 1,
) -> DataFrame:
    """Sessionize each customer's event stream into visits by inactivity ``gap``, and return the stored visits."""
    table_path = create_output_folder(spark, output, "visits")
    for run, events in replay_ordered(
        Tables(spark, data), "session_events", unix_micros("record_ts"), deliveries
    ):
        activity.track_visits(spark, run, sessions=events, table=table_path, gap=gap)
    return activity.visit_table(spark, table_path).read()


def stream_lookup_to_cart(
    spark: SparkSession,
    data: DataLocation,
    *,
    wait: timedelta = timedelta(minutes=30),
    output: str | None = None,
    deliveries: int = 1,
) -> DataFrame:
    """Join the lookup and cart streams to classify each lookup as added to cart or abandoned."""
    table_path = create_output_folder(spark, output, "cart-outcomes")
    for run, events in replay_ordered(
        Tables(spark, data), "session_events", unix_micros("record_ts"), deliveries
    ):
        activity.match_carts(spark, run, sessions=events, table=table_path, wait=wait)
    return activity.cart_outcome_table(spark, table_path).read()


def stream_recently_viewed(
    spark: SparkSession,
    data: DataLocation,
    *,
    count: int = 10,
    output: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Maintain each customer's recently viewed products from a possibly out-of-order lookup stream."""
    table_path = create_output_folder(spark, output, "recent-products")
    for run, events in replay_shuffled(
        Tables(spark, data), "session_events", deliveries
    ):
        activity.track_recent_products(
            spark, run, sessions=events, table=table_path, count=count
        )
    product_ids = col("recent.product_id")
    last_ts = col("recent")[0]["record_ts"]
    recent_views = activity.recent_product_table(spark, table_path).read()
    return recent_views.select(
        "customer_id", product_ids.alias("recent_products"), last_ts.alias("last_ts")
    )


def recommend_products(
    spark: SparkSession,
    data: DataLocation,
    *,
    count: int = 10,
    cutoff: datetime = datetime(2025, 3, 24),
) -> DataFrame:
    """Recommend unseen products that each customer is likely to look up next, using lookups before ``cutoff``."""
    tables = Tables(spark, data)
    training = tables.events.filter(col("record_ts") < timestamp_literal(cutoff))
    # Null out the tags, since the history is only needed to check whether a product was active.
    changes = tables.changes.withColumn("tags", lit(None).cast("array<string>"))
    return recommendations.recommend(get_customer_lookups(training, changes), count)


def predict_session_purchase(
    spark: SparkSession,
    data: DataLocation,
    *,
    cutoff: datetime = datetime(2025, 3, 24),
    horizon: timedelta = timedelta(hours=24),
    tolerance: float = 1e-6,
) -> DataFrame:
    """Predict whether each session since ``cutoff`` has a purchase within ``horizon``, based on its first lookup."""
    tables = Tables(spark, data)
    timeline = build_product_timeline(changelog.filter_keyed_changes(tables.changes))
    labelled_sessions = purchases.label_sessions(tables.events, timeline, horizon)
    return purchases.predict_purchases(labelled_sessions, cutoff, horizon, tolerance)


def segment_customers(
    spark: SparkSession,
    data: DataLocation,
    *,
    count: int = 8,
    tag_count: int = 50,
    tolerance: float = 1e-3,
    max_iterations: int = 100,
) -> DataFrame:
    """Cluster customers into at most ``count`` segments by the top tags of the products they look up."""
    tables = Tables(spark, data)
    lookups = get_customer_lookups(tables.events, tables.changes)
    return segments.segment_customers(
        lookups, count, tag_count, tolerance, max_iterations
    )

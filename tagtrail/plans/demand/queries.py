"""Queries on the demand for tags and products."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from tagtrail.analytics import demand, sessions, sketches
from tagtrail.models.forecast import forecast_week
from tagtrail.operators import changelog
from tagtrail.operators.enrichment import (
    get_customer_lookups,
    get_distinct_lookups,
    enriched_lookups,
    get_session_lookups,
)
from tagtrail.operators.events import rekey_by_product
from tagtrail.plans.streams import replay_ordered, create_output_folder
from tagtrail.sources.scratch import materialize
from tagtrail.sources.tables import DataLocation, Tables
from tagtrail.streaming import activity


def tag_daily_demand(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count lookups, sessions and products per day and tag, using product tags as of each lookup."""
    tables = Tables(spark, data)
    return demand.aggregate_daily_demand(
        enriched_lookups(tables.events, tables.changes, "session_id")
    )


def top_products_per_tag(
    spark: SparkSession, data: DataLocation, *, count: int = 5
) -> DataFrame:
    """Return the top products for each tag, ranked by session count."""
    tables = Tables(spark, data)
    return demand.get_top_products(
        get_session_lookups(tables.events, tables.changes), count
    )


def trending_tags(
    spark: SparkSession, data: DataLocation, *, count: int = 20, smoothing: float = 10
) -> DataFrame:
    """Find each week's top tags by week-over-week growth."""
    tables = Tables(spark, data)
    return demand.trending_tags(
        enriched_lookups(tables.events, tables.changes), count, smoothing
    )


def catalog_demand_coverage(
    spark: SparkSession,
    data: DataLocation,
    *,
    idle_since: datetime = datetime(2025, 3, 24),
) -> DataFrame:
    """Measure catalogue coverage per tag by counting active products and those without lookups."""
    tables = Tables(spark, data)
    catalog = changelog.current_products(tables.changes)
    return demand.compute_catalog_coverage(
        catalog, get_distinct_lookups(tables.events), idle_since
    )


def tag_conversion_funnel(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute each tag's conversion funnel from lookup to cart to purchase within a session."""
    tables = Tables(spark, data)
    return demand.build_conversion_funnel(
        get_session_lookups(tables.events, tables.changes), tables.events
    )


def tag_associations(
    spark: SparkSession, data: DataLocation, *, min_share: float = 0.01
) -> DataFrame:
    """Find pairs of tags that co-occur in sessions, with their confidence and lift."""
    tables = Tables(spark, data)
    return sessions.mine_tag_associations(
        get_session_lookups(tables.events, tables.changes), min_share
    )


def stream_tag_windows(
    spark: SparkSession,
    data: DataLocation,
    *,
    length: timedelta = timedelta(hours=2),
    slide: timedelta = timedelta(hours=1),
    output: str | None = None,
    deliveries: int = 1,
) -> DataFrame:
    """Count lookups per tag over sliding windows of the enriched stream, and return the stored counts."""
    tables = Tables(spark, data)
    table_path = create_output_folder(spark, output, "tag-windows")
    products = tables.topic("product_changes")
    for run, events in replay_ordered(
        tables, "session_events", unix_micros("record_ts"), deliveries
    ):
        activity.count_tag_windows(
            spark,
            run,
            sessions=events,
            products=products,
            table=table_path,
            length=length,
            slide=slide,
        )
    return activity.tag_window_table(spark, table_path).read()


def approx_tag_reach(
    spark: SparkSession, data: DataLocation, *, output: str | None = None
) -> DataFrame:
    """Write a sketch per tag and day, and merge the sketches to estimate weekly and overall distinct sessions."""
    tables = Tables(spark, data)
    daily_sketches = sketches.build_daily_reach_sketches(
        get_session_lookups(tables.events, tables.changes)
    )
    return sketches.estimate_reach_by_period(
        materialize(daily_sketches, "daily-reach", output)
    )


def approx_tag_audience_overlap(
    spark: SparkSession, data: DataLocation, *, tag_count: int = 50
) -> DataFrame:
    """Estimate the customer overlap between the top tags."""
    tables = Tables(spark, data)
    return sketches.estimate_audience_overlap(
        get_customer_lookups(tables.events, tables.changes), tag_count
    )


def approx_hot_products(
    spark: SparkSession, data: DataLocation, *, min_share: float = 0.01
) -> DataFrame:
    """Detect each day's hot product keys, which skew the join, in one pass with bounded memory."""
    return sketches.find_hot_products(
        rekey_by_product(Tables(spark, data).events, columns=()), min_share
    )


def forecast_tag_demand(
    spark: SparkSession, data: DataLocation, *, start: date = date(2025, 3, 24)
) -> DataFrame:
    """Forecast daily lookups per tag for the week beginning on ``start``, using only earlier data."""
    tables = Tables(spark, data)
    return forecast_week(enriched_lookups(tables.events, tables.changes), start)

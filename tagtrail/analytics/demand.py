"""Demand per tag. ``lookups`` are deduplicated and enriched with the product's tags as of the lookup time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    nullif,
    unix_date,
    when,
)

from tagtrail.functions.event_types import CART, PURCHASE, has_type
from tagtrail.functions.tags import explode_tags
from tagtrail.functions.times import timestamp_literal, log_date, utc_date, week_start
from tagtrail.operators.events import rekey_by_product
from tagtrail.operators.ordered import first_per_group, top_per_group
from tagtrail.sources.schemas import EVENT_ORDER
from tagtrail.sources.scratch import materialize

FUNNEL_EVENT_TYPES = (CART, PURCHASE)


def aggregate_daily_demand(lookups: DataFrame) -> DataFrame:
    """Count lookups, distinct sessions and distinct products per day and tag.

    Lookups are pre-aggregated per product version before tags are exploded. Sessions are counted separately,
    because two distinct counts in one aggregation would triple every row. Both branches reuse the shuffle that
    deduplicated the lookups.
    """
    session_id = nullif("session_id", lit("")).alias("session_id")
    lookups = lookups.select(log_date(), session_id, "product_id", "tags")
    by_product = (
        lookups.groupBy("log_date", "product_id", "tags")
        .count()
        .select("log_date", "product_id", "count", explode_tags())
        .groupBy("log_date", "tag")
        .agg(
            F.sum("count").alias("lookups"),
            count_distinct("product_id").alias("products"),
        )
    )
    by_session = lookups.select("log_date", "session_id", explode_tags()).groupBy(
        "log_date", "tag"
    )
    joined = by_product.join(
        by_session.agg(count_distinct("session_id").alias("sessions")),
        ["log_date", "tag"],
    )
    return joined.select("log_date", "tag", "lookups", "sessions", "products")


def get_top_products(lookups: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` products per tag, ranked by session count and then lookup count."""
    product_counts = (
        lookups.select("product_id", "session_id", explode_tags())
        .groupBy("tag", "product_id")
        .agg(
            count_distinct("session_id").alias("sessions"), count("*").alias("lookups")
        )
    )
    top_products = top_per_group(
        product_counts,
        ["tag"],
        [desc("sessions"), desc("lookups"), "product_id"],
        top_n,
    )
    return top_products.select("tag", "position", "product_id", "sessions", "lookups")


def trending_tags(lookups: DataFrame, top_n: int, smoothing: float) -> DataFrame:
    """Return the ``top_n`` fastest-growing tags for each week after the first. ``smoothing`` damps rare tags."""
    weekly = lookups.groupBy(
        week_start(utc_date("record_ts")).alias("week_start"), "tags"
    ).count()
    weekly = materialize(weekly, "weekly-lookups")
    previous_week = (
        Window.partitionBy("tag").orderBy(unix_date("week_start")).rangeBetween(-7, -7)
    )
    growing_tags = (
        weekly.select("week_start", "count", explode_tags())
        .groupBy("week_start", "tag")
        .agg(F.sum("count").alias("lookups"))
        .withColumn(
            "previous_lookups", coalesce(F.sum("lookups").over(previous_week), lit(0))
        )
        .filter(col("lookups") > col("previous_lookups"))
        .filter(col("week_start") > weekly.agg(F.min("week_start")).scalar())
        .withColumn(
            "growth",
            (col("lookups") + smoothing) / (col("previous_lookups") + smoothing),
        )
    )
    top_tags = top_per_group(
        growing_tags, ["week_start"], [desc("growth"), "tag"], top_n
    )
    return top_tags.select(
        "week_start", "position", "tag", "lookups", "previous_lookups", "growth"
    )


def compute_catalog_coverage(
    catalog: DataFrame, lookups: DataFrame, idle_since: datetime
) -> DataFrame:
    """Count products, lookups, never-viewed products and products not viewed since ``idle_since``, per catalog tag."""
    view_stats = lookups.groupBy("product_id").agg(
        count("*").alias("lookups"), F.max("record_ts").alias("last_ts")
    )
    never_viewed = col("last_ts").isNull()
    return (
        catalog.join(view_stats, "product_id", "left")
        .select("lookups", "last_ts", explode_tags())
        .groupBy("tag")
        .agg(
            count("*").alias("products"),
            coalesce(F.sum("lookups"), lit(0)).alias("lookups"),
            count_if(never_viewed).alias("never_viewed"),
            count_if(
                never_viewed | (col("last_ts") < timestamp_literal(idle_since))
            ).alias("idle"),
        )
    )


def build_conversion_funnel(lookups: DataFrame, events: DataFrame) -> DataFrame:
    """Build the lookup-to-cart-to-purchase funnel per tag, starting from each session's first lookup of a product."""
    keys = ["session_id", "product_id"]
    first_views = first_per_group(lookups, keys, EVENT_ORDER).select(
        *keys, "tags", col("record_ts").alias("since")
    )
    actions = rekey_by_product(
        events.withColumn("is_cart", has_type(CART)),
        ["session_id", "is_cart"],
        FUNNEL_EVENT_TYPES,
    )
    first_views = materialize(first_views, "interests")
    # Aggregate actions after an inner join, because an outer join cannot split a skewed key on its non-preserved side.
    outcomes = (
        actions.join(first_views, keys)
        .filter(col("record_ts") >= col("since"))
        .groupBy(*keys)
        .agg(
            F.min(when(col("is_cart"), col("record_ts"))).alias("cart_ts"),
            F.max(when(~col("is_cart"), col("record_ts"))).alias("purchase_ts"),
        )
    )
    return (
        first_views.join(outcomes, keys, "left")
        .select("cart_ts", "purchase_ts", explode_tags())
        .groupBy("tag")
        .agg(
            count("*").alias("interests"),
            count("cart_ts").alias("carted"),
            count_if(col("purchase_ts") >= col("cart_ts")).alias("purchased"),
        )
        .withColumn("conversion", col("purchased") / col("interests"))
    )


def get_top_tags(lookups: DataFrame, top_n: int) -> list[str]:
    """Return the ``top_n`` tags by lookup count, breaking ties in code point order."""
    tag_counts = lookups.select(explode_tags()).groupBy("tag").count()
    return [row.tag for row in tag_counts.orderBy(desc("count"), "tag").take(top_n)]

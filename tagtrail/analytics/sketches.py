"""Estimates from mergeable sketches, whose size does not grow with the data."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from tagtrail.analytics.demand import get_top_tags
from tagtrail.functions.literals import typed_literal
from tagtrail.functions.tags import explode_tags
from tagtrail.functions.times import (
    parse_client_time,
    log_date,
    millis_between,
    week_start,
)
from tagtrail.sources.schemas import POSITION_COLUMNS
from tagtrail.sources.scratch import materialize

# Distinct counts from sketches with 2 ** 14 entries have a standard error of about 0.8 percent.
HLL_LG_CONFIG_K = 14
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}

# Error bound for heavy-hitter counts, as a fraction of the heavy-hitter threshold.
HEAVY_HITTER_TOLERANCE = 0.1
# A frequent-items sketch tracking k keys has an error below this factor times the row count divided by k.
FREQUENT_ITEMS_ERROR = 4


def build_daily_reach_sketches(lookups: DataFrame) -> DataFrame:
    """Compute the exact lookup count and a HyperLogLog sketch of session ids per tag and day."""
    return (
        lookups.select(log_date(), "session_id", explode_tags())
        .groupBy("tag", "log_date")
        .agg(
            count("*").alias("lookups"),
            hll_sketch_agg("session_id", HLL_LG_CONFIG_K).alias("sessions"),
        )
    )


def estimate_reach_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up ``build_daily_reach_sketches`` output by week (labelled by its Monday) and overall (period ``all``)."""
    periods = array(week_start("log_date").cast("string"), lit("all"))
    return (
        daily_sketches.withColumn("period", explode(periods))
        .groupBy("tag", "period")
        .agg(
            F.sum("lookups").alias("lookups"),
            hll_sketch_estimate(hll_union_agg("sessions")).alias("sessions_estimate"),
        )
    )


def estimate_audience_overlap(lookups: DataFrame, top_n: int) -> DataFrame:
    """Estimate the union size and Jaccard similarity of the customer sets for each pair of the ``top_n`` tags."""
    lookups = materialize(lookups.select("customer_id", "tags"), "customer-lookups")
    top_tags = get_top_tags(lookups, top_n)
    audiences = (
        lookups.select("customer_id", explode_tags())
        .filter(col("tag").isin(top_tags))
        .groupBy("tag")
        .agg(theta_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("audience"))
    )
    audiences = materialize(audiences, "audiences")
    union_size = theta_sketch_estimate(
        theta_union("audience", "other_audience", HLL_LG_CONFIG_K + 1)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("audience", "other_audience")
    )
    return (
        audiences.withColumn(
            "other_tag", explode(typed_literal(top_tags, "array<string>"))
        )
        .filter(col("tag") < col("other_tag"))
        .join(audiences.toDF("other_tag", "other_audience"), "other_tag")
        .withColumn("union_estimate", union_size)
        .withColumn(
            "overlap_estimate",
            least(intersection_size / col("union_estimate"), lit(1.0)),
        )
        .select("tag", "other_tag", "union_estimate", "overlap_estimate")
    )


def find_hot_products(lookups: DataFrame, min_share: float) -> DataFrame:
    """Find all products with at least ``min_share`` of a day's lookup rows, and none below 80% of that threshold."""
    cutoff = min_share * (1 - HEAVY_HITTER_TOLERANCE)
    max_reported = ceil(1 / (min_share * (1 - 2 * HEAVY_HITTER_TOLERANCE)))
    max_tracked = ceil(FREQUENT_ITEMS_ERROR / (min_share * HEAVY_HITTER_TOLERANCE))
    heavy_hitters = call_function(
        "approx_top_k", col("product_id"), lit(max_reported), lit(max_tracked)
    )
    return (
        lookups.groupBy(log_date())
        .agg(count("*").alias("day_rows"), heavy_hitters.alias("heaviest"))
        .select(
            "log_date",
            "day_rows",
            inline("heaviest").alias("product_id", "rows_estimate"),
        )
        .filter(col("rows_estimate") >= cutoff * col("day_rows"))
        .select("log_date", "product_id", "day_rows", "rows_estimate")
    )


def summarize_event_delays(events: DataFrame) -> DataFrame:
    """Compute the daily min, max and approximate quantiles of event delay (log time minus client time)."""
    delay = millis_between(parse_client_time(col("event_time")), "record_ts")
    quantiles = percentile_approx("delay", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        events.filter(~col("is_tombstone"))
        .select(*POSITION_COLUMNS, log_date(), delay.alias("delay"))
        .distinct()
        .groupBy("log_date")
        .agg(
            count("delay").alias("records"),
            F.min("delay").alias("min_ms"),
            F.max("delay").alias("max_ms"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
        .filter(col("records") > 0)
    )

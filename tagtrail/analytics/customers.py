"""Customer analytics: tag affinity, identity stitching and bot detection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from tagtrail.functions.tags import explode_tags
from tagtrail.functions.times import to_micros, shift_timestamp
from tagtrail.operators import ordered
from tagtrail.operators.events import with_metadata_fields
from tagtrail.operators.graphs import connected_components
from tagtrail.sources.schemas import POSITION_COLUMNS
from tagtrail.sources.scratch import materialize, materialize_if_large


def compute_tag_affinity(
    lookups: DataFrame, now: Column, half_life: timedelta
) -> DataFrame:
    """Compute lookup counts and an ``affinity`` per customer and tag, decayed exponentially by ``half_life``."""
    age = unix_micros(now) - unix_micros("record_ts")
    return (
        lookups.withColumn("weight", F.pow(0.5, age / to_micros(half_life)))
        .select("customer_id", "record_ts", "weight", explode_tags())
        .groupBy("customer_id", "tag")
        .agg(
            count("*").alias("lookups"),
            F.sum("weight").alias("affinity"),
            F.max("record_ts").alias("last_ts"),
        )
    )


def flag_automated(lookups: DataFrame, threshold: int, window: timedelta) -> DataFrame:
    """Compute each customer's peak lookup count in a trailing ``window`` and flag those reaching ``threshold``.

    The rate is a running sum of +1 when a lookup enters the window and -1 when it expires, so the cost does not
    grow with the rate. At equal timestamps, decrements are applied first.
    """
    lookups = materialize(lookups, "customer-lookups")
    increment = struct(col("record_ts").alias("at"), lit(1).alias("step"))
    decrement = struct(
        shift_timestamp("record_ts", window).alias("at"), lit(-1).alias("step")
    )
    deltas = lookups.select(
        "customer_id", *POSITION_COLUMNS, inline(array(increment, decrement))
    )
    rates = ordered.scan(
        deltas,
        ["customer_id"],
        ["at", "step", *POSITION_COLUMNS],
        rate=ordered.RunningSum("step"),
    )
    peaks = ordered.first_per_group(
        rates.filter(col("step") > 0), ["customer_id"], [desc("rate"), "at"]
    )
    totals = lookups.groupBy("customer_id").agg(
        count("*").alias("lookups"), count_distinct("product_id").alias("products")
    )
    return totals.join(peaks, "customer_id").select(
        *totals.columns,
        col("rate").alias("peak_rate"),
        col("at").alias("peak_ts"),
        (col("rate") >= threshold).alias("is_automated"),
    )


def stitch_identities(events: DataFrame) -> DataFrame:
    """Group customer ids that share sessions, directly or transitively.

    Only explicit session ids in the metadata create links; a bare token or a JSON null would link unrelated
    customers.
    """
    parsed = with_metadata_fields(
        events.filter(~col("is_tombstone") & (col("customer_id") != "")), ["session_id"]
    )
    is_valid = col("session_id_form").isin("json", "pair") & ~col("session_id").isin(
        "", "null"
    )
    id_pairs = parsed.select(
        col("customer_id").alias("node"),
        when(is_valid, col("session_id")).alias("session"),
    )
    id_pairs = materialize(id_pairs.distinct(), "sightings")
    # Linking each id to the minimum id in its session gives the same components as linking all pairs.
    min_ids = (
        id_pairs.filter(col("session").isNotNull())
        .groupBy("session")
        .agg(F.min("node").alias("target"), count("*").alias("ids"))
        .filter(col("ids") > 1)
    )
    edges = id_pairs.withColumnRenamed("node", "source").join(
        materialize_if_large(min_ids, "anchors"), "session"
    )
    return connected_components(id_pairs.select("node").distinct(), edges).select(
        col("node").alias("customer_id"),
        col("component").alias("identity_id"),
        col("size").alias("identity_size"),
    )

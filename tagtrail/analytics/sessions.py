"""Session tag profiles and associations. ``lookups`` are deduplicated, enriched lookups that belong to a session."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tagtrail.functions.tags import explode_tags, tag_list
from tagtrail.operators.cooccurrence import count_pairs
from tagtrail.operators.graphs import with_reverse_edges
from tagtrail.operators.ordered import top_per_group
from tagtrail.operators.sizing import estimate_task_count
from tagtrail.sources.schemas import EVENT_ORDER
from tagtrail.sources.scratch import materialize

# Maximum combined lookup and tag count of a short session, which is aggregated in a single task.
MAX_SHORT_SESSION_ROWS = 50_000


def build_tag_profiles(lookups: DataFrame, top_n: int) -> DataFrame:
    """Return each session's time span, first and last product, and ``top_n`` tags by lookup count.

    Tags rarely repeat in a short session, so shuffling partial counts would cost more than shuffling its lookups.
    Short sessions are therefore repartitioned first and aggregated locally. Long sessions are aggregated and
    ranked across many tasks.
    """
    short_sessions, long_sessions = _split_by_session_length(
        materialize(lookups, "session-lookups")
    )
    distinct_tags = count_if(col("count") > 0).alias("distinct_tags")
    ranked_tags = sort_array(collect_list(struct(-col("count"), "tag")))["tag"]
    top_tags = F.slice(ranked_tags, 1, max(top_n, 0)).alias("top_tags")

    short_tags = (
        _count_session_tags(short_sessions)
        .groupBy("session_id")
        .agg(distinct_tags, top_tags)
    )
    long_tag_counts = _count_session_tags(long_sessions)
    long_distinct_counts = long_tag_counts.groupBy("session_id").agg(distinct_tags)
    long_top_tags = top_per_group(
        long_tag_counts, ["session_id"], [desc("count"), "tag"], top_n
    )
    long_tags = long_distinct_counts.join(
        long_top_tags.groupBy("session_id").agg(top_tags), "session_id", "left"
    )
    return (
        _spans(short_sessions)
        .join(short_tags, "session_id", "left")
        .unionByName(_spans(long_sessions).join(long_tags, "session_id", "left"))
        .withColumns(
            {
                "distinct_tags": coalesce("distinct_tags", lit(0)),
                "top_tags": tag_list("top_tags"),
            }
        )
    )


def _split_by_session_length(lookups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lookups into short sessions (repartitioned by session) and long sessions (not repartitioned)."""
    sizes = lookups.groupBy("session_id").agg(F.sum(1 + size(tag_list())).alias("rows"))
    # One row per long session, plus one row with a null id that totals all short sessions.
    long_id = when(col("rows") > MAX_SHORT_SESSION_ROWS, col("session_id")).alias(
        "session_id"
    )
    sizes = materialize(
        sizes.groupBy(long_id).agg(F.sum("rows").alias("rows")), "session-sizes"
    )
    # A task stores each tag twice, in the hash tables of the partial and final aggregations.
    num_partitions = estimate_task_count(
        sizes.filter(col("session_id").isNull()), 2 * col("rows")
    )
    short_sessions, long_sessions = (
        lookups.join(sizes, "session_id", how) for how in ("anti", "semi")
    )
    return short_sessions.repartition(num_partitions, "session_id"), materialize(
        long_sessions, "long-sessions"
    )


def _spans(lookups: DataFrame) -> DataFrame:
    event = struct(*EVENT_ORDER, "product_id")
    return lookups.groupBy("session_id").agg(
        F.min(event)["record_ts"].alias("first_ts"),
        F.max(event)["record_ts"].alias("last_ts"),
        count("*").alias("lookups"),
        count_distinct("product_id").alias("products"),
        F.min(event)["product_id"].alias("first_product"),
        F.max(event)["product_id"].alias("last_product"),
    )


def _count_session_tags(lookups: DataFrame) -> DataFrame:
    return (
        lookups.select("session_id", explode_tags())
        .groupBy("session_id", "tag")
        .count()
    )


def mine_tag_associations(lookups: DataFrame, min_support: float) -> DataFrame:
    """Return ordered tag pairs that co-occur in at least ``min_support`` of all sessions, with confidence and lift.

    Both tags of a frequent pair must be frequent themselves, so infrequent tags are pruned before counting pairs.
    """
    lookups = materialize(lookups.select("session_id", "tags"), "session-lookups")
    total_sessions = lookups.select("session_id").distinct().count()
    is_frequent = col("sessions") >= ceil(Fraction(str(min_support)) * total_sessions)
    exploded = lookups.select("session_id", explode_tags())
    frequent_tags = (
        exploded.groupBy("tag")
        .agg(count_distinct("session_id").alias("sessions"))
        .filter(is_frequent)
    )
    frequent_tags = materialize(frequent_tags, "frequent-tags")
    baskets = (
        exploded.join(frequent_tags, "tag", "semi")
        .groupBy("session_id")
        .agg(collect_set("tag").alias("items"))
    )
    pairs = (
        count_pairs(baskets)
        .withColumnRenamed("baskets", "sessions")
        .filter(is_frequent)
    )
    return (
        with_reverse_edges(pairs)
        .withColumnsRenamed({"source": "tag", "target": "other_tag"})
        .join(frequent_tags.toDF("tag", "tag_sessions"), "tag")
        .join(frequent_tags.toDF("other_tag", "other_sessions"), "other_tag")
        .withColumn("confidence", col("sessions") / col("tag_sessions"))
        .withColumn("lift", col("confidence") * total_sessions / col("other_sessions"))
        .select("tag", "other_tag", "sessions", "confidence", "lift")
    )

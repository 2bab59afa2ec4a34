"""Product transitions and co-views. ``lookups`` are deduplicated, enriched lookups that belong to a session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
)

from tagtrail.operators import ordered
from tagtrail.operators.graphs import with_reverse_edges
from tagtrail.sources.schemas import EVENT_ORDER
from tagtrail.sources.scratch import materialize, materialize_if_large


def count_transitions(lookups: DataFrame) -> DataFrame:
    """Count direct transitions within a session from product ``source`` to a different product ``target``."""
    views = materialize(
        lookups.select("session_id", *EVENT_ORDER, col("product_id").alias("target")),
        "steps",
    )
    return (
        ordered.scan(views, ["session_id"], EVENT_ORDER, source=ordered.lag("target"))
        .filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(count("*").alias("moves"))
    )


def compute_transition_probabilities(lookups: DataFrame) -> DataFrame:
    """Return each transition's count (``moves``) and its ``probability`` given the source product."""
    edges = materialize(count_transitions(lookups), "moves")
    source_totals = materialize_if_large(
        edges.groupBy("source").agg(F.sum("moves").alias("leaving")), "moves-out"
    )
    probability = (col("moves") / col("leaving")).alias("probability")
    return edges.join(source_totals, "source").select(
        "source", "target", "moves", probability
    )


def count_coviews(
    lookups: DataFrame, max_lag: int, viewer_col: str = "session_id"
) -> DataFrame:
    """Count the distinct ``viewers`` who viewed ``source`` and ``target`` at most ``max_lag`` lookups apart.

    Each pair appears in both directions. A lookup is paired with only the preceding ``max_lag`` lookups,
    regardless of session length.
    """
    views = materialize(lookups.select(viewer_col, *EVENT_ORDER, "product_id"), "steps")
    pairs = (
        ordered.with_preceding_values(
            views, [viewer_col], EVENT_ORDER, "product_id", max_lag, "recent"
        )
        .select(viewer_col, "product_id", explode("recent").alias("earlier"))
        .filter(col("product_id") != col("earlier"))
        .groupBy(
            least("product_id", "earlier").alias("source"),
            greatest("product_id", "earlier").alias("target"),
        )
        .agg(count_distinct(viewer_col).alias("viewers"))
    )
    return with_reverse_edges(pairs)


def get_top_coviewed_products(
    lookups: DataFrame, max_lag: int, top_n: int
) -> DataFrame:
    """Return the ``top_n`` co-viewed products for each product, ranked by session count."""
    return ordered.top_per_group(
        count_coviews(lookups, max_lag), ["source"], [desc("viewers"), "target"], top_n
    ).select(
        col("source").alias("product_id"),
        "position",
        col("target").alias("other_product_id"),
        col("viewers").alias("sessions"),
    )

"""PageRank and connected components over edge tables with the columns ``source`` and ``target``."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    count_if,
    every,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tagtrail.sources import scratch
from tagtrail.sources.scratch import materialize, materialize_if_large

EDGES_PER_SALT = 50_000
ITERATIONS_PER_CHECKPOINT = 5


def with_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse in a single pass over the input."""
    forward = struct("source", "target")
    reverse = struct(F.col("target").alias("source"), F.col("source").alias("target"))
    extra_cols = [
        column for column in edges.columns if column not in ("source", "target")
    ]
    return edges.select(inline(array(forward, reverse)), *extra_cols)


def hint_shuffle_join(nodes: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to a table with one row per node.

    A broadcast join would collect the table to the driver again on every iteration.
    """
    return nodes.hint("shuffle_hash")


def page_rank(edges: DataFrame, damping: float, iterations: int) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` after a fixed number of iterations from a uniform distribution.

    Edge ``probability`` must sum to 1 per source. Dangling nodes (no outgoing edges) spread their score over all nodes.
    """
    path = scratch.new_path(edges.sparkSession, "page-rank")
    with scratch.scope():
        salted_edges = _salt_edges(_with_dangling_pool(materialize(edges, "edges")))
        is_from_pool = F.col("source").isNull()
        contrib = F.col("probability") * (
            damping * F.col("score") + when(is_from_pool, 1 - damping).otherwise(0)
        )
        scores = salted_edges.filter(is_from_pool).select(
            F.col("target").alias("node"),
            F.col("probability").alias("score"),
            "target_salts",
        )
        for iteration in range(1, iterations + 1):
            salted_scores = scores.select(
                "node", "score", explode(sequence(lit(1), "target_salts")).alias("copy")
            )
            join_condition = F.col("source").eqNullSafe(F.col("node")) & (
                F.col("salt") == F.col("copy")
            )
            scores = (
                salted_edges.join(salted_scores.hint("shuffle_hash"), join_condition)
                .groupBy(F.col("target").alias("node"))
                .agg(
                    F.sum(contrib).alias("score"),
                    F.max("target_salts").alias("target_salts"),
                )
            )
            if iteration % ITERATIONS_PER_CHECKPOINT == 0 and iteration < iterations:
                scores = materialize(scores, "scores")
        return materialize(
            scores.filter(F.col("node").isNotNull()).select("node", "score"),
            "scores",
            path,
        )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (identified by its smallest node) and the component's ``size``.

    Uses randomized contraction: each node merges into the first member of its neighbourhood in a random order,
    until no edges remain (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020). The graph
    shrinks by a constant factor per iteration, so even a long chain needs only O(log n) iterations.
    """
    path = scratch.new_path(nodes.sparkSession, "components")
    with scratch.scope():
        merges = []
        edges = _to_simple_graph(edges)
        for seed in count():
            if edges.isEmpty():
                break
            merges.append(_find_merge_targets(edges, seed))
            edges = _to_simple_graph(relabel_edges(edges, merges[-1]))

        labels = None
        for merge in [
            *reversed(merges),
            nodes.select("node", F.col("node").alias("label")),
        ]:
            labels = merge if labels is None else compose_labels(merge, labels)
        labels = materialize(labels, "labels")
        components = labels.groupBy("label").agg(
            F.min("node").alias("component"), F.count("*").alias("size")
        )
        members = labels.join(
            hint_shuffle_join(materialize(components, "sizes")), "label"
        ).drop("label")
        return materialize(members, "members", path)


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their ``label``."""
    for endpoint in ("source", "target"):
        edges = edges.join(
            hint_shuffle_join(labels.select(F.col("node").alias(endpoint), "label")),
            endpoint,
        )
        edges = edges.withColumn(endpoint, F.col("label")).drop("label")
    return edges


def compose_labels(labels: DataFrame, parent_labels: DataFrame) -> DataFrame:
    """Remap each ``label`` by looking it up as a node in ``parent_labels``. Unmatched labels are unchanged."""
    label_mapping = parent_labels.select(
        F.col("node").alias("label"), F.col("label").alias("onward")
    )
    return labels.join(hint_shuffle_join(label_mapping), "label", "left").select(
        "node", coalesce("onward", "label").alias("label")
    )


def _with_dangling_pool(edges: DataFrame) -> DataFrame:
    """Add a virtual pool node with a null id, whose score always equals the total score of the dangling nodes.

    The pool receives the same contributions as the dangling nodes and has an edge to every node. Each iteration
    then takes one join and one aggregation, with no need to collect the dangling total in between.
    """
    endpoints = with_reverse_edges(edges.withColumn("origin", F.col("source")))
    is_dangling = every(F.col("target") != F.col("origin")).alias("is_dead_end")
    nodes = materialize(endpoints.groupBy("target").agg(is_dangling), "nodes")
    num_nodes, num_dangling = nodes.agg(
        greatest(F.count("*"), lit(1)), count_if("is_dead_end")
    ).first()
    pool_id = lit(None).cast(edges.schema["source"].dataType)
    edges_to_dangling = edges.join(nodes.filter("is_dead_end"), "target", "semi")
    return (
        edges.select("source", "target", "probability")
        .union(edges_to_dangling.groupBy("source").agg(pool_id, F.sum("probability")))
        .union(nodes.select(pool_id, "target", lit(1 / num_nodes)))
        .union(
            edges.sparkSession.range(1, numPartitions=1).select(
                pool_id, pool_id, lit(num_dangling / num_nodes)
            )
        )
    )


def _salt_edges(edges: DataFrame) -> DataFrame:
    """Add a 1-based salt to split skewed sources. Edges from the pool node provide each target's salt count."""
    salt_counts = edges.groupBy(F.col("source").alias("node")).agg(
        ceil(F.count("*") / EDGES_PER_SALT).alias("salts")
    )
    salt_counts = materialize_if_large(salt_counts.filter(F.col("salts") > 1), "salts")
    for end in ("source", "target"):
        edges = edges.join(salt_counts, F.col(end).eqNullSafe(F.col("node")), "left")
        edges = edges.withColumn(f"{end}_salts", coalesce("salts", lit(1))).drop(
            "node", "salts"
        )
    return materialize(
        edges.withColumn("salt", pmod(xxhash64("target"), "source_salts") + 1), "links"
    )


def _to_simple_graph(edges: DataFrame) -> DataFrame:
    endpoints = [
        least("source", "target").alias("source"),
        greatest("source", "target").alias("target"),
    ]
    return materialize(
        edges.filter(F.col("source") != F.col("target")).select(*endpoints).distinct(),
        "edges",
    )


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    ranked = [
        struct(xxhash64(lit(seed), col).alias("rank"), F.col(col).alias("label"))
        for col in edges.columns
    ]
    merge_target = F.min(least(*ranked))["label"].alias("label")
    return materialize(
        with_reverse_edges(edges)
        .groupBy(F.col("source").alias("node"))
        .agg(merge_target),
        "merges",
    )

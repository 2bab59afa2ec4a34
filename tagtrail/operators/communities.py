"""Community detection using the Louvain method (Blondel et al., 2008), implemented with DataFrame joins.

Each node moves to the neighbouring community with the highest modularity gain. Communities are then contracted
into the nodes of a smaller graph, and this repeats while modularity improves. Only half of the nodes are updated
at a time, since neighbours updated together tend to swap communities rather than merge. Only a few aggregates
are collected to the driver per sweep.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, lit, max_by, pmod, struct, when, xxhash64

from tagtrail.operators.graphs import (
    with_reverse_edges,
    connected_components,
    compose_labels,
    relabel_edges,
    hint_shuffle_join,
)
from tagtrail.session import configured
from tagtrail.sources import scratch
from tagtrail.sources.scratch import materialize


class CommunityPartition(NamedTuple):
    modularity: float
    communities: int


def find_communities(
    edges: DataFrame, sweep_gain: float = 0.01, level_gain: float = 0.01
) -> DataFrame:
    """Detect communities in an undirected graph with a ``weight`` on each edge.

    The result has the same format as ``connected_components``.

    A level ends after the first sweep that improves modularity by at most ``sweep_gain``. The algorithm stops after
    a level that neither improves modularity by ``level_gain`` nor halves the number of communities.

    The algorithm runs on hashed node ids. The resulting communities are split into connected components, which
    never lowers modularity and also resolves any hash collisions.
    """
    edges = materialize(edges, "edges")
    hashed_edges = edges.withColumns(
        {endpoint: xxhash64(endpoint) for endpoint in ("source", "target")}
    )
    nodes = with_reverse_edges(edges).select(col("source").alias("node")).distinct()
    hash_labels = _louvain(hashed_edges, sweep_gain, level_gain).withColumnRenamed(
        "node", "hash"
    )
    labels = materialize(
        nodes.join(
            hint_shuffle_join(hash_labels), xxhash64("node") == col("hash")
        ).drop("hash"),
        "labels",
    )
    labelled_edges = relabel_edges(
        edges.withColumn("ends", struct("source", "target")), labels
    )
    return connected_components(
        labels, labelled_edges.filter(col("source") == col("target")).select("ends.*")
    )


def _louvain(edges: DataFrame, sweep_gain: float, level_gain: float) -> DataFrame:
    path = scratch.new_path(edges.sparkSession, "communities")
    with scratch.scope(), configured(edges.sparkSession):
        graph, nodes = _merge_parallel_edges(with_reverse_edges(edges))
        total, intra_weight = nodes.agg(F.sum("degree"), F.sum("inner")).first()
        total = total or 1
        labels, best = nodes.select("node", "label"), _evaluate_partition(
            nodes, intra_weight or 0, total
        )
        sweeps = count()
        while True:
            baseline, best_assignments = best, None
            for sweep in sweeps:
                nodes = _move_half(
                    graph,
                    _move_half(graph, nodes, total, 2 * sweep),
                    total,
                    2 * sweep + 1,
                )
                candidate = _evaluate_partition(
                    nodes, _sum_intra_community_weight(graph, nodes), total
                )
                gain = candidate.modularity - best.modularity
                if gain > 0:
                    best, best_assignments = candidate, nodes
                if gain <= sweep_gain:
                    break
            if best_assignments is None:
                break
            labels = compose_labels(labels, best_assignments)
            if (
                best.modularity < baseline.modularity + level_gain
                and best.communities > baseline.communities / 2
            ):
                break
            graph, nodes = _merge_parallel_edges(relabel_edges(graph, best_assignments))
        return materialize(labels, "labels", path)


def _merge_parallel_edges(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sum the weights of parallel edges, and return the graph and its nodes, each in a singleton community."""
    graph = materialize(
        edges.groupBy("source", "target").agg(F.sum("weight").alias("weight")), "graph"
    )
    self_loop_weight = when(col("source") == col("target"), col("weight")).otherwise(0)
    nodes = graph.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("degree"), F.sum(self_loop_weight).alias("inner")
    )
    return graph, materialize(nodes.withColumn("label", col("node")), "nodes")


def _sum_intra_community_weight(graph: DataFrame, nodes: DataFrame) -> float:
    """Sum edge weights within communities. Only one direction is read, and doubled unless it is a self-loop."""
    weight = when(col("source") == col("target"), 1).otherwise(2) * col("weight")
    labelled_edges = relabel_edges(
        graph.filter(col("source") <= col("target")).withColumn("weight", weight), nodes
    )
    return (
        labelled_edges.agg(
            F.sum(when(col("source") == col("target"), col("weight")))
        ).first()[0]
        or 0
    )


def _evaluate_partition(
    nodes: DataFrame, intra_weight: float, total: float
) -> CommunityPartition:
    """Compute the modularity and community count of the partition by ``label``, given its intra-community weight."""
    volumes = nodes.groupBy("label").agg(F.sum("degree").alias("volume"))
    sum_of_squares, num_communities = volumes.agg(
        F.sum(col("volume") ** 2), F.count("*")
    ).first()
    return CommunityPartition(
        (intra_weight * total - (sum_of_squares or 0)) / total**2, num_communities
    )


def _move_half(
    graph: DataFrame, nodes: DataFrame, total: float, sweep: int
) -> DataFrame:
    """Move a pseudorandom half of the nodes to their best community. The next sweep updates the other half.

    Their edges are shuffled twice: by neighbour, to join its community's attributes, and then back by node.
    """

    def is_active(node_col: str) -> Column:
        return pmod(xxhash64(node_col, lit(sweep // 2)), 2) == sweep % 2

    community_cols = ["label", "volume", "may_empty"]
    volumes = nodes.groupBy("label").agg(
        F.sum("degree").alias("volume"), every(is_active("node")).alias("may_empty")
    )
    members = nodes.join(hint_shuffle_join(materialize(volumes, "volumes")), "label")
    # Add zero-weight self-loops so that each node's current community is always a candidate.
    neighbour_edges = (
        graph.select(col("source").alias("node"), "target", "weight")
        .filter(is_active("node") & (col("node") != col("target")))
        .union(nodes.select("node", "node", lit(0)))
        .join(
            hint_shuffle_join(
                members.select(col("node").alias("target"), *community_cols)
            ),
            "target",
        )
    )
    # To prevent swaps, a community whose members may all leave only accepts nodes from higher-labelled communities.
    candidates = (
        neighbour_edges.join(
            hint_shuffle_join(
                nodes.select("node", "degree", col("label").alias("current"))
            ),
            "node",
        )
        .filter(~col("may_empty") | (col("label") <= col("current")))
        .groupBy("node", "degree", "current", *community_cols)
        .agg(F.sum("weight").alias("weight"))
    )
    is_current = col("label") == col("current")
    volume_without_node = col("volume") - when(is_current, col("degree")).otherwise(0)
    gain = col("weight") - col("degree") / total * volume_without_node
    best_label = max_by("label", struct(gain, is_current, "label")).alias("label")
    return materialize(candidates.groupBy("node", "degree").agg(best_label), "nodes")

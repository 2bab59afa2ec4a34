"""Tests for graph algorithms against pure-Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, groupby, pairwise

import pytest

from tagtrail.operators import communities, graphs
from tagtrail.operators.communities import find_communities
from tagtrail.plans.browsing.queries import product_browse_rank, product_communities
from tagtrail.plans.customers.queries import stitch_customer_identities
from tests.support.costs import measured
from tests.support.logs import collect_sorted_rows


def reference_page_rank(edges, damping, iterations):
    nodes = {node for source, target, _ in edges for node in (source, target)}
    dangling_nodes = nodes - {source for source, _, _ in edges}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        base_score = (
            1 - damping + damping * sum(scores[node] for node in dangling_nodes)
        ) / len(nodes)
        next_scores = dict.fromkeys(nodes, base_score)
        for source, target, probability in edges:
            next_scores[target] += damping * probability * scores[source]
        scores = next_scores
    return scores


def reference_connected_components(nodes, edges):
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    assignments = {}
    for start in sorted(nodes):
        if start not in assignments:
            members, frontier = {start}, {start}
            while (
                frontier := set().union(*[neighbours[node] for node in frontier])
                - members
            ):
                members |= frontier
            assignments.update({node: (node, start, len(members)) for node in members})
    return sorted(assignments.values())


def modularity(edges, community_by_node):
    total_weight = sum(weight for _, _, weight in edges)
    volumes = Counter()
    for source, target, weight in edges:
        volumes.update({community_by_node[source]: weight})
        volumes.update({community_by_node[target]: weight})
    internal_weight = sum(
        weight
        for source, target, weight in edges
        if community_by_node[source] == community_by_node[target]
    )
    return internal_weight / total_weight - sum(
        (volume / 2 / total_weight) ** 2 for volume in volumes.values()
    )


def test_browse_rank_matches_page_rank_of_transitions(spark, small_shop):
    edges = small_shop.stated(
        "product_transitions",
        "SELECT from_product, to_product, probability FROM result",
    )
    scores = dict(collect_sorted_rows(product_browse_rank(spark, small_shop.path)))
    assert scores == pytest.approx(reference_page_rank(edges, 0.85, 20), rel=1e-9)


def test_page_rank_with_dangling_nodes_unreachable_nodes_and_salted_hub(
    spark, monkeypatch
):
    monkeypatch.setattr(graphs, "EDGES_PER_SALT", 2)
    edges = [("hub", f"n{i}", 1 / 8) for i in range(8)]
    edges += [("n0", "hub", 0.75), ("n0", "", 0.25), ("in", "n0", 1.0)]
    edges_df = spark.createDataFrame(
        edges, "source string, target string, probability double"
    )
    assert dict(
        collect_sorted_rows(graphs.page_rank(edges_df, 0.7, 6))
    ) == pytest.approx(reference_page_rank(edges, 0.7, 6), rel=1e-9)


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    nodes = [f"n{i:03d}" for i in range(260)]
    random.Random(5).shuffle(nodes)
    edges = [
        *pairwise(nodes[:150]),
        *[(nodes[150], leaf) for leaf in nodes[151:250]],
        (nodes[255], nodes[255]),
    ]
    result_df = graphs.connected_components(
        spark.createDataFrame([(node,) for node in nodes], "node string"),
        spark.createDataFrame(edges + edges[:5], "source string, target string"),
    )
    assert collect_sorted_rows(result_df) == reference_connected_components(
        nodes, edges
    )


def test_stitched_identities_match_connected_components_of_shared_sessions(spark, shop):
    query = "SELECT DISTINCT coalesce(session_json, session_pair, ''), customer_id FROM result WHERE customer_id <> ''"
    session_customers = shop.stated("parsed_events", query)
    edges = [
        (left[1], right[1])
        for session, rows in groupby(session_customers, key=lambda row: row[0])
        if session not in ("", "null")
        for left, right in combinations(rows, 2)
    ]
    expected = reference_connected_components(
        {customer for _, customer in session_customers}, edges
    )
    assert collect_sorted_rows(stitch_customer_identities(spark, shop.path)) == expected


def test_communities_are_connected_and_meet_department_modularity_baseline(spark, shop):
    edges = shop.stated(
        "product_transitions", "SELECT from_product, to_product, moves FROM result"
    )
    departments = defaultdict(
        lambda: None,
        shop.stated("current_products", "SELECT product_id, tags[1] FROM result"),
    )
    rows = collect_sorted_rows(product_communities(spark, shop.path))
    community_by_node = {product: community for product, community, _ in rows}

    internal_edges = [
        (source, target)
        for source, target, _ in edges
        if community_by_node[source] == community_by_node[target]
    ]
    assert rows == reference_connected_components(
        {node for edge in edges for node in edge[:2]}, internal_edges
    )
    assert modularity(edges, community_by_node) >= modularity(edges, departments)


def test_cliques_joined_by_bridges_form_separate_communities(spark):
    cliques = [[f"{letter}{i}" for i in range(5)] for letter in "abc"]
    edges = [(*pair, 3) for clique in cliques for pair in combinations(clique, 2)] + [
        ("a4", "b1", 1),
        ("c2", "b3", 1),
    ]
    result_df = find_communities(
        spark.createDataFrame(edges, "source string, target string, weight bigint")
    )
    assert collect_sorted_rows(result_df) == [
        (node, clique[0], 5) for clique in cliques for node in clique
    ]


def test_simultaneous_moves_merge_node_pairs_instead_of_swapping_communities(spark):
    edges = [(f"a{i}", f"b{i}", 1) for i in range(100)]
    result_df = find_communities(
        spark.createDataFrame(edges, "source string, target string, weight bigint")
    )
    assert collect_sorted_rows(result_df) == sorted(
        (node, source, 2) for source, target, _ in edges for node in (source, target)
    )


def test_community_detection_does_not_broadcast_node_tables(spark):
    triangles = [[f"{letter}{i}" for i in range(3)] for letter in "ab"]
    edges = [(*pair, 1) for triangle in triangles for pair in combinations(triangle, 2)]
    with measured(spark) as metrics:
        result_df = find_communities(
            spark.createDataFrame(edges, "source string, target string, weight bigint")
        )
    assert collect_sorted_rows(result_df) == [
        (node, triangle[0], 3) for triangle in triangles for node in triangle
    ]
    assert metrics["shuffled_rows"] and not metrics["plans_with_broadcast"]


def test_sweeps_continue_while_gain_exceeds_threshold(spark, monkeypatch):
    def count_half_sweeps(sweep_gain):
        calls.clear()
        find_communities(edges_df, sweep_gain=sweep_gain, level_gain=1)
        return len(calls)

    calls = []
    original_move_half = communities._move_half
    monkeypatch.setattr(
        communities,
        "_move_half",
        lambda *args: calls.append(args) or original_move_half(*args),
    )
    edges_df = spark.createDataFrame(
        [("a", "b", 1)], "source string, target string, weight bigint"
    )
    assert (count_half_sweeps(1), count_half_sweeps(0)) == (4, 6)

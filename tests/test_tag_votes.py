"""Tests for scoring tag suggestions by weighted votes from neighbouring products."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tagtrail.models import tag_suggestions
from tagtrail.operators import sizing
from tests.support.costs import measured
from tests.support.logs import collect_sorted_rows


def assert_best_scores(spark, products, tags_each):
    rng = random.Random(3)
    tags_by_product = {
        f"p{n:03d}": [str(tag) for tag in rng.sample(range(products * 50), tags_each)]
        for n in range(products)
    }
    transitions = [
        (*pair, rng.randrange(1, 9)) for pair in combinations(tags_by_product, 2)
    ]
    edges = transitions + [
        (target, source, weight) for source, target, weight in transitions
    ]
    weighted_degree = Counter()
    tag_scores = defaultdict(Counter)
    for source, _, weight in edges:
        weighted_degree[source] += weight
    for source, target, weight in edges:
        tag_scores[target].update(
            dict.fromkeys(
                tags_by_product[source], weight / weighted_degree[source] ** 0.5
            )
        )

    catalog_df = spark.createDataFrame(
        list(tags_by_product.items()), "product_id string, tags array<string>"
    )
    transitions_df = spark.createDataFrame(
        transitions, "source string, target string, moves bigint"
    )
    rows = collect_sorted_rows(
        tag_suggestions.suggest_tags(catalog_df, transitions_df, 3)
    )
    expected_scores = [
        score
        for product in tags_by_product
        for _, score in tag_scores[product].most_common(3)
    ]
    assert [row[4] for row in rows] == pytest.approx(expected_scores)
    assert [tag_scores[row[0]][row[3]] for row in rows] == pytest.approx(
        expected_scores
    )


def test_votes_are_aggregated_before_shuffle(spark):
    with measured(spark) as metrics:
        assert_best_scores(spark, products=60, tags_each=50)
    assert metrics["shuffled_rows"] < 60 * 59 * 50 / 4


def test_high_degree_products_are_scored_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(tag_suggestions, "EDGES_PER_PART", 3)
    assert_best_scores(spark, products=12, tags_each=100)


def test_task_count_scales_with_output_rows(spark):
    df = spark.range(1_000).selectExpr(f"{2 * sizing.ROWS_PER_TASK} AS made")
    assert sizing.estimate_task_count(df, df.made) == 2_000

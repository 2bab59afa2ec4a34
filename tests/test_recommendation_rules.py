"""Test recommendations against a brute-force Python evaluation of all rules, using synthetic customers."""

import random
from collections import Counter, defaultdict

from tagtrail.models.recommendations import MAX_COVIEW_DISTANCE, SHRINKAGE, recommend
from tagtrail.sources.schemas import ENVELOPE_SCHEMA
from tests.support.costs import measured
from tests.support.logs import at, collect_sorted_rows


def test_recommend_finds_top_scores_without_shuffling_all_candidate_rules(spark):
    rng = random.Random(4)
    lengths = [300, 1, 2, *[40] * 300]
    histories = {
        f"c{n:03d}": [str(p) for p in rng.sample(range(1_500), length)]
        for n, length in enumerate(lengths)
    }
    viewer_counts = Counter()
    coview_counts = defaultdict(Counter)
    for products in histories.values():
        viewer_counts.update(products)
        for i, product in enumerate(products):
            coview_counts[product].update(
                set(
                    products[
                        max(i - MAX_COVIEW_DISTANCE, 0) : i + MAX_COVIEW_DISTANCE + 1
                    ]
                )
                - {product}
            )
    scores = defaultdict(Counter)
    for customer, products in histories.items():
        for product in products:
            for target in coview_counts[product].keys() - products:
                score = coview_counts[product][target] / (
                    viewer_counts[product] + SHRINKAGE
                )
                scores[customer][target] = max(scores[customer][target], score)

    views = [
        (customer, product)
        for customer, products in histories.items()
        for product in products
    ]
    schema = f"{ENVELOPE_SCHEMA}, customer_id string, product_id string"
    lookups_df = spark.createDataFrame(
        [(0, n, at(n), *view) for n, view in enumerate(views)], schema
    )
    recommendations_df = recommend(lookups_df, 3)
    with measured(spark) as metrics:
        rows = collect_sorted_rows(recommendations_df)
    top_scores = [
        score for customer in histories for _, score in scores[customer].most_common(3)
    ]
    assert (
        [row[3] for row in rows]
        == [scores[row[0]][row[2]] for row in rows]
        == top_scores
    )
    assert metrics["shuffled_rows"] < sum(map(len, scores.values())) / 4

"""Test that the models outperform simple baselines on held-out data without target leakage."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from itertools import groupby, pairwise
from math import isfinite

import numpy as np
import pytest

from tagtrail.models.purchases import predict_purchases
from tagtrail.models.tag_suggestions import suggest_tags
from tagtrail.plans.browsing.queries import product_embeddings, suggest_missing_tags
from tagtrail.plans.customers.queries import (
    predict_session_purchase,
    recommend_products,
    segment_customers,
)
from tagtrail.plans.demand.queries import forecast_tag_demand
from tests.support.logs import (
    InputDataset,
    make_event,
    collect_sorted_rows,
    make_upsert,
)

CUTOFF = datetime(2025, 3, 24, tzinfo=timezone.utc)
DAY = 86_400


def validate_and_group_rankings(rows):
    """Validate sorted (key, position, item, score) rows and return the ranked items for each key."""
    rankings = {}
    for key, entries in groupby(rows, key=lambda row: row[0]):
        _, positions, items, scores = zip(*entries)
        assert positions == tuple(range(1, len(items) + 1))
        assert len(set(items)) == len(items)
        assert all(map(isfinite, scores)) and list(scores) == sorted(
            scores, reverse=True
        )
        rankings[key] = items
    return rankings


def rank_by_count(counts):
    return sorted(counts, key=lambda item: (-counts[item], item))


def split_viewing_history(dataset):
    train_views = defaultdict(set)
    test_views = defaultdict(set)
    query = (
        "SELECT customer_id, product_id, record_ts FROM result WHERE customer_id <> ''"
    )
    for customer, product, record_ts in dataset.stated("enriched_lookups", query):
        (train_views if record_ts < CUTOFF else test_views)[customer].add(product)
    return train_views, test_views


def test_recommendations_outperform_popularity_baseline(spark, shop):
    train_views, test_views = split_viewing_history(shop)
    popular = rank_by_count(
        Counter(product for products in train_views.values() for product in products)
    )
    recommended = validate_and_group_rankings(
        collect_sorted_rows(recommend_products(spark, shop.path))
    )

    hits = baseline_hits = 0
    for customer, viewed in train_views.items():
        baseline = [
            product for product in popular[: len(viewed) + 10] if product not in viewed
        ][:10]
        hits += bool(test_views[customer] & set(recommended.get(customer, ())))
        baseline_hits += bool(test_views[customer] & set(baseline))
    assert hits > baseline_hits


def test_recommends_available_unseen_products_up_to_count(
    spark, tiny_chunks, awkward_shop
):
    train_views, _ = split_viewing_history(awkward_shop)
    products = set().union(*train_views.values())
    recommended = validate_and_group_rankings(
        collect_sorted_rows(recommend_products(spark, awkward_shop.path, count=2))
    )
    assert recommended
    for customer, viewed in train_views.items():
        assert set(recommended.get(customer, ())) <= products - viewed
        assert len(recommended.get(customer, ())) == min(2, len(products - viewed))


def test_purchase_model_meets_auc_threshold_on_held_out_sessions(spark, shop):
    session_starts = shop.stated(
        "session_steps", "SELECT session_id, record_ts FROM result WHERE number = 1"
    )
    purchase_times = defaultdict(list)
    query = "SELECT session_id, record_ts FROM result WHERE kind = 'purchase'"
    for session, ts in shop.stated("parsed_events", query):
        purchase_times[session].append(ts)
    rows = collect_sorted_rows(predict_session_purchase(spark, shop.path))

    assert [row[:3] for row in rows] == [
        (
            session,
            first_ts,
            any(
                0 <= (ts - first_ts).total_seconds() <= DAY
                for ts in purchase_times[session]
            ),
        )
        for session, first_ts in session_starts
        if first_ts >= CUTOFF
    ]
    positives, negatives = (
        np.array([row[3] for row in rows if row[2] is label]) for label in (True, False)
    )
    assert all(0 <= row[3] <= 1 for row in rows)
    auc = (np.sign(positives[:, None] - negatives[None, :]).mean() + 1) / 2
    assert auc >= 0.6


def test_purchase_probability_falls_back_to_base_rate_without_positive_labels(
    spark, tmp_path
):
    events = [
        make_event(1, 0),
        make_event(2, 22 * DAY, metadata="session_id=new;product_id=p"),
    ]
    dataset = InputDataset.write(
        tmp_path, session_events=events, product_changes=[make_upsert(1, 0, None)]
    )
    assert collect_sorted_rows(
        predict_session_purchase(spark, dataset.path), "session_id", "probability"
    ) == [("new", 1 / 3)]


def test_tag_and_channel_features_do_not_collide(spark):
    profiles = [("app", [], True), ("web", ["channel=app"], False), ("web", [], True)]
    rows = [
        (str(i), CUTOFF - timedelta(days=9), *profiles[i % 3]) for i in range(3, 3_000)
    ]
    rows += [
        (str(i), CUTOFF, *profile)
        for i, profile in enumerate([*profiles, ("app", ["channel=app"], False)])
    ]
    schema = "session_id string, first_ts timestamp, channel string, tags array<string>, purchased boolean"
    predictions = collect_sorted_rows(
        predict_purchases(
            spark.createDataFrame(rows, schema), CUTOFF, timedelta(days=1)
        )
    )
    assert predictions[0][3] - predictions[3][3] > 0.2


def compute_k_means_cost(vectors, seed):
    centroids = vectors[
        np.random.default_rng(seed).choice(len(vectors), 8, replace=False)
    ]
    labels = None
    while True:
        squared_distances = ((vectors[:, None, :] - centroids[None, :, :]) ** 2).sum(
            axis=2
        )
        if np.array_equal(labels, squared_distances.argmin(axis=1)):
            return squared_distances.min(axis=1).sum()
        labels = squared_distances.argmin(axis=1)
        centroids = np.array(
            [
                vectors[labels == k].mean(axis=0) if k in labels else centroids[k]
                for k in range(8)
            ]
        )


def test_segmentation_cost_is_comparable_to_reference_k_means(spark, shop):
    query = (
        "SELECT customer_id, list_distinct(tags) FROM result WHERE customer_id <> ''"
    )
    lookups = shop.stated("enriched_lookups", query)
    top_tags = rank_by_count(Counter(tag for _, tags in lookups for tag in tags))[:50]
    tag_matrices = {
        customer: np.array([[tag in tags for tag in top_tags] for _, tags in group])
        for customer, group in groupby(lookups, key=lambda row: row[0])
    }
    vectors = np.array([matrix.mean(axis=0) for matrix in tag_matrices.values()])
    customers, counts, segments, distances = map(
        np.array, zip(*collect_sorted_rows(segment_customers(spark, shop.path)))
    )

    assert dict(zip(customers, counts)) == {
        customer: len(matrix) for customer, matrix in tag_matrices.items()
    }
    assert set(segments) <= set(range(8))
    centroid_distances = {
        k: np.linalg.norm(vectors - vectors[segments == k].mean(axis=0), axis=1)
        for k in set(segments)
    }
    assert distances == pytest.approx(
        [centroid_distances[k][row] for row, k in enumerate(segments)]
    )
    assert (
        distances <= np.min(list(centroid_distances.values()), axis=0) + 1e-9
    ).mean() >= 0.95
    assert (distances**2).sum() <= 1.15 * np.median(
        [compute_k_means_cost(vectors, seed) for seed in range(10)]
    )


def test_customers_of_untagged_products_form_one_segment(spark, tmp_path):
    events = [make_event(1, 0), make_event(2, 1, customer_id="d")]
    dataset = InputDataset.write(
        tmp_path, session_events=events, product_changes=[make_upsert(1, 0, [None])]
    )
    assert collect_sorted_rows(segment_customers(spark, dataset.path)) == [
        ("c", 1, 0, 0.0),
        ("d", 1, 0, 0.0),
    ]


def test_segmentation_handles_fewer_distinct_vectors_than_segments(spark, tmp_path):
    events = [
        make_event(1, 0),
        make_event(2, 0, customer_id="d"),
        make_event(3, 0, "q", customer_id="e"),
    ]
    changes = [
        make_upsert(1, 0, list("abcdefghijkl")),
        make_upsert(2, 0, list("abcdefghijk"), "q"),
    ]
    rows = collect_sorted_rows(
        segment_customers(
            spark,
            InputDataset.write(
                tmp_path, session_events=events, product_changes=changes
            ).path,
        )
    )
    _, _, segments, distances = zip(*rows)
    assert segments[0] == segments[1] != segments[2] and distances == (0, 0, 0)


def test_tag_suggestions_outperform_most_frequent_baseline(spark, shop):
    catalog = dict(
        shop.stated(
            "current_products", "SELECT product_id, list_distinct(tags) FROM result"
        )
    )
    browsed = {
        product
        for transition in shop.stated("product_transitions")
        for product in transition[:2]
    }
    top_tags = rank_by_count(Counter(tag for tags in catalog.values() for tag in tags))[
        :3
    ]
    rows = collect_sorted_rows(
        suggest_missing_tags(spark, shop.path),
        "product_id",
        "position",
        "tag",
        "score",
        "is_untagged",
    )
    suggested = validate_and_group_rankings([row[:4] for row in rows])

    assert set(suggested) == browsed & set(catalog)
    assert all(len(tags) == 3 for tags in suggested.values())
    assert all(row[4] == (not catalog[row[0]]) for row in rows)
    hits = sum(
        tag in catalog[product] for product, tags in suggested.items() for tag in tags
    )
    assert hits >= 1.25 * sum(
        tag in catalog[product] for product in suggested for tag in top_tags
    )


def test_suggestions_do_not_depend_on_the_products_own_tags(spark):
    def get_suggestions(own_tags):
        products = [
            ("p", own_tags),
            ("q", ["near"]),
            ("r", ["a", "b"]),
            ("s", ["b", "c", "d"]),
        ]
        catalog_df = spark.createDataFrame(
            products, "product_id string, tags array<string>"
        )
        transitions_df = spark.createDataFrame(
            [("p", "q", 2)], "source string, target string, moves bigint"
        )
        return collect_sorted_rows(
            suggest_tags(catalog_df, transitions_df, 3).filter("product_id = 'p'"),
            "position",
            "tag",
            "score",
        )

    baseline = get_suggestions([])
    assert [tag for _, tag, _ in baseline][:2] == ["near", "b"]
    assert (
        get_suggestions(
            [tag for tag in ("a", "c", "d", "own") if tag != baseline[2][1]]
        )
        == baseline
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, shop):
    series = {
        (tag, day.toordinal()): lookups
        for day, tag, lookups, *_ in shop.stated("tag_daily_demand")
    }
    cutoff_day = CUTOFF.toordinal()
    train_tags = sorted({tag for tag, day in series if day < cutoff_day})
    rows = collect_sorted_rows(forecast_tag_demand(spark, shop.path))

    assert [
        (tag, day.toordinal(), actual, baseline)
        for tag, day, _, actual, baseline in rows
    ] == [
        (tag, day, series.get((tag, day), 0), series.get((tag, day - 7), 0))
        for tag in train_tags
        for day in range(cutoff_day, cutoff_day + 7)
    ]
    assert all(isfinite(row[2]) and row[2] >= 0 for row in rows)
    assert sum(abs(row[2] - row[3]) for row in rows) < sum(
        abs(row[4] - row[3]) for row in rows
    )


def test_isolated_early_lookup_does_not_lower_forecast(spark, tmp_path):
    days = [day for day in range(21) for _ in range(40)] + [-7]
    events = [make_event(offset, day * DAY) for offset, day in enumerate(days)]
    dataset = InputDataset.write(
        tmp_path,
        session_events=events,
        product_changes=[make_upsert(1, -8 * DAY, ["a"])],
    )
    assert [
        row[2] for row in collect_sorted_rows(forecast_tag_demand(spark, dataset.path))
    ] == pytest.approx([40] * 7)


def test_forecast_reproduces_weekly_seasonality_without_leakage(spark, tmp_path):
    weekly_pattern = [1, 0, 2, 1, 1, 3, 5]
    days = [day for day in range(21) for _ in range(weekly_pattern[day % 7])] + [
        21
    ] * 50
    events = [make_event(offset, day * DAY) for offset, day in enumerate(days)]
    changes = [make_upsert(1, 0, ["a"]), make_upsert(2, 21 * DAY, ["b"])]
    dataset = InputDataset.write(
        tmp_path, session_events=events, product_changes=changes
    )
    assert [
        row[2] for row in collect_sorted_rows(forecast_tag_demand(spark, dataset.path))
    ] == pytest.approx(weekly_pattern)


def test_products_coviewed_after_cutoff_have_similar_embeddings(spark, shop):
    steps = shop.stated(
        "session_steps", "SELECT session_id, number, product_id, record_ts FROM result"
    )
    counts = Counter(
        product for _, _, product, record_ts in steps if record_ts < CUTOFF
    )
    rows = collect_sorted_rows(product_embeddings(spark, shop.path))
    index = {product: i for i, (product, _, _) in enumerate(rows)}
    vectors = np.array([embedding for _, _, embedding in rows])

    assert {product: lookups for product, lookups, _ in rows} == {
        p: n for p, n in counts.items() if n >= 5
    }
    assert vectors.shape[1] == 32 and np.linalg.norm(vectors, axis=1) == pytest.approx(
        1
    )
    cosine_similarities = vectors @ vectors.T
    coviewed_pairs = {
        (index[a[2]], index[b[2]])
        for a, b in pairwise(steps)
        if a[0] == b[0]
        and a[3] >= CUTOFF
        and a[2] != b[2]
        and a[2] in index
        and b[2] in index
    }
    median = np.median(cosine_similarities[np.triu_indices(len(rows), 1)])
    assert (
        np.mean([cosine_similarities[pair] > median for pair in coviewed_pairs]) >= 0.65
    )

"""Test purchase model training on synthetic sessions with high-cardinality tags."""

import random
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from tagtrail.models.purchases import PRIOR_SESSIONS, predict_purchases
from tests.support.costs import measured
from tests.support.logs import collect_sorted_rows

CUTOFF = datetime(2025, 3, 24, tzinfo=timezone.utc)
SESSIONS_SCHEMA = "session_id string, first_ts timestamp, channel string, tags array<string>, purchased boolean"


def reference_probabilities(tag_sets, labels, sample_weights):
    """Return the optimal logistic regression probabilities, using Newton's method with the weights in dual form."""
    kernel = (
        np.array([[len(left & right) for right in tag_sets] for left in tag_sets])
        * sample_weights
        / PRIOR_SESSIONS
    )
    design = np.c_[kernel, np.ones(len(tag_sets))]
    coefficients = np.zeros(len(tag_sets) + 1)
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-design @ coefficients))
        residuals = probabilities - labels
        derivatives = (probabilities * (1 - probabilities))[:, None] * design
        jacobian = np.r_[
            derivatives + np.eye(*design.shape), [sample_weights @ derivatives]
        ]
        coefficients -= np.linalg.solve(
            jacobian, np.r_[residuals + coefficients[:-1], sample_weights @ residuals]
        )
    return probabilities.tolist()


def test_training_converges_on_many_tags_with_bounded_driver_traffic(spark):
    rng = random.Random(2)
    num_rare_profiles = 12
    copies = 2_000
    tag_sets = [
        {f"shelf{n % 4}", f"aisle{n % 2}", *[f"{n}-{k}" for k in range(4 * 2**n)]}
        for n in range(num_rare_profiles)
    ]
    tag_sets += [
        {f"shelf{n % 4}", f"aisle{n % 2}", f"colour{n % 7}", f"size{n % 5}"}
        for n in range(140)
    ]
    buyers = [rng.randrange(2) for _ in range(num_rare_profiles)] + [
        rng.randrange(copies // 2) for _ in range(140)
    ]
    counts = np.array([1] * num_rare_profiles + [copies] * 140)
    rows = [
        (f"{n:03d}", CUTOFF, "web", sorted(tags), False, int(counts[n]), buyers[n])
        for n, tags in enumerate(tag_sets)
    ]
    test_df = spark.createDataFrame(
        rows, f"{SESSIONS_SCHEMA}, copies int, buyers int"
    ).coalesce(2)
    train_df = test_df.selectExpr(
        "*", "explode(sequence(1, copies)) AS copy"
    ).selectExpr(
        "session_id", "first_ts - INTERVAL 9 DAYS", "channel", "tags", "copy <= buyers"
    )
    with measured(spark) as metrics:
        predictions_df = predict_purchases(
            test_df.drop("copies", "buyers").union(train_df), CUTOFF, timedelta(days=1)
        )
    assert metrics["driver_bytes"] < 50 * 8 * len(set().union(*tag_sets))
    expected = reference_probabilities(
        [tags | {"web"} for tags in tag_sets], buyers / counts, counts
    )
    assert [row[3] for row in collect_sorted_rows(predictions_df)] == pytest.approx(
        expected, abs=1e-4
    )

"""Tests for consistent weighted sampling as an estimator of generalised Jaccard similarity."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tagtrail.llm import fingerprints
from tagtrail.llm.fingerprints import Sampler
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    random_text,
    table,
    with_clashing_columns,
)
from tests.support.logs import sort_rows, collect_sorted_rows


def jaccard(left_text, right_text, weight_fn):
    left_weights, right_weights = (
        Counter({word: weight_fn(n) for word, n in Counter(text.split()).items()})
        for text in (left_text, right_text)
    )
    return (left_weights & right_weights).total() / (
        left_weights | right_weights
    ).total()


@pytest.mark.parametrize(
    ("sublinear", "weigh"), [(False, float), (True, lambda count: 1 + math.log(count))]
)
def test_collision_rate_approximates_jaccard_similarity(sublinear, weigh):
    rng = random.Random(1)
    skewed_pair = [
        " ".join(rng.choices("abcdefgh", rng.choices(range(1, 30), k=8), k=300))
        for _ in range(2)
    ]
    pairs = [
        ("a", "a a a a"),
        ("a b", "b c"),
        ("a", "b"),
        skewed_pair,
        (random_text(1, 400), random_text(1, 200) + " " + random_text(2, 200)),
    ]
    sampler = Sampler(samples=10_000, sublinear=sublinear)
    for pair in pairs:
        left, right = sampler.sign(list(pair))
        assert np.mean(left == right) == pytest.approx(jaccard(*pair, weigh), abs=0.02)


def test_signature_is_independent_of_batching_and_term_buffer_size(monkeypatch):
    texts = [random_text(seed) for seed in range(5)]
    unbatched_signatures = [Sampler().sign([text])[0].tolist() for text in texts]
    monkeypatch.setattr(fingerprints, "HELD_TERMS", 7)
    assert Sampler().sign(texts).tolist() == unbatched_signatures
    assert Sampler(seed=1).sign(texts).tolist() != unbatched_signatures


def test_signatures_for_edge_case_rows(spark):
    signatures_df = fingerprints.with_signature(
        with_clashing_columns(make_documents(spark, edge_case_rows()))
    )
    expected = [
        (doc_id, Sampler().sign([text or ""])[0].tolist())
        for doc_id, text in edge_case_rows()
    ]
    assert collect_sorted_rows(signatures_df, "doc_id", "signature") == sort_rows(
        expected
    )
    assert [signature for _, signature in expected[:3]] == [[0] * 128] * 3
    assert fingerprints.with_signature(make_documents(spark, [])).isEmpty()


def test_signature_similarity_and_hex_encoding(spark):
    rows = [(1, "a B", "b a"), (2, "a", "b"), (3, None, ""), (4, "", "a")]
    pairs_df = table(spark, rows, "n int, one string, two string")
    signatures_df = pairs_df.withColumn(
        "both", fingerprints.compute_signatures("one", "two")
    )
    left, right = col("both")[0], col("both")[1]
    rows = collect_sorted_rows(
        signatures_df.select(
            "n",
            fingerprints.similarity(left, right),
            fingerprints.signature_to_hex(left),
            left,
        )
    )
    assert [row[1] for row in rows] == [1, 0, 1, 0]
    assert all(
        hex_string == np.array(samples, ">i4").tobytes().hex()
        for _, _, hex_string, samples in rows
    )

"""Test context-tree weighting against an exact rational reference, and test the unigram baseline."""

import math
import random
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tagtrail.llm import context_tree, language_model, queries
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    random_text,
    get_texts_by_id,
    with_clashing_columns,
)
from tests.support.logs import sort_rows, collect_sorted_rows


def bit_contexts(text, depth):
    """Yield (bit prefix of the byte, preceding bytes in reverse, next bit) for each bit of a text and its terminator."""
    data = b"\xff" * depth + (text or "").encode() + b"\xff"
    for end in range(depth, len(data)):
        bits = f"{data[end]:08b}"
        yield from (
            (bits[:i], data[end - depth : end][::-1], bits[i]) for i in range(8)
        )


def weighted(events):
    """Return the weighted probability of (context, bit) pairs at the root of their context subtree."""
    estimate, bit_counts = Fraction(1), Counter()
    for _, bit in events:
        estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
    if not events or not events[0][0]:
        return estimate
    child_bytes = {context[0] for context, _ in events}
    children = [
        [(context[1:], bit) for context, bit in events if context[0] == byte]
        for byte in child_bytes
    ]
    return (estimate + math.prod(map(weighted, children))) / 2


def reference_bits(text, train_texts, depth):
    train_events = [
        event for train_text in train_texts for event in bit_contexts(train_text, depth)
    ]
    bits = 0
    for prefix, context, bit in bit_contexts(text, depth):
        events = [event[1:] for event in train_events if event[0] == prefix]
        bits -= math.log2(weighted([*events, (context, bit)]) / weighted(events))
    return bits


def reference_baseline(train_texts):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    def score(text):
        log_probs = [
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokenize(text)
        ]
        return (
            len(log_probs),
            sum(token in counts for token in tokenize(text)),
            total,
            pytest.approx(sum(log_probs)),
        )

    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total()
    return score


@pytest.mark.parametrize(("depth", "broadcast_keys"), [(2, 1_000), (6, 8)])
def test_code_lengths_match_reference(spark, monkeypatch, depth, broadcast_keys):
    monkeypatch.setattr(language_model, "GRAMS_PER_TASK", 10)
    train_texts = ["abab abab", "abab abab", "né abc", "", None]
    test_rows = list(enumerate(["abab", "né\x00\U0001f600", "cab abab", "", None]))
    model = language_model.fit(
        make_documents(spark, [(1, text) for text in train_texts]), depth
    )
    result = language_model.score(
        make_documents(spark, test_rows + test_rows[:1]), model, broadcast_keys
    )
    expected = [
        (
            doc_id,
            len((text or "").encode()) + 1,
            pytest.approx(reference_bits(text, train_texts, depth)),
        )
        for doc_id, text in test_rows
    ]
    assert collect_sorted_rows(result, "doc_id", "n_symbols", "bits") == expected


@pytest.mark.parametrize("context", [b" ka", b"zzz", b"\xff\xff\xff"])
def test_next_byte_probabilities_sum_to_one(context):
    train_grams = context_tree.grams_of(
        pa.array([random_text(1, 500).encode()]), 3
    ).flatten()
    grams, counts = np.unique(train_grams, return_counts=True)
    candidate_grams = np.arange(256) << 24 | int.from_bytes(context, "little")
    lengths = context_tree.compute_code_lengths(
        candidate_grams, context_tree.build_levels(grams, counts, 3, top=0)
    )
    assert np.exp2(-lengths).sum() == pytest.approx(1)


def test_handles_empty_training_set_and_empty_input(spark):
    docs = with_clashing_columns(make_documents(spark, edge_case_rows()))
    empty_docs = make_documents(spark, [])
    scores = collect_sorted_rows(
        language_model.score(docs, language_model.fit(empty_docs)), "bits_per_byte"
    )
    assert scores == [(pytest.approx(8),)] * len(set(edge_case_rows()))
    assert language_model.score(empty_docs, language_model.fit(docs)).isEmpty()
    assert language_model.score_with_unigrams(empty_docs, empty_docs).isEmpty()


def test_unigram_baseline_is_exact_with_partially_broadcast_vocabulary(spark):
    docs = with_clashing_columns(make_documents(spark, edge_case_rows()))
    train_rows = edge_case_rows()[:8]
    result = language_model.score_with_unigrams(
        docs, make_documents(spark, train_rows), broadcast_keys=5
    )
    score = reference_baseline(text for _, text in train_rows)
    actual = collect_sorted_rows(
        result, "doc_id", "n_tokens", "n_known", "train_tokens", "log10_probability"
    )
    assert [row[:1] for row in actual] == [
        row[:1] for row in sort_rows(set(edge_case_rows()))
    ]
    assert all((doc_id, *score(text)) in actual for doc_id, text in edge_case_rows())


def test_unseen_text_needs_fewer_bits_than_shuffled_text(spark):
    text = random_text(100)
    model = language_model.fit(
        make_documents(spark, [(seed, random_text(seed)) for seed in range(30)])
    )
    docs = make_documents(
        spark, [(1, text), (2, "".join(random.Random(1).sample(text, len(text))))]
    )
    (_, natural), (_, shuffled) = collect_sorted_rows(
        language_model.score(docs, model), "doc_id", "bits_per_byte"
    )
    assert natural < 2.5 and shuffled > 2 * natural


def test_language_model_scores_query_matches_reference(spark, small_shop):
    texts = get_texts_by_id(small_shop)
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in texts}
    score = reference_baseline(
        text for doc_id, text in texts.items() if not held_out[doc_id]
    )
    rows = collect_sorted_rows(queries.language_model_scores(spark, small_shop.path))
    assert [row[:6] for row in rows] == [
        (doc_id, held_out[doc_id], *score(texts[doc_id])) for doc_id in sorted(texts)
    ]
    assert all(row[6] < 0 for row in rows)
    assert np.median([row[7] for row in rows if row[1]]) < 3

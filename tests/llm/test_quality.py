"""Test the compression-based quality classifier on held-out labels. The low-quality text is synthetic."""

import zlib

import numpy as np

from tagtrail.llm import quality, queries
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    random_text,
    table,
    with_clashing_columns,
)
from tests.support.logs import sort_rows, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def low_quality_text(seed):
    return random_text(seed).upper().replace(" ", "!! ")


def test_classifies_held_out_documents_with_calibrated_scores(spark, shop):
    labels = {row["doc_id"]: row["quality"] for row in shop.table("labels")}
    rows = collect_sorted_rows(queries.quality_scores(spark, shop.path))
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    y_true, scores = np.array(
        [(labels[row[0]], row[2]) for row in rows if row[1] and row[0] in labels]
    ).T
    assert (scores[y_true == 1][:, None] > scores[y_true == 0]).mean() >= 0.95
    assert np.mean((scores >= 0.3) == y_true) > max(y_true.mean(), 0.9)
    assert abs(scores.mean() - y_true.mean()) < 0.05


def test_model_is_independent_of_held_out_labels_and_partitioning(spark, small_shop):
    docs, labels = (
        queries.read_table(spark, small_shop.path, name)
        for name in ("documents", "labels")
    )
    flipped = labels.withColumn(
        "quality", labels["quality"].bitwiseXOR(queries.in_fold(0).cast("int"))
    )
    assert queries.train_quality_model(
        docs.repartition(5), flipped
    ) == queries.train_quality_model(docs, labels)


def test_handles_edge_case_rows_and_labels_with_bounded_sample(spark):
    rows = edge_case_rows() + [
        (100 + seed, low_quality_text(seed) if seed % 2 else random_text(seed))
        for seed in range(10, 90)
    ]
    labels = [(100 + seed, 1 - seed % 2) for seed in range(10, 70)] * 2
    labels += [(None, 1), (0, None), (-5, 1), (2, 7), (999, 0), (2**62, 1)]
    docs = with_clashing_columns(make_documents(spark, rows))
    model = quality.fit(
        docs,
        with_clashing_columns(table(spark, labels, LABELS_SCHEMA)),
        sample_rows=24,
        sample_bytes=20_000,
    )
    assert all(len(dictionary) <= 10_000 for dictionary in model.dictionaries)

    scored = collect_sorted_rows(
        quality.with_score(docs, model), "doc_id", "text", "score"
    )
    assert [row[:2] for row in scored] == sort_rows(rows)
    assert all(
        (score < 0.3) == (doc_id % 2 == 1)
        for doc_id, _, score in scored
        if doc_id and 100 <= doc_id < 200
    )
    assert len({score for _, text, score in scored if not text}) == 1
    filtered = quality.drop_low_quality(docs, model)
    assert collect_sorted_rows(filtered, "doc_id", "text", "Score") == [
        (*row[:2], "mine") for row in scored if row[2] >= 0.3
    ]


def test_keeps_all_documents_when_labels_are_empty_or_all_positive(spark):
    docs = make_documents(
        spark, [(seed, random_text(seed)) for seed in range(6)] + [(9, None)]
    )
    empty_model = quality.fit(
        make_documents(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    assert (
        collect_sorted_rows(quality.with_score(docs, empty_model), "score")
        == [(0.5,)] * 7
    )
    assert quality.with_score(make_documents(spark, []), empty_model).isEmpty()
    positive_only_model = quality.fit(
        docs, table(spark, [(seed, 1) for seed in range(4)], LABELS_SCHEMA)
    )
    assert quality.drop_low_quality(docs, positive_only_model).count() == 7

"""Test the license scan against a brute-force comparison of blocks and templates. Sample notices are synthetic."""

import random
import re

import pytest

from tagtrail.llm import licenses, queries
from tagtrail.llm.license_templates import PHRASES, LicenseTemplate
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    random_text,
    get_texts_by_id,
    with_clashing_columns,
)
from tests.support.logs import sort_rows, collect_sorted_rows


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_matches(text, templates, threshold):
    words, matches = tokenize_words(text), set()
    for label, notice, required_words in templates:
        template_words = set(tokenize_words(notice))
        stride = next(
            2**power for power in range(10) if 2**power >= len(tokenize_words(notice))
        )
        for start in range(0, len(words), stride):
            block = set(words[start : start + 2 * stride])
            if len(block & template_words) / len(
                template_words
            ) >= threshold and block >= set(tokenize_words(required_words)):
                matches.add(
                    (start, label, len(block & template_words) / len(template_words))
                )
    return sorted(matches)


@pytest.mark.parametrize("threshold", [0.6, 0.8, 1])
def test_candidate_filters_keep_all_blocks_meeting_threshold(spark, threshold):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(24)]

    def random_words(count):
        return " ".join(rng.choices(vocabulary, range(24, 0, -1), k=count))

    templates = [
        LicenseTemplate(f"t{size}", random_words(size))
        for size in (1, 2, 3, 5, 5, 8, 10, 17)
    ]
    templates.append(LicenseTemplate("named", "w1 w2 w3 w4 w20", "w3"))
    rows = [(doc_id, random_words(rng.randrange(90))) for doc_id in range(40)]
    result = (
        licenses.scan(make_documents(spark, rows), templates, {}, threshold)
        .orderBy("doc_id")
        .collect()
    )
    expected = [reference_matches(text, templates, threshold) for _, text in rows]
    assert [list(map(tuple, row.matches)) for row in result] == expected
    assert [row.score for row in result] == [
        max((match[2] for match in matches), default=0) for matches in expected
    ]


def test_labels_reworded_notices_among_edge_case_rows(spark):
    reworded = """# Redistribution and use in source or binary form, with or
        # without modification, is permitted provided that the following conditions hold:"""
    notices = {
        (3, random_text(7, 20_000) + reworded): ["bsd"],
        (None, "Released under the Apache\nLicense."): ["apache"],
        (9, "(c) Somebody. ALL RIGHTS RESERVED. cc-by-nc"): [
            "all-rights-reserved",
            "cc-by",
            "cc-by-nc",
        ],
    }
    rows = edge_case_rows() + [*notices] * 2
    result = licenses.scan(with_clashing_columns(make_documents(spark, rows)))
    expected = [
        (row[0], len(tokenize_words(row[1])), notices.get(row, [])) for row in rows
    ]
    assert collect_sorted_rows(result, "doc_id", "n_words", "labels") == sort_rows(
        expected
    )


def test_handles_empty_inputs_and_rejects_template_without_words(spark):
    assert licenses.scan(make_documents(spark, [])).isEmpty()
    assert collect_sorted_rows(
        licenses.scan(make_documents(spark, [(1, "MIT license")]), []),
        "labels",
        "score",
    ) == [(["mit"], 1)]
    with pytest.raises(ValueError, match="no words"):
        licenses.scan(make_documents(spark, []), [LicenseTemplate("blank", "...")])


def test_license_notices_query_matches_reference(spark, shop):
    def summarize_phrases(text):
        normalized = b" %s " % b" ".join(tokenize_words(text))
        matches = [
            (normalized.count(b" ", 0, match.start()), label)
            for phrase, label in PHRASES.items()
            for match in re.finditer(
                b"(?= %s )" % b" ".join(tokenize_words(phrase)), normalized
            )
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        return (
            len(tokenize_words(text)),
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            labels,
        )

    texts = get_texts_by_id(shop)
    rows = collect_sorted_rows(queries.license_notices(spark, shop.path))
    assert [row[:6] for row in rows] == [
        (doc_id, *summarize_phrases(texts[doc_id])) for doc_id in sorted(texts)
    ]
    for doc_id, *_, phrase_labels, labels, score in rows:
        assert set(phrase_labels.split(",")) <= {"", *labels.split(",")} and (
            score >= 0.8 if labels else score == 0
        )
        assert (
            "all-rights-reserved" in labels
            or "All rights reserved" not in texts[doc_id]
        )

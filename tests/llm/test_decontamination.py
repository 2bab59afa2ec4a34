"""Tests for benchmark contamination detection. The questions and the people in them are fictional."""

from tagtrail.llm import decontamination, queries
from tagtrail.sources.scratch import materialize
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    random_text,
    table,
    get_texts_by_id,
    with_clashing_columns,
)
from tests.support.logs import sort_rows, collect_sorted_rows

QUESTION_TEMPLATE = (
    "{} walks {} {} to the market and buys {} apples for {}. {} eats {} of them and gives the rest back to {}. "
    "How many apples does {} carry home?"
)
ITEM = QUESTION_TEMPLATE.format(
    "Tom", "3", "miles", "12", "Ann", "Ann", "5", "Tom", "Tom"
)
SHORT_ITEM = "Which river runs through the capital?"
ITEMS = [
    (1, ITEM),
    (1, ITEM),
    (2, SHORT_ITEM),
    (3, None),
    (4, ""),
    (5, "yes"),
    (6, "1, 2, 3, 4"),
]


def make_benchmark(spark, rows=ITEMS):
    return with_clashing_columns(table(spark, rows, "item_id bigint, text string"))


def test_flags_copies_and_consistent_variants_without_false_positives(spark):
    variant = QUESTION_TEMPLATE.format(
        "Mary Lou",
        "2.5",
        "km",
        "twenty one",
        "Omar",
        "Omar",
        "1,000",
        "Mary Lou",
        "Mary Lou",
    )
    cases = {
        ITEM: ([1], False),
        ITEM.upper().replace(" ", "\n ").replace(".", "!!"): ([1], False),
        ITEM.lower(): ([1], False),
        " ".join(ITEM.split()[4:19]): ([1], False),
        ITEM.replace("eats", "quickly eats"): ([1], False),
        variant: ([1], True),
        QUESTION_TEMPLATE.format(
            "Ann", "7", "yards", "7", "Tom", "Tom", "2", "Ann", "Ann"
        ): ([1], True),
        f"{variant} {SHORT_ITEM}": ([1, 2], True),
        QUESTION_TEMPLATE.format(
            "Uma", "4", "feet", "9", "Vic", "Wim", "1", "Xia", "Yan"
        ): ([], False),
        " ".join(ITEM.split()[:10]): ([], False),
        "Which river runs through the valley? yes 1, 2, 3, 4": ([], False),
    }
    rows = [
        (doc_id, f"{random_text(doc_id)} {text} {random_text(doc_id + 50)}")
        for doc_id, text in enumerate(cases)
    ]
    flagged_df = decontamination.with_contamination(
        make_documents(spark, rows), make_benchmark(spark)
    )
    actual = collect_sorted_rows(
        flagged_df, "doc_id", "contaminated", "item_ids", "reparameterised", "coverage"
    )
    assert [row[1:4] for row in actual] == [
        (bool(item_ids), item_ids, is_variant)
        for item_ids, is_variant in cases.values()
    ]
    assert [actual[doc_id][4] for doc_id in (0, 3, 5, 8)] == [
        1,
        15 / len(ITEM.split()),
        1,
        0,
    ]


def test_edge_case_rows_are_flagged_independently_with_saturated_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", 1)
    contaminated_rows = [
        (3, ITEM),
        (None, ITEM),
        (8, random_text(8, 20_000) + ITEM),
        (9, f"{ITEM} " * 50),
        (9, f"{ITEM} " * 50),
    ]
    docs_df = with_clashing_columns(
        make_documents(spark, edge_case_rows() + contaminated_rows)
    )
    flagged_df = decontamination.with_contamination(docs_df, make_benchmark(spark))
    expected = [
        (*row, row in contaminated_rows, "mine")
        for row in edge_case_rows() + contaminated_rows
    ]
    assert collect_sorted_rows(
        flagged_df, "doc_id", "text", "contaminated", "key"
    ) == sort_rows(expected)
    clean_df = decontamination.drop_contaminated(
        docs_df, make_benchmark(spark, [(None, ITEM)])
    )
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == sort_rows(
        edge_case_rows()
    )


def test_duplicate_item_text_is_aligned_once_and_reports_all_item_ids(
    spark, monkeypatch
):
    materialized_dfs = {}

    def materialize_spy(df, label):
        materialized_dfs[label] = materialize(df, label)
        return materialized_dfs[label]

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    benchmark_df = make_benchmark(spark, [(item_id, ITEM) for item_id in range(500)])
    flagged_df = decontamination.with_contamination(
        make_documents(spark, [(1, ITEM), (2, random_text(2))]), benchmark_df
    )
    assert collect_sorted_rows(flagged_df, "doc_id", "item_ids") == [
        (1, list(range(500))),
        (2, []),
    ]
    assert materialized_dfs["item-windows"].count() < 2 * len(ITEM.split())


def test_empty_tables(spark):
    assert decontamination.with_contamination(
        make_documents(spark, []), make_benchmark(spark)
    ).isEmpty()
    clean_df = decontamination.drop_contaminated(
        make_documents(spark, [(1, ITEM)]), make_benchmark(spark, [])
    )
    assert collect_sorted_rows(clean_df) == [(1, ITEM)]


def test_sample_document_contamination_matches_substring_search(spark, shop):
    items = [
        (row["item_id"], row["text"].casefold()) for row in shop.table("benchmark")
    ]
    texts = sorted(
        (doc_id, text.casefold()) for doc_id, text in get_texts_by_id(shop).items()
    )
    expected = [
        (doc_id, [item_id for item_id, passage in items if passage in text])
        for doc_id, text in texts
    ]
    assert any(item_ids for _, item_ids in expected)
    assert (
        collect_sorted_rows(
            queries.benchmark_contamination(spark, shop.path), "doc_id", "item_ids"
        )
        == expected
    )

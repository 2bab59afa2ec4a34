"""Test that template matching detects questions with different slot values. All questions are synthetic."""

import pytest

from tagtrail.llm import decontamination
from tagtrail.llm.templates import TokenCodeCache, build_template_view
from tests.llm.support import make_documents, random_text, table
from tests.support.logs import collect_sorted_rows


def template_symbols(text):
    return build_template_view(TokenCodeCache().of_texts([text])).symbols.tolist()


def find_matching_item_ids(spark, items, passages):
    docs = make_documents(
        spark,
        [
            (doc_id, f"{random_text(doc_id)}. {passage}")
            for doc_id, passage in enumerate(passages)
        ],
    )
    benchmark = table(spark, list(enumerate(items)), "item_id bigint, text string")
    return [
        ids
        for _, ids in collect_sorted_rows(
            decontamination.with_contamination(docs, benchmark), "doc_id", "item_ids"
        )
    ]


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ("Ann met Bob", "DeShawn met O'Brien-McKay"),
        ("on the 1st of them", "on the 23rd of them"),
        ("it takes 3 hours and 2 liters", "it takes 45 mins and 4 cups"),
        ("a file of 20 MB", "a file of 3 gigabytes"),
    ],
)
def test_different_slot_values_produce_same_template(one, other):
    assert template_symbols(one) == template_symbols(other)


def test_all_caps_words_and_words_after_digits_are_not_slots():
    assert (
        template_symbols("Ann MET Bob")
        == template_symbols("Ann met Bob")
        != template_symbols("Ann SAW Bob")
    )
    assert template_symbols("3things") == template_symbols("3 things")


def test_matches_questions_that_are_mostly_slots(spark):
    items = [
        "Tom drove 120 km in 3 hours. What was his speed?",
        "Ann has 3 kg, Bob has 4 kg, Cy has 5 kg and Dee has 6 kg.",
    ]
    passages = [
        "Maria drove 75 miles in 2 days. What was his speed?",
        "Eve has 10 lb, Fay has 11 lb, Gus has 12 lb and Hal has 13 lb.",
        "Maria walked 75 miles in 2 days. What was his speed?",
        "Eve has 10 lb, Eve has 11 lb, Eve has 12 lb and Eve has 13 lb.",
    ]
    assert find_matching_item_ids(spark, items, passages) == [[0], [1], [], []]


def test_matches_chinese_question_without_spaces(spark):
    passages = [
        "请看小明有12个苹果他又买了7个请问他现在一共有多少个苹果呢",
        "小明有12个苹果他把它们都送给了住在隔壁的好朋友",
    ]
    assert find_matching_item_ids(
        spark, ["小明有5个苹果他又买了3个请问他现在一共有多少个苹果"], passages
    ) == [[0], []]

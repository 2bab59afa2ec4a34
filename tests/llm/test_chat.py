"""Tests for reply-tree path selection and chat formatting. All messages are synthetic."""

import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col, count, spark_partition_id

from tagtrail.llm import chat, reply_trees
from tagtrail.sources.scratch import materialize
from tests.llm.support import random_text, table, with_clashing_columns
from tests.support.logs import collect_sorted_rows

MESSAGES_SCHEMA = "tree_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_paths(rows, branches):
    for tree_id, messages in groupby(
        sorted(rows, key=lambda row: row[:2]), key=lambda row: row[0]
    ):
        by_id = {row[1]: row for row in messages}
        paths = [
            [by_id[leaf]] for leaf in set(by_id) - {row[2] for row in by_id.values()}
        ]
        for path in paths:
            while path[0][2] in by_id:
                path.insert(0, by_id[path[0][2]])
        ranked = sorted(
            paths,
            key=lambda path: (
                -sum(row[5] for row in path) / len(path),
                -len(path),
                path[-1][1],
            ),
        )
        for branch, path in enumerate(ranked[:branches], start=1):
            yield from (
                (tree_id, branch, position, row[1]) for position, row in enumerate(path)
            )


def test_selects_best_paths_in_wide_deep_and_disconnected_trees(spark, monkeypatch):
    monkeypatch.setattr(reply_trees, "MAX_GATHERED_ROWS", 60)
    rng = random.Random(3)
    rows = [
        (
            tree_id,
            node,
            rng.choice([None, -7, *range(node)][-lookback:]),
            "user",
            "",
            float(rng.randrange(3)),
        )
        for tree_id, (size, lookback) in enumerate(
            [(1, 1), (2, 1), (17, 1), (40, 2), (40, 5), (60, 99)]
        )
        for node in range(size)
    ]
    result_df = reply_trees.select_best_paths(
        with_clashing_columns(table(spark, rows + rows[::3], MESSAGES_SCHEMA)),
        branches=3,
    )
    assert collect_sorted_rows(
        result_df, "tree_id", "branch", "position", "message_id"
    ) == list(reference_paths(rows, 3))


@pytest.mark.parametrize("gathered", [2, 1000])
def test_handles_cycles_null_ids_and_conflicting_messages(spark, monkeypatch, gathered):
    monkeypatch.setattr(reply_trees, "MAX_GATHERED_ROWS", gathered)
    rows = [
        (None, 1, None, "user", "question", None),
        (None, 2, 1, "assistant", "worse copy", 1.0),
        (None, 2, 1, "assistant", "answer", 4.0),
        (None, None, 2, "user", "no id", 9.0),
        *[
            (None, node, parent, "user", "cycle", 9.0)
            for node, parent in [(5, 5), (6, 7), (7, 6), (8, 7)]
        ],
    ]
    result_df = reply_trees.select_best_paths(
        table(spark, rows, MESSAGES_SCHEMA), branches=5
    )
    assert collect_sorted_rows(result_df, "tree_id", "score", "position", "text") == [
        (None, 2, 0, "question"),
        (None, 2, 1, "answer"),
    ]
    assert chat.format_trees(table(spark, [], MESSAGES_SCHEMA)).isEmpty()


def test_applies_chat_template_and_loss_mask_and_splits_into_parts(spark):
    rows = [
        (1, 1, None, "user", "Hi \U0001f600", 0.0),
        (1, 2, 1, "assistant", "a <|b", 1.0),
        (1, 3, 1, "x", "", 0.0),
    ]
    user = "<|im_start|>user\nHi \U0001f600<|im_end|>\n"
    assistant = "<|im_start|>assistant\na <\\|b<|im_end|>\n"
    (conversation,) = chat.format_trees(table(spark, rows, MESSAGES_SCHEMA)).collect()
    assert conversation.text == user + assistant
    assert [conversation.text[start:end] for start, end in conversation.loss_spans] == [
        "a <\\|b"
    ]
    parts_df = chat.format_trees(
        table(spark, rows, MESSAGES_SCHEMA), train_on_end=True, turns_per_part=1
    )
    loss_texts_df = parts_df.select(
        "part", "text", chat.extract_loss_span_texts(col("text"), col("loss_spans"))
    )
    assert collect_sorted_rows(loss_texts_df) == [
        (0, user, []),
        (1, assistant, ["a <|b<|im_end|>"]),
    ]


@pytest.mark.parametrize("gathered", [2, 1000])
def test_adversarial_turns_round_trip_in_hot_key_conversation(
    spark, tiny_chunks, monkeypatch, gathered
):
    monkeypatch.setattr(reply_trees, "MAX_GATHERED_ROWS", gathered)
    rng = random.Random(4)
    fragments = [
        chat.START,
        chat.END,
        "<",
        "|",
        "\\",
        "\n",
        "$1",
        "%2B+ ",
        "é\U0001f600",
        "assistant",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    rows = [
        (
            1,
            3 * turn,
            rng.choice(["assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for turn in range(25)
    ]
    rows += [(1, 90, "assistant", "twice")] * 2 + [
        (1, 90, "user", None),
        (1, 90, None, random_text(1, 20_000)),
    ]
    rows += [(1, None, "assistant", None), (1, None, "user", "<\\|<\\\\|")]
    turns_df = with_clashing_columns(
        table(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA)
    )
    formatted_df = chat.format_trees(reply_trees.from_turns(turns_df))
    text_col = col("text")
    ((formatted_text, parsed_turns, loss_texts),) = formatted_df.select(
        text_col,
        chat.parse_turns(text_col),
        chat.extract_loss_span_texts(text_col, col("loss_spans")),
    ).collect()
    assert list(map(tuple, parsed_turns)) == [
        (role or "", content or "") for _, _, role, content in rows
    ]
    assert loss_texts == [
        content or "" for _, _, role, content in rows if role == "assistant"
    ]
    assert formatted_text.count("<|") == 2 * len(rows)


def test_rows_with_same_turn_are_ordered_across_partitions(
    spark, configure, tiny_chunks, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(reply_trees, "COPIES_PER_LOT", 4)
    texts = ["again"] * 41 + [f"text {index:02d}" for index in range(40)] + [None]
    turns_df = table(
        spark,
        [(1, 7, "user", text) for text in random.Random(5).sample(texts, len(texts))],
        TURNS_SCHEMA,
    )
    links_df, contents_df = reply_trees.from_turns(turns_df)
    messages_df = links_df.join(contents_df.distinct(), ["tree_id", "text_id"])
    assert collect_sorted_rows(messages_df, "message_id", "text") == list(
        enumerate(texts, start=1)
    )
    partition_counts_df = (
        links_df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(count("parent_id"))
    )
    assert (
        max(row_count for _, row_count in partition_counts_df.collect())
        < len(texts) / 2
    )


def test_shallow_trees_are_excluded_from_later_iterations(spark, monkeypatch):
    row_counts = []

    def materialize_spy(df, label):
        materialized_df = materialize(df, label)
        if label == "climb":
            row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(reply_trees, "materialize", materialize_spy)
    depths = [30, *[2] * 100]
    rows = [
        (tree_id, node, node - 1, "user", "", 0.0)
        for tree_id, depth in enumerate(depths)
        for node in range(depth)
    ]
    result_df = reply_trees.select_best_paths(table(spark, rows, MESSAGES_SCHEMA))
    assert collect_sorted_rows(
        result_df, "tree_id", "branch", "position", "message_id"
    ) == list(reference_paths(rows, 1))
    assert len(row_counts) == 5 and max(row_counts[2:]) <= 30

"""Format the paths of reply trees as training text with a loss mask, and read such text back.

A turn is ``<|im_start|>``, its role, a line feed, its text, ``<|im_end|>`` and a line feed. No message can forge a
marker: a role is percent-encoded, and in a text one backslash is added wherever ``<`` and ``|`` have only backslashes
between them. All other text stays as it is. Everything here is built from SQL functions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    ceil,
    col,
    collect_list,
    concat,
    count,
    floor,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from tagtrail.llm.reply_trees import MessageForest, select_best_paths_by_size
from tagtrail.llm.rows import valid_text

START, END = "<|im_start|>", "<|im_end|>"


def format_trees(
    messages: DataFrame | MessageForest,
    branches: int = 1,
    trained_roles: Sequence[str] = ("assistant",),
    train_on_end: bool = False,
    turns_per_part: int = 1000,
) -> DataFrame:
    """A row for each of the ``best_paths``: its ``tree_id``, ``branch``, ``score``, ``n_turns`` and ``text``.

    ``loss_spans`` has a span for the escaped text of each turn of the ``trained_roles``, with the end marker if
    ``train_on_end``. Spans count code points from 0, and ``end`` is exclusive. A null role or text is empty.

    A path of more than ``turns_per_part`` turns goes on in further rows, so that no task has to hold a huge one. The
    ``n_parts`` rows are numbered by ``part`` from 0, and joined in order they are the whole text.
    """
    small, large = (
        _format_paths(turns, trained_roles, train_on_end, turns_per_part)
        for turns in select_best_paths_by_size(messages, branches)
    )
    return small.union(large)


def _format_paths(
    turns: DataFrame,
    trained_roles: Sequence[str],
    train_on_end: bool,
    turns_per_part: int,
) -> DataFrame:
    turns = turns.withColumns(
        {
            "part": floor(col("position") / turns_per_part),
            "head": concat(lit(START), url_encode(valid_text("role")), lit("\n")),
            "body": escape(valid_text()),
        }
    )
    keys = ["tree_id", "branch", "part"]
    formatted = concat("head", "body", lit(END + "\n"))
    so_far = (
        Window.partitionBy(*keys)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    turns = turns.withColumn(
        "body_end", F.sum(length(formatted)).over(so_far) - len(END + "\n")
    )
    start = col("body_end") - length("body")
    end = col("body_end") + (len(END) if train_on_end else 0)
    span = when(
        col("role").isin(*trained_roles), struct(start.alias("start"), end.alias("end"))
    )
    in_order = sort_array(collect_list(struct("position", formatted.alias("turn"))))
    return turns.groupBy(*keys).agg(
        ceil(F.max("length") / turns_per_part).alias("n_parts"),
        F.max("score").alias("score"),
        count("*").alias("n_turns"),
        array_join(in_order["turn"], "").alias("text"),
        sort_array(collect_list(span)).alias("loss_spans"),
    )


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def parse_turns(text: Column) -> Column:
    """The original ``role`` and ``text`` of each turn of a formatted conversation."""

    def parse(turn: Column) -> Column:
        head = substring_index(turn, "\n", 1)
        role = url_decode(substr(head, lit(len(START) + 1)))
        return struct(
            role.alias("role"), unescape(substr(turn, length(head) + 2)).alias("text")
        )

    return transform(array_remove(split(text, re.escape(END) + "\n"), ""), parse)


def extract_loss_span_texts(text: Column, loss_spans: Column) -> Column:
    """The unescaped text under each span of the loss mask."""
    return transform(
        loss_spans,
        lambda span: unescape(substr(text, span.start + 1, span.end - span.start)),
    )

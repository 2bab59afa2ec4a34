"""Convert message trees into conversations by selecting the best root-to-leaf paths.

Messages have a ``tree_id``, a ``message_id`` within the tree, the ``parent_id`` that they reply to, a ``role``, a
``text`` and a ``score``. Path scores are summed by pointer jumping: each self-join doubles the distance covered, so
a depth of 1,000 takes ten joins. Branches are ranked by these sums, and only the selected ones are expanded to one
row per turn. Texts are excluded from these steps and attached from the input at the end, with a single shuffle for
small trees. Larger trees are distributed across tasks.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    first,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    sequence,
    struct,
    when,
    xxhash64,
)

from tagtrail.operators import ordered
from tagtrail.sources.scratch import materialize

# Trees with at most this many rows are processed in a single task. This does not affect the result.
MAX_GATHERED_ROWS = 1000
COPIES_PER_LOT = 1 << 16
LINK_COLUMNS = ("tree_id", "message_id", "parent_id", "score", "text_id")
TEXT_COLUMNS = ("tree_id", "text_id", "role", "text")
TURN_COLUMNS = ("tree_id", "branch", "score", "length", "position", "message_id")


class MessageForest(NamedTuple):
    """Messages split into ``links`` and ``texts``. Texts with the same ``tree_id`` and ``text_id`` are identical."""

    links: DataFrame
    texts: DataFrame


def from_messages(messages: DataFrame) -> MessageForest:
    """Build a forest from messages, dropping those with a null ``message_id``."""
    rows = messages.filter(col("message_id").isNotNull()).withColumn(
        "text_id", _text_id("message_id")
    )
    return MessageForest(rows.select(*LINK_COLUMNS), rows.select(*TEXT_COLUMNS))


def from_turns(turns: DataFrame) -> MessageForest:
    """Build a forest from linear conversations (``conv_id``, ``turn``, ``role``, ``text``).

    Every row, including duplicates, becomes a message that replies to the previous one. Null turns sort last, and
    ties are broken by role and text.
    """
    turn_key = struct("conv_id", "turn").alias("seat")
    rows = turns.select(
        col("conv_id").alias("tree_id"),
        turn_key,
        _text_id("turn").alias("text_id"),
        "role",
        "text",
    )
    tied_keys = materialize(
        rows.groupBy("seat").count().filter(col("count") > 1).select("seat"),
        "equal-turns",
    )
    unique_turns = rows.join(tied_keys, "seat", "anti").select(
        "seat", "text_id", lit(0).alias("tie"), lit(0).alias("copy")
    )
    sortable = unique_turns.unionByName(
        _break_ties(rows.join(tied_keys, "seat", "semi"))
    ).select(
        col("seat.conv_id").alias("tree_id"),
        col("seat.turn").isNull().cast("int").alias("is_last"),
        coalesce("seat.turn", lit(0)).alias("place"),
        "tie",
        "copy",
        "text_id",
    )
    sortable = ordered.materialize_for_scan(sortable, "turns")
    numbered = ordered.scan(
        sortable,
        ["tree_id"],
        ["is_last", "place", "tie", "copy"],
        message_id=ordered.row_number(),
    )
    links = numbered.withColumns(
        {"parent_id": nullif(col("message_id") - 1, lit(0)), "score": lit(0.0)}
    )
    return MessageForest(links.select(*LINK_COLUMNS), rows.select(*TEXT_COLUMNS))


def select_best_paths(
    messages: DataFrame | MessageForest, branches: int = 1
) -> DataFrame:
    """Return the turns of each tree's top ``branches`` root-to-leaf paths.

    Each row has the ``tree_id``, the 1-based ``branch``, the path's ``score`` and ``length``, the turn's 0-based
    ``position``, and its ``message_id``, ``role`` and ``text``. Paths are ranked by mean message score (nulls count
    as 0), then by descending length, then by ascending leaf id.

    A message whose parent is null or missing is a root. Messages are deduplicated by id, keeping the highest score.
    Messages without an id, and those in or below a reply cycle, are excluded. Null tree ids form one tree.
    """
    small_tree_paths, large_tree_paths = select_best_paths_by_size(messages, branches)
    return small_tree_paths.union(large_tree_paths)


def select_best_paths_by_size(
    messages: DataFrame | MessageForest, branches: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Return ``select_best_paths`` split into small and large trees. Grouping the former needs no further shuffle."""
    links, texts = (
        messages if isinstance(messages, MessageForest) else from_messages(messages)
    )
    turns = materialize(_select_best_path_turns(links, branches), "chosen-turns")
    tree_sizes = texts.groupBy(col("tree_id").alias("large_id")).count()
    large_trees = materialize(
        tree_sizes.filter(col("count") > MAX_GATHERED_ROWS).select("large_id"),
        "large-trees",
    )
    is_large = col("tree_id").eqNullSafe(col("large_id"))
    return (
        _attach_texts_by_window(
            turns.join(large_trees, is_large, "anti"),
            texts.join(large_trees, is_large, "anti"),
        ),
        _join_texts(
            turns.join(large_trees, is_large, "semi"),
            texts.join(large_trees, is_large, "semi"),
        ),
    )


def _text_id(key: str) -> Column:
    """Build an id from ``key`` and a content hash. ``xxhash64`` skips nulls, so a null flag is hashed too."""
    return struct(
        col(key).alias("key"), xxhash64(isnull("role"), "role", "text").alias("digest")
    )


def _break_ties(rows: DataFrame) -> DataFrame:
    """Assign rows with the same turn key (``seat``) a ``tie`` ordered by role and text, and a ``copy`` index.

    A skewed key need not fit in one task: duplicates are counted before the shuffle, distinct rows are sorted by
    range partition, and duplicates are expanded again in batches. The ordering is total, so task retries are
    deterministic.
    """
    counts = rows.groupBy("seat", "role", "text", "text_id").count()
    sorted_rows = counts.orderBy("seat", asc_nulls_last("role"), asc_nulls_last("text"))
    ties = materialize(
        sorted_rows.withColumn("tie", monotonically_increasing_id()).drop(
            "role", "text"
        ),
        "ties",
    )
    batches = ties.withColumn(
        "first", explode(sequence(lit(0), col("count") - 1, lit(COPIES_PER_LOT)))
    )
    copy_indices = sequence("first", least(col("first") + COPIES_PER_LOT, "count") - 1)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return batches.repartition(num_partitions, "tie", "first").select(
        "seat", "text_id", "tie", explode(copy_indices).alias("copy")
    )


def _attach_texts_by_window(turns: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach role and text to each turn with a window, which unlike a join can stay partitioned by ``tree_id``."""
    contents = texts.select(
        "tree_id", "text_id", struct("role", "text").alias("content")
    )
    combined = turns.unionByName(contents, allowMissingColumns=True).repartition(
        "tree_id"
    )
    content = first("content", ignorenulls=True).over(
        Window.partitionBy("tree_id", "text_id")
    )
    return (
        combined.withColumn("content", content)
        .filter(col("position").isNotNull())
        .select(*TURN_COLUMNS, "content.*")
    )


def _join_texts(turns: DataFrame, texts: DataFrame) -> DataFrame:
    join_key = struct("tree_id", "text_id").alias("source")
    contents = texts.select(join_key, "role", "text").dropDuplicates(["source"])
    return (
        turns.select(*TURN_COLUMNS, join_key)
        .join(contents, "source")
        .select(*TURN_COLUMNS, "role", "text")
    )


def _select_best_path_turns(links: DataFrame, branches: int) -> DataFrame:
    has_parent = col("parent_id").isNotNull()
    parent = (
        col("parent_id").cast(links.schema["message_id"].dataType).alias("message_id")
    )
    nodes = links.select(
        struct("tree_id", "message_id").alias("node"),
        when(has_parent, struct("tree_id", parent)).alias("up"),
        coalesce(col("score").cast("double"), lit(0.0)).alias("total"),
        "text_id",
    )
    nodes = materialize(
        ordered.first_per_group(nodes, ["node"], [desc("total"), "up", "text_id"]),
        "messages",
    )
    root_paths, jump_tables = _accumulate_root_paths(
        nodes.select("node", "up", "total", lit(1).cast("bigint").alias("length"))
    )

    leaves = root_paths.join(nodes.select(col("up").alias("node")), "node", "anti")
    leaves = leaves.withColumns(
        {"tree_id": col("node.tree_id"), "score": col("total") / col("length")}
    )
    top_leaves = ordered.top_per_group(
        leaves, ["tree_id"], [desc("score"), desc("length"), "node"], branches, "branch"
    )
    path_columns = ["tree_id", "branch", "score", "length"]
    turns = top_leaves.select(
        *path_columns, (col("length") - 1).alias("position"), "node"
    )
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        ancestor = struct(
            (col("position") - 2**level).alias("position"), col("up").alias("node")
        )
        node_and_ancestor = inline(array(struct("position", "node"), ancestor))
        turns = (
            turns.join(jump_table, "node", "left")
            .select(*path_columns, node_and_ancestor)
            .filter(col("position") >= 0)
        )
    return turns.join(nodes, "node").select(
        *path_columns, "position", "node.message_id", "text_id"
    )


def _accumulate_root_paths(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return each node's root path ``total`` and ``length``, and jump tables of its 1st, 2nd, 4th... ancestor.

    A resolved node (one that has reached its root) stays in the working set only while other nodes point to it:
    without a descendant at some distance, it has none at twice that distance. This avoids reprocessing all shallow
    trees because of a few deep ones. If an iteration resolves no new nodes, the remaining ones all lead into a cycle.
    """
    is_unresolved = col("up").isNotNull()
    resolved = nodes.filter(~is_unresolved)
    jump_tables = []
    previous_count = 0
    while (count := nodes.filter(is_unresolved).count()) not in (0, previous_count):
        previous_count = count
        unresolved = nodes.filter(is_unresolved)
        jump_tables.append(unresolved.select("node", "up"))
        ancestors = nodes.select(
            col("node").alias("up"), struct("up", "total", "length").alias("above")
        )
        sums = [
            (col(name) + coalesce(col("above")[name], lit(0))).alias(name)
            for name in ("total", "length")
        ]
        updated = unresolved.join(ancestors, "up", "left").select(
            "node", col("above.up"), *sums
        )
        referenced = nodes.filter(~is_unresolved).join(
            unresolved.select(col("up").alias("node")), "node", "semi"
        )
        combined = updated.withColumn("has_moved", lit(True)).union(
            referenced.withColumn("has_moved", lit(False))
        )
        materialized = materialize(combined, "climb")
        resolved = resolved.union(
            materialized.filter(col("has_moved") & ~is_unresolved).drop("has_moved")
        )
        nodes = materialized.drop("has_moved")
    return resolved, jump_tables

"""Score texts by their code length under a byte-level context-tree weighting model (see ``context_tree``).

The full tree is never collected on one machine. Branches below depth 2 are independent, so they are partitioned
across tasks, and only the two levels above them (at most 65,535 nodes) are shared. The model is fixed during scoring,
so a byte's code length depends only on its n-gram. Each distinct n-gram is scored once and the results are summed
per text. The texts are never shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log10, pmod, shiftright

from tagtrail.llm.batches import to_list_array
from tagtrail.llm.context_tree import (
    TreeLevel,
    compute_code_lengths,
    grams_of,
    build_levels,
)
from tagtrail.llm.lookups import MAX_BROADCAST_KEYS, count_keys, sum_values
from tagtrail.sources.scratch import materialize

BRANCH_DEPTH, MAX_DEPTH = 2, 6
GRAMS_PER_TASK = 20_000
NODE_SCHEMA = "keys bigint, zeros double, ones double, below double"


@dataclass(frozen=True)
class ContextTree:
    """A trained model: materialized n-gram counts and the depth-1 nodes aggregated across all branches."""

    depth: int
    counts: DataFrame
    trunk: TreeLevel


def fit(docs: DataFrame, depth: int = 4) -> ContextTree:
    """Fit a model on every byte of every text, with contexts of up to ``depth`` bytes. Rows are not deduplicated."""
    if not BRANCH_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"the depth must be from {BRANCH_DEPTH} to {MAX_DEPTH} bytes")

    def aggregate_branches(ngrams: pa.Table) -> pa.Table:
        return pa.table(
            build_levels(
                ngrams["key"].to_numpy(), ngrams["n"].to_numpy(), depth, top=1
            )[-1]._asdict()
        )

    counts_df = materialize(count_keys(docs, partial(grams_of, depth=depth)), "grams")
    sum_exprs = [F.sum(column).alias(column) for column in TreeLevel._fields[1:]]
    nodes = (
        _group_by_branch(counts_df, depth)
        .applyInArrow(aggregate_branches, NODE_SCHEMA)
        .groupBy("keys")
        .agg(*sum_exprs)
        .toArrow()
    )
    return ContextTree(
        depth,
        counts_df,
        TreeLevel(*(column.to_numpy() for column in nodes.sort_by("keys").columns)),
    )


def score(
    docs: DataFrame, model: ContextTree, broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return one ``row`` per distinct ``doc_id`` and text, with its code length.

    ``n_symbols`` is the byte count plus one end-of-text marker, so it is 1 for null or empty text. The code length is
    reported as ``bits``, ``bits_per_byte`` and ``log10_probability``. A model fitted on an empty dataset assigns
    eight bits per symbol.
    """
    depth, shared_level = model.depth, model.trunk
    extract_ngrams = partial(grams_of, depth=depth)

    def score_ngrams(rows: pa.Table) -> pa.Table:
        query_ngrams = rows.filter(pc.field("is_wanted"))
        train_ngrams = rows.filter(~pc.field("is_wanted"))
        levels = build_levels(
            train_ngrams["key"].to_numpy(),
            train_ngrams["n"].to_numpy(),
            depth,
            BRANCH_DEPTH,
        )
        lengths = compute_code_lengths(
            query_ngrams["key"].to_numpy(),
            [*levels, shared_level, shared_level.above()],
        )
        return pa.table(
            {"key": query_ngrams["key"], "n": query_ngrams["n"], "value": lengths}
        )

    query_df = materialize(count_keys(docs, extract_ngrams), "grams")
    combined_df = model.counts.withColumn("is_wanted", lit(False)).union(
        query_df.withColumn("is_wanted", lit(True))
    )
    scores_df = materialize(
        _group_by_branch(combined_df, depth).applyInArrow(
            score_ngrams, "key bigint, n bigint, value double"
        ),
        "prices",
    )
    return sum_values(docs, extract_ngrams, scores_df, broadcast_keys).select(
        "row",
        "row.doc_id",
        col("n_keys").alias("n_symbols"),
        col("total").alias("bits"),
        (col("total") / col("n_keys")).alias("bits_per_byte"),
        (-math.log10(2) * col("total")).alias("log10_probability"),
    )


def score_with_unigrams(
    docs: DataFrame, training: DataFrame, broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return the ``log10_probability`` of each distinct ``row`` under a unigram baseline fitted on ``training``.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token. Tokens are
    identified by a 64-bit hash. Counts use additive smoothing of 0.5, with one bucket for all out-of-vocabulary
    tokens. The result also includes ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``train_tokens``.
    """
    counts_df = materialize(count_keys(training, _tokenize), "words")
    total_tokens, vocab_size = counts_df.agg(
        coalesce(F.sum("n"), lit(0)), count("*")
    ).first()
    oov_log_prob = math.log10(0.5 / (total_tokens + 0.5 * (vocab_size + 1)))
    log_ratio_to_oov = log10(2 * col("n") + 1)
    return sum_values(
        docs, _tokenize, counts_df.withColumn("value", log_ratio_to_oov), broadcast_keys
    ).select(
        "row",
        "row.doc_id",
        col("n_keys").alias("n_tokens"),
        col("n_found").alias("n_known"),
        lit(total_tokens).cast("bigint").alias("train_tokens"),
        (col("total") + oov_log_prob * col("n_keys")).alias("log10_probability"),
    )


def _group_by_branch(ngrams_df: DataFrame, depth: int) -> GroupedData:
    """Hash whole branches into groups. A branch has one row per distinct n-gram, regardless of context frequency."""
    branch_key = shiftright("key", 8 * (depth - BRANCH_DEPTH)).bitwiseAND(
        256**BRANCH_DEPTH - 1
    )
    num_groups = ngrams_df.count() // GRAMS_PER_TASK + 1
    return ngrams_df.withColumn(
        "group", pmod(F.hash(branch_key), lit(num_groups))
    ).groupBy("group")


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Return the token hashes of each text, appending an empty token as the end-of-text marker."""
    token_lists = [[*text.lower().split(), b""] for text in texts.to_pylist()]
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, chain.from_iterable(token_lists)), np.uint64
    )
    return to_list_array(hashes.view(np.int64), [len(tokens) for tokens in token_lists])

"""Find documents that contain a benchmark item, even with different numbers, names or units.

Items and documents are normalized to templates (see ``templates``), whose windows are hashed and joined. Matching
windows at the same offset relative to the item form an alignment. An alignment is accepted if its slot bindings are
consistent: values repeated in the item are repeated in the document, and distinct values stay distinct. This
distinguishes a re-parameterised question from one that only shares its wording.

A Bloom filter of the benchmark's windows drops nearly all non-matching windows map-side, so the texts are not
shuffled. The filter's size is capped, and the join removes its false positives.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_set,
    exists,
    expr,
    flatten,
    inline,
    least,
    lit,
    max_by,
    sequence,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from tagtrail.llm.batches import sliced_udf
from tagtrail.llm.rows import (
    row_key,
    unused_column_name,
    valid_text,
    with_struct_fields,
)
from tagtrail.llm.templates import (
    END_OF_TEXT,
    NAME,
    NUMBER,
    TYPE_BITS,
    TokenCodeCache,
    TokenView,
    build_literal_view,
    build_template_view,
)
from tagtrail.sources.scratch import materialize

# Maximum Bloom filter size in 64-bit words. A hash's top bits select the word, and its 6-bit fields at
# BLOOM_BIT_SHIFTS select the bits within that word.
MAX_FILTER_WORDS = 1 << 22
BLOOM_WORD_SHIFT = 42
BLOOM_BIT_SHIFTS = (18, 24, 30, 36)

WINDOW_SCHEMA = "hash bigint, position int, slots array<bigint>"
WINDOW_ARROW_FIELDS = [
    ("hash", pa.int64()),
    ("position", pa.int32()),
    ("slots", pa.list_(pa.int64())),
]
ITEM_WINDOW_SCHEMA = (
    f"{WINDOW_SCHEMA}, length int, item_tokens int, is_template boolean"
)
ITEM_WINDOW_ARROW_FIELDS = [
    *WINDOW_ARROW_FIELDS,
    ("length", pa.int32()),
    ("item_tokens", pa.int32()),
    ("is_template", pa.bool_()),
]


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for deciding whether a document contains a benchmark item.

    A window has ``window`` tokens, or all tokens of a shorter item, and needs at least ``min_words`` non-placeholder
    tokens. An item with too few such windows falls back to windows of ``min_tokens`` tokens.

    Consistent alignments must cover ``min_tokens`` tokens of the item, or all of a shorter item. An alignment's
    consistency is the smaller of the two sides' distinct slot value counts, divided by the number of distinct value
    pairs. It is 1 for a one-to-one mapping. ``min_consistency`` applies to all slots together, and the stricter
    ``min_name_consistency`` to names only, since numbers are often equal on one side by chance.
    """

    window: int = 8
    min_words: int = 4
    min_tokens: int = 13
    min_consistency: float = 0.5
    min_name_consistency: float = 0.75


def find_matches(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row per document ``key`` (its ``doc_id`` and a text digest) and matching ``item_id``.

    ``coverage`` is the fraction of the item that matched, and ``reparameterised`` is true if reaching that coverage
    required different slot values. ``benchmark`` must have ``item_id`` and ``text`` columns. Null items never match,
    nor do short items with fewer than ``min_words`` non-numeric tokens. Duplicate rows in either input are ignored.
    """
    item_ids = materialize(
        benchmark.select(
            "item_id", xxhash64(valid_text()).alias("item_digest")
        ).distinct(),
        "item-ids",
    )
    matches = materialize(_match_texts(docs, benchmark, rules), "matches").join(
        item_ids, "item_digest"
    )
    return matches.groupBy("key", "item_id").agg(
        F.max("coverage").alias("coverage"),
        max_by("is_changed", struct("coverage", ~col("is_changed"))).alias(
            "reparameterised"
        ),
    )


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Add ``contaminated``, the sorted ``item_ids``, their max ``coverage``, and whether any is ``reparameterised``.

    Null and empty texts are never flagged, and an empty benchmark flags no documents.
    """
    key_col = unused_column_name(docs)
    keyed_docs = docs.withColumn(key_col, row_key())
    summary_col = unused_column_name(keyed_docs)
    summary_agg = struct(
        "key",
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
        bool_or("reparameterised").alias("reparameterised"),
    )
    summaries = (
        find_matches(docs, benchmark, rules)
        .groupBy("key")
        .agg(summary_agg.alias(summary_col))
        .select(summary_col)
    )
    summary = col(summary_col)
    fields = struct(
        summary.isNotNull().alias("contaminated"),
        coalesce(summary["item_ids"], array()).alias("item_ids"),
        coalesce(summary["coverage"], lit(0.0)).alias("coverage"),
        coalesce(summary["reparameterised"], lit(False)).alias("reparameterised"),
    )
    return with_struct_fields(
        keyed_docs.join(summaries, col(key_col) == summary["key"], "left"), fields
    ).drop(summary_col, key_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop documents that contain a benchmark item, leaving the remaining rows unchanged."""
    key_col = unused_column_name(docs)
    contaminated_keys = _match_texts(docs, benchmark, rules).select(
        col("key").alias(key_col)
    )
    return docs.join(
        materialize(contaminated_keys, "contaminated"),
        row_key() == col(key_col),
        "anti",
    )


def _match_texts(docs: DataFrame, benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    """Return one row per matching document, distinct benchmark text and view (template or literal)."""
    items = materialize(_build_item_windows(benchmark, rules), "item-windows")
    doc_windows = docs.select(row_key().alias("key"), inline(_prefilter_windows(items)))
    window_pairs = doc_windows.join(
        items.withColumnsRenamed({"position": "start", "slots": "item_slots"}), "hash"
    )

    group_keys = ["key", "item_digest", "is_template", "item_tokens"]
    alignments = window_pairs.groupBy(*group_keys, col("position") - col("start")).agg(
        _collect_array_union(sequence("start", col("start") + col("length") - 1)).alias(
            "covered"
        ),
        _collect_array_union(arrays_zip("item_slots", "slots")).alias("bindings"),
    )
    name_bindings = F.filter(
        "bindings", lambda pair: pair.item_slots.bitwiseAND(TYPE_BITS) == NAME
    )
    matches = (
        alignments.filter(
            _has_consistent_bindings(col("bindings"), rules.min_consistency)
        )
        .filter(_has_consistent_bindings(name_bindings, rules.min_name_consistency))
        .groupBy(*group_keys)
        .agg(
            F.size(_collect_array_union(col("covered"))).alias("tokens"),
            bool_or(
                exists("bindings", lambda pair: pair.item_slots != pair.slots)
            ).alias("is_changed"),
        )
        .filter(col("tokens") >= least("item_tokens", lit(rules.min_tokens)))
    )
    return matches.select(
        "key",
        "item_digest",
        (col("tokens") / col("item_tokens")).alias("coverage"),
        "is_changed",
    )


def _collect_array_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _has_consistent_bindings(bindings: Column, min_consistency: float) -> Column:
    distinct_counts = [
        F.size(array_distinct(bindings[side])) for side in ("item_slots", "slots")
    ]
    return least(*distinct_counts) >= min_consistency * F.size(bindings)


def _build_item_windows(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    token_cache = TokenCodeCache()

    def extract_windows(text: str) -> list[tuple]:
        tokens = token_cache.of_texts([text])[:-1]
        if (
            len(tokens) < rules.min_tokens
            and np.count_nonzero(tokens & TYPE_BITS != NUMBER) < rules.min_words
        ):
            return []
        windows = []
        for is_template, view in (
            (True, build_template_view(tokens)),
            (False, build_literal_view(tokens)),
        ):
            windows += [
                (*window, len(view.symbols), is_template)
                for window in _select_informative_windows(view, rules)
            ]
        return windows

    def extract_batch_windows(texts: pa.Array) -> pa.Array:
        return pa.array(
            [extract_windows(text) for text in texts.to_pylist()],
            pa.list_(pa.struct(ITEM_WINDOW_ARROW_FIELDS)),
        )

    items = benchmark.select(valid_text().alias("text")).distinct()
    windows = sliced_udf(extract_batch_windows, f"array<struct<{ITEM_WINDOW_SCHEMA}>>")(
        "text"
    )
    return items.select(xxhash64("text").alias("item_digest"), inline(windows))


def _select_informative_windows(
    view: TokenView, rules: MatchRules
) -> list[tuple[int, int, list[int], int]]:
    """Return the hash, position, slots and length of each window with at least ``min_words`` non-placeholder tokens.

    Fall back to wider windows if the item has too many slots for these windows to reach the required coverage.
    """
    for length in (
        min(size, len(view.symbols)) for size in (rules.window, rules.min_tokens)
    ):
        windows = [
            (window_hash, position, slots, length)
            for position, window_hash in enumerate(view.window_hashes(length).tolist())
            if length - len(slots := view.slots(position, length)) >= rules.min_words
        ]
        covered = {
            position + offset
            for _, position, _, _ in windows
            for offset in range(length)
        }
        if len(covered) >= min(rules.min_tokens, len(view.symbols)):
            break
    return windows


def _prefilter_windows(items: DataFrame) -> Column:
    """Return a column of each document's windows that pass a Bloom filter built from the item windows."""
    count, lengths = items.agg(F.count("*"), collect_set("length")).first()
    bloom_filter = items.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(items, count)
    )
    token_cache = TokenCodeCache()

    def find_candidate_windows(texts: pa.Array) -> pa.Array:
        tokens = token_cache.of_texts(texts.to_pylist())
        windows: list[list[tuple]] = [[] for _ in range(len(texts))]
        for view in (build_template_view(tokens), build_literal_view(tokens)):
            text_starts = np.append(0, np.flatnonzero(view.symbols == END_OF_TEXT) + 1)
            for length in lengths:
                hashes = view.window_hashes(length)
                candidates = _probe_bloom_filter(hashes, bloom_filter.value)
                for position, row in zip(
                    candidates.tolist(),
                    np.searchsorted(text_starts, candidates, "right") - 1,
                ):
                    windows[row].append(
                        (
                            hashes[position],
                            position - text_starts[row],
                            view.slots(position, length),
                        )
                    )
        return pa.array(windows, pa.list_(pa.struct(WINDOW_ARROW_FIELDS)))

    return sliced_udf(find_candidate_windows, f"array<struct<{WINDOW_SCHEMA}>>")(
        valid_text()
    )


def _build_bloom_filter(items: DataFrame, count: int) -> np.ndarray:
    bloom_filter = np.zeros(min(MAX_FILTER_WORDS, 4 << count.bit_length()), np.int64)
    bit_mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in BLOOM_BIT_SHIFTS
        )
    )
    word_index = shiftright("hash", BLOOM_WORD_SHIFT).bitwiseAND(len(bloom_filter) - 1)
    nonzero_words = (
        items.groupBy(word_index.alias("place"))
        .agg(bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    bloom_filter[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter


def _probe_bloom_filter(hashes: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes whose bits are all set in the Bloom filter."""
    words = bloom_filter[(hashes >> BLOOM_WORD_SHIFT) & (len(bloom_filter) - 1)]
    candidates = np.flatnonzero(words)
    for shift in BLOOM_BIT_SHIFTS:
        candidates = candidates[
            (words[candidates] >> ((hashes[candidates] >> shift) & 63)) & 1 == 1
        ]
    return candidates

"""Detect license notices, including reworded or rewrapped ones, with an exact set-similarity join on templates.

A text block matches a template if it contains at least a given fraction of the template's distinct words. A
template's stride is its word count rounded up to a power of two. Blocks start at every multiple of the stride and are
two strides long, so every passage of the template's length is fully contained in some block.

Words are ranked by corpus frequency, rarest first. To match k of a template's n words, a block must contain one of
the first n - k + 1 (prefix filter), have at least k ranked words (length filter), and have at least k from the first
shared word onward (positional filter: Xiao, Wang, Lin and Yu, 2008). The remaining candidate pairs are verified. The
scan task only emits blocks that contain a prefix word, and the texts are not shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_max,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    greatest,
    inline,
    posexplode,
    size,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tagtrail.functions.literals import typed_literal
from tagtrail.llm.batches import sliced_udf
from tagtrail.llm.license_templates import PHRASES, TEMPLATES, LicenseTemplate
from tagtrail.llm.lookups import count_keys
from tagtrail.llm.rows import row_key, text_bytes
from tagtrail.sources.scratch import materialize

# Lowercases A-Z and maps every non-alphanumeric ASCII character to a space.
WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else 32 for byte in range(256)
).lower()

SCAN_SCHEMA = """n_words bigint, places array<struct<word: bigint, label: string>>,
    blocks array<struct<word: bigint, stride: int, ranks: array<int>>>"""
INDEX_SCHEMA = "array<struct<rank: int, stride: int, label: string, wanted: array<int>, names: array<int>, needed: int>>"


class _PrefixIndexEntry(NamedTuple):
    """Inverted index entry for a template, keyed by the ``rank`` of one of its prefix words."""

    rank: int
    stride: int
    label: str
    wanted: list[int]
    names: list[int]
    needed: int


def split_words(text: bytes) -> list[bytes]:
    return text.translate(WORD_TRANSLATION_TABLE).split()


def scan(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, license matches in the full text, sorted ``labels`` and ``score``.

    ``places`` lists exact occurrences of ``phrases``. ``matches`` lists every block whose ``containment`` of a
    template is at least ``threshold``. Both include the zero-based start offset ``word`` and the ``label``. The score
    is the maximum containment, 1 for a phrase match, and 0 if nothing matches, as with null or empty text.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    ranks = _rank_words_by_rarity(docs, templates)
    entries = [
        entry
        for template in templates
        for entry in _build_prefix_entries(template, ranks, threshold)
    ]
    scanned = docs.select(
        row_key().alias("key"), _scan_text(ranks, entries, phrases).alias("found")
    )
    scanned = materialize(scanned.select("key", "found.*"), "scanned")

    match = struct("word", "label", "containment")
    matches = _match_blocks_to_templates(
        scanned.select("key", inline("blocks")), entries
    )
    matches = matches.groupBy("key").agg(
        sort_array(collect_set(match)).alias("matches")
    )
    result = (
        scanned.drop("blocks")
        .join(matches, "key", "left")
        .withColumn("matches", coalesce("matches", array()))
    )
    labels = sort_array(array_union("places.label", "matches.label"))
    score = greatest(
        array_max("matches.containment"), (size("places") > 0).cast("double")
    )
    return result.select(
        "key.doc_id",
        "n_words",
        "places",
        "matches",
        labels.alias("labels"),
        score.alias("score"),
    )


def _rank_words_by_rarity(
    docs: DataFrame, templates: Sequence[LicenseTemplate]
) -> dict[bytes, int]:
    """Rank template words by ascending corpus frequency. Other words cannot contribute to a match."""
    vocabulary = sorted(
        {word for template in templates for word in split_words(template.text.encode())}
    )
    word_ids = {word: word_id for word_id, word in enumerate(vocabulary, 1)}

    def extract_word_ids(texts: pa.Array) -> pa.ListArray:
        id_lists = [
            list(filter(None, map(word_ids.get, split_words(text))))
            for text in texts.to_pylist()
        ]
        return pa.array(id_lists, pa.list_(pa.int64()))

    counts = dict(count_keys(docs, extract_word_ids).collect())
    return {
        word: rank
        for rank, word in enumerate(
            sorted(vocabulary, key=lambda word: counts.get(word_ids[word], 0))
        )
    }


def _build_prefix_entries(
    template: LicenseTemplate, ranks: Mapping[bytes, int], threshold: float
) -> list[_PrefixIndexEntry]:
    words = split_words(template.text.encode())
    names = split_words(template.names.encode())
    if not words or not set(names) <= set(words):
        raise ValueError(
            f"a template of {template.label} has no words, or names that are not among them"
        )
    template_ranks = sorted({ranks[word] for word in words})
    min_overlap = math.ceil(Fraction(str(threshold)) * len(template_ranks))
    stride = 1 << (len(words) - 1).bit_length()
    prefix = template_ranks[: len(template_ranks) - min_overlap + 1]
    return [
        _PrefixIndexEntry(
            rank,
            stride,
            template.label,
            template_ranks,
            [ranks[name] for name in names],
            min_overlap,
        )
        for rank in prefix
    ]


def _scan_text(
    ranks: Mapping[bytes, int],
    entries: Sequence[_PrefixIndexEntry],
    phrases: Mapping[str, str],
) -> Column:
    """Return each text's word count, phrase matches, and blocks that pass the prefix and length filters."""
    words_by_rank = list(ranks)
    requirements_by_word = defaultdict(set)
    phrases_by_first_word = defaultdict(list)
    for entry in entries:
        requirements_by_word[words_by_rank[entry.rank]].add(
            (entry.stride, entry.needed)
        )
    for phrase, label in phrases.items():
        phrases_by_first_word[split_words(phrase.encode())[0]].append(
            (split_words(phrase.encode()), label)
        )
    trigger_words = frozenset([*requirements_by_word, *phrases_by_first_word])
    result_type = to_arrow_type(StructType.fromDDL(SCAN_SCHEMA))

    def scan_text(text: bytes) -> tuple[int, list, list]:
        words = split_words(text)
        hits = (
            []
            if trigger_words.isdisjoint(words)
            else [pos for pos, word in enumerate(words) if word in trigger_words]
        )
        phrase_matches, candidates, blocks = [], set(), {}
        for pos in hits:
            phrase_matches += [
                (pos, label)
                for phrase_words, label in phrases_by_first_word[words[pos]]
                if words[pos : pos + len(phrase_words)] == phrase_words
            ]
            for stride, min_overlap in requirements_by_word[words[pos]]:
                aligned_start = pos - pos % stride
                candidates.update(
                    (start, stride, min_overlap)
                    for start in (max(aligned_start - stride, 0), aligned_start)
                )
        for start, stride, min_overlap in candidates:
            block_ranks = {
                ranks[word]
                for word in words[start : start + 2 * stride]
                if word in ranks
            }
            if len(block_ranks) >= min_overlap:
                blocks[start, stride] = (start, stride, sorted(block_ranks))
        return len(words), phrase_matches, list(blocks.values())

    return sliced_udf(
        lambda texts: pa.array(list(map(scan_text, texts.to_pylist())), result_type),
        SCAN_SCHEMA,
    )(text_bytes())


def _match_blocks_to_templates(
    blocks: DataFrame, entries: Sequence[_PrefixIndexEntry]
) -> DataFrame:
    """Return matching block-template pairs. The broadcast index grows with the templates, not with the data."""
    entries_literal = typed_literal(
        [entry._asdict() for entry in entries], INDEX_SCHEMA
    )
    index = blocks.sparkSession.range(1, numPartitions=1).select(
        inline(entries_literal)
    )
    overlap = array_intersect("ranks", "wanted")
    return (
        blocks.select("*", posexplode("ranks").alias("place", "rank"))
        .join(broadcast(index), ["rank", "stride"])
        .where(size("ranks") - col("place") >= col("needed"))
        .where(
            (size(overlap) >= col("needed"))
            & (size(array_except("names", "ranks")) == 0)
        )
        .withColumn("containment", size(overlap) / size("wanted"))
    )

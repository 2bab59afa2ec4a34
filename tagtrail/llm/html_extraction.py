"""Extract the main text of web pages as a maximum-scoring subsequence (Pasternack and Roth, 2009).

Words have positive scores and tags have negative scores, and a linear scan finds the contiguous token span with the
highest sum. Scores are learned from labelled pages, based on how often each token kind appears in the main text in
each zone. A token's zone indicates whether it is inside or outside the page's content landmark. Pages without a
landmark use counts pooled across all zones. Only the counts are shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_valid_utf8

from tagtrail.llm.batches import sliced_udf
from tagtrail.llm.html_tokens import (
    CONTENT_BOX,
    GAP,
    LINK_WORD,
    PROSE_ELEMENTS,
    WORD,
    Page,
    tokenize,
)
from tagtrail.llm.rows import valid_text

INSIDE = "inside"
BESIDE = "beside"
UNMARKED = "unmarked"

# Tag penalties, measured in words: the maximum for tags that never appear in the main text, the minimum for those
# that usually do. Tags in a run of similar blocks have a low cap, since a run is either all content or all boilerplate.
MAX_TAG_COST = 25.0
MAX_RUN_COST = 0.5
MIN_TAG_COST = 0.001

# Prior probabilities that a token is main text, and the weight of the prior as a token pseudocount.
ZONE_PRIORS = {INSIDE: 0.95, BESIDE: 0.02}
KIND_PRIORS = {WORD: 0.9, LINK_WORD: 0.3, "inline": 0.9, "link": 0.48, CONTENT_BOX: 0.7}
TEXT_BLOCK_PRIOR = 0.8
PROSE_BOX_PRIOR = 0.45
LAYOUT_BOX_PRIOR = 0.1
PRIOR_TOKENS = 20


class TokenWeights(dict):
    """Lazily computed word and tag scores, keyed by ``(zone, kind)``.

    ``counts`` maps the same keys to ``(main text token count, total token count)``.
    """

    def __init__(self, counts: Mapping[tuple[str, str], tuple[int, int]] | None = None):
        super().__init__()
        self.counts = dict(counts or {})

    def __missing__(self, key: tuple[str, str]) -> float:
        zone, kind = key
        matching_counts = [
            pair
            for (z, k), pair in self.counts.items()
            if k == kind and zone in (z, UNMARKED)
        ]
        main_count = sum(
            pair[0] for pair in matching_counts
        ) + PRIOR_TOKENS * _get_prior(zone, kind)
        main_prob = main_count / (
            sum(pair[1] for pair in matching_counts) + PRIOR_TOKENS
        )
        max_cost = MAX_RUN_COST if kind.endswith(" run") else MAX_TAG_COST
        self[key] = (
            main_prob
            if kind in (WORD, LINK_WORD)
            else -max(max_cost * (1 - 2 * main_prob), MIN_TAG_COST)
        )
        return self[key]


def fit(pages: DataFrame, main_text: str | None = None) -> TokenWeights:
    """Fit token weights by counting the tokens of the labelled pages in the ``html`` column.

    ``main_text`` names the column with the ground-truth text. If it is omitted or its value is null, the page's
    article or main landmark is used as the label. Pages with neither ground truth nor a landmark are skipped.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[str, str, bool]] = Counter()
        for batch in batches:
            for html, label in zip(*batch.columns):
                page = tokenize(html.as_py())
                if (
                    region := (
                        _locate_main_text(page, label.as_py())
                        if label.is_valid
                        else page.landmark
                    )
                ) is not None:
                    for index, (zone, kind, count) in enumerate(
                        _extract_features(page)
                    ):
                        counts[zone, kind, index in region] += count
        if counts:
            yield pa.record_batch(
                [*zip(*counts), list(counts.values())], ["zone", "kind", "is_main", "n"]
            )

    label_col = make_valid_utf8(main_text) if main_text else lit(None).cast("string")
    counts_df = pages.select(valid_text("html"), label_col)
    counts_df = counts_df.mapInArrow(
        count_tokens, "zone string, kind string, is_main boolean, n bigint"
    )
    totals_df = counts_df.groupBy("zone", "kind").agg(
        F.sum(col("n") * col("is_main").cast("int")), F.sum("n")
    )
    return TokenWeights(
        {
            (zone, kind): (main_count, total)
            for zone, kind, main_count, total in totals_df.collect()
        }
    )


def with_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Add a ``text`` column extracted from the full ``html``; empty if the page is null, empty or has no main text."""

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(html, weights) for html in htmls.to_pylist()],
            pa.string(),
        )

    return pages.withColumn(
        "text", sliced_udf(extract_batch, "string")(valid_text("html"))
    )


def extract_main_text(html: str, weights: TokenWeights) -> str:
    """Return the top-scoring region's text in document order, with entities decoded and whitespace collapsed."""
    page = tokenize(html)
    region = find_max_score_region(
        count * weights[zone, kind] for zone, kind, count in _extract_features(page)
    )
    return " ".join(
        "".join(token.text for token in page.tokens[region.start : region.stop]).split()
    )


def find_max_score_region(scores: Iterable[float]) -> range:
    """Return the index range of the first maximum-sum subarray, or an empty range if no score is positive."""
    best_region = range(0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_region = range(start, index + 1)
            best_sum = running_sum
    return best_region


def _extract_features(page: Page) -> Iterator[tuple[str, str, int]]:
    """Yield ``(zone, kind, count)`` for each token, where ``count`` is the multiplier for its weight."""
    for index, (kind, _, word_count) in enumerate(page.tokens):
        zone = (
            UNMARKED
            if page.landmark is None
            else INSIDE if index in page.landmark else BESIDE
        )
        yield zone, kind, word_count if kind in (WORD, LINK_WORD, GAP) else 1


def _locate_main_text(page: Page, main_text: str) -> range:
    """Return the token range that best matches the ground-truth main text."""
    normalized = " ".join(main_text.split())
    return find_max_score_region(
        count if " ".join(text.split()) in normalized else -count
        for _, text, count in page.tokens
    )


def _get_prior(zone: str, kind: str) -> float:
    tag, _, shape = kind.partition(" ")
    block_prior = (
        TEXT_BLOCK_PRIOR
        if shape != "box"
        else PROSE_BOX_PRIOR if tag in PROSE_ELEMENTS else LAYOUT_BOX_PRIOR
    )
    return ZONE_PRIORS.get(zone, KIND_PRIORS.get(kind, block_prior))

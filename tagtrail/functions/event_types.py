"""Session event type matching that ignores differences in case and padding between producers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

from tagtrail.functions.text import literal_pattern

LOOKUP = "lookup_product"
SEARCH = "search"
CART = "add_to_cart"
PURCHASE = "purchase"
SIGN_IN = "sign_in"


def has_type(*names: str) -> Column:
    """Check whether the event type matches any of ``names``. Tombstones and null types return false, never null.

    Uses per-character Unicode case folding, so a long s or a dotless i matches, which ``lower`` would miss.
    """
    alternatives = "|".join(literal_pattern(name) for name in names)
    event_type = col("event_type")
    matches = event_type.rlike(rf"(?iu)\A[\x00-\x20]*(?:{alternatives})[\x00-\x20]*\z")
    return (
        ~col("is_tombstone")
        & event_type.isNotNull()
        & (event_type.isin(*names) | matches)
    )


def matched_type(names: Sequence[str]) -> Column:
    """Return the first of ``names`` that matches the event type, spelled as given, or null if none matches."""
    return coalesce(*[when(has_type(name), name) for name in names])
